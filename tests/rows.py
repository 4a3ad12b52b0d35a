"""Small event tables built inside the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from clickpath.schema import EVENT_SCHEMA

T0 = datetime(2025, 3, 3, 10, 0, 0, tzinfo=timezone.utc)


def at(seconds: float | None) -> datetime | None:
    """The instant ``seconds`` after a fixed origin; None stays None."""
    return None if seconds is None else T0 + timedelta(seconds=seconds)


def micros(seconds: float | None) -> int | None:
    """Epoch microseconds of :func:`at`, for comparing collected times."""
    return None if seconds is None else round(at(seconds).timestamp() * 1_000_000)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Events from ``(category, product, userId, seconds, eventType)`` tuples."""
    data = [(c, p, u, at(s), e) for c, p, u, s, e in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def clicks(spark: SparkSession, seconds: list[float | None], user="u1", category="c", product="A"):
    """One user's clicks in one category on one product at the given seconds."""
    return events(spark, [(category, product, user, s, "view") for s in seconds])


def visits(spark: SparkSession, pairs: list[tuple], user="u1", category="c"):
    """One user's clicks from ``(product, seconds)`` pairs."""
    return events(spark, [(category, p, user, s, "view") for p, s in pairs])
