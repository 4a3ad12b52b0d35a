"""Parquet tables of click events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.schema import EVENT_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click events (``shop_events``) with the five event columns."""
    return read_table(spark, folder, "shop_events").select(*EVENT_COLUMNS)


def read_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The click feed table (``event_stream``): ``offset``, ``arrivalTime`` and the event."""
    return read_table(spark, folder, "event_stream")
