"""Double submits: clicks that a browser sent again within a second."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import decode_key, encode_key
from clickpath.operators.sessions import KEYS, session_bounds, session_id, time_stretch
from clickpath.schema import EVENT_COLUMNS, SESSION_GAP_SECONDS


def mark_double_submits(events: DataFrame, within_seconds: int = 1, chunk_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The timed events, with ``repeated`` for those that repeat an alike one up to ``within_seconds`` earlier.

    Events are alike if user, category, product and event type are equal, nulls included. An
    event is marked even if the one before it is marked too, and of alike events at one
    instant one is not. Events without a time are left out.

    User and category come encoded, see :func:`clickpath.functions.encode_key`, and ``stretch``
    numbers the stretch of time of ``chunk_seconds`` that holds the event. Rows are partitioned
    by these, so a busy key is spread over many tasks and what follows per key and stretch
    needs no further shuffle. Events at the end of a stretch are also shown to the next one.
    """
    limit = within_seconds * 1_000_000
    time = F.unix_micros("eventTime")
    own = time_stretch("eventTime", chunk_seconds)
    reach = time_stretch(F.timestamp_micros(time + limit), chunk_seconds)
    alike = Window.partitionBy(*KEYS, "stretch", "product", "eventType").orderBy("eventTime")
    return (
        events.where(F.col("eventTime").isNotNull())
        .select(*encode_key("userId"), *encode_key("category"), "product", "eventTime", "eventType", F.explode(F.sequence(own, reach)).alias("stretch"))
        .repartition(*KEYS, "stretch")
        .withColumn("repeated", F.coalesce(time - F.lag(time).over(alike) <= limit, F.lit(False)))
        .where(F.col("stretch") == own)
    )


def deduplicated_sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions after dropping double submits, next to the sessions of all clicks.

    One row per click that :func:`mark_double_submits` leaves unmarked, and per click without a
    time, of which none is dropped. Columns: the five of the click, then ``sessionId``,
    ``sessionStartTime`` and ``sessionEndTime`` over the kept clicks, and the same with the
    prefix ``plain`` over all clicks.

    Both kinds of session come from one row per key and stretch of time. Clicks are shuffled
    once, and ids are computed at the end from key and start.
    """
    clicks = mark_double_submits(events.select(*EVENT_COLUMNS), chunk_seconds=gap_seconds)
    kept = F.when(~F.col("repeated"), F.col("eventTime"))
    parts = clicks.groupBy(*KEYS, "stretch").agg(
        F.min("eventTime").alias("sessionStartTime"), F.max("eventTime").alias("sessionEndTime"), F.min(kept).alias("first"), F.max(kept).alias("last")
    )
    parts = parts.select(decode_key("userId"), decode_key("category"), "stretch", "sessionStartTime", "sessionEndTime", "first", "last")
    plain = {"sessionStartTime": "plainSessionStartTime", "sessionEndTime": "plainSessionEndTime"}
    parts = session_bounds(parts, gap_seconds).drop("seq").withColumnsRenamed({**plain, "first": "sessionStartTime", "last": "sessionEndTime"})
    bounds = ["sessionStartTime", "sessionEndTime", *plain.values()]
    parts = session_bounds(parts, gap_seconds).select(*encode_key("userId"), *encode_key("category"), "stretch", *bounds)
    timed = clicks.where(~F.col("repeated")).join(parts, [*KEYS, "stretch"])
    timed = timed.select(decode_key("userId"), decode_key("category"), "product", "eventTime", "eventType", *bounds)
    never = F.lit(None).cast("timestamp")
    untimed = events.where(F.col("eventTime").isNull()).select("userId", "category", "product", "eventTime", "eventType", *[never.alias(name) for name in bounds])
    return timed.union(untimed).select(
        "userId",
        "category",
        "product",
        "eventTime",
        "eventType",
        session_id("userId", "category", "sessionStartTime").alias("sessionId"),
        "sessionStartTime",
        "sessionEndTime",
        session_id("userId", "category", "plainSessionStartTime").alias("plainSessionId"),
        *plain.values(),
    )
