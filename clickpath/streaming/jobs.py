"""Streaming jobs over a click feed landed as Parquet files.

The feed folder receives Parquet files of feed rows (``offset``, ``arrivalTime``
and the five event columns), each file in offset order and files in arrival
order. Spark's file source picks up new files in that order, a bounded number
per micro-batch, so a backlog is worked off in steady steps.

Each job keeps its progress in a checkpoint under its output folder. Run again
with the same folders after a stop or a failure, it resumes after the last
committed micro-batch: no row is lost and none is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickpath.operators.engagement import median_duration
from clickpath.schema import EVENT_COLUMNS, EVENT_SCHEMA, SESSION_GAP_SECONDS
from clickpath.streaming.sessions import (
    compact_session_log,
    current_sessions,
    read_log,
    read_session_log,
    start_event_log,
    start_session_log,
    tag_events,
)

#: Columns of a feed row.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType(), False),
        T.StructField("arrivalTime", T.TimestampType(), False),
        *EVENT_SCHEMA.fields,
    ]
)

_EVENT_LOG_SCHEMA = T.StructType([FEED_SCHEMA["offset"], *EVENT_SCHEMA.fields])


def read_feed(spark: SparkSession, feed_dir: str, files_per_trigger: int = 8) -> DataFrame:
    """The feed folder as a streaming DataFrame with a fixed schema."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
    )


def _paths(out_dir: str) -> dict[str, str]:
    root = out_dir.rstrip("/")
    return {
        "changes": f"{root}/session_changes",
        "events": f"{root}/events",
        "changes_ckpt": f"{root}/_checkpoints/session_changes",
        "events_ckpt": f"{root}/_checkpoints/events",
    }


def maintain_session_summaries(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    files_per_trigger: int = 8,
) -> DataFrame:
    """Bring the session log under ``out_dir`` up to date with the feed and return the
    current session summaries: ``userId, category, sessionId, sessionStartTime,
    sessionEndTime, events, duration``."""
    p = _paths(out_dir)
    feed = read_feed(spark, feed_dir, files_per_trigger)
    start_session_log(feed, p["changes"], p["changes_ckpt"], gap_seconds).awaitTermination()
    return current_sessions(read_session_log(spark, p["changes"]))


def compact_session_summaries(spark: SparkSession, out_dir: str) -> None:
    """Shrink the session log under ``out_dir`` to the current sessions, while no job writes to it."""
    compact_session_log(spark, _paths(out_dir)["changes"])


def maintain_median_session_duration(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    files_per_trigger: int = 8,
) -> DataFrame:
    """Bring the session log under ``out_dir`` up to date with the feed and return the exact
    median session length per category: ``category, medDuration``.

    The medians come from the sessions as they are now, so late events that lengthen or join
    sessions correct them."""
    sessions = maintain_session_summaries(spark, feed_dir, out_dir, gap_seconds, files_per_trigger)
    return median_duration(sessions)


def maintain_sessionize(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    files_per_trigger: int = 8,
) -> DataFrame:
    """Bring the event log and session log under ``out_dir`` up to date with the feed
    and return every feed row tagged with its session: ``offset``, the five event
    columns, ``sessionId``, ``sessionStartTime`` and ``sessionEndTime``.

    The two logs are separate streaming queries with their own checkpoints; each
    resumes on its own after a stop.
    """
    p = _paths(out_dir)
    events = read_feed(spark, feed_dir, files_per_trigger).select("offset", *EVENT_COLUMNS)
    start_event_log(events, p["events"], p["events_ckpt"]).awaitTermination()
    sessions = maintain_session_summaries(spark, feed_dir, out_dir, gap_seconds, files_per_trigger)
    logged = read_log(spark, p["events"], _EVENT_LOG_SCHEMA)
    tagged = tag_events(logged, sessions, gap_seconds)
    return tagged.select(
        "offset",
        "userId",
        "category",
        "product",
        "eventTime",
        "eventType",
        "sessionId",
        "sessionStartTime",
        "sessionEndTime",
    )
