"""A stored session table that starts from the click history and takes in a feed.

The table is a folder of session parts. The history gives the first part, and every
micro-batch of the feed adds the sessions of its own events as another. Reading the table
joins sessions that touch: sessions of a key that are at most the gap apart, or overlap, are
one session of all their events. Compaction writes that result as a single part.

A part counts from the moment its row is in the folder's list of commits. A micro-batch that
runs again after a stop adds a part under the same number, and only one part of a number is
read, so no event is lost or doubled. Parts that compaction replaced are not deleted, since a
running query may still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.sessions import join_sessions, session_id, session_table
from clickpath.schema import SESSION_GAP_SECONDS
from clickpath.streaming.jobs import read_feed

#: Number of the part that holds the history; micro-batches count from 0.
HISTORY = -1
_COMMITS = "first long, last long, part string"
_SESSIONS = "userId string, category string, sessionStartTime timestamp, sessionEndTime timestamp, events long"


def _add_part(sessions: DataFrame, table_dir: str, first: int, last: int) -> None:
    part = f"part-{uuid.uuid4().hex}"
    sessions.select("userId", "category", "sessionStartTime", "sessionEndTime", "events").write.parquet(f"{table_dir}/sessions/{part}")
    commit = sessions.sparkSession.createDataFrame([(first, last, part)], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")


def _current_parts(spark: SparkSession, table_dir: str) -> tuple[list[str], int]:
    """The parts to read, and the number of the last micro-batch in them.

    These are the part that reaches furthest from the history on, and one for each
    micro-batch after it.
    """
    commits = spark.read.schema(_COMMITS).parquet(f"{table_dir}/commits").groupBy("first", "last").agg(F.min("part").alias("part"))
    base = commits.where(F.col("first") == HISTORY).orderBy(F.desc("last")).first()
    if base is None:
        raise ValueError(f"{table_dir} holds no history; create the table first")
    later = commits.where(F.col("first") > base.last).collect()  # one small row per micro-batch since the last compaction
    return [base.part, *(r.part for r in later)], max([base.last, *(r.last for r in later)])


def create_session_store(history: DataFrame, table_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> None:
    """Write the sessions of the click history as the first part of a new table."""
    _add_part(session_table(history, gap_seconds), table_dir, HISTORY, HISTORY)


def merge_feed(spark: SparkSession, feed_dir: str, table_dir: str, gap_seconds: int = SESSION_GAP_SECONDS, files_per_trigger: int = 8) -> None:
    """Take in what the feed folder holds beyond the last run, then stop."""

    def add(events: DataFrame, number: int) -> None:
        _add_part(session_table(events, gap_seconds), table_dir, number, number)

    feed = read_feed(spark, feed_dir, files_per_trigger)
    query = feed.writeStream.foreachBatch(add).option("checkpointLocation", f"{table_dir}/checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()


def stored_sessions(spark: SparkSession, table_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions of all events taken in so far: ``userId, category, sessionId,
    sessionStartTime, sessionEndTime, events, duration``."""
    parts, _ = _current_parts(spark, table_dir)
    rows = spark.read.schema(_SESSIONS).parquet(*[f"{table_dir}/sessions/{part}" for part in parts])
    return join_sessions(rows, gap_seconds).select(
        "userId",
        "category",
        session_id("userId", "category", "sessionStartTime").alias("sessionId"),
        "sessionStartTime",
        "sessionEndTime",
        "events",
        (F.unix_seconds("sessionEndTime") - F.unix_seconds("sessionStartTime")).alias("duration"),
    )


def compact_session_store(spark: SparkSession, table_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> None:
    """Write the current sessions as a single part. Run it while no feed is being merged."""
    _, last = _current_parts(spark, table_dir)
    _add_part(stored_sessions(spark, table_dir, gap_seconds), table_dir, HISTORY, last)
