"""Inactivity sessions maintained from an arriving click stream.

The stream may deliver events in any order and arbitrarily late, so a session can
grow at either end, and a late event can join two sessions into one. The final
sessions must equal those of a batch run over every row received, with no
watermark that would drop late rows.

How it works:

* Each micro-batch's events first shrink to their own sessions. :func:`session_changes`
  joins these with the stored sessions that they can touch, and gives the sessions that
  changed as change rows: an upsert for every new or grown session and a delete for every
  session absorbed into another. Spark groups and joins them like any table, so a busy key
  or a large micro-batch is spread over many tasks.
* The change rows of each micro-batch become one part of a log. Its list of commits and the
  query checkpoint make every micro-batch count exactly once, across stops, restarts and
  lost executors. :func:`compact_session_log` shrinks the log to the current sessions.
* :func:`current_sessions` reads the log as a table: the latest change per
  session id, deletes removed. :func:`tag_events` joins a log of the raw events to
  those sessions to tag every row.

Session ids are the ones the batch operators give (a hash of the key and the start
instant), so the stream and a batch run agree row for row.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpath.functions import encode_key, hex_id, key_cols, null_spread
from clickpath.operators.sessions import session_bounds, session_id, session_table
from clickpath.schema import SESSION_GAP_SECONDS
from clickpath.streaming.parts import commit, commits, read_parts

KEYS = key_cols("userId", "category")

#: Columns of the stored log of session changes.
_LOG = (
    "userId string, category string, sessionId string, sessionStartTime timestamp, sessionEndTime timestamp, "
    "events long, duration long, version long, deleted boolean"
)

_EMPTY = np.array([], dtype=np.int64)


def merge_intervals(
    start_s: np.ndarray,
    end_s: np.ndarray,
    lo_us: np.ndarray,
    hi_us: np.ndarray,
    n: np.ndarray,
    gap_seconds: int,
) -> tuple[np.ndarray, ...]:
    """Merge time intervals into gap sessions.

    Each input is one interval of a key: its first and last whole second, earliest
    and latest time in microseconds and event count. Sorted by start, an interval
    opens a session when its start is more than ``gap_seconds`` after the latest
    end seen so far. Returns the sessions in the same five arrays, sorted by start.
    """
    if len(start_s) == 0:
        return _EMPTY, _EMPTY, _EMPTY, _EMPTY, _EMPTY
    order = np.lexsort((lo_us, start_s))
    start_s, end_s, lo_us, hi_us, n = (a[order] for a in (start_s, end_s, lo_us, hi_us, n))
    reach = np.maximum.accumulate(end_s)
    opens = np.ones(len(start_s), dtype=bool)
    opens[1:] = start_s[1:] - reach[:-1] > gap_seconds
    heads = np.flatnonzero(opens)
    return (
        start_s[heads],
        np.maximum.reduceat(end_s, heads),
        np.minimum.reduceat(lo_us, heads),
        np.maximum.reduceat(hi_us, heads),
        np.add.reduceat(n, heads),
    )


def session_changes(added: DataFrame, sessions: DataFrame, version: int, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The changes that the sessions of new events, ``added``, bring to stored ``sessions``.

    Both need ``userId, category, sessionStartTime, sessionEndTime, events``. Output columns:
    ``userId, category, sessionId, sessionStartTime, sessionEndTime, events,
    duration, version, deleted``. For a session id, the change with the highest
    ``version`` is its current state; ``deleted`` marks a session that a late
    event merged into another one.
    """
    columns = ["userId", "category", "sessionStartTime", "sessionEndTime", "events"]
    own = F.struct("sessionStartTime", "sessionEndTime", "events")
    parts = sessions.select(*columns, own.alias("stored")).unionByName(added.select(*columns), allowMissingColumns=True)
    absorbed = F.when(F.col("stored.sessionStartTime") != F.col("sessionStartTime"), F.col("stored"))
    joined = (
        session_bounds(parts, gap_seconds)
        .groupBy("userId", "category", "seq", "sessionStartTime", "sessionEndTime")
        .agg(F.sum("events").alias("events"), F.count_if(F.col("stored").isNull()).alias("new"), F.collect_list(absorbed).alias("absorbed"))
        .where(F.col("new") > 0)
    )
    upsert = F.struct("sessionStartTime", "sessionEndTime", "events", F.lit(False).alias("deleted"))
    deletes = F.transform("absorbed", lambda s: F.struct(s.sessionStartTime, s.sessionEndTime, s.events, F.lit(True).alias("deleted")))
    return joined.select("userId", "category", F.inline(F.concat(F.array(upsert), deletes))).select(
        "userId",
        "category",
        session_id("userId", "category", "sessionStartTime").alias("sessionId"),
        "sessionStartTime",
        "sessionEndTime",
        "events",
        (F.unix_seconds("sessionEndTime") - F.unix_seconds("sessionStartTime")).alias("duration"),
        F.lit(version).cast("long").alias("version"),
        "deleted",
    )


def start_session_log(
    stream: DataFrame,
    log_path: str,
    checkpoint: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing the session changes of ``stream`` to a log in the folder ``log_path``.

    With ``available_now`` the query processes what the source holds and stops;
    otherwise it keeps running. A restart with the same ``checkpoint`` resumes
    where the last committed micro-batch ended.
    """
    commit(stream.sparkSession, log_path)  # the list exists from the start, also for a stream without rows

    def add(events: DataFrame, number: int) -> None:
        spark = events.sparkSession
        before = commits(spark, log_path)
        if before and before[-1].number >= number:  # committed just before a stop
            return
        # Ids follow from key and start, and are made for the changes, so they are not kept here.
        added = session_table(events, gap_seconds).drop("sessionId", "duration", "seq").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = _within_reach(read_parts(spark, log_path, "changes", _LOG, before), added, gap_seconds)
            _add_changes(session_changes(added, _latest(touched), number + 1, gap_seconds), log_path, number, whole=False)
        finally:
            added.unpersist()

    writer = stream.select("userId", "category", "eventTime").writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _within_reach(changes: DataFrame, added: DataFrame, gap_seconds: int) -> DataFrame:
    """The changes of stored sessions that lie near enough to the time of new ones to join them.

    A session only ever grows, so its last change is among them if any is.
    """
    first, last = added.agg(F.min(F.unix_micros("sessionStartTime")), F.max(F.unix_micros("sessionEndTime"))).first()
    if first is None:
        return changes.where(F.col("sessionStartTime").isNull())
    reach = (gap_seconds + 1) * 1_000_000
    near = (F.col("sessionEndTime") >= F.timestamp_micros(F.lit(first - reach))) & (F.col("sessionStartTime") <= F.timestamp_micros(F.lit(last + reach)))
    return changes.where(F.col("sessionStartTime").isNull() | near)


def _add_changes(changes: DataFrame, log_path: str, number: int, whole: bool) -> None:
    part = uuid.uuid4().hex
    changes.write.parquet(f"{log_path}/changes/part={part}")
    commit(changes.sparkSession, log_path, (number, part, None, whole))


def read_session_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The session changes since the log was last compacted, and the sessions as they were then."""
    return read_parts(spark, log_path, "changes", _LOG, commits(spark, log_path))


def compact_session_log(spark: SparkSession, log_path: str) -> None:
    """Shrink the log to the current sessions. Run it while no stream writes to the log.

    Later changes of a key have higher versions, so deleted sessions need not be kept.
    """
    parts = commits(spark, log_path)
    if parts:
        _add_changes(_latest(read_parts(spark, log_path, "changes", _LOG, parts)), log_path, parts[-1].number, whole=True)


def start_event_log(
    stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start copying the raw events of ``stream`` to an append-only Parquet log."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest(changes: DataFrame) -> DataFrame:
    """The last change of each session that is not deleted."""
    columns = [name for name in changes.columns if name != "sessionId"]
    latest = changes.groupBy("sessionId").agg(F.max_by(F.struct(*columns), "version").alias("c"))
    return latest.where(~F.col("c.deleted")).select(*[name if name == "sessionId" else f"c.{name}" for name in changes.columns])


def current_sessions(changes: DataFrame) -> DataFrame:
    """The live sessions in a change log: per session id the change with the highest
    version, deleted sessions dropped. Columns: ``userId, category, sessionId,
    sessionStartTime, sessionEndTime, events, duration``."""
    return _latest(changes).drop("version", "deleted")


def tag_events(
    events: DataFrame, sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Tag every event with its session: all event columns, then ``sessionId``,
    ``sessionStartTime`` and ``sessionEndTime``.

    ``sessions`` are whole-second gap sessions of the same events (as
    :func:`current_sessions` gives). A key's sessions are more than
    ``gap_seconds`` apart, so a bucket of ``gap_seconds`` whole seconds overlaps at
    most one of them: each session is listed under every bucket it covers and each
    event is joined on ``(userId, category, bucket)`` to exactly its own session.
    The join is a plain equi-join with no pair blow-up, and a busy key is spread
    over all its buckets. Null-time events need no join: their session id follows
    from the key alone and their bounds are null.
    """
    width = max(int(gap_seconds), 1)
    timed = sessions.where(F.col("sessionStartTime").isNotNull())
    by_bucket = timed.select(
        *encode_key("userId"),
        *encode_key("category"),
        F.explode(
            F.sequence(
                F.floor(F.unix_seconds("sessionStartTime") / width),
                F.floor(F.unix_seconds("sessionEndTime") / width),
            )
        ).alias("bucket"),
        F.lit(0).alias("spread"),
        "sessionId",
        "sessionStartTime",
        "sessionEndTime",
    )
    enc = events.select(
        "*",
        *encode_key("userId"),
        *encode_key("category"),
        F.floor(F.unix_seconds("eventTime") / width).alias("bucket"),
        null_spread("eventTime").alias("spread"),
    )
    joined = enc.join(by_bucket, on=[*KEYS, "bucket", "spread"], how="left")
    null_id = hex_id("userId", "category", F.lit(None).cast("long"))
    return joined.select(
        *events.columns,
        F.when(F.col("eventTime").isNull(), null_id)
        .otherwise(F.col("sessionId"))
        .alias("sessionId"),
        "sessionStartTime",
        "sessionEndTime",
    )


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet log written by the file sink; only committed files are seen."""
    return spark.read.schema(schema).parquet(path)
