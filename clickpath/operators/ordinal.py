"""A SQL-callable aggregate that labels clicks with their session's ordinal.

``session_ordinal(millis)`` is a vectorised aggregate of event times in epoch
milliseconds that works on Arrow arrays directly, for use over a window::

    session_ordinal(unix_millis(eventTime))
      OVER (PARTITION BY userId, category ORDER BY eventTime)

Taking epoch milliseconds rather than timestamps keeps gaps independent of the
session time zone, whose daylight-saving shifts would otherwise reach Python.

With the default running frame it sees a key's events up to and including the
current instant and returns the ordinal of the current event's session: sessions
are formed on millisecond gaps (a gap above the threshold opens one), numbered 1,
2, 3 in time order; a key's null-time events form one session numbered 1 and its
timed sessions follow from 2. Equal times share an ordinal.

The aggregate re-reads its whole frame for every row, so over all clicks of a key its
cost would grow with their square, and a hot key would sit in one task.
:func:`session_ordinals_sql` therefore feeds it one row per session, in windows per key and
30-day chunk, and adds the sessions of the key's earlier chunks. Each click then meets the
ordinal of its session by key and stretch of time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from clickpath.operators.sessions import join_stretches, session_table, time_stretch
from clickpath.schema import SESSION_GAP_SECONDS

#: Name under which the aggregate is registered for SQL.
SESSION_ORDINAL_NAME = "session_ordinal"


def session_ordinal_udaf(gap_millis: int = SESSION_GAP_SECONDS * 1000):
    """Build the session-ordinal aggregate for a gap threshold in milliseconds."""

    # An Arrow aggregate rather than a pandas one: Spark calls it once per row of a
    # growing frame, and slicing an Arrow array for each call costs far less than
    # slicing a pandas Series, as does skipping pandas for every window partition.
    @arrow_udf("long")
    def session_ordinal(millis: pa.Array) -> int:
        has_null = 1 if millis.null_count else 0
        values = (millis.drop_null() if has_null else millis).to_numpy()
        if values.size == 0:
            return has_null
        return has_null + 1 + int(np.count_nonzero(np.diff(values) > gap_millis))

    return session_ordinal


def register_session_ordinal(
    spark: SparkSession, gap_millis: int = SESSION_GAP_SECONDS * 1000
) -> str:
    """Register the aggregate for SQL and return its name."""
    spark.udf.register(SESSION_ORDINAL_NAME, session_ordinal_udaf(gap_millis))
    return SESSION_ORDINAL_NAME


#: Width of the chunks the aggregate runs over, in milliseconds: 30 days. Every chunk of
#: a key is one window partition, which costs a fixed amount on the Python side, while a
#: frame's cost grows with the chunk's sessions, at most some 8,640 in 30 days.
CHUNK_MILLIS = 30 * 86_400_000


def session_ordinals_sql(
    spark: SparkSession,
    events: DataFrame,
    gap_millis: int = SESSION_GAP_SECONDS * 1000,
    chunk_millis: int = CHUNK_MILLIS,
) -> DataFrame:
    """Every event with its ``sessionOrdinal``, computed in SQL with the registered aggregate.

    Columns: ``userId, category, product, eventTime, eventType, sessionOrdinal``.

    Within a chunk the aggregate numbers the sessions by their first instants; a chunk's only
    session is its first, so most keys cost no call to Python. The key's
    sessions in earlier chunks, and the one of its null-time events, are counted before them.
    Null-time events all have ordinal 1. Events are shuffled once, to the row of their session
    for their stretch of time: a session has events in every stretch from its first to its last.
    """
    name = register_session_ordinal(spark, gap_millis)
    unit = "gap in millis"
    # The Python step costs CPU, not bytes; a fixed partition count keeps adaptive
    # execution from folding its small input into a few tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = spark.sql(
        f"""
        WITH chunked AS (
            SELECT /*+ REPARTITION({parts}, userId, category) */
                   userId, category, sessionStartTime, sessionEndTime, unix_millis(sessionStartTime) AS ms,
                   floor(unix_millis(sessionStartTime) / {int(chunk_millis)}) AS chunk
            FROM {{sessions}}
        ),
        counted AS (
            SELECT *, count(*) OVER (PARTITION BY userId, category ORDER BY chunk NULLS FIRST
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sessions_before,
                   count(*) OVER (PARTITION BY userId, category, chunk) AS chunk_sessions
            FROM chunked
        )
        SELECT userId, category, sessionStartTime, sessionEndTime, sessions_before,
               {name}(ms) OVER (PARTITION BY userId, category, chunk ORDER BY sessionStartTime) AS local_ordinal
        FROM counted
        WHERE sessionStartTime IS NOT NULL AND chunk_sessions > 1
        UNION ALL
        SELECT userId, category, sessionStartTime, sessionEndTime, sessions_before, 1
        FROM counted
        WHERE sessionStartTime IS NOT NULL AND chunk_sessions = 1
        """,
        sessions=session_table(events, gap_millis, unit),
    )
    first, last = (time_stretch(name, gap_millis, unit) for name in ("sessionStartTime", "sessionEndTime"))
    ordinal = (F.col("sessions_before") + F.col("local_ordinal")).alias("sessionOrdinal")
    stretches = numbered.select("userId", "category", ordinal, F.explode(F.sequence(first, last)).alias("stretch"))
    clicks = events.select("userId", "category", "product", "eventTime", "eventType")
    timed = join_stretches(clicks, stretches, ["sessionOrdinal"], gap_millis, unit)
    return timed.union(clicks.where(F.col("eventTime").isNull()).select("*", F.lit(1).cast("long")))
