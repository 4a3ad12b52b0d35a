"""DuckDB SQL that states the session queries row by row, for checking the Spark plans.

Each constant is a complete query over a view ``shop_events`` with the
event columns. It is written the plain way, one window over each
``(userId, category)`` key, so that it shares no plan with the Spark operators it
checks. Join conditions use ``IS NOT DISTINCT FROM`` because null is an ordinary key.
"""

from __future__ import annotations


def session_ctes(table: str, per_unit_us: int, gap_units: int, keep_null_times: bool = True) -> str:
    """CTEs ``e`` (events with their time unit ``t``), ``numbered`` (distinct marks
    with their session ordinal ``seq``) and ``sessions`` (one row per session; the
    null-time session has ``seq = 0``)."""
    null_sessions = (
        """
        UNION ALL
        SELECT userId, category, 0 AS seq, NULL::TIMESTAMPTZ AS s_start,
               NULL::TIMESTAMPTZ AS s_end, count(*) AS events
        FROM e WHERE t IS NULL GROUP BY userId, category"""
        if keep_null_times
        else ""
    )
    return f"""
    e AS (
        SELECT *, epoch_us(eventTime) // {per_unit_us} AS t FROM {table}
    ),
    marks AS (
        SELECT userId, category, t, min(eventTime) AS lo, max(eventTime) AS hi, count(*) AS n
        FROM e WHERE t IS NOT NULL GROUP BY userId, category, t
    ),
    opened AS (
        SELECT *,
               CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > {gap_units}
                    THEN 1 ELSE 0 END AS opens
        FROM marks WINDOW w AS (PARTITION BY userId, category ORDER BY t)
    ),
    numbered AS (
        SELECT *, sum(opens) OVER (PARTITION BY userId, category ORDER BY t
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
        FROM opened
    ),
    sessions AS (
        SELECT userId, category, seq, min(lo) AS s_start, max(hi) AS s_end, sum(n) AS events
        FROM numbered GROUP BY userId, category, seq{null_sessions}
    ),
    ided AS (
        SELECT *, md5(json_object('k0', userId, 'k1', category, 'k2', epoch_us(s_start))::VARCHAR)
                  AS sessionId
        FROM sessions
    )"""


def tagged_ctes(table: str, per_unit_us: int, gap_units: int) -> str:
    """CTE ``tagged``: every event with its session's id, bounds and ordinal."""
    return (
        session_ctes(table, per_unit_us, gap_units)
        + """,
    tagged AS (
        SELECT e.*, ided.sessionId, ided.s_start AS sessionStartTime,
               ided.s_end AS sessionEndTime, ided.seq
        FROM e
        LEFT JOIN numbered m
          ON e.userId IS NOT DISTINCT FROM m.userId
         AND e.category IS NOT DISTINCT FROM m.category AND e.t = m.t
        JOIN ided
          ON e.userId IS NOT DISTINCT FROM ided.userId
         AND e.category IS NOT DISTINCT FROM ided.category
         AND coalesce(m.seq, 0) = ided.seq
    )"""
    )


_SECOND = 1_000_000
_MILLI = 1_000

#: Every event with its whole-second inactivity session (gap above 300 s splits).
SESSIONIZE_SQL = (
    "WITH"
    + tagged_ctes("shop_events", _SECOND, 300)
    + """
SELECT userId, category, product, eventTime, eventType,
       sessionId, sessionStartTime, sessionEndTime
FROM tagged ORDER BY eventTime NULLS FIRST"""
)

#: Every event with its millisecond inactivity session, input columns first.
SESSIONIZE_MILLIS_SQL = (
    "WITH"
    + tagged_ctes("shop_events", _MILLI, 300_000)
    + """
SELECT category, product, userId, eventTime, eventType,
       sessionId, sessionStartTime, sessionEndTime
FROM tagged ORDER BY eventTime NULLS FIRST"""
)

#: Every event with the ordinal of its millisecond session within its key; a key's
#: null-time rows are session 1 and its timed sessions follow.
SESSION_ORDINAL_SQL = (
    "WITH"
    + tagged_ctes("shop_events", _MILLI, 300_000)
    + """,
    has_null AS (
        SELECT userId, category, max(CASE WHEN t IS NULL THEN 1 ELSE 0 END) AS h
        FROM e GROUP BY userId, category
    )
SELECT tagged.userId, tagged.category, product, eventTime, eventType,
       (seq + h)::BIGINT AS sessionOrdinal
FROM tagged JOIN has_null
  ON tagged.userId IS NOT DISTINCT FROM has_null.userId
 AND tagged.category IS NOT DISTINCT FROM has_null.category
 WHERE seq > 0 OR h = 1"""
)

#: Previous event time and whole-second gap of every event within its key.
EVENT_GAPS_SQL = """
SELECT userId, category, product, eventTime, eventType, prev AS prevEventTime,
       epoch_us(eventTime) // 1000000 - epoch_us(prev) // 1000000 AS timeDiff
FROM (
    SELECT *, lag(eventTime) OVER (
        PARTITION BY userId, category
        ORDER BY eventTime NULLS FIRST, product NULLS FIRST, eventType NULLS FIRST) AS prev
    FROM shop_events
)"""

#: Length of every whole-second session.
SESSION_DURATIONS_SQL = (
    "WITH"
    + session_ctes("shop_events", _SECOND, 300)
    + """
SELECT category, sessionId,
       epoch_us(s_end) // 1000000 - epoch_us(s_start) // 1000000 AS duration
FROM ided"""
)


def session_summaries_sql(table: str = "shop_events") -> str:
    """One row per whole-second session of ``table`` with bounds, events and length."""
    return (
        "WITH"
        + session_ctes(table, _SECOND, 300)
        + """
SELECT userId, category, sessionId, s_start AS sessionStartTime, s_end AS sessionEndTime,
       events::BIGINT AS events,
       epoch_us(s_end) // 1000000 - epoch_us(s_start) // 1000000 AS duration
FROM ided"""
    )


#: One summary row per whole-second session.
SESSION_SUMMARIES_SQL = session_summaries_sql()

#: Per category: sessions, distinct users (null counted once) and events.
CATEGORY_SESSION_COUNTS_SQL = (
    "WITH"
    + session_ctes("shop_events", _SECOND, 300)
    + """
SELECT category, count(*) AS sessions,
       count(DISTINCT userId) + max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END) AS users,
       sum(events)::BIGINT AS events
FROM ided GROUP BY category"""
)

#: Session windows at microsecond precision; a window ends 300 s after its last event.
SESSION_WINDOWS_SQL = (
    "WITH"
    + session_ctes("shop_events", 1, 300_000_000, keep_null_times=False)
    + """
SELECT userId, category, s_start AS windowStart,
       s_end + INTERVAL 300 SECOND AS windowEnd, events::BIGINT AS events
FROM sessions"""
)
