"""DuckDB SQL that states the engagement reports plainly, for checking the Spark plans.

Each constant is a complete query over a view ``shop_events``.
"""

from __future__ import annotations

from clickpath.operators.sessions_sql import SESSION_DURATIONS_SQL, session_ctes

_BUCKET = """CASE WHEN duration < 60 THEN 'less than 1 min'
                 WHEN duration BETWEEN 60 AND 300 THEN '1 to 5 mins'
                 ELSE 'more than 5 mins' END"""

#: Exact, interpolated median of whole-second session lengths per category.
MEDIAN_SESSION_DURATION_SQL = f"""
SELECT category, quantile_cont(duration, 0.5)::DOUBLE AS medDuration
FROM ({SESSION_DURATIONS_SQL}) GROUP BY category"""

#: First-to-last span of each (user, category) pair in whole seconds.
USER_CATEGORY_SPANS_SQL = """
SELECT category, userId,
       epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS duration
FROM shop_events GROUP BY category, userId"""

#: Users per category and span bucket.
USER_DURATION_BUCKETS_SQL = f"""
SELECT category, {_BUCKET} AS userCategory, count(*) AS cnt
FROM ({USER_CATEGORY_SPANS_SQL}) GROUP BY ALL"""

#: Users per category and bucket of summed session lengths.
USER_SESSION_TIME_BUCKETS_SQL = (
    "WITH"
    + session_ctes("shop_events", 1_000_000, 300)
    + f""",
    per_user AS (
        SELECT category, userId,
               sum(epoch_us(s_end) // 1000000 - epoch_us(s_start) // 1000000) AS duration
        FROM sessions GROUP BY category, userId
    )
SELECT category, {_BUCKET} AS userCategory, count(*) AS cnt
FROM per_user GROUP BY ALL"""
)
