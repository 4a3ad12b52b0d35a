"""DuckDB SQL that states the sessions without double submits row by row."""

from clickpath.operators.sessions_sql import tagged_ctes

DEDUPLICATED_SESSIONIZE_SQL = f"""
WITH plain AS (
    WITH {tagged_ctes("shop_events", 1_000_000, 300)}
    SELECT userId, category, product, eventTime, eventType, sessionId AS plainSessionId,
           sessionStartTime AS plainSessionStartTime, sessionEndTime AS plainSessionEndTime
    FROM tagged
), kept AS (
    SELECT * FROM plain WHERE eventTime IS NULL
    UNION ALL
    SELECT * FROM (SELECT DISTINCT * FROM plain WHERE eventTime IS NOT NULL) p
    WHERE NOT EXISTS (
        SELECT 1 FROM shop_events s
        WHERE s.userId IS NOT DISTINCT FROM p.userId AND s.category IS NOT DISTINCT FROM p.category
          AND s.product IS NOT DISTINCT FROM p.product AND s.eventType IS NOT DISTINCT FROM p.eventType
          AND epoch_us(p.eventTime) - epoch_us(s.eventTime) BETWEEN 1 AND 1000000)
), {tagged_ctes("kept", 1_000_000, 300)}
SELECT userId, category, product, eventTime, eventType, sessionId, sessionStartTime, sessionEndTime,
       plainSessionId, plainSessionStartTime, plainSessionEndTime
FROM tagged
"""
