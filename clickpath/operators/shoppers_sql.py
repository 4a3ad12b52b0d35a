"""DuckDB SQL that states the results of the shopper reports row by row."""

PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS r FROM purchase_events)
SELECT p.purchaseId, p.userId, p.product, p.eventTime AS purchaseTime,
       count(s.eventTime) AS clicks, min(s.eventTime) AS firstClickTime, max(s.eventTime) AS lastClickTime
FROM p LEFT JOIN shop_events s
  ON s.userId = p.userId AND s.product = p.product AND s.eventTime <= p.eventTime
GROUP BY p.r, p.purchaseId, p.userId, p.product, p.eventTime
"""

SESSION_EVENT_FUNNEL_SQL = """
WITH e AS (
    SELECT userId, category, eventTime AS t, epoch_us(eventTime) // 1000000 AS s,
           lower(trim(replace(eventType, '_', ' '), ' ')) AS kind
    FROM (SELECT userId, category, eventTime, eventType FROM shop_events
          UNION ALL SELECT userId, category, eventTime, eventType FROM purchase_events)
), gaps AS (
    SELECT *, s - lag(s) OVER (PARTITION BY userId, category, t IS NULL ORDER BY t) > 300 AS opens FROM e
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userId, category, t IS NULL ORDER BY t) AS no FROM gaps
), sessions AS (
    SELECT *, dense_rank() OVER (ORDER BY userId, category, t IS NULL, no) AS g FROM numbered
), v AS (
    SELECT g, min(t) AS v0 FROM sessions WHERE kind = 'page view' AND t IS NOT NULL GROUP BY g
), c AS (
    SELECT g, min(t) AS c0 FROM sessions JOIN v USING (g) WHERE kind = 'add to cart' AND t >= v0 GROUP BY g
), p AS (
    SELECT DISTINCT g, 1 AS p0 FROM sessions JOIN c USING (g) WHERE kind = 'purchase' AND t >= c0
)
SELECT category, count(*) AS sessions, count(v0) AS viewed, count(c0) AS carted, count(p0) AS purchased
FROM (SELECT DISTINCT category, g FROM sessions) LEFT JOIN v USING (g) LEFT JOIN c USING (g) LEFT JOIN p USING (g)
GROUP BY category
"""

WEEKLY_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT userId, date_trunc('week', eventTime AT TIME ZONE 'UTC')::DATE AS week
    FROM shop_events WHERE eventTime IS NOT NULL
), cohorts AS (
    SELECT week, min(week) OVER (PARTITION BY userId) AS cohortWeek FROM active
)
SELECT cohortWeek, ((week - cohortWeek) // 7)::INT AS weeksLater, count(*) AS users
FROM cohorts GROUP BY ALL
"""

CATEGORY_SPELLING_REPORT_SQL = """
WITH c AS (
    SELECT category, trim(lower(nfc_normalize(category)), ' ') AS canonicalCategory, count(*) AS rows
    FROM shop_events GROUP BY category
)
SELECT category, canonicalCategory, rows, (sum(rows) OVER (PARTITION BY canonicalCategory))::BIGINT AS canonicalRows
FROM c
"""
