"""DuckDB SQL that states crawlers, return times, carts and near-equal names row by row."""

from clickpath.operators.sessions_sql import session_ctes

CRAWLERS_SQL = """
WITH g AS (
    SELECT userId, epoch_us(eventTime - lag(eventTime) OVER (PARTITION BY userId ORDER BY eventTime)) / 1e6 AS gap
    FROM shop_events WHERE userId IS NOT NULL AND eventTime IS NOT NULL
), u AS (
    SELECT userId, count(gap) AS gaps, CASE WHEN max(gap) = 0 THEN 0 ELSE stddev_pop(gap) / avg(gap) END AS unevenness
    FROM g GROUP BY userId HAVING count(gap) >= 100
), s AS (
    SELECT *, ((SELECT median(unevenness) FROM u) - unevenness) / (1.4826 * nullif(
        (SELECT median(abs(unevenness - (SELECT median(unevenness) FROM u))) FROM u), 0)) AS score
    FROM u
)
SELECT *, coalesce(score > 3.5, false) AS crawler FROM s"""

SHOPPER_RETURN_TIMES_SQL = f"""
WITH {session_ctes("shop_events", 1_000_000, 300, keep_null_times=False)}, waits AS (
    SELECT category, s_end, lead(s_start) OVER (PARTITION BY userId, category ORDER BY s_start) AS back
    FROM sessions WHERE userId IS NOT NULL
), lengths AS (
    SELECT category, back IS NOT NULL AS returned,
           (epoch_us(coalesce(back, (SELECT max(eventTime) FROM shop_events))) - epoch_us(s_end)) // 86400000000 AS day
    FROM waits
), days AS (
    SELECT category, day, count(*) AS returned FROM lengths WHERE returned GROUP BY category, day
), risks AS (
    SELECT d.category, d.day, count(*) AS waiting, any_value(d.returned) AS returned
    FROM days d JOIN lengths l ON l.category IS NOT DISTINCT FROM d.category AND l.day >= d.day
    GROUP BY d.category, d.day
)
SELECT category, day::INT AS day, waiting, returned,
       (SELECT product(1 - b.returned / b.waiting) FROM risks b
        WHERE b.category IS NOT DISTINCT FROM a.category AND b.day <= a.day) AS notReturned
FROM risks a"""

ABANDONED_CARTS_SQL = """
WITH e AS (
    SELECT userId, product, eventTime, lower(trim(replace(eventType, '_', ' '), ' ')) AS kind FROM shop_events
), out AS (
    SELECT userId, product, eventTime FROM e WHERE kind = 'remove from cart'
    UNION ALL SELECT userId, product, eventTime FROM purchase_events
)
SELECT userId, product, min(eventTime) AS addedTime, max(eventTime) AS lastAddedTime,
       (SELECT max(s.eventTime) FROM shop_events s WHERE s.userId = e.userId) AS lastSeenTime
FROM e WHERE kind = 'add to cart' AND userId IS NOT NULL AND product IS NOT NULL AND eventTime IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM out WHERE out.userId = e.userId AND out.product = e.product AND out.eventTime >= e.eventTime)
GROUP BY userId, product"""

NEAR_EQUAL_PRODUCT_NAMES_SQL = """
WITH n AS (
    SELECT product, lower(nfc_normalize(product)) AS form, count(*) AS clicks
    FROM shop_events WHERE product IS NOT NULL GROUP BY product
), p AS (
    SELECT product, clicks, CASE WHEN length(form) < 3 THEN [form]
        ELSE list_distinct([substring(form, i, 3) FOR i IN range(1, length(form) - 1)]) END AS parts
    FROM n
), pairs AS (
    SELECT a.product, b.product AS otherProduct, len(list_intersect(a.parts, b.parts)) AS common,
           len(a.parts) + len(b.parts) AS total, a.clicks, b.clicks AS otherClicks
    FROM p a JOIN p b ON a.product < b.product
)
SELECT product, otherProduct, common / (total - common) AS similarity, clicks, otherClicks
FROM pairs WHERE common / (total - common) >= 0.6"""
