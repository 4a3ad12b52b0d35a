"""DuckDB SQL that states the product reports plainly, for checking the Spark plans.

Each constant is a complete query over a view ``shop_events``; visits are found
with one window over each user's whole history.
"""

from __future__ import annotations

_VISITS_CTE = """
    ordered AS (
        SELECT *,
               lag(product) OVER w AS prev_product,
               row_number() OVER w AS rn
        FROM shop_events
        WINDOW w AS (PARTITION BY userId ORDER BY eventTime NULLS FIRST, product NULLS FIRST)
    ),
    starts AS (
        SELECT *,
               CASE WHEN rn = 1 OR prev_product IS NULL
                         OR (product IS NOT NULL AND prev_product <> product)
                    THEN 1 ELSE 0 END AS st
        FROM ordered
    ),
    numbered AS (
        SELECT *, sum(st) OVER (PARTITION BY userId ORDER BY eventTime NULLS FIRST
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visitNo
        FROM starts
    ),
    visits AS (
        SELECT userId, category, product,
               md5(json_object('k0', userId, 'k1', category, 'k2', product,
                               'k3', visitNo::BIGINT)::VARCHAR) AS sessionId,
               epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000
                 AS duration
        FROM numbered GROUP BY userId, visitNo, category, product
    ),
    dwell AS (
        SELECT userId, category, product, sum(duration)::BIGINT AS totalDuration
        FROM visits GROUP BY userId, category, product
    )"""

#: One row per product visit.
PRODUCT_VISITS_SQL = "WITH" + _VISITS_CTE + "\nSELECT * FROM visits"

#: Visit time per (user, category, product).
PRODUCT_DWELL_SQL = "WITH" + _VISITS_CTE + "\nSELECT * FROM dwell"

#: Ten largest per-user dwell totals per category, ties kept, user dropped.
TOP_PRODUCTS_SQL = (
    "WITH"
    + _VISITS_CTE
    + """
SELECT category, product, totalDuration, rnk::INTEGER AS rank
FROM (SELECT *, rank() OVER (PARTITION BY category ORDER BY totalDuration DESC NULLS LAST) AS rnk
      FROM dwell)
WHERE rnk <= 10"""
)

#: Ten products per category with the most dwell time over all users, ties kept.
TOP_PRODUCTS_ALL_USERS_SQL = (
    "WITH"
    + _VISITS_CTE
    + """,
    totals AS (
        SELECT category, product, sum(totalDuration)::BIGINT AS totalDuration
        FROM dwell GROUP BY category, product
    )
SELECT category, product, totalDuration, rnk::INTEGER AS rank
FROM (SELECT *, rank() OVER (PARTITION BY category ORDER BY totalDuration DESC NULLS LAST) AS rnk
      FROM totals)
WHERE rnk <= 10"""
)
