"""DuckDB SQL that states which products are clicked together."""

from clickpath.operators.sessions_sql import tagged_ctes

CO_VIEWED_PRODUCTS_SQL = f"""
WITH {tagged_ctes("shop_events", 1_000_000, 300)}, seen AS (
    SELECT DISTINCT sessionId, product FROM tagged WHERE product IS NOT NULL
), counts AS (
    SELECT a.product, b.product AS otherProduct, count(*) AS sessions
    FROM seen a JOIN seen b ON a.sessionId = b.sessionId AND a.product <> b.product GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY product ORDER BY sessions DESC, otherProduct)::INT AS rank
FROM counts QUALIFY rank <= 10
"""
