"""Products that shoppers look at together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.sessions import tag_sessions
from clickpath.schema import SESSION_GAP_SECONDS, TOP_N


def co_viewed_products(events: DataFrame, n: int = TOP_N, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """For each product the ``n`` others most often clicked in the same session.

    Columns: ``product, otherProduct, sessions, rank``. ``sessions`` counts the sessions with
    a click on both; equal counts rank by name. Clicks without a product are left out.

    A session lies in one category, so its distinct products, and with them the pairs it
    adds, are bounded by that category's range and not by its clicks. Pairs are counted
    before the shuffle, each once, and then read in both directions.
    """
    seen = tag_sessions(events, gap_seconds).where(F.col("product").isNotNull()).select("sessionId", "product").distinct()
    others = seen.withColumnRenamed("product", "otherProduct")
    pairs = seen.join(others, "sessionId").where(F.col("product") < F.col("otherProduct"))
    counts = pairs.groupBy("product", "otherProduct").agg(F.count("*").alias("sessions"))
    a, b = F.col("product"), F.col("otherProduct")
    both = F.array(F.struct(a.alias("product"), b.alias("otherProduct")), F.struct(b.alias("product"), a.alias("otherProduct")))
    ranked = Window.partitionBy("product").orderBy(F.desc("sessions"), "otherProduct")
    return counts.select(F.inline(both), "sessions").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)
