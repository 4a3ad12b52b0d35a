"""Products that shoppers left in the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.click_paths import event_kind


def abandoned_carts(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Products put into a cart and neither bought nor removed since.

    Columns: ``userId, product``; ``addedTime`` and ``lastAddedTime``, the first and last time
    it was added since it last left the cart; and ``lastSeenTime``, the shopper's latest click on
    anything. A product leaves the cart when it is removed or bought, and stays out if it is
    added at that same instant. Event types are compared without outer spaces and letter case,
    ``_`` being a space. Rows without a user, product or time are left out.
    """
    whole = F.col("userId").isNotNull() & F.col("product").isNotNull() & F.col("eventTime").isNotNull()
    clicks = events.where(whole).select("userId", "product", "eventTime", event_kind("eventType").alias("kind"))
    out = clicks.where("kind = 'remove from cart'").drop("kind").unionByName(purchases.where(whole).select("userId", "product", "eventTime"))
    left = out.groupBy("userId", "product").agg(F.max("eventTime").alias("leftTime"))
    added = clicks.where("kind = 'add to cart'").select("userId", "product", "eventTime").distinct()
    carts = (
        added.join(left, ["userId", "product"], "left")
        .where(F.col("leftTime").isNull() | (F.col("eventTime") > F.col("leftTime")))
        .groupBy("userId", "product")
        .agg(F.min("eventTime").alias("addedTime"), F.max("eventTime").alias("lastAddedTime"))
    )
    seen = events.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.max("eventTime").alias("lastSeenTime"))
    return carts.join(seen, "userId").select("userId", "product", "addedTime", "lastAddedTime", "lastSeenTime")
