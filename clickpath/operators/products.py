"""Product visits, dwell time and per-category product rankings.

A product visit is a run of one user's consecutive clicks on one product, across
categories and with no timeout. A user's rows are ordered by ``eventTime`` and
then ``product`` (nulls first, text by code point); null times come first and are
tied with each other. A row starts a visit when it is the user's first row, when
the previous row's product is null, or when both products are non-null and differ;
a null product after a non-null one starts none. A row's visit number counts the
starts among the user's rows whose time is not after its own, ties included, so
tied rows share a number. Visit rows are then grouped per
``(userId, visit number, category, product)`` and last from their first to their
last click in whole seconds, so the time until the next product is credited to
nobody.

Plan: rows are shuffled once, by user and time chunk (an hour by default), and numbered
within their chunk. The last
row of each chunk and the running count of starts are carried across chunk borders by a
window over the per-chunk summary, which holds at most one row per active chunk of a
user. No task ever sees a whole user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import decode_key, encode_key, hex_id, key_cols, sort_partitions
from clickpath.schema import TOP_N

USER = key_cols("userId")

#: Chunk key of null-time rows: below every real chunk number, so they sort first.
_NULL_CHUNK = -(2**63)
CHUNK_SECONDS = 3_600


def _clicks(events: DataFrame, chunk_seconds: int) -> DataFrame:
    """Rows of ``(user, eventTime, product, category)`` that each stand for ``cnt`` equal clicks, partitioned by user and chunk."""
    columns = [*encode_key("userId"), "eventTime", "product", "category"]
    chunk = F.floor(F.unix_seconds("eventTime") / chunk_seconds)
    # All null times of a user share a chunk, so equal rows are counted before they get there.
    untimed = events.where(F.col("eventTime").isNull()).select(*columns).groupBy(*USER, "eventTime", "product", "category").agg(F.count(F.lit(1)).alias("cnt"))
    timed = events.where(F.col("eventTime").isNotNull()).select(*columns, F.lit(1).cast("long").alias("cnt"))
    return timed.union(untimed).withColumn("chunk", F.coalesce(chunk, F.lit(_NULL_CHUNK))).repartition(sort_partitions(events), *USER, "chunk")


def _visit_numbers(events: DataFrame, chunk_seconds: int) -> DataFrame:
    """Rows of ``(user, chunk, eventTime, product, category)`` with their visit number.

    ``open`` marks the visits that can have clicks in other chunks too.
    """
    in_chunk = Window.partitionBy(*USER, "chunk").orderBy("eventTime", "product", "category")
    # Starts among the cnt copies of a row: the first copy depends on the row
    # before it; later copies follow an equal product, so only null products
    # start again. Whether a chunk's first row starts a visit is found further down.
    has_prev = F.lag(F.lit(True)).over(in_chunk).isNotNull()
    clicks = _clicks(events, chunk_seconds).withColumns({"has_prev": has_prev, "prev_p": F.lag("product").over(in_chunk)})
    starts = F.when(F.col("has_prev"), _starts(F.lit(True), F.col("prev_p"), F.col("product"), F.col("cnt"))).otherwise(F.lit(0))
    clicks = clicks.withColumn("starts", starts)

    first = ~F.col("has_prev")
    summary = clicks.groupBy(*USER, "chunk").agg(
        F.max(F.when(first, F.col("product"))).alias("first_p"),
        F.max(F.when(first, F.col("cnt"))).alias("first_cnt"),
        F.max(F.struct("eventTime", "product")).alias("last_row"),
        F.sum("starts").alias("rest_starts"),
    )
    by_user = Window.partitionBy(*USER).orderBy("chunk")
    summary = summary.select(*USER, "chunk", "first_p", "first_cnt", F.col("last_row.product").alias("last_p"), "rest_starts")
    first_starts = _starts(F.lag(F.lit(True)).over(by_user).isNotNull(), F.lag("last_p").over(by_user), F.col("first_p"), F.col("first_cnt"))
    so_far = F.sum(F.col("first_starts") + F.col("rest_starts")).over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summary = summary.withColumn("first_starts", first_starts).select(
        *USER, "chunk", (so_far - F.col("rest_starts")).alias("starts_before"), (so_far - F.col("rest_starts") - F.col("first_starts")).alias("old_no"), so_far.alias("last_no")
    )

    # RANGE frame on eventTime alone: tied rows see each other's starts.
    peers = Window.partitionBy(*USER, "chunk").orderBy("eventTime")
    numbered = clicks.withColumn("local_no", F.sum("starts").over(peers)).select(*USER, "chunk", "eventTime", "product", "category", "local_no")
    number = F.col("starts_before") + F.col("local_no")
    return numbered.join(summary, [*USER, "chunk"]).select(
        *USER, "chunk", "eventTime", "product", "category", number.alias("visitNo"), number.isin(F.col("old_no"), F.col("last_no")).alias("open")
    )


def _starts(has_prev, prev_p, product, cnt):
    first_starts = (~has_prev) | prev_p.isNull() | (product.isNotNull() & (prev_p != product))
    repeats = F.when(product.isNull(), cnt - 1).otherwise(F.lit(0))
    return first_starts.cast("long") + repeats


def product_visits(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per product visit: ``userId, category, product, sessionId, duration``.

    ``duration`` is whole seconds of the visit's last click minus its first (null
    when untimed); ``sessionId`` is a 32-hex id of the row. Any incoming session
    columns are ignored, so raw or sessionized events both work. With clicks A@0,
    A@10, B@10 and B@30 the visits are A 0 s, A 0 s and B 20 s. ``chunk_seconds`` sets how
    a user's timeline is split over tasks and never changes the result.
    """
    numbered = _visit_numbers(events, chunk_seconds)
    visits = numbered.groupBy(*USER, "visitNo", "category", "product").agg(
        (F.unix_seconds(F.max("eventTime")) - F.unix_seconds(F.min("eventTime"))).alias(
            "duration"
        )
    )
    user = decode_key("userId")
    return visits.select(
        user,
        "category",
        "product",
        hex_id(user, F.col("category"), F.col("product"), F.col("visitNo")).alias("sessionId"),
        "duration",
    )


def product_dwell(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Total visit time per ``(userId, category, product)``: ``totalDuration``.

    Time is never summed across users; null visit durations are ignored.

    Visits that lie within one chunk of time are summed there. Only these sums and the
    visits that can reach into other chunks are shuffled, once, to the user's product.
    """
    product = [*USER, "category", "product"]
    first, last = F.min("first").alias("first"), F.max("last").alias("last")
    seconds = F.unix_seconds("last") - F.unix_seconds("first")
    in_chunk = _visit_numbers(events, chunk_seconds).groupBy(*product, "chunk", "visitNo", "open").agg(F.min("eventTime").alias("first"), F.max("eventTime").alias("last"))
    within = F.sum(F.when(~F.col("open"), seconds)).alias("within")
    parts = in_chunk.groupBy(*product, "chunk", F.when(F.col("open"), F.col("visitNo")).alias("visitNo")).agg(first, last, within)
    visits = parts.drop("chunk").repartition(sort_partitions(events), *product).groupBy(*product, "visitNo").agg(first, last, F.sum("within").alias("within"))
    duration = F.when(F.col("visitNo").isNull(), F.col("within")).otherwise(seconds)
    return visits.groupBy(*product).agg(F.sum(duration).alias("totalDuration")).select(decode_key("userId"), "category", "product", "totalDuration")


def _rank_within_category(totals: DataFrame, n: int) -> DataFrame:
    ranking = Window.partitionBy("category").orderBy(F.col("totalDuration").desc_nulls_last())
    return (
        totals.withColumn("rank", F.rank().over(ranking))
        .where(F.col("rank") <= n)
        .select("category", "product", "totalDuration", "rank")
    )


def top_products(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per category, the ``n`` largest per-user product dwell totals, ties kept.

    The user is dropped, so a product can appear once per qualifying user and
    identical rows are legitimate. ``rank`` leaves gaps after ties, so more than
    ``n`` rows can pass. Spark plans the rank filter as a per-task group limit
    before the shuffle, so a large category sends only its local leaders.
    """
    return _rank_within_category(product_dwell(events), n)


def top_products_all_users(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per category, the ``n`` products with the most dwell time over all users."""
    totals = (
        product_dwell(events)
        .groupBy("category", "product")
        .agg(F.sum("totalDuration").alias("totalDuration"))
    )
    return _rank_within_category(totals, n)
