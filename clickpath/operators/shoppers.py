"""Reports on how shoppers behave over time: purchase paths, funnels and returning shoppers."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.sessions import sessionize
from clickpath.schema import SESSION_GAP_SECONDS

_WEEK = 7 * 86_400
#: Days from the Monday before 1970-01-01 to that date.
_FIRST_MONDAY = 3


def purchase_attribution(purchases: DataFrame, events: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """For each purchase, the buyer's clicks on the product up to its time.

    Columns: ``purchaseId, userId, product, purchaseTime, clicks, firstClickTime,
    lastClickTime``, one row per purchase row. A purchase without a user, product or time,
    or without such a click, has 0 clicks and null click times.

    Clicks are never paired with purchases. Both are put on one timeline per user and
    product, running totals are taken per time chunk, and one small row per chunk carries
    the totals of earlier chunks, so a very busy timeline is spread over many tasks. Clicks go
    straight to their chunk and are shuffled once.
    """
    keys = ["userId", "product"]
    known = F.col("userId").isNotNull() & F.col("product").isNotNull() & F.col("eventTime").isNotNull()
    clicks = events.where(known).select(*keys, "eventTime", F.lit(1).cast("long").alias("n"))
    bought = purchases.where(known).select(*keys, "eventTime", F.lit(0).cast("long").alias("n"), F.struct("purchaseId").alias("purchase"))
    rows = (
        clicks.withColumn("purchase", F.lit(None).cast(bought.schema["purchase"].dataType))
        .unionByName(bought)
        .withColumn("chunk", F.floor(F.unix_seconds("eventTime") / chunk_seconds))
        .withColumn("clicked", F.when(F.col("n") > 0, F.col("eventTime")))
    )
    totals = {"n": F.sum("n"), "first": F.min("clicked"), "last": F.max("clicked")}
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*keys, "chunk")
        .agg(*[total.alias(name) for name, total in totals.items()])
        .select(*keys, "chunk", F.sum("n").over(earlier).alias("old_n"), F.min("first").over(earlier).alias("old_first"), F.max("last").over(earlier).alias("old_last"))
    )
    so_far = Window.partitionBy(*keys, "chunk").orderBy("eventTime").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        rows.select(*keys, "chunk", "eventTime", "purchase", *[total.over(so_far).alias(f"new_{name}") for name, total in totals.items()])
        .where(F.col("purchase").isNotNull())
        .join(carried, [*keys, "chunk"])
        .select(
            "purchase.purchaseId",
            *keys,
            F.col("eventTime").alias("purchaseTime"),
            (F.col("new_n") + F.coalesce("old_n", F.lit(0))).alias("clicks"),
            F.coalesce("old_first", "new_first").alias("firstClickTime"),
            F.coalesce("new_last", "old_last").alias("lastClickTime"),
        )
    )
    never = F.lit(None).cast("timestamp")
    rest = purchases.where(~known).select(
        "purchaseId", *keys, F.col("eventTime").alias("purchaseTime"), F.lit(0).cast("long").alias("clicks"), never.alias("firstClickTime"), never.alias("lastClickTime")
    )
    return found.unionByName(rest)


def session_event_funnel(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per category, how many sessions get from a page view to an add to cart to a purchase.

    Columns: ``category, sessions, viewed, carted, purchased``. ``carted`` needs an add to
    cart at or after a page view, ``purchased`` a purchase at or after such an add to cart.
    Event types are compared without outer spaces and letter case, ``_`` being a space. A
    session of null times counts in ``sessions`` only.

    Clicks are tagged with their session once. Each session then shrinks to one row for every
    instant of an add to cart and one for all other clicks, which meet to share the session's
    first page view and last purchase.
    """
    kind = F.lower(F.trim(F.translate("eventType", "_", " ")))
    session = ["userId", "category", "sessionStartTime"]
    tagged = sessionize(events, gap_seconds, sort=False).select(*session, "eventTime", kind.alias("kind"))

    def at(name: str) -> Column:
        return F.when(F.col("kind") == name, F.col("eventTime"))

    steps = tagged.groupBy(*session, at("add to cart").alias("cart")).agg(F.min(at("page view")).alias("view"), F.max(at("purchase")).alias("purchase"))
    whole = Window.partitionBy(*session)
    steps = steps.select(*session, "cart", F.min("view").over(whole).alias("view"), F.max("purchase").over(whole).alias("purchase"))
    # A session passes if any add to cart lies between its first page view and last purchase.
    sessions = steps.groupBy(*session).agg(
        F.min("view").alias("view"), F.max("cart").alias("cart"), F.max(F.col("cart").between(F.col("view"), F.col("purchase"))).alias("passed")
    )
    return sessions.groupBy("category").agg(
        F.count("*").alias("sessions"),
        F.count("view").alias("viewed"),
        F.count_if(F.col("cart") >= F.col("view")).alias("carted"),
        F.count_if("passed").alias("purchased"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Shoppers of each starting week that are active in each later week.

    Columns: ``cohortWeek`` (the Monday of a user's first week, UTC), ``weeksLater`` and
    ``users``. A null user is one user; rows without a time are left out.
    """
    week = F.floor((F.unix_seconds("eventTime") + _FIRST_MONDAY * 86_400) / _WEEK)
    active = events.where(F.col("eventTime").isNotNull()).select("userId", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("userId"))  # one row per user and week
    return (
        active.withColumn("first", first)
        .groupBy("first", (F.col("week") - F.col("first")).cast("int").alias("weeksLater"))
        .agg(F.count("*").alias("users"))
        .select(F.date_add(F.lit("1970-01-01").cast("date"), (F.col("first") * 7 - _FIRST_MONDAY).cast("int")).alias("cohortWeek"), "weeksLater", "users")
    )


def canonical_text(text: Column | str) -> Column:
    """Text in composed Unicode form and lower case, without outer spaces."""

    @F.arrow_udf("string")
    def canonical(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else unicodedata.normalize("NFC", v).lower().strip(" ") for v in values.to_pylist()], pa.string())

    return canonical(text)


def category_spelling_report(events: DataFrame) -> DataFrame:
    """Each category spelling with its canonical form and row counts.

    Columns: ``category, canonicalCategory, rows, canonicalRows``; the last sums the rows of
    all spellings with the same canonical form. Python only sees one row per spelling.
    """
    spellings = events.groupBy("category").agg(F.count("*").alias("rows")).withColumn("canonicalCategory", canonical_text("category"))
    return spellings.select(
        "category", "canonicalCategory", "rows", F.sum("rows").over(Window.partitionBy("canonicalCategory")).alias("canonicalRows")
    )
