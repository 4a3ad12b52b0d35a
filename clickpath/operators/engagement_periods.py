"""Engagement of any day, week or longer span, from small daily summaries that merge.

A day's summary of a category has a fixed size however many sessions it covers: their number,
a sketch of their shoppers and a sketch of their lengths. A report over any period merges the
summaries of its days and never reads the events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.operators.sessions import session_table
from clickpath.schema import SESSION_GAP_SECONDS

#: Accuracy of the sketches: shoppers within some 2 % and ranks of lengths within 0.5 %, nearly always.
SHOPPER_BITS = 14
LENGTH_ITEMS = 1_000


def daily_summaries(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One summary per UTC day of a session's start and category.

    Columns: ``day, category, sessions, shoppers`` (a HyperLogLog sketch, a null user being
    one shopper) and ``lengths`` (a KLL sketch of whole seconds). The session of a user's
    events without a time is left out.
    """
    sessions = session_table(events, gap_seconds).where(F.col("sessionStartTime").isNotNull())
    shopper = F.when(F.col("userId").isNull(), "-").otherwise(F.concat(F.lit("+"), "userId"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sessionStartTime") / 86_400).cast("int"))
    return sessions.groupBy(day.alias("day"), "category").agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg(shopper, SHOPPER_BITS).alias("shoppers"),
        F.kll_sketch_agg_bigint("duration", LENGTH_ITEMS).alias("lengths"),
    )


def write_daily_summaries(events: DataFrame, table_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> None:
    """Add the summaries of all days in ``events`` to the table.

    Add whole days: a session is counted with the events at hand, so one that is cut in two
    counts twice. Several summaries of a day and category are merged on reading.
    """
    daily_summaries(events, gap_seconds).write.mode("append").parquet(table_dir)


def read_daily_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored summaries."""
    return spark.read.parquet(table_dir)


def _merged() -> list[Column]:
    return [
        F.sum("sessions").alias("sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("shoppers")).alias("shoppers"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("lengths", LENGTH_ITEMS), F.lit(0.5)).cast("double").alias("medDuration"),
    ]


def engagement_by_period(summaries: DataFrame) -> DataFrame:
    """Sessions, shoppers and median session length per day, week and over all days.

    Columns: ``period`` (``day``, ``week`` from Monday, or ``all``), ``periodStart`` (for
    ``all`` the first day), ``category``, ``allCategories``, ``sessions``, ``shoppers``
    (estimated) and ``medDuration`` (one of the lengths, with nearly the middle rank). Each
    period has a row per category and one over all categories, whose ``category`` is null.
    """
    starts = {"day": F.col("day"), "week": F.trunc("day", "week"), "all": F.lit(None).cast("date")}
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in starts.items()]))
    rows = summaries.withColumn("p", periods).select("*", "p.*")
    merged = rows.groupingSets([["period", "start", "category"], ["period", "start"]], "period", "start", "category").agg(
        (F.grouping("category") == 1).alias("allCategories"), F.min("day").alias("firstDay"), *_merged()
    )
    first = F.min("firstDay").over(Window.partitionBy("period"))  # few rows: one per period and category
    return merged.select("period", F.coalesce("start", first).alias("periodStart"), "category", "allCategories", "sessions", "shoppers", "medDuration")
