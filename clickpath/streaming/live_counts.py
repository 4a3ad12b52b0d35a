"""Hourly clicks and shoppers per category, given out once each hour is closed.

An hour closes when the feed, which comes in order of arrival, has passed its end by the
allowed delay. A row that arrives later is set aside and never changes a count given out.
Until then an hour is kept as one row per category and shopper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.streaming.batches import take_in_feed
from clickpath.streaming.jobs import FEED_SCHEMA
from clickpath.streaming.parts import commits, read_parts

#: How long after its end an hour still takes in rows.
ALLOWED_DELAY_SECONDS = 600

_HOUR = 3600
_OPEN = "hourStart timestamp, category string, userId string, events long"
_COUNTS = "hourStart timestamp, category string, events long, shoppers long"
_LATE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields) + ", hourStart timestamp"


def _per_shopper(rows: DataFrame, events) -> DataFrame:
    return rows.groupBy("hourStart", "category", "userId").agg(events.alias("events"))


def _counts(shoppers: DataFrame) -> DataFrame:
    """Clicks and shoppers per hour and category, from one row per shopper; a null user is one."""
    return shoppers.groupBy("hourStart", "category").agg(F.sum("events").alias("events"), F.count("*").alias("shoppers"))


def count_live_categories(
    spark: SparkSession, feed_dir: str, table_dir: str, delay_seconds: int = ALLOWED_DELAY_SECONDS, files_per_trigger: int = 8
) -> None:
    """Take in what the feed holds beyond the last run.

    Adds the counts of each hour that closes to the table ``counts``, and late rows, or those
    without a time, to the table ``late``.
    """
    closes = F.unix_micros("hourStart") + (_HOUR + delay_seconds) * 1_000_000

    def step(rows: DataFrame, state: DataFrame, latest: int) -> dict[str, DataFrame]:
        hours = rows.withColumn("hourStart", F.timestamp_seconds(F.floor(F.unix_seconds("eventTime") / _HOUR) * _HOUR))
        late = F.coalesce(F.unix_micros("arrivalTime") > closes, F.lit(True))
        new = _per_shopper(hours.where(~late), F.count("*"))
        kept = _per_shopper(state.unionByName(new), F.sum("events"))
        return {"counts": _counts(kept.where(closes < latest)), "late": hours.where(late), "state": kept.where(closes >= latest)}

    take_in_feed(spark, feed_dir, table_dir, step, _OPEN, files_per_trigger=files_per_trigger)


def live_category_counts(spark: SparkSession, table_dir: str, ended: bool = False) -> DataFrame:
    """The counts given out so far, and those of the rows set aside.

    Columns: ``hourStart, category, late, events, shoppers``. With ``ended`` the feed is over,
    and the hours still open count as closed.
    """
    done = commits(spark, table_dir)
    counts = read_parts(spark, table_dir, "counts", _COUNTS, done)
    if ended:
        counts = counts.unionByName(_counts(read_parts(spark, table_dir, "state", _OPEN, done[-1:])))
    late = _counts(_per_shopper(late_rows(spark, table_dir), F.count("*")))
    both = counts.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
    return both.select("hourStart", "category", "late", "events", "shoppers")


def late_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feed rows set aside, with the hour they belong to."""
    return read_parts(spark, table_dir, "late", _LATE, commits(spark, table_dir))
