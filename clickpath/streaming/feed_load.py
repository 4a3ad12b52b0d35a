"""Loads a click feed into a stored event table, leaving out events that it delivers again.

Of equal events only the first in a row of deliveries stays: one that comes at most the stated
time after the last delivery is a repeat, whether or not that one was kept. Within a stretch of
time as long as this limit only the first delivery can stay, so each event and stretch shrinks
to one row before deliveries are compared, however often the feed repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.schema import EVENT_COLUMNS
from clickpath.streaming.batches import take_in_feed
from clickpath.streaming.jobs import FEED_SCHEMA
from clickpath.streaming.parts import commits, read_parts

#: An equal event that arrives at most this long after the last one is a repeat.
REPEAT_SECONDS = 900

_EVENTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields) + ", day date"
_DELIVERED = "category string, product string, userId string, eventTime timestamp, eventType string, last long"


def load_feed(spark: SparkSession, feed_dir: str, table_dir: str, repeat_seconds: int = REPEAT_SECONDS, files_per_trigger: int = 8) -> None:
    """Add the events that the feed holds beyond the last run to the table, by UTC day of event.

    The feed comes in order of ``arrivalTime``, then ``offset``. A delivery is remembered
    until it is older than ``repeat_seconds``.
    """
    limit = repeat_seconds * 1_000_000
    arrival = F.unix_micros("arrivalTime")

    def step(rows: DataFrame, state: DataFrame, latest: int) -> dict[str, DataFrame]:
        stretches = rows.groupBy(*EVENT_COLUMNS, F.floor(arrival / max(limit, 1)).alias("stretch")).agg(
            F.min(F.struct("arrivalTime", "offset")).alias("first"), F.max(arrival).alias("last")
        )
        deliveries = stretches.drop("stretch").unionByName(state, allowMissingColumns=True)
        in_order = Window.partitionBy(*EVENT_COLUMNS).orderBy("last", F.col("first").isNotNull())
        since = F.unix_micros("first.arrivalTime") - F.lag("last").over(in_order)
        fresh = deliveries.withColumn("since", since).where(F.col("first").isNotNull() & (F.col("since").isNull() | (F.col("since") > limit)))
        # A delivery that is remembered is itself recent, so older rows need not be grouped for it.
        recent = rows.select(*EVENT_COLUMNS, arrival.alias("last")).unionByName(state).where(F.col("last") >= latest - limit)
        day = F.date_from_unix_date(F.floor(F.unix_seconds("eventTime") / 86_400).cast("int"))
        return {
            "events": fresh.select("first.offset", "first.arrivalTime", *EVENT_COLUMNS, day.alias("day")),
            "state": recent.groupBy(*EVENT_COLUMNS).agg(F.max("last").alias("last")),
        }

    take_in_feed(spark, feed_dir, table_dir, step, _DELIVERED, {"events": "day"}, files_per_trigger)


def loaded_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events in the table: the columns of the feed and ``day``, by which it is divided."""
    return read_parts(spark, table_dir, "events", _EVENTS, commits(spark, table_dir))
