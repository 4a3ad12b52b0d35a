"""Stored tables that a feed fills step by step, with a small state from one step to the next.

Each micro-batch writes its rows as a new part of every table, see :mod:`clickpath.streaming.parts`.
What later micro-batches must know is itself such a
table: each step reads the state of the step before and writes the next one. It is Spark that
builds and keeps this state, so a much-repeated key is spread and summed like any other data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.streaming.jobs import read_feed
from clickpath.streaming.parts import commit, commits, read_parts

#: From the new feed rows, the state before them and the latest arrival so far (epoch
#: microseconds), the rows to add to each table; ``state`` is the state after them.
Step = Callable[[DataFrame, DataFrame, int], dict[str, DataFrame]]


def take_in_feed(
    spark: SparkSession, feed_dir: str, table_dir: str, step: Step, state_schema: str, partition_by: dict[str, str] | None = None, files_per_trigger: int = 8
) -> None:
    """Run ``step`` on what the feed folder holds beyond the last run, then stop.

    ``partition_by`` names the column that divides a table into folders, for each table that has one.
    """
    commit(spark, table_dir)  # the list exists from the start, also for a feed without rows

    def add(rows: DataFrame, number: int) -> None:
        session = rows.sparkSession
        before = commits(session, table_dir)
        if before and before[-1].number >= number:  # committed just before a stop
            return
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            latest = rows.agg(F.max(F.unix_micros("arrivalTime"))).first()[0]
            if latest is None:
                return
            latest = max([latest, *(line.latest for line in before[-1:])])
            part = uuid.uuid4().hex
            for table, added in step(rows, read_parts(session, table_dir, "state", state_schema, before[-1:]), latest).items():
                folder = (partition_by or {}).get(table)
                writer = added.write.partitionBy(folder) if folder else added.write
                writer.parquet(f"{table_dir}/{table}/part={part}")
            commit(session, table_dir, (number, part, latest, False))
        finally:
            rows.unpersist()

    feed = read_feed(spark, feed_dir, files_per_trigger)
    query = feed.writeStream.foreachBatch(add).option("checkpointLocation", f"{table_dir}/checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()
