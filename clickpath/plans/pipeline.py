"""The batch reporting job over exported CSV click files.

It parses the files once, sessionizes once and keeps that result for the two reports
built on sessions, then delivers five outputs in a fixed order:

1. ``sessionize``: every click with its whole-second session, sorted by time;
2. ``sessionize_sql``: the millisecond sessions, input columns kept;
3. ``median_session_duration``: exact median session length per category;
4. ``user_duration_buckets``: users per category and time-spent bucket;
5. ``top_products``: the largest per-user product dwell totals per category.

Each output is computed once, then counted and shown on the console. Parsed events,
sessions and the output in hand are persisted with ``MEMORY_AND_DISK``; a lost executor
only costs the recomputation of its partitions from the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickpath import operators as ops
from clickpath.schema import TOP_N
from clickpath.sources import read_events_csv

#: Output names of the job, in delivery order.
REPORT_NAMES = (
    "sessionize",
    "sessionize_sql",
    "median_session_duration",
    "user_duration_buckets",
    "top_products",
)

RUN_SCHEMA = T.StructType(
    [T.StructField("output", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


def report_plans(events: DataFrame, sessioned: DataFrame, n: int = TOP_N) -> dict[str, DataFrame]:
    """The five outputs as lazy plans, keyed by name in delivery order.

    ``events`` are raw events; ``sessioned`` is ``sessionize(events)`` (ideally
    persisted), the first output and the base of the median and bucket reports.
    """
    return {
        "sessionize": sessioned,
        "sessionize_sql": ops.sessionize_millis(events),
        "median_session_duration": ops.sessioned_median_duration(sessioned),
        "user_duration_buckets": ops.sessioned_user_buckets(sessioned),
        "top_products": ops.top_products(events, n),
    }


def run_reports(
    spark: SparkSession,
    paths: str | list[str],
    n: int = TOP_N,
    show: bool = True,
    sink: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Run the reporting job over CSV export files and describe the run.

    Every output is counted, shown (when ``show``) and handed to ``sink`` (when given,
    e.g. a table writer). Returns one row per output, ``output`` and ``rows``,
    in delivery order.
    """
    events = read_events_csv(spark, paths).persist(StorageLevel.MEMORY_AND_DISK)
    sessioned = ops.sessionize(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = []
        for name, out in report_plans(events, sessioned, n).items():
            if out is not sessioned:
                out.persist(StorageLevel.MEMORY_AND_DISK)
            counts.append((name, out.count()))
            if show:
                print(f"== {name}")
                out.show(truncate=False)
            if sink is not None:
                sink(name, out)
            if out is not sessioned:
                out.unpersist()
    finally:
        sessioned.unpersist()
        events.unpersist()
    return spark.createDataFrame(counts, RUN_SCHEMA)


def write_reports(events: DataFrame, out_dir: str, n: int = TOP_N) -> None:
    """Write the three reports on ``events`` as tables in a new folder, each under its name."""
    ops.median_session_duration(events).write.parquet(f"{out_dir}/median_session_duration")
    ops.user_duration_buckets(events).write.parquet(f"{out_dir}/user_duration_buckets")
    ops.top_products(events, n).write.parquet(f"{out_dir}/top_products")
