"""Tables made of parts, with a list of commits that says which parts count.

A part is read from the moment its line is in the list, so a write that was cut off, or that
runs again after a stop, neither loses nor doubles a row. A whole part stands for everything up
to its number. Parts that it replaces are not deleted, since a running query may still read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

_COMMITS = "number long, part string, latest long, whole boolean"


def commit(spark: SparkSession, table_dir: str, *lines: tuple[int, str, int | None, bool]) -> None:
    """Add lines to the list: the part's number and name, the latest arrival in it, and if it is whole."""
    spark.createDataFrame(list(lines), _COMMITS).coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")


def commits(spark: SparkSession, table_dir: str) -> list[Row]:
    """The parts to read, in order, from the last whole one on; one small row per micro-batch."""
    lines = spark.read.schema(_COMMITS).parquet(f"{table_dir}/commits").orderBy("number", "whole").collect()
    return lines[max((i for i, line in enumerate(lines) if line.whole), default=0) :]


def read_parts(spark: SparkSession, table_dir: str, table: str, schema: str, parts: list[Row]) -> DataFrame:
    """The rows that the given parts hold of a table."""
    if not parts:
        return spark.createDataFrame([], schema)
    root = f"{table_dir}/{table}"
    paths = [f"{root}/part={line.part}" for line in parts]
    return spark.read.schema(f"{schema}, part string").option("basePath", root).parquet(*paths).drop("part")
