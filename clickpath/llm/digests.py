"""Digests of turns, and of the ordered values of groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from clickpath.llm.arrow_rows import batches_of, rows_of


def content_digest(role: Column, text: Column) -> Column:
    """Sixteen bytes that tell turns of a conversation apart by role and text (both not null)."""
    return F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)


def joined_digests(rows: DataFrame, group: str, order: str, value: str, separator: str) -> DataFrame:
    """``group`` and ``sha256``: the SHA-256 of each group's values, joined in order.

    Values are texts without nulls. Rows reach a task in order and are hashed as they pass,
    so a group is never held in memory.
    """
    kind = rows.schema[group].dataType
    schema = StructType([StructField(group, kind), StructField("sha256", StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, values in groupby(rows_of(batches), itemgetter(0)):
            digest, between = hashlib.sha256(), b""
            for _, value in values:
                digest.update(between + value.encode())
                between = separator.encode()
            yield key, digest.hexdigest()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(digests(batches), to_arrow_schema(schema))

    ordered = rows.select(group, F.col(value).alias("value"), F.col(order).alias("order")).repartition(group).sortWithinPartitions(group, "order")
    return ordered.select(group, "value").mapInArrow(hashed, schema)
