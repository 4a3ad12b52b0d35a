"""Column expressions: time truncation, stable ids and null-safe key encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a timestamp with the fraction dropped (floor)."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def whole_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp with the sub-millisecond part dropped (floor)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def hex_id(*cols: Column | str) -> Column:
    """A 32-character lower-case hex id that is a pure function of the given values.

    The values are serialised as one JSON object ``{"k0": .., "k1": ..}`` with
    nulls written out, so that ``('x', null)`` and ``(null, 'x')`` give different
    ids, and the MD5 of that text is returned. Being deterministic, the id
    survives task retries and lost executors, unlike a random UUID.
    """
    fields = [(F.col(c) if isinstance(c, str) else c).alias(f"k{i}") for i, c in enumerate(cols)]
    return F.md5(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def encode_key(name: str) -> list[Column]:
    """Split a nullable key column into two non-null columns, value and null flag.

    Joins on the encoded pair are plain equi-joins, so Spark can reuse a
    partitioning on the same columns instead of shuffling again, while null
    still behaves as an ordinary key value.
    """
    return [
        F.coalesce(F.col(name), F.lit("")).alias(f"{name}__v"),
        F.col(name).isNull().alias(f"{name}__n"),
    ]


def decode_key(name: str) -> Column:
    """Rebuild a nullable key column from the pair written by :func:`encode_key`."""
    return F.when(~F.col(f"{name}__n"), F.col(f"{name}__v")).alias(name)


def key_cols(*names: str) -> list[str]:
    """Column names of the encoded form of the given keys."""
    out: list[str] = []
    for n in names:
        out += [f"{n}__v", f"{n}__n"]
    return out


def null_spread(time: Column | str, buckets: int = 1024) -> Column:
    """0 for rows with a time, and 1 to ``buckets`` in turn for those without one.

    As an extra partition key it keeps a large block of null-time rows, identical ones
    included, out of a single task. Use it right above a scan, where a retried task
    numbers its rows the same way again.
    """
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(buckets)) + 1
    return F.when((F.col(time) if isinstance(time, str) else time).isNull(), turn).otherwise(F.lit(0)).cast("int")


def sort_partitions(rows: DataFrame) -> int:
    """Into how many partitions to shuffle clicks that are sorted next: eight times the session's number, up to 200.

    Parquet clicks grow many times over in memory, so that a few large partitions would
    be sorted on disk. Beyond 200 partitions Spark also sorts what it writes, so a larger
    number is only taken if the session asks for it.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, min(8 * usual, 200))
