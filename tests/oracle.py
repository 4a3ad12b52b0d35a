"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str, tables: tuple[str, ...]) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table registered as a view of its Parquet file."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out: Counter = Counter()
    cols = [pdf[c].astype(object) for c in columns]
    for row in zip(*cols):
        out[tuple(_norm(v) for v in row)] += 1
    return out


def spark_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark result for comparison, with timestamps and dates as UTC microseconds."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [
        F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.DateType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    rows = df.select(*cols).collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def assert_same_rows(result: DataFrame, expected: pd.DataFrame) -> None:
    """Assert that both results hold the same multiset of rows over the Spark columns."""
    got = spark_pandas(result)
    columns = list(result.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    exp = expected.copy()
    for c in columns:
        if pd.api.types.is_datetime64_any_dtype(exp[c]):
            s = exp[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            exp[c] = [None if pd.isna(x) else x.value // 1000 for x in s]
    a, b = _rows(got, columns), _rows(exp, columns)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())}, duckdb {sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
