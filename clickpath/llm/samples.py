"""Labelled training samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column | str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1`` by the CRC-32 of the id as text."""
    return F.crc32((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, size: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most ``size`` labelled documents.

    Half of the places go to each label, filled in the order of a hash of the id. Rows
    without an id or with a label other than 0 or 1 are left out.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("id is not null")
    order = F.xxhash64("id"), F.col("id")
    picked = [rows.filter(F.col("label") == value).orderBy(*order).limit(size // 2) for value in (0, 1)]
    chosen = picked[0].union(picked[1])  # at most ``size`` small rows
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "label")
