"""Find benchmark items inside training documents.

A test item counts as leaked into a document if the document holds at least a given
share of the item's word shingles. Test items are short and documents may be very
long, so their resemblance is close to zero and an ordinary MinHash index misses them.
The search is therefore by containment: items are partitioned by size, and each item
is represented by its ``k`` smallest shingle hashes, with ``k`` set by its size class
so that a document containing enough of the item must hold at least one of them.
Documents that hold one are candidates. Their shingles that may belong to an item are
joined to the items' shingles, which verifies them by the words themselves.

Items stay in tables. Tasks that read documents only get two bitmaps of a fixed size for
each shingle length, of the hashes that represent items and of all their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickpath.llm.tables import stored

SHINGLE = 5
MIN_CONTAINMENT = 0.8
#: Hashes are marked in bitmaps of 2 to this many bits, a megabyte each.
FILTER_BITS = 23
MASK = (1 << FILTER_BITS) - 1

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: ASCII punctuation becomes a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def _shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    out = words[: max(len(words) - size + 1, 0)].copy()
    for k in range(1, size):
        out = (out ^ (out >> np.uint64(29))) * _FACTOR + words[k : k + len(out)]
    return out ^ (out >> np.uint64(32))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _item_shingles(items: DataFrame, id_col: str, text_col: str, min_containment: float) -> DataFrame:
    """The distinct shingles of each item: ``item, version, n_shingles, size, hash, shingle, sketch``.

    Repeated rows are one item, and texts under one id are versions of it. ``sketch`` marks
    the hashes that represent the item.
    """

    def shingles(text: str) -> list[dict]:
        words = plain_words(text)
        size = min(SHINGLE, len(words))
        if not size:
            return []
        hashes = _shingle_hashes(_word_hashes(words), size).tolist()
        own = {b" ".join(words[i : i + size]): h for i, h in enumerate(hashes)}
        # Size classes double; the largest size in a class sets how many hashes its items need.
        largest = 1 << (len(own) - 1).bit_length()
        may_miss = int(largest * (1 - min_containment) + 1e-9)
        sketch = set(sorted(own.values())[: may_miss + 1])
        return [{"size": size, "hash": h & MASK, "shingle": s, "sketch": h in sketch} for s, h in own.items()]

    kind = pa.list_(pa.struct([("size", pa.int32()), ("hash", pa.int64()), ("shingle", pa.binary()), ("sketch", pa.bool_())]))

    @F.arrow_udf("array<struct<size:int,hash:long,shingle:binary,sketch:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py()) for t in texts], type=kind)

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).filter("item is not null and text is not null").distinct()
    return rows.select("item", F.xxhash64("text").alias("version"), found("text").alias("s")).select("item", "version", F.size("s").alias("n_shingles"), F.inline("s"))


def _filters(shingles: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each shingle length, bitmaps of the hashes that represent items and of all hashes."""
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    words = shingles.groupBy("size", F.shiftright("hash", 6).alias("word")).agg(
        F.bit_or(F.when(F.col("sketch"), bit).otherwise(F.lit(0).cast("long"))).alias("sketch"), F.bit_or(bit).alias("known")
    )
    rows, filters = words.toArrow(), {}  # at most one row per word of the bitmaps
    size, word = rows["size"].to_numpy(), rows["word"].to_numpy()
    for one in np.unique(size).tolist():
        filters[one] = tuple(np.zeros((MASK + 1) >> 6, np.int64) for _ in range(2))
        for bitmap, name in zip(filters[one], ("sketch", "known"), strict=True):
            bitmap[word[size == one]] = rows[name].to_numpy()[size == one]
    return filters


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitmap[hashes >> 6] >> (hashes & 63)) & 1 != 0


def _contained(docs: DataFrame, items: DataFrame, min_containment: float) -> DataFrame:
    """``doc, text, item, version, n_shingles, n_found, rows`` for items contained in ``docs`` (``doc, text``).

    ``text`` is a digest of the document's text, and ``rows`` counts its repeated rows.
    """
    shingles = stored(items, "item-shingles")
    filters = docs.sparkSession.sparkContext.broadcast(_filters(shingles))

    def held(text: str | None) -> list[dict]:
        words, out = plain_words(text), []
        codes = _word_hashes(words)
        for size, (sketch, known) in filters.value.items():
            hashes = (_shingle_hashes(codes, size) & np.uint64(MASK)).view(np.int64)
            if _marked(sketch, hashes).any():
                at = np.flatnonzero(_marked(known, hashes)).tolist()
                out += [{"size": size, "shingle": s} for s in {b" ".join(words[i : i + size]) for i in at}]
        return out

    kind = pa.list_(pa.struct([("size", pa.int32()), ("shingle", pa.binary())]))

    @F.arrow_udf("array<struct<size:int,shingle:binary>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([held(t.as_py()) for t in texts], type=kind)

    rows = docs.select("doc", text_digest(F.col("text")).alias("text"), F.inline(found("text")))
    counted = rows.join(shingles, ["size", "shingle"]).groupBy("doc", "text", "item", "version", "n_shingles")
    return (
        counted.agg(F.count_distinct("shingle").cast("int").alias("n_found"), F.count("*").alias("rows"))
        .filter(F.col("n_found") >= min_containment * F.col("n_shingles") - 1e-9)
        .withColumn("rows", (F.col("rows") / F.col("n_found")).cast("int"))
    )


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text."""
    return F.unhex(F.sha2(text, 256))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """One row per document and test item contained in it.

    Returns the document id, the item id, ``n_found`` and ``n_shingles`` (distinct
    five-word shingles of the item, found and in all) and ``containment``. Words are
    compared in lower case without ASCII punctuation; an item of fewer than five words
    is one shingle. Items without words or id, and null or empty documents, match
    nothing. Repeated items count once, and different texts with one item id are items of
    their own. Repeated documents give a row each; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    found = _contained(rows, _item_shingles(items, item_id_col, item_text_col, min_containment), min_containment)
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "n_found", "n_shingles", (F.col("n_found") / F.col("n_shingles")).alias("containment")
    )


def without_contained_items(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that contain no test item, with all their columns; same rules as :func:`contained_items`."""
    rows = docs.select(F.lit(0).alias("doc"), F.col(text_col).alias("text"))
    found = _contained(rows, _item_shingles(items, item_id_col, item_text_col, MIN_CONTAINMENT), MIN_CONTAINMENT)
    leaked = stored(found.select("text").distinct(), "leaked-texts")
    return docs.select(F.struct("*").alias("doc"), text_digest(F.col(text_col)).alias("text")).join(leaked, "text", "left_anti").select("doc.*")
