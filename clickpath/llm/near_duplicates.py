"""Near-duplicate documents by SimHash fingerprints and pigeonhole search.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in few bits are linked, and linked documents form one group.

The search follows the generalised pigeonhole principle. The 64 bits are grouped so
that correlated bits stay together, and each part ``i`` gets its own threshold
``t_i`` with ``sum(t_i) = max_bits - parts + 1``. Any two fingerprints within
``max_bits`` then agree up to ``t_i`` bits on at least one part; a threshold of -1
skips the part. A dynamic program picks the thresholds from pair counts over all
fingerprints, so the choice changes the cost and never the result.

A part value shared by very many fingerprints would make the pairs under it grow
with the square of its size. Fingerprints that reach such a crowded value are linked
through common one-bit neighbours instead, which finds the same links in linear size.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickpath.llm.components import connected_components
from clickpath.llm.tables import stored

BITS = 64
GROUP_BITS = 16
#: Fingerprints under one part value up to which all of them are compared.
CROWDED = 32


def fingerprint_of(text: bytes | None, words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    A-Z is lower-cased, words are split at ASCII white space, and each shingle of
    ``words`` words votes with its XXH64 (seed 42). A shorter text is one shingle; a
    text without words, or null, has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    stops = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], stops[:-1]))
    size = min(words, len(found))
    firsts, lasts = starts[: len(found) - size + 1].tolist(), (stops[size - 1 :] - 1).tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(firsts), 65_536):
        spans = zip(firsts[at : at + 65_536], lasts[at : at + 65_536])
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    bits = (2 * votes > len(firsts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, words: int = 3) -> Column:
    """Column of :func:`fingerprint_of` over a text column."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), words) for t in texts], pa.int64())

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def fingerprint_hex(value: Column | str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def correlated_groups(prints: DataFrame) -> list[list[int]]:
    """The 64 bit positions in four groups of 16, correlated bits together.

    Counts how often any two bits are set together over all rows of ``prints``.
    """

    def together(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        if rows:
            i, j = np.divmod(np.arange(BITS * BITS + 1), BITS)
            counts = np.append(total.ravel(), rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(counts)], ["i", "j", "n"]
            )

    counts = np.zeros((BITS + 1, BITS))
    for i, j, n in prints.mapInArrow(together, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        counts[i, j] = n
    rows = max(counts[BITS, 0], 1)
    joint = counts[:BITS] / rows
    share = np.diag(joint)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tied = np.abs(joint - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    while left:
        group = [left.pop(0)]
        while len(group) < GROUP_BITS:
            best = max(left, key=lambda b: (tied[b, group].sum(), -b))
            left.remove(best)
            group.append(best)
        groups.append(group)
    return groups


def _distance_shares(prints: DataFrame, groups: list[list[int]], most: int) -> list[np.ndarray]:
    """For each group, the share of row pairs that differ in exactly 0, 1, .. ``most`` of its bits."""
    value = F.col("print")
    parts = [
        F.struct(
            F.lit(g).alias("g"),
            sum((F.shiftrightunsigned(value, b).bitwiseAND(F.lit(1)) * (1 << k) for k, b in enumerate(bits)), F.lit(0)).cast("int").alias("v"),
        )
        for g, bits in enumerate(groups)
    ]
    # At most 2^16 values for each of the four groups, however many rows there are.
    seen = prints.select(F.explode(F.array(*parts)).alias("p")).groupBy("p.g", "p.v").count().toPandas()
    shares = []
    for g in range(len(groups)):
        count = np.zeros(1 << GROUP_BITS)
        own = seen[seen["g"] == g]
        count[own["v"].to_numpy()] = own["count"].to_numpy()
        at = np.arange(len(count))
        pairs = [
            sum(float(count @ count[at ^ sum(1 << b for b in flips)]) for flips in combinations(range(GROUP_BITS), d))
            for d in range(most + 1)
        ]
        shares.append(np.array(pairs) / max(count.sum(), 1) ** 2)
    return shares


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds (from -1 up) that add up to ``total``.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` on part ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for t, extra in enumerate(part, start=-1):
                option = (cost + extra, [*chosen, t])
                if so_far + t not in step or option < step[so_far + t]:
                    step[so_far + t] = option
        best = step
    return best[total]


def _flips(bits: list[int], threshold: int) -> list[int]:
    """Masks of every way to flip up to ``threshold`` of the given bits, none included."""
    return [_signed(sum(1 << b for b in chosen)) for d in range(threshold + 1) for chosen in combinations(bits, d)]


def plan_search(prints: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """Two parts of 32 bits with their thresholds, a skipped part left out.

    Parts of half the bits keep the rows under one value few up to billions of
    fingerprints, and every fingerprint is looked up equally often on any data.
    """
    rows = prints.count()
    groups = correlated_groups(prints)
    shares = _distance_shares(prints, groups, max_bits)
    parts, costs = [], []
    for first, second in ((0, 1), (2, 3)):
        bits = groups[first] + groups[second]
        share = np.convolve(shares[first], shares[second])[: max_bits + 1]
        probes = np.cumsum([comb(len(bits), d) for d in range(max_bits + 1)])
        parts.append(bits)
        costs.append([0.0, *(rows * probes + rows * rows * np.cumsum(share))])
    _, chosen = allocate_thresholds(costs, max_bits - len(parts) + 1)
    return [(bits, t) for bits, t in zip(parts, chosen) if t >= 0]


def similar_prints(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one distinct fingerprint a row in column ``print``. Two
    fingerprints within the distance are linked directly or over others that are
    within it too. Every link returned joins fingerprints within ``max_bits``.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    value = F.col("print")

    def keys(part: int, bits: list[int], threshold: int) -> Column:
        mask = F.lit(_signed(sum(1 << b for b in bits)))
        flips = F.array(*[F.lit(x) for x in _flips(bits, threshold)])
        return F.transform(flips, lambda f: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(f).bitwiseAND(mask).alias("key")))

    def keyed(name: str, found: list[Column]) -> DataFrame:
        return prints.select("print", F.explode(F.concat(*found)).alias("k")).select("k.*", F.col("print").alias(name))

    plan = list(enumerate(plan_search(prints, max_bits)))
    index = keyed("b", [keys(part, bits, 0) for part, (bits, _) in plan])
    probes = keyed("a", [keys(part, bits, threshold) for part, (bits, threshold) in plan])
    full = index.groupBy("part", "key").count().filter(F.col("count") > crowded).select("part", "key")

    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = (
        probes.join(index.join(full, ["part", "key"], "left_anti"), ["part", "key"])
        .filter((F.col("a") < F.col("b")) & (apart <= max_bits))
        .select("a", "b")
    )
    # Two fingerprints within 2 bits share a neighbour at 1 bit or less from both.
    reach = probes.join(full, ["part", "key"], "left_semi").select("a").distinct()
    around = _flips(list(range(BITS)), 1 if max_bits == 2 else 0)
    if max_bits == 1:  # a and its neighbour b share the value in which their differing bit is cleared
        spots = F.array(*[F.struct(F.lit(b).alias("n"), F.col("a").bitwiseAND(F.lit(~(1 << b) if b < 63 else (1 << 63) - 1)).alias("v")) for b in range(BITS)])
    else:
        spots = F.transform(F.array(*[F.lit(x) for x in around]), lambda f: F.struct(F.lit(0).alias("n"), F.col("a").bitwiseXOR(f).alias("v")))
    spots = reach.select("a", F.explode(spots).alias("s"))
    hubs = spots.groupBy("s").agg(F.min("a").alias("b"), F.count("*").alias("n")).filter("n > 1").select("s", "b")
    linked = spots.join(hubs, "s").filter("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))
    return near.union(linked).distinct()


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document with its fingerprint and near-duplicate group.

    Returns one row per input row: the id, ``print`` (signed 64-bit fingerprint) and
    ``component_id``, the smallest id that is reachable over fingerprints that differ
    in at most ``max_bits`` bits. Null and empty texts have fingerprint 0 and are
    linked like others. Repeated rows stay; other columns are not read. A group whose
    ids are all null has a null ``component_id``. An empty table gives no rows.
    """
    spark = docs.sparkSession
    marked = stored(docs.select(F.col(id_col), fingerprint(text_col, words).alias("print")), "fingerprints")
    firsts = stored(marked.groupBy("print").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    links = similar_prints(firsts.select("print"), max_bits)
    roots = connected_components(links)
    named = firsts.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "root").select("print", "component_id")
    return marked.join(groups, "print").select(id_col, "print", "component_id")


def without_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest id stays; a document without an id only if its whole group
    has none. Of rows with equal ids one stays.
    """
    # The document's own columns stay inside one struct, so that none clashes with the columns used here.
    kept = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    key = F.struct(F.col(f"doc.{id_col}").isNull().alias("unnamed"), F.col(f"doc.{id_col}").alias("id"), "row")
    texts = kept.select(key.alias("key"), F.col(f"doc.{text_col}").alias("text"))
    groups = near_duplicate_groups(texts, id_col="key", text_col="text", words=words, max_bits=max_bits)
    copies = groups.filter(~F.col("key").eqNullSafe(F.col("component_id"))).select("key.row")
    return kept.join(copies, "row", "left_anti").select("doc.*")
