"""Nearest neighbours by inner product, through an index of k-means bins.

A tree of clusters is fitted on a sample, and all vectors are put into its leaves. A search
visits leaves best first. How many it must visit is measured: for some queries the true
neighbours are found among all vectors, and visits are widened until enough of these lie in
the visited leaves.

Leaves are stored together in blocks of a bounded number of vectors, large ones over several.
A query goes to each block that holds a leaf it visits, and queries are compared in batches,
so memory does not depend on the number of vectors or queries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clickpath.llm.tables import stored
from clickpath.llm.vector_tree import VectorTree

BLOCK = 20_000  # vectors compared with a batch of queries at once
SLICE = 50_000  # queries that one task compares with a block
QUERIES = 256  # queries in a batch
TOLERANCE = 1e-9  # covers rounding differences of the fast product, relative to the lengths


def _usable(vector: str) -> Column:
    """Whether a vector has only finite numbers and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _assigned(vectors: DataFrame, tree: VectorTree) -> DataFrame:
    """All vectors with their leaf."""
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(shared.value.assign(_matrix(batch.column("vector")))))

    return vectors.mapInArrow(assign, vectors.select("*", F.lit(0).alias("leaf")).schema)


def _layout(sizes: dict[int, int], leaves: int) -> list[tuple[int, int]]:
    """First block and number of blocks of each leaf: small leaves share a block."""
    places, block, filled = [], 0, 0
    for leaf in range(leaves):
        size = sizes.get(leaf, 0)
        if filled and filled + size > BLOCK:
            block, filled = block + 1, 0
        parts = max(1, ceil(size / BLOCK))
        places.append((block, parts))
        filled += size
        if parts > 1:
            block, filled = block + parts, 0
    return places


def _visits(queries: DataFrame, tree: VectorTree, places: list[tuple[int, int]], count: int) -> DataFrame:
    """One row per query and block with the leaves that the query visits there."""
    shared = queries.sparkSession.sparkContext.broadcast((tree, places))
    schema = queries.select("id", "vector", F.lit(0).alias("block"), F.array(F.lit(0)).alias("leaves")).schema

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, places = shared.value
        for batch in batches:
            rows, blocks, leaves = [], [], []
            for row, query in enumerate(_matrix(batch.column("vector")) if batch.num_rows else ()):
                in_block: dict[int, list[int]] = {}
                for leaf in tree.visit(query, count):
                    first, parts = places[leaf]
                    for block in range(first, first + parts):
                        in_block.setdefault(block, []).append(leaf)
                rows += [row] * len(in_block)
                blocks += in_block
                leaves += in_block.values()
            sent = batch.take(pa.array(rows, pa.int64()))
            columns = [sent.column("id"), sent.column("vector"), pa.array(blocks, pa.int32()), pa.array(leaves, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(schema))

    return queries.select("id", "vector").mapInArrow(visit, schema)


def _best(queries: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, leaf: np.ndarray, k: int) -> list[np.ndarray]:
    """Query, neighbour, score and leaf of the ``k`` nearest vectors in the leaves that each query visits."""
    wanted, own = _matrix(queries.column("vector")), queries.column("id").to_numpy(zero_copy_only=False)
    lists = queries.column("leaves")
    visitor, visited = np.repeat(np.arange(len(own)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten().to_numpy(zero_copy_only=False)
    scores = np.full((len(own), len(ids)), -np.inf)
    for one in np.unique(visited):
        start, end = np.searchsorted(leaf, [one, one + 1])
        rows = visitor[visited == one]
        scores[rows, start:end] = wanted[rows] @ vectors[start:end].T
    scores[own[:, None] == ids] = -np.inf
    last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
    margin = TOLERANCE * np.linalg.norm(wanted, axis=1) * np.linalg.norm(vectors, axis=1).max()
    query, found = np.nonzero((scores >= (last - margin)[:, None]) & (scores > -np.inf))
    exact = np.cumsum(wanted[query] * vectors[found], axis=1)[:, -1]  # summed in order, so equal vectors score alike
    order = np.lexsort((ids[found], -exact, query))
    query, found, exact = query[order], found[order], exact[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [own[query[kept]], ids[found[kept]], exact[kept], leaf[found[kept]]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Stretches of rows that agree in their first three columns, with these values."""
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, end in pairwise(cuts):
            if start < end:
                yield tuple(keys[start].tolist()), batch.slice(start, end - start)


def _compared(vectors: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query among the leaves that it visits."""
    slices = visits.groupBy("block").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    stock = vectors.join(slices, "block").select(
        "block", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(0).alias("kind"), "leaf", "id", "vector", F.lit(None).cast("array<int>").alias("leaves")
    )
    asked = visits.join(slices, "block").select(
        "block", F.pmod(F.xxhash64("id"), "slices").cast("int").alias("slice"), F.lit(1).alias("kind"), F.lit(0).alias("leaf"), "id", "vector", "leaves"
    )
    schema = vectors.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"), F.lit(0).alias("leaf")).schema
    arrow = to_arrow_schema(schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), lambda run: run[0][:2]):
            parts, stock = [], None
            for (_, _, kind), part in runs:
                if kind == 0:
                    parts.append(part)
                elif parts:
                    if stock is None:
                        ids, leaf, vectors = (pa.concat_arrays([p.column(c) for p in parts]) for c in ("id", "leaf", "vector"))
                        stock = ids.to_numpy(), _matrix(vectors), leaf.to_numpy()
                    for first in range(0, part.num_rows, QUERIES):
                        found = _best(part.slice(first, QUERIES), *stock, k)
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, arrow, strict=True)], schema=arrow)

    sent = stock.union(asked).repartition("block", "slice").sortWithinPartitions("block", "slice", "kind", "leaf")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return sent.mapInArrow(compare, schema).withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)


def _visits_needed(truth: list, tree: VectorTree, recall: float) -> int:
    """The least number of visited leaves that hold the share ``recall`` of the true neighbours."""
    leaves = defaultdict(list)
    for row in truth:
        leaves[row.query_id, tuple(row.vector)].append(row.leaf)
    needed = []
    for (_, query), found in leaves.items():
        place = {leaf: i for i, leaf in enumerate(tree.visit(np.array(query), tree.leaves))}
        needed += [place[leaf] + 1 for leaf in found]
    return sorted(needed)[ceil(recall * len(needed)) - 1] if needed else tree.leaves


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, *, recall: float = 0.95, sample_size: int = 50_000, calibration_size: int = 256
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own row left out.

    Both tables have ``id`` (a whole number) and ``vector`` (numbers); further columns are
    ignored. Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and
    ``score``, the inner product in double precision. The tree is fitted on at most
    ``sample_size`` vectors, and the number of leaves to visit is chosen so that
    ``calibration_size`` queries find the share ``recall`` of their true neighbours.

    Vectors that are null, zero, or hold null or non-finite numbers take no part, nor do those
    of another length than most. With fewer than ``k`` other vectors a query gets them all.
    Of equal vectors only the first ``k + 1`` can be among the nearest, so further copies
    are not compared.
    """
    usable = vectors.select("id", "vector").filter(F.col("id").isNotNull() & _usable("vector"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = lengths or (0, 1)
    usable = usable.filter(F.size("vector") == length)
    asked = queries.select("id", "vector").filter(F.col("id").isNotNull() & _usable("vector") & (F.size("vector") == length))

    def some(rows: DataFrame, share: float, limit: int) -> DataFrame:
        return rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))).limit(limit)

    sample = some(usable, sample_size / total, sample_size).toArrow().combine_chunks()
    sample = _matrix(sample["vector"].combine_chunks()) if sample.num_rows else np.zeros((0, 1))
    tree = VectorTree(sample, max(16, ceil(len(sample) / sqrt(total))))

    copies = Window.partitionBy("vector").orderBy("id")
    compared = usable.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    indexed = stored(_assigned(compared, tree), "indexed-vectors")
    places = _layout({r.leaf: r["count"] for r in indexed.groupBy("leaf").count().collect()}, tree.leaves)
    blocks = vectors.sparkSession.createDataFrame([(leaf, *place) for leaf, place in enumerate(places)], "leaf int, first int, parts int")
    placed = indexed.join(F.broadcast(blocks), "leaf")  # one row per leaf of the tree
    placed = placed.select("id", "vector", "leaf", (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("block"))

    def search(asked: DataFrame, visits: int) -> DataFrame:
        return _compared(placed, stored(_visits(asked, tree, places, visits), "vector-queries"), k)

    tried = some(asked, 2 * calibration_size / max(asked.count(), 1), calibration_size)
    truth = search(tried, tree.leaves).join(tried.withColumnRenamed("id", "query_id"), "query_id").select("query_id", "vector", "leaf").collect()
    return search(asked, _visits_needed(truth, tree, recall)).select("query_id", "rank", "vec_id", "score")
