"""The tree of conversation beginnings: which conversations start with the same turns.

Conversations are indexed in shards of consecutive ids. A shard keeps, for each position
and turn, the set of its conversations with that turn there, as a bitmap. Intersecting a
node's set with the turns at the next position gives its children, depth first. Nodes of
all shards are then merged by a digest of their turns. The number of shuffles does not
depend on the depth of the tree, and a beginning shared by very many conversations
reaches the merge as one row per shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.arrow_rows import batches_of, rows_of
from clickpath.llm.digests import content_digest
from clickpath.llm.tables import stored

ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"

_LOCAL = pa.schema(
    [("shard", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("first", pa.int64()), ("convs", pa.int64()), ("words", pa.int64())]
    + [("ends", pa.list_(pa.int64()))]
)
_PARTIAL = pa.schema([("node", pa.binary())] + [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")])


def _members(bits: int, base: int) -> list[int]:
    return [base + i for i, bit in enumerate(reversed(bin(bits))) if bit == "1"] if bits else []


class _Position:
    """The turns at one position of a shard."""

    def __init__(self) -> None:
        self.present = 0
        self.turn_of: dict[int, bytes] = {}
        self.holders: dict[bytes, int] = defaultdict(int)
        self.words: dict[bytes, int] = {}

    def add(self, member: int, turn: bytes, words: int) -> None:
        self.present |= 1 << member
        self.turn_of[member] = turn
        self.holders[turn] |= 1 << member
        self.words[turn] = words


def _walk(open_nodes: list[tuple], index: dict[int, _Position], last: int | None, shard: int, base: int) -> Iterator[tuple]:
    """Rows of all nodes below ``open_nodes`` up to the position before ``last``.

    Nodes at ``last`` have their children in the next block and replace the open nodes.
    """
    stack = list(open_nodes)
    open_nodes.clear()
    while stack:
        entry = stack.pop()
        depth, node, parent, members, words = entry
        if depth == last:
            open_nodes.append(entry)
            continue
        below = index.get(depth + 1)
        going = members & below.present if below else 0
        yield shard, depth, node, parent, base + (members & -members).bit_length() - 1, members.bit_count(), words, _members(members ^ going, base)
        while going:
            turn = below.turn_of[(going & -going).bit_length() - 1]
            child = members & below.holders[turn]
            going ^= child
            stack.append((depth + 1, blake2b(node + turn, digest_size=16).digest(), node, child, below.words[turn]))


def _shard_nodes(batches: Iterator[pa.RecordBatch], shard_bits: int, block_size: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard's own tree, from turns in order of shard and position."""

    def nodes() -> Iterator[tuple]:
        for shard, rows in groupby(rows_of(batches), itemgetter(0)):
            base, open_nodes = shard << shard_bits, []
            for block, turns in groupby(rows, lambda r: max(r[1] - 1, 0) // block_size):
                index: dict[int, _Position] = defaultdict(_Position)
                everyone = 0
                for _, position, member, turn, words in turns:
                    everyone |= 1 << member
                    if position:
                        index[position].add(member, turn, words)
                if block == 0:
                    open_nodes = [(0, ROOT, None, everyone, 0)]
                yield from _walk(open_nodes, dict(index), (block + 1) * block_size, shard, base)
            yield from _walk(open_nodes, {}, None, shard, base)

    return batches_of(nodes(), _LOCAL)


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's share of the sums over subtrees, from nodes in order of shard, deepest first.

    A node counts in the shard of its smallest conversation only. Nodes wait for their
    parent, one level at a time, to learn its smallest conversation.
    """

    def parts() -> Iterator[tuple]:
        for _, rows in groupby(rows_of(batches), itemgetter(0)):
            waiting: dict[bytes, list[tuple]] = {}
            for _, level in groupby(rows, itemgetter(1)):
                here: dict[bytes, list[tuple]] = defaultdict(list)
                for _, depth, node, parent, first, words, conv_id, convs, ended in level:
                    children = waiting.pop(node, [])
                    owned = first == conv_id
                    leaves = int(owned and convs == ended) + sum(c[6] for c in children)
                    saved = (convs - 1) * words * owned + sum(c[7] for c in children)
                    row = node, conv_id, depth, None, convs, sum(c[8] for c in children), leaves, saved, int(owned)
                    yield from ((*c[:3], conv_id, *c[4:8]) for c in children)
                    if parent is None:
                        yield row[:8]
                    else:
                        here[parent].append(row)
                waiting = here

    return batches_of(parts(), _PARTIAL)


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, *, shard_bits: int = 10, block_size: int = 256) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, and where each conversation ends in it.

    ``turns`` has ``conv_id`` (a whole number), ``turn`` (any orderable type, nulls first),
    ``role`` and ``text``; further columns are ignored. ``ids`` may list conversations
    (``conv_id``) that have no turns; they end at the root. A node is a distinct sequence of
    first turns; conversations that start with it are its members.

    The first table has one row per node: ``node`` (a digest of its turns), ``conv_id`` (the
    smallest member), ``depth`` (turns, 0 for the root), ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree, itself included) and ``saved_tokens`` (words that need no second processing
    if every node in its subtree is processed once for all its members). The second one has
    ``node``, ``shard`` and ``conv_ids``: the conversations that end at the node, in
    ascending order over the shards of a node.

    Null roles and texts count as empty. Turns with equal ``turn`` are ordered by a digest of
    their content, and repeated rows are turns of their own. Rows without ``conv_id`` are
    left out. Without any conversation both tables are empty.

    A shard covers ``2 ** shard_bits`` consecutive ids and is indexed ``block_size`` positions
    at a time, which bounds what a task holds. A conversation's turns are numbered in one
    task, which spills to disk if it must.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, "turn", content_digest(role, text).alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if ids is not None:
        rows = rows.unionByName(ids.select(conv_id), allowMissingColumns=True)
    shard = F.shiftright("conv_id", shard_bits)
    in_order = Window.partitionBy("shard", "conv_id").orderBy(F.col("content").isNotNull(), F.col("turn").asc_nulls_first(), "content")
    placed = (
        rows.filter("conv_id is not null")
        .withColumn("shard", shard)
        .repartition("shard")
        .withColumn("position", F.count("content").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("shard", "position", (F.col("conv_id") - F.shiftleft("shard", shard_bits)).alias("member"), "content", "words")
        .sortWithinPartitions("shard", "position")
    )
    schema = "shard long, depth long, node binary, parent binary, first long, convs long, words long, ends array<long>"
    local = stored(placed.mapInArrow(lambda batches: _shard_nodes(batches, shard_bits, block_size), schema), "shard-trees")

    everywhere = Window.partitionBy("node")
    merged = local.select("shard", "depth", "node", "parent", "first", "words", "convs", F.size("ends").alias("ended")).select(
        "shard", "depth", "node", "parent", "first", "words", *[f(c).over(everywhere).alias(n) for f, c, n in ((F.min, "first", "conv_id"), (F.sum, "convs", "n"), (F.sum, "ended", "e"))]
    )
    partial = (
        merged.repartition("shard")
        .sortWithinPartitions("shard", F.desc("depth"))
        .mapInArrow(_subtree_sums, "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    )
    nodes = partial.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")], *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    )
    return nodes, local.filter(F.size("ends") > 0).select("node", "shard", F.col("ends").alias("conv_ids"))
