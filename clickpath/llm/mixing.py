"""Mix document sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's target
repetition rate. The number comes from the inverse Poisson distribution at a point
that a hash of the document picks, so a rerun or a lost executor gives the same mix.
The copies are then put in random order over all partitions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import stored

#: Rates up to this one are drawn at once; a larger rate is the sum of several draws.
_STEP_RATE = 16.0
_STEP_TERMS = 80
#: Up to so many sources, their rates (under 1 kB each) go to every executor; more are joined by a shuffle.
MAX_BROADCAST_SOURCES = 10_000


def uniform(*cols: Column, seed: int) -> Column:
    """A number in [0, 1) picked by a hash of the given values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def poisson_table(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, .. for a rate of at most 16."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("all"))

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(so_far["all"], F.array(F.element_at(so_far["all"], -1) + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEP_TERMS)), start, add, lambda x: x["all"])


def source_rates(docs: DataFrame, source_col: str, weights: Mapping[str, float] | None, size_factor: float) -> DataFrame:
    """Per source its document count, target share and mean repetition rate.

    Without ``weights`` every source gets the same share. With them, shares are in
    proportion to the weights; a source that is not named gets none.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights must not be negative")
        named = F.from_json(F.lit(json.dumps({k: float(w) for k, w in weights.items()})), "map<string,double>")
        weight = F.coalesce(F.try_element_at(named, F.col("source").cast("string")), F.lit(0.0))
    counts = stored(counts.withColumn("weight", weight), "source-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total.weight or 1.0)
    return counts.select("source", "n", share.alias("share"), (share * F.lit(total.n or 0) * size_factor / F.col("n")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_factor: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Documents repeated so that sources reach their target weights, in random order.

    The expected number of rows is ``size_factor`` times the input's. All columns are
    kept as they are, and ``copy`` (1, 2, ..) numbers a document's copies; an input
    column of that name, in any case, is replaced. A null source is a source of its own, and its
    weight is 0 if weights are named. Rows with equal ids share one draw; rows without
    an id are told apart by their content. An empty table gives no rows.
    """
    rates = source_rates(docs, source_col, weights, size_factor)
    few = rates.count() <= MAX_BROADCAST_SOURCES
    steps = F.greatest(F.ceil(F.col("rate") / _STEP_RATE), F.lit(1)).cast("int")
    rates = rates.select(F.struct("source").alias("key"), steps.alias("steps"), poisson_table(F.col("rate") / steps).alias("table"))
    draws = F.transform(F.sequence(F.lit(1), F.col("steps")), lambda k: uniform(F.col("id"), F.col("content"), k, seed=seed))
    repeats = F.aggregate(draws, F.lit(0), lambda n, u: n + F.size(F.filter("table", lambda p: p <= u)))
    # The document's own columns stay inside one struct, so that none clashes with the columns used here.
    doc = F.struct(*[c for c in docs.columns if c.lower() != "copy"])
    rows = docs.select(
        F.struct(F.col(source_col).alias("source")).alias("key"),
        F.col(id_col).alias("id"),
        F.when(F.col(id_col).isNull(), F.xxhash64(F.to_json(doc))).alias("content"),
        doc.alias("doc"),
    )
    drawn = (
        rows.join(F.broadcast(rates) if few else rates, "key")
        .withColumn("n", repeats)
        .filter("n > 0")
        .select("doc", "id", "content", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
        .withColumn("order", F.xxhash64(F.lit(seed + 1), "id", "content", "copy"))
    )
    return drawn.repartition("order").sortWithinPartitions("order").select("doc.*", "copy")
