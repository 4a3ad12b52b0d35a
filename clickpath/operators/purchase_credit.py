"""How much each category on the way to a purchase contributes to it.

Shoppers' ways are read as a Markov chain over categories that ends in a purchase or in
leaving. A category's credit follows from how much the chance of a purchase falls if every
shopper who enters the category leaves instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The chain is solved as one matrix with a row per category.
MAX_CATEGORIES = 5_000


def category_steps(events: DataFrame, purchases: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """How often shoppers go from one category to the next, to a purchase, or away.

    Columns: ``source`` (null at the start of a way), ``target`` (null at its end),
    ``bought`` (whether it ends in a purchase) and ``steps``. A way starts with a shopper's
    first click or the first one after a purchase. At one time clicks come before purchases,
    in order of category. Rows without a user or time and clicks without a category are left
    out; a purchase without clicks since the last one makes no way.

    Steps within a chunk of time come from the chunk's rows, and those between chunks from
    one row per shopper and chunk, so a very busy shopper is spread over many tasks.
    """
    clicks = events.where(F.col("category").isNotNull()).select("userId", "eventTime", F.lit(False).alias("purchase"), "category")
    bought = purchases.select("userId", "eventTime", F.lit(True).alias("purchase"), F.lit(None).cast("string").alias("category"))
    rows = (
        clicks.union(bought)
        .where(F.col("userId").isNotNull() & F.col("eventTime").isNotNull())
        .select("userId", F.floor(F.unix_seconds("eventTime") / chunk_seconds).alias("chunk"), F.struct("eventTime", "purchase", "category").alias("after"))
    )
    chunks = rows.groupBy("userId", "chunk").agg(F.min("after").alias("first"), F.max("after").alias("last"))
    within = rows.withColumn("before", F.lag("after").over(Window.partitionBy("userId", "chunk").orderBy("after"))).where(F.col("before").isNotNull())
    between = chunks.withColumn("before", F.lag("last").over(Window.partitionBy("userId").orderBy("chunk"))).withColumnRenamed("first", "after")
    ends = chunks.groupBy("userId").agg(F.max("last").alias("before")).withColumn("after", F.lit(None).cast(rows.schema["after"].dataType))
    steps = within.select("before", "after").union(between.select("before", "after")).union(ends.select("before", "after"))
    return (
        # A purchase has no category, so what follows one starts a new way.
        steps.select(F.col("before.category").alias("source"), F.col("after.category").alias("target"), F.coalesce("after.purchase", F.lit(False)).alias("bought"))
        .where(F.col("source").isNotNull() | F.col("target").isNotNull())
        .groupBy("source", "target", "bought")
        .agg(F.count("*").alias("steps"))
    )


def category_purchase_credit(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """The share of purchases owed to each category.

    Columns: ``category``; ``removalEffect``, the share of the chance to buy that is lost if
    every step into the category leads away; and ``credit``, the number of purchases that
    clicks lead to, divided among the categories in proportion to it. Both are 0 without
    such purchases. See :func:`category_steps` for the rows that count.

    Only the step counts of pairs of categories reach the driver. More than
    ``MAX_CATEGORIES`` categories raise an error; group the rarest ones first.
    """
    steps = category_steps(events, purchases)
    names = [r.target for r in steps.select("target").where(F.col("target").isNotNull()).distinct().orderBy("target").limit(MAX_CATEGORIES + 1).collect()]
    if len(names) > MAX_CATEGORIES:
        raise ValueError(f"more than {MAX_CATEGORIES} categories")
    place = {name: i for i, name in enumerate([None, *names])}
    moves, buys, paths = np.zeros((len(place), len(place))), np.zeros(len(place)), 0
    leaving = np.zeros(len(place))
    for step in steps.collect():  # at most one row per pair of categories
        source = place[step.source]
        leaving[source] += step.steps
        if step.target is not None:
            moves[source, place[step.target]] = step.steps
        elif step.bought:
            buys[source] = step.steps
            paths += step.steps
    leaving = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(place)) - moves / leaving[:, None])  # expected visits of each state from each other
    chance = visits @ (buys / leaving)
    # The chance lost with a category is that of ever reaching it, times that of buying from there.
    lost = visits[0] / np.diag(visits) * chance
    effect = lost[1:] / chance[0] if paths else np.zeros(len(names))
    credit = paths * effect / effect.sum() if paths else effect
    rows = [(name, float(e), float(c)) for name, e, c in zip(names, effect, credit, strict=True)]
    return events.sparkSession.createDataFrame(rows, "category string, removalEffect double, credit double")
