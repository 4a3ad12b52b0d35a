"""Users who click as steadily as a machine.

People pause now and then, so the gaps between their clicks vary far more than their mean.
A user whose gaps are much more even than is usual among the others is taken for a crawler.
Usual is measured by medians, which a share of crawlers hardly moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import sort_partitions, stored

#: Gaps that a user needs before their evenness is judged.
MIN_GAPS = 100

#: Distance from the median, in robust standard deviations, beyond which a user is a crawler.
MAX_SCORE = 3.5

#: The median absolute deviation times this is the standard deviation of normal values.
_DEVIATIONS = 1.4826


def click_gaps(events: DataFrame, min_gaps: int = MIN_GAPS, chunk_seconds: int = 86_400) -> DataFrame:
    """How uneven the gaps between each user's clicks are: ``userId, gaps, unevenness``.

    ``unevenness`` is the gaps' standard deviation over their mean, 0 if all are 0. Rows
    without a user or time are left out, and so are users with fewer than ``min_gaps`` gaps.

    Clicks at one instant become one row first. These are put in order within chunks of time,
    each of which leaves one row with its number of gaps, their mean and their variance. A
    user's chunks are then joined in order, so a very busy user is spread over many tasks and
    the clicks are read once.
    """
    us = F.unix_micros("eventTime")
    instants = (
        events.where(F.col("userId").isNotNull() & us.isNotNull())
        .groupBy("userId", us.alias("us"))
        .agg(F.count("*").alias("clicks"))
        .withColumn("chunk", F.floor(F.col("us") / (chunk_seconds * 1_000_000)))
    )
    dealt = instants.repartition(sort_partitions(events), "userId", "chunk")
    moved = dealt.withColumn("gap", F.col("us") - F.lag("us").over(Window.partitionBy("userId", "chunk").orderBy("us")))
    chunks = moved.groupBy("userId", "chunk").agg(
        F.sum("clicks").alias("clicks"),
        F.min("us").alias("first"),
        F.max("us").alias("last"),
        F.count("gap").alias("moves"),
        F.coalesce(F.avg("gap"), F.lit(0.0)).alias("move"),
        F.coalesce(F.var_pop("gap"), F.lit(0.0)).alias("spread"),
    )
    user = Window.partitionBy("userId")
    chunks = chunks.withColumn("pause", F.col("first") - F.lag("last").over(user.orderBy("chunk")))
    chunks = chunks.withColumns({"gaps": F.sum("clicks").over(user) - 1, "span": F.max("last").over(user) - F.min("first").over(user)})
    # Squared distances from the user's mean: gaps within the chunk, gaps of 0 between clicks at one instant, and the pause before the chunk.
    mean = F.col("span") / F.col("gaps")
    within = F.col("moves") * (F.col("spread") + (F.col("move") - mean) ** 2) + (F.col("clicks") - 1 - F.col("moves")) * mean**2
    squares = F.sum(within + F.coalesce((F.col("pause") - mean) ** 2, F.lit(0.0)))
    users = chunks.where(F.col("gaps") >= max(min_gaps, 1)).groupBy("userId", "gaps", "span").agg(squares.alias("squares"))
    uneven = F.when(F.col("span") == 0, F.lit(0.0)).otherwise(F.sqrt(F.col("squares") / F.col("gaps")) / mean)
    return users.select("userId", "gaps", uneven.alias("unevenness"))


def exact_median(rows: DataFrame, value: Column, accuracy: int = 10_000) -> float | None:
    """The median of a number over all rows, interpolated; null without any.

    A sketch finds two values close around the middle. Only what lies between them is then
    ranked, some ``4 / accuracy`` of all rows. ``rows`` is read twice, so store it first.
    """
    values = rows.select(value.alias("value")).where(F.col("value").isNotNull())
    edge = 2 / accuracy
    n, bounds = values.agg(F.count("*"), F.percentile_approx("value", [0.5 - edge, 0.5 + edge], accuracy)).first()
    if not n:
        return None
    # Short tables: the middle two values may lie just outside the sketch's two.
    low, high = bounds if n > accuracy else (float("-inf"), float("inf"))
    inside = F.col("value").between(low, high)
    below, count = values.agg(F.count_if(F.col("value") < low), F.count_if(inside)).first()
    place = ((n - 1) / 2 - below) / max(count - 1, 1)
    return values.where(inside).agg(F.percentile("value", F.lit(place))).first()[0]


def find_crawlers(events: DataFrame, min_gaps: int = MIN_GAPS, max_score: float = MAX_SCORE) -> DataFrame:
    """Every user with enough clicks to judge: ``userId, gaps, unevenness, score, crawler``.

    ``score`` says by how many robust standard deviations a user's gaps are more even than
    the median user's. It is null, and nobody a crawler, if at least half are equally even.
    The result is a stored table.
    """
    users = stored(click_gaps(events, min_gaps), "click-gaps")
    middle = exact_median(users, F.col("unevenness"))
    deviation = exact_median(users, F.abs(F.col("unevenness") - F.lit(middle)))
    score = F.lit(None).cast("double") if not deviation else (F.lit(middle) - F.col("unevenness")) / (_DEVIATIONS * deviation)
    judged = users.withColumn("score", score)
    return stored(judged.withColumn("crawler", F.coalesce(F.col("score") > max_score, F.lit(False))), "crawlers")


def without_crawlers(events: DataFrame, users: DataFrame) -> DataFrame:
    """The clicks of everyone else; ``users`` is the result of :func:`find_crawlers`.

    The crawlers are stored on their own first. Spark then sees how few they are and drops
    their clicks where it reads them, instead of shuffling all clicks to meet the judged users.
    """
    found = stored(users.where("crawler").select("userId"), "crawler-users")
    return events.join(found, "userId", "left_anti").select(*events.columns)
