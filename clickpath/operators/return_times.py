"""How long shoppers take to come back, counting fairly those whose return is still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.sessions import session_table
from clickpath.schema import SESSION_GAP_SECONDS


def shopper_return_times(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per category and day, the share of shoppers not yet back (a Kaplan-Meier estimate).

    A wait begins at the end of each session and ends with the same user's next session in
    the category. Without one it is open, and known to last until the latest event of all. Such a
    wait counts among those still waiting up to that length, and never as a return.

    Columns: ``category``; ``day``, whole days since the session, for each day with returns;
    ``waiting``, the waits of at least that length; ``returned``, those that end on that day;
    and ``notReturned``, the share of shoppers not back by the end of it. Sessions without a
    user or time are left out.
    """
    sessions = session_table(events, gap_seconds).where(F.col("userId").isNotNull() & F.col("sessionStartTime").isNotNull())
    following = F.lead("sessionStartTime").over(Window.partitionBy("userId", "category").orderBy("sessionStartTime"))
    waits = sessions.select("category", "sessionEndTime", following.alias("back"))
    latest = events.agg(F.max("eventTime")).scalar()
    until = F.unix_micros(F.coalesce("back", latest))
    day = F.floor((until - F.unix_micros("sessionEndTime")) / 86_400_000_000).cast("int")
    # From here on there is one row per category and day.
    lengths = waits.groupBy("category", day.alias("day")).agg(F.count("*").alias("waits"), F.count("back").alias("returned"))
    longer = Window.partitionBy("category").orderBy(F.desc("day"))
    with_returns = lengths.withColumn("waiting", F.sum("waits").over(longer)).where(F.col("returned") > 0)
    upto = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.product(1 - F.col("returned") / F.col("waiting")).over(upto)
    return with_returns.select("category", "day", "waiting", "returned", left.alias("notReturned"))
