"""Stretches of time with steady demand, so that lasting rises and falls show as breaks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.sessions import session_table
from clickpath.schema import SESSION_GAP_SECONDS

#: How much better two stretches must fit than one (in log likelihood) to be told apart.
BREAK_COST = 8.0


def steady_stretches(hours: np.ndarray, sessions: np.ndarray, end: int, break_cost: float = BREAK_COST) -> list[tuple[int, int, int]]:
    """The cheapest division of the hours 0 to ``end`` into stretches: first hour, end, sessions.

    ``hours`` are the hours with any sessions, in order, and ``sessions`` their numbers. A
    stretch of h hours and s sessions costs ``-s ln(s / h)``, and each break ``break_cost``.
    Of equal costs the division with fewer breaks is taken, then the one that breaks earlier.

    A break within a run of empty hours never beats one at either end of the run, so only the
    edges of hours with sessions are tried. Working from the end, an edge is given up once
    breaking at a later step is cheaper whatever comes before.
    """
    edges = np.unique(np.concatenate([[0, end], hours, hours + 1]))
    upto = np.concatenate([[0], np.cumsum(sessions)])[np.searchsorted(hours, edges)]  # sessions before each edge
    last = len(edges) - 1
    best, breaks, following = np.zeros(last + 1), np.zeros(last + 1, dtype=np.int64), np.full(last + 1, last)
    open_edges = np.array([last])
    for i in range(last - 1, -1, -1):
        s, h = upto[open_edges] - upto[i], edges[open_edges] - edges[i]
        more = open_edges < last
        cost = -s * np.log(np.maximum(s, 1) / h) + best[open_edges] + break_cost * more
        slack = 1e-9 * max(1.0, abs(cost.min()))  # equal but for rounding
        equal = np.flatnonzero(cost <= cost.min() + slack)
        count = breaks[open_edges[equal]] + more[equal]
        choice = equal[np.lexsort((open_edges[equal], count))[0]]
        best[i], breaks[i], following[i] = cost[choice], breaks[open_edges[choice]] + more[choice], open_edges[choice]
        keep = (cost <= best[i] + break_cost + slack) | ~more
        open_edges = np.append(open_edges[keep], i)
    stretches, i = [], 0
    while i < last:
        j = following[i]
        stretches.append((int(edges[i]), int(edges[j]), int(upto[j] - upto[i])))
        i = j
    return stretches


def demand_breaks(events: DataFrame, break_cost: float = BREAK_COST, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per category, the stretches of hours in which about as many sessions start each hour.

    Columns: ``category, startTime, hours, sessions, perHour``. A category's stretches cover
    each UTC hour from the earliest event of all to the latest once. See
    :func:`steady_stretches` for where they are divided. Sessions without a time are left out.

    A category reaches its task as one row per hour with sessions, however many there are.
    """
    first, last = (F.floor(F.unix_seconds(edge("eventTime")) / 3600) for edge in (F.min, F.max))
    span = events.agg(F.struct(first.alias("first"), last.alias("last")).alias("span")).scalar()
    hour = F.floor(F.unix_seconds("sessionStartTime") / 3600)
    series = (
        session_table(events, gap_seconds)
        .where(F.col("sessionStartTime").isNotNull())
        .groupBy("category", hour.alias("hour"))
        .agg(F.count("*").alias("sessions"))
        .withColumn("span", span)
        .select("category", "hour", "sessions", "span.first", "span.last")
    )

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        start, end = int(rows["first"].iloc[0]), int(rows["last"].iloc[0]) + 1
        found = steady_stretches(rows["hour"].to_numpy() - start, rows["sessions"].to_numpy(), end - start, break_cost)
        return pd.DataFrame(
            [(rows["category"].iloc[0], start + a, b - a, s) for a, b, s in found], columns=["category", "hour", "hours", "sessions"]
        )

    stretches = series.groupBy("category").applyInPandas(divide, "category string, hour long, hours long, sessions long")
    return stretches.select(
        "category", F.timestamp_seconds(F.col("hour") * 3600).alias("startTime"), "hours", "sessions", (F.col("sessions") / F.col("hours")).alias("perHour")
    )
