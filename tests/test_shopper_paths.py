"""Period reports, purchase credit and click paths against plain versions over the odd tables."""

import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
from clickpath.operators.purchase_credit import category_purchase_credit
from clickpath.operators.sessions import tag_sessions
from clickpath.plans import jobs

EVENTS = "category string, product string, userId string, eventTime timestamp, eventType string"


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_periods_from_daily_summaries(spark):
    wanted = defaultdict(list)
    sessions = [r for r in jobs.session_summaries(spark, _odd()).selectExpr("*", "to_date(sessionStartTime) AS day").collect() if r.day]
    first = min(r.day for r in sessions)
    for r in sessions:
        for period, start in (("day", r.day), ("week", r.day - timedelta(r.day.weekday())), ("all", first)):
            wanted[period, start, r.category, False].append((r.userId, r.duration))
            wanted[period, start, None, True].append((r.userId, r.duration))
    got = {(r.period, r.periodStart, r.category, r.allCategories): r for r in jobs.engagement_by_period(spark, _odd()).collect()}
    assert isinstance(first, date) and got.keys() == wanted.keys()
    for key, rows in wanted.items():
        shoppers, lengths, r = len({u for u, _ in rows}), [d for _, d in rows], got[key]
        assert r.sessions == len(rows)
        assert abs(r.shoppers - shoppers) <= max(2, 0.05 * shoppers)
        below, upto, off = sum(d < r.medDuration for d in lengths), sum(d <= r.medDuration for d in lengths), 0.01 * len(rows) + 1
        assert r.medDuration in lengths and below + 1 - off <= len(rows) / 2 <= upto + off


def plain_credit(clicks, purchases):
    """Removal effects and credit by solving the chain anew without each category."""
    rows = defaultdict(list)
    for r in clicks:
        if r.userId is not None and r.eventTime is not None and r.category is not None:
            rows[r.userId].append((r.eventTime, 0, r.category))
    for r in purchases:
        if r.userId is not None and r.eventTime is not None:
            rows[r.userId].append((r.eventTime, 1, ""))
    steps = Counter()
    for ways in rows.values():
        at = "start"
        for _, bought, category in sorted(ways):
            to = "bought" if bought else ("in", category)
            if at != "start" or not bought:
                steps[at, to] += 1
            at = "start" if bought else to
        if at != "start":
            steps[at, "left"] += 1
    states = ["start", *sorted({to for _, to in steps if isinstance(to, tuple)})]
    leaving = Counter()
    for (at, _), n in steps.items():
        leaving[at] += n

    def chance(removed=None):
        moves = np.array([[steps[a, b] / max(leaving[a], 1) * (b != removed) for b in states] for a in states])
        return np.linalg.solve(np.eye(len(states)) - moves, [steps[a, "bought"] / max(leaving[a], 1) for a in states])[0]

    whole, paths = chance(), sum(n for (_, to), n in steps.items() if to == "bought")
    effects = {s[1]: 1 - chance(s) / whole if paths else 0.0 for s in states[1:]}
    return {c: (e, paths * e / sum(effects.values()) if paths else 0.0) for c, e in effects.items()}


def test_purchase_credit_equals_solving_without_each_category(spark):
    clicks, purchases = (spark.read.parquet(f"{_odd()}/{t}.parquet") for t in ("shop_events", "purchase_events"))
    for bought in (purchases, purchases.limit(0)):
        got = {r.category: (r.removalEffect, r.credit) for r in category_purchase_credit(clicks, bought).collect()}
        want = plain_credit(clicks.collect(), bought.collect())
        assert got.keys() == want.keys()
        assert all(np.allclose(got[c], want[c], atol=1e-9) for c in want)
    assert category_purchase_credit(clicks.limit(0), purchases).count() == 0


def test_click_paths_equal_plain_growth_of_paths(spark):
    events = spark.read.parquet(f"{_odd()}/shop_events.parquet")
    series = defaultdict(list)
    for r in tag_sessions(events).collect():
        if r.eventTime is not None and r.eventType is not None:
            series[r.sessionId].append((r.eventTime, r.eventType.replace("_", " ").strip(" ").lower()))
    series = [[kind for _, kind in sorted(acts)] for acts in series.values()]
    want, waiting = {}, [((), [(s, 0) for s in series])]
    while waiting:
        path, rests = waiting.pop()
        after = defaultdict(list)
        for acts, at in rests:
            for kind in set(acts[at:]):
                after[kind].append((acts, acts.index(kind, at) + 1))
        for kind, found in after.items():
            if len(found) / len(series) >= 0.02:
                want[(*path, kind)] = len(found)
                waiting.append(((*path, kind), found))
    got = {r.path: (r.length, r.sessions, r.share) for r in jobs.frequent_click_paths(spark, _odd()).collect()}
    assert got == {" > ".join(path): (len(path), n, n / len(series)) for path, n in want.items()}
