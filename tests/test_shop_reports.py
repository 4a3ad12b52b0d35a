"""Crawlers, return times, demand, carts and near-equal names against SQL and plain versions."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.operators import shop_reports_sql as sql
from clickpath.operators.carts import abandoned_carts
from clickpath.operators.crawlers import click_gaps, exact_median, find_crawlers, without_crawlers
from clickpath.operators.demand import demand_breaks, steady_stretches
from clickpath.operators.near_names import near_equal_product_names
from clickpath.operators.return_times import shopper_return_times
from clickpath.plans import jobs
from tests.oracle import assert_same_rows, data_dir, duckdb_rows
from tests.rows import events

STATED = {
    "reports_without_crawlers": (jobs.reports_without_crawlers, sql.CRAWLERS_SQL),
    "shopper_return_times": (jobs.shopper_return_times, sql.SHOPPER_RETURN_TIMES_SQL),
    "abandoned_carts": (jobs.abandoned_carts, sql.ABANDONED_CARTS_SQL),
    "near_equal_product_names": (jobs.near_equal_product_names, sql.NEAR_EQUAL_PRODUCT_NAMES_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", STATED)
def test_equals_sql(spark, name, scale):
    job, statement = STATED[name]
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, statement, ("shop_events", "purchase_events")))


def test_steady_clicks_make_a_crawler(spark):
    # Made-up shoppers: 20 with long and short pauses, and one that clicks every 7 seconds.
    pauses, rows = random.Random(5), [("c", "P", "machine", 7 * i, "view") for i in range(150)]
    for user in range(20):
        second = 0.0
        for _ in range(120):
            second += pauses.expovariate(1 / 40)
            rows.append(("c", "P", f"person {user}", round(second, 3), "view"))
    rows += [("c", "P", None, 7 * i, "view") for i in range(150)] + [("c", "P", "rare", 7 * i, "view") for i in range(50)]
    clicks = events(spark, rows)
    users = find_crawlers(clicks)
    assert users.count() == 21
    assert [(r.userId, r.gaps, r.unevenness) for r in users.where("crawler").collect()] == [("machine", 149, 0.0)]
    assert without_crawlers(clicks, users).count() == len(rows) - 150
    assert find_crawlers(clicks.limit(0)).count() == 0


def test_gaps_do_not_depend_on_how_time_is_cut(spark):
    # Made-up clicks, some at one instant, some without a user or a time.
    pauses, times = random.Random(9), {"a": [0.0], "b": [0.0], "still": [5.0] * 9}
    for user in "ab":
        for _ in range(200):
            times[user].append(round(times[user][-1] + pauses.choice([0, 0, 0.25, 3, 700, 90_000]), 3))
    rows = [("c", "P", user, second, "view") for user, seconds in times.items() for second in seconds]
    rows += [("c", "P", None, 1, "view"), ("c", "P", "a", None, "view"), ("c", "P", "once", 1, "view")]
    expected = {user: (len(seconds) - 1, np.std(np.diff(seconds)) / max(np.mean(np.diff(seconds)), 1e-9)) for user, seconds in times.items()}
    for chunk_seconds in (1, 3_600, 10**9):
        found = {r.userId: (r.gaps, r.unevenness) for r in click_gaps(events(spark, rows), 1, chunk_seconds).collect()}
        assert found == {user: (gaps, pytest.approx(uneven, rel=1e-9)) for user, (gaps, uneven) in expected.items()}


def test_median_of_many_rows_is_exact(spark):
    for n in (1, 2, 999, 1000, 30_001):
        values = [math.floor(1000 * random.Random(i).random()) / 7 for i in range(n)]
        rows = spark.createDataFrame([(v,) for v in values], "v double")
        assert exact_median(rows, F.col("v"), accuracy=100) == pytest.approx(float(np.median(values)), abs=1e-9)


def every_division(series, break_cost):
    """The best stretches by trying every set of breaks."""
    n, found = len(series), []
    for count in range(n):
        for breaks in combinations(range(1, n), count):
            cost, edges = break_cost * count, [0, *breaks, n]
            for a, b in zip(edges, edges[1:]):
                s = sum(series[a:b])
                cost -= s * math.log(s / (b - a)) if s else 0
            found.append((round(cost, 7), count, breaks, [(a, b, sum(series[a:b])) for a, b in zip(edges, edges[1:])]))
    return min(found)[3]


def test_stretches_equal_the_best_of_all_divisions():
    numbers = random.Random(3)
    for trial in range(150):
        levels = [numbers.choice([0, 0, 1, 5, 20]) for _ in range(3)]
        series = [max(0, level + numbers.randint(-1, 1)) if level else 0 for level in levels for _ in range(numbers.randint(1, 4))]
        hours = np.flatnonzero(series)
        if len(hours):
            cost = numbers.choice([0.5, 2.0, 8.0])
            assert steady_stretches(hours, np.array(series)[hours], len(series), cost) == every_division(series, cost), series


def test_stretches_cover_every_hour_of_each_category(spark):
    folder = data_dir("odd")
    got = demand_breaks(jobs.read_shop_events(spark, folder)).collect()
    first, last = duckdb_rows(folder, "SELECT epoch_us(min(eventTime)) // 3600000000 AS a, epoch_us(max(eventTime)) // 3600000000 AS b FROM shop_events", ("shop_events",)).iloc[0]
    sessions = {r.category: r.n for r in jobs.session_summaries(spark, folder).where("sessionStartTime IS NOT NULL").groupBy("category").agg(F.count("*").alias("n")).collect()}
    assert {r.category for r in got} == sessions.keys()
    for category, n in sessions.items():
        stretches = sorted((r.startTime, r.hours, r.sessions) for r in got if r.category == category)
        assert sum(h for _, h, _ in stretches) == last - first + 1
        assert sum(s for *_, s in stretches) == n
        for (start, hours, _), (following, *_) in zip(stretches, stretches[1:]):
            assert (following - start).total_seconds() == 3600 * hours


def test_no_rows_without_events(spark):
    none = events(spark, [])
    for result in (shopper_return_times(none), abandoned_carts(none, none), near_equal_product_names(none), demand_breaks(none)):
        assert result.count() == 0
