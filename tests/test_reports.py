"""Median, time-spent buckets, product visits and rankings on small hand-built rows."""

from pyspark.sql import functions as F

from clickpath import operators as ops
from clickpath.operators.shoppers import session_event_funnel
from tests.rows import clicks, events, visits


def _median(df):
    return {r.category: r.medDuration for r in ops.median_session_duration(df).collect()}


def _buckets(df, op=ops.user_duration_buckets):
    return {(r.category, r.userCategory): r.cnt for r in op(df).collect()}


def _dwell(df):
    return sorted(
        ((r.userId, r.product, r.totalDuration) for r in ops.product_dwell(df).collect()),
        key=lambda t: (t[0], t[1] or "", t[2]),
    )


def test_median_counts_each_session_once(spark):
    # books: sessions of 20, 106, 107, 108 and 136 s over four users; phones: two 0 s sessions.
    rows = []
    for user, (start, length) in enumerate([(0, 20), (1000, 106), (3000, 107), (5000, 108), (7000, 136)]):
        rows += [("books", "B", f"user {user}", start, "v"), ("books", "B", f"user {user}", start + length, "v")]
        rows.append(("books", "B", f"user {user}", start + length / 2, "v"))
    rows += [("phones", "P", "user 9", 0, "v"), ("phones", "P", "user 9", 317, "v")]
    rows += [("notebooks", "N", "user 8", 0, "v"), ("notebooks", "N", "user 8", 134, "v")]
    assert _median(events(spark, rows)) == {"books": 107.0, "phones": 0.0, "notebooks": 134.0}


def test_median_interpolates(spark):
    # Sessions of 10 s and 21 s: the exact median lies between them.
    assert _median(clicks(spark, [0, 10, 1000, 1021])) == {"c": 15.5}


def test_median_of_only_null_times_is_null(spark):
    assert _median(clicks(spark, [None])) == {"c": None}


def test_approx_median_is_close(spark):
    rows = [("c", "A", f"u{i}", 0, "v") for i in range(101)]
    rows += [("c", "A", f"u{i}", i, "v") for i in range(101)]
    got = ops.approx_median_session_duration(events(spark, rows)).first()
    assert got.category == "c" and abs(got.medDuration - 50) <= 1


def test_bucket_edges(spark):
    rows = []
    for user, span in enumerate([59, 60, 300, 301]):
        rows += [("c", "A", f"u{user}", 0, "v"), ("c", "A", f"u{user}", span, "v")]
    got = _buckets(events(spark, rows))
    assert got == {("c", "less than 1 min"): 1, ("c", "1 to 5 mins"): 2, ("c", "more than 5 mins"): 1}


def test_span_counts_idle_time_but_session_time_does_not(spark):
    df = clicks(spark, [0, 50, 1000, 1040])
    assert _buckets(df) == {("c", "more than 5 mins"): 1}
    assert _buckets(df, ops.user_session_time_buckets) == {("c", "1 to 5 mins"): 1}


def test_only_null_times_is_long(spark):
    assert _buckets(clicks(spark, [None])) == {("c", "more than 5 mins"): 1}


def test_user_category_spans(spark):
    df = events(
        spark,
        [("c", "A", "u", 0, "v"), ("c", "A", "u", 4908, "v"), ("d", "A", "u", 7, "v")],
    )
    got = sorted((r.category, r.userId, r.duration) for r in ops.user_category_spans(df).collect())
    assert got == [("c", "u", 4908), ("d", "u", 0)]


def test_visit_has_no_timeout(spark):
    df = visits(spark, [("iPhone X", 0), ("iPhone X", 317)])
    assert _dwell(df) == [("u1", "iPhone X", 317)]


def test_revisit_adds_up(spark):
    df = visits(spark, [("A", 0), ("A", 10), ("B", 20), ("A", 30), ("A", 35)])
    assert _dwell(df) == [("u1", "A", 15), ("u1", "B", 0)]
    assert ops.product_visits(df).count() == 3


def test_rows_out_of_order(spark):
    df = visits(spark, [("Java", 102), ("Java", 100), ("Scala", 0), ("Scala", 50), ("Scala", 99)])
    assert _dwell(df) == [("u1", "Java", 2), ("u1", "Scala", 99)]


def test_tie_at_product_change(spark):
    df = visits(spark, [("A", 0), ("A", 10), ("B", 10), ("B", 30)])
    assert _dwell(df) == [("u1", "A", 0), ("u1", "B", 20)]


def test_null_product(spark):
    df = visits(spark, [("A", 0), (None, 10), ("A", 20)])
    assert _dwell(df) == [("u1", None, 0), ("u1", "A", 0)]
    ranks = sorted((r.product or "", r.rank) for r in ops.top_products(df).collect())
    assert ranks == [("", 1), ("A", 1)]


def test_visit_across_categories_gives_a_row_per_category(spark):
    df = events(spark, [("c", "Gift", "u", 0, "v"), ("d", "Gift", "u", 30, "v")])
    got = sorted((r.category, r.duration) for r in ops.product_visits(df).collect())
    assert got == [("c", 0), ("d", 0)]


def test_two_users_one_product_ranked_separately(spark):
    df = events(
        spark,
        [
            ("c", "A", "u1", 0, "v"), ("c", "A", "u1", 20, "v"),
            ("c", "A", "u2", 0, "v"), ("c", "A", "u2", 10, "v"),
        ],
    )
    got = sorted((r.product, r.totalDuration, r.rank) for r in ops.top_products(df).collect())
    assert got == [("A", 10, 2), ("A", 20, 1)]
    summed = ops.top_products_all_users(df).collect()
    assert [(r.product, r.totalDuration, r.rank) for r in summed] == [("A", 30, 1)]


def test_cut_off_keeps_ties(spark):
    rows = []
    for user, span in enumerate([10, 10, 5]):
        rows += [("c", "A", f"u{user}", 0, "v"), ("c", "A", f"u{user}", span, "v")]
    df = events(spark, rows)
    for n, want in [(1, [1, 1]), (2, [1, 1]), (3, [1, 1, 3])]:
        assert sorted(r.rank for r in ops.top_products(df, n).collect()) == want


def test_top_products_columns(spark):
    df = visits(spark, [("A", 0), ("B", 5)])
    assert ops.top_products(df).columns == ["category", "product", "totalDuration", "rank"]


def test_empty_reports(spark):
    df = clicks(spark, [])
    for op in (ops.user_duration_buckets, ops.top_products, ops.product_visits, ops.category_session_counts):
        assert op(df).count() == 0


def test_dwell_time_is_the_same_for_any_chunks(spark):
    seconds = [None, None, 0, 0, 4, 5, 9, 11, 11, 15, 26, 27, 40, 41, 55]
    clicked = visits(spark, [("ABA"[i % 3] if i % 4 else None, s) for i, s in enumerate(seconds)] + [("C", s) for s in range(60, 100, 7)])
    summed = ops.product_visits(clicked).groupBy("userId", "category", "product").agg(F.sum("duration").alias("totalDuration"))
    expected = sorted(map(str, summed.collect()))
    for chunk_seconds in (5, 20, 3_600):
        assert sorted(map(str, ops.product_dwell(clicked, chunk_seconds).collect())) == expected


def test_funnel_needs_steps_in_order_within_a_session(spark):
    # Made-up clicks. Each user has one session, but for "later", who returns after an hour to buy.
    steps = {
        "all": [("PAGE_VIEW ", 0), ("Add to Cart", 10), ("purchase", 20)],
        "same instant": [("purchase", 0), ("add to cart", 0), ("page view", 0)],
        "cart too early": [("add to cart", 0), ("page view", 5), ("purchase", 9)],
        "cart on both sides": [("add to cart", 0), ("page view", 5), ("purchase", 6), ("add to cart", 9)],
        "cart between others": [("add to cart", 0), ("page view", 5), ("add to cart", 6), ("purchase", 7), ("add to cart", 9)],
        "over several stretches": [("page view", 0), ("add to cart", 290), ("other", 580), ("purchase", 870)],
        "later": [("page view", 0), ("add to cart", 10), ("purchase", 3_600)],
        "untimed": [("page view", None), ("add to cart", None), ("purchase", None)],
        None: [("page view", 0), (None, 1), ("add to cart", 2), ("purchase", 3)],
    }
    rows = [(category, "A", user, second, kind) for category in ("c", None) for user, clicks_ in steps.items() for kind, second in clicks_]
    found = session_event_funnel(events(spark, rows + rows[:7]))
    assert sorted(map(tuple, found.collect()), key=str) == [("c", 10, 8, 7, 5), (None, 10, 8, 7, 5)]
    assert session_event_funnel(events(spark, [])).count() == 0
