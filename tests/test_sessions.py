"""Sessions per (user, category): boundaries, bounds, ids, nulls and the SQL aggregate."""

import re

from pyspark.sql import functions as F

from clickpath import operators as ops
from clickpath.operators.ordinal import session_ordinals_sql
from tests.rows import clicks, events, micros


def _durations(df):
    return sorted(r.duration for r in ops.session_durations(df).collect() if r.duration is not None)


def test_three_keys_one_with_two_close_events(spark):
    df = events(
        spark,
        [
            ("books", "X", "user 1", 0, "view"),
            ("books", "X", "user 1", 17, "like"),
            ("phones", "Y", "user 1", 5, "view"),
            ("books", "Z", "user 2", 3, "view"),
        ],
    )
    out = ops.sessionize(df)
    assert out.count() == 4
    assert out.select("sessionId").distinct().count() == 3




def test_gap_rules(spark):
    assert _durations(clicks(spark, [0, 312])) == [0, 0]
    assert _durations(clicks(spark, [0, 300, 601])) == [0, 300]
    assert _durations(clicks(spark, [0, 200, 400, 600])) == [600]
    assert _durations(clicks(spark, [0, 98, 108, 132, 163, 168, 268])) == [268]


def test_interleaved_categories(spark):
    df = events(
        spark,
        [("c", "A", "u", 0, "v"), ("d", "A", "u", 10, "v"), ("c", "A", "u", 20, "v")],
    )
    got = {r.category: r.duration for r in ops.session_durations(df).collect()}
    assert got == {"c": 20, "d": 0}


def test_sub_second_gap_differs_between_second_and_milli_sessions(spark):
    df = clicks(spark, [0, 300.5])
    assert ops.sessionize(df).select("sessionId").distinct().count() == 1
    assert ops.sessionize_millis(df).select("sessionId").distinct().count() == 2


def test_whole_seconds_are_cut_before_subtracting(spark):
    # 0.9 s and 301.1 s are 300.2 s apart but 301 whole seconds apart.
    assert ops.sessionize(clicks(spark, [0.9, 301.1])).select("sessionId").distinct().count() == 2


def test_tie_at_session_start(spark):
    out = ops.session_summaries(clicks(spark, [0, 400, 400])).collect()
    assert sorted(r.events for r in out) == [1, 2]


def test_bounds_ids_and_columns(spark):
    out = ops.sessionize(clicks(spark, [0, 10, 500]))
    assert out.columns == [
        "userId", "category", "product", "eventTime", "eventType",
        "sessionId", "sessionStartTime", "sessionEndTime",
    ]
    rows = out.select(
        "sessionId", *[F.unix_micros(c).alias(c) for c in ("eventTime", "sessionStartTime", "sessionEndTime")]
    ).collect()
    assert [r.eventTime for r in rows] == [micros(0), micros(10), micros(500)]
    assert rows[0].sessionStartTime == micros(0) and rows[0].sessionEndTime == micros(10)
    assert rows[2].sessionStartTime == micros(500) and rows[2].sessionEndTime == micros(500)
    assert rows[0].sessionId == rows[1].sessionId != rows[2].sessionId
    assert all(re.fullmatch("[0-9a-f]{32}", r.sessionId) for r in rows)
    again = ops.sessionize(clicks(spark, [500, 10, 0])).collect()
    assert sorted(r.sessionId for r in again) == sorted(r.sessionId for r in rows)


def test_null_keys_are_distinct_from_each_other(spark):
    df = events(spark, [("x", "A", None, 0, "v"), (None, "A", "x", 0, "v")])
    assert ops.sessionize(df).select("sessionId").distinct().count() == 2


def test_null_times_form_their_own_session(spark):
    df = clicks(spark, [None, None, 0, 10])
    out = ops.session_summaries(df).collect()
    untimed = [r for r in out if r.sessionStartTime is None]
    assert len(out) == 2 and untimed[0].events == 2 and untimed[0].duration is None
    med = ops.median_session_duration(df).collect()
    assert med[0].medDuration == 10.0


def test_null_user_is_a_key(spark):
    assert _durations(clicks(spark, [0, 10], user=None)) == [10]


def test_repeated_rows_are_kept(spark):
    df = clicks(spark, [0, 0, 5])
    assert ops.sessionize(df).count() == 3
    assert ops.session_summaries(df).first().events == 3


def test_hot_key_spread_over_chunks_matches_one_window(spark):
    # Clicks of one key every 250 s cross many one-hour chunks and stay one session;
    # one 400 s pause splits it.
    secs = [i * 250 for i in range(60)] + [60 * 250 + 150 + i * 250 for i in range(40)]
    out = ops.session_summaries(clicks(spark, secs)).collect()
    assert sorted(r.events for r in out) == [40, 60]


def test_event_gaps(spark):
    df = clicks(spark, [0, 10.7, None, 400])
    got = sorted(
        (r.eventTime is None, -1 if r.timeDiff is None else r.timeDiff)
        for r in ops.event_gaps(df).collect()
    )
    assert got == [(False, -1), (False, 10), (False, 390), (True, -1)]


def test_session_windows_have_gap_added(spark):
    out = ops.session_windows(clicks(spark, [0, 300, 601, None])).select(
        F.unix_micros("windowStart").alias("s"), F.unix_micros("windowEnd").alias("e"), "events"
    ).collect()
    assert sorted(tuple(r) for r in out) == [
        (micros(0), micros(600), 2),
        (micros(601), micros(901), 1),
    ]


def test_category_session_counts(spark):
    df = events(
        spark,
        [("c", "A", "u1", 0, "v"), ("c", "A", "u1", 1000, "v"), ("c", "A", None, 0, "v")],
    )
    r = ops.category_session_counts(df).first()
    assert (r.category, r.sessions, r.users, r.events) == ("c", 3, 2, 3)


def test_session_ordinal_aggregate(spark):
    df = clicks(spark, [None, 0, 300.5, 300.5, 1000])
    out = session_ordinals_sql(spark, df).collect()
    got = sorted((r.eventTime is None, r.eventTime, r.sessionOrdinal) for r in out)
    assert [g[2] for g in got] == [2, 3, 3, 4, 1]
    direct = spark.sql(
        "SELECT session_ordinal(unix_millis(eventTime)) OVER (PARTITION BY userId, category "
        "ORDER BY eventTime) AS o FROM {df}",
        df=df,
    ).collect()
    assert sorted(r.o for r in direct) == [1, 2, 3, 3, 4]


def _brute_ordinals(seconds, gap):
    timed = sorted({s for s in seconds if s is not None})
    ordinal, last, of = (1 if None in seconds else 0), None, {}
    for t in timed:
        if last is None or (t - last) * 1000 > gap:
            ordinal += 1
        of[t], last = ordinal, t
    return sorted((s is None, s or 0, 1 if s is None else of[s]) for s in seconds)


def test_session_ordinals_across_chunks_match_brute_force(spark):
    # Clicks 250 s apart span many 1000 s chunks and stay one session until a
    # 400 s pause; repeats and a gap of exactly 300 s sit on chunk borders.
    secs = [i * 250 for i in range(12)] + [3150, 3150, 3450, 3751, 4000.5, None, None]
    out = session_ordinals_sql(spark, clicks(spark, secs), chunk_millis=1_000_000).select(
        F.unix_micros("eventTime").alias("m"), "sessionOrdinal"
    ).collect()
    got = sorted(
        (r.m is None, 0 if r.m is None else (r.m - micros(0)) / 1e6, r.sessionOrdinal)
        for r in out
    )
    assert got == _brute_ordinals(secs, 300_000)


def test_empty_input(spark):
    df = clicks(spark, [])
    assert ops.sessionize(df).count() == 0
    assert ops.median_session_duration(df).count() == 0
    assert ops.session_summaries(df).count() == 0


def test_null_times_of_one_key_spread_over_the_partitions(spark):
    """Half of the rows are one null-time row repeated; no partition may hold them all."""
    timed = spark.range(20_000).select((F.col("id") % 900).alias("u"), F.timestamp_seconds(F.col("id") * 7).alias("eventTime"))
    untimed = spark.range(20_000).select(F.lit(7).cast("long").alias("u"), F.lit(None).cast("timestamp").alias("eventTime"))
    rows = timed.union(untimed).select(
        F.lit("c").alias("category"), F.lit("P").alias("product"), F.col("u").cast("string").alias("userId"), "eventTime", F.lit("view").alias("eventType")
    )
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        for out in (ops.sessionize(rows), ops.sessionize_millis(rows), ops.sessionize(rows, sort=False)):
            sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 40_000 and max(sizes) < 2.2 * 40_000 / 8
    finally:
        spark.conf.unset(name)


def test_long_timeline_of_one_key(spark):
    """Half a million minutes of one key: time in proportion to the rows, or this test does not end."""
    steps = spark.range(500_000).select(
        F.lit("c").alias("category"), F.lit("P").alias("product"), F.lit("u").alias("userId"),
        F.timestamp_seconds(F.col("id") * 60 + F.floor(F.col("id") / 1000) * 400).alias("eventTime"), F.lit("view").alias("eventType"),
    )
    assert ops.session_windows(steps).count() == 500
