"""Every batch job over the small tables with nulls, repeated rows and repeated keys,
compared with DuckDB SQL that states the same result row by row."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpath.operators import co_views_sql, double_submits_sql, engagement_sql, products_sql, sessions_sql, shoppers_sql
from clickpath.plans import jobs
from tests.csv_plain import read_lines, unfit
from tests.oracle import assert_same_rows, duckdb_rows

def _odd_dir():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "odd")


CASES = {
    "event_gaps": (jobs.event_gaps, sessions_sql.EVENT_GAPS_SQL),
    "sessionize": (jobs.sessionize, sessions_sql.SESSIONIZE_SQL),
    "sessionize_sql": (jobs.sessionize_sql, sessions_sql.SESSIONIZE_MILLIS_SQL),
    "session_ordinals": (jobs.session_ordinals, sessions_sql.SESSION_ORDINAL_SQL),
    "session_durations": (jobs.session_durations, sessions_sql.SESSION_DURATIONS_SQL),
    "session_summaries": (jobs.session_summaries, sessions_sql.SESSION_SUMMARIES_SQL),
    "session_windows": (jobs.session_windows, sessions_sql.SESSION_WINDOWS_SQL),
    "category_session_counts": (jobs.category_session_counts, sessions_sql.CATEGORY_SESSION_COUNTS_SQL),
    "median_session_duration": (jobs.median_session_duration, engagement_sql.MEDIAN_SESSION_DURATION_SQL),
    "user_category_spans": (jobs.user_category_spans, engagement_sql.USER_CATEGORY_SPANS_SQL),
    "user_duration_buckets": (jobs.user_duration_buckets, engagement_sql.USER_DURATION_BUCKETS_SQL),
    "user_session_time_buckets": (
        jobs.user_session_time_buckets,
        engagement_sql.USER_SESSION_TIME_BUCKETS_SQL,
    ),
    "product_visits": (jobs.product_visits, products_sql.PRODUCT_VISITS_SQL),
    "product_dwell": (jobs.product_dwell, products_sql.PRODUCT_DWELL_SQL),
    "top_products": (jobs.top_products, products_sql.TOP_PRODUCTS_SQL),
    "top_products_all_users": (jobs.top_products_all_users, products_sql.TOP_PRODUCTS_ALL_USERS_SQL),
    "co_viewed_products": (jobs.co_viewed_products, co_views_sql.CO_VIEWED_PRODUCTS_SQL),
    "deduplicated_sessionize": (jobs.deduplicated_sessionize, double_submits_sql.DEDUPLICATED_SESSIONIZE_SQL),
    "purchase_attribution": (jobs.purchase_attribution, shoppers_sql.PURCHASE_ATTRIBUTION_SQL),
    "session_event_funnel": (jobs.session_event_funnel, shoppers_sql.SESSION_EVENT_FUNNEL_SQL),
    "category_spelling_report": (jobs.category_spelling_report, shoppers_sql.CATEGORY_SPELLING_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name):
    job, sql = CASES[name]
    folder = _odd_dir()
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql, ("shop_events", "purchase_events")))


def test_retention_matches_sql(spark):
    folder = _odd_dir()
    got = jobs.weekly_retention(spark, folder).withColumn("cohortWeek", F.col("cohortWeek").cast("timestamp"))
    assert_same_rows(got, duckdb_rows(folder, shoppers_sql.WEEKLY_RETENTION_SQL, ("shop_events",)))


def test_csv_lines_match_python_reading(spark):
    folder = _odd_dir()
    lines = spark.read.parquet(f"{folder}/event_csv_lines.parquet").collect()
    want = Counter()
    for c, p, u, t, e in read_lines([(r.file_name, r.line_no, r.line) for r in lines]):
        us = None if t is None else int(t.timestamp()) * 1_000_000 + t.microsecond
        want[(c, p, u, us, e)] += 1
    parsed = jobs.ingest_events_csv(spark, folder).select(
        "category", "product", "userId", F.unix_micros("eventTime"), "eventType"
    )
    assert Counter(tuple(r) for r in parsed.collect()) == want


def test_lines_set_aside_match_python_reading(spark):
    folder = _odd_dir()
    lines = spark.read.parquet(f"{folder}/event_csv_lines.parquet").collect()
    want = Counter((r.file_name, r.line_no, r.line, why) for r in lines if r.line_no > 1 and r.line.strip() and (why := unfit(r.line)))
    assert want and Counter(tuple(r) for r in jobs.import_events_csv_checked(spark, folder).collect()) == want


def test_approximate_median_has_a_middle_rank(spark):
    """Its rank may be off by the session count over the accuracy, one place at least."""
    folder = _odd_dir()
    lengths = {}
    for r in jobs.session_durations(spark, folder).collect():
        if r.duration is not None:
            lengths.setdefault(r.category, []).append(r.duration)
    got = {r.category: r.medDuration for r in jobs.approx_median_session_duration(spark, folder).collect()}
    assert {c for c, m in got.items() if m is not None} == set(lengths)
    for category, values in lengths.items():
        off = len(values) / 10_000 + 1
        below, upto = sum(v < got[category] for v in values), sum(v <= got[category] for v in values)
        assert got[category] in values and below - off <= len(values) / 2 <= upto + off
