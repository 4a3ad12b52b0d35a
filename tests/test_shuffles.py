"""How often the clicks themselves are shuffled; small summaries may be shuffled as needed."""

import re
import tempfile
from contextlib import contextmanager

from pyspark.sql import functions as F

from clickpath import operators as ops
from clickpath.functions import stored
from clickpath.operators.co_views import co_viewed_products
from clickpath.operators.crawlers import click_gaps, without_crawlers
from clickpath.operators.double_submits import deduplicated_sessionize
from clickpath.operators.ordinal import session_ordinals_sql
from clickpath.operators.shoppers import purchase_attribution, session_event_funnel
from clickpath.schema import EVENT_SCHEMA
from tests.rows import at

CLICKS = [("c", "P", "u", at(0), "view"), ("c", "Q", "u", at(500), "view"), (None, None, None, None, None)]


@contextmanager
def _settings(spark, **values):
    names = {"adaptive": "spark.sql.adaptive.enabled", "broadcast": "spark.sql.autoBroadcastJoinThreshold"}
    old = {name: spark.conf.get(names[name]) for name in values}
    for name, value in values.items():
        spark.conf.set(names[name], value)
    yield
    for name, value in old.items():
        spark.conf.set(names[name], value)


def _plan(spark, report):
    """The physical plan of a report over a few clicks, with all joins shuffled."""
    folder = tempfile.mkdtemp(prefix="clickpath-shuffles-") + "/clicks"
    spark.createDataFrame(CLICKS, EVENT_SCHEMA).write.parquet(folder)
    with _settings(spark, adaptive="false", broadcast="-1"):
        return report(spark.read.parquet(folder))._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan):
    return len(re.findall(r"- Exchange (?:hash|range)partitioning", plan))


def test_clicks_without_double_submits_are_shuffled_once(spark):
    # One for the clicks, two for the rows per key and stretch of time.
    assert _shuffles(_plan(spark, deduplicated_sessionize)) == 3


def _ids_come_last(plan):
    return "md5(" in plan and "md5(" not in plan[plan.index("Exchange") :]


def test_session_ids_are_not_shuffled(spark):
    assert _ids_come_last(_plan(spark, ops.sessionize))


def test_ids_of_millisecond_sessions_are_not_shuffled(spark):
    assert _ids_come_last(_plan(spark, ops.sessionize_millis))


def test_gaps_shuffle_clicks_once(spark):
    # One for the clicks, three for the rows per key and chunk.
    assert _shuffles(_plan(spark, ops.event_gaps)) == 4


def test_visits_send_clicks_straight_to_their_chunk(spark):
    assert not re.search(r"hashpartitioning\([^)]*chunk#\d+L?, eventTime", _plan(spark, ops.product_visits))


def test_purchases_and_clicks_meet_in_one_shuffle(spark):
    plan = _plan(spark, lambda clicks: purchase_attribution(clicks.withColumn("purchaseId", F.lit(1)), clicks))
    assert not re.search(r"hashpartitioning\(userId#\d+, product#\d+, eventTime", plan)


def _sorted_in_small_partitions(plan, keys):
    """Whether the clicks go to 64 partitions by these keys, although the session has 8."""
    return re.search(keys + r"[^\n]*, 64\), REPARTITION_BY_NUM", plan)


def test_gaps_sort_clicks_in_small_partitions(spark):
    assert _sorted_in_small_partitions(_plan(spark, ops.event_gaps), r"hashpartitioning\(userId__v[^\n]*chunk")


def test_dwell_time_shuffles_visits_once(spark):
    plan = _plan(spark, ops.product_dwell)
    assert "hashpartitioning(userId" in plan and not re.search(r"hashpartitioning\([^)]*visitNo", plan)


def test_top_products_sort_clicks_in_small_partitions(spark):
    assert _sorted_in_small_partitions(_plan(spark, ops.top_products), r"hashpartitioning\(userId__v[^\n]*chunk")


def test_top_products_of_all_users_sort_clicks_in_small_partitions(spark):
    assert _sorted_in_small_partitions(_plan(spark, ops.top_products_all_users), r"hashpartitioning\(userId__v[^\n]*chunk")


def _by_time_only(plan):
    return len(re.findall("Exchange rangepartitioning", plan)) == 1 and not re.search(r"SortMergeJoin|rangepartitioning\(eventTime", plan)


def test_sessions_sorted_by_time_shuffle_clicks_once(spark):
    assert _by_time_only(_plan(spark, ops.sessionize))


def test_millisecond_sessions_sorted_by_time_shuffle_clicks_once(spark):
    assert _by_time_only(_plan(spark, ops.sessionize_millis))


def test_unsorted_sessions_meet_clicks_in_small_partitions(spark):
    assert _sorted_in_small_partitions(_plan(spark, lambda clicks: ops.sessionize(clicks, sort=False)), r"hashpartitioning\(userId__v[^\n]*stretch")


def test_products_seen_together_sort_clicks_in_small_partitions(spark):
    assert _sorted_in_small_partitions(_plan(spark, co_viewed_products), r"hashpartitioning\(userId__v[^\n]*stretch")


def test_session_ordinals_shuffle_clicks_once(spark):
    plan = _plan(spark, lambda clicks: session_ordinals_sql(spark, clicks))
    assert "ArrowWindowPython" in plan and _sorted_in_small_partitions(plan, r"hashpartitioning\(userId__v[^\n]*stretch")
    assert not re.search(r"hashpartitioning\([^)]*eventTime", plan)


def test_gaps_of_all_users_read_clicks_once(spark):
    assert _plan(spark, click_gaps).count("FileScan") == 1


def test_few_crawlers_among_many_users_leave_clicks_in_place(spark):
    users = stored(spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("userId"), (F.col("id") < 3).alias("crawler")), "judged-users")
    clicks = spark.createDataFrame(CLICKS, EVENT_SCHEMA)
    with _settings(spark, adaptive="false", broadcast="100k"):
        plan = without_crawlers(clicks, users)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not _shuffles(plan)


def test_funnel_tags_clicks_once(spark):
    # Clicks are read for the rows per stretch of time, with a time and without one.
    plan = _plan(spark, session_event_funnel)
    assert plan.count("FileScan") == 3 and plan.count("SortMergeJoin") == 1
