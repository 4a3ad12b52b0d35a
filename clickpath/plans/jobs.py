"""Ready-to-run jobs: each reads the stored click tables under a folder and returns
one report as a lazy DataFrame.

``folder`` holds the tables as ``<folder>/<table>.parquet``. The functions only
build plans; an action (``show``, ``write``, ``count``) runs them. Reads go through
the Parquet source, so every job gets column pruning at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath import operators as ops
from clickpath.functions import fresh_folder
from clickpath.operators import carts, click_paths, crawlers, demand, engagement_periods, near_names, purchase_credit, return_times, shoppers
from clickpath.operators.co_views import co_viewed_products as co_views
from clickpath.operators.double_submits import deduplicated_sessionize as without_double_submits
from clickpath.operators.ordinal import session_ordinals_sql
from clickpath.plans.pipeline import write_reports
from clickpath.schema import EVENT_COLUMNS
from clickpath.sources import parse_csv_lines, read_shop_events, read_table
from clickpath.sources.checked_import import import_csv_lines


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_shop_events(spark, folder)


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Previous event time and whole-second gap of every click."""
    return ops.event_gaps(_events(spark, folder))


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with its whole-second inactivity session, sorted by time."""
    return ops.sessionize(_events(spark, folder))


def sessionize_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with its millisecond inactivity session, input columns kept."""
    return ops.sessionize_millis(_events(spark, folder))


def session_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with its session's ordinal, from the SQL-registered aggregate."""
    return session_ordinals_sql(spark, _events(spark, folder))


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every session."""
    return ops.session_durations(_events(spark, folder))


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session with bounds, event count and length."""
    return ops.session_summaries(_events(spark, folder))


def session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time session windows at full time precision."""
    return ops.session_windows(_events(spark, folder))


def category_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, users and events per category."""
    return ops.category_session_counts(_events(spark, folder))


def median_session_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median session length per category."""
    return ops.median_session_duration(_events(spark, folder))


def approx_median_session_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median session length per category."""
    return ops.approx_median_session_duration(_events(spark, folder))


def user_category_spans(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last span per user and category."""
    return ops.user_category_spans(_events(spark, folder))


def user_duration_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Users per category and span bucket."""
    return ops.user_duration_buckets(_events(spark, folder))


def user_session_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Users per category and bucket of summed session time."""
    return ops.user_session_time_buckets(_events(spark, folder))


def product_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every product visit with its length."""
    return ops.product_visits(_events(spark, folder))


def product_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Visit time per user, category and product."""
    return ops.product_dwell(_events(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest per-user dwell totals per category."""
    return ops.top_products(_events(spark, folder))


def top_products_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per category with the most dwell time over all users."""
    return ops.top_products_all_users(_events(spark, folder))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The buyer's earlier clicks on the product of every purchase."""
    return shoppers.purchase_attribution(read_table(spark, folder, "purchase_events"), _events(spark, folder))


def session_event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per category that reach a page view, an add to cart and a purchase."""
    purchases = read_table(spark, folder, "purchase_events").select(*EVENT_COLUMNS)
    return shoppers.session_event_funnel(_events(spark, folder).select(*EVENT_COLUMNS).unionByName(purchases))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Returning shoppers per starting week and later week."""
    return shoppers.weekly_retention(_events(spark, folder))


def category_spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings with their canonical forms and row counts."""
    return shoppers.category_spelling_report(_events(spark, folder))


def deduplicated_sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Every click but double submits, with its session among those and among all clicks."""
    return without_double_submits(_events(spark, folder))


def co_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often clicked in the same session as each product."""
    return co_views(_events(spark, folder))


def engagement_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement per day, week and over all days, from daily summaries stored first."""
    table = fresh_folder(spark, "daily-engagement")
    engagement_periods.write_daily_summaries(_events(spark, folder), table)
    return engagement_periods.engagement_by_period(engagement_periods.read_daily_summaries(spark, table))


def category_purchase_credit(spark: SparkSession, folder: str) -> DataFrame:
    """The contribution of each category on shoppers' ways to purchases."""
    return purchase_credit.category_purchase_credit(_events(spark, folder), read_table(spark, folder, "purchase_events"))


def frequent_click_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of actions that at least 2 % of the sessions hold."""
    return click_paths.frequent_click_paths(_events(spark, folder))


def reports_without_crawlers(spark: SparkSession, folder: str) -> DataFrame:
    """Users judged by how steadily they click; stores the three reports without the crawlers."""
    events = _events(spark, folder)
    users = crawlers.find_crawlers(events)
    write_reports(crawlers.without_crawlers(events, users), fresh_folder(spark, "reports-without-crawlers"))
    return users


def shopper_return_times(spark: SparkSession, folder: str) -> DataFrame:
    """Share of shoppers not yet back after so many days, per category."""
    return return_times.shopper_return_times(_events(spark, folder))


def demand_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady demand per category."""
    return demand.demand_breaks(_events(spark, folder))


def near_equal_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product names that differ only slightly."""
    return near_names.near_equal_product_names(_events(spark, folder))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in the cart and not bought, per shopper."""
    return carts.abandoned_carts(_events(spark, folder), read_table(spark, folder, "purchase_events"))


def import_events_csv_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported CSV lines into a new event table by day; returns the lines set aside."""
    return import_csv_lines(read_table(spark, folder, "event_csv_lines"), fresh_folder(spark, "events-by-day"), fresh_folder(spark, "rejected-lines"))


def ingest_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Events parsed from the exported CSV files stored line by line (``event_csv_lines``)."""
    return parse_csv_lines(read_table(spark, folder, "event_csv_lines"))
