"""DataFrame-to-DataFrame operators of the session analytics."""

from clickpath.operators.engagement import (
    approx_median_session_duration,
    duration_bucket,
    median_session_duration,
    sessioned_median_duration,
    sessioned_user_buckets,
    user_category_spans,
    user_duration_buckets,
    user_session_time_buckets,
)
from clickpath.operators.products import (
    product_dwell,
    product_visits,
    top_products,
    top_products_all_users,
)
from clickpath.operators.sessions import (
    category_session_counts,
    event_gaps,
    session_durations,
    session_summaries,
    session_table,
    session_windows,
    sessionize,
    sessionize_millis,
    tag_sessions,
)

__all__ = [
    "approx_median_session_duration",
    "category_session_counts",
    "duration_bucket",
    "event_gaps",
    "median_session_duration",
    "product_dwell",
    "product_visits",
    "session_durations",
    "session_summaries",
    "session_table",
    "session_windows",
    "sessioned_median_duration",
    "sessioned_user_buckets",
    "sessionize",
    "sessionize_millis",
    "tag_sessions",
    "top_products",
    "top_products_all_users",
    "user_category_spans",
    "user_duration_buckets",
    "user_session_time_buckets",
]
