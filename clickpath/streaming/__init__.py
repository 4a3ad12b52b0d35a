"""Sessions kept up to date from an arriving click feed with Structured Streaming."""

from clickpath.streaming.jobs import (
    FEED_SCHEMA,
    compact_session_summaries,
    maintain_median_session_duration,
    maintain_session_summaries,
    maintain_sessionize,
    read_feed,
)
from clickpath.streaming.session_store import (
    compact_session_store,
    create_session_store,
    join_sessions,
    merge_feed,
    stored_sessions,
)
from clickpath.streaming.sessions import (
    current_sessions,
    merge_intervals,
    session_changes,
    start_event_log,
    start_session_log,
    tag_events,
)

__all__ = [
    "FEED_SCHEMA",
    "compact_session_store",
    "compact_session_summaries",
    "create_session_store",
    "current_sessions",
    "join_sessions",
    "maintain_median_session_duration",
    "maintain_session_summaries",
    "maintain_sessionize",
    "merge_feed",
    "merge_intervals",
    "read_feed",
    "session_changes",
    "start_event_log",
    "start_session_log",
    "stored_sessions",
    "tag_events",
]
