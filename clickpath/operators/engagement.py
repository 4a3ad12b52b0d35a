"""Per-category engagement reports: session-length medians and time-spent buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.operators.sessions import session_table
from clickpath.schema import (
    BUCKET_LONG,
    BUCKET_MIDDLE,
    BUCKET_SHORT,
    LONG_SPAN_SECONDS,
    SESSION_GAP_SECONDS,
    SHORT_SPAN_SECONDS,
)


def median_duration(sessions: DataFrame) -> DataFrame:
    """Exact median ``duration`` per category of a table of sessions."""
    return sessions.groupBy("category").agg(
        F.percentile(F.col("duration"), F.lit(0.5)).cast("double").alias("medDuration")
    )


def median_session_duration(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Exact median session length in seconds per category: ``category, medDuration``.

    Each session counts once whatever its event count; one-event sessions count
    as 0 and null durations are ignored. The median interpolates linearly between
    the two middle values (0, 10, 21, 40 gives 15.5).

    ``percentile`` keeps a value-to-count map per group and merges partial maps
    from every task, so its state grows with the number of distinct durations (at
    most the span in seconds), not with the number of sessions.
    """
    return median_duration(session_table(events, gap_seconds))


def approx_median_session_duration(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median session length per category for very large inputs.

    Uses a Greenwald-Khanna sketch (``percentile_approx``) of fixed size per group
    and task, so memory does not grow with the data. The result is one of the
    category's durations whose rank is within ``n / accuracy`` of the middle.
    """
    sessions = session_table(events, gap_seconds)
    return sessions.groupBy("category").agg(
        F.percentile_approx(F.col("duration"), 0.5, accuracy).cast("double").alias("medDuration")
    )


def user_category_spans(events: DataFrame) -> DataFrame:
    """Seconds from a user's first to last event in a category, idle time included.

    One row per distinct ``(userId, category)``: ``category, userId, duration``.
    The first session start and the last session end are the earliest and latest
    event times of the pair, so no sessionization is needed; duration is null when
    the pair has no timed row.
    """
    return events.groupBy("category", "userId").agg(
        (F.unix_seconds(F.max("eventTime")) - F.unix_seconds(F.min("eventTime"))).alias(
            "duration"
        )
    )


def duration_bucket(
    duration: Column,
    short_seconds: int = SHORT_SPAN_SECONDS,
    long_seconds: int = LONG_SPAN_SECONDS,
) -> Column:
    """The time-spent label of a duration in seconds; null falls in the longest bucket."""
    return (
        F.when(duration < short_seconds, F.lit(BUCKET_SHORT))
        .when(duration.between(short_seconds, long_seconds), F.lit(BUCKET_MIDDLE))
        .otherwise(F.lit(BUCKET_LONG))
    )


def _bucket_counts(per_user: DataFrame, short_seconds: int, long_seconds: int) -> DataFrame:
    return (
        per_user.select(
            "category",
            duration_bucket(F.col("duration"), short_seconds, long_seconds).alias("userCategory"),
        )
        .groupBy("category", "userCategory")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def user_duration_buckets(
    events: DataFrame,
    short_seconds: int = SHORT_SPAN_SECONDS,
    long_seconds: int = LONG_SPAN_SECONDS,
) -> DataFrame:
    """Users per category under 1 minute, 1 to 5 minutes and over 5 minutes.

    A user's time in a category is their first-to-last span (see
    :func:`user_category_spans`). Columns: ``category, userCategory, cnt``; empty
    buckets give no row.
    """
    return _bucket_counts(user_category_spans(events), short_seconds, long_seconds)


def user_session_time_buckets(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    short_seconds: int = SHORT_SPAN_SECONDS,
    long_seconds: int = LONG_SPAN_SECONDS,
) -> DataFrame:
    """Users per category bucketed by the total length of their sessions.

    Unlike :func:`user_duration_buckets`, idle time between sessions does not
    count. Null durations add nothing; the total is null when all are null.
    """
    per_user = (
        session_table(events, gap_seconds)
        .groupBy("category", "userId")
        .agg(F.sum("duration").alias("duration"))
    )
    return _bucket_counts(per_user, short_seconds, long_seconds)


def sessioned_median_duration(sessioned: DataFrame) -> DataFrame:
    """:func:`median_session_duration` from events already tagged by ``sessionize``.

    Sessions are rebuilt from the tagged rows by grouping on ``(userId, category,
    sessionId)``, so a pipeline that sessionizes once can share that result.
    """
    sessions = sessioned.groupBy("userId", "category", "sessionId").agg(
        (
            F.unix_seconds(F.max("sessionEndTime")) - F.unix_seconds(F.min("sessionStartTime"))
        ).alias("duration")
    )
    return sessions.groupBy("category").agg(
        F.percentile(F.col("duration"), F.lit(0.5)).cast("double").alias("medDuration")
    )


def sessioned_user_buckets(
    sessioned: DataFrame,
    short_seconds: int = SHORT_SPAN_SECONDS,
    long_seconds: int = LONG_SPAN_SECONDS,
) -> DataFrame:
    """:func:`user_duration_buckets` from events already tagged by ``sessionize``:
    the last session end minus the first session start of each user and category."""
    per_user = sessioned.groupBy("category", "userId").agg(
        (
            F.unix_seconds(F.max("sessionEndTime")) - F.unix_seconds(F.min("sessionStartTime"))
        ).alias("duration")
    )
    return _bucket_counts(per_user, short_seconds, long_seconds)
