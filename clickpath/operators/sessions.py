"""Inactivity sessions per (user, category) and the reports built on them.

Every function takes a DataFrame of click events with the columns of
:data:`clickpath.schema.EVENT_SCHEMA` and returns a lazy DataFrame. Nothing is
collected to the driver.

How sessions are formed: events are grouped by ``(userId, category)``, where null
is an ordinary key value and text compares exactly. A key's timed events are
ordered by time, and an event opens a session when it is the key's first or its
gap to the previous event exceeds the threshold; a gap of exactly the threshold
continues the session and equal times never split one. All null-time events of a
key form one more session whose bounds are null. Sessions have no maximum length.

Events of a key within one stretch of time as long as the gap are always in the same
session. So events are first reduced to one row per key and stretch, before anything is
shuffled, which shrinks bursts, repeated rows and busy keys alike. Sessions come from these
rows, and where every event is wanted with its session, it is joined to the row of its stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import decode_key, encode_key, hex_id, key_cols, null_spread, sort_partitions
from clickpath.schema import SESSION_GAP_SECONDS

KEYS = key_cols("userId", "category")

#: Time units a session can be measured in: cutting a time to the unit, and units per second.
#: With "gap in millis" the gap too is given in milliseconds.
_UNITS = {"second": (F.unix_seconds, 1), "milli": (F.unix_millis, 1_000), "micro": (F.unix_micros, 1_000_000), "gap in millis": (F.unix_millis, 1)}


def time_stretch(time: Column | str, gap_seconds: int = SESSION_GAP_SECONDS, unit: str = "second") -> Column:
    """The number of the stretch of time, as long as the gap, that holds an instant; null without a time."""
    in_unit, per_second = _UNITS[unit]
    return F.floor(in_unit(time) / max(gap_seconds * per_second, 1))


def _session_parts(events: DataFrame, gap_seconds: int, unit: str) -> DataFrame:
    """First and last event and number of events per user, category and stretch of time."""
    return events.groupBy("userId", "category", time_stretch("eventTime", gap_seconds, unit).alias("stretch")).agg(
        F.min("eventTime").alias("sessionStartTime"), F.max("eventTime").alias("sessionEndTime"), F.count("*").alias("events")
    )


def _numbered(parts: DataFrame, gap_seconds: int, unit: str) -> DataFrame:
    """The parts with ``seq``, the ordinal of their session among those of the key, 0 without a time."""
    in_unit, per_second = _UNITS[unit]
    in_order = Window.partitionBy("userId", "category").orderBy("sessionStartTime", "sessionEndTime")
    reached = F.max(in_unit("sessionEndTime")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Parts without a time come first and have no end, so the next part opens session 1.
    opens = F.col("sessionStartTime").isNotNull() & F.coalesce(in_unit("sessionStartTime") - reached > gap_seconds * per_second, F.lit(True))
    return parts.withColumn("opens", opens.cast("long")).withColumn("seq", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")


def join_sessions(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, unit: str = "second") -> DataFrame:
    """The sessions that result when those of several sets of events are taken together.

    ``parts`` and the result have ``userId, category, sessionStartTime, sessionEndTime,
    events``; the result also has ``seq``, which numbers a key's sessions from 1 (0 for the
    one without times). Even the busiest key has few rows: its time span over the gap, for
    each set of events.
    """
    return _numbered(parts, gap_seconds, unit).groupBy("userId", "category", "seq").agg(
        F.min("sessionStartTime").alias("sessionStartTime"), F.max("sessionEndTime").alias("sessionEndTime"), F.sum("events").alias("events")
    )


def session_id(user: Column | str, category: Column | str, start: Column | str) -> Column:
    """The id of a session: a hash of its key and start instant in epoch microseconds."""
    start_col = F.col(start) if isinstance(start, str) else start
    return hex_id(
        F.col(user) if isinstance(user, str) else user,
        F.col(category) if isinstance(category, str) else category,
        F.unix_micros(start_col),
    )


def session_table(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, unit: str = "second") -> DataFrame:
    """One row per session.

    Columns: ``userId, category, sessionId, sessionStartTime, sessionEndTime,
    events, duration, seq``. ``duration`` is whole seconds of the end minus whole
    seconds of the start (null for the null-time session); ``seq`` numbers a key's
    timed sessions from 1 in time order and is 0 for its null-time session.
    """
    return join_sessions(_session_parts(events, gap_seconds, unit), gap_seconds, unit).select(
        "userId",
        "category",
        session_id("userId", "category", "sessionStartTime").alias("sessionId"),
        "sessionStartTime",
        "sessionEndTime",
        "events",
        (F.unix_seconds("sessionEndTime") - F.unix_seconds("sessionStartTime")).alias("duration"),
        "seq",
    )


def session_bounds(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, unit: str = "second") -> DataFrame:
    """The parts with the first and last time of their whole session instead of their own, and its ``seq``."""
    session = Window.partitionBy("userId", "category", "seq")
    return _numbered(parts, gap_seconds, unit).withColumns(
        {"sessionStartTime": F.min("sessionStartTime").over(session), "sessionEndTime": F.max("sessionEndTime").over(session)}
    )


def _tagged_by_time(events: DataFrame, gap_seconds: int, unit: str) -> DataFrame:
    """Every event with the bounds of its session, sorted by ``eventTime``, nulls first.

    Events are shuffled once, to the range of time that holds their stretch. The one row that
    holds the session of their stretch goes there too. The spread deals a large block of
    null-time rows over many tasks.
    """
    timed = events.where(F.col("eventTime").isNotNull())
    bounds = ["sessionStartTime", "sessionEndTime"]
    place = ["userId", "category", "stretch", "spread"]
    parts = session_bounds(_session_parts(timed, gap_seconds, unit), gap_seconds, unit).withColumn("spread", F.lit(0)).select(*place, *bounds)
    others = F.struct(*[name for name in events.columns if name not in ("userId", "category")]).alias("event")
    rows = events.select("userId", "category", time_stretch("eventTime", gap_seconds, unit).alias("stretch"), null_spread("eventTime").alias("spread"), others)
    dealt = rows.unionByName(parts, allowMissingColumns=True).repartitionByRange(sort_partitions(events), "stretch", "spread")
    found = dealt.withColumns({name: F.max(name).over(Window.partitionBy(*place)) for name in bounds}).where(F.col("event").isNotNull())
    columns = [name if name in ("userId", "category") else f"event.{name}" for name in events.columns]
    return found.select(*columns, *bounds).sortWithinPartitions(F.col("eventTime").asc_nulls_first())


def join_stretches(events: DataFrame, parts: DataFrame, added: list[str], gap_seconds: int, unit: str) -> DataFrame:
    """Every event with a time, and the ``added`` columns of the one row of ``parts`` for its key and ``stretch``."""
    parts = parts.select(*encode_key("userId"), *encode_key("category"), "stretch", *added)
    others = F.struct(*[name for name in events.columns if name not in ("userId", "category")]).alias("event")
    timed = events.where(F.col("eventTime").isNotNull()).select(*encode_key("userId"), *encode_key("category"), time_stretch("eventTime", gap_seconds, unit).alias("stretch"), others)
    timed = timed.repartition(sort_partitions(events), *KEYS, "stretch")
    columns = [decode_key(name) if name in ("userId", "category") else f"event.{name}" for name in events.columns]
    return timed.join(parts, [*KEYS, "stretch"]).select(*columns, *added)


def _tagged(events: DataFrame, gap_seconds: int, unit: str) -> DataFrame:
    """Every event with the bounds and ``seq`` of its session.

    An event is shuffled with its own columns only, each once. The session id follows from the
    key and the start, so callers add it after their last shuffle, see :func:`_with_id`.
    """
    timed = events.where(F.col("eventTime").isNotNull())
    parts = session_bounds(_session_parts(timed, gap_seconds, unit), gap_seconds, unit)
    found = join_stretches(events, parts, ["sessionStartTime", "sessionEndTime", "seq"], gap_seconds, unit)
    # Events without a time need no other row to know their session.
    never = F.lit(None).cast("timestamp")
    untimed = events.where(F.col("eventTime").isNull()).select("*", never, never, F.lit(0).cast("long"))
    return found.union(untimed)


def _with_id(tagged: DataFrame, *columns: str) -> DataFrame:
    """The given columns of tagged events, then the session's id and bounds."""
    return tagged.select(*columns, session_id("userId", "category", "sessionStartTime").alias("sessionId"), "sessionStartTime", "sessionEndTime")


def tag_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, unit: str = "second") -> DataFrame:
    """All input rows and columns, plus ``sessionId``, ``sessionStartTime`` and
    ``sessionEndTime`` and the key's session ordinal ``seq`` (0 for null times).

    Events are shuffled at most once, by key and stretch of time, to meet the one row that
    holds the session of their stretch.
    """
    found = session_id("userId", "category", "sessionStartTime").alias("sessionId")
    return _tagged(events, gap_seconds, unit).select(*events.columns, found, "sessionStartTime", "sessionEndTime", "seq")


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, sort: bool = True) -> DataFrame:
    """Tag every click with its session: id, start and end.

    Gaps are measured on whole seconds (fractions dropped before subtracting).
    One row per input row, repeated rows included. Columns: ``userId, category,
    product, eventTime, eventType, sessionId, sessionStartTime, sessionEndTime``;
    sorted by ``eventTime`` (nulls first) unless ``sort`` is false, which saves a
    range shuffle when the caller aggregates further.
    """
    tagged = _tagged_by_time if sort else _tagged
    return _with_id(tagged(events, gap_seconds, "second"), "userId", "category", "product", "eventTime", "eventType")


def sessionize_millis(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, sort: bool = True) -> DataFrame:
    """Sessions on millisecond gaps, keeping every input column in input order.

    Like :func:`sessionize`, but times are cut to milliseconds before subtracting,
    so events at 0 s and 300.5 s form two sessions here and one there.
    """
    tagged = _tagged_by_time if sort else _tagged
    return _with_id(tagged(events, gap_seconds, "milli"), *events.columns)


def session_durations(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Length of every session in whole seconds: ``category, sessionId, duration``."""
    return session_table(events, gap_seconds).select("category", "sessionId", "duration")


def session_summaries(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One summary row per session: ``userId, category, sessionId, sessionStartTime,
    sessionEndTime, events, duration``."""
    return session_table(events, gap_seconds).drop("seq")


def category_session_counts(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Per category: ``sessions`` (the null-time session included), distinct
    ``users`` (a null user counts as one) and ``events`` (every row)."""
    sessions = session_table(events, gap_seconds)
    per_key = sessions.groupBy("category", "userId").agg(
        F.count(F.lit(1)).alias("s"), F.sum("events").alias("e")
    )
    return per_key.groupBy("category").agg(
        F.sum("s").alias("sessions"),
        F.count(F.lit(1)).alias("users"),
        F.sum("e").alias("events"),
    )


def session_windows(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Event-time session windows per ``(userId, category)`` at full precision.

    An event joins the current window when it is at most ``gap_seconds`` after the
    previous one (exactly the gap included); rows with a null time are left out.
    A window runs from its first event to its last event plus the gap, the
    convention of Spark's ``session_window``. Columns: ``userId, category,
    windowStart, windowEnd, events``.
    """
    timed = events.where(F.col("eventTime").isNotNull())
    sessions = session_table(timed, gap_seconds, unit="micro")
    return sessions.select(
        "userId",
        "category",
        F.col("sessionStartTime").alias("windowStart"),
        (F.col("sessionEndTime") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")).alias(
            "windowEnd"
        ),
        "events",
    )


def event_gaps(events: DataFrame, chunk_seconds: int = 3_600) -> DataFrame:
    """For each click, the previous event time of the same ``(userId, category)``
    and the gap between the two in whole seconds.

    Rows of a key are ordered by ``eventTime, product, eventType``, nulls first;
    ``prevEventTime`` is the time of the previous row, null for the first, and
    ``timeDiff`` subtracts whole seconds (null if either time is null).

    Plan: ``lag`` runs per ``(key, time chunk)``, and the first row of each chunk
    takes the latest time of the key's previous chunk from a per-chunk summary. Both meet on
    the partitions of ``lag``, so each click is shuffled once. Null-time rows come first in
    their key, so their previous time is null and they are not shuffled at all.
    """
    columns = ["userId", "category", "product", "eventTime", "eventType"]
    chunk = F.floor(F.unix_seconds("eventTime") / F.lit(chunk_seconds)).alias("chunk")
    timed = events.where(F.col("eventTime").isNotNull()).select(*encode_key("userId"), *encode_key("category"), chunk, "product", "eventTime", "eventType")
    in_chunk = Window.partitionBy(*KEYS, "chunk").orderBy("eventTime", "product", "eventType")
    lagged = timed.repartition(sort_partitions(events), *KEYS, "chunk").withColumn("local_prev", F.lag("eventTime").over(in_chunk))
    chunks = (
        timed.groupBy(*KEYS, "chunk")
        .agg(F.max("eventTime").alias("cmax"))
        .withColumn("carried_prev", F.lag("cmax").over(Window.partitionBy(*KEYS).orderBy("chunk")))
        .drop("cmax")
    )
    found = lagged.join(chunks, [*KEYS, "chunk"]).select(
        decode_key("userId"), decode_key("category"), *columns[2:], F.coalesce("local_prev", "carried_prev").alias("prevEventTime")
    )
    untimed = events.where(F.col("eventTime").isNull()).select(*columns, F.lit(None).cast("timestamp"))
    return found.union(untimed).withColumn("timeDiff", F.unix_seconds("eventTime") - F.unix_seconds("prevEventTime"))
