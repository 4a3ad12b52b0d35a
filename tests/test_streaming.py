"""Streaming sessions: late events, merges, restarts, and the interval merge itself."""

import os
import tempfile
from datetime import datetime, timezone

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickpath import operators as ops
from clickpath.streaming import (
    FEED_SCHEMA,
    compact_session_store,
    compact_session_summaries,
    create_session_store,
    maintain_median_session_duration,
    maintain_session_summaries,
    maintain_sessionize,
    merge_feed,
    merge_intervals,
    session_changes,
    stored_sessions,
)
from clickpath.streaming.sessions import read_session_log
from tests.oracle import spark_pandas
from tests.rows import at

# Arrivals of a made-up feed, one list per file: (user, category, seconds).
ARRIVALS = [
    [("u1", "c", 0), ("u1", "c", 10), ("u1", "c", 600), ("u3", "c", 1000), ("u1", "c", None)],
    [("u1", "c", 305), (None, "c", 0), ("u3", "d", 5), ("u1", "c", None)],
    [("u3", "c", 800), ("u1", "c", 305), (None, None, 7), ("u3", "c", 1000.5)],
]


def _rows(batches):
    out, offset = [], 0
    for batch in batches:
        for user, cat, secs in batch:
            out.append((offset, at(10_000), cat, "P", user, at(secs), "view"))
            offset += 1
    return out


def _land(spark, feed_dir, batch, first_offset):
    rows = _rows([batch])
    rows = [(first_offset + i, *r[1:]) for i, r in enumerate(rows)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed_dir)
    return first_offset + len(rows)


def _same(a, b):
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    left = sorted((tuple(r) for r in spark_pandas(a).itertuples(index=False)), key=key)
    right = sorted((tuple(r) for r in spark_pandas(b).itertuples(index=False)), key=key)
    assert left == right


def test_summaries_follow_late_events_across_restarts(spark):
    feed = tempfile.mkdtemp(prefix="clickpath-feed-")
    out = tempfile.mkdtemp(prefix="clickpath-out-")
    offset = 0
    for i, batch in enumerate(ARRIVALS):
        offset = _land(spark, feed, batch, offset)
        got = maintain_session_summaries(spark, feed, out, files_per_trigger=1)
        seen = spark.createDataFrame(_rows(ARRIVALS[: i + 1]), FEED_SCHEMA).drop("offset", "arrivalTime")
        _same(got, ops.session_summaries(seen))
    final = {(r.userId, r.category, r.events) for r in got.collect()}
    # u1: 0, 10, 305 twice and 600 bridge into one session; its two null times form another.
    assert ("u1", "c", 5) in final and ("u1", "c", 2) in final and ("u3", "c", 3) in final


def test_ids_are_made_for_logged_changes_only(spark, monkeypatch):
    feed, seen = tempfile.mkdtemp(prefix="clickpath-feed-"), []

    def changes(added, *rest):
        seen.append(added.columns)
        return session_changes(added, *rest)

    monkeypatch.setattr("clickpath.streaming.sessions.session_changes", changes)
    _land(spark, feed, ARRIVALS[0], 0)
    maintain_session_summaries(spark, feed, tempfile.mkdtemp(prefix="clickpath-out-"))
    assert seen == [["userId", "category", "sessionStartTime", "sessionEndTime", "events"]]


def test_a_late_event_joins_two_stored_sessions(spark):
    columns = "userId string, category string, sessionStartTime timestamp, sessionEndTime timestamp, events long"
    stored = spark.createDataFrame([("u", "c", at(0), at(10), 2), ("u", "c", at(600), at(700), 3), ("v", "c", at(0), at(0), 1)], columns)
    late = spark.createDataFrame([("u", "c", at(305), at(305), 1)], columns)
    got = {(r.userId, r.sessionStartTime, r.sessionEndTime, r.events, r.version, r.deleted) for r in session_changes(late, stored, 7).collect()}
    start, bridged = (spark.createDataFrame([(at(s),)], "t timestamp").first().t for s in (0, 600))
    end = spark.createDataFrame([(at(700),)], "t timestamp").first().t
    assert got == {("u", start, end, 6, 7, False), ("u", bridged, end, 3, 7, True)}


def test_compacting_keeps_just_the_current_sessions(spark):
    feed, out = (tempfile.mkdtemp(prefix="clickpath-compact-") for _ in range(2))
    log, offset = f"{out}/session_changes", 0
    for i, batch in enumerate(ARRIVALS):
        offset = _land(spark, feed, batch, offset)
        got = maintain_session_summaries(spark, feed, out, files_per_trigger=1)
        before = got.count()
        compact_session_summaries(spark, out)
        assert read_session_log(spark, log).count() == before
        got = maintain_session_summaries(spark, feed, out, files_per_trigger=1)  # nothing new
        _same(got, ops.session_summaries(spark.createDataFrame(_rows(ARRIVALS[: i + 1]), FEED_SCHEMA)))


def test_tagged_events_match_batch_sessionize(spark):
    feed = tempfile.mkdtemp(prefix="clickpath-feed-")
    out = tempfile.mkdtemp(prefix="clickpath-out-")
    offset = 0
    for batch in ARRIVALS:
        offset = _land(spark, feed, batch, offset)
        got = maintain_sessionize(spark, feed, out, files_per_trigger=1)
    assert got.count() == offset
    assert got.columns[0] == "offset"
    everything = spark.createDataFrame(_rows(ARRIVALS), FEED_SCHEMA)
    want = ops.sessionize(everything.drop("offset", "arrivalTime"), sort=False)
    _same(got.drop("offset"), want)


def test_medians_follow_late_events(spark):
    feed, out = (tempfile.mkdtemp(prefix="clickpath-median-") for _ in range(2))
    offset = 0
    for i, batch in enumerate(ARRIVALS):
        offset = _land(spark, feed, batch, offset)
        got = maintain_median_session_duration(spark, feed, out, files_per_trigger=1)
        _same(got, ops.median_session_duration(spark.createDataFrame(_rows(ARRIVALS[: i + 1]), FEED_SCHEMA)))


def test_stored_sessions_take_in_the_feed(spark):
    feed, table = (tempfile.mkdtemp(prefix="clickpath-store-") for _ in range(2))
    create_session_store(spark.createDataFrame(_rows(ARRIVALS[:1]), FEED_SCHEMA), table)
    offset = 0
    for i, batch in enumerate(ARRIVALS):
        offset = _land(spark, feed, batch, offset)
        merge_feed(spark, feed, table, files_per_trigger=1)
        want = ops.session_summaries(spark.createDataFrame(_rows(ARRIVALS[:1] + ARRIVALS[: i + 1]), FEED_SCHEMA))
        _same(stored_sessions(spark, table), want)
        if i == 1:  # the last batch then meets compacted sessions
            compact_session_store(spark, table)
            _same(stored_sessions(spark, table), want)


def test_a_repeated_micro_batch_counts_once(spark):
    feed, table = (tempfile.mkdtemp(prefix="clickpath-store-") for _ in range(2))
    events = spark.createDataFrame(_rows(ARRIVALS), FEED_SCHEMA)
    create_session_store(events.limit(0), table)
    events.coalesce(1).write.mode("append").parquet(feed)
    merge_feed(spark, feed, table)
    for mark in ("0", ".0.crc"):  # as if the job had stopped just before it wrote them
        os.remove(f"{table}/checkpoint/commits/{mark}")
    merge_feed(spark, feed, table)
    assert spark.read.parquet(f"{table}/commits").where("first = 0").count() == 2
    _same(stored_sessions(spark, table), ops.session_summaries(events))


def test_microseconds_of_a_far_year_beside_a_null_time(spark):
    feed, out = (tempfile.mkdtemp(prefix="clickpath-far-") for _ in range(2))
    late = datetime(2400, 1, 1, 0, 0, 0, 123457, tzinfo=timezone.utc)
    rows = [(i, at(0), "c", "P", "u", t, "view") for i, t in enumerate([late, None])]
    events = spark.createDataFrame(rows, FEED_SCHEMA)
    events.coalesce(1).write.mode("append").parquet(feed)
    _same(maintain_session_summaries(spark, feed, out), ops.session_summaries(events))


def _brute_sessions(points, gap):
    pts = sorted(points)
    sessions = []
    for p in pts:
        if sessions and p - sessions[-1][1] <= gap:
            sessions[-1][1] = p
            sessions[-1][2] += 1
        else:
            sessions.append([p, p, 1])
    return [tuple(s) for s in sessions]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3000), min_size=0, max_size=40),
    st.lists(st.integers(0, 3000), min_size=0, max_size=40),
    st.integers(0, 400),
)
def test_merge_intervals_matches_brute_force(first, second, gap):
    def marks(points):
        a = np.array(points, dtype=np.int64)
        return a, a, a * 1_000_000, a * 1_000_000, np.ones(len(a), dtype=np.int64)

    old = merge_intervals(*marks(first), gap)
    new = marks(second)
    merged = merge_intervals(*(np.concatenate([o, n]) for o, n in zip(old, new)), gap)
    got = list(zip(merged[0].tolist(), merged[1].tolist(), merged[4].tolist()))
    assert got == _brute_sessions(first + second, gap)
