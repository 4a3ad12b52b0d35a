"""Live counts and the loaded feed over a small made-up feed that stops in between."""

from clickpath.functions import fresh_folder
from clickpath.streaming import FEED_SCHEMA, feed_load, live_counts
from tests.rows import at

HOUR = 3600


def _land(spark, feed_dir, rows):
    """Rows are (offset, arrival second, user, event second)."""
    data = [(offset, at(arrival), "c", "P", user, at(second), "view") for offset, arrival, user, second in rows]
    spark.createDataFrame(data, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed_dir)


def test_an_hour_is_given_out_once_and_late_rows_are_set_aside(spark):
    feed, table = fresh_folder(spark, "feed"), fresh_folder(spark, "counts")

    def counts(ended=False):
        live_counts.count_live_categories(spark, feed, table, files_per_trigger=1)
        return {(r.hourStart and r.hourStart.timestamp() - at(0).timestamp(), r.late): (r.events, r.shoppers) for r in live_counts.live_category_counts(spark, table, ended).collect()}

    spark.createDataFrame([], FEED_SCHEMA).write.parquet(feed)
    assert counts() == {}
    _land(spark, feed, [(0, 5, "a", 1), (1, 6, None, 2), (2, 7, "a", 3), (3, 8, "a", None)])
    assert counts() == {(None, True): (1, 1)}
    _land(spark, feed, [(4, HOUR + 600, None, 9), (5, HOUR + 600, "b", HOUR + 1)])  # just in time
    assert counts() == {(None, True): (1, 1)}
    _land(spark, feed, [(6, HOUR + 600.001, "z", 9)])  # closes the first hour, and is late for it
    first = {(0, False): (4, 2), (0, True): (1, 1), (None, True): (1, 1)}
    assert counts() == first
    assert counts(ended=True) == first | {(HOUR, False): (1, 1)}
    assert {r.offset for r in live_counts.late_rows(spark, table).collect()} == {3, 6}


def test_repeats_are_measured_from_the_last_delivery(spark):
    feed, table = fresh_folder(spark, "feed"), fresh_folder(spark, "loaded")
    parts = [
        [(0, 0, "a", 5), (1, 0, "a", 5), (2, 600, "a", 5), (3, 700, None, None)],
        [(4, 1200, "a", 5), (5, 1200, "b", 5), (6, 1600, None, None)],  # 600 and exactly 900 seconds after
        [(7, 2100.001, "a", 5), (8, 2100.001, "b", 5), (9, 2500.5, None, None)],  # just over 900 seconds after
    ]
    for rows in parts:
        _land(spark, feed, rows)
        feed_load.load_feed(spark, feed, table, files_per_trigger=1)
    assert sorted(r.offset for r in feed_load.loaded_events(spark, table).collect()) == [0, 3, 5, 7, 8, 9]
    feed_load.load_feed(spark, feed, table)  # nothing new
    assert feed_load.loaded_events(spark, table).count() == 6
