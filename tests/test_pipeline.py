"""The batch report job over small CSV export files."""

import os
import tempfile
from collections import Counter

from clickpath import operators as ops
from clickpath.plans.pipeline import REPORT_NAMES, run_reports
from clickpath.sources import read_events_csv

HEADER = "category,product,userId,eventTime,eventType"

# Made-up export for the test: two users, two categories, one late row and one repeat.
LINES = [
    HEADER,
    "books,Scala,user 1,2025-03-03 10:00:00,view",
    "books,Scala,user 1,2025-03-03 10:01:00,like",
    "books,Java,user 1,2025-03-03 10:02:30,view",
    "books,Java,user 1,2025-03-03 10:02:30,view",
    "phones,iPhone,user 2,2025-03-03 10:00:00,view",
    "phones,iPhone,user 2,2025-03-03 10:05:17,view",
    "books,Scala,user 2,2025-03-03 09:00:00,view",
]


def _write(lines):
    folder = tempfile.mkdtemp(prefix="clickpath-job-")
    with open(os.path.join(folder, "events-1.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_five_outputs_in_order(spark, capsys):
    out = run_reports(spark, _write(LINES))
    rows = [tuple(r) for r in out.collect()]
    assert out.columns == ["output", "rows"]
    # 7 events; 5 in the millisecond view too; books and phones medians; buckets:
    # books short (user 2), books middle (user 1, 150 s), phones long (user 2, two
    # sessions 317 s apart); dwell rows: user 1 Scala and Java, user 2 Scala and iPhone.
    assert rows == [
        ("sessionize", 7),
        ("sessionize_sql", 7),
        ("median_session_duration", 2),
        ("user_duration_buckets", 3),
        ("top_products", 4),
    ]
    printed = capsys.readouterr().out
    assert [line[3:] for line in printed.splitlines() if line.startswith("== ")] == list(REPORT_NAMES)


def test_outputs_equal_their_operators(spark):
    folder, got = _write(LINES), {}

    def keep(name, out):
        got[name] = Counter(map(tuple, out.collect()))

    run_reports(spark, folder, show=False, sink=keep)
    events = read_events_csv(spark, folder)
    want = {
        "sessionize": ops.sessionize(events),
        "sessionize_sql": ops.sessionize_millis(events),
        "median_session_duration": ops.median_session_duration(events),
        "user_duration_buckets": ops.user_duration_buckets(events),
        "top_products": ops.top_products(events),
    }
    assert got == {name: Counter(map(tuple, df.collect())) for name, df in want.items()}


def test_empty_folder_gives_zero_rows(spark):
    rows = [tuple(r) for r in run_reports(spark, tempfile.mkdtemp(prefix="clickpath-job-"), show=False).collect()]
    assert rows == [(name, 0) for name in REPORT_NAMES]


def test_empty_input_gives_zero_rows(spark):
    rows = [tuple(r) for r in run_reports(spark, _write([HEADER]), show=False).collect()]
    assert rows == [(name, 0) for name in REPORT_NAMES]
