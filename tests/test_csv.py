"""The CSV file reader and the line parser on small made-up export files."""

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from clickpath.sources import parse_csv_lines, read_events_csv
from clickpath.schema import EVENT_COLUMNS
from clickpath.sources.checked_import import import_csv_lines
from tests.csv_plain import read_lines, unfit

HEADER = "category,product,userId,eventTime,eventType"

# Made-up export lines for the test: quoting, escapes, bad times, short and long rows.
LINES = [
    HEADER,
    'books,"Scala, for Dummies",user 1,2025-03-03 10:00:00,page view',
    'books,"The \\"Big\\" Book",user 1,2025-03-03 10:00:01.250,add to cart',
    '"books",plain,user 2,2025-03-03 10:00:02.123456,like',
    "books,,user 2,2025-03-03 10:00:03,",
    "books,NULL,user 3,n/a,view",
    "books,X,user 3,2025-13-01 10:00:00,view",
    "books,X,user 3,NULL,view",
    "books,X",
    "books,X,user 4",
    "books,X,user 5,2025-03-03 10:00:04,view,extra,more",
    "",
    " Café & Tea ,Tea,user 6,2025-03-03 10:00:05,PAGE VIEW ",
    "books,X,user 3,n/a,view",
    "books,X,user 7,2025-03-03 10:00:06.123456789,view",
    "books,X,user 7,2025-03-03 10:00:07.1234567,view",
    "books,X,user 8,2025-03-03 10:00:08,page view\n",
    "\t",
]


def _expected():
    out = []
    for c, p, u, t, e in read_lines([("f.csv", i + 1, line) for i, line in enumerate(LINES)]):
        us = None if t is None else int(t.timestamp()) * 1_000_000 + t.microsecond
        out.append((c, p, u, us, e))
    return sorted(out, key=repr)


def _collect(df):
    rows = df.select(*[F.unix_micros(c).alias(c) if c == "eventTime" else c for c in EVENT_COLUMNS])
    return sorted((tuple(r) for r in rows.collect()), key=repr)


def test_python_reading_of_the_lines():
    rows = _expected()
    assert len(rows) == 15
    t0 = int(datetime(2025, 3, 3, 10, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert ("books", "Scala, for Dummies", "user 1", t0, "page view") in rows
    assert ("books", 'The "Big" Book', "user 1", t0 + 1_250_000, "add to cart") in rows
    assert ("books", "NULL", "user 3", None, "view") in rows
    assert ("books", "X", None, None, None) in rows
    assert ("books", "X", "user 7", t0 + 6_123_456, "view") in rows
    assert ("books", "X", "user 8", t0 + 8_000_000, "page view") in rows
    assert (" Café & Tea ", "Tea", "user 6", t0 + 5_000_000, "PAGE VIEW ") in rows


def test_file_reader(spark):
    folder = tempfile.mkdtemp(prefix="clickpath-csv-")
    with open(os.path.join(folder, "events-1.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    df = read_events_csv(spark, folder)
    assert df.columns == EVENT_COLUMNS
    assert _collect(df) == _expected()


def test_line_parser(spark):
    lines = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no long, line string"
    )
    assert _collect(parse_csv_lines(lines)) == _expected()


def test_checked_import_divides_the_lines(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    folder = tempfile.mkdtemp(prefix="clickpath-import-")
    rejects = import_csv_lines(lines, f"{folder}/events", f"{folder}/rejects")
    data = [r for r in rows[1:] if r[2].strip()]
    assert sorted(tuple(r) for r in rejects.collect()) == [(*r, unfit(r[2])) for r in data if unfit(r[2])]
    fits = [r for r in data if not unfit(r[2])]
    loaded = spark.read.parquet(f"{folder}/events")
    assert _collect(loaded) == _collect(parse_csv_lines(spark.createDataFrame(fits, lines.schema))) and len(fits) == loaded.count() > 5
    assert {str(r.day) for r in loaded.select("day").distinct().collect()} == {"2025-03-03"}


def test_header_only_file_gives_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="clickpath-csv-")
    with open(os.path.join(folder, "empty.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n")
    assert read_events_csv(spark, folder).count() == 0
