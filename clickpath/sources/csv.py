"""Exported CSV click files.

Files have a header line ``category,product,userId,eventTime,eventType`` and one
event per line. A field holding a comma or a double quote is enclosed in double
quotes, and a quote inside it is written as a backslash and a quote. Empty fields
are null. Times are ``yyyy-MM-dd HH:mm:ss`` with an optional fraction, in UTC.

The schema is fixed and never inferred. Malformed rows are kept: fields bind by
position, missing trailing fields are null, surplus fields are ignored and a time
that does not parse is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.schema import EVENT_COLUMNS, EVENT_SCHEMA

#: Time format of the exports: whole seconds with an optional 1- to 9-digit fraction, cut to microseconds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"

#: Reader options shared by the file reader and the line parser.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
}

_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])


def read_events_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV export files with a header into the event schema.

    Every data row is kept; unreadable times become null. The files are split
    by Spark's CSV reader across tasks like any other file source.
    """
    # Folders written with partitionBy add their partition columns; keep the five.
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", True)
        .schema(EVENT_SCHEMA)
        .csv(paths)
        .select(*EVENT_COLUMNS)
    )


def parse_event_time(text: Column) -> Column:
    """Parse an export time string as UTC, null when it is not a valid time."""
    # The explicit offset makes the result independent of the session time zone.
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_FORMAT + " Z"))


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines that hold data: no header (line 1) and none of white space only."""
    # The file reader also takes every character up to the space as white space.
    return lines.where((F.col("line_no") > 1) & F.col("line").rlike(r"[^\x00-\x20]"))


def text_fields(line: str) -> Column:
    """The fields of a line as a struct of texts; a line break at its end is not part of it."""
    return F.from_csv(F.regexp_replace(line, r"[\r\n]+\z", ""), _TEXT_SCHEMA.simpleString(), CSV_OPTIONS)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV export files held one physical line per row.

    ``lines`` has ``file_name``, ``line_no`` (from 1) and ``line``. Line 1 of each
    file is its header and lines of white space only carry no row; every other line
    gives one event, repeated lines included. A line may end in its line break. The parse is
    a row-local expression, so it runs in whatever partitions the lines arrive in and never
    shuffles.
    """
    parsed = data_lines(lines).select(text_fields("line").alias("f"))
    return parsed.select(
        F.col("f.category").alias("category"),
        F.col("f.product").alias("product"),
        F.col("f.userId").alias("userId"),
        parse_event_time(F.col("f.eventTime")).alias("eventTime"),
        F.col("f.eventType").alias("eventType"),
    )
