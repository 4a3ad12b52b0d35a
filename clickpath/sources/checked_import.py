"""Load exported CSV lines into a stored event table and set aside those that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.schema import EVENT_COLUMNS
from clickpath.sources.csv import data_lines, parse_csv_lines, parse_event_time, text_fields

#: A quoted field with the comma before it; inside, a backslash and a quote stand for a quote.
_QUOTED = r'(^|,)"[^"\\]*+(?:\\"?+[^"\\]*+)*+"?'


def checked_lines(lines: DataFrame) -> DataFrame:
    """The lines of data with ``reason``: why a line does not fit the schema, or null.

    ``field count`` means fewer or more than five fields, ``eventTime`` a time that is
    given but cannot be read. Headers and lines of white space only are left out.
    """
    fields = F.size(F.split(F.regexp_replace(F.regexp_replace("line", r"[\r\n]+\z", ""), _QUOTED, "$1"), ",", -1))
    time = text_fields("line")["eventTime"]
    unreadable = (F.coalesce(time, F.lit("")) != "") & parse_event_time(time).isNull()
    reason = F.when(fields != len(EVENT_COLUMNS), F.lit("field count")).when(unreadable, F.lit("eventTime"))
    return data_lines(lines).withColumn("reason", reason)


def import_csv_lines(lines: DataFrame, events_path: str, rejects_path: str) -> DataFrame:
    """Add the lines that fit to the event table and the others to the table of rejects.

    ``lines`` is as for :func:`clickpath.sources.csv.parse_csv_lines`. The event table is
    Parquet, divided by ``day`` (UTC date of ``eventTime``, null times in a part of their own)
    and written in files of even size, however unequal the days are. Returns the rejects of
    the table at ``rejects_path``: ``file_name, line_no, line, reason``.
    """
    spark = lines.sparkSession
    checked = checked_lines(lines)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("eventTime") / 86_400).cast("int"))
    events = parse_csv_lines(checked.where(F.col("reason").isNull())).withColumn("day", day)
    events.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(events_path)
    rejects = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    rejects.write.mode("append").parquet(rejects_path)
    return spark.read.schema(rejects.schema).parquet(rejects_path)
