"""Event schema and the fixed thresholds of the session reports."""

from pyspark.sql import types as T

#: The five columns of a click event, in file order. Every column is nullable.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("eventTime", T.TimestampType(), True),
        T.StructField("eventType", T.StringType(), True),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

#: Inactivity gap that closes a session, in seconds; a gap of exactly this length continues it.
SESSION_GAP_SECONDS = 300

#: Time-spent bucket edges in seconds: below the first is short, up to the second (inclusive) is middle.
SHORT_SPAN_SECONDS = 60
LONG_SPAN_SECONDS = 300

#: Bucket labels of the time-spent reports, short to long.
BUCKET_SHORT = "less than 1 min"
BUCKET_MIDDLE = "1 to 5 mins"
BUCKET_LONG = "more than 5 mins"

#: Default size of the per-category product ranking.
TOP_N = 10
