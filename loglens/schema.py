"""Schemas of the tables the library reads and writes.

Every reader passes one of these schemas explicitly, so no job ever infers a
schema by sampling files and a stored table always comes back with the types it
was written with.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw lines as the collectors deliver them: one row per line of a rotated file.
LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Text fields of one request as split out of a line by the line grammar.
PARSED_FIELDS = ("ip", "timestamp", "method", "path", "status", "size")

# The typed request table that ingest stores, partitioned by load_month.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("load_month", T.StringType()),
        T.StructField("is_parsed", T.BooleanType()),
    ]
)
STORED_COLUMNS = tuple(f.name for f in STORED_SCHEMA.fields)
PARTITION_COLUMN = "load_month"

# An earlier load kept with text status and 32-bit size.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("size", T.IntegerType()),
    ]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Hand labels of clients as automated or human.
CLIENT_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("labeled_at", T.TimestampType()),
        T.StructField("label_source", T.StringType()),
    ]
)

# Clients who asked to be erased, and when.
ERASURES_SCHEMA = T.StructType([T.StructField("client", T.StringType()), T.StructField("requested_at", T.TimestampType())])

# Columns the six standard answers need, compared case-sensitively.
REQUIRED_REPORT_COLUMNS = ("ip", "path", "timestamp", "size", "status")

# Rows set aside because they cannot be used in full.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)

# The long report table: one row per metric entry.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)
