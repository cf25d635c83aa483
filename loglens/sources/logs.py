"""Readers for raw lines, stored request tables and client labels.

Every reader passes an explicit schema, so nothing samples files to infer one,
and Parquet scans prune columns and push filters down to the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.schema import BRONZE_SCHEMA, CLIENT_LABELS_SCHEMA, LOG_LINES_SCHEMA, STORED_SCHEMA


FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines stored as Parquet: log_file, line_no, received_at, value."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)


def log_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines exactly as delivered, one row per line: log_file, line_no,
    value. No trimming, no case or Unicode change; blank lines stay ''."""
    return read_log_lines(spark, path).select("log_file", "line_no", "value")


def read_text_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Plain-text log files, one row per line, with the file each came from.

    Text files carry no line numbers, so line_no is NULL here; compressed files
    are read whole by one task each, uncompressed ones are split.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value"),
    )


def read_bronze_requests(spark: SparkSession, path: str) -> DataFrame:
    """The earlier load, already split into text fields with a 32-bit size."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def read_client_labels(spark: SparkSession, path: str) -> DataFrame:
    """Hand labels of clients as automated or human, one row per ip."""
    return spark.read.schema(CLIENT_LABELS_SCHEMA).parquet(path)


def read_stored_requests(
    spark: SparkSession,
    path: str,
    months: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The stored request table read back with its declared schema.

    load_month comes back from the partition folders as the text that was
    written, and as NULL for the NULL-month partition. With ``months`` only
    those partitions are listed and read (NULL is never among them).
    """
    reader = spark.read.format(fmt)
    if fmt in FILE_FORMATS:  # table formats know their schema and refuse another
        reader = reader.schema(STORED_SCHEMA)
    df = reader.load(path)
    if months is not None:
        df = df.filter(F.col("load_month").isin(list(months)))
    return df.select(*STORED_SCHEMA.fieldNames())
