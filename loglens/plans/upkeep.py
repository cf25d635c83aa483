"""Jobs on a stored, month-partitioned request table: merging redelivered lines,
taking in an earlier load, compacting small files, and erasing clients.

Each can be run again after it stopped anywhere, or after it finished, without
losing or repeating a row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.operators.parse import to_requests
from loglens.operators.validate import require_columns
from loglens.schema import BRONZE_COLUMNS, PARTITION_COLUMN, STORED_COLUMNS
from loglens.sources.logs import read_stored_requests
from loglens.sources.rewrites import TARGET_BYTES, finish_rewrite, month_files, read_months, rewrite_months
from loglens.sources.storage import new_run_folder
from loglens.sources.tables import write_partitioned

LINE_KEY = ("log_file", "line_no")
#: Deliveries that one task compares. It sorts them, so this bounds its memory.
TASK_LINES = 400_000
#: Lines whose keys are few enough to be sent to every task.
FEW_LINES = 100_000


def newest_deliveries(lines: DataFrame) -> DataFrame:
    """One typed row per line (log_file, line_no): that of its latest delivery, with received_at."""
    tasks = math.ceil(lines.count() / TASK_LINES)
    latest = lines.repartition(max(1, tasks), *LINE_KEY).groupBy(*LINE_KEY).agg(F.max(F.struct("received_at", "value")).alias("latest"))
    return to_requests(latest.select(*LINE_KEY, "latest.*"), carry=(*LINE_KEY, "received_at"))


def read_delivered_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """A table of delivered lines: the line's file and number, and its request."""
    return read_months(spark, table_path).select(*LINE_KEY, *STORED_COLUMNS)


def store_deliveries(lines: DataFrame, table_path: str) -> DataFrame:
    """Replace the table by one row per delivered line, partitioned by month."""
    write_partitioned(newest_deliveries(lines), table_path)
    return read_delivered_lines(lines.sparkSession, table_path)


def _keys(lines: DataFrame) -> DataFrame:
    """Keys to look up in the table. Many are hashed in parts, so that stored rows are never sorted."""
    keys = lines.select(*LINE_KEY)
    return keys.hint("shuffle_hash") if keys.count() > FEW_LINES else keys


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    folder = new_run_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def merge_deliveries(lines: DataFrame, table_path: str) -> DataFrame:
    """Merge redelivered lines into a table made by ``store_deliveries``.

    A redelivered line replaces the stored one unless that was received later. Only
    months that gain or lose a line are rewritten; finding them reads just the
    stored lines' keys. Merging the same lines again leaves the same table.
    """
    spark = lines.sparkSession
    finish_rewrite(spark, table_path)
    fresh = _written(newest_deliveries(lines), "redelivered-lines")
    stored = read_months(spark, table_path)
    known = stored.select(*LINE_KEY, F.col("received_at").alias("known_at"), F.col(PARTITION_COLUMN).alias("old_month"))
    known = known.join(_keys(fresh), list(LINE_KEY))  # an inner join, so that a small redelivery needs no shuffle
    changes = fresh.join(known, list(LINE_KEY), "left").where("known_at is null or known_at <= received_at")
    changes = _written(changes, "changed-lines")
    gaining = changes.select(PARTITION_COLUMN)
    losing = changes.where("known_at is not null").select("old_month")
    months = [r[0] for r in gaining.union(losing).distinct().collect()]
    if months:
        kept = read_months(spark, table_path, months).join(_keys(changes), list(LINE_KEY), "left_anti")
        rewrite_months(table_path, kept.unionByName(changes.drop("known_at", "old_month")), months)
    return read_delivered_lines(spark, table_path)


def migrate_earlier_load(spark: SparkSession, load_path: str, table_path: str) -> DataFrame:
    """Add the rows of an earlier load, whose fields are text, to the stored request table.

    Each added row also keeps the file and the position that it came from, in
    columns that readers of the request table don't see. A repeated or restarted run
    adds only rows whose place is not there yet, so equal requests all stay. A load
    that was moved or written anew counts as another one.
    """
    finish_rewrite(spark, table_path)
    load = require_columns(spark.read.parquet(load_path), BRONZE_COLUMNS)
    origin = ["loaded_from", "loaded_row"]
    typed = load.select(
        "ip",
        "timestamp",
        "method",
        "path",
        P.status_code(F.col("status")).alias("status"),
        F.col("size").cast("bigint").alias("size"),
        P.event_time(F.col("timestamp")).alias("event_time"),
        (~F.col("ip").eqNullSafe("")).alias("is_parsed"),
        F.col("_metadata.file_path").alias("loaded_from"),
        F.col("_metadata.row_index").alias("loaded_row"),
    ).withColumn(PARTITION_COLUMN, P.month_label(F.col("event_time")))
    stored = read_months(spark, table_path)
    if set(origin) <= set(stored.columns):
        typed = typed.join(stored.where("loaded_from is not null").select(origin), origin, "left_anti")
    write_partitioned(typed, table_path, mode="append")
    return read_stored_requests(spark, table_path)


def compact_months(spark: SparkSession, table_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite months that have more files than their size needs.

    Returns per month: load_month, requests, files_before and files_after. All columns
    and rows stay. Months that already have few enough files aren't touched.
    """
    finish_rewrite(spark, table_path)
    before = after = month_files(spark, table_path)
    # Fewer files can compress better and then need fewer still; their number falls with each pass.
    while months := [m for m, held in after.items() if held.files > held.needed(target_bytes)]:
        rewrite_months(table_path, read_months(spark, table_path, months), months, target_bytes, same_rows=True)
        after = month_files(spark, table_path)
    files = spark.createDataFrame(
        [(m, before[m].files, after[m].files) for m in after], "month string, files_before bigint, files_after bigint"
    )
    requests = read_stored_requests(spark, table_path).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("requests"))
    same_month = F.col(PARTITION_COLUMN).eqNullSafe(F.col("month"))
    return requests.join(files, same_month).select(PARTITION_COLUMN, "requests", "files_before", "files_after")


def erase_clients(erasures: DataFrame, table_path: str) -> DataFrame:
    """Erase the requests of clients (client, requested_at) who asked for it from the stored table.

    A client's requests up to the last time it asked go, and so do those without a
    time. Letter case and white space around the client don't matter, and a blank one
    fits no row. Only months that lose rows are rewritten, and their old files go.
    A second run, or one after a stop, leaves the same table.
    """
    spark = erasures.sparkSession
    finish_rewrite(spark, table_path)
    client = F.lower(F.regexp_replace("client", r"(?U)^\s+|\s+$", ""))
    last = erasures.groupBy(client.alias("client")).agg(F.max("requested_at").alias("asked_at")).where("client <> ''")
    gone = F.expr("event_time IS NULL OR event_time <= asked_at")
    by_client = F.lower("ip") == F.col("client")
    losing = read_months(spark, table_path).join(last, by_client).where(gone).select(PARTITION_COLUMN).distinct()
    months = [r[0] for r in losing.collect()]
    if months:
        rows = read_months(spark, table_path, months)
        rewrite_months(table_path, rows.join(last, by_client & gone, "left_anti"), months)
    return read_stored_requests(spark, table_path)
