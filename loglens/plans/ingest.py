"""Jobs that turn raw lines into the stored request table.

The stored table is Parquet partitioned by ``load_month`` (the request's UTC
month). Each job parses the lines in one pass with built-in expressions and
writes without a shuffle: every task writes its own rows into the month
folders it holds, and Spark's commit protocol makes a failed job leave no
partial output. Results are always the table read back from storage, so they
describe exactly what was stored.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators.metrics import access_log_report
from loglens.operators.parse import stored_columns, to_requests
from loglens.operators.pseudonyms import with_pseudonyms
from loglens.operators.validate import require_non_empty
from loglens.schema import PARTITION_COLUMN, REPORT_SCHEMA, STORED_SCHEMA
from loglens.sources.logs import read_log_lines, read_stored_requests, read_text_log
from loglens.sources.storage import join_path
from loglens.sources.tables import append_table, overwrite_table, write_partitioned


def ingest_access_log(
    lines: DataFrame,
    table_path: str,
    *,
    month_format: str = "yyyy-MM",
    rebalance: bool = False,
) -> DataFrame:
    """Parse every line and replace the whole month-partitioned table.

    Fails on a log with no lines. Every input row gives one stored row; rows
    without a parseable time go to the NULL-month partition; months absent
    from the input disappear. Returns the stored table read back.
    """
    require_non_empty(lines)
    requests = stored_columns(to_requests(lines, month_format=month_format))
    write_partitioned(requests, table_path, overwrite_mode="static", rebalance=rebalance)
    return read_stored_requests(lines.sparkSession, table_path)


def ingest_access_log_unpartitioned(
    lines: DataFrame, table_path: str, *, fmt: str = "parquet"
) -> DataFrame:
    """Parse every line and replace a whole unpartitioned table in ``fmt``.

    ``fmt="delta"`` needs the Delta Lake package on the classpath; without it
    Spark's own error is raised, there is no silent fallback.
    """
    require_non_empty(lines)
    overwrite_table(stored_columns(to_requests(lines)), table_path, fmt)
    return read_stored_requests(lines.sparkSession, table_path, fmt=fmt)


def ingest_uri(spark: SparkSession, input_uri: str, output_uri: str) -> DataFrame:
    """Read raw lines from one URI and store the partitioned table at another.

    Both are Hadoop file-system URIs (file://, hdfs://, s3a:// and so on, as
    far as the connectors are installed). A missing input location fails
    while the read is planned, naming the path, before anything is written.
    """
    return ingest_access_log(read_log_lines(spark, input_uri), output_uri)


_PLAIN_PARTITION_VALUE = re.compile(r"^[0-9A-Za-z_-]+$")


def reload_log_month(
    table_path: str, reload_lines: DataFrame, month: str = "2024-03"
) -> DataFrame:
    """Replace one month of the stored table with a corrected redelivery.

    Only the target month's partition is rewritten (dynamic partition
    overwrite), so every other month's files stay byte-identical. Redelivered
    lines whose instant falls in another month, or that have none, are not
    written. Running it again gives the same table.
    """
    spark = reload_lines.sparkSession
    fresh = stored_columns(to_requests(reload_lines)).filter(F.col(PARTITION_COLUMN) == month)
    if fresh.isEmpty():
        # Nothing redelivered for the month: the month becomes empty.
        if not _PLAIN_PARTITION_VALUE.match(month):
            raise ValueError(f"cannot address the partition folder of month {month!r}")
        empty = fresh.drop(PARTITION_COLUMN)
        empty.write.mode("overwrite").parquet(join_path(table_path, f"{PARTITION_COLUMN}={month}"))
    else:
        write_partitioned(fresh, table_path, overwrite_mode="dynamic")
    return read_stored_requests(spark, table_path)


# Incremental ingest keeps its progress beside the data in a hidden folder,
# which Spark's readers skip.
PROGRESS_FOLDER = "_ingest_progress"
BATCH_COLUMN = "ingest_batch"
_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("cutoff", T.TimestampType()),
        T.StructField("batch", T.StringType()),
    ]
)


def _last_cutoff(spark: SparkSession, table_path: str) -> dt.datetime | None:
    path = join_path(table_path, PROGRESS_FOLDER)
    try:
        row = spark.read.schema(_PROGRESS_SCHEMA).parquet(path).agg(F.max("cutoff")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return row[0].astimezone(dt.timezone.utc) if row and row[0] else None


def _batch_id(after: dt.datetime | None) -> str:
    if after is None:
        return "initial"
    return f"after-{int(after.timestamp() * 1_000_000)}"


def incremental_ingest(
    lines: DataFrame, table_path: str, cutoff: dt.datetime
) -> DataFrame:
    """Append the lines received after the last completed run, up to ``cutoff``.

    Each run takes the rows with last < received_at <= cutoff, where last is
    the cut-off of the last completed run, and writes them under month
    partitions tagged with a batch id derived from ``last``. A run that dies
    midway is redone by the next run from the same ``last``: dynamic partition
    overwrite replaces its partial batch, so rows are neither lost nor
    doubled, and rows of earlier batches are never rewritten. Progress is
    recorded only after the data is committed. Cut-offs must not decrease.
    """
    spark = lines.sparkSession
    # Spark gives times back without a zone, in the local one; so do naive cut-offs count.
    cutoff, last = cutoff.astimezone(dt.timezone.utc), _last_cutoff(spark, table_path)
    if last is not None and cutoff < last:
        raise ValueError(f"cut-off {cutoff} is before the last completed run's {last}")
    window = F.col("received_at") <= F.lit(cutoff)
    if last is not None:
        window = window & (F.col("received_at") > F.lit(last))
    batch = _batch_id(last)
    fresh = stored_columns(to_requests(lines.filter(window))).withColumn(BATCH_COLUMN, F.lit(batch))
    write_partitioned(
        fresh, table_path, partition_columns=(PARTITION_COLUMN, BATCH_COLUMN),
        overwrite_mode="dynamic",
    )
    progress = spark.createDataFrame([(cutoff, batch)], _PROGRESS_SCHEMA)
    append_table(progress.coalesce(1), join_path(table_path, PROGRESS_FOLDER))
    return read_incremental_table(spark, table_path)


def read_incremental_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The incrementally loaded table with the stored schema."""
    schema = T.StructType(STORED_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
    return spark.read.schema(schema).parquet(table_path).select(*STORED_SCHEMA.fieldNames())


def ingest_and_report(
    lines: DataFrame, table_path: str, report_path: str
) -> DataFrame:
    """One command from raw lines to stored table and saved report.

    Stores the table as ``ingest_access_log`` does, checks its columns,
    computes the six answers from the stored rows and saves them as a table.
    Returns the saved report read back.
    """
    spark = lines.sparkSession
    stored = ingest_access_log(lines, table_path)
    overwrite_table(access_log_report(stored), report_path)
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path)


def text_log_to_report(spark: SparkSession, text_path: str, table_path: str, report_path: str) -> DataFrame:
    """Read a plain-text log (a file or a folder of files), store its requests as
    the month-partitioned table, and save the six standard answers. A missing or
    empty log is an error before anything is written."""
    return ingest_and_report(read_text_log(spark, text_path), table_path, report_path)


def export_pseudonymised(requests: DataFrame, target: str, key: str) -> DataFrame:
    """Write requests with pseudonyms for addresses, partitioned by month, and read them back."""
    copy = with_pseudonyms(requests, key)
    write_partitioned(copy, target)
    return requests.sparkSession.read.schema(copy.schema).parquet(target).select(copy.columns)
