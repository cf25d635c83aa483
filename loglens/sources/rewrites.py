"""Replacing whole months of a stored table by two ordinary writes.

The new rows of the months are first written to a copy, in a hidden folder of the table
that Spark's readers skip. The copy is then written over the months. A run that stops
before the copy is complete has changed nothing. After that, any later job finds the
copy with its _SUCCESS file and writes it over the months again (``finish_rewrite``).
Until then no other job may write to the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import xor
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.schema import PARTITION_COLUMN
from loglens.sources.storage import join_path
from loglens.sources.tables import write_partitioned

TARGET_BYTES = 128 * 1024 * 1024
COPY_FOLDER = "_new_months"
NULL_MONTH_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Marks rows of the copy that only say that their month has no rows any more.
EMPTIED = "_emptied"


@dataclass
class MonthFiles:
    """The data files of one month."""

    files: int
    size: int

    def needed(self, target_bytes: int) -> int:
        return max(1, math.ceil(self.size / target_bytes))


def month_files(spark: SparkSession, table_path: str) -> dict[str | None, MonthFiles]:
    """Number and total size of each month's data files; their contents aren't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path)
    folder = F.regexp_extract("path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1)
    month = F.when(folder != NULL_MONTH_FOLDER, F.url_decode(folder))
    found = files.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("size"))
    return {r.month: MonthFiles(r.files, r.size) for r in found.collect()}


def read_months(spark: SparkSession, table_path: str, months: list[str | None] | None = None) -> DataFrame:
    """All columns that any file of the table holds, for all or some months (None: rows without one)."""
    found = spark.read.option("mergeSchema", True).parquet(table_path).schema
    # A month's type is not guessed from the folder names.
    fields = [f for f in found.fields if f.name != PARTITION_COLUMN]
    rows = spark.read.schema(T.StructType([*fields, T.StructField(PARTITION_COLUMN, T.StringType())])).parquet(table_path)
    return rows if months is None else rows.where(in_months(months))


def in_months(months: list[str | None]) -> Column:
    named = F.coalesce(F.col(PARTITION_COLUMN).isin([m for m in months if m is not None]), F.lit(False))
    return named | F.col(PARTITION_COLUMN).isNull() if None in months else named


def _digest(rows: DataFrame) -> list[Column]:
    """The number of rows and two sums over their hashes, whatever their order."""
    row = F.xxhash64(*sorted(rows.columns))
    return [F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("mixed"), F.sum(F.shiftright(row, 40)).alias("sum")]


def digests(rows: DataFrame) -> dict[str | None, tuple]:
    """The digest of each month."""
    return {r[0]: tuple(r[1:]) for r in rows.groupBy(PARTITION_COLUMN).agg(*_digest(rows)).collect()}


def _together(months: Iterable[tuple]) -> tuple:
    """The digest of several months."""
    counts, mixed, sums = zip((0, 0, 0), *months)
    return sum(counts), reduce(xor, mixed), sum(sums)


def rewrite_months(
    table_path: str,
    rows: DataFrame,
    months: list[str | None],
    target_bytes: int = TARGET_BYTES,
    same_rows: bool = False,
) -> None:
    """Let ``rows`` be the whole contents of ``months``; a month without rows becomes empty.

    ``rows`` may be read from the table itself. A month goes in files of about
    target_bytes. With ``same_rows`` they are all rows of the months, as read from the
    table: the copy is read again and compared with them before they go. They are
    summed up while they are copied. The months must also still have the same files.
    """
    spark = rows.sparkSession
    copy = join_path(table_path, COPY_FOLDER)
    marks = spark.createDataFrame([(m, True) for m in months], f"{PARTITION_COLUMN} string, {EMPTIED} boolean")
    copied = Observation()
    source = rows
    if same_rows:
        rows = rows.observe(copied, *_digest(rows))
    write_partitioned(rows.withColumn(EMPTIED, F.lit(False)).unionByName(marks, allowMissingColumns=True), copy)
    if same_rows:
        new = read_months(spark, copy).where(f"NOT {EMPTIED}").drop(EMPTIED)
        same_files = set(source.inputFiles()) == set(read_months(spark, table_path, months).inputFiles())
        read = tuple(copied.get[c] or 0 for c in ("rows", "mixed", "sum"))
        if not same_files or _together(digests(new).values()) != read:
            _clear(spark, copy)
            raise RuntimeError(f"the copy of months {months} differs from the table {table_path}; the table is unchanged")
    _place(spark, table_path, target_bytes)


def finish_rewrite(spark: SparkSession, table_path: str) -> None:
    """Finish a rewrite that stopped after its copy was complete."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(table_path, COPY_FOLDER, "_SUCCESS"))
    if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        _place(spark, table_path, TARGET_BYTES)


def _clear(spark: SparkSession, copy: str) -> None:
    """Leave a copy without months, which frees its space."""
    spark.createDataFrame([], f"{EMPTIED} boolean, {PARTITION_COLUMN} string").write.mode("overwrite").parquet(copy)


def _place(spark: SparkSession, table_path: str, target_bytes: int) -> None:
    """Write the months of the copy over those of the table, and clear the copy."""
    copy = join_path(table_path, COPY_FOLDER)
    rows = read_months(spark, copy)
    empty = {r[0]: r[1] for r in rows.groupBy(PARTITION_COLUMN).agg(F.bool_and(EMPTIED)).collect()}
    if not all(empty.values()):
        held = month_files(spark, copy)
        needed = {m: held[m].needed(target_bytes) for m, gone in empty.items() if not gone}
        write_partitioned(_in_files(rows.where(f"NOT {EMPTIED}"), needed), table_path, overwrite_mode="dynamic")
    for month in (m for m, gone in empty.items() if gone):
        name = NULL_MONTH_FOLDER if month is None else quote(month, safe="")
        nothing = read_months(spark, table_path).drop(PARTITION_COLUMN).limit(0)
        nothing.write.mode("overwrite").parquet(join_path(table_path, f"{PARTITION_COLUMN}={name}"))
    _clear(spark, copy)


def _in_files(rows: DataFrame, files: dict[str | None, int]) -> DataFrame:
    """Rows of the copy, each month in at most its number of tasks."""
    pairs = [F.lit(v) for month, n in files.items() for v in (month or "", n)]
    tasks = F.create_map(*pairs)[F.coalesce(PARTITION_COLUMN, F.lit(""))]
    part = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), tasks)
    dealt = rows.withColumn("_part", part).repartition(sum(files.values()), PARTITION_COLUMN, "_part")
    return dealt.drop("_part", EMPTIED)
