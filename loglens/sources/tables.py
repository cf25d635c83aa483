"""Writers for the stored request table and the tables derived from it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loglens.schema import PARTITION_COLUMN

#: Months that a task writes side by side. It sorts only the rows of any further ones.
OPEN_MONTHS = 24


@contextmanager
def months_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks write their rows as they come, with one open file per month.

    Otherwise Spark sorts all rows of a task by month first, and a task that writes a
    large file holds all of it. A session that sets its own number keeps it.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    own = spark.conf.get(setting)
    if int(own) == 0:
        spark.conf.set(setting, str(OPEN_MONTHS))
    try:
        yield
    finally:
        spark.conf.set(setting, own)


def write_partitioned(
    df: DataFrame,
    path: str,
    *,
    partition_columns: tuple[str, ...] = (PARTITION_COLUMN,),
    overwrite_mode: str = "static",
    mode: str = "overwrite",
    fmt: str = "parquet",
    rebalance: bool = False,
) -> None:
    """Write a table partitioned by month.

    ``overwrite_mode="static"`` replaces every earlier partition, including
    months absent from ``df``; ``"dynamic"`` replaces only the months present.
    Rows with a NULL month go to their own partition. Without ``rebalance``
    each task writes its own rows, which needs no shuffle; with it, Spark
    spreads each month over evenly sized files (a hot month is split, not sent
    through one task). Any failure of the write is raised to the caller.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_columns)
    writer = (
        df.write.format(fmt)
        .mode(mode)
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_columns)
    )
    with months_side_by_side(df.sparkSession):
        writer.save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole unpartitioned table at ``path`` with ``df``."""
    df.write.format(fmt).mode("overwrite").save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add the rows of ``df`` to an unpartitioned table at ``path``."""
    df.write.format(fmt).mode("append").save(path)
