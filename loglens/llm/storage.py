"""Tables that a job writes once and reads several times, and columns whose names must not clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.storage import new_run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df as Parquet under the shared checkpoint folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """name, with underscores after it until df has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def boxed(df: DataFrame, *open_columns: str) -> DataFrame:
    """df as open_columns and `others`, a struct of its other columns.

    An operator can then add columns of any name beside those of df.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in open_columns]
    return df.select(*open_columns, F.struct(*others, F.lit(0).alias(spare_name(df, "end"))).alias("others"))


def unboxed(df: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of a table made by `boxed`, and none that were added since."""
    return df.select(*[F.col(f"others.`{c}`") if c in df.schema["others"].dataType.names else F.col(c) for c in columns])
