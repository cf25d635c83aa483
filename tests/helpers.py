"""Small builders of test input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglens.schema import BRONZE_SCHEMA, LOG_LINES_SCHEMA


def lines_df(spark: SparkSession, values: list[str], file: str = "edge00-0/access.log-20240304") -> DataFrame:
    """Raw lines of one file, numbered from 1, all received at one instant."""
    received = datetime(2024, 3, 5, 0, 0, 0)
    rows = [(file, i, received, v) for i, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def bronze_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def as_set(df: DataFrame) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def as_sorted(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
