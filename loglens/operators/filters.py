"""Row filters over request tables. All keep repeated rows as they are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.functions import predicates as Q
from loglens.operators.parse import status_int


def exclude_static_files(
    df: DataFrame, extensions: Sequence[str] = Q.STATIC_EXTENSIONS
) -> DataFrame:
    """Drop requests for static files; NULL paths are dropped too."""
    return df.filter(~Q.is_static_file(F.col("path"), extensions))


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose time text holds a day token (real date or not)."""
    return df.filter(P.log_day(F.col("timestamp")) != "")


def filter_positive_size(df: DataFrame) -> DataFrame:
    """Keep rows that returned more than zero bytes."""
    return df.filter(F.col("size") > 0)


def filter_client_errors(
    df: DataFrame, bounds: tuple[int, int] = Q.CLIENT_ERROR_RANGE
) -> DataFrame:
    """Keep rows whose status code lies within the bounds (400-499)."""
    return df.filter(Q.in_range(status_int(df), bounds))
