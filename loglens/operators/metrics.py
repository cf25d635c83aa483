"""The six standard questions over a request table, and their report.

Inputs are request tables with at least ip, timestamp, path, status and size;
status may be text or int. Every answer is a lazy DataFrame. Group-bys are
planned as partial plus final hash aggregates, so a hot key is counted on the
map side and crosses the shuffle as one row per task. Top-k lists sort only k
rows per task (Spark's TakeOrderedAndProject), never the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.functions import predicates as Q
from loglens.operators.filters import exclude_static_files, filter_client_errors
from loglens.operators.parse import size_long
from loglens.operators.validate import require_columns
from loglens.schema import REPORT_SCHEMA

DEFAULT_TOP_IPS = 10
DEFAULT_TOP_ENDPOINTS = 6


def round_half_even_ratio(num: Column, den: Column) -> Column:
    """num / den rounded to an integer, exact halves to the even neighbour.

    Computed in integer arithmetic, so the result is exact for any 64-bit sum
    (a double mean loses the half once the sum passes 2^53). NULL when den is 0.
    """
    rem = F.pmod(num, den)
    quot = ((num - rem).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("bigint")
    twice = rem * 2
    up = (twice > den) | ((twice == den) & (F.pmod(quot, F.lit(2)) == 1))
    return F.when(den > 0, F.when(up, quot + 1).otherwise(quot))


def exact_distinct_count(c: Column) -> Column:
    """Distinct values of a column where NULL, if present, counts as one."""
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def requests_by_ip(df: DataFrame) -> DataFrame:
    """Rows per client address; '' (unmatched lines) is a client of its own."""
    return df.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))


def requests_by_endpoint(
    df: DataFrame, extensions: Sequence[str] = Q.STATIC_EXTENSIONS
) -> DataFrame:
    """Rows per path, query string included, static files excluded."""
    return (
        exclude_static_files(df, extensions)
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def client_errors_by_weekday(
    df: DataFrame, bounds: tuple[int, int] = Q.CLIENT_ERROR_RANGE
) -> DataFrame:
    """Client-error rows per weekday of the written day; rows without a valid
    date form one group with weekday NULL."""
    errors = filter_client_errors(df, bounds)
    weekday = P.weekday_name(P.log_date(F.col("timestamp")))
    return errors.groupBy(weekday.alias("weekday")).agg(F.count(F.lit(1)).alias("error_count"))


def top_k(df: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """The k rows with the largest count; ties by key ascending in byte
    order, NULL last."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(k)


def top_ips(df: DataFrame, k: int = DEFAULT_TOP_IPS) -> DataFrame:
    """The k busiest client addresses: ip, requests."""
    return top_k(requests_by_ip(df), "ip", "requests", k)


def top_endpoints(
    df: DataFrame, k: int = DEFAULT_TOP_ENDPOINTS, extensions: Sequence[str] = Q.STATIC_EXTENSIONS
) -> DataFrame:
    """The k most requested non-file endpoints: path, requests."""
    return top_k(requests_by_endpoint(df, extensions), "path", "requests", k)


def top_client_error_weekday(
    df: DataFrame, bounds: tuple[int, int] = Q.CLIENT_ERROR_RANGE
) -> DataFrame:
    """The weekday with the most client errors; no row when there are none."""
    return top_k(client_errors_by_weekday(df, bounds), "weekday", "error_count", 1)


def rank_rows(top: DataFrame, key: str, count_col: str) -> DataFrame:
    """Number the rows of a top-k list from 1 in answer order.

    The window holds only the k rows that survived the limit.
    """
    order = Window.orderBy(F.desc(count_col), F.asc_nulls_last(key))
    return top.withColumn("rank", F.row_number().over(order))


def rank_top_k(
    df: DataFrame,
    k_ips: int = DEFAULT_TOP_IPS,
    k_endpoints: int = DEFAULT_TOP_ENDPOINTS,
    extensions: Sequence[str] = Q.STATIC_EXTENSIONS,
) -> DataFrame:
    """Both top lists numbered from 1: list, rank, key, requests."""
    ips = rank_rows(top_ips(df, k_ips), "ip", "requests").select(
        F.lit("ips").alias("list"), "rank", F.col("ip").alias("key"), "requests"
    )
    endpoints = rank_rows(top_endpoints(df, k_endpoints, extensions), "path", "requests").select(
        F.lit("endpoints").alias("list"), "rank", F.col("path").alias("key"), "requests"
    )
    return ips.unionByName(endpoints)


def distinct_ip_count(df: DataFrame) -> DataFrame:
    """Distinct client addresses, exact text; '' counts, NULL counts once."""
    return df.agg(exact_distinct_count(F.col("ip")).alias("distinct_ips"))


def distinct_day_count(df: DataFrame) -> DataFrame:
    """Distinct written day tokens, compared as text; '' is not a day."""
    day = P.log_day(F.col("timestamp"))
    return df.agg(F.count_distinct(F.when(day != "", day)).alias("distinct_days"))


def unique_stats(df: DataFrame) -> DataFrame:
    """distinct_ips and distinct_days in one row."""
    day = P.log_day(F.col("timestamp"))
    return df.agg(
        exact_distinct_count(F.col("ip")).alias("distinct_ips"),
        F.count_distinct(F.when(day != "", day)).alias("distinct_days"),
    )


def _total(size: Column) -> Column:
    return F.sum(size).alias("total_bytes")


def _max(size: Column) -> Column:
    return F.max(size).alias("max_bytes")


def _min_positive(size: Column) -> Column:
    return F.min(F.when(size > 0, size)).alias("min_bytes")


def _mean(size: Column) -> Column:
    return round_half_even_ratio(F.sum(size), F.count(size)).alias("avg_bytes")


def total_bytes(df: DataFrame) -> DataFrame:
    """Sum of non-NULL sizes as a 64-bit integer; NULL when there is none."""
    return df.agg(_total(size_long(df)))


def max_bytes(df: DataFrame) -> DataFrame:
    """The largest size; NULL when there is none."""
    return df.agg(_max(size_long(df)))


def min_positive_bytes(df: DataFrame) -> DataFrame:
    """The smallest size above zero; NULL when no size is above zero."""
    return df.agg(_min_positive(size_long(df)))


def avg_bytes(df: DataFrame) -> DataFrame:
    """Mean size, zeros included, rounded half to even; NULL when no size."""
    return df.agg(_mean(size_long(df)))


def byte_stats(df: DataFrame) -> DataFrame:
    """total_bytes, max_bytes, min_bytes and avg_bytes from one scan; a row of
    NULLs when no size is known, never no row."""
    size = size_long(df)
    return df.agg(_total(size), _max(size), _min_positive(size), _mean(size))


def access_log_report(
    df: DataFrame | None,
    k_ips: int = DEFAULT_TOP_IPS,
    k_endpoints: int = DEFAULT_TOP_ENDPOINTS,
    extensions: Sequence[str] = Q.STATIC_EXTENSIONS,
    bounds: tuple[int, int] = Q.CLIENT_ERROR_RANGE,
) -> DataFrame:
    """All six answers as one long table: metric, rank, key, value.

    Checks the required columns first. Top lists carry rank and key; the
    single-valued metrics have rank and key NULL and are present even when
    their value is NULL; the weekday row is absent when there are no client
    errors. At most k_ips + k_endpoints + 7 rows.
    """
    df = require_columns(df)
    null_rank = F.lit(None).cast("int")
    null_key = F.lit(None).cast("string")

    ips = rank_rows(top_ips(df, k_ips), "ip", "requests").select(
        F.lit("top_ips").alias("metric"), "rank", F.col("ip").alias("key"),
        F.col("requests").alias("value"),
    )
    endpoints = rank_rows(top_endpoints(df, k_endpoints, extensions), "path", "requests").select(
        F.lit("top_endpoints").alias("metric"), "rank", F.col("path").alias("key"),
        F.col("requests").alias("value"),
    )
    size = size_long(df)
    day = P.log_day(F.col("timestamp"))
    scalars = (
        df.agg(
            exact_distinct_count(F.col("ip")).alias("distinct_ips"),
            F.count_distinct(F.when(day != "", day)).alias("distinct_days"),
            _total(size), _max(size), _min_positive(size), _mean(size),
        )
        .unpivot(
            [], ["distinct_ips", "distinct_days", "total_bytes", "max_bytes", "min_bytes", "avg_bytes"],
            "metric", "value",
        )
        .select("metric", null_rank.alias("rank"), null_key.alias("key"), "value")
    )
    weekday = top_client_error_weekday(df, bounds).select(
        F.lit("top_client_error_weekday").alias("metric"), F.lit(1).alias("rank"),
        F.col("weekday").alias("key"), F.col("error_count").alias("value"),
    )
    parts = [ips, endpoints, scalars, weekday]
    report = reduce(DataFrame.unionByName, parts)
    return report.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields])
