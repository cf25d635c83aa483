"""Traffic reports over stored request rows.

Inputs have the stored table's columns (status int, size bigint, event_time,
load_month). Every report is a group-by with partial aggregation on the map
side, so a hot client or path crosses the shuffle as one row per task. Top-k
per group uses ``row_number() <= k``, which Spark plans with a partial
group limit before the shuffle: each task sends at most k rows per group.
Shares divide by a scalar subquery rather than joining a total back in.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.functions import predicates as Q
from loglens.operators.filters import exclude_static_files
from loglens.operators.metrics import exact_distinct_count


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _client_error(status: str = "status") -> Column:
    return Q.in_range(F.col(status), Q.CLIENT_ERROR_RANGE)


def _server_error(status: str = "status") -> Column:
    return Q.in_range(F.col(status), Q.SERVER_ERROR_RANGE)


def _log_date() -> Column:
    return P.log_date(F.col("timestamp"))


def top_k_per_group(
    counts: DataFrame, group: str, key: str, count_col: str, k: int
) -> DataFrame:
    """The k rows with the largest count in each group, ties by key ascending
    (byte order, NULL last), numbered 1..k in that order."""
    order = Window.partitionBy(group).orderBy(F.desc(count_col), F.asc_nulls_last(key))
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def requests_per_day(df: DataFrame) -> DataFrame:
    """Requests and bytes per written day; rows without a valid date form the
    NULL day."""
    return df.groupBy(_log_date().alias("log_date")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes")
    )


def requests_per_month(df: DataFrame) -> DataFrame:
    """Requests, distinct clients and bytes per stored month, NULL included."""
    return df.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("requests"),
        exact_distinct_count(F.col("ip")).alias("distinct_ips"),
        F.sum("size").alias("bytes"),
    )


def daily_distinct_ips(df: DataFrame) -> DataFrame:
    """Distinct clients and requests per written day (valid dates only)."""
    day = _log_date()
    return (
        df.filter(day.isNotNull())
        .groupBy(day.alias("log_date"))
        .agg(exact_distinct_count(F.col("ip")).alias("distinct_ips"), F.count(F.lit(1)).alias("requests"))
    )


def new_ips_per_day(df: DataFrame) -> DataFrame:
    """Per written day: clients seen for the first time, and active clients.

    One pass groups by (client, day); the first day per client comes from a
    second, much smaller group-by of those pairs.
    """
    day = _log_date()
    pairs = (
        df.filter(F.col("is_parsed") & day.isNotNull())
        .select("ip", day.alias("log_date"))
        .distinct()
        .checkpoint()
    )
    first = pairs.groupBy("ip").agg(F.min("log_date").alias("first_day"))
    active = pairs.groupBy("log_date").agg(F.count(F.lit(1)).alias("active_ips"))
    new = first.groupBy(F.col("first_day").alias("log_date")).agg(F.count(F.lit(1)).alias("new_ips"))
    return active.join(new, "log_date", "left").select(
        "log_date", F.coalesce("new_ips", F.lit(0)).alias("new_ips"), "active_ips"
    )


def rolling_7day_requests(df: DataFrame, days: int = 7) -> DataFrame:
    """Daily requests over every calendar day from the first to the last
    written day, with the total of the trailing ``days`` days.

    Each day's count is sent to the ``days`` days whose window holds it and
    summed there, so no window runs over the whole calendar.
    """
    day = _log_date()
    daily = (
        df.filter(day.isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .checkpoint()
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("day"),
        "requests",
    ).groupBy("day").agg(F.sum("requests").alias("requests_7d"))
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return (
        calendar.join(daily, "day", "left")
        .join(spread, "day", "left")
        .select(
            "day",
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            F.coalesce("requests_7d", F.lit(0)).cast("bigint").alias("requests_7d"),
        )
    )


def month_over_month_growth(df: DataFrame) -> DataFrame:
    """Requests per stored month against the previous calendar month."""
    monthly = (
        df.filter(F.col("load_month").isNotNull())
        .groupBy("load_month")
        .agg(F.count(F.lit(1)).alias("requests"))
        .checkpoint()
    )
    prev_label = F.date_format(
        F.add_months(F.to_date(F.concat(F.col("load_month"), F.lit("-01"))), 1), "yyyy-MM"
    )
    prev = monthly.select(prev_label.alias("load_month"), F.col("requests").alias("prev_requests"))
    return monthly.join(prev, "load_month", "left").select(
        "load_month",
        "requests",
        "prev_requests",
        (F.col("requests") / F.col("prev_requests") - 1).alias("growth"),
    )


def top_subnets(df: DataFrame, k: int = 10) -> DataFrame:
    """The k IPv4 /24 networks with the most requests: rank, subnet,
    requests, distinct_ips. Other client forms are left out."""
    subnet = Q.ipv4_subnet24(F.col("ip"))
    counts = (
        df.filter(subnet.isNotNull())
        .groupBy(subnet.alias("subnet"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"))
    )
    top = counts.orderBy(F.desc("requests"), F.asc_nulls_last("subnet")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("requests"), F.asc_nulls_last("subnet")))
    )
    return ranked.select("rank", "subnet", "requests", "distinct_ips")


def weekday_traffic_profile(df: DataFrame) -> DataFrame:
    """Requests, client and server errors and distinct days per weekday of
    the written day; rows without a valid date form the NULL weekday."""
    day = _log_date()
    return (
        df.select(day.alias("log_date"), "status")
        .groupBy(P.weekday_name(F.col("log_date")).alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _count_if(_client_error()).alias("client_errors"),
            _count_if(_server_error()).alias("server_errors"),
            F.count_distinct("log_date").alias("days"),
        )
    )


def status_class_by_day(df: DataFrame) -> DataFrame:
    """Responses per written day and status class; NULL statuses skipped."""
    return (
        df.filter(F.col("status").isNotNull())
        .groupBy(_log_date().alias("log_date"), Q.status_class(F.col("status")).alias("status_class"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def top_client_error_endpoints(df: DataFrame, k: int = 10) -> DataFrame:
    """The k paths with the most client errors (static files count)."""
    counts = df.filter(_client_error()).groupBy("path").agg(F.count(F.lit(1)).alias("errors"))
    top = counts.orderBy(F.desc("errors"), F.asc_nulls_last("path")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("errors"), F.asc_nulls_last("path")))
    )
    return ranked.select("rank", "path", "errors")


def server_errors_by_hour(df: DataFrame) -> DataFrame:
    """Requests, server errors and error rate per UTC hour."""
    return (
        df.filter(F.col("event_time").isNotNull())
        .groupBy(P.utc_hour(F.col("event_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), _count_if(_server_error()).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def hourly_traffic_profile(df: DataFrame) -> DataFrame:
    """Requests and errors per UTC hour of day, 0-23."""
    return (
        df.filter(F.col("event_time").isNotNull())
        .groupBy(P.utc_hour_of_day(F.col("event_time")).alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _count_if(_client_error()).alias("client_errors"),
            _count_if(_server_error()).alias("server_errors"),
        )
    )


def top_ips_per_month(df: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest clients of each stored month."""
    counts = (
        df.filter(F.col("load_month").isNotNull())
        .groupBy("load_month", "ip")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k_per_group(counts, "load_month", "ip", "requests", k).select(
        "load_month", "rank", "ip", "requests"
    )


def top_endpoints_per_day(
    df: DataFrame, k: int = 3, extensions: Sequence[str] = Q.STATIC_EXTENSIONS
) -> DataFrame:
    """The k most requested non-file paths of each written day."""
    day = _log_date()
    counts = (
        exclude_static_files(df.filter(day.isNotNull()), extensions)
        .groupBy(day.alias("log_date"), "path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k_per_group(counts, "log_date", "path", "requests", k).select(
        "log_date", "rank", "path", "requests"
    )


def bytes_by_ip(df: DataFrame) -> DataFrame:
    """Requests, total and largest size per client."""
    return df.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
    )


def method_mix(df: DataFrame) -> DataFrame:
    """Requests per method text and its share of all rows.

    The per-method counts are written once, and the total is summed from
    them, so the rows are read a single time.
    """
    counts = df.groupBy("method").agg(F.count(F.lit(1)).alias("requests")).checkpoint()
    total = counts.select(F.sum("requests")).scalar()
    return counts.withColumn("share", F.col("requests") / total)


def request_bursts_per_hour(df: DataFrame, threshold: int = 30) -> DataFrame:
    """Client-hours with at least ``threshold`` requests ('' excluded)."""
    return (
        df.filter(F.col("event_time").isNotNull() & (F.col("ip") != ""))
        .groupBy("ip", P.utc_hour(F.col("event_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .filter(F.col("requests") >= threshold)
    )


def endpoint_error_rate(
    df: DataFrame, min_requests: int = 100, extensions: Sequence[str] = Q.STATIC_EXTENSIONS
) -> DataFrame:
    """Error rates of non-file paths with at least ``min_requests`` rows."""
    return (
        exclude_static_files(df, extensions)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _count_if(_client_error()).alias("client_errors"),
            _count_if(_server_error()).alias("server_errors"),
        )
        .filter(F.col("requests") >= min_requests)
        .withColumn(
            "error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
        )
    )


def size_histogram(df: DataFrame) -> DataFrame:
    """Requests and bytes per power-of-two size bucket; bucket 0 holds size 0.

    The bucket is two to the power of the size's binary length less one;
    powers of two are exact in a double, so it is exact for every size.
    """
    size = F.col("size")
    bucket = F.when(size == 0, F.lit(0).cast("bigint")).otherwise(
        F.pow(F.lit(2.0), F.length(F.bin(size)) - 1).cast("bigint")
    )
    return (
        df.filter(size >= 0)
        .groupBy(bucket.alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(size).alias("bytes"))
    )


def size_percentiles_exact(df: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Exact size percentiles: the value at position ceil(q*n) of the sorted
    non-NULL sizes; NULL when there are none.

    Distinct sizes are counted and dealt out in ranges. The totals of the ranges
    tell which range holds a position, and only there is the value looked up.
    """
    counted = df.filter(F.col("size").isNotNull()).groupBy("size").agg(F.count(F.lit(1)).alias("n"))
    ranged = counted.repartitionByRange("size").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("n").alias("rows"))
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    up_to = Window.partitionBy("part").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.join(parts, "part").withColumn("last", F.col("rows_before") + F.sum("n").over(up_to))
    total = ranged.agg(F.sum("n")).scalar()
    at = {f"p{round(q * 100):d}": F.ceil(F.lit(Decimal(str(q))) * total) for q in quantiles}
    holds = {name: (F.col("last") >= p) & (F.col("last") - F.col("n") < p) for name, p in at.items()}
    return placed.agg(*[F.max(F.when(hit, F.col("size"))).cast("bigint").alias(name) for name, hit in holds.items()])


def month_boundary_rows(df: DataFrame) -> DataFrame:
    """Rows whose written month differs from their UTC month (load_month)."""
    day = _log_date()
    return (
        df.withColumn("log_date", day)
        .filter(
            F.col("log_date").isNotNull()
            & F.col("event_time").isNotNull()
            & (F.date_format("log_date", "yyyy-MM") != F.col("load_month"))
        )
    )


def static_file_share_by_extension(
    df: DataFrame, extensions: Sequence[str] = Q.STATIC_EXTENSIONS
) -> DataFrame:
    """Static-file requests per extension with bytes and share of all rows."""
    ext = F.when(Q.is_static_file(F.col("path"), extensions), Q.static_extension(F.col("path"), extensions))
    counts = (
        df.groupBy(ext.alias("extension"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
        .checkpoint()
    )
    total = counts.select(F.sum("requests")).scalar()
    return counts.filter(F.col("extension").isNotNull()).withColumn("share", F.col("requests") / total)


def late_arrival_report(df: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per stored month: rows, rows received more than ``late_after_hours``
    after the request, and the largest delay in hours."""
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 3.6e9
    return (
        df.filter(F.col("event_time").isNotNull())
        .withColumn("delay_hours", delay_hours)
        .groupBy("load_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("delay_hours") > late_after_hours).alias("late_rows"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def user_agent_families(df: DataFrame) -> DataFrame:
    """Traffic per user-agent family: requests, distinct clients, client and
    server errors, and share of all rows.

    ``df`` holds stored rows plus the raw ``value``, which carries the agent.
    """
    family = Q.agent_family(Q.user_agent(F.col("value")))
    counts = (
        df.groupBy(family.alias("family"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").alias("distinct_ips"),
            _count_if(_client_error()).alias("client_errors"),
            _count_if(_server_error()).alias("server_errors"),
        )
        .checkpoint()
    )
    total = counts.select(F.sum("requests")).scalar()
    return counts.withColumn("share", F.col("requests") / total)


def referer_hosts_per_month(df: DataFrame, k: int = 10) -> DataFrame:
    """The k referring hosts with the most requests in each stored month:
    load_month, rank, referer_host, requests; ties by host ascending.

    ``df`` holds stored rows plus the raw ``value``. Rows without a referer
    host or without a month are left out.
    """
    host = Q.referer_host(F.col("value"))
    counts = (
        df.filter(F.col("load_month").isNotNull())
        .select("load_month", host.alias("referer_host"))
        .filter(F.col("referer_host") != "")
        .groupBy("load_month", "referer_host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k_per_group(counts, "load_month", "referer_host", "requests", k).select(
        "load_month", "rank", "referer_host", "requests"
    )


def error_burst_minutes(df: DataFrame, deviations: float = 3.0, least_spread: float = 1.0) -> DataFrame:
    """UTC minutes with more server errors than a server's trailing hour explains.

    Columns: server (log_file up to its first '/'), minute, errors, baseline. The
    baseline is the mean of the 60 minutes before, those without errors counting as
    0. A minute is listed if its errors exceed that by more than ``deviations``
    standard deviations, taken as at least ``least_spread``. Only minutes with
    errors can be, so no others become rows.
    """
    failed = df.filter(Q.in_range(F.col("status"), Q.SERVER_ERROR_RANGE) & F.col("event_time").isNotNull())
    minutes = failed.groupBy(
        F.substring_index("log_file", "/", 1).alias("server"),
        F.floor(F.unix_seconds("event_time") / 60).alias("m"),
    ).agg(F.count(F.lit(1)).alias("errors"))
    hour = Window.partitionBy("server").orderBy("m").rangeBetween(-60, -1)
    total = F.coalesce(F.sum("errors").over(hour), F.lit(0))
    squares = F.coalesce(F.sum(F.col("errors") * F.col("errors")).over(hour), F.lit(0))
    spread = F.sqrt(60 * squares - total * total) / 60
    return (
        minutes.select("server", F.timestamp_seconds(F.col("m") * 60).alias("minute"), "errors", (total / 60).alias("baseline"), spread.alias("spread"))
        .filter(F.col("errors") > F.col("baseline") + deviations * F.greatest("spread", F.lit(least_spread)))
        .drop("spread")
    )
