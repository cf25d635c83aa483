"""Server errors and what they meant for clients: whom a burst hit, and how long a path had been failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import predicates as Q
from loglens.operators.traffic import error_burst_minutes

GOOD_RANGE = (200, 399)
SLICE_SECONDS = 3600


def _server() -> Column:
    return F.substring_index("log_file", "/", 1)


def error_bursts(df: DataFrame, **limits: float) -> DataFrame:
    """Minutes of error bursts: server, m (minutes since 1970), burst_start and burst_end.

    A burst is a longest run of consecutive minutes that ``error_burst_minutes``
    lists for a server. burst_end no longer belongs to it.
    """
    minutes = error_burst_minutes(df, **limits).select("server", F.floor(F.unix_seconds("minute") / 60).alias("m"))
    run = F.col("m") - F.row_number().over(Window.partitionBy("server").orderBy("m"))
    whole = Window.partitionBy("server", "run")
    return minutes.withColumn("run", run).select(
        "server",
        "m",
        F.timestamp_seconds(F.min("m").over(whole) * 60).alias("burst_start"),
        F.timestamp_seconds(F.max("m").over(whole) * 60 + 60).alias("burst_end"),
    )


def error_burst_impact(df: DataFrame, **limits: float) -> DataFrame:
    """Per burst of server errors, client and path: requests, and errors among them.

    Needs log_file, ip, path, status and event_time. Only pairs of client and path
    with an error in the burst are listed. Requests meet their burst through its
    minutes, an ordinary equality join, so a long burst needs no range join.
    """
    failed = Q.in_range(F.col("status"), Q.SERVER_ERROR_RANGE)
    requests = df.filter(F.col("event_time").isNotNull()).select(
        _server().alias("server"), F.floor(F.unix_seconds("event_time") / 60).alias("m"), "ip", "path", failed.alias("failed")
    )
    hit = requests.join(error_bursts(df, **limits), ["server", "m"])
    counts = hit.groupBy("server", "burst_start", "burst_end", "ip", "path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("errors")
    )
    return counts.filter("errors > 0")


def time_since_last_success(df: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """For each server error, the latest good response for its path in an earlier second.

    Columns: log_file, line_no, path, event_time, last_success, seconds_since; the
    last two are NULL if the path never answered well before. Any client and server
    counts, and statuses 200 to 399 are good.

    Good responses count once a second. A path's rows are cut into slices of time, so
    that a busy path is spread over tasks. What came before a slice is looked up among
    the slices' last good responses.
    """
    timed = df.filter(F.col("event_time").isNotNull()).withColumn("second", F.unix_seconds("event_time"))
    sliced = F.floor(F.col("second") / slice_seconds).alias("slice")
    errors = timed.filter(Q.in_range(F.col("status"), Q.SERVER_ERROR_RANGE)).select("path", "second", sliced, "log_file", "line_no", F.lit(None).cast("bigint").alias("good"))
    good = timed.filter(Q.in_range(F.col("status"), GOOD_RANGE)).select("path", "second", sliced).distinct()
    before = Window.partitionBy("path", "slice").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    rows = errors.unionByName(good.withColumn("good", F.col("second")), allowMissingColumns=True)
    known = rows.withColumn("within", F.max("good").over(before)).filter("good is null").drop("good")
    # Slices with errors only are kept, so that each finds the good response before it.
    slices = rows.groupBy("path", "slice").agg(F.max("good").alias("last"))
    earlier = Window.partitionBy("path").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("path", "slice", F.max("last").over(earlier).alias("carried"))
    last = F.coalesce("within", "carried")
    return known.join(carried, ["path", "slice"]).select(
        "log_file",
        "line_no",
        "path",
        F.timestamp_seconds("second").alias("event_time"),
        F.timestamp_seconds(last).alias("last_success"),
        (F.col("second") - last).alias("seconds_since"),
    )
