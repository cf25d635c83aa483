"""The six standard answers, kept up to date load by load.

Of each load only counts are stored: requests per client, endpoint, written day and
weekday of errors, and sums of sizes. They add up, so a report over all loads so far
reads the counts of earlier loads, never their lines or requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.functions import predicates as Q
from loglens.operators import metrics
from loglens.operators.parse import to_requests
from loglens.schema import REPORT_SCHEMA
from loglens.sources.storage import join_path
from loglens.sources.tables import append_table, write_partitioned

LOADS = "load string, place int"
COUNTS = "kind string, key string, requests long, sizes long, total long, largest long, smallest long, load string"
REPORTS = "metric string, rank int, key string, value long, load string"


def report_counts(requests: DataFrame) -> DataFrame:
    """Counts from which the six answers follow, one row per kind and key.

    Kinds: client, endpoint, day, error_weekday, and bytes for the sums of sizes. Every
    request is read once and counted under up to five kinds.
    """
    kept = F.coalesce(~Q.is_static_file(F.col("path")), F.lit(False))
    failed = F.coalesce(Q.in_range(F.col("status"), Q.CLIENT_ERROR_RANGE), F.lit(False))
    day = P.log_day(F.col("timestamp"))
    kinds = {
        "client": (F.lit(True), F.col("ip")),
        "endpoint": (kept, F.col("path")),
        "day": (F.coalesce(day != "", F.lit(False)), day),
        "error_weekday": (failed, P.weekday_name(P.log_date(F.col("timestamp")))),
        "bytes": (F.col("size").isNotNull(), F.lit(None).cast("string")),
    }
    each = [F.when(holds, F.struct(F.lit(kind).alias("kind"), key.alias("key"))) for kind, (holds, key) in kinds.items()]
    rows = requests.select("size", F.explode(F.array_compact(F.array(*each))).alias("at"))
    size = F.when(F.col("at.kind") == "bytes", F.col("size"))
    return rows.groupBy("at.kind", "at.key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(size).alias("sizes"),
        F.sum(size).alias("total"),
        F.max(size).alias("largest"),
        F.min(F.when(size > 0, size)).alias("smallest"),
    )


def report_of_counts(counts: DataFrame) -> DataFrame:
    """The six answers (metric, rank, key, value) from the counts of one or more loads."""

    def ranked(kind: str, metric: str, k: int) -> DataFrame:
        sums = counts.filter(F.col("kind") == kind).groupBy("key").agg(F.sum("requests").alias("value"))
        return metrics.rank_rows(metrics.top_k(sums, "key", "value", k), "key", "value").withColumn("metric", F.lit(metric))

    def distinct(kind: str) -> Column:
        of_kind = F.col("kind") == kind
        without_key = F.coalesce(F.max(F.when(of_kind & F.col("key").isNull(), 1)), F.lit(0))
        return (F.count_distinct(F.when(of_kind, F.col("key"))) + without_key).cast("long")

    single = counts.filter("kind in ('client', 'day', 'bytes')").agg(
        distinct("client").alias("distinct_ips"),
        distinct("day").alias("distinct_days"),
        F.sum("total").alias("total_bytes"),
        F.max("largest").alias("max_bytes"),
        F.min("smallest").alias("min_bytes"),
        metrics.round_half_even_ratio(F.sum("total"), F.sum("sizes")).alias("avg_bytes"),
    )
    parts = [
        ranked("client", "top_ips", metrics.DEFAULT_TOP_IPS),
        ranked("endpoint", "top_endpoints", metrics.DEFAULT_TOP_ENDPOINTS),
        ranked("error_weekday", "top_client_error_weekday", 1),
        single.unpivot([], single.columns, "metric", "value"),
    ]
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return report.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields])


def _known_loads(spark: SparkSession, state_path: str) -> dict[str, int]:
    """Places of the loads whose counts are complete, in order of arrival."""
    try:
        return {r.load: r.place for r in spark.read.schema(LOADS).parquet(join_path(state_path, "loads")).collect()}
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise


def refresh_report(lines: DataFrame, load: str, state_path: str) -> DataFrame:
    """Take in a load of raw lines under its name, and save the report over all loads up to it.

    A load whose name is known is not read again, and its report stays the same. A run
    that stopped can be repeated: a load counts only once its counts are complete.
    Loads must be handed in one at a time. Returns the saved reports of all loads:
    load, metric, rank, key, value.
    """
    spark = lines.sparkSession
    counts_path, reports_path = join_path(state_path, "counts"), join_path(state_path, "reports")
    known = _known_loads(spark, state_path)
    if load not in known:
        known[load] = len(known)
        counts = report_counts(to_requests(lines)).withColumn("load", F.lit(load))
        write_partitioned(counts, counts_path, partition_columns=("load",), overwrite_mode="dynamic")
        append_table(spark.createDataFrame([(load, known[load])], LOADS).coalesce(1), join_path(state_path, "loads"))
    so_far = [name for name, place in known.items() if place <= known[load]]
    counts = spark.read.schema(COUNTS).parquet(counts_path).filter(F.col("load").isin(so_far))
    write_partitioned(report_of_counts(counts).withColumn("load", F.lit(load)), reports_path, partition_columns=("load",), overwrite_mode="dynamic")
    return spark.read.schema(REPORTS).parquet(reports_path).select("load", *REPORT_SCHEMA.fieldNames())
