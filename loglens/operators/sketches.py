"""Estimates with bounded error from fixed-size sketches.

Sketches are built per task and merged, so only the sketches cross the
shuffle, whatever the number of rows or of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import parsing as P

# Relative standard deviation of the HyperLogLog++ estimates: 1% gives a
# sketch of 2^14 registers and estimates well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Size parameter of the quantile sketches: rank errors stay near 0.4% of the rows.
PERCENTILE_K = 800
# Sketches are merged in so many groups before the last merge.
MERGE_GROUPS = 256


def approx_distinct_ips(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ip texts ('' counts as one).

    HyperLogLog++ registers merge by maximum, so the estimate does not depend
    on row order or partitioning.
    """
    return df.agg(F.approx_count_distinct("ip", rsd).alias("approx_distinct_ips"))


def approx_daily_distinct_ips(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per written day: estimated distinct clients and exact request count."""
    day = P.log_date(F.col("timestamp"))
    return (
        df.filter(day.isNotNull())
        .groupBy(day.alias("log_date"))
        .agg(
            F.approx_count_distinct("ip", rsd).alias("approx_distinct_ips"),
            F.count(F.lit(1)).alias("requests"),
        )
    )


def approx_size_percentiles(df: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99), k: int = PERCENTILE_K) -> DataFrame:
    """Estimated size percentiles, each an actual size; NULL when no size is known.

    Tasks merge their sketches in MERGE_GROUPS groups, and one task merges those, so
    what the last task reads does not grow with the number of tasks.
    """
    sizes = df.filter(F.col("size").isNotNull()).select("size", (F.spark_partition_id() % MERGE_GROUPS).alias("part"))
    parts = sizes.groupBy("part").agg(F.expr(f"kll_sketch_agg_bigint(size, {k})").alias("sketch"))
    whole = parts.agg(F.expr(f"kll_merge_agg_bigint(sketch, {k})").alias("sketch"), F.count(F.lit(1)).alias("parts"))
    return whole.select(
        *[F.expr(f"if(parts > 0, kll_sketch_get_quantile_bigint(sketch, {q}D), NULL)").alias(f"p{round(q * 100):d}") for q in quantiles]
    )


# Most clients reported, and the clients each summary keeps count of. Counts are
# off by less than 1/3000 of all rows for 10,000 clients.
HEAVY_HITTERS = 100
HEAVY_HITTER_COUNTERS = 10_000


def approx_heavy_hitter_ips(df: DataFrame, share: float = 0.01, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Clients sending at least ``share`` of all rows: ip, est_requests.

    At most 1/share clients can have that many. A client within the summary's
    error of the threshold may be in or out. Tasks merge their summaries in
    MERGE_GROUPS groups, and one task merges those.
    """
    most = max(HEAVY_HITTERS, int(1 / share) + 1)
    size = max(counters, most)
    parts = df.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(ip, {size})").alias("summary"), F.count(F.lit(1)).alias("n")
    )
    whole = parts.agg(F.expr(f"approx_top_k_combine(summary, {size})").alias("summary"), F.sum("n").alias("n"))
    found = whole.filter("n > 0").select("n", F.expr(f"approx_top_k_estimate(summary, {most})").alias("top"))
    return (
        found.select("n", F.inline("top"))
        .filter(F.col("count") >= share * F.col("n"))
        .select(F.col("item").alias("ip"), F.col("count").alias("est_requests"))
    )
