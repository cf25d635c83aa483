"""Groups of clients that request nearly the same set of paths.

Minimum hashes of the paths put likely pairs into common buckets. Each bucket links its
clients to its first and last one only, so a group of many thousands gives as many
candidates, not their square. Every candidate is then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.filters import exclude_static_files
from loglens.operators.graph import connected_components

BANDS = 24
ROWS_PER_BAND = 3


def coordinated_clients(df: DataFrame, least_paths: int = 10, least_shared: float = 0.8) -> DataFrame:
    """Clients in groups held together by pairs that share nearly all their paths: ip, group_id, paths.

    A pair is alike if the paths that both requested make up least_shared of those that
    either did. Static files and clients with fewer than least_paths paths don't count.
    Pairs just alike meet in a bucket with a probability above 0.9999.
    """
    used = exclude_static_files(df.filter("is_parsed")).select("ip", "path").distinct()
    sizes = used.groupBy("ip").agg(F.count(F.lit(1)).alias("paths")).filter(F.col("paths") >= least_paths)
    used = used.join(sizes, "ip").checkpoint()
    hashes = [F.min(F.xxhash64("path", F.lit(i))) for i in range(BANDS * ROWS_PER_BAND)]
    bands = [F.xxhash64(F.lit(b), *hashes[b * ROWS_PER_BAND : (b + 1) * ROWS_PER_BAND]) for b in range(BANDS)]
    buckets = used.groupBy("ip").agg(F.array(*bands).alias("bands")).select("ip", F.explode("bands").alias("bucket")).checkpoint()
    ends = buckets.groupBy("bucket").agg(F.min("ip").alias("low"), F.max("ip").alias("high")).filter("low <> high")
    pairs = buckets.join(ends, "bucket").select("ip", F.explode(F.array("low", "high")).alias("other")).filter("ip <> other").distinct()
    shared = (
        pairs.join(used, "ip")
        .join(used.select(F.col("ip").alias("other"), "path", F.col("paths").alias("other_paths")), ["other", "path"])
        .groupBy("ip", "other", "paths", "other_paths")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    either = F.col("paths") + F.col("other_paths") - F.col("both")
    alike = shared.filter(F.col("both") >= least_shared * either - 1e-9).select(F.col("ip").alias("a"), F.col("other").alias("b"))
    groups = connected_components(alike)
    return groups.join(sizes, groups["node"] == sizes["ip"]).select("ip", F.xxhash64("component").alias("group_id"), "paths")
