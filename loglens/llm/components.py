"""Connected components of a large graph, as joins and group-bys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import stored


def connect(links: DataFrame, most_rounds: int = 100) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, root.

    links has columns a and b of one orderable type. In every round each node
    points its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows. Links turn into stars within a few rounds, also on long
    chains. Only minima are aggregated, so a node with very many links is one
    row a task before the shuffle. Raises an error after most_rounds.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct(), "links")
    before = None
    for _ in range(most_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        edges = stored(small.where("u <> v").distinct(), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
    raise RuntimeError(f"the links did not settle in {most_rounds} rounds")
