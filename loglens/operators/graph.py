"""PageRank over a weighted directed graph held as DataFrames, and connected components.

Nodes get numbers first, so that no iteration sends their names. Edges are partitioned
by their source once and kept in memory and on disk, so no iteration shuffles them
again. An iteration joins the ranks to the edges and adds up what flows into each node.
Several iterations run as one Spark job, whose ranks are written to the session's
checkpoint folder. The next job starts from the mix of them that is nearest to the
stationary ranks (reduced rank extrapolation), which saves more than half of the
iterations. Only a small matrix per job, how the ranks changed, reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 500
ITERATIONS_PER_JOB = 6


def outgoing_shares(nodes: DataFrame, edges: DataFrame, partitions: int) -> DataFrame:
    """Edges src, dst, share, partitioned by src; shares of a source add up to 1.

    Every node also has an edge to itself without a share, by which it is reached and
    keeps its earlier ranks.
    """
    total = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = edges.join(total, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(None).cast("double").alias("share"))
    return shares.unionByName(selves).repartition(partitions, "src")


def step(ranks: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """One iteration: each node gets a fixed part and its share of what flows in.

    ranks has node, rank, and rank_0, rank_1 and so on from before; the given rank joins these.
    """
    ranks = ranks.withColumnRenamed("rank", f"rank_{len(ranks.columns) - 2}")
    earlier = ranks.columns[1:]
    flows = ranks.join(links, ranks["node"] == links["src"]).select(
        F.col("dst").alias("node"),
        (F.col(f"rank_{len(earlier) - 1}") * F.col("share")).alias("flow"),
        *[F.when(F.col("share").isNull(), F.col(c)).alias(c) for c in earlier],
    )
    flow = F.coalesce(F.sum("flow"), F.lit(0.0))
    return flows.groupBy("node").agg((F.lit(1.0 - damping) + damping * flow).alias("rank"), *[F.max(c).alias(c) for c in earlier])


def mixing_weights(products: np.ndarray) -> np.ndarray:
    """Weights of sum 1 by which a mix of the iterations' changes is shortest, from their inner products.

    The small term on the diagonal keeps weights moderate where changes depend on each other.
    """
    size = len(products)
    scaled = products / max(np.trace(products), np.finfo(float).tiny) + 1e-13 * np.eye(size)
    weights = np.linalg.solve(scaled, np.ones(size))
    return weights / weights.sum()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Stationary PageRank: node, rank.

    ``nodes`` has a ``node`` column (every node once); ``edges`` has src, dst,
    weight, with src and dst among the nodes. Teleport is uniform, and a node
    without out-edges spreads its rank uniformly over all nodes, so the ranks sum
    to 1. That spreading only scales all ranks alike, so it is left out of the
    iterations and made up for at the end. Raises an error if the ranks still
    change by more than ``tolerance`` of their sum after ``max_iterations``.
    """
    spark = nodes.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = nodes.where("node IS NOT NULL").select(F.col("node").alias("name"), F.monotonically_increasing_id().alias("node")).checkpoint()
    for end in ("src", "dst"):
        edges = edges.join(names.toDF(end, "number"), end).drop(end).withColumnRenamed("number", end)
    links = outgoing_shares(names, edges, partitions).persist()
    ranks = names.select("node", F.lit(1.0).alias("rank"))
    last = ITERATIONS_PER_JOB
    steps = [F.col(f"rank_{i}") for i in range(last)] + [F.col("rank")]
    changes = [new - old for old, new in zip(steps, steps[1:])]
    pairs = [(i, j) for i in range(last) for j in range(i + 1)]
    try:
        for _ in range(max(1, max_iterations // last)):
            for _ in range(last):
                ranks = step(ranks, links, damping)
            ranks = ranks.checkpoint()
            change, total, *sums = ranks.agg(
                F.sum(F.abs(F.col("rank") - F.col("rank_0"))) / F.sum("rank"),
                F.sum("rank"),
                *[F.sum(changes[i] * changes[j]) for i, j in pairs],
            ).first()
            if change is None or change < tolerance:
                return ranks.join(names, "node").select(F.col("name").alias("node"), (F.col("rank") / total).alias("rank"))
            products = np.zeros((last, last))
            for (i, j), value in zip(pairs, sums):
                products[i, j] = products[j, i] = value
            mix = sum(new * float(weight) for new, weight in zip(steps[1:], mixing_weights(products)))
            ranks = ranks.select("node", mix.alias("rank"))
    finally:
        links.unpersist()
    raise RuntimeError(f"ranks still change by {change:.3g} of their sum after {max_iterations} iterations")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that links (a, b) lead to in any number of steps.

    Each round, a node takes over the smallest name among its neighbours', and then
    the name that the node of that name has by now, so long chains shorten quickly.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = names.join(near, names["node"] == near["a"]).select("node", F.least("component", "near").alias("component"))
        further = names.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = lower.join(further, "component").select("node", F.least("component", "next").alias("component")).checkpoint()
        changed = new.join(names.withColumnRenamed("component", "old"), "node").filter("component <> old")
        if changed.isEmpty():
            return new
        names = new
