"""Near-duplicate vectors by cosine, found in a flat graph with pruned edges.

* Equal vectors are merged first, so exact copies cost one row each task.
* Balls: where a sample shows that a large share of all vectors lies within half the
  linking angle of a point, all of them link to each other. They are counted, not
  compared, and only compared in blocks with the few others near the ball.
* All other vectors go to the cluster of their nearest centre and, as guests, to the
  next nearest ones. Centres are found in two steps: a few cells of fixed number, known
  to all tasks, and in each cell as many centres as its vectors need. Each cluster links every vector to a few neighbours in different
  directions (robust pruning). The lists that a vector got in its clusters are united.
* Each vector is looked up in its own cluster: a greedy search walks from the medoid
  to the nearest vectors, and widens as long as it meets vectors within range.
* Each cluster audits its recall on some vectors by comparing them with all others.
  If it is too low, the search is repeated with a wider beam. Every link is verified
  in double precision.

Only links that connect a cluster's groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connect
from loglens.llm.negatives import matrix, usable
from loglens.llm.simhash import forest
from loglens.llm.storage import stored

#: Vectors in a cluster, guests included, about, and how many clusters a vector goes to.
CLUSTER_ROWS = 6000
CLUSTERS_EACH = 4
#: Rows that cells and balls are fitted on, and the least that all centres together are.
SAMPLE_ROWS = 20_000
#: Centres in a cell, about, up to so many cells, and in how many a vector looks for centres.
CELL_CENTRES = 64
MOST_CELLS = 256
CELLS_EACH = 3
#: Vectors of a cell that one task assigns, about.
PART_ROWS = 100_000
BALL_SHARE = 0.02
NEIGHBOURS = 16
CANDIDATES = 40
SPREAD = 1.2
BEAM = 8
AUDITED = 48
RECALL = 0.98
QUERIES = 256
FOUND = "node long, n_links long, root long"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def dense_balls(sample: np.ndarray, radius: float) -> np.ndarray:
    """Centres of balls that hold BALL_SHARE of the unit vectors or more, within the angle radius."""
    need, centres = max(8, BALL_SHARE * len(sample)), []
    while len(sample) >= need:
        near = sample[:512] @ sample.T >= np.cos(radius)
        best = near[near.sum(1).argmax()]
        centre = units(sample[best].mean(0, keepdims=True))[0]
        inside = sample @ centre >= np.cos(radius)
        if inside.sum() < need:
            break
        centres.append(centre)
        sample = sample[~inside]
    return np.array(centres).reshape(-1, sample.shape[1])


def cluster_centres(sample: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """Up to n unit vectors, each the mean direction of the sample's vectors nearest to it."""
    centres = sample[:n]
    for _ in range(rounds if len(sample) else 0):
        own = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres = np.where(filled[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), centres)
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, each: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of each vector's nearest centres, best first."""
    each = min(each, len(centres))
    places, scores = [], []
    for part in np.array_split(vectors, 1 + len(vectors) // 4096):
        score = part @ centres.T
        near = np.argpartition(-score, each - 1, axis=1)[:, :each]
        order = np.argsort(-np.take_along_axis(score, near, 1), axis=1, kind="stable")
        places.append(np.take_along_axis(near, order, 1))
        scores.append(np.take_along_axis(score, places[-1], 1))
    return np.concatenate(places), np.concatenate(scores)


@dataclass
class Plan:
    """Where vectors go. Cell i is shard i; part j of ball b is shard -1 - b * parts - j."""

    balls: np.ndarray
    cells: np.ndarray
    parts: int
    angle: float

    def deal(self, vectors: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every place that a vector goes to: row, shard, and whether it is at home there."""
        rows, shards, home = [], [], []
        free = np.ones(len(vectors), bool)
        for b, centre in enumerate(self.balls):
            far = np.arccos(np.clip(vectors @ centre, -1, 1))
            inside = free & (far <= self.angle / 2 - 1e-4)
            free &= ~inside
            near = np.flatnonzero(free & (far <= 1.5 * self.angle + 1e-4))  # may link with some of the ball
            members = np.flatnonzero(inside)
            rows += [members, np.repeat(near, self.parts)]
            shards += [-1 - b * self.parts - seed[members] % self.parts, -1 - b * self.parts - np.tile(np.arange(self.parts), len(near))]
            home += [np.ones(len(members), bool), np.zeros(len(near) * self.parts, bool)]
        rest = np.flatnonzero(free)
        if len(rest):
            nearest, _ = nearest_centres(vectors[rest], self.cells, CELLS_EACH)
            rows.append(np.repeat(rest, nearest.shape[1]))
            shards.append(nearest.ravel())
            home.append(np.tile(np.arange(nearest.shape[1]) == 0, len(rest)))
        return np.concatenate(rows), np.concatenate(shards), np.concatenate(home)


def neighbour_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) between near unit vectors, in both directions.

    Of a vector's nearest candidates, one is left out if a nearer one that stays is
    closer to it by the factor SPREAD than the vector itself.
    """
    n = len(vectors)
    k = min(CANDIDATES, n - 1)
    if k < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, ends = [], []
    for lo in range(0, n, 512):
        own = vectors[lo : lo + 512]
        score = own @ vectors.T
        score[np.arange(len(own)), np.arange(lo, lo + len(own))] = -2
        near = np.argpartition(-score, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(score, near, 1), axis=1, kind="stable"), 1)
        far = 1 - np.take_along_axis(score, near, 1)  # half the squared distance
        between = 1 - vectors[near] @ vectors[near].transpose(0, 2, 1)
        stays, open_ = np.zeros(near.shape, bool), np.ones(near.shape, bool)
        for i in range(k):
            stays[:, i] = open_[:, i] & (stays.sum(1) < NEIGHBOURS)
            open_ &= ~(stays[:, i, None] & (SPREAD**2 * between[:, i] <= far))
        row, place = np.nonzero(stays)
        begins.append(row + lo)
        ends.append(near[row, place])
    a, b = np.concatenate(begins), np.concatenate(ends)
    edges = np.unique(np.concatenate([a * n + b, b * n + a]))
    return edges // n, edges % n


def range_search(vectors: np.ndarray, first: np.ndarray, ends: np.ndarray, asked: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asked vector, vector that scores `least` or more with it), found by walking the graph.

    Each walk starts at the medoid and at the asked vector's own place. It goes on from
    its `beam` best vectors so far and from all within range.
    """
    n = len(vectors)
    medoid = int((vectors @ vectors.mean(0)).argmax())
    for lo in range(0, len(asked), QUERIES):
        own = asked[lo : lo + QUERIES]
        seen = np.zeros((len(own), n), bool)
        best = np.full((len(own), beam), -2, np.float32)
        row = np.repeat(np.arange(len(own)), 2)
        at = np.stack([np.full(len(own), medoid), own], 1).ravel()
        wait_row, wait_at, wait_score = row[:0], at[:0], best[:0, 0]
        while True:
            keys = np.unique(row * n + at)
            row, at = keys // n, keys % n
            new = ~seen[row, at]
            row, at = row[new], at[new]
            seen[row, at] = True
            score = np.einsum("ij,ij->i", vectors[at], vectors[own[row]])
            within = score >= least
            yield own[row[within]], at[within]
            order = np.lexsort((-score, row))
            place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
            top = order[place < beam]
            fresh = np.full((len(own), beam), -2, np.float32)
            fresh[row[top], place[place < beam]] = score[top]
            best = -np.partition(-np.concatenate([best, fresh], 1), beam - 1, axis=1)[:, :beam]
            wait_row, wait_at, wait_score = (np.concatenate(x) for x in ((wait_row, row), (wait_at, at), (wait_score, score)))
            go = (wait_score >= least) | (wait_score >= best.min(1)[wait_row])
            row, at = wait_row[go], wait_at[go]
            if not len(row):
                break
            wait_row = wait_row[:0]  # what is not among the best now never will be
            wait_at, wait_score = wait_at[:0], wait_score[:0]
            sizes = first[at + 1] - first[at]
            row = np.repeat(row, sizes)
            at = ends[np.repeat(first[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def verified(exact: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs reach the cosine in double precision; exact holds vectors as given."""
    out = np.zeros(len(a), bool)
    norms = np.linalg.norm(exact, axis=1)
    for i in range(0, len(a), 1 << 16):
        x, y = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
        out[i : i + (1 << 16)] = np.einsum("ij,ij->i", exact[x], exact[y]) / (norms[x] * norms[y]) >= cosine
    return out


def links_in_cluster(exact: np.ndarray, home: np.ndarray, edges: tuple[np.ndarray, np.ndarray], cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified pairs (home vector, other vector) of a cluster."""
    vectors = units(exact).astype(np.float32)
    begin, end = edges
    first = np.searchsorted(begin, np.arange(len(vectors) + 1))
    asked, beam, least = np.flatnonzero(home), BEAM, cosine - 1e-5
    audited = asked[:: max(1, len(asked) // AUDITED)]
    true = int((vectors[audited] @ vectors.T >= least).sum())
    while beam < len(vectors) and sum(len(a) for a, _ in range_search(vectors, first, end, audited, least, beam)) < RECALL * true:
        beam *= 4
    for a, b in range_search(vectors, first, end, asked, least, min(beam, len(vectors))):
        apart = a != b
        a, b = a[apart], b[apart]
        good = verified(exact, a, b, cosine)
        yield a[good], b[good]


def links_of_ball(exact: np.ndarray, home: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified pairs of a ball's members and others near it, each in both directions."""
    vectors = units(exact).astype(np.float32)
    members, others = np.flatnonzero(home), np.flatnonzero(~home)
    for lo in range(0, len(members), 1024):
        for at in range(0, len(others), 4096):
            x, y = np.nonzero(vectors[members[lo : lo + 1024]] @ vectors[others[at : at + 4096]].T >= cosine - 1e-5)
            a, b = members[lo + x], others[at + y]
            good = verified(exact, a, b, cosine)
            yield np.concatenate([a[good], b[good]]), np.concatenate([b[good], a[good]])


def clustered(in_cells: DataFrame, classes: DataFrame, width: int, wanted: int) -> DataFrame:
    """The given classes with shard and home, a row for each of a vector's CLUSTERS_EACH clusters.

    in_cells has a row (shard, home, node, embedding) for each cell of a vector. About
    `wanted` centres are fitted on a sample of every cell. Large cells are worked on in
    parts, so no task gets more than a bounded number of vectors.
    """
    sizes = {r.shard: r["count"] for r in in_cells.groupBy("shard").count().collect()}  # MOST_CELLS rows at most
    if not sizes:
        return classes.limit(0).withColumn("shard", F.lit(0).cast("long")).withColumn("home", F.lit(True))
    parts = {cell: 1 + n // PART_ROWS for cell, n in sizes.items()}
    parts_of = F.create_map(*[F.lit(v).cast("long") for pair in parts.items() for v in pair])[F.col("shard")]
    rows = in_cells.withColumn("part", F.pmod(F.xxhash64("node"), parts_of))
    n = max(1, sum(sizes.values()) // min(CELLS_EACH, len(sizes)))
    share = min(1.0, max(SAMPLE_ROWS, 16 * wanted) / n)

    def fit(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        vectors = units(matrix(sample.column("embedding"), width))
        centres = cluster_centres(vectors, max(1, round(len(vectors) * wanted / (share * n))))
        cell, part = (k.as_py() for k in key)
        number = (cell << 40) + (part << 20) + np.arange(len(centres))
        return pa.table({"shard": np.full(len(centres), cell), "centre": number, "at": pa.array(list(centres), pa.list_(pa.float64()))})

    sample = rows.where("home").where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < int(share * (1 << 20)))
    centres = stored(sample.groupBy("shard", "part").applyInArrow(fit, "shard long, centre long, at array<double>"), "centres")
    centres = centres.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts_of - 1)))

    def assign(own: pa.Table, centres: pa.Table) -> pa.Table:
        node = own.column("node").to_numpy()
        if not len(node) or not centres.num_rows:  # no vector of the cell was sampled: the cell is a cluster
            return pa.table({"node": node, "centre": (own.column("shard").to_numpy() << 40) + (1 << 39), "score": np.full(len(node), -2.0)})
        near, score = nearest_centres(units(matrix(own.column("embedding"), width)), matrix(centres.column("at"), width), CLUSTERS_EACH)
        return pa.table({"node": np.repeat(node, near.shape[1]), "centre": centres.column("centre").to_numpy()[near.ravel()], "score": score.ravel()})

    both = rows.select("shard", "part", "node", "embedding").groupBy("shard", "part").cogroup(centres.groupBy("shard", "part"))
    found = both.applyInArrow(assign, "node long, centre long, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "centre")), asc=False), 1, CLUSTERS_EACH)
    best = found.groupBy("node").agg(best.alias("best")).select("node", F.posexplode("best").alias("place", "at"))
    return classes.join(best.select("node", F.col("at.centre").alias("shard"), (F.col("place") == 0).alias("home")), "node")


def near_links(classes: DataFrame, width: int, cosine: float) -> DataFrame:
    """From classes (node, copies, embedding): n_links and root, in parts that add up; roots connect nodes.

    Negative roots stand for balls.
    """
    n = classes.count()
    wanted = max(1, CLUSTERS_EACH * n // CLUSTER_ROWS)
    rate = int(min(1.0, SAMPLE_ROWS / max(1, n)) * (1 << 20)) + 1
    sample = classes.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < rate).orderBy(F.xxhash64("embedding")).limit(2 * SAMPLE_ROWS)
    sample = units(matrix(sample.select("embedding").toArrow().column(0), width))
    angle = float(np.arccos(cosine))
    balls = dense_balls(sample, angle / 2 - 1e-3)
    free = sample[(sample @ balls.T < np.cos(angle / 2)).all(1)] if len(balls) else sample
    cells = cluster_centres(free if len(free) else sample, min(MOST_CELLS, -(-wanted // CELL_CENTRES)))
    plan = classes.sparkSession.sparkContext.broadcast(Plan(balls, cells, wanted, angle))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            row, shard, home = plan.value.deal(units(matrix(batch.column("embedding"), width)), node)
            moved = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), pa.array(home), *moved.columns], names=["shard", "home", *moved.schema.names])

    def build(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        node = shard.column("node").to_numpy()
        begin, end = neighbour_lists(units(matrix(shard.column("embedding"), width)).astype(np.float32))
        first = np.searchsorted(begin, np.arange(len(node) + 1))
        return pa.table({"node": node, "near": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(node[end]))})

    def summed(shard: pa.Table, pairs: Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]], ball: int | None) -> pa.Table:
        """The links that each vector has here, copies counted, and the first vector of its group here."""
        node, copies, home = (shard.column(c).to_numpy() for c in ("node", "copies", "home"))
        count = np.zeros(len(node), np.int64)

        def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for a, b in pairs(matrix(shard.column("embedding"), width), home):
                np.add.at(count, a, copies[b])
                yield a, b

        root = node[forest(len(node), counted())]
        found = pa.table({"node": node, "n_links": count, "root": root})
        if ball is None:
            return found.filter(pa.array((count > 0) | (root != node)))
        of_ball = pa.table({"node": node[home], "n_links": np.zeros(home.sum(), np.int64), "root": np.full(home.sum(), ball)})
        return pa.concat_tables([found.filter(pa.array((count > 0) | (root != node))), of_ball])

    def search(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        node = shard.column("node").to_numpy()
        order = np.argsort(node)
        near = pa.concat_arrays(shard.column("near").chunks)
        begin, end = np.repeat(np.arange(len(node)), np.diff(near.offsets.to_numpy())), near.flatten().to_numpy()
        place = np.minimum(np.searchsorted(node[order], end), len(node) - 1)
        here = node[order][place] == end  # the lists of other clusters also name vectors that aren't here
        return summed(shard, lambda exact, home: links_in_cluster(exact, home, (begin[here], order[place[here]]), cosine), None)

    def compare(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        return summed(shard, lambda exact, home: links_of_ball(exact, home, cosine), -1 - (-1 - key[0].as_py()) // wanted)

    dealt = stored(classes.mapInArrow(deal, f"shard long, home boolean, {classes.schema.toDDL()}"), "dealt-vectors")
    clusters = stored(clustered(dealt.where("shard >= 0"), classes, width, wanted), "clusters")
    lists = clusters.groupBy("shard").applyInArrow(build, "node long, near array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    links = clusters.join(united, "node").groupBy("shard").applyInArrow(search, FOUND)
    return links.union(dealt.where("shard < 0").groupBy("shard").applyInArrow(compare, FOUND)) if len(balls) else links


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors of that cosine or more) and component_id.

    vectors has vec_id and embedding. component_id is the smallest id that links lead
    to. Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing. Short vectors end in zeros. Repeated rows link
    with each other. A null id never names a group, unless all of the group are.
    Other columns are not read. Nearly all links are found: each cluster checks that it
    finds 98 % of those within it.
    """
    given = vectors.select("vec_id", "embedding")
    width = given.agg(F.coalesce(F.greatest(F.max(F.size("embedding")), F.lit(1)), F.lit(1))).first()[0]
    links_at_all = usable("embedding") & F.exists("embedding", lambda x: x != 0)
    classes = given.where(links_at_all).groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    found = stored(near_links(classes.select("node", "copies", "embedding"), width, cosine), "vector-links")
    groups = connect(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    in_ball = found.where("root < 0").select("node", "root")
    ball_size = in_ball.join(classes, "node").groupBy("root").agg(F.sum("copies").alias("ball_size"))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(in_ball.join(ball_size, "root").select("node", "ball_size"), "node", "left")
    known = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "embedding",
        "least",
        F.coalesce("root", "node").alias("root"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("ball_size", "copies") - 1).alias("n_links"),
    )
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    named = known.join(least, "root").select("embedding", "n_links", "component_id")
    linked = given.where(links_at_all).join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = given.where(~links_at_all).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone)
