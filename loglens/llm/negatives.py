"""Hard negatives for anchors by angular triangle filtering.

Every vector stores its angles to a few reference directions. Vectors that lie
alike are stored next to each other, in windows that know their smallest and largest
angle to each direction. The triangle inequality then bounds the angle between an
anchor and any vector of a window, and with the norms the score. Only windows whose
bounds overlap what an anchor looks for get exact integer scores.

Anchors are worked through in blocks of fixed size, each sent to all tasks. A task
keeps the few best vectors of each search, so what leaves it doesn't grow with its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

SCALE = 256
DIRECTIONS = 12
SAMPLE_ROWS = 2000
WINDOW_ROWS = 256
#: Anchors sent to the tasks at once.
BLOCK_ANCHORS = 20_000
NONE = -np.iinfo(np.int64).max


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & ~bad


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles; short ones end in zeros."""
    vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) and vectors.num_chunks else vectors
    if not len(vectors):
        return np.zeros((0, width))
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each vector to each unit direction; any will do for a zero vector."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors / np.where(norms > 0, norms, 1) @ directions.T, -1, 1))


def spread_directions(sample: np.ndarray, n: int = DIRECTIONS) -> np.ndarray:
    """Up to n unit vectors of the sample, each far from those before."""
    sample = sample[np.linalg.norm(sample, axis=1) > 0]
    if not len(sample):
        return np.eye(1, sample.shape[1])
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(n, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def inner_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact integer scores, in the fastest arithmetic that can't round."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * max(1, rows.shape[1])
    if largest < 1 << 24:
        return (rows.astype(np.float32) @ anchors.astype(np.float32).T).astype(np.int64)
    if largest < 1 << 53:
        return (rows @ anchors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(rows) @ whole(anchors).T, NONE + 1, -NONE).astype(np.int64)


@dataclass
class Searches:
    """Anchors with what they look for: scores from least to most, of their label or of all others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    same_label: bool
    least: np.ndarray  # score, per search and anchor
    most: np.ndarray
    positive_ids: np.ndarray
    positive_scores: np.ndarray


def score_bounds(low: np.ndarray, high: np.ndarray, norms: np.ndarray, anchors: Searches) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor, bounds for its scores with vectors whose angles and norms lie within the given ones."""
    own, size = anchors.angles, np.linalg.norm(anchors.vectors, axis=1)
    nearest = np.maximum(low - own, own - high).max(1).clip(0, np.pi)
    farthest = np.minimum(own + high, 2 * np.pi - own - low).min(1).clip(0, np.pi)
    ends = size[:, None] * np.array([norms.min(), norms.max()])
    slack = 1 + 1e-6 * ends[:, 1]  # more than rounding can move a bound
    lower, upper = np.cos(farthest)[:, None] * ends, np.cos(nearest)[:, None] * ends
    return lower.min(1) - slack, upper.max(1) + slack


def best_rows(batches: Iterator[pa.RecordBatch], searches: Searches, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The `keep` best scores of each search and their ids, by score and then the smaller id: (search, keep, anchor)."""
    shape = (len(searches.least), keep, len(searches.ids))
    scores, ids = np.full(shape, NONE), np.zeros(shape, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, WINDOW_ROWS):
            rows = batch.slice(at, WINDOW_ROWS)
            vec_id, label = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors, far = matrix(rows.column("vector"), searches.vectors.shape[1]), matrix(rows.column("angles"), searches.angles.shape[1])
            lower, upper = score_bounds(far.min(0), far.max(0), np.linalg.norm(vectors, axis=1), searches)
            wanted = np.maximum(searches.least, scores[:, -1]) <= upper
            open_to = (wanted & (searches.most >= lower)).any(0)
            if searches.same_label:
                open_to &= np.isin(searches.labels, label)
            anchors = np.flatnonzero(open_to)
            if not len(anchors):
                continue
            order = np.argsort(vec_id, kind="stable")
            vec_id, label = vec_id[order], label[order]
            found = inner_products(vectors[order], searches.vectors[anchors])
            fits = (label[:, None] == searches.labels[anchors]) == searches.same_label
            fits &= vec_id[:, None] != searches.ids[anchors]
            for i in range(len(searches.least)):
                least, most = searches.least[i, anchors], searches.most[i, anchors]
                inside = fits & (found >= np.maximum(least, scores[i, -1, anchors])) & (found <= most)
                some = np.flatnonzero(inside.any(0))
                if not len(some):
                    continue
                own = np.where(inside[:, some], found[:, some], NONE)
                first = np.argsort(-own, axis=0, kind="stable")[:keep]  # rows are in order of their ids
                both = np.concatenate([scores[i][:, anchors[some]], np.take_along_axis(own, first, 0)])
                names = np.concatenate([ids[i][:, anchors[some]], vec_id[first]])
                top = np.lexsort((names, -both), axis=0)[:keep]
                scores[i][:, anchors[some]], ids[i][:, anchors[some]] = np.take_along_axis(both, top, 0), np.take_along_axis(names, top, 0)
    return scores, ids


def prepared(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows that take part, as whole numbers with their angles, and the length of a vector.

    They are stored so that those that lie alike are together.
    """
    known = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("one")
    rows = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "one.*")
    width, n = known.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1)), F.count("*")).first()
    rate = int(min(1.0, SAMPLE_ROWS / max(1, n)) * (1 << 20))
    sample = known.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < rate).select("vec_id", whole.alias("vector")).orderBy("vec_id", "vector")
    directions = spread_directions(matrix(sample.limit(2 * SAMPLE_ROWS).toArrow().column("vector"), width))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = angles(matrix(batch.column("vector"), width), directions)
            added = [pa.array(far.argmin(1), pa.int32()), pa.array(far.min(1)), pa.array(list(far), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "direction", "angle", "angles"])

    placed = rows.mapInArrow(measure, "vec_id long, label long, vector array<double>, direction int, angle double, angles array<double>")
    near = ["direction", "angle", "vec_id"]
    return stored(placed.repartitionByRange(*near).sortWithinPartitions(*near), "angles"), width


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score nearly as high.

    vectors has vec_id, embedding and label. Components are multiplied by 256 and
    rounded down, and a score is the inner product with the anchor. Higher scores come
    first, then smaller ids. An anchor's positives are its first other rows of the same
    label; negatives score least_percent to 100 percent of the positive. Columns:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id or label, or without a vector of finite numbers, take no part.
    Of rows that share an id only the one with the smallest label, then vector, does.
    Short vectors end in zeros. Scores beyond 64 bits count as the largest such
    number. Other columns are not read.
    """
    rows, width = prepared(vectors)
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    found = [_block(rows, width, anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i), positives, negatives, least_percent) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def top_rows(rows: DataFrame, searches: Searches, keep: int) -> DataFrame:
    """Each search's best rows over all tasks: anchor_id, positive_id, positive_score, found_id, score and rank."""
    sent = rows.sparkSession.sparkContext.broadcast(searches)
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = sent.value
        scores, ids = best_rows(batches, searches, keep)
        search, place, anchor = np.nonzero(scores > NONE)
        positive = searches.positive_ids[search, anchor], searches.positive_scores[search, anchor]
        columns = searches.ids[anchor], *positive, ids[search, place, anchor], scores[search, place, anchor]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    parts = rows.select("vec_id", "label", "vector", "angles").mapInArrow(look, ", ".join(f"{n} long" for n in names))
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _block(rows: DataFrame, width: int, anchors: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    held = anchors.orderBy("vec_id").toArrow()
    if not held.num_rows:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    ids, labels = held.column("vec_id").to_numpy(), held.column("label").to_numpy()
    own, far = matrix(held.column("vector"), width), np.array(held.column("angles").to_pylist())
    limits = lambda n, value: np.full((n, len(ids)), value)
    every = Searches(ids, labels, own, far, True, limits(1, NONE + 1), limits(1, -NONE), limits(1, 0), limits(1, 0))
    best = top_rows(rows, every, positives).toArrow()
    at, place = np.searchsorted(ids, best.column("anchor_id").to_numpy()), best.column("rank").to_numpy() - 1
    score, name = limits(positives, NONE), limits(positives, 0)
    score[place, at], name[place, at] = best.column("score").to_numpy(), best.column("found_id").to_numpy()
    hundreds, rest = np.divmod(score, 100)
    least = score - (100 - least_percent) * hundreds - (100 - least_percent) * rest // 100
    # Below zero, least_percent of a score is more than the score: there are no negatives.
    near = Searches(ids, labels, own, far, False, np.where(score < 0, -NONE, least), np.where(score < 0, NONE, score), name, score)
    return top_rows(rows, near, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
