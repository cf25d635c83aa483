"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's fingerprint has 64 bits: the majority vote over the hashes of its word
shingles. Texts whose fingerprints differ in few bits are near-duplicates. All
such pairs are found exactly:

* Equal fingerprints are merged first, so exact copies cost one row each task.
* The 64 bits are split into blocks. Two fingerprints that differ in at most r
  bits differ in at most r // blocks bits of some block. Each block has its own
  vantage-point tree, which splits fingerprints by their Hamming distance to a
  vantage point. By the triangle inequality, only fingerprints within that small
  radius of a boundary must be looked for on both sides, so they go to both.
* The top levels of the trees make shards, which Spark deals out to tasks. Each
  task goes on splitting until a node is small, and compares within it.
* Each shard returns links that connect its near-duplicates, not all pairs.
  Groups grow together over shards by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connect
from loglens.llm.storage import boxed, stored, unboxed
from loglens.llm.words import FOLD, byte_buffers, mix, with_text_columns

BLOCKS = 3
SHARD_ROWS = 50_000
#: So many levels of a tree follow a sample. Further ones take pseudorandom vantage points, which need no memory.
SAMPLED_LEVELS = 10
LEAF_ROWS = 256
SEED = 42


def fingerprint_of(text: bytes, shingle: int = 4) -> int:
    """The SimHash of lower-cased UTF-8 text; 0 if it has no words."""
    words = text.split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    starts = [0, *(ends[: len(words) - shingle] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """docs and `simhash`, the fingerprint of each whole text as a signed long."""
    lower = FOLD.tobytes()

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        data, offsets = byte_buffers(batch.column(text))
        data = data.tobytes().translate(lower)
        prints = [fingerprint_of(data[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:])]
        return {"simhash": pa.array(np.array(prints, np.uint64).view(np.int64))}

    return with_text_columns(docs, "simhash long", compute, text)


def _distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def block_masks(blocks: int = BLOCKS) -> list[np.uint64]:
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]


def vantage_levels(sample: np.ndarray, mask: np.uint64, depth: int) -> list[list[tuple[np.uint64, int]]]:
    """For every level, each node's vantage point and radius, the median distance of the sample there.

    The sample only balances the shards. Any vantage points and radii find the
    same pairs.
    """
    nodes, levels = [sample & mask], []
    for _ in range(depth):
        level, below = [], []
        for points in nodes:
            vantage = points[len(points) // 2] if len(points) else mask & np.uint64(0x5555555555555555)
            far = _distance(points, vantage)
            radius = int(np.median(far)) if len(points) else int(mask).bit_count() // 2
            level.append((vantage, radius))
            below += [points[far <= radius], points[far > radius]]
        levels.append(level)
        nodes = below
    return levels


def shards_of(prints: np.ndarray, mask: np.uint64, levels: list[list[tuple[np.uint64, int]]], radius: int, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The row and leaf number of every fingerprint; those near a boundary are in two leaves.

    Levels beyond the given ones, up to depth, draw each vantage point from the
    node's number and cut at the distance that half of all values have.
    """
    rows, nodes = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    for i in range(max(depth, len(levels))):
        if i < len(levels):
            vantage = np.array([v for v, _ in levels[i]], np.uint64)[nodes]
            cut = np.array([r for _, r in levels[i]])[nodes]
        else:
            vantage, cut = mix(nodes + (1 << i)) & mask, np.full(len(nodes), int(mask).bit_count() // 2)
        far = _distance(prints[rows] & mask, vantage)
        inner, outer = far <= cut + radius, far > cut
        rows, nodes = np.concatenate([rows[inner], rows[outer]]), np.concatenate([2 * nodes[inner], 2 * nodes[outer] + 1])
    return rows, nodes


def close_pairs(prints: np.ndarray, mask: np.uint64, radius: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within `bits` whose masked parts differ in at most `radius` bits; some come twice."""
    todo = [np.arange(len(prints))]
    while todo:
        at = todo.pop()
        if len(at) > LEAF_ROWS:
            own = prints[at] & mask
            far = _distance(own, own[len(own) // 2])
            cut = np.median(far)
            inner, outer = at[far <= cut + radius], at[far > cut]
            if max(len(inner), len(outer)) < 0.9 * len(at):
                todo += [inner, outer]
                continue
        for i in range(0, len(at), LEAF_ROWS):
            a = at[i : i + LEAF_ROWS]
            for j in range(i, len(at), 1 << 14):
                b = at[j : j + (1 << 14)]
                x, y = np.nonzero(_distance(prints[a][:, None], prints[b][None, :]) <= bits)
                later = a[x] < b[y]
                yield a[x[later]], b[y[later]]


def forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For n points joined by pairs, the first point of each one's group."""
    parent = np.arange(n)
    for a, b in pairs:
        while len(a):
            while True:  # full path compression
                up = parent[parent]
                if (up == parent).all():
                    break
                parent = up
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(parent, b, a)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def near_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct values of `simhash` within `bits` bits.

    The depth of the trees follows the number of fingerprints, so that a shard
    has about SHARD_ROWS of them.
    """
    n = prints.count()
    radius = bits // BLOCKS
    depth = max(0, int(np.ceil(np.log2(max(1, n / SHARD_ROWS)) / 0.78)))
    share = min(1.0, 20_000 / max(n, 1))
    few = prints.where(F.pmod(F.xxhash64("simhash"), F.lit(1_000_000)) < int(share * 1_000_000)).select("simhash")
    sample = np.array(sorted(r[0] for r in few.collect()), np.int64).view(np.uint64) if depth else np.zeros(0, np.uint64)
    masks = block_masks()
    trees = [vantage_levels(sample, m, min(depth, SAMPLED_LEVELS)) for m in masks]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("simhash").to_numpy().view(np.uint64)
            for block, (mask, levels) in enumerate(zip(masks, trees)):
                rows, leaf = shards_of(values, mask, levels, radius, depth)
                yield pa.RecordBatch.from_arrays([pa.array(leaf * BLOCKS + block), pa.array(values[rows].view(np.int64))], names=["shard", "simhash"])

    def search(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        values = np.sort(shard.column("simhash").to_numpy()).view(np.uint64)
        root = forest(len(values), close_pairs(values, masks[key[0].as_py() % BLOCKS], radius, bits))
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pa.table({"a": values[root[linked]].view(np.int64), "b": values[linked].view(np.int64)})

    dealt = prints.select("simhash").mapInArrow(deal, "shard long, simhash long")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long").distinct()


def grouped(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, bits: int = 4) -> DataFrame:
    """Per document: doc_id, text_md5, simhash, its group's root (a fingerprint) and smallest id."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.md5(text).alias("text_md5"))
    prints = stored(with_fingerprint(texts, shingle=shingle).drop("text"), "simhash")
    distinct = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    groups = connect(near_links(distinct, bits))
    member = distinct.join(groups, distinct.simhash == groups.node, "left").select("simhash", "least", F.coalesce("root", "simhash").alias("root"))
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(member.join(least, "root").select("simhash", "root", "component_id"), "simhash")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row per document: its id, fingerprint and near-duplicate group.

    Columns: doc_id, fingerprint (16 hex digits), component_id (the smallest id
    that links of at most `bits` differing bits lead to). Texts that are null,
    empty or blank have fingerprint zero and link like any other. Repeated rows
    stay. An id that is null never names a group, unless all of the group are.
    Other columns are not read.
    """
    found = grouped(docs, text, doc_id, shingle, bits)
    return found.select("doc_id", hex_digits(F.col("simhash")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """docs (doc_id, text and any others) with one row of each near-duplicate group: that of the smallest id.

    Of rows with that id and equal texts one stays. A null id comes last.
    """
    found = grouped(docs, shingle=shingle, bits=bits)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_md5")).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("kept_id"), F.coalesce("kept.text_md5", F.lit("")).alias("kept_md5"))
    keyed = boxed(docs, "doc_id", "text").withColumn("kept_md5", F.coalesce(F.md5("text"), F.lit("")))
    same = (keyed.kept_md5 == kept.kept_md5) & keyed.doc_id.eqNullSafe(kept.kept_id)
    return unboxed(keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "kept_md5"]), docs.columns)


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))
