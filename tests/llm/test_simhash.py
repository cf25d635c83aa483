from __future__ import annotations

import numpy as np
import pytest
import xxhash
from llm.corpus import docs_df, odd_texts, words
from pyspark.sql import functions as F

from loglens.llm import simhash
from loglens.llm.components import connect


def plain_fingerprint(text: str | None) -> int:
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], bits: int) -> list[int]:
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = odd_texts(5, 80)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_df(spark, texts).repartition(4)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints, 4)


@pytest.mark.parametrize(("bits", "sampled"), [(2, 9), (4, 9), (4, 1), (7, 0)])
def test_trees_find_every_planted_neighbour(spark, monkeypatch, bits, sampled):
    monkeypatch.setattr(simhash, "SAMPLED_LEVELS", sampled)
    monkeypatch.setattr(simhash, "SHARD_ROWS", 150)
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    rng = np.random.default_rng(bits)
    prints = rng.integers(0, 1 << 63, 1500, np.uint64)
    for i in range(0, 1500, 3):  # chains of neighbours at the largest distance
        flips = rng.choice(64, bits, replace=False)
        prints[i + 1] = prints[i] ^ np.uint64(sum(1 << int(f) for f in flips))
    df = spark.createDataFrame([(int(p),) for p in np.unique(prints).view(np.int64)], "simhash long")
    links = [(a, b) for a, b in simhash.near_links(df, bits).collect()]
    values = np.unique(prints)
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= bits, 1))
    root = simhash.forest(len(values), iter([(near[:, 0], near[:, 1])]))
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    found = np.array([(at[a], at[b]) for a, b in links])
    assert (simhash.forest(len(values), iter([(found[:, 0], found[:, 1])])) == root).all()


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    hub = [(1000, 1000 + i) for i in range(1, 200)]
    links = spark.createDataFrame(chain + hub + [(7, 7), (1, 0)], "a long, b long")
    got = {r.node: r.root for r in connect(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {1000 + i: 1000 for i in range(1, 200)}


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = docs_df(spark, ["a b c d e", "a b c d e", None, " ", "x y z"], [None, 5, 9, None, None]).withColumn("simhash", F.lit("kept apart"))
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 5), (5, 5), (9, 9), (None, 9), (None, None)], key=str)
    assert simhash.near_duplicates(docs_df(spark, [])).collect() == []


def test_one_row_of_each_group_stays(spark):
    texts = [*odd_texts(5, 60), None, "", "solo text of five words"]
    ids = [*range(len(texts) - 3), None, 3, None]
    docs = docs_df(spark, texts, ids).unionByName(docs_df(spark, texts[-1:] * 3, [None] * 3))
    kept = simhash.one_of_each(docs)
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(groups, key=str)
