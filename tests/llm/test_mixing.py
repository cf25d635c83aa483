from __future__ import annotations

from collections import defaultdict

import pytest
from llm.corpus import docs_df, odd_texts, words

from loglens.llm import mixing


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(sizes)
    while True:
        rest = sum(sizes.values()) - sum(target.values())
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if rest * weight[s] / total > 3 * sizes[s]]
        if not full:
            return target | {s: rest * weight[s] / total for s in open_}
        target |= {s: 3.0 * sizes[s] for s in full}
        open_ -= set(full)


def sample(spark):
    texts = odd_texts(31, 400)
    names = ["b", "a", None, "é", "Z", "tiny", ""]
    sources = [names[min(i % 11, 5)] if t else names[i % 7] for i, t in enumerate(texts)]
    return texts, sources, docs_df(spark, texts, sources=sources)


def test_targets_sizes_and_takes(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "RUN_ROWS", 50)
    texts, sources, docs = sample(spark)
    got = mixing.taken_words(mixing.Mixture(docs.withColumnRenamed("lang", "size"))).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for text, source in zip(texts, sources):
        sizes[source] += len(words(text))
    want = plain_targets(sizes)
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        assert r.size == len(words(texts[r.doc_id])) and r.source_size == sizes[sources[r.doc_id]]
        assert r.target == pytest.approx(want[sources[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
    for source, words_taken in taken.items():
        assert abs(words_taken - want[source]) <= 16 * 3
    again = mixing.taken_words(mixing.Mixture(docs.repartition(7))).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}


def test_tiny_sources_meet_their_targets(spark):
    """Sources of less than a few blocks, beside a large one and alone."""
    take = lambda sizes: {r.size: (r.taken, r.target) for r in mixing.taken_words(mixing.Mixture(docs_df(spark, ["w " * n for n in sizes], sources=[f"s{i}" for i in range(len(sizes))]))).collect()}
    got = take([21, 130, 300, 20_000])
    assert [got[n] for n in (21, 130, 300)] == [(63, 63), (390, 390), (900, 900)]
    assert abs(got[20_000][0] - got[20_000][1]) <= mixing.BLOCK_WORDS / 2
    assert {n: taken for n, (taken, _) in take([40, 41, 42]).items()} == {40: 80, 41: 41, 42: 42}


def test_pieces_hold_whole_blocks_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 64)
    texts, _, docs = sample(spark)
    blocks = defaultdict(list)
    for r in mixing.Mixture(docs).pieces().collect():
        assert r.text.split(" ") == words(texts[r.doc_id])[r.first : r.first + r.n_words]
        blocks[r.source_no, r.slot].append((r.shard, r.block, r.n_words))
    short = {(s, b[0][1]) for (s, _), b in blocks.items() if sum(n for *_, n in b) != 16}
    assert len(short) <= 7 and len({s for s, _ in short}) == len(short)  # the last block of a source
    assert all(len({x[:2] for x in b}) == 1 for b in blocks.values())
    assert len({b[0][0] for b in blocks.values()}) > 5


def test_empty_tables_and_texts(spark):
    assert mixing.taken_words(mixing.Mixture(docs_df(spark, []))).collect() == []
    assert [r.taken for r in mixing.taken_words(mixing.Mixture(docs_df(spark, [None, " "]))).collect()] == [0, 0]


def test_slots_are_not_broadcast(spark):
    """Broadcasts hold sources and runs of documents, never the slots that explode makes."""
    plan = mixing.Mixture(docs_df(spark, ["a b c"] * 9)).pieces()._jdf.queryExecution().sparkPlan().toString()
    join = next(line for line in plan.splitlines() if "Join" in line)
    assert "SortMergeJoin" in join and "block" in join
