from __future__ import annotations

import random

from llm.corpus import docs_df, odd_texts, terms
from pyspark.sql import functions as F

from loglens.llm import benchmarks


def brute_force(texts, items):
    windows = {}
    for item, text in items:
        found = terms(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1) if found else ():
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    for text in texts:
        found, hit, ids = terms(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if at := windows.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    ids |= at
        yield len(found), len(hit), sorted(str(i) for i in ids if i is not None)


def sample():
    rng = random.Random(3)
    texts = odd_texts(11, 80)
    items = [(1, None), (2, ""), (3, "same SAME"), (4, "one"), (None, "x11 !"), (12, "same same")]
    for i, text in enumerate(t for t in texts if t and len(terms(t)) > 12):
        found = terms(text)
        at, size = rng.randrange(len(found) - 2), rng.choice([3, 9, 10, 11, 25])
        items.append((20 + i % 9, "-".join(found[at : at + size]).upper().replace("SS", "ß").replace("É", "é")))
    return texts, items


def test_hits_match_brute_force(spark):
    texts, items = sample()
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("first", F.lit(0))
    got = {r.doc_id: r for r in benchmarks.contamination(docs_df(spark, texts).repartition(4), benchmark).collect()}
    want = list(brute_force(texts, items))
    assert sum(h > 0 for _, h, _ in want) > 20
    assert [(got[i].n_words, got[i].n_hit, got[i].items) for i in range(len(texts))] == want


def test_clean_documents_stay(spark):
    texts, items = sample()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = docs_df(spark, texts)
    kept = benchmarks.without_benchmarks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in enumerate(brute_force(texts, items)) if not hit}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmarks.contamination(docs_df(spark, ["a b"]), empty).collect()] == [(0, 2, 0, [])]
    assert benchmarks.contamination(docs_df(spark, []), empty).collect() == []
