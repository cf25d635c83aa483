"""The corpus queries over a small folder of tables, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from llm.corpus import docs_df, odd_texts, terms, words

from loglens.llm import queries as Q

NOTICES = [
    "released under the MIT license, under the mit-license",
    "Apache License, Version 2.0; see cc by nc. CC-BY-NC 4.0",
    "nothing to see under the mitten license",
]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Documents with shared passages, copies, notices and empty rows, and items cut from them."""
    path = tempfile.mkdtemp(prefix="corpus-", dir=scratch)
    texts = odd_texts(11, 150) + NOTICES + ["word " * 40_000, " ".join(f"r{i % 9000}" for i in range(40_000))]
    ids = [3 * i + 1 for i in range(len(texts))]
    docs_df(spark, texts, ids, sources=[("abc"[i % 3] if i % 7 else None) for i in ids]).repartition(3).write.parquet(f"{path}/documents.parquet")
    long = [terms(t) for t in texts if len(terms(t)) > 20]
    items = [(f"q{i}", " ".join(long[3 * i][4 : 4 + n])) for i, n in enumerate([10, 14, 3, 1, 12, 9])]
    items += [("q5b", items[0][1].upper()), ("none", None), ("empty", ""), ("new", "never seen " * 8)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df) -> dict[int, tuple]:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_benchmark_passages(spark, folder, texts):
    items = {r.item_id: terms(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    windows = defaultdict(set)
    for item, own in items.items():
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[i : i + size])].add(item)
    sizes, want = {len(w) for w in windows}, {}
    for doc, text in texts.items():
        own, hit, found = terms(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if held := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= held
        want[doc] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert by_id(Q.benchmark_passages(spark, folder)) == want
    assert 0 < sum(w[-1] for w in want.values()) < len(want)


def test_repeated_passages(spark, folder, texts):
    places = Counter(tuple(own[i : i + 35]) for own in map(words, texts.values()) for i in range(len(own) - 34))
    want = {}
    for doc, text in texts.items():
        own, gone = words(text), set()
        for i in range(len(own) - 34):
            if places[tuple(own[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[doc] = (len(own), len(gone), sha(" ".join(w for i, w in enumerate(own) if i not in gone)))
    assert by_id(Q.repeated_passages(spark, folder)) == want


def test_simhash_near_duplicates(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        own = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = [(hashes >> np.uint64(b) & np.uint64(1)).sum() * 2 > len(hashes) for b in range(64)]
        prints[doc] = sum(1 << b for b, one in enumerate(ones) if one)
    root = {doc: doc for doc in prints}
    for _ in range(10):
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert by_id(Q.simhash_near_duplicates(spark, folder)) == {doc: (f"{value:016x}", root[doc]) for doc, value in prints.items()}


def test_license_notices(spark, folder, texts):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    got = {r.doc_id: r for r in Q.license_notices(spark, folder).collect()}
    for doc, text in texts.items():
        own, r = terms(text), got[doc]
        at = {label: [i for i in range(len(own)) if own[i : i + len(p.split())] == p.split()] for label, p in phrases.items()}
        places = [i for found in at.values() for i in found]
        labels = sorted(label for label, found in at.items() if found)
        first = (min(places), max(places)) if places else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(own), len(places), *first, ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and r.labels.split(",") == sorted(set(r.labels.split(","))) and 0 <= r.score <= 1
    assert sum(r.n_base for r in got.values()) == 5


def test_document_quality(spark, folder, texts):
    got = {r.doc_id: r for r in Q.document_quality(spark, folder).collect()}
    for doc, text in texts.items():
        own, r = words(text), got[doc]
        lines = [line for line in (text or "").split("\n") if words(line)]
        grams = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        repeat = {i + k for i in range(len(own) - 4) if grams[tuple(own[i : i + 5])] > 1 for k in range(5)}
        base = (sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeat))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(own), *base)
        assert r.base_failed == (len(own) < 10 or 100 * len(repeat) > 20 * len(own)) and not (r.base_failed and r.kept)


def test_source_mixture(spark, folder, texts):
    """Targets by exact fractions; what is taken comes near them and repeats no document more than three times."""
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    size = Counter()
    for doc, text in texts.items():
        size[source[doc]] += len(words(text))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), Fraction(sum(size.values()))
    while over := {s for s in free if left * weight[s] / sum(weight[f] for f in free) > 3 * size[s]}:
        target |= {s: Fraction(3 * size[s]) for s in over}
        left, free = left - sum(target[s] for s in over), free - over
    target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    rows = Q.source_mixture(spark, folder).collect()
    taken = Counter()
    for r in rows:
        own = len(words(texts[r.doc_id]))
        assert (r.size, r.source_size) == (own, size[source[r.doc_id]]) and r.taken <= 3 * own
        assert r.target == pytest.approx(float(target[source[r.doc_id]]))
        taken[source[r.doc_id]] += r.taken
    assert len(rows) == len(texts) and all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 128 for s in order)
    assert sorted(Q.source_mixture(spark, folder).collect(), key=str) == sorted(rows, key=str)


def test_models_on_rows_held_out(spark, mid_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = Q.document_languages(spark, mid_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    known = [r.lang_pred == docs[r.doc_id].lang for r in rows if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert len(rows) == len(docs) and np.mean(known) > 0.95
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    rows = Q.document_toxicity(spark, mid_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in rows)
    known = [r.predicted == toxic[r.doc_id] for r in rows if r.held_out and toxic.get(r.doc_id) is not None]
    assert len(rows) == len(docs) and np.mean(known) > 0.95


def test_page_texts(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows = Q.page_texts(spark, small_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(r.page_id for r in pages.select("page_id").collect())
    assert all(r.n_chars == len(r.text) and r.text == r.text.strip() and not re.search(r"<(div|p|script)\b", r.text) for r in rows)


def test_hard_negatives(spark, small_dir):
    """Every list equals one from all exact scores."""
    rows = [r for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect() if r.label is not None and r.embedding is not None]
    rows = sorted((r for r in rows if all(x is not None and np.isfinite(x) for x in r.embedding)), key=lambda r: r.vec_id)
    ids = np.array([r.vec_id for r in rows])
    label = np.array([(r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label for r in rows])
    whole = np.floor(np.array([r.embedding for r in rows], float) * 256).astype(np.int64)
    want = set()
    for a in np.flatnonzero(ids % 100 == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[label[order] == label[a]][:5]:
            near = [n for n in order if label[n] != label[a] and 80 * score[p] <= 100 * score[n] <= 100 * score[p]]
            want |= {(ids[a], ids[p], i, ids[n], score[p], score[n]) for i, n in enumerate(near[:5], 1)}
    got = [tuple(r) for r in Q.hard_negatives(spark, small_dir).collect()]
    assert len(got) == len(want) > 0 and set(got) == want
