from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from llm.corpus import docs_df

from loglens.llm import toxicity


def made_up(seed: int, n: int) -> tuple[list[str], list[int]]:
    """Texts of random words; the toxic ones hold one or two of five made-up insults."""
    rng = random.Random(seed)
    texts, toxic = [], []
    for i in range(n):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 120))]
        toxic.append(int(i % 4 == 0))
        for _ in range(rng.choice([1, 2]) * toxic[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(["Zorkel", "blunf", "grimpo", "snarvel", "quizbat"]))
        texts.append(" ".join(words))
    return texts, toxic


def test_learns_made_up_insults(spark):
    texts, toxic = made_up(1, 800)
    labels = spark.createDataFrame([*enumerate(toxic), (0, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    network = toxicity.train(docs_df(spark, texts), labels)
    texts, toxic = made_up(2, 400)
    rows = toxicity.with_toxicity(docs_df(spark, [*texts, None, "", "zorkel"]).withColumnRenamed("lang", "toxicity"), network).orderBy("doc_id").collect()
    scores = [r.toxicity for r in rows]
    assert all(0 <= s <= 1 for s in scores)
    right = [(s >= 0.5) == bool(t) for s, t in zip(scores, toxic)]
    assert np.mean(right) > 0.95
    assert [s >= 0.5 for s in scores[400:]] == [False, False, True]


def test_learns_from_long_texts(spark):
    """Every example has 5,000 words, and the toxic ones one or two insults among them."""
    texts, toxic = made_up(4, 600)
    texts = [" ".join([t] + [f"w{i % 500}" for i in range(5000)]) for t in texts]
    network = toxicity.train(docs_df(spark, texts), spark.createDataFrame([*enumerate(toxic)], "doc_id long, toxic int"))
    texts, toxic = made_up(5, 100)
    rows = toxicity.with_toxicity(docs_df(spark, texts), network).orderBy("doc_id").collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(t) for r, t in zip(rows, toxic)]) > 0.9


class Recorder:
    """Keeps gradients instead of taking steps."""

    def __init__(self):
        self.found = {}

    def step(self, weights, change, rows=None):
        full = np.zeros_like(weights)
        np.add.at(full, slice(None) if rows is None else rows, change)
        self.found[id(weights)] = (weights, full)


def test_gradients_equal_measured_slopes():
    texts, toxic = made_up(3, 40)
    texts, toxic = toxicity.hashed(pa.array([*texts, "one", ""])), np.array([*toxic, 1, 0], float)
    network = toxicity.new_network(texts, toxic, np.random.default_rng(0))
    loss = lambda: float(np.mean(np.logaddexp(0, np.where(toxic > 0, -1, 1) * network.logits(texts).astype(float))))
    seen = Recorder()
    toxicity.descend(network, texts, toxic, np.ones(len(toxic)), seen)
    checked = 0
    for weights, slope in seen.found.values():
        if weights is network.output:
            slope = slope - 1e-4 * network.output  # the penalty on large weights
        for at in np.argsort(-np.abs(slope), axis=None)[:3]:
            at = np.unravel_index(at, slope.shape)
            before, ends = weights[at], []
            for move in (0.002, -0.002):
                weights[at] = before + move
                ends.append(loss())
            weights[at] = before
            assert (ends[0] - ends[1]) / 0.004 == pytest.approx(slope[at], rel=0.1, abs=1e-4)
            checked += 1
    assert checked > 20


def test_no_labels_and_one_class(spark):
    docs = docs_df(spark, ["a b", None, "c"])
    for rows in ([], [(0, 0), (2, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        found = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).collect()
        assert len(found) == 3 and all(r.toxicity < 0.5 for r in found)
