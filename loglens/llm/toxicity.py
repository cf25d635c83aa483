"""A convolutional classifier that scores whole texts for toxicity.

A word's vector joins two hashed embeddings: of the word and of its first letters,
so that unseen endings of a known stem still count. Filters one to three words wide
slide over the vectors. The strongest answer of each filter anywhere in the text
feeds a logistic output, so one insult counts in a text of any length.

Training is plain numpy on a bounded sample of labelled texts. One part of the
sample gives the embeddings a start: how much more often a word's texts are toxic
than chance. Another trains the whole network, and a third, unseen one sets a
threshold for each language. The language is told from common words of the text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.words import ALNUM, BYTE_CODES, RunningHash, find_words, with_text_columns

BUCKETS = 1 << 17
STEM_BYTES = 6
SIZE = 6  # of each of the two embeddings
FILTERS = 8  # of each width
WIDTHS = (1, 2, 3)
EPOCHS = 6
#: At most so many labelled texts are learned from, of any length, until they have SAMPLE_WORDS words together.
SAMPLE_ROWS = 12_000
SAMPLE_WORDS = 16_000_000

#: The most common words of the languages that have thresholds of their own.
COMMON_WORDS = {
    "de": "der die und das ist nicht mit von zu ein auf für im dem den sich",
    "en": "the of and to in is that for it with was be are this on by",
    "es": "el los las que y del por con una en su para como lo no es",
    "fr": "le les des et est dans une pour que qui sur pas au avec du elle",
}


@dataclass
class Texts:
    """Hashed words and stems of texts; first[i]:first[i + 1] are those of text i."""

    words: np.ndarray
    stems: np.ndarray
    first: np.ndarray

    def take(self, rows: np.ndarray) -> Texts:
        sizes = np.diff(self.first)[rows]
        at = np.repeat(self.first[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Texts(self.words[at], self.stems[at], np.concatenate([[0], np.cumsum(sizes)]))


def hashed(texts: pa.Array) -> Texts:
    words = find_words(texts, ALNUM, fold=True)
    running = RunningHash(BYTE_CODES[words.data])
    bucket = lambda end: (running.of(words.start, end) % np.uint64(BUCKETS)).astype(np.int32)
    return Texts(bucket(words.end), bucket(np.minimum(words.end, words.start + STEM_BYTES)), words.first)


def _language_buckets() -> np.ndarray:
    table = np.zeros(BUCKETS, np.uint8)
    for i, common in enumerate(COMMON_WORDS.values(), 1):
        table[hashed(pa.array([common])).words] = i
    return table


@dataclass
class Network:
    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]  # per width: (width * 2 * SIZE, FILTERS)
    offsets: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    languages: np.ndarray = field(default_factory=_language_buckets)
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    def vectors(self, texts: Texts) -> np.ndarray:
        return np.concatenate([self.words[texts.words], self.stems[texts.stems]], 1)

    def answers(self, x: np.ndarray, text: np.ndarray, width: int, filters: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Each filter's answer at each word, at least 0; beyond the end of a text all vectors are zero."""
        out = x @ filters[: 2 * SIZE] + offset
        for i in range(1, width):
            out[:-i] += (x[i:] @ filters[i * 2 * SIZE : (i + 1) * 2 * SIZE]) * (text[i:] == text[:-i])[:, None]
        return np.maximum(out, 0, out=out)

    def pooled(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Per text the strongest answers, the word vectors, and all answers."""
        x = self.vectors(texts)
        sizes = np.diff(texts.first)
        text = np.repeat(np.arange(len(sizes)), sizes)
        every = [self.answers(x, text, w, f, b) for w, f, b in zip(WIDTHS, self.filters, self.offsets)]
        top = np.zeros((len(sizes), len(WIDTHS) * FILTERS), np.float32)
        if len(x):
            top[sizes > 0] = np.concatenate([np.maximum.reduceat(e, texts.first[:-1][sizes > 0]) for e in every], 1)
        return top, x, every

    def logits(self, texts: Texts) -> np.ndarray:
        return self.pooled(texts)[0] @ self.output + self.bias[0]

    def language(self, texts: Texts) -> np.ndarray:
        """The number of the language whose common words are the most; 0 without any."""
        n = len(texts.first) - 1
        text = np.repeat(np.arange(n), np.diff(texts.first))
        counts = np.bincount(text * 8 + self.languages[texts.words], minlength=8 * n).reshape(n, 8)
        counts[:, 0] = 0
        return counts.argmax(1)

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds[self.language(texts)] - self.logits(texts), -30, 30)))


def surprise(buckets: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per bucket, how far its toxic texts exceed their expected number, in standard deviations."""
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    seen = text * BUCKETS + buckets
    seen.sort()
    seen = seen[np.append(True, seen[1:] != seen[:-1])[: len(seen)]]
    text, bucket = seen // BUCKETS, seen % BUCKETS
    n, hits = np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket, toxic[text], BUCKETS)
    expected = n * (toxic.sum() / max(1, len(toxic)))
    return np.clip((hits - expected) / np.sqrt(expected + 1), -2, 8) / 4


def new_network(texts: Texts, toxic: np.ndarray, rng: np.random.Generator) -> Network:
    """Small random weights, but that first filters answer to surprising words and stems."""
    words, stems = (rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32) for _ in range(2))
    words[:, 0] = surprise(texts.words, texts.first, toxic)
    stems[:, 0] = surprise(texts.stems, texts.first, toxic)
    filters = [rng.normal(0, 0.1, (w * 2 * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0 :: 2 * SIZE, :3] = [1, 0, 0.7]
        f[SIZE :: 2 * SIZE, :3] = [0, 1, 0.7]
    output = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
    return Network(words, stems, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS], output, np.full(1, -1, np.float32))


class Adagrad:
    def __init__(self, rate: float):
        self.rate, self.sums = rate, {}

    def step(self, weights: np.ndarray, change: np.ndarray, rows: np.ndarray | None = None) -> None:
        sums = self.sums.setdefault(id(weights), np.full_like(weights, 0.1))
        if rows is None:
            sums += change**2
            weights -= self.rate * change / np.sqrt(sums)
        else:
            rows, back = np.unique(rows, return_inverse=True)
            total = np.zeros((len(rows), weights.shape[1]), np.float32)
            np.add.at(total, back, change)
            sums[rows] += total**2
            weights[rows] -= self.rate * total / np.sqrt(sums[rows])


def descend(net: Network, texts: Texts, toxic: np.ndarray, weight: np.ndarray, steps: Adagrad) -> None:
    """One step down the gradient of the weighted log loss."""
    top, x, every = net.pooled(texts)
    error = ((1 / (1 + np.exp(-np.clip(top @ net.output + net.bias[0], -30, 30))) - toxic) * weight / weight.sum()).astype(np.float32)
    text = np.repeat(np.arange(len(toxic)), np.diff(texts.first))
    back = error[:, None] * net.output
    steps.step(net.output, top.T @ error + 1e-4 * net.output)
    steps.step(net.bias, error.sum(keepdims=True))
    at, moves = [], []
    for k, (width, filters, offset, answers) in enumerate(zip(WIDTHS, net.filters, net.offsets, every)):
        best = top[:, k * FILTERS : (k + 1) * FILTERS]
        word, which = np.nonzero((answers == best[text]) & (answers > 0))
        _, once = np.unique(text[word] * FILTERS + which, return_index=True)
        word, which = word[once], which[once]
        push = back[text[word], k * FILTERS + which][:, None]
        change = np.zeros_like(filters)
        for i in range(width):
            part = slice(i * 2 * SIZE, (i + 1) * 2 * SIZE)
            within = word + i < texts.first[text[word] + 1]
            here, own, strength = word[within] + i, which[within], push[within]
            np.add.at(change[part].T, own, strength * x[here])
            at.append(here)
            moves.append(strength * filters[part].T[own])
        steps.step(filters, change)
        steps.step(offset, np.bincount(which, push[:, 0], FILTERS).astype(np.float32))
    at, moves = np.concatenate(at), np.concatenate(moves)
    steps.step(net.words, moves[:, :SIZE], texts.words[at])
    steps.step(net.stems, moves[:, SIZE:], texts.stems[at])


def best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors, halfway between two texts."""
    order = np.argsort(-logits, kind="stable")
    ordered = logits[order]
    errors = toxic.sum() + np.concatenate([[0], np.cumsum(1 - 2 * toxic[order])])
    edges = np.concatenate([[ordered[0] + 1], (ordered[1:] + ordered[:-1]) / 2, [ordered[-1] - 1]])
    return float(np.median(edges[errors == errors.min()]))


def fit(texts: Texts, toxic: np.ndarray, seed: int = 0) -> Network:
    """A network for labelled texts; with one class only, its scores say little."""
    rng = np.random.default_rng(seed)
    part = rng.permutation(len(toxic)) % 20
    start, learn, check = (np.flatnonzero(m) for m in (part < 9, (part >= 9) & (part < 16), part >= 16))
    net = new_network(texts.take(start), toxic[start], rng)
    if not 0 < toxic[learn].sum() < len(learn) or not 0 < toxic[check].sum() < len(check):
        net.thresholds[:] = 0 if toxic.any() else 10
        return net
    weight = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    steps = Adagrad(0.05)
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            descend(net, texts.take(rows), toxic[rows], weight[rows], steps)
    logits, language = (np.concatenate(x) for x in zip(*((net.logits(t), net.language(t)) for t in (texts.take(r) for r in np.array_split(check, 1 + len(check) // 64)))))
    net.thresholds[:] = best_threshold(logits, toxic[check])
    for i in range(1, len(net.thresholds)):
        own = language == i
        if toxic[check][own].sum() >= 10:
            net.thresholds[i] = best_threshold(logits[own], toxic[check][own])
    return net


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn from docs (doc_id, text) and labels (doc_id, toxic).

    The labels are sampled before the join by a hash of their id, so at most
    SAMPLE_ROWS small rows are broadcast. One task learns from their texts, and the
    driver receives the weights only. An id with several labels counts as toxic if
    one of them says so.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = 0.97 * SAMPLE_ROWS / max(1, known.count())
    few = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(SAMPLE_ROWS)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = hashed(batch.column("text"))
        lists = [pa.LargeListArray.from_arrays(texts.first, pa.array(x)).cast(pa.list_(pa.int32())) for x in (texts.words, texts.stems)]
        return {"words": lists[0], "stems": lists[1]}

    joined = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("doc_id", "toxic", "text")
    found = with_text_columns(joined, "words array<int>, stems array<int>", compute).drop("text")
    in_order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("words"))  # a bounded sample, in one partition
    before = F.sum(F.size("words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    sample = found.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < SAMPLE_WORDS).drop("before")
    weights = sample.mapInArrow(_learn, "network binary").first()
    return pickle.loads(weights[0]) if weights else fit(hashed(pa.array([], pa.string())), np.zeros(0))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From all examples in order (toxic, words, stems): the network that fits them."""
    parts = [(b.column("toxic").to_numpy(), *(b.column(c).flatten().to_numpy() for c in ("words", "stems")), pc.list_value_length(b.column("words")).to_numpy()) for b in batches if b.num_rows]
    if parts:
        toxic, words, stems, sizes = (np.concatenate(x) for x in zip(*parts))
        network = fit(Texts(words, stems, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])), toxic.astype(float))
        yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(network)]})


def with_toxicity(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """docs with toxicity, from 0 to 1; from 0.5 on a text is likelier toxic. Null and empty texts score like texts without known words."""
    model = docs.sparkSession.sparkContext.broadcast(network)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"toxicity": pa.array(model.value.scores(hashed(batch.column(text))).astype(float))}

    return with_text_columns(docs, "toxicity double", compute, text)
