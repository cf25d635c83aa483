"""Phrases whose words stand together more often than chance, by the stripes pattern.

A stripe belongs to a prefix and counts the words that follow it. The elements of all
stripes answer everything: they are the phrases that extend the prefix, the stripe of
the empty prefix holds the words, and the largest element tells whether a longer phrase
stands for the prefix.

Phrases grow by one word a pass, and one is counted only if its words without the last,
and without the first, were frequent before. These passes send 64-bit hashes, not words,
and keep for each phrase the mark of one text that holds it. A last pass reads the words
of a frequent phrase only in texts of that mark, so each phrase is sent about once,
however many tasks meet it. Bitmaps of fixed size keep what was frequent. Where they err,
a rare phrase is read as well, and dropped since it has no count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.benchmarks import BITMAP_BITS, fingerprint_bitmap
from loglens.llm.storage import stored
from loglens.llm.words import SOLID, RunningHash, byte_buffers, find_words, mix, slices

LONGEST = 5
LEAST_COUNT = 100
#: Bytes of text worked on at once. Positions and hashes of their words take many times as much.
TEXT_BYTES = 512 << 10
#: Hashes of phrases that a task gathers before it counts them.
GATHERED = 4 << 20
#: Texts have marks of this many bits.
MARK_BITS = 16
#: No phrase goes across one of these; the last four are line breaks.
SEPARATORS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))


def strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given byte ranges of UTF-8 data."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    held = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(held)]).cast(pa.string())


def in_bitmap(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


class Phrases:
    """The phrases of a batch (text, lang)."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = find_words(batch.column("text"), SOLID & ~SEPARATORS, fold=True)
        data, _ = byte_buffers(batch.column("text"))
        text = self.words.text_of_word()
        self.piece = text + np.concatenate([[0], np.cumsum(SEPARATORS[data])])[self.words.start]
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy()[text]
        self.seeds = np.array([int.from_bytes(hashlib.md5(x.encode()).digest()[:8]) for x in self.langs.to_pylist()], np.uint64)
        self.running = RunningHash(self.words.hashes())
        marks = self.running.of(self.words.first[:-1], self.words.first[1:]) >> np.uint64(64 - MARK_BITS)
        self.mark = marks.astype(np.uint16)[text]

    def codes(self, first: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the language and `size` words from each first one on."""
        return mix(self.running.of(first, first + size) ^ self.seeds[self.lang[first]])

    def frequent(self, bitmaps: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For 1, 2, ... words, the first words of phrases that may be frequent.

        Bitmaps hold the codes of frequent phrases by size. One size more than they
        cover is given: phrases whose parts may all be frequent.
        """
        first = np.arange(len(self.piece))
        for size, bitmap in enumerate([*bitmaps, None], 1):
            if size > 1:
                known = np.zeros(len(self.piece) + 1, bool)
                known[first] = True
                first = first[known[first + 1]]
                first = first[self.piece[first] == self.piece[first + size - 1]]
            if bitmap is not None:
                first = first[in_bitmap(bitmap, self.codes(first, size))]
            yield first

    def named(self, bitmaps: list[np.ndarray], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Phrases to read in these texts: fingerprint, lang, prefix, next, size and n.

        Each lang also gets a row without fingerprint and name, whose n is its number of words.
        """
        spaced = self.words.spaced()
        for size, first in enumerate(self.frequent(bitmaps), 1):
            codes = self.codes(first, size)
            mark = self.mark[first].astype(np.uint64) << np.uint64(64 - MARK_BITS)
            here = in_bitmap(wanted, codes ^ mark) & in_bitmap(wanted, (codes << np.uint64(BITMAP_BITS)) ^ mark)
            codes, one = np.unique(codes[here], return_index=True)
            first = first[here][one]
            begin, last = spaced.start[first], first + size - 1
            prefix = strings(spaced.data, begin, spaced.end[last - 1] if size > 1 else begin)
            following = strings(spaced.data, spaced.start[last], spaced.end[last])
            yield _elements(pa.array(codes.view(np.int64)), self.langs.take(pa.array(self.lang[first])), prefix, following, size, np.zeros(len(first)))
        nothing = pa.array([""] * len(self.langs))
        n_words = np.bincount(self.lang, minlength=len(self.langs))
        yield _elements(pa.nulls(len(self.langs), pa.int64()), self.langs, nothing, nothing, 0, n_words)


def _elements(fingerprint: pa.Array, lang: pa.Array, prefix: pa.Array, following: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
    sizes = pa.array(np.full(len(n), size, np.int32))
    return pa.RecordBatch.from_arrays([fingerprint, lang, prefix, following, sizes, pa.array(n.astype(np.int64))], names=["fingerprint", "lang", "prefix", "next", "size", "n"])


def frequent_codes(texts: DataFrame, bitmaps: list[np.ndarray], least: int) -> DataFrame:
    """Phrases with one word more than the bitmaps cover that stand `least` times or more.

    Columns: fingerprint (their code), n, and mark, that of a text that holds the phrase.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        marks: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            code, one, n = np.unique(np.concatenate(gathered), return_index=True, return_counts=True)
            mark = np.concatenate(marks)[one].astype(np.int64)
            gathered.clear()
            marks.clear()
            return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n, pa.int64()), pa.array(mark)], names=["fingerprint", "n", "mark"])

        for batch in slices(batches, most=TEXT_BYTES):
            phrases = Phrases(batch)
            *_, first = phrases.frequent(bitmaps)
            gathered.append(phrases.codes(first, len(bitmaps) + 1))
            marks.append(phrases.mark[first])
            if sum(map(len, gathered)) >= GATHERED:
                yield counted()
        if gathered:
            yield counted()

    parts = texts.mapInArrow(count, "fingerprint long, n long, mark long")
    return parts.groupBy("fingerprint").agg(F.sum("n").alias("n"), F.min("mark").alias("mark")).where(F.col("n") >= least)


def named_phrases(texts: DataFrame, frequent: DataFrame, bitmaps: list[np.ndarray]) -> DataFrame:
    """The words of frequent phrases, each read in texts of its mark, and each lang's number of words."""
    mark = F.shiftleft("mark", 64 - MARK_BITS)
    codes = [F.col("fingerprint"), F.shiftleft("fingerprint", BITMAP_BITS)]
    wanted = fingerprint_bitmap(frequent.select(F.explode(F.array(*(c.bitwiseXOR(mark) for c in codes))).alias("fingerprint")))
    sent = texts.sparkSession.sparkContext.broadcast((bitmaps, wanted))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=TEXT_BYTES):
            yield from Phrases(batch).named(*sent.value)

    return texts.mapInArrow(name, "fingerprint long, lang string, prefix string, next string, size int, n long")


def merged_stripes(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Elements of the stripes that count `least` or more, and the number of words of each lang under no name."""
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).where("text is not null")
    bitmaps: list[np.ndarray] = []
    counts: list[DataFrame] = []
    while len(counts) < longest and all(b.any() for b in bitmaps):
        counts.append(stored(frequent_codes(texts, bitmaps, least), "frequent-phrases"))
        if len(counts) < longest:
            bitmaps.append(fingerprint_bitmap(counts[-1]))
    frequent = reduce(DataFrame.union, counts)
    named = stored(named_phrases(texts, frequent, bitmaps), "phrase-names")
    element = ["lang", "prefix", "next", "size"]
    elements = named.where("fingerprint is not null").select("fingerprint", *element).distinct().join(frequent, "fingerprint")
    totals = named.where("fingerprint is null").groupBy(*element).agg(F.sum("n").alias("n"))
    return elements.select(*element, "n").union(totals)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, covered: int = 100, most: int = 2000) -> DataFrame:
    """The `most` best phrases of two to `longest` words in each lang, ranked.

    docs has text and lang; a null lang counts as `und`. Words are lower-cased (A-Z)
    and end at spaces and tabs; phrases don't go across punctuation marks or lines. A
    phrase that stands a times is cut where its score is lowest: 1000 * a * n over
    l * r, with n words in all, and l and r places of the parts. It is left out if a
    phrase of more words around it stands at least `covered` percent as often. Columns:
    lang, rank, phrase, a, l, r, n, score. Null, empty and wordless texts add nothing,
    and repeated rows count each time. Other columns are not read.
    """
    elements = stored(merged_stripes(docs, longest, least), "stripes")
    totals = elements.where("size = 0").select("lang", F.col("n").alias("total"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    phrases = elements.where("size > 0").select("lang", "prefix", phrase.alias("phrase"), "size", "n")
    several = phrases.where("size > 1")
    # Of all phrases around one, those with a single word more stand most often.
    after = several.select("lang", F.col("prefix").alias("phrase"), "n")
    before = several.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "n")
    longer = after.union(before).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    open_ones = several.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * n")

    cuts = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    parts = open_ones.select("lang", "phrase", F.col("n").alias("a"), cuts).selectExpr(
        "*", "substring_index(phrase, ' ', cut) AS first", "substring(phrase, length(substring_index(phrase, ' ', cut)) + 2) AS rest"
    )
    counts = phrases.select("lang", "phrase", "n")
    parts = parts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = "CAST(1000 * a AS DECIMAL(19, 0)) * CAST(total AS DECIMAL(18, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"
    scored = parts.withColumn("score", F.expr(exact))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("at.a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "at.a", "at.l", "at.r", F.col("at.total").alias("n"), "at.score")
