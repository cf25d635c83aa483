"""Passages of evaluation items inside training texts, found by winnowing.

A window is 10 consecutive words of an item, or all words of a shorter item. Its
fingerprint is the smallest hash of 5 consecutive words in it. Equal windows have
equal fingerprints, so a join on fingerprints misses no shared window. The words
of joined windows are then compared, and hits that overlap grow into one passage.

Texts are scanned once. Only windows whose fingerprint may belong to an item leave
the scan: a bitmap of fixed size tells, whatever the number of items. The exact
join decides.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import stored
from loglens.llm.words import ALNUM, RunningHash, Words, byte_buffers, find_words, sliding_min, with_text_columns

WINDOW = 10
GRAM = 5
BITMAP_BITS = 24
MARKS = "array<struct<fingerprint: long, first: int, words: string>>"


def winnow(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and fingerprints of all windows of `size` words; none spans two texts."""
    gram = min(GRAM, size)
    at = np.arange(max(0, len(words.start) - gram + 1))
    least = sliding_min(RunningHash(words.hashes()).of(at, at + gram), size - gram + 1)
    text = words.text_of_word()
    first = np.flatnonzero(text[: len(least)] == text[size - 1 :][: len(least)])
    return first, least[first]


def _marks(words: Words, found: list[tuple[int, np.ndarray, np.ndarray]]) -> list[list[tuple[int, int, str]]]:
    """Per text, the windows found: fingerprint, first word and words."""
    spaced = words.spaced()
    data, text = spaced.data.tobytes(), words.text_of_word()
    out: list[list[tuple[int, int, str]]] = [[] for _ in words.counts]
    for size, first, prints in found:
        places = zip(text[first].tolist(), (first - words.first[text[first]]).tolist(), prints.view(np.int64).tolist(), spaced.start[first].tolist(), spaced.end[first + size - 1].tolist())
        for row, word, value, a, b in places:
            out[row].append((value, word, data[a:b].decode()))
    return out


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: fingerprint, words, size, and the ids of the items that hold them."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = find_words(batch.column("text"), ALNUM, fold=True)
        counts, found = words.counts, []
        for size in {window, *counts[(counts > 0) & (counts < window)].tolist()}:
            first, prints = winnow(words, size)
            own = counts[words.text_of_word()[first]]
            fits = own >= window if size == window else own == size
            found.append((size, first[fits], prints[fits]))
        return {"marks": pa.array(_marks(words, found), pa.list_(pa.struct([("fingerprint", pa.int64()), ("first", pa.int32()), ("words", pa.string())])))}

    marks = with_text_columns(items.select("item_id", "text"), f"marks {MARKS}", compute)
    return (
        marks.select("item_id", F.inline("marks"))
        .groupBy("fingerprint", "words")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("size", F.size(F.split("words", " ")))
    )


def fingerprint_bitmap(windows: DataFrame) -> np.ndarray:
    """2**BITMAP_BITS bits as bytes, set where the top bits of a fingerprint lead."""
    slot = F.shiftrightunsigned("fingerprint", 64 - BITMAP_BITS) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for part, bits in parts.collect():
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def mark_documents(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """docs without their text, but n_words, text_md5 and marks: windows that may be an item's.

    text_md5 is null for texts without such windows.
    """
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    bitmap = fingerprint_bitmap(windows)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = find_words(batch.column(text), ALNUM, fold=True)
        found = []
        for size in sizes:
            first, prints = winnow(words, size)
            slot = prints >> np.uint64(64 - BITMAP_BITS)
            known = (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
            found.append((size, first[known], prints[known]))
        data, offsets = byte_buffers(batch.column(text))
        marks = _marks(words, found) if any(len(f) for _, f, _ in found) else [[]] * batch.num_rows
        md5 = [hashlib.md5(data[a:b]).hexdigest() if m else None for m, a, b in zip(marks, offsets[:-1], offsets[1:])]
        return {"n_words": pa.array(words.counts, pa.int64()), "text_md5": pa.array(md5, pa.string()), "marks": pa.array(marks, pa.list_(pa.struct([("fingerprint", pa.int64()), ("first", pa.int32()), ("words", pa.string())])))}

    return with_text_columns(docs, f"n_words long, text_md5 string, marks {MARKS}", compute, text).drop(text)


def passages(marked: DataFrame, windows: DataFrame) -> DataFrame:
    """Per text with a hit: text_md5, n_hit words in hits, and the sorted ids of the items hit."""
    marks = marked.where("text_md5 is not null").select("text_md5", F.inline("marks")).distinct()
    hits = marks.join(windows, ["fingerprint", "words"])
    per_text = hits.groupBy("text_md5").agg(F.collect_set(F.struct("first", "size")).alias("spans"), F.collect_set("items").alias("items"))
    union = """aggregate(sort_array(spans), struct(0 AS stop, 0L AS total), (a, x) -> struct(
        greatest(a.stop, x.first + x.size) AS stop,
        a.total + greatest(0, x.first + x.size - greatest(a.stop, x.first)) AS total), a -> a.total)"""
    return per_text.select("text_md5", F.expr(union).alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (sorted ids as strings).

    n_hit counts the words inside any window that an item holds. Null, empty and
    wordless texts have no hits, and such items match nothing. Repeated rows
    stay; items that share an id count once, and an item without an id is hit but
    not listed. Other columns are not read.
    """
    windows = stored(item_windows(benchmark), "benchmark-windows")
    marked = stored(mark_documents(docs.select("doc_id", "text"), windows), "benchmark-marks")
    clean = marked.where("text_md5 is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    found = marked.where("text_md5 is not null").join(passages(marked, windows), "text_md5", "left")
    return clean.union(found.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))))


def without_benchmarks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the texts that hold a window of a benchmark item. Null and empty texts stay."""
    windows = stored(item_windows(benchmark), "benchmark-windows")
    marked = stored(mark_documents(docs.select("text"), windows), "benchmark-marks")
    leaks = passages(marked, windows).select(F.col("text_md5").alias("leaked_md5"))
    return docs.join(leaks, F.md5(docs.text) == leaks.leaked_md5, "left_anti")
