"""The language of whole texts: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import byte_buffers, slices, with_text_columns

BUCKETS = 1 << 16
LONGEST = 3
#: The model is fitted on about so many texts of each language, whatever their length.
ROWS_PER_LANGUAGE = 1500
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every letter's code point, and 0 for all that isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams up to LONGEST, and the text of each.

    A run of characters that aren't letters counts as one word boundary.
    """
    data, offsets = byte_buffers(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]  # in characters
    codes = _letters()[codes]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(begins))
    keep = codes > 0
    keep[1:] |= keep[:-1] & (text[1:] == text[:-1])
    codes, text = codes[keep], text[keep]
    found, owners = [], []
    total = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        total = total[: len(codes) - n + 1] + (codes[n - 1 :] + np.uint32(n)) * MULTIPLIERS[n - 1]
        own = text[: len(total)]
        whole = own == text[n - 1 :]
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x27D4EB2F)
        found.append((mixed >> np.uint32(16))[whole])
        owners.append(own[whole])
    return np.concatenate(found), np.concatenate(owners)


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From batches of text and lang: one row per language with how often each bucket occurs."""
    counts = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in slices(batches):
        bucket, text = grams(batch.column("text"))
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            counts[lang] += np.bincount(bucket[(langs == lang)[text]], minlength=BUCKETS)
    for lang, found in counts.items():
        if found.any():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [found.tobytes()]})


def log_chances(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of each bucket by language; all languages are equally likely beforehand."""
    return np.log((counts + 0.1) / (counts + 0.1).sum(0)).astype(np.float32)


def scores(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """The probability of each language, and zeros for texts without letters."""
    bucket, text = grams(texts)
    logs = np.stack([np.bincount(text, weights=model[:, i][bucket], minlength=len(texts)) for i in range(model.shape[1])], 1)
    odds = np.exp(logs - logs.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True) * (np.bincount(text, minlength=len(texts)) > 0)[:, None]


def train(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities from examples (text, lang, key).

    Every labelled language with a letter in its texts is learned. Each gives about
    ROWS_PER_LANGUAGE texts, picked by a hash of key. Tasks count their n-grams, so the
    driver receives one row of BUCKETS counts for each language and no texts. The
    model takes 256 KB a language.
    """
    known = examples.where("lang is not null")
    sizes = dict(sorted(tuple(r) for r in known.groupBy("lang").count().collect()))
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, ROWS_PER_LANGUAGE / n))])
    picked = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    sample = picked.select("text", "lang").repartition("lang")
    rows = sorted(sample.mapInArrow(gram_counts, "lang string, counts binary").collect())
    if not rows:
        return [], np.zeros((BUCKETS, 0), np.float32)
    return [r.lang for r in rows], log_chances(np.stack([np.frombuffer(r.counts, np.int64) for r in rows], 1))


def with_language(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """docs with lang_pred and score, the probability of that language.

    `und` with score 0 if the text is null, has no letter, or nothing was learned.
    """
    names, logs = model

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not names:
            return {"lang_pred": pa.array(["und"] * batch.num_rows), "score": pa.array(np.zeros(batch.num_rows))}
        chances = scores(batch.column(text), logs)
        best = chances.argmax(1)
        top = chances[np.arange(len(best)), best]
        return {"lang_pred": pa.array([names[i] if p > 0 else "und" for i, p in zip(best, top)]), "score": pa.array(top)}

    return with_text_columns(docs, "lang_pred string, score double", compute, text)
