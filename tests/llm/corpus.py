"""Small made-up corpora with odd rows, and plain word splitting."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    """Words between spaces, tabs and line breaks."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def docs_df(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None, langs: list[str | None] | None = None, sources: list[str | None] | None = None) -> DataFrame:
    n = len(texts)
    rows = zip(ids or range(n), texts, langs or ["en"] * n, sources or ["s"] * n, [len(t or "") for t in texts])
    return spark.createDataFrame(list(rows), SCHEMA)


def odd_texts(seed: int, n: int = 60, vocabulary: int = 400) -> list[str | None]:
    """Random texts of a made-up vocabulary with copies, edits, shared passages and empty rows."""
    rng = random.Random(seed)
    lexicon = [f"{rng.choice('abcdefgé')}{rng.choice(['x', 'ß', 'Q'])}{i}" for i in range(vocabulary)]
    make = lambda k: [rng.choice(lexicon) for _ in range(k)]
    shared = make(50)
    out: list[str | None] = [None, "", " \t\n ", "one", "One", "!? ...", "same " * 90]
    while len(out) < n:
        text = make(rng.choice([3, 9, 34, 35, 36, 80, 200]))
        kind = rng.random()
        if kind < 0.3:
            at = rng.randrange(len(text) + 1)
            text[at:at] = shared[rng.randrange(12) : rng.randrange(30, 50)]
        out.append(rng.choice([" ", "  ", "\n"]).join(text))
        if kind > 0.7:
            out.append(out[-1])
        elif kind > 0.5:
            text[rng.randrange(len(text))] = "edited"
            out.append(" ".join(text))
    return out
