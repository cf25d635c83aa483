"""Licence notices in whole texts, found by ordered signature rules.

The rules are regular expressions over a text's words (license_rules.txt). Each has
a keyword, so a text is only searched for the few licences whose keywords it holds.
A detection inside a longer one, or equal to one of an upper rule, is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from importlib.resources import files
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.words import FOLD, with_text_columns

LOWER = {i: int(c) for i, c in enumerate(FOLD)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The first rules in the table. Their detections are never dropped.
PLAIN_RULES = 3


@dataclass(frozen=True)
class Detection:
    first: int  # word, from 0
    stop: int
    rule: int
    label: str


@cache
def rules() -> dict[str, list[tuple[int, str, re.Pattern[str]]]]:
    """By keyword: the rules' places in the table, labels and patterns."""
    found = defaultdict(list)
    lines = files("loglens.llm").joinpath("license_rules.txt").read_text("utf-8").splitlines()
    for i, line in enumerate(x for x in lines if x and x[0] != "#"):
        label, keyword, pattern = line.split(" | ", 2)
        found[keyword].append((i, label, re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])")))
    return dict(found)


def detections(words: list[str]) -> list[Detection]:
    """All places where a rule matches, but for those that another one covers."""
    table = rules()
    keywords = table.keys() & set(words)
    if not keywords:
        return []
    text = " ".join(words)
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    found = []
    for keyword in keywords:
        for rule, label, pattern in table[keyword]:
            for match in pattern.finditer(text):
                first = bisect_left(starts, match.start())
                found.append(Detection(first, first + match[0].count(" ") + 1, rule, label))
    return uncovered(found)


def uncovered(found: list[Detection]) -> list[Detection]:
    """Without detections inside another, or equal to one of an upper rule; in text order."""
    kept, reach = [], -1
    for x in sorted(found, key=lambda x: (x.first, -x.stop, x.rule)):
        if x.stop > reach or x.rule < PLAIN_RULES:
            kept.append(x)
        reach = max(reach, x.stop)
    return kept


def summary(text: str | None) -> dict[str, object]:
    words = WORD.findall((text or "").translate(LOWER))
    found = detections(words)
    plain = [x for x in found if x.rule < PLAIN_RULES]
    return {
        "n_words": len(words),
        "n_plain": len(plain),
        "first_word": min((x.first for x in plain), default=None),
        "last_word": max((x.first for x in plain), default=None),
        "plain_labels": sorted({x.label for x in plain}),
        "labels": sorted({x.label for x in found}),
        "certainty": max((1 - 0.7 ** (x.stop - x.first) for x in found), default=0.0),
    }


SUMMARY = "n_words long, n_plain long, first_word long, last_word long, plain_labels array<string>, labels array<string>, certainty double"


def with_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the licences that each whole text names.

    Adds n_words; for the three plain phrases at the top of the table the number
    of places, the smallest and largest start (in words, null without any) and
    their labels; labels, all licences found; and certainty, which grows with the
    longest wording found. Null, empty and wordless texts have none of them.
    """
    names = [column.split()[0] for column in SUMMARY.split(", ")]

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [summary(t) for t in batch.column(text).to_pylist()]
        kinds = {"certainty": pa.float64()} | dict.fromkeys(("plain_labels", "labels"), pa.list_(pa.string()))
        return {n: pa.array([f[n] for f in found], kinds.get(n, pa.int64())) for n in names}

    return with_text_columns(docs, SUMMARY, compute, text)
