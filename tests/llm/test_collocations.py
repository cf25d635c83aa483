from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from llm.corpus import docs_df

from loglens.llm.benchmarks import fingerprint_bitmap
from loglens.llm.collocations import collocations, frequent_codes, named_phrases
from loglens.llm.storage import stored


def brute_force(texts: list[str | None], langs: list[str | None], longest: int, least: int, covered: int, most: int) -> list[tuple]:
    found = []
    for lang in {x or "und" for x in langs}:
        count: Counter[tuple[str, ...]] = Counter()
        for text, own in zip(texts, langs):
            if (own or "und") == lang:
                lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\n-\r]", lower):
                    w = re.findall(r"[^ \t]+", piece)
                    count.update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
        n = sum(c for p, c in count.items() if len(p) == 1)
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            around = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= covered * a for b in around):
                score, cut = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((" ".join(p), a, count[p[:cut]], count[p[cut:]], n, score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        found += [(lang, i, *r) for i, r in enumerate(rows[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize(("longest", "least", "covered", "most"), [(5, 4, 100, 2000), (3, 2, 60, 7)])
def test_equals_brute_force(spark, longest, least, covered, most):
    """Made-up phrases of several lengths among random words, with odd white space and punctuation."""
    rng = random.Random(longest)
    known = ["New York", "as far as I", "éa ßb c d e f g", "to be or", "x x x"]
    texts: list[str | None] = [None, "", " \t\n ", "one", ". , !", "x " * 60, "  nbsp in word"]
    while len(texts) < 150:
        parts = [rng.choice([*known, *"abcdefgh"]) for _ in range(rng.randrange(1, 30))]
        texts.append("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for p in parts))
    texts += texts[-5:]
    langs = [rng.choice(["en", "en", "fr", None, "und"]) for _ in texts]
    docs = docs_df(spark, texts, langs=langs).withColumnRenamed("source", "prefix").repartition(3)
    got = collocations(docs, longest, least, covered, most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(texts, langs, longest, least, covered, most)


def test_empty_table_and_a_very_long_text(spark):
    assert collocations(docs_df(spark, [])).collect() == []
    got = collocations(docs_df(spark, ["a b. " * 200_000])).collect()
    assert [tuple(r)[1:] for r in got] == [(1, "a b", 200_000, 200_000, 200_000, 400_000, 2000)]


def test_a_phrase_is_read_about_once_however_many_tasks_meet_it(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(30)}" for _ in range(60)) for _ in range(400)]
    docs = docs_df(spark, texts).select("text", "lang").repartition(40)
    frequent = stored(frequent_codes(docs, [], 100), "frequent-words")
    assert frequent.count() == 30
    named = named_phrases(docs, frequent, [fingerprint_bitmap(frequent)]).where("fingerprint is not null")
    assert named.select("next").distinct().count() == 30
    assert named.count() <= 60
