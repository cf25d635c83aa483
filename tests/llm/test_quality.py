from __future__ import annotations

import math
import random
import re
from collections import Counter

from llm.corpus import docs_df, odd_texts, words
from pyspark.sql import functions as F

from loglens.llm import quality


def counts(text):
    found, text = words(text), text or ""
    grams = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(grams)
    lines = [x for x in text.split("\n") if words(x)]
    repeated = len({j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 5)})
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated


def test_counts_match_brute_force(spark):
    texts = [*odd_texts(21, 60), "a b c d e\na b c d e\n\n \na b c d e\n x#y $1 %|<>", "Ünï cöde 𝒳 &amp; ** " * 9, "w " * 4, "p q r s t u p q r s t"]
    got = {r.doc_id: r for r in quality.judge(docs_df(spark, texts).withColumn("words", F.lit(1))).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)


def test_distance(spark):
    row = spark.range(1).select(*[quality.distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q))) for p, q in (([1.0, 0.0], [0.0, 1.0]), ([0.3, 0.7], [0.3, 0.7]), ([1.0, 0.0], [0.5, 0.5]))]).first()
    want = math.sqrt(0.5 * math.log2(4 / 3) + 0.25 * math.log2(2 / 3) + 0.25)
    assert [round(x, 9) for x in row] == [1, 0, round(want, 9)]


def test_drops_what_is_far_from_its_language(spark):
    """Made-up prose in two languages, and a long table of digits and signs."""
    prose = [" ".join(f"{w} wort{chr(97 + i % 26)}{chr(97 + j % 26)}" for j, w in enumerate(("der die und das ist mit von zu " * 4).split())) for i in range(30)]
    junk = " ".join(f"{i * 7919}|{i}|#" for i in range(100))
    docs = docs_df(spark, [*prose, junk, prose[0]], langs=["de"] * 31 + [None])
    kept = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert [i for i, k in kept.items() if not k] == [30]


def test_drops_texts_that_lack_the_common_words_of_their_language(spark):
    """Made-up English and French prose, a text of rare words only, and a French text marked as English."""
    rng = random.Random(4)
    rare = lambda: "".join(rng.choices("aeilnorst", k=7))
    prose = lambda lang, n: " ".join(rng.choice(quality.COMMON_WORDS[lang].split()) if rng.random() < 0.2 else rare() for _ in range(n))
    good = [(prose(lang, rng.choice([150, 200, 250])), lang) for lang in ("en", "fr") for _ in range(40)]
    bad = [(" ".join(rare() for _ in range(200)), "en"), (prose("fr", 200), "en"), (" ".join(rare() for _ in range(3000)), "fr")]
    texts, langs = zip(*good, *bad)
    kept = {r.doc_id: r.kept for r in quality.judge(docs_df(spark, list(texts), langs=list(langs))).collect()}
    assert not any(kept[i] for i in range(80, 83))
    assert sum(kept[i] for i in range(80)) >= 78


def test_empty_table(spark):
    assert quality.judge(docs_df(spark, [])).collect() == []
