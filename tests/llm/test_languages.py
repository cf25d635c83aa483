from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from llm.corpus import docs_df

from loglens.llm import languages
from loglens.llm.queries import document_languages

#: Syllables of two made-up languages.
SOUNDS = {"aa": ["ka", "lo", "mi", "ßu", "re"], "bb": ["stra", "éno", "wix", "plo", "gné"]}


def sentence(rng: random.Random, lang: str) -> str:
    return " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(12))


def test_learns_two_languages_and_marks_texts_without_letters(spark):
    rng = random.Random(1)
    langs = [rng.choice(["aa", "bb"]) for _ in range(200)]
    docs = docs_df(spark, [sentence(rng, x) for x in langs] + ["", "lost"], langs=[*langs, "aa", None])
    model = languages.train(docs.selectExpr("text", "lang", "doc_id key"))
    asked = ["aa", "bb"] * 30
    texts = [sentence(rng, x).upper() for x in asked] + [None, "", "123 !?", "ka"]
    got = languages.with_language(docs_df(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [*asked, "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got)


def test_learns_a_language_that_has_only_long_texts(spark):
    rng = random.Random(2)
    texts = [sentence(rng, "aa") for _ in range(50)] + [" ".join(sentence(rng, "bb") for _ in range(600)) for _ in range(3)]
    assert min(map(len, texts[50:])) > 30_000
    model = languages.train(docs_df(spark, texts, langs=["aa"] * 50 + ["bb"] * 3).selectExpr("text", "lang", "doc_id key"))
    got = languages.with_language(docs_df(spark, [sentence(rng, "bb"), sentence(rng, "aa")]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["bb", "aa"]


def test_scores_equal_plain_naive_bayes():
    texts = ["Der Hund, der", "le chien", "xx"]
    bucket, text = languages.grams(pa.array(texts))
    counted = languages.gram_counts(iter([pa.RecordBatch.from_pydict({"text": texts[:2], "lang": ["de", "fr"]})]))
    model = languages.log_chances(np.stack([np.frombuffer(x["counts"][0].as_py(), np.int64) for x in counted], 1))
    plain = np.array([[model[b, k] for b in bucket[text == 0]] for k in (0, 1)], float).sum(1)
    want = np.exp(plain - plain.max())
    assert languages.scores(pa.array(texts), model)[0] == pytest.approx(want / want.sum())


def test_nothing_to_learn(spark):
    docs = docs_df(spark, ["a", None], langs=[None, None])
    model = languages.train(docs.selectExpr("text", "lang", "doc_id key"))
    assert [tuple(r) for r in languages.with_language(docs.select("text"), model).select("lang_pred", "score").collect()] == [("und", 0.0)] * 2


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    got = document_languages(spark, mid_dir).join(docs, "doc_id").where("held_out and length(text) > 40")
    right = [r.lang == r.lang_pred for r in got.collect()]
    assert sum(right) / len(right) > 0.97
