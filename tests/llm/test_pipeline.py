from __future__ import annotations

import corpus_pipeline
from llm.corpus import docs_df


def test_every_stage_keeps_the_columns_and_most_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, mid_dir), name)
        assert after.columns == docs.columns
        assert 0.6 * before < after.count() <= before, name
        docs, before = after, after.count()
    mixture = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert {"doc_id", "shard", "slot", "text"} <= set(mixture.columns) and mixture.count() > before


def test_odd_rows_pass_through_all_stages(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_extra_columns_pass_through_and_empty_tables_are_accepted(spark, small_dir):
    """Columns named like those that the operators use themselves."""
    names = ["text_md5", "repeated_ranges", "n_words", "n_removed", "kept_md5", "toxicity", "simhash", "marks", "others", "end"]
    texts = ["A short text about nothing much.", "A short text about nothing much.", None, "", "Quite another one, of some other words."]
    docs = docs_df(spark, texts).selectExpr("*", *[f"concat('{n}', doc_id) AS {n}" for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, small_dir)
        assert got.columns == docs.columns
        rows = got.collect()
        assert {r.text for r in rows} >= {texts[0], texts[4]}, name
        assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name
        assert stage(spark, docs.limit(0), small_dir).collect() == []
    assert corpus_pipeline.mixed_to_target_weights(spark, docs.limit(0), small_dir).collect() == []
