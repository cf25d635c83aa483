"""The corpus operators over a folder of tables.

Each function takes (spark, data_dir), reads whole tables of that folder and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import benchmarks, collocations, languages, licenses, mixing, negatives, pages, quality, repeats, simhash, tokens, toxicity, vectors
from loglens.sources.storage import join_path

SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words stand in passages found elsewhere, and a digest of the rest."""
    cut = repeats.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words it shares with benchmark items and which items those are."""
    found = benchmarks.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = languages.train(docs.where("not held_out").select("text", "lang", F.col("doc_id").alias("key")))
    return languages.with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = pages.with_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, by default in the multilingual vocabulary in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tokens.with_token_counts(table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, and where three plain phrases stand."""
    found = licenses.with_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_plain").alias("n_base"),
        "first_word",
        "last_word",
        F.concat_ws(",", "plain_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        F.col("certainty").alias("score"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    network = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs.withColumn("held_out", held_out), network)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is worth keeping."""
    return quality.judge(table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture of the sources to target weights takes from every document."""
    return mixing.taken_words(mixing.Mixture(table(spark, data_dir, "documents"))).drop("source")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector; one vector of each group is kept."""
    found = vectors.near_duplicates(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where each seventh vector has the next label."""
    rows = table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))
