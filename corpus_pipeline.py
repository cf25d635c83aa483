"""From raw documents to a training mixture.

Each stage takes (spark, docs, data_dir) and returns what stays of docs. Its result
is written before the next stage reads it, so a stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import benchmarks, mixing, repeats, simhash, toxicity
from loglens.llm.queries import table
from loglens.llm.storage import boxed, stored, unboxed


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as learned from the table labels.

    Null and empty texts hold no toxic word and stay. Repeated rows are judged alike.
    """
    network = toxicity.train(docs, table(spark, data_dir, "labels"))
    scored = toxicity.with_toxicity(boxed(docs, "doc_id", "text"), network)
    return unboxed(scored.where("toxicity < 0.5"), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked.

    Null, empty and blank texts have one fingerprint, so one of them stays. Of
    repeated rows one stays.
    """
    return simhash.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand more than once out of the texts.

    All rows stay, also if nothing is left of their text. Null and empty texts stay
    as they are. Repeated rows lose the passages that they share, which is all of a
    long text. n_chars becomes the length of what is left.
    """
    cut = unboxed(repeats.without_repeats(boxed(docs, "doc_id", "text")), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table benchmark, and their repeated rows with them.

    Null and empty texts hold none and stay.
    """
    return benchmarks.without_benchmarks(docs, table(spark, data_dir, "benchmark"))


def mixed_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: pieces of documents in blocks of fixed length, by output shard and slot.

    Null and empty texts give nothing. Repeated rows count as documents of their
    own. Only doc_id, source and text of docs are read.
    """
    return mixing.Mixture(docs).pieces()


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_passages", without_benchmark_passages),
    ("mixture", mixed_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
