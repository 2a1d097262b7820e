"""From raw documents to packed training sequences, stage by stage.

Each stage reads the table its predecessor wrote, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.decontaminate import find_passages
from labelflow.llm.language import UNDETERMINED, fit_language_model, identify
from labelflow.llm.packing import pack_documents, word_tokenizer
from labelflow.llm.quality import fit_quality_model, labelled_documents, score_quality
from labelflow.llm.simhash import near_duplicate_groups
from labelflow.session import read_table, run_dir


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with a prefix on all columns but ``text``, so that no operator replaces one of them."""
    return docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c != "text"})


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return found.select([F.col("text" if c == "text" else f"`own_{c}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and set ``lang`` to the predicted one."""
    found = identify(_set_aside(docs), fit_language_model(docs))
    return _restored(found.where(F.col("lang_pred") != UNDETERMINED).withColumn("own_lang", F.col("lang_pred")), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = fit_quality_model(labelled_documents(docs, read_table(spark, sf_dir, "labels")))
    return _restored(score_quality(_set_aside(docs), weights).where("predicted = 1"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Documents without an id cannot be told apart and stay; repeated rows of an id stay once.
    """
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(
        docs.where("doc_id IS NULL")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = find_passages(_set_aside(docs), read_table(spark, sf_dir, "benchmark"))
    return _restored(found.where(F.size("leaks") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4,096 tokens."""
    return pack_documents(docs, word_tokenizer(), by_word=True)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
