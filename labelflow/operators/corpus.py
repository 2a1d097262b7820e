"""Corpus preparation: words, stop words, stems, pruning, vocabulary and term counts.

Words: lower-case the text, delete every character that is neither a letter nor white
space, split at white space. Stop terms are cleaned the same way and removed. Each word
is stemmed (Snowball English); stems shorter than ``min_length`` characters are dropped.
Terms found in fewer than ``min_docs`` documents are pruned, and documents left without
terms disappear. Kept terms get dense ids 1..V in code-point order.

Counting happens as early as possible: tokens collapse to ``(doc_id, word, n)`` before any
join, the stemmer runs once per distinct word (not per token), and the word-to-stem map
joins back to the per-document counts. The map has one row per distinct word; adaptive
execution broadcasts it when it is small and splits hot words otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.functions.text import stem_words, words
from labelflow.session import shared_dir, spread

MIN_STEM_LENGTH = 3
MIN_DOCS = 2
# Distinct terms numbered per task when assigning dense ids.
TERMS_PER_BUCKET = 1_000_000


def stop_words(stop_terms: DataFrame, term: str = "term") -> DataFrame:
    """Distinct cleaned stop words (a term holding white space yields each of its words)."""
    return stop_terms.select(F.explode(words(F.col(term))).alias("word")).distinct()


def word_counts(docs: DataFrame, stop_terms: DataFrame | None = None, text: str = "text") -> DataFrame:
    """``(doc_id, word, n)``: occurrences of each non-stop word in each document."""
    tokens = spread(docs).select("doc_id", F.explode(words(F.col(text))).alias("word"))
    counts = tokens.groupBy("doc_id", "word").agg(F.count("*").alias("n"))
    if stop_terms is not None:
        # The stop list is a fixed small table, so broadcasting it is safe.
        counts = counts.join(F.broadcast(stop_words(stop_terms)), "word", "left_anti")
    return counts


def stem_map(counts: DataFrame) -> DataFrame:
    """``(word, stem)`` for every distinct word of ``counts``."""
    return counts.select("word").distinct().withColumn("stem", stem_words(F.col("word")))


def word_stems(docs: DataFrame, stop_terms: DataFrame | None = None) -> DataFrame:
    """One row per distinct cleaned non-stop word: ``(word, stem, n_tokens, n_docs)``."""
    counts = word_counts(docs, stop_terms)
    per_word = counts.groupBy("word").agg(F.sum("n").alias("n_tokens"), F.count("*").alias("n_docs"))
    return per_word.withColumn("stem", stem_words(F.col("word"))).select(
        "word", "stem", F.col("n_tokens").cast("bigint"), F.col("n_docs").cast("bigint"))


def term_counts(docs: DataFrame, stop_terms: DataFrame | None = None, min_length: int = MIN_STEM_LENGTH,
                stem: bool = True) -> DataFrame:
    """``(doc_id, term, n)`` after stemming and the length filter, before pruning."""
    counts = word_counts(docs, stop_terms)
    if stem:
        stems = stem_map(counts)
        counts = counts.join(stems, "word").select("doc_id", F.col("stem").alias("term"), "n")
    else:
        counts = counts.select("doc_id", F.col("word").alias("term"), "n")
    counts = counts.where(F.length("term") >= min_length)
    return counts.groupBy("doc_id", "term").agg(F.sum("n").alias("n"))


def dense_ids(values: DataFrame, col: str, id_col: str, per_bucket: int = TERMS_PER_BUCKET) -> DataFrame:
    """Numbers the distinct ``col`` values 1..N in ascending order without a one-task sort.

    Values are range-partitioned into ordered buckets and checkpointed (so bucket contents
    are fixed); a table of per-bucket counts, one row per bucket, gives each bucket's
    offset, and a window numbers rows within each bucket.
    """
    shared_dir(values.sparkSession)
    n = values.count()
    buckets = max(1, math.ceil(n / per_bucket))
    ranged = values.repartitionByRange(buckets, col).withColumn("_b", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_b").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_b", F.coalesce(
        F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy(col)
    return (ranged.join(F.broadcast(offsets), "_b")
            .withColumn(id_col, (F.col("_off") + F.row_number().over(within)).cast("int"))
            .drop("_b", "_off"))


def prune(counts: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """(vocabulary, doc-term counts) keeping terms in at least ``min_docs`` documents.

    vocabulary: ``(term_id, term, doc_freq, n_tokens)``; counts: ``(doc_id, term_id, term, n)``.
    """
    stats = counts.groupBy("term").agg(F.count("*").alias("doc_freq"), F.sum("n").alias("n_tokens"))
    kept = stats.where(F.col("doc_freq") >= min_docs)
    vocab = dense_ids(kept, "term", "term_id").select(
        "term_id", "term", F.col("doc_freq").cast("bigint"), F.col("n_tokens").cast("bigint"))
    doc_terms = counts.join(vocab.select("term", "term_id"), "term").select(
        "doc_id", "term_id", "term", F.col("n").cast("bigint"))
    return vocab, doc_terms


def doc_lengths(doc_terms: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_terms)`` per prepared document."""
    return doc_terms.groupBy("doc_id").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count("*").cast("bigint").alias("n_terms"))


def polarity_labels(docs: DataFrame, negative: str = "neg") -> DataFrame:
    """``(doc_id, label)``: -1 for documents of the negative source, 1 otherwise."""
    return docs.select("doc_id", F.when(F.col("source") == negative, F.lit(-1)).otherwise(F.lit(1)).alias("label"))
