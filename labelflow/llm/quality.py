"""Text quality: logistic regression on hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.language import held_out
from labelflow.session import read_table

SPACE = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, punctuation runs and their pairs, with weights of unit length.

    Slot 0 is the intercept, so null and empty texts have one feature.
    """
    import zlib

    words = TOKEN.findall(text or "")
    codes = {w: zlib.crc32(w.encode("utf-8", "replace")) for w in set(words)}
    single = np.fromiter((codes[w] for w in words), np.uint64, len(words))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
    hashed = np.concatenate([single, pairs]) * np.uint64(0xC2B2AE3D27D4EB4F)
    ids, counts = np.unique((hashed >> np.uint64(46)).astype(np.int64), return_counts=True)
    ids, counts = ids[ids > 0], np.log1p(counts[ids > 0])
    length = np.sqrt((counts ** 2).sum()) or 1.0
    return np.append(0, ids), np.append(1.0, counts / length * 3)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def fit_quality_model(sample: DataFrame, epochs: int = 4, alpha: float = 0.3, beta: float = 1.0,
                      l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights fitted on a bounded sample with columns ``text`` and ``quality`` (0 or 1).

    Other labels are left out. Without labelled rows all weights are zero and every score is 0.5.
    """
    pack = F.udf(lambda t: np.concatenate(features(t)).astype(np.float32).tobytes(), "binary")
    rows = sample.where(F.col("quality").isin(0, 1)).select("quality", pack("text").alias("x")).collect()
    rows = sorted((int(r["quality"]), bytes(r["x"])) for r in rows)
    z, n, weights = np.zeros(SPACE), np.zeros(SPACE), np.zeros(SPACE)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            y, (ids, values) = rows[row][0], np.frombuffer(rows[row][1], np.float32).reshape(2, -1)
            ids = ids.astype(np.int64)
            w = np.where(np.abs(z[ids]) <= l1, 0.0,
                         -(z[ids] - np.sign(z[ids]) * l1) / ((beta + np.sqrt(n[ids])) / alpha + l2))
            step = (_probability(w @ values) - y) * values
            grown = n[ids] + step ** 2
            z[ids] += step - (np.sqrt(grown) - np.sqrt(n[ids])) / alpha * w
            n[ids] = grown
    used = np.abs(z) > l1
    weights[used] = -(z[used] - np.sign(z[used]) * l1) / ((beta + np.sqrt(n[used])) / alpha + l2)
    return weights.astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up), replacing such columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (features(t) for t in texts)
            yield pd.Series([_probability(shared.value[ids] @ values) for ids, values in found], dtype="float64")

    return docs.withColumn("score", score(F.col(text))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def labelled_documents(docs: DataFrame, labels: DataFrame, at_most: int = 10_000) -> DataFrame:
    """Text and quality of up to ``at_most`` labelled documents, chosen by the hash of their id.

    Only labels whose CRC-32 remainder by 5 is not 0 are used; a document labelled twice counts as
    good if one label says so.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out("doc_id", 5, 0))
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most))
    return (docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")
            .groupBy("doc_id", "quality").agg(F.min("text").alias("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    weights = fit_quality_model(labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    return score_quality(docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text"), weights).drop("text")
