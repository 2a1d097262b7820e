"""Language identification with a string kernel over character n-grams.

Two texts are as alike as the share of distinct n-grams (one to four characters) they have in
common: a blended-spectrum presence kernel. A bounded sample of landmark texts approximates the
kernel (Nystroem), and one ridge regression per language is fitted on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.sampling import labelled_sample
from labelflow.session import read_table

UNDETERMINED = "und"
SPACE = 1 << 16
NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_ids(text: str | None) -> np.ndarray:
    """Distinct hashed n-grams (n = 1 to 4) of the letters of ``text``; none without a letter."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower())
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {letters.strip()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    seen = np.zeros(SPACE, bool)
    rolled = np.zeros(len(codes), np.uint64)
    for n in range(1, min(4, len(codes)) + 1):
        rolled = rolled[: len(codes) - n + 1] * np.uint64(1_000_003) + codes[n - 1:] + np.uint64(n)
        seen[(rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has one row per hashed n-gram and one column per language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without any letter."""
        names, scores = [], []
        for text in texts:
            ids = gram_ids(text)
            if not len(ids) or not self.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            margins = self.weights[ids].sum(axis=0) / np.sqrt(len(ids))
            best = int(margins.argmax())
            names.append(self.languages[best])
            scores.append(float(np.clip((margins[best] + 1) / 2, 0, 1)))
        return names, scores


def fit_language_model(rows: DataFrame, label: str = "lang", text: str = "text", per_language: int = 400,
                       landmarks_per_language: int = 60, ridge: float = 0.01) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language. An empty sample gives an empty model."""
    grams = F.udf(lambda t: gram_ids(t).astype(np.int32).tobytes(), "binary")
    sample = labelled_sample(rows, label, text, per_language).select("label", grams("text").alias("ids")).collect()
    sample = [(r["label"], np.frombuffer(r["ids"], np.int32)) for r in sample if r["ids"]]
    languages = sorted({name for name, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((SPACE, 0), np.float32))
    marks = [ids for name in languages for ids in [i for n, i in sample if n == name][:landmarks_per_language]]
    presence = np.zeros((SPACE, len(marks)), np.float32)
    for column, ids in enumerate(marks):
        presence[ids, column] = 1 / np.sqrt(len(ids))
    kernel = np.stack([presence[ids].sum(axis=0) / np.sqrt(len(ids)) for _, ids in sample]).astype(float)
    between = np.stack([presence[ids].sum(axis=0) / np.sqrt(len(ids)) for ids in marks]).astype(float)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ project
    targets = np.array([[1.0 if name == other else -1.0 for other in languages] for name, _ in sample])
    penalty = ridge * len(sample) * np.eye(features.shape[1]) / features.shape[1]
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ targets)
    return LanguageModel(languages, (presence @ (project @ solved)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    Null texts and texts without a letter get ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights))  # Workers may lack this package.

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        for texts in batches:
            names, scores = model.predict(list(texts))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.withColumn("_found", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def held_out(column: str, parts: int, part: int):
    """True where CRC-32 of the id as text leaves remainder ``part``; false for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out("doc_id", 3, 1)))
    return identify(docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "text"), model).drop("text")
