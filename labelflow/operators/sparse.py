"""Linear models over term counts: rows as wide as the vocabulary, of which few cells are filled.

Examples hold ``features`` as an array of ``(term_id, n)``, ordered by term. Training follows the
hinge-loss recurrence of ``linear.fit_hinge``. Only filled cells are stored and read in each step.
The driver holds one weight for each kept term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.operators.linear import descend_hinge

# Filled cells per partition of cached training data; bounds task memory at any scale.
CELLS_PER_PARTITION = 8_000_000


def term_vectors(doc_terms: DataFrame) -> DataFrame:
    """``(doc_id, features)`` of ``(doc_id, term_id, n)`` rows."""
    return doc_terms.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("term_id", "n"))).alias("features"))


def _cells(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term place (from 0) and count of every filled cell."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    flat = features.flatten()
    rows = np.repeat(np.arange(len(features)), features.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return rows, flat.field("term_id").to_numpy().astype(np.int64) - 1, flat.field("n").to_numpy().astype(np.float64)


class SparseBlocks:
    """Training rows held as cached NumPy arrays of their filled cells."""

    def __init__(self, examples: DataFrame, width: int):
        self.width = width
        stats = examples.agg(F.count("*"), F.sum(F.size("features"))).first()
        self.n, parts = int(stats[0]), max(1, math.ceil((stats[1] or 0) / CELLS_PER_PARTITION))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    parts = [2.0 * batch["label"].to_numpy() - 1.0, *_cells(batch["features"])]
                    yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], list("zrtc"))

        def unpack(row) -> tuple[np.ndarray, ...]:
            return tuple(np.frombuffer(row[c], t) for c, t in zip("zrtc", (np.float64, np.int64, np.int64, np.float64)))

        rows = examples.select(F.col("label").cast("double").alias("label"), "features")
        rows = rows.coalesce(parts) if parts <= rows.rdd.getNumPartitions() else rows.repartition(parts)
        self.blocks = rows.mapInArrow(pack, "z binary, r binary, t binary, c binary").rdd.map(unpack).persist(
            StorageLevel.MEMORY_AND_DISK)
        self.depth = max(2, math.ceil(math.log(max(parts, 2), 16)) + 1)

    def hinge_gradient(self, weights: np.ndarray) -> np.ndarray:
        """Sum over rows of the hinge subgradient at ``weights``.

        ``bincount`` adds the terms of a row in order, so equal rows have equal margins.
        """
        width = self.width

        def partial(blocks: Iterator[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
            total = np.zeros(width)
            for z, rows, terms, counts in blocks:
                pull = np.where(z * np.bincount(rows, counts * weights[terms], len(z)) < 1.0, -z, 0.0)
                total += np.bincount(terms, counts * pull[rows], width)
            yield total

        return self.blocks.mapPartitions(partial).treeReduce(lambda a, b: a + b, depth=self.depth)

    def release(self) -> None:
        self.blocks.unpersist()


def fit_sparse_hinge(examples: DataFrame, width: int, max_steps: int = 1000) -> np.ndarray:
    """Hinge-loss weights, one for each of ``width`` terms; zeros without examples."""
    blocks = SparseBlocks(examples, width)
    try:
        return descend_hinge(blocks.hinge_gradient, blocks.n, width, max_steps)["weights"]
    finally:
        blocks.release()


def score_terms(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    """``examples`` with their ``score`` ``w . x``."""
    shared = examples.sparkSession.sparkContext.broadcast(weights)
    columns = [c for c in examples.columns if c not in ("features", "score")]
    schema = ", ".join(f"`{c}` {examples.schema[c].dataType.simpleString()}" for c in columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, terms, counts = _cells(batch["features"])
            found = np.bincount(rows, counts * shared.value[terms], len(batch))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns], pa.array(found)], [*columns, "score"])

    return examples.select(*columns, "features").mapInArrow(score, f"{schema}, score double")
