"""Linear models without intercept: hinge loss (SVM), least squares and logistic regression.

Hinge and least-squares models follow full-batch gradient descent with a decaying step:

    eta_t = step / sqrt(t)
    hinge:   z = 2y - 1;  g = mean(-z x  if z (w.x) < 1 else 0);  w <- (1 - reg eta_t) w - eta_t g
    squares: g = mean((w.x - y) x);                               w <- w - eta_t g
    stop after step t >= 2 once |w_t - w_(t-1)| < tol * max(|w_t|, 1)

Every step uses every row, so a fit is deterministic. The hinge gradient needs one
distributed pass per step: training rows are converted once into cached NumPy blocks
(``TrainingBlocks``), and each step is one Spark job whose tasks reduce their blocks to
partial gradients that a tree aggregation sums. Least squares needs no pass per step:
``X'X``, ``X'y`` and ``n`` are aggregated once and the steps run on those statistics.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HINGE_REG = 0.01
STEP = 1.0
TOL = 0.001

# Rows per partition of cached training data; bounds task memory at any scale.
ROWS_PER_PARTITION = 1_000_000


def converged(w_new: np.ndarray, w_old: np.ndarray, tol: float = TOL) -> bool:
    return float(np.linalg.norm(w_new - w_old)) < tol * max(float(np.linalg.norm(w_new)), 1.0)


def _narrowed(x: np.ndarray) -> np.ndarray:
    """``x`` in the smallest type that holds each of its values exactly."""
    for kind in (np.int8, np.int16, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            small = x.astype(kind)
        if np.array_equal(small.astype(np.float64).view(np.int64), x.view(np.int64)):  # Bits tell -0.0 from 0.0.
            return small
    return x


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Packs each Arrow batch of ``(label, features)`` into one row of raw bytes, features narrowed."""
    for pdf in batches:
        if len(pdf) == 0:
            continue
        x = _narrowed(np.stack(pdf["features"].to_numpy()).astype(np.float64))
        yield pd.DataFrame({
            "n": [len(pdf)],
            "d": [x.shape[1]],
            "y": [pdf["label"].to_numpy(dtype=np.float64).tobytes()],
            "x": [x.tobytes()],
            "kind": [x.dtype.str],
        })


def _decode(row) -> tuple[np.ndarray, np.ndarray]:
    y = np.frombuffer(row["y"], dtype=np.float64)
    x = np.frombuffer(row["x"], dtype=row["kind"]).reshape(row["n"], row["d"])
    return y, x


class TrainingBlocks:
    """Training rows held as cached NumPy blocks, one block per Arrow batch.

    The rows are converted once through Arrow; every gradient step then runs one Spark
    job in which each task reduces its blocks to a partial gradient with vectorised
    NumPy and a tree reduction sums the partials. Partitions are sized to about
    ``ROWS_PER_PARTITION`` rows, so a small table runs one task per step and a large one
    spreads over the cluster. Every step moves the blocks to the tasks' Python workers, so
    features are kept in the smallest type that holds them exactly. Lost cached blocks are recomputed from the lineage.
    """

    def __init__(self, examples: DataFrame):
        rows = examples.select(F.col("label").cast("double").alias("label"), "features")
        stats = rows.agg(F.count("*").alias("n"), F.max(F.size("features")).alias("d")).first()
        self.n = int(stats["n"])
        self.width = int(stats["d"] or 0)
        parts = max(1, math.ceil(self.n / ROWS_PER_PARTITION))
        if parts <= rows.rdd.getNumPartitions():
            rows = rows.coalesce(parts)
        else:
            rows = rows.repartition(parts)
        packed = rows.mapInPandas(_to_blocks, "n long, d int, y binary, x binary, kind string")
        self.blocks = packed.rdd.map(_decode).persist(StorageLevel.MEMORY_AND_DISK)
        self.depth = max(2, math.ceil(math.log(max(parts, 2), 16)) + 1)

    def reduce(self, fn, length: int | None = None) -> np.ndarray:
        """Sum over blocks of ``fn(y, x)``, a vector of ``length`` numbers (``width`` by default)."""
        zero = np.zeros(self.width if length is None else length)
        return self.blocks.map(lambda b: fn(b[0], b[1].astype(np.float64))).treeAggregate(
            zero, lambda acc, v: acc + v, lambda a, b: a + b, depth=self.depth)

    def release(self) -> None:
        self.blocks.unpersist()


def hinge_gradient(blocks: TrainingBlocks, w: np.ndarray) -> np.ndarray:
    """Sum over rows of the hinge subgradient at ``w`` (not divided by n)."""
    w = np.asarray(w, dtype=float)

    def partial(y: np.ndarray, x: np.ndarray) -> np.ndarray:
        z = 2.0 * y - 1.0
        return np.where(z * (x @ w) < 1.0, -z, 0.0) @ x  # Rows outside the margin weigh 0, so none is copied.

    return blocks.reduce(partial)


def fit_hinge(examples: DataFrame, max_steps: int = 1000, step: float = STEP, reg: float = HINGE_REG,
              tol: float = TOL, checkpoints: tuple[int, ...] = ()) -> dict:
    """Hinge-loss weights by full-batch gradient descent from zero.

    Returns ``{"weights": ndarray, "steps": int, "n": int, "history": {t: weights}}`` where
    history holds the weights after each step listed in ``checkpoints`` (the final weights
    when the fit stopped earlier).
    """
    blocks = TrainingBlocks(examples)
    try:
        return descend_hinge(lambda w: hinge_gradient(blocks, w), blocks.n, blocks.width, max_steps, step, reg, tol,
                             checkpoints)
    finally:
        blocks.release()


def descend_hinge(gradient: Callable[[np.ndarray], np.ndarray], n: int, width: int, max_steps: int = 1000,
                  step: float = STEP, reg: float = HINGE_REG, tol: float = TOL, checkpoints: tuple[int, ...] = ()) -> dict:
    """The descent of ``fit_hinge`` for any ``gradient(w)``, a sum over ``n`` rows."""
    w = np.zeros(width)
    history: dict[int, np.ndarray] = {}
    t = 0
    if n > 0:
        for t in range(1, max_steps + 1):
            g = gradient(w) / n
            eta = step / math.sqrt(t)
            w_new = (1.0 - reg * eta) * w - eta * g
            done = t >= 2 and converged(w_new, w, tol)
            w = w_new
            if t in checkpoints:
                history[t] = w.copy()
            if done:
                break
    for c in checkpoints:
        history.setdefault(c, w.copy())
    return {"weights": w, "steps": t, "n": n, "history": history}


def least_squares_steps(xtx: np.ndarray, xty: np.ndarray, n: float, w: np.ndarray,
                        max_steps: int = 200, step: float = STEP, tol: float = TOL) -> tuple[np.ndarray, int]:
    """Least-squares descent on sufficient statistics; returns (weights, steps run)."""
    if n <= 0:
        return w, 0
    t = 0
    dot_ = np.dot
    sqrt = math.sqrt
    for t in range(1, max_steps + 1):
        g = (dot_(xtx, w) - xty) / n
        w_new = w - (step / sqrt(t)) * g
        if t >= 2:
            diff = w_new - w
            if sqrt(dot_(diff, diff)) < tol * max(sqrt(dot_(w_new, w_new)), 1.0):
                return w_new, t
        w = w_new
    return w, t


class LeastSquaresPaths:
    """The descent of ``least_squares_steps`` for many sets of statistics, from weights given later.

    Along the axes of ``X'X`` each step multiplies and shifts every weight by numbers that do not depend
    on the weights. So the steps of all sets are prepared together, and ``follow`` only looks up where a
    descent ends. ``xtx`` (sets x d x d), ``xty`` (sets x d) and ``n`` hold the statistics; ``n`` is positive.
    """

    def __init__(self, xtx: np.ndarray, xty: np.ndarray, n: np.ndarray, max_steps: int = 200, step: float = STEP,
                 tol: float = TOL):
        self.stats, self.options, self.tol = (xtx, xty, n), (max_steps, step, tol), tol
        self.finite = np.isfinite(xty).all(axis=1)
        pull = np.where(self.finite[:, None], xty, 0.0) / n[:, None]
        curve, self.axes = np.linalg.eigh(xtx / n[:, None, None])
        pull = np.einsum("sij,si->sj", self.axes, pull)
        self.keep = np.ones((len(n), max_steps + 1, xtx.shape[1]))
        self.shift = np.zeros_like(self.keep)
        for t in range(1, max_steps + 1):
            rate = step / math.sqrt(t)
            factor = 1.0 - rate * curve
            self.keep[:, t] = factor * self.keep[:, t - 1]
            self.shift[:, t] = factor * self.shift[:, t - 1] + rate * pull

    def follow(self, i: int, w: np.ndarray) -> np.ndarray:
        """Weights after the steps of set ``i`` from ``w``."""
        if not (self.finite[i] and np.isfinite(w).all()):
            if np.isnan(w).any():
                return np.full_like(w, np.nan)
            xtx, xty, n = self.stats
            return least_squares_steps(xtx[i], xty[i], float(n[i]), w, *self.options)[0]
        path = self.keep[i] * (w @ self.axes[i]) + self.shift[i]
        moved = path[2:] - path[1:-1]
        size = np.maximum(np.einsum("td,td->t", path[2:], path[2:]), 1.0)
        still = np.einsum("td,td->t", moved, moved) < self.tol ** 2 * size
        end = int(still.argmax()) if len(still) else 0
        return self.axes[i] @ path[end + 2 if len(still) and still[end] else -1]


def dot(features: Column | str, weights) -> Column:
    """``w . x`` as an unrolled sum of products (stays inside whole-stage codegen)."""
    f = F.col(features) if isinstance(features, str) else features
    ws = [float(v) for v in weights]
    terms = [f[i] * F.lit(v) for i, v in enumerate(ws)]
    expr = terms[0]
    for t in terms[1:]:
        expr = expr + t
    return expr


def weights_frame(spark: SparkSession, weights, names: list[str]) -> DataFrame:
    """One row per feature: ``(feature_idx 1.., feature, weight)``."""
    rows = [(i + 1, names[i], float(w)) for i, w in enumerate(weights)]
    schema = T.StructType([
        T.StructField("feature_idx", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("weight", T.DoubleType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def fit_logistic(examples: DataFrame, max_iter: int = 100, tol: float = 1e-10, num_classes: int = 2) -> np.ndarray:
    """Logistic regression by maximum likelihood: no intercept, no regularization.

    Uses Spark ML's L-BFGS, which aggregates the loss and gradient over the cluster. With
    two classes the result is the binary weight vector. With more classes it is one row per
    class after the first, relative to class 0 (``coefficientMatrix[1:] - coefficientMatrix[0]``).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    data = examples.select(F.col("label").cast("double").alias("label"),
                           array_to_vector("features").alias("features"))
    model = LogisticRegression(fitIntercept=False, regParam=0.0, elasticNetParam=0.0,
                               standardization=False, maxIter=max_iter, tol=tol,
                               family="binomial" if num_classes <= 2 else "multinomial").fit(data)
    if num_classes <= 2:
        return model.coefficients.toArray()
    m = model.coefficientMatrix.toArray()
    return m[1:] - m[0]


def fit_classes(examples: DataFrame, max_steps: int = 50, tol: float = 1e-10) -> dict[int, list[float]]:
    """Multinomial logistic weights of every class that has examples, by maximum likelihood.

    No intercept and no regularization; the first class has zeros. Classes without examples have no
    finite weights and are left out. Newton's method needs about ten passes over the rows. A pass
    sums the likelihood, its slope and its curvature; a step that lowers the likelihood is halved.
    """
    classes = sorted(int(row[0]) for row in examples.select("label").distinct().collect())
    blocks = TrainingBlocks(examples)
    others, width = max(len(classes) - 1, 0), blocks.width
    size = others * width

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def partial(y: np.ndarray, x: np.ndarray) -> np.ndarray:
            z = np.c_[np.zeros(len(x)), x @ weights.reshape(others, width).T]
            z -= z.max(axis=1, keepdims=True)
            p = np.exp(z)
            p /= p.sum(axis=1, keepdims=True)
            hit = y[:, None] == np.array(classes)
            slope = (hit - p)[:, 1:].T @ x
            bend = [[(x * (p[:, i] * ((i == j) - p[:, j]))[:, None]).T @ x for j in range(1, others + 1)]
                    for i in range(1, others + 1)]
            likelihood = np.log(np.maximum(p[hit], np.finfo(float).tiny)).sum()
            return np.concatenate([[likelihood], slope.ravel(), np.block(bend).ravel()])

        found = blocks.reduce(partial, 1 + size + size * size)
        return found[0], found[1:1 + size], found[1 + size:].reshape(size, size)

    try:
        w = np.zeros(size)
        if size:
            likelihood, slope, bend = measure(w)
            step = np.linalg.lstsq(bend, slope, rcond=None)[0]
            for _ in range(max_steps):
                new = measure(w + step)
                if new[0] < likelihood:
                    step = step / 2
                    continue
                done = new[0] - likelihood <= tol * abs(likelihood)
                w, (likelihood, slope, bend) = w + step, new
                if done:
                    break
                step = np.linalg.lstsq(bend, slope, rcond=None)[0]
        return dict(zip(classes, [[0.0] * width, *w.reshape(others, width).tolist()]))
    finally:
        blocks.release()


def with_class_probabilities(examples: DataFrame, weights: dict[int, list[float]], classes: int) -> DataFrame:
    """``examples`` with ``p0, p1, ...`` and ``prediction``, the likeliest class (of equal ones the first).

    Classes without weights have probability 0. Without any weights all classes are equally likely.
    """
    names = [f"p{c}" for c in range(classes)]
    if not weights:
        return examples.withColumns({n: F.lit(1.0 / classes) for n in names} | {"prediction": F.lit(0)})
    scored = examples.withColumn("_scores", F.array(*[dot("features", w) if w else F.lit(0.0) for w in weights.values()]))
    powers = F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores")))
    scored = scored.withColumn("_scores", powers).withColumn("_sum", F.aggregate("_scores", F.lit(0.0), lambda a, b: a + b))
    order = list(weights)
    scored = scored.withColumns({n: F.col("_scores")[order.index(c)] / F.col("_sum") if c in weights else F.lit(0.0)
                                 for c, n in enumerate(names)}).drop("_scores", "_sum")
    best = F.array_position(F.array(*names), F.greatest(*names)) - 1
    return scored.withColumn("prediction", best.cast("int"))
