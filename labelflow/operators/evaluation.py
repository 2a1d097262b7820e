"""Evaluation of scored examples: area under ROC (exact and binned) and accuracy.

Area under ROC is the chance that a random positive outscores a random negative, ties
counting half. The exact form needs each positive's count of lower-scored negatives, a
running sum in score order. It is computed without a global sort in one task:

1. rows collapse to one row per distinct score with its positive and negative counts
   (a partial aggregation, so a score shared by a third of all rows costs one row);
2. distinct scores fall into at most ``max_buckets`` quantile buckets;
3. a small per-bucket table (at most ``max_buckets`` rows, broadcast) carries the
   negatives in all lower buckets, and a window partitioned by bucket adds those lower
   in the same bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.session import shared_dir

# Distinct scores per bucket of the exact method; bounds the rows one window task sorts.
SCORES_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1000


def _one_value(spark, name: str, value) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.DoubleType(), True)])
    return spark.createDataFrame([(value,)], schema)


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("neg"),
    )


def _bucketed(counts: DataFrame, splits: list[float]) -> DataFrame:
    if len(splits) <= 2:
        return counts.withColumn("b", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="s", outputCol="b").transform(counts)


def _quantile_splits(frame: DataFrame, col: str, n_buckets: int, rel_error: float) -> list[float]:
    if n_buckets <= 1:
        return [-math.inf, math.inf]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(frame.approxQuantile(col, probs, rel_error)))
    return [-math.inf] + cuts + [math.inf]


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact AUC with ties counted half; one row ``auc``, null unless both classes occur."""
    spark = scored.sparkSession
    shared_dir(spark)
    # Checkpointed: read twice (totals, then the sum) and kept out of the session cache.
    counts = _score_counts(scored, score, label).where(F.col("s").isNotNull()).checkpoint()
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count("*").alias("D")).first()
    p, n, d = int(totals["P"] or 0), int(totals["N"] or 0), int(totals["D"] or 0)
    if p == 0 or n == 0:
        return _one_value(spark, "auc", None)
    n_buckets = min(MAX_BUCKETS, max(1, math.ceil(d / SCORES_PER_BUCKET)))
    b = _bucketed(counts, _quantile_splits(counts, "s", n_buckets, 1e-4))
    per_bucket = b.groupBy("b").agg(F.sum("neg").alias("bneg"))
    lower = per_bucket.withColumn(
        "neg_below_bucket",
        F.coalesce(F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("b", "neg_below_bucket")
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    contrib = (
        b.join(F.broadcast(lower), "b")
        .withColumn("neg_below", F.col("neg_below_bucket") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
        .select((F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("c"))
    )
    result = contrib.agg((F.sum("c") / F.lit(float(p) * float(n))).cast("double").alias("auc"))
    return result


def area_under_roc_binned(scored: DataFrame, score: str = "score", label: str = "label",
                          max_thresholds: int = 1000, rel_error: float = 1e-4) -> DataFrame:
    """AUC from at most ``max_thresholds`` score thresholds (quantiles of the scores).

    Rows between two thresholds count as tied. Only a table of at most
    ``max_thresholds + 1`` bins is ordered; the rows are aggregated in parallel.
    """
    spark = scored.sparkSession
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(score).cast("double").alias("s"), F.col(label).alias("y"))
    splits = _quantile_splits(rows, "s", max_thresholds, rel_error)
    bins = (_bucketed(rows, splits).groupBy("b")
            .agg(F.sum((F.col("y") == 1).cast("long")).alias("pos"),
                 F.sum((F.col("y") == 0).cast("long")).alias("neg")))
    order = Window.orderBy("b")
    ranked = bins.withColumn(
        "neg_below", F.coalesce(F.sum("neg").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("num"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return out.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("num") / (F.col("P").cast("double") * F.col("N").cast("double")))
        .cast("double").alias("auc"))


def accuracy(predicted: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row ``(n_test, accuracy)``; accuracy is null when there are no rows."""
    return predicted.agg(
        F.count("*").alias("n_test"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
    )
