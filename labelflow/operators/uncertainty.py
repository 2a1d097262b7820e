"""Uncertainty sampling: rows a margin classifier is least sure of, pooled across rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def select_uncertain(scored: DataFrame, threshold: float = 1.0, score: str = "score") -> DataFrame:
    """Rows with ``|score| < threshold`` (strict); rows with a null score are not selected."""
    return scored.where(F.abs(F.col(score)) < F.lit(float(threshold)))


def append_round(pool_path: str, selection: DataFrame, round_no: int) -> None:
    """Appends one round's selection to the pool table, partitioned by round.

    Files already in the pool, earlier rounds included, are never rewritten or removed.
    """
    (selection.withColumn("round", F.lit(int(round_no)))
     .write.mode("append").partitionBy("round").parquet(pool_path))


def read_pool(spark, pool_path: str, schema: str = "record_id bigint, score double, round int") -> DataFrame:
    """The whole pool; the schema is given so that a pool of empty rounds reads as no rows."""
    return spark.read.schema(schema).parquet(pool_path)


def closest_to_boundary(scored: DataFrame, raw: DataFrame, n: int, key: str = "record_id",
                        score: str = "score") -> DataFrame:
    """The ``n`` scored rows with the smallest ``|score|``, joined to their raw records.

    A labelling queue: ``rank`` 1 is the row the model is least sure of; ties go to the
    smaller key. The top n is taken per task before one small final merge (a distributed
    top-k), and only those n keys are joined back to the raw table.
    """
    ranked = (scored.where(F.col(score).isNotNull())
              .select(key, score, F.abs(F.col(score)).alias("_m"))
              .orderBy("_m", key).limit(n))
    queue = ranked.withColumn("rank", F.row_number().over(Window.orderBy("_m", key))).drop("_m")
    # The queue holds n rows, a bound fixed by the caller, so it is broadcast to the raw scan.
    return F.broadcast(queue).join(raw, key).orderBy("rank")
