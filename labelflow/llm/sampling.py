"""A bounded, evenly spread sample of labelled rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, text: str, per_label: int) -> DataFrame:
    """At most ``per_label`` distinct texts for each value of ``label``, chosen by hash.

    Rows whose label or text is null are left out. Equal texts with one label count once. Only
    hashes are ranked; each task keeps its lowest ``per_label`` before anything is shuffled.
    """
    keyed = (rows.where(F.col(label).isNotNull() & F.col(text).isNotNull())
             .select(F.col(label).alias("label"), F.col(text).alias("text"),
                     F.xxhash64(F.lit("fit"), F.col(text)).alias("key")))
    first = Window.partitionBy("label").orderBy("key")
    keys = (keyed.select("label", "key").distinct()
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_label).drop("place"))
    return (keyed.join(F.broadcast(keys), ["label", "key"])
            .groupBy("label", "key").agg(F.min("text").alias("text")).orderBy("label", "key"))
