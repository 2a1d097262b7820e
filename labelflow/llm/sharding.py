"""Global shuffle of records into shards of equal row counts, in two external passes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from labelflow.session import read_table, run_dir


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 5, bucket_bytes: int = 64 << 20,
                        text: str = "text") -> DataFrame:
    """``docs`` in random order with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows are scattered by a seeded hash of their position into buckets of about ``bucket_bytes``;
    each bucket is then Fisher-Yates shuffled and written. Shards take turns along the buckets, so
    their row counts differ by one at most, whatever values repeat. Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(size // bucket_bytes) + 1
    scattered = docs.withColumn("_bucket", F.pmod(
        F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).cast("long"))

    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        order = np.random.default_rng([seed, key[0].as_py()]).permutation(len(rows))
        return rows.take(order).append_column("_place", pa.array(np.arange(len(rows))))

    path = f"{run_dir(spark, 'shards')}/buckets"
    schema = StructType([*scattered.schema.fields, StructField("_place", LongType())])
    scattered.groupBy("_bucket").applyInArrow(shuffle, schema).write.parquet(path)
    written = spark.read.parquet(path)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("_bucket").count().select(
        "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_place")
    return (written.join(F.broadcast(starts), "_bucket")
            .withColumns({"shard": (place % shards).cast("int"), "slot": F.floor(place / shards)})
            .drop("_bucket", "_place", "_start"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 24 shards of equal row counts."""
    placed = shuffle_into_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 24)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
