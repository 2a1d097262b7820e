"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.llm.components import connected_components
from labelflow.session import read_table, run_dir


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space. A text of fewer words than
    ``shingle`` is one shingle. A bit is set when it is set in over half the XXH64 (seed 42) hashes.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    bits = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 14):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                              for i in range(start, min(start + (1 << 14), count))), ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > count).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a signed long ``fp``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fp", fingerprint(F.col(text)))


def variants(column: str, flips: int):
    """All values within ``flips`` bits of a long column, itself included."""
    ball = {0}
    for _ in range(flips):
        ball |= {v ^ (1 << bit) for v in ball for bit in range(64)}
    signed = np.array(sorted(ball), np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed), lambda mask: F.col(column).bitwiseXOR(mask))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``fp`` values within ``max_bits`` differing bits.

    Each fingerprint emits its variants within half the radius; two fingerprints in range meet in
    at least one. For an even radius all that meet in a variant are in range of each other, so a
    link from each to the smallest keeps them connected. ``max_bits`` must be even. A variant
    holds at most as many fingerprints as its ball has values, however many documents repeat.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    met = fingerprints.select("fp").distinct().select("fp", F.explode(variants("fp", max_bits // 2)).alias("variant"))
    links = met.withColumn("low", F.min("fp").over(Window.partitionBy("variant"))).where("fp <> low")
    return (links.select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    The component is the smallest id that can be reached over links, copies included. Null texts
    count as empty; empty texts share fingerprint zero. Rows with a null id are kept; the
    component is null only when every id of a group is.
    """
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'simhash')}/fingerprints"
    with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle).drop(
        "text").write.parquet(path)
    rows = spark.read.parquet(path)
    groups = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(groups, max_bits)).withColumnRenamed("node", "fp")
    rooted = groups.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(lowest, "root").select("fp", "component_id")
    return rows.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
