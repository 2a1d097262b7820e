"""The topic cube: document-topic shares by model size, kept from run to run.

New rows are merged by key, and the cells are rolled up by model size, source and topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUBE_KEY = ["doc_id", "k", "topic"]
VALUE_COLUMNS = ["theta", "run_tag"]


def merge(existing: DataFrame, updates: DataFrame, path: str, key: list[str] = CUBE_KEY,
          values: list[str] = VALUE_COLUMNS, stamp: str = "updated_at") -> DataFrame:
    """Upserts ``updates`` into ``existing`` by ``key`` and writes the whole result to the new folder ``path``.

    Every existing row whose key matches takes the update's ``values`` and a fresh ``stamp``
    (repeated rows of one key all change). Unmatched updates are inserted, and other rows stay as
    they are. Updates must hold each key once. One full outer join reads each side once.
    """
    old = existing.withColumn("_old", F.lit(True))
    new = updates.select(*key, *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_hit"))
    changed = {v: F.when(F.col("_hit"), F.col(f"_new_{v}")).otherwise(F.col(v)) for v in values}
    changed[stamp] = F.when(F.col("_hit"), F.current_timestamp()).otherwise(F.col(stamp))
    old.join(new, key, "full").withColumns(changed).select(*existing.columns).write.mode("errorifexists").parquet(path)
    return existing.sparkSession.read.parquet(path)


def latest_cells(cube: DataFrame) -> DataFrame:
    """``(doc_id, k, topic, theta)`` of the newest row of each cell; of equally new ones the largest share.

    NaN counts as null, and null as smallest. Cells without a share are left out.
    """
    theta = F.when(~F.isnan("theta"), F.col("theta"))
    newest = cube.groupBy(*CUBE_KEY).agg(F.max(F.struct("updated_at", theta.alias("theta"))).alias("row"))
    return newest.select(*CUBE_KEY, "row.theta").where("theta IS NOT NULL")


def roll_up(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents and summed shares by ``k``, ``source`` and ``topic``, with all subtotals within each ``k``.

    ``sources`` gives one ``source`` for each ``doc_id``; other documents count as 'unknown'. In
    subtotals the source is 'all' and the topic 0. A document counts once in each row: one of its
    cells in each model is marked, and subtotals over topics count only the marked cells.
    """
    placed = cells.join(sources.select("doc_id", "source"), "doc_id", "left").select(
        *CUBE_KEY, "theta", F.coalesce("source", F.lit("unknown")).alias("source"),
        (F.row_number().over(Window.partitionBy("doc_id", "k").orderBy("topic")) == 1).alias("first"))
    levels = [[F.col(c) for c in level] for level in (("k", "source", "topic"), ("k", "source"), ("k", "topic"), ("k",))]
    over_topics = F.grouping("topic") == 1
    return placed.groupingSets(levels, "k", "source", "topic").agg(
        F.when(F.grouping("source") == 1, "all").otherwise(F.col("source")).alias("source_"),
        F.when(over_topics, 0).otherwise(F.col("topic")).cast("int").alias("topic_"),
        F.when(over_topics, F.count_if("first")).otherwise(F.count("*")).alias("n_docs"),
        F.sum("theta").alias("theta_sum")).select(
        F.col("k").cast("int"), F.col("source_").alias("source"), F.col("topic_").alias("topic"), "n_docs", "theta_sum")
