"""Prefix trie of conversations: which beginnings conversations share, and what sharing saves.

A node is a distinct sequence of first turns, known by its smallest conversation and its depth.
Sums over subtrees come from a centroid decomposition. A component that is too large for one task is
split at its centroid, below which about half of its turns lie. The total of the part cut off is
added to the nodes on the path from the centroid to the component's top. Each split halves all
large components at once, so deep chains and hot beginnings take few rounds. Components that fit
into one task are then summed there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.session import run_dir

WORDS = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _running(rows: DataFrame, values: dict[str, str], combine) -> DataFrame:
    """``rows`` with running totals along ``seq`` within each conversation, and ``<name>_all`` totals.

    ``values`` maps names to SQL aggregates. Each part of the table (the upper bits of ``seq``) is
    summed on its own. What earlier parts hold matters only to conversations that span parts, at
    most one at each border, so that table is broadcast.
    """
    rows = rows.withColumn("part", F.shiftright("seq", 33))
    here = Window.partitionBy("conv_id", "part")
    of_conv = Window.partitionBy("conv_id")
    earlier = of_conv.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[F.expr(v).alias(n) for n, v in values.items()])
    spans = parts.withColumn("parts", F.count("*").over(of_conv)).where("parts > 1")
    merged = {n: "bit_xor" if v.startswith("bit_xor") else "sum" for n, v in values.items()}
    spans = spans.select("conv_id", "part", *[F.expr(f"{f}({n})").over(w).alias(f"{n}_{at}") for n, f in merged.items()
                                              for at, w in (("before", earlier), ("whole", of_conv))])
    rows = rows.select("*", *[F.expr(v).over(w).alias(n + at) for n, v in values.items()
                              for at, w in (("", here.orderBy("seq")), ("_all", here))])
    joined = rows.join(F.broadcast(spans), ["conv_id", "part"], "left")
    return joined.withColumns(
        {n: combine(F.col(n), F.coalesce(f"{n}_before", F.lit(0))) for n in values}
        | {f"{n}_all": F.coalesce(f"{n}_whole", f"{n}_all") for n in values}).drop(
        "part", *[f"{n}_{at}" for n in values for at in ("before", "whole")])


def _prefixes(turns: DataFrame, folder: str) -> DataFrame:
    """Each turn with its depth, the turns of its conversation, and 128-bit keys of its and its parent's prefix.

    A key is the exclusive or of hashes of all turns so far, each made with its position.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    order = ["conv_id", F.asc_nulls_first("turn"), "digest"]
    # The last key lets a row that is repeated very often fill more than one part.
    (hashed.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
     .select("conv_id", F.monotonically_increasing_id().alias("seq"), "digest", "words").write.parquet(f"{folder}/turns"))
    placed = _running(hashed.sparkSession.read.parquet(f"{folder}/turns"), {"depth": "count(1)"}, lambda a, b: a + b)
    salted = placed.withColumns({f"h{i}": F.xxhash64(F.lit(i), "depth", "digest") for i in (1, 2)}).drop("digest")
    keyed = _running(salted, {f"k{i}": f"bit_xor(h{i})" for i in (1, 2)}, lambda a, b: a.bitwiseXOR(b))
    keyed.select("conv_id", "depth", F.col("depth_all").alias("turns"), "words", "k1", "k2",
                 *[F.col(f"k{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"p{i}") for i in (1, 2)]).write.parquet(f"{folder}/prefixes")
    return hashed.sparkSession.read.parquet(f"{folder}/prefixes")


def subtree_sums(nodes: DataFrame, ancestors: DataFrame, values: list[str], folder: str,
                 component_nodes: int = 200_000) -> DataFrame:
    """``conv_id, depth`` and the sums of ``values`` over the subtree of each node of one tree.

    ``nodes`` holds ``conv_id, depth, parent_conv_id, below`` (turns in the subtree, to find
    centroids by) and the values. ``ancestors`` holds ``conv_id, depth, node, parent_node``: the
    nodes that conversations pass, without the root. At most ``component_nodes`` nodes are summed in
    one piece.
    """
    spark = nodes.sparkSession
    more = [f"{v}_more" for v in values]
    top = nodes.where("depth = 0").select(F.col("conv_id").alias("top"), F.col("depth").alias("top_depth"))
    state = nodes.crossJoin(F.broadcast(top)).select(  # One root: this adds two constants.
        "top", "top_depth", "conv_id", "depth", "parent_conv_id", "below", *values, *[F.lit(0).cast("long").alias(m) for m in more])
    component, step, settled = ["top", "top_depth"], 0, []
    while True:
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        step += 1
        sizes = state.groupBy(*component).agg(F.count("*").alias("size"), F.max("below").alias("whole"))
        # Fewer than one in component_nodes nodes is listed here.
        large = F.broadcast(sizes.where(F.col("size") > component_nodes).drop("size"))
        settled.append(state.join(large, component, "left_anti"))
        if not large.take(1):
            break
        state = state.join(large, component)
        centroids = F.broadcast(state.where("2 * below >= whole").groupBy(*component).agg(
            F.max(F.struct("depth", "conv_id", "below")).alias("c")).select(
            *component, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_id"), F.col("c.below").alias("c_below")))
        # The node just below the centroid's depth that a node hangs from shows whether it lies under the centroid.
        over = ancestors.select("conv_id", (F.col("depth") - 1).alias("c_depth"), "node", "parent_node")
        at_centroid = (F.col("conv_id") == F.col("c_id")) & (F.col("depth") == F.col("c_depth"))
        under = (F.col("depth") > F.col("c_depth")) & (F.col("parent_node") == F.col("c_id"))
        split = state.drop("whole").join(centroids, component).join(over, ["conv_id", "c_depth"], "left").withColumns(
            {"at": at_centroid, "under": F.coalesce(under, F.lit(False))})
        cut = F.broadcast(split.where("at OR under").groupBy(*component).agg(
            *[F.sum(F.col(v)).alias(f"{v}_cut") for v in values]))
        path = ancestors.withColumnRenamed("conv_id", "c_id").join(centroids, "c_id").where(
            "depth < c_depth AND depth >= top_depth").select(*component, "depth", F.col("node").alias("conv_id"), F.lit(True).alias("above"))
        split = split.join(cut, component).join(path, [*component, "depth", "conv_id"], "left").withColumn(
            "above", F.coalesce("above", (F.col("depth") == 0) & ~F.col("at")))
        added = {f"{v}_more": F.col(f"{v}_more") + F.when(F.col("above"), F.col(f"{v}_cut")).when(
            F.col("at"), F.col(f"{v}_cut") - F.col(v)).otherwise(0) for v in values}
        state = split.withColumns(added | {
            "below": F.col("below") - F.when(F.col("above"), F.col("c_below")).otherwise(0),
            "top": F.when(F.col("at"), F.col("conv_id")).when(F.col("under"), F.col("node")).otherwise(F.col("top")),
            "top_depth": F.when(F.col("at"), F.col("depth")).when(F.col("under"), F.col("c_depth") + 1).otherwise(F.col("top_depth")),
        }).select(*state.drop("whole").columns)

    def add_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("depth", "descending")])
        ids, depths, parents, tops, top_depths = (rows[c].to_pylist() for c in (
            "conv_id", "depth", "parent_conv_id", "top", "top_depth"))
        place = {key: i for i, key in enumerate(zip(ids, depths))}
        up = [place[p, d - 1] if (i, d) != (t, td) else -1 for i, d, p, t, td in zip(ids, depths, parents, tops, top_depths)]
        found = {"conv_id": rows["conv_id"], "depth": rows["depth"]}
        for value in values:
            sums = rows[value].to_pylist()
            for i, parent in enumerate(up):
                if parent >= 0:
                    sums[parent] += sums[i]
            found[value] = pa.array(np.array(sums, np.int64) + rows[f"{value}_more"].to_numpy())
        return pa.table(found)

    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    groups = nodes.count() // component_nodes + spark.sparkContext.defaultParallelism
    return whole.groupBy(F.pmod(F.xxhash64(*component), F.lit(groups)).alias("group")).applyInArrow(
        add_up, ", ".join(["conv_id long", "depth long", *[f"{v} long" for v in values]]))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, in ascending order.

    Ids are joined in blocks of bounded size; the blocks of a node are then hashed one after another.
    """
    blocks = ends.groupBy("node", "depth", F.shiftright("conv_id", 14).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for node, depth, ids in zip(*(batch[c].to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) == last:
                    state.update(b"," + ids.encode())
                    continue
                if last:
                    found.append((*last, state.hexdigest()))
                last, state = (node, depth), hashlib.sha256(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["conv_id", "depth", "ends_sha256"])
        if last:
            yield pa.RecordBatch.from_pydict({"conv_id": [last[0]], "depth": [last[1]], "ends_sha256": [state.hexdigest()]})

    return blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "block").select(
        "node", "depth", "ids").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      component_nodes: int = 200_000) -> DataFrame:
    """One row for each distinct sequence of first turns ``(role, text)``, the empty one included.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth``, ``parent_conv_id``,
    ``n_convs`` (conversations that start so), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (words that need no second reading if shared beginnings are read once,
    summed over the subtree) and ``ends_sha256`` (of the ids of conversations that end here).

    ``turns`` holds ``conv_id`` (long), ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, null first, equal ones by a hash of role and text; null roles and texts count as empty.
    ``conversations(conv_id)`` adds conversations without turns. Rows with a null ``conv_id`` are left
    out. Without conversations the result is empty.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "trie")
    rows = _prefixes(turns, folder)
    everyone = rows.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    everyone = everyone.distinct()
    key = ["depth", "k1", "k2"]
    zero = F.lit(0).cast("long")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in key], zero.alias("p1"), zero.alias("p2"), "conv_id", "n_convs", zero.alias("words"),
        F.lit(rows.count() + 1).alias("below"))
    found = rows.groupBy(*key).agg(
        F.first("p1").alias("p1"), F.first("p2").alias("p2"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("words").alias("words"), F.sum(F.col("turns") - F.col("depth") + 1).alias("below"))
    found.unionByName(root).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"))
    children = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"),
                                                F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    (found.join(parents, ["depth", "p1", "p2"], "left").join(children, key, "left")
     .withColumn("n_children", F.coalesce("n_children", zero))
     .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    (rows.join(nodes.select(*key, F.col("conv_id").alias("node"), F.col("parent_conv_id").alias("parent_node")), key)
     .select("conv_id", "depth", "turns", "node", "parent_node").write.parquet(f"{folder}/ancestors"))
    ancestors = spark.read.parquet(f"{folder}/ancestors")
    sums = subtree_sums(nodes, ancestors, ["n_leaves", "saved_tokens"], f"{folder}/components", component_nodes)
    silent = everyone.join(rows.select("conv_id").distinct(), "conv_id", "left_anti").crossJoin(
        F.broadcast(root.select(F.col("conv_id").alias("node"), "depth")))  # One root: this adds two constants.
    ends = _end_digests(ancestors.where("depth = turns").select("node", "depth", "conv_id").unionByName(silent))
    return (nodes.drop("n_leaves", "saved_tokens").join(sums, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
