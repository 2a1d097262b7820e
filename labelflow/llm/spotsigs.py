"""Document fingerprints from spot signatures: the content words that follow common words.

Each occurrence of a common word (the anchor) starts a chain of the next three content words. The
set of hashed chains is the fingerprint; two texts are as alike as the Jaccard similarity of their
sets. Texts that are alike, wherever they stand in the corpus, form a class. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.llm.components import connected_components
from labelflow.session import read_table, run_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Frequent function words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "das dem den der des die ein eine für ist mit nicht und von zu "
           "au dans du elle est et il la le les pour que qui un une "
           "como con de del el en es las los no para por se su y").split()

#: Percent of likeness from which two texts are near copies.
NEAR_PERCENT = 80
#: Signatures are counted in so many slots, whose counts go to every task.
SLOTS = 1 << 16


def signatures(text):
    """Sorted distinct hashes of the chains of ``text``.

    A chain ends within ten words of its anchor. A text without any chain (null, empty, or without
    anchors) has one hash, that of the whole text.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(whole), SEPARATORS), lambda w: w != "")

    def chains(words):
        spots = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("i"), w.alias("w"))),
                         lambda s: s["w"].isin(ANCHORS))
        found = F.transform(spots, lambda s: F.struct(s["w"].alias("w"), F.slice(
            F.filter(F.slice(words, s["i"] + 2, 10), lambda w: ~w.isin(ANCHORS)), 1, 3).alias("chain")))
        return F.transform(F.filter(found, lambda f: F.size(f["chain"]) > 0), lambda f: F.hash(f))

    # The one-element array names the word list once, so it is not split again for every spot.
    found = F.array_sort(F.array_distinct(F.flatten(F.transform(F.array(words), chains))))
    return F.transform(F.array(found), lambda f: F.when(F.size(f) > 0, f).otherwise(F.array(F.hash(whole))))[0]


def likeness(left, right):
    """Jaccard similarity of two signature sets."""
    both = F.size(F.array_intersect(left, right))
    return both / (F.size(left) + F.size(right) - both)


def as_text(found):
    """A signature set as text: eight hex digits for each hash."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(h.cast("long").bitwiseAND(
        F.lit(0xFFFFFFFF)))), 8, "0")), "")


def rare_signatures(sets: DataFrame, percent: int = NEAR_PERCENT) -> DataFrame:
    """``fp`` and ``spot`` such that two sets of at least ``percent`` likeness share a spot.

    Sets that alike share one of their rarest signatures, if each gives as many as it may lack and one
    more. Any order common to all sets will do, so signatures are ordered by the count of their slot.
    A spot is a signature within a range of set lengths; each set stands in two neighbouring ranges,
    since lengths of like sets differ by a factor of ``100 / percent`` at most.
    """
    def slot(h):
        return F.pmod(h, F.lit(SLOTS))

    counts = sets.select(F.explode(F.transform("s", slot)).alias("id")).groupBy("id").count()
    table = sets.sparkSession.range(SLOTS).join(counts, "id", "left").agg(F.transform(F.array_sort(F.collect_list(
        F.struct("id", F.coalesce("count", F.lit(0)).alias("n")))), lambda x: x["n"]).alias("often"))
    size = F.size("s")
    ranked = F.array_sort(F.transform("s", lambda h: F.struct(F.get("often", slot(h)).alias("n"), h.alias("h"))))
    lacking = size - F.floor((size * percent + 99) / 100).cast("int")
    # Ranges are a little wider than the factor, so that rounding cannot part two like sets.
    length = F.floor(F.log(size.cast("double")) / F.log(F.lit(101 / percent)))
    return (sets.crossJoin(F.broadcast(table))
            .select("fp", length.alias("length"), F.explode(F.slice(ranked, F.lit(1), lacking + 1)).alias("x"))
            .select("fp", F.explode(F.array("length", F.col("length") + 1)).alias("part"), F.col("x.h").alias("h"))
            .select("fp", F.struct("part", "h").alias("spot")))


def like_pairs(pairs: DataFrame, sets: DataFrame, percent: int = NEAR_PERCENT) -> DataFrame:
    """Those of the distinct ``pairs(a, b)`` whose sets have at least ``percent`` likeness."""
    left = sets.select(F.col("fp").alias("a"), F.col("s").alias("left"))
    right = sets.select(F.col("fp").alias("b"), F.col("s").alias("right"))
    sizes = sets.select("fp", F.size("s").alias("n"))
    near = (pairs.distinct().join(sizes.toDF("a", "n"), "a").join(sizes.toDF("b", "m"), "b")
            .where(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent).select("a", "b"))
    both = F.size(F.array_intersect("left", "right"))
    return near.join(left, "a").join(right, "b").where(
        both * 100 >= (F.size("left") + F.size("right") - both) * percent).select("a", "b")


def near_classes(sets: DataFrame, percent: int = NEAR_PERCENT) -> DataFrame:
    """``(node, root)`` of the distinct ``sets(fp, s)`` that have near copies; a class has one root.

    A class is all that can be reached over pairs of at least ``percent`` likeness. Sets are first
    compared with the lowest one at each spot, which joins most of a large class. Then only sets of
    different classes at one spot are compared, so a large class does not cost its square.
    """
    folder = run_dir(sets.sparkSession, "near")
    spots = rare_signatures(sets, percent)
    shared = spots.groupBy("spot").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    spots.join(shared.drop("high"), "spot").write.parquet(f"{folder}/spots")
    spots = sets.sparkSession.read.parquet(f"{folder}/spots")
    like_pairs(spots.where("fp <> low").select(F.col("fp").alias("a"), F.col("low").alias("b")), sets, percent).write.parquet(
        f"{folder}/first")
    first = sets.sparkSession.read.parquet(f"{folder}/first")
    roots = connected_components(first).withColumnRenamed("node", "fp")
    groups = (spots.join(roots, "fp", "left").groupBy("spot", F.coalesce("root", "fp").alias("root"))
              .agg(F.collect_set("fp").alias("fps")))
    several = groups.groupBy("spot").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    groups = groups.join(several.select("spot"), "spot")
    others = groups.select("spot", F.col("root").alias("other"), F.col("fps").alias("other_fps"))
    pairs = (groups.join(others, "spot").where("root < other").select(F.explode("fps").alias("a"), "other_fps")
             .select("a", F.explode("other_fps").alias("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    return connected_components(first.union(like_pairs(pairs, sets, percent)))


def with_next_text(docs: DataFrame, rows_per_bucket: int = 4_000) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the next lower id; the lowest gets the highest's.

    Ids are cut into ranges, each ordered by one task, and the ends of neighbouring ranges are joined.
    Equal ids are ordered by text, and null ids come last. Null texts count as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = docs.count() // rows_per_bucket + 1
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    bucket = F.size(F.filter(F.lit(cuts or [float("-inf")]), lambda c: F.col("doc_id") > c))
    docs = docs.withColumn("bucket", F.coalesce(F.when(F.col("doc_id").isNotNull(), bucket), F.lit(-1)))
    order = F.struct(F.col("doc_id"), F.col("text"))
    heads = docs.groupBy("bucket").agg(F.max(order)["text"].alias("head"))
    around = Window.orderBy(F.desc("bucket"))
    numbers = docs.select("bucket").distinct().select(
        "bucket", F.coalesce(F.lead("bucket").over(around), F.max("bucket").over(Window.partitionBy())).alias("below"))
    heads = numbers.join(heads.withColumnRenamed("bucket", "below"), "below").select("bucket", "head")
    inside = Window.partitionBy("bucket").orderBy(F.desc("doc_id"), F.desc("text"))
    follows = docs.withColumn("next_text", F.lead("text").over(inside))
    return follows.join(heads, "bucket").select("doc_id", "text", F.coalesce("next_text", "head").alias("next_text"))


def with_near_class(rows: DataFrame, percent: int = NEAR_PERCENT) -> DataFrame:
    """``rows(doc_id, s, ...)`` with ``near_class``: the lowest id of the near copies of a row, itself included.

    It is null only when every id of a class is.
    """
    rows = rows.withColumn("fp", F.xxhash64("s"))
    path = f"{run_dir(rows.sparkSession, 'fingerprints')}/rows"
    rows.write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    # Equal sets count once, however many documents repeat them.
    sets_path = f"{run_dir(rows.sparkSession, 'fingerprints')}/sets"
    rows.groupBy("fp").agg(F.first("s").alias("s"), F.min("doc_id").alias("first_id")).write.parquet(sets_path)
    sets = rows.sparkSession.read.parquet(sets_path)
    roots = near_classes(sets.select("fp", "s"), percent).withColumnRenamed("node", "fp")
    rooted = sets.select("fp", "first_id").join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("near_class"))
    return rows.join(rooted.join(lowest, "root").select("fp", "near_class"), "fp").drop("fp")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy class of every document, and likeness to two other texts.

    These are the next document, and a copy whose second half comes from the next document.
    """
    docs = with_next_text(read_table(spark, tables_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.col("text").substr(F.lit(1), F.length("text") - half),
                                              F.col("next_text").substr(F.lit(1), half)))
    found = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        F.transform(F.array("text", "edited", "next_text"), signatures).alias("s"))
    found = found.select("doc_id", "n_chars", "edited_sha256", F.col("s")[0].alias("s"), F.col("s")[1].alias("edited"),
                         likeness(F.col("s")[0], F.col("s")[1]).alias("near_edited"),
                         likeness(F.col("s")[0], F.col("s")[2]).alias("near_next"))
    return with_near_class(found).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("s")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"), "near_edited", "near_next", "near_class")
