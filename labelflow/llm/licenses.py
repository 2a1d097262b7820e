"""License scan: an exact set-similarity join of license templates with blocks of text.

Words of every template are ordered from rare to frequent over the whole corpus. A block can
hold the required share of a template only if the rare ends of both share a word, the block has
enough template words, and enough words follow the shared one. Survivors are compared in full.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.session import read_table, run_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STRIDE = 32


@dataclass(frozen=True)
class Template:
    """``phrase`` templates need all words in a row; the others a share of their words in a block."""

    label: str
    words: str
    phrase: bool = False


PHRASES = [
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
]
NOTICES = [
    Template("mit-notice", "permission hereby granted free charge person obtaining copy software associated documentation"),
    Template("bsd-notice", "redistribution source binary forms without modification permitted provided following conditions met"),
    Template("apache-notice", "licensed under apache license version may not use file except compliance"),
    Template("gpl-notice", "free software redistribute modify terms gnu general public license published foundation"),
    Template("cc-notice", "work licensed under creative commons attribution international license"),
]
#: One-line statements such as "Released under the MIT License". Function words are left out: nearly
#: every block holds them, so they tell nothing and would have to be stored for all texts.
STATEMENTS = [
    Template(f"{label}-notice", f"{verb} under {name}")
    for verb in ("licensed", "released", "distributed")
    for label, name in (("gpl", "gnu general public license"), ("apache", "apache license"), ("cc", "cc by"), ("mit", "mit license"))
]


def _words(text):
    """Words of ``text`` with ASCII letters in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def scan_licenses(docs: DataFrame, templates: list[Template], threshold: float = 0.8, text: str = "text",
                  keep: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Rows and matches of ``templates`` in every row of ``docs``.

    Rows: ``row``, the column ``keep`` and ``n_words``. Matches: ``row``, ``label``, ``score`` (share
    of the template found in the block) and ``start``: the word where a phrase begins, or the first
    template word of a matching block. Blocks are 64 words long and overlap by half; a place is
    reported by the block whose first half holds it. Null and empty texts have no words and no match.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    path = f"{run_dir(spark, 'licenses')}/words"
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col(keep), _words(F.col(text)).alias("w"))
     .select("row", keep, F.size("w").cast("long").alias("n_words"),
             F.filter(F.transform("w", lambda w, i: F.struct(i.alias("i"), w.alias("w"))),
                      lambda x: x["w"].isin(vocabulary)).alias("found"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    found = rows.select("row", F.explode("found").alias("x")).select("row", "x.i", "x.w")
    counts = {r["w"]: r["count"] for r in found.groupBy("w").count().collect()}
    order = {w: n for n, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}

    heads = []
    for number, template in enumerate(templates):
        ranks = sorted({order[w] for w in template.words.split()})
        needed = len(ranks) if template.phrase else ceil(threshold * len(ranks) - 1e-9)
        heads += [(number, template.label, template.phrase, template.words.split(), ranks, needed, place, rank)
                  for place, rank in enumerate(ranks[:len(ranks) - needed + 1])]
    heads = spark.createDataFrame(heads, "template int, label string, phrase boolean, words array<string>, "
                                         "ranks array<int>, needed int, place int, rank int")
    ranked = F.create_map(*[F.lit(v) for pair in order.items() for v in pair])
    half = F.floor(F.col("i") / STRIDE)
    blocks = (found.withColumn("block", F.explode(F.array(half, half - 1)))
              .groupBy("row", "block").agg(F.array_sort(F.collect_list(F.struct("i", "w"))).alias("at"))
              .withColumn("set", F.array_sort(F.array_distinct(F.transform("at", lambda x: ranked[x["w"]])))))
    probes = blocks.select("*", F.posexplode("set").alias("at_place", "rank"))
    after = F.least(F.size("ranks") - F.col("place"), F.size("set") - F.col("at_place"))
    pairs = (probes.join(F.broadcast(heads), "rank")
             .where((F.size("set") >= F.col("needed")) & (after + F.least("place", "at_place") >= F.col("needed")))
             .withColumn("score", F.size(F.array_intersect("set", "ranks")) / F.size("ranks"))
             .where(F.col("score") * F.size("ranks") >= F.col("needed") - 1e-9)
             .dropDuplicates(["row", "block", "template"]))
    in_a_row = F.filter("at", lambda x: F.forall(
        F.transform("words", lambda w, k: F.struct((x["i"] + k).alias("i"), w.alias("w"))),
        lambda y: F.array_contains("at", y)))
    first = F.filter("at", lambda x: F.array_contains("ranks", ranked[x["w"]]))
    starts = F.when(F.col("phrase"), in_a_row).otherwise(F.slice(first, 1, 1))
    matches = (pairs.select("row", "block", "label", "phrase", "score", F.explode(starts).alias("x"))
               .where(~F.col("phrase") | (F.floor(F.col("x.i") / STRIDE) == F.col("block")))
               .select("row", "label", "phrase", "score", F.col("x.i").cast("long").alias("start")))
    return rows.drop("found"), matches


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the number and extent of the exact phrases."""
    rows, matches = scan_licenses(read_table(spark, tables_dir, "documents"), PHRASES + NOTICES + STATEMENTS)
    exact = F.col("phrase")
    found = matches.groupBy("row").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"), F.max(F.when(exact, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("score").alias("score"))
    return rows.join(found, "row", "left").drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
