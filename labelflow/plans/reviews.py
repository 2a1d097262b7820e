"""Topic analytics over review snippets.

Preparation (clean, drop stop words, stem, prune) runs once per job and is written to the
run folder as two tables, the vocabulary and the document-term counts; every later step
reads those files. Topic metrics work on any topic-word table: the fixed stand-in table
(document d in topic ``d mod K + 1``) gives exact, checkable values, and fitted LDA models
give the model sweep and the exported document-topic shares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.operators import anchors, corpus, correlated, cube, lda, topics
from labelflow.session import read_table, run_dir
from labelflow.sources.files import pivot_wide, read_line_corpus, write_matrix_csv

STANDIN_K = 50
SWEEP_K = (50, 100, 150, 200)
EXPORT_K = 200


@dataclass
class Prepared:
    docs: DataFrame
    vocab: DataFrame
    doc_terms: DataFrame
    folder: str


def snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_snippets").select("doc_id", "source", "text")


def prepare(spark: SparkSession, tables_dir: str) -> Prepared:
    """Cleans, stems and prunes the snippets; writes vocabulary and counts once."""
    docs = snippets(spark, tables_dir)
    stops = read_table(spark, tables_dir, "stop_terms")
    folder = run_dir(spark, "corpus")
    counts_path = f"{folder}/term_counts.parquet"
    corpus.term_counts(docs, stops).write.parquet(counts_path)
    vocab, doc_terms = corpus.prune(spark.read.parquet(counts_path))
    vocab.write.parquet(f"{folder}/vocabulary.parquet")
    vocab = spark.read.parquet(f"{folder}/vocabulary.parquet")
    (vocab.select("term", "term_id").join(spark.read.parquet(counts_path), "term")
     .select("doc_id", "term_id", "term", F.col("n").cast("bigint"))
     .write.parquet(f"{folder}/doc_terms.parquet"))
    return Prepared(docs, spark.read.parquet(f"{folder}/vocabulary.parquet"),
                    spark.read.parquet(f"{folder}/doc_terms.parquet"), folder)


def review_corpus_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document-term counts ``(doc_id, term_id, term, n)`` of the prepared corpus."""
    return prepare(spark, tables_dir).doc_terms


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept terms with dense ids and document and token frequencies."""
    return prepare(spark, tables_dir).vocab


def corpus_stem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned non-stop word with its stem and frequencies."""
    return corpus.word_stems(snippets(spark, tables_dir), read_table(spark, tables_dir, "stop_terms"))


def doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and distinct terms per prepared document."""
    return corpus.doc_lengths(prepare(spark, tables_dir).doc_terms)


def stack_polarity_files(spark: SparkSession, negative: str, positive: str) -> DataFrame:
    """The two polarity files as one corpus ``(doc_no, source, text, label)``, negative documents first."""
    lines = read_line_corpus(spark, {"neg": negative, "pos": positive})
    return lines.select("doc_no", "source", "text", F.when(F.col("source") == "neg", -1).otherwise(1).alias("label"))


def topic_cube_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and topic weight of the stored cube by model size, polarity and topic, with subtotals."""
    return cube.roll_up(cube.latest_cells(read_table(spark, tables_dir, "topic_cube")), snippets(spark, tables_dir))


def _saved(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes ``df`` to the run folder and reads it back, cutting lineage for reuse."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _standin(spark: SparkSession, tables_dir: str, k=STANDIN_K):
    p = prepare(spark, tables_dir)
    return p, _saved(spark, topics.standin_beta(p.doc_terms, p.vocab, k), p.folder, f"standin_beta_k{k}")


def topic_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten words of every topic of the stand-in table (K = 50)."""
    p, beta = _standin(spark, tables_dir)
    top = topics.top_words(beta)
    return top.join(p.vocab.select("term_id", "term"), "term_id").select("topic", "rank", "term_id", "term", "beta")


def term_frex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FREX of every topic and term of the stand-in table."""
    _, beta = _standin(spark, tables_dir)
    return topics.term_frex(beta)


def topic_exclusivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusivity per topic of the stand-in table."""
    _, beta = _standin(spark, tables_dir)
    return topics.exclusivity(beta)


def term_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document co-occurrence of every pair of top words (K = 50 stand-in)."""
    p, beta = _standin(spark, tables_dir)
    return topics.cooccurrence(p.doc_terms, topics.top_words(beta))


def topic_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semantic coherence per topic of the stand-in table."""
    p, beta = _standin(spark, tables_dir)
    return topics.coherence(topics.top_words(beta), p.doc_terms)


def grouped_topic_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coherence per polarity group with the group's own stand-in table, weighted by group size."""
    p = prepare(spark, tables_dir)
    grouped = p.doc_terms.join(p.docs.select("doc_id", F.col("source").alias("group")), "doc_id")
    beta = topics.standin_beta(grouped, p.vocab, STANDIN_K, keys=["group"])
    coh = topics.coherence(topics.top_words(beta, keys=["group"]), grouped, keys=["group"])
    sizes = grouped.groupBy("group").agg(F.countDistinct("doc_id").alias("n_g"))
    total = sizes.agg(F.sum("n_g")).first()[0]
    return (coh.join(F.broadcast(sizes), "group")
            .groupBy("topic").agg((F.sum(F.col("coherence") * F.col("n_g")) / F.lit(float(total))).alias("coherence")))


def topic_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed and mean exclusivity and coherence of stand-in tables for K = 50, 100, 150, 200."""
    p = prepare(spark, tables_dir)
    beta = _saved(spark, topics.standin_beta(p.doc_terms, p.vocab, list(SWEEP_K)), p.folder, "standin_beta_sweep")
    top = _saved(spark, topics.top_words(beta, keys=["k"]), p.folder, "standin_top_sweep")
    excl = topics.exclusivity(beta, keys=["k"], top=top)
    coh = topics.coherence(top, p.doc_terms, keys=["k"])
    return topics.model_scores(excl, coh, ["k"]).select(F.col("k").cast("int"), "exclusivity_sum", "coherence_sum",
                                                        "exclusivity_mean", "coherence_mean")


def topic_fit(spark: SparkSession, tables_dir: str, k: int = STANDIN_K) -> DataFrame:
    """Word distribution of every topic of a fitted 50-topic LDA model."""
    p = prepare(spark, tables_dir)
    model = lda.fit_lda(p.doc_terms, p.vocab.count(), k)
    model.release()
    beta = lda.topic_terms(model)
    return beta.join(p.vocab.select("term_id", "term"), "term_id").select("topic", "term_id", "term", "beta")


def _anchors(p: Prepared, k: int):
    profiles = _saved(p.doc_terms.sparkSession, anchors.term_profiles(p.doc_terms), p.folder, "profiles")
    return anchors.find_anchors(profiles, p.vocab.count(), k)


def review_anchor_terms(spark: SparkSession, tables_dir: str, k: int = STANDIN_K) -> DataFrame:
    """Up to 50 terms that each mark one topic by themselves, with their distance from those before."""
    p = prepare(spark, tables_dir)
    found = spark.createDataFrame(_anchors(p, k)[0], "rank int, term_id int, distance double")
    return found.join(p.vocab, "term_id").select("rank", "term_id", "term", "distance")


def review_topic_correlations(spark: SparkSession, tables_dir: str, k: int = STANDIN_K) -> DataFrame:
    """Which topics occur together in reviews, by a correlated topic model; each topic with its top ten terms."""
    p = prepare(spark, tables_dir)
    _, profiles = _anchors(p, k)
    model = correlated.fit_correlated(p.doc_terms, anchors.anchor_start(profiles, k))
    theta = _saved(spark, lda.doc_topics(model), p.folder, "theta_correlated")
    model.release()
    top = topics.top_words(lda.topic_terms(model)).join(p.vocab.select("term_id", "term"), "term_id")
    terms = top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("top"))
    named = [terms.select(F.col("topic").alias(f"topic_{x}"), F.col("top.term").alias(f"terms_{x}")) for x in "ab"]
    pairs = named[0].join(named[1], F.col("topic_a") < F.col("topic_b"))  # One row for each two topics.
    return pairs.join(correlated.share_correlations(theta), ["topic_a", "topic_b"], "left").select(
        "topic_a", "topic_b", "terms_a", "terms_b", "correlation")


def review_topic_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits LDA for each K on the once-prepared corpus and scores it by exclusivity and coherence."""
    p = prepare(spark, tables_dir)
    v = p.vocab.count()
    betas = None
    for k in SWEEP_K:
        model = lda.fit_lda(p.doc_terms, v, k)
        model.release()
        path = f"{p.folder}/beta_k{k}.parquet"
        lda.topic_terms(model).withColumn("k", F.lit(k)).write.parquet(path)
        b = spark.read.parquet(path)
        betas = b if betas is None else betas.unionByName(b)
    top = _saved(spark, topics.top_words(betas, keys=["k"]), p.folder, "lda_top_sweep")
    excl = topics.exclusivity(betas, keys=["k"], top=top)
    coh = topics.coherence(top, p.doc_terms, keys=["k"])
    return topics.model_scores(excl, coh, ["k"]).select(F.col("k").cast("int"), "exclusivity_sum", "coherence_sum",
                                                        "exclusivity_mean", "coherence_mean")


def review_theta_export(spark: SparkSession, tables_dir: str, k: int = EXPORT_K) -> DataFrame:
    """Document-topic shares of the K = 200 model with polarity labels; also written as aligned CSVs."""
    p = prepare(spark, tables_dir)
    model = lda.fit_lda(p.doc_terms, p.vocab.count(), k)
    theta_path = f"{p.folder}/theta_k{k}.parquet"
    labels = corpus.polarity_labels(p.docs)
    lda.doc_topics(model, labels).write.parquet(theta_path)
    model.release()
    theta = spark.read.parquet(theta_path)
    wide = pivot_wide(theta, "doc_id", "topic", "theta", list(range(1, k + 1)))
    names = [str(t) for t in range(1, k + 1)]
    write_matrix_csv(wide, f"{p.folder}/theta.csv", "doc_id", names)
    write_matrix_csv(theta.select("doc_id", "label").distinct(), f"{p.folder}/labels.csv", "doc_id", ["label"])
    return theta.select("doc_id", "topic", "theta", F.col("label").cast("int"))


# Reference SQL (DuckDB) for the roll-up of the topic cube.
TOPIC_CUBE_ROLLUP_SQL = """
WITH cells AS (
    SELECT doc_id, k, topic, theta FROM (
        SELECT doc_id, k, topic, CASE WHEN NOT isnan(theta) THEN theta END AS theta, row_number() OVER (
            PARTITION BY doc_id, k, topic
            ORDER BY updated_at DESC, CASE WHEN NOT isnan(theta) THEN theta END DESC NULLS LAST) AS place
        FROM topic_cube)
    WHERE place = 1 AND theta IS NOT NULL)
SELECT k, CASE WHEN grouping(src) = 1 THEN 'all' ELSE src END AS source,
    CASE WHEN grouping(topic) = 1 THEN 0 ELSE topic END AS topic, count(DISTINCT doc_id) AS n_docs, sum(theta) AS theta_sum
FROM (SELECT c.*, coalesce(r.source, 'unknown') AS src FROM cells c LEFT JOIN review_snippets r USING (doc_id))
GROUP BY GROUPING SETS ((k, src, topic), (k, src), (k, topic), (k))
"""
