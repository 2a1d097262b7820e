"""Learning the polarity of reviews from their words.

Reviews are prepared as for topic models, so each is a row of term counts. The holdout is keyed by
``doc_id``. Training leaves out every review whose label and counts equal those of a held-out one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.hashing import hash_unit
from labelflow.operators.evaluation import area_under_roc
from labelflow.operators.sparse import fit_sparse_hinge, score_terms, term_vectors
from labelflow.operators.split import HOLDOUT_SEED, assign_splits
from labelflow.operators.uncertainty import append_round, read_pool, select_uncertain
from labelflow.plans.reviews import prepare

LABELLED_BELOW = 0.2
ROUNDS = 3


def polarity_examples(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int, str]:
    """Reviews as ``(doc_id, label, features, split)``, the number of terms, and the run's folder."""
    p = prepare(spark, tables_dir)
    labels = p.docs.select("doc_id", (F.col("source") == "pos").cast("int").alias("label"))
    path = f"{p.folder}/examples.parquet"
    assign_splits(term_vectors(p.doc_terms).join(labels, "doc_id"), key="doc_id").write.parquet(path)
    return spark.read.parquet(path), p.vocab.count(), p.folder


def _holdout_auc(examples: DataFrame, weights) -> float | None:
    return area_under_roc(score_terms(examples.where("split = 'test'"), weights)).first()["auc"]


def review_polarity_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split sizes and holdout area under ROC of a linear SVM on the words of reviews."""
    examples, width, _ = polarity_examples(spark, tables_dir)
    weights = fit_sparse_hinge(examples.where("split = 'train'"), width)
    sizes = examples.agg(F.count("*"), F.count_if(F.col("split") == "test"), F.count_if(F.col("split") == "train")).first()
    return spark.createDataFrame([(*sizes, _holdout_auc(examples, weights))],
                                 "n_examples bigint, n_test bigint, n_train bigint, auc double")


def review_label_rounds(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """How the SVM improves when people label the reviews it is unsure of, round by round.

    The first round trains on the reviews with a hash below 0.2. After each round, the unlabelled
    training reviews with a margin below 1 are labelled and join the pool for the next one.
    """
    examples, width, folder = polarity_examples(spark, tables_dir)
    train = examples.where("split = 'train'")
    at_first = hash_unit(HOLDOUT_SEED, "doc_id") < LABELLED_BELOW
    pool, report = f"{folder}/pool.parquet", []
    append_round(pool, train.where(at_first).select("doc_id"), 0)
    for number in range(1, rounds + 1):
        labelled = read_pool(spark, pool, "doc_id bigint, round int").select("doc_id")
        n_labelled = labelled.count()
        weights = fit_sparse_hinge(train.join(labelled, "doc_id", "left_semi"), width)
        doubted = select_uncertain(score_terms(train.join(labelled, "doc_id", "left_anti"), weights))
        append_round(pool, doubted.select("doc_id"), number)
        chosen = read_pool(spark, pool, "doc_id bigint, round int").where(F.col("round") == number).count()
        report.append((number, n_labelled, chosen, _holdout_auc(examples, weights)))
    return spark.createDataFrame(report, "round int, n_labelled bigint, n_selected bigint, auc double")
