"""Language and quality models on made-up texts: accuracy on unseen rows and defined results for odd ones."""

import random

from labelflow.llm.language import fit_language_model, identify
from labelflow.llm.quality import fit_quality_model, score_quality

# Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schl", "ung", "er", "ich"], "cc": ["ção", "os", "el", "ña"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def _text(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang, "x") for i, lang in enumerate(sorted(SYLLABLES) * 20)]
    model = fit_language_model(spark.createDataFrame(rows, SCHEMA))
    unseen = [(i, _text(rng, lang, 8), lang, "x") for i, lang in enumerate(sorted(SYLLABLES) * 10)]
    odd = [(None, None, None, None), (98, "", "aa", None), (99, "123 !? ½", "aa", None)]
    found = identify(spark.createDataFrame(unseen + odd, SCHEMA), model).collect()
    assert len(found) == 33
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if r.text and len(r.text) > 10)
    assert [(r.lang_pred, r.score) for r in found if not r.text or len(r.text) < 10] == [("und", 0.0)] * 3


def test_no_labelled_rows_leave_every_language_open(spark):
    empty = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame([(1, "kato", None, None)], SCHEMA)
    assert identify(docs, fit_language_model(empty)).first().lang_pred == "und"
    assert identify(empty, fit_language_model(empty)).count() == 0


def test_quality_separates_unseen_texts(spark):
    rng = random.Random(2)

    def rows(n):
        good = [(_text(rng, "aa"), 1) for _ in range(n)]
        return good + [(_text(rng, "aa").replace(" ", " $$$ "), 0) for _ in range(n)]

    weights = fit_quality_model(spark.createDataFrame(rows(60), "text string, quality int"))
    found = score_quality(spark.createDataFrame(rows(20), "text string, quality int"), weights).collect()
    assert min(r.score for r in found if r.quality) > max(r.score for r in found if not r.quality)
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, weights).collect())


def test_quality_without_labels_is_undecided(spark):
    weights = fit_quality_model(spark.createDataFrame([], "text string, quality int"))
    assert score_quality(spark.createDataFrame([("a b",)], "text string"), weights).first().score == 0.5
