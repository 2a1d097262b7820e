import numpy as np

from labelflow.operators.evaluation import accuracy, area_under_roc, area_under_roc_binned


def scored(spark, pairs):
    return spark.createDataFrame(pairs, "score double, label double")


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    return np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])


def test_worked_example_counts_ties_half(spark):
    pairs = [(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (-0.2, 0.0), (-0.7, 1.0)]
    assert abs(area_under_roc(scored(spark, pairs)).first()["auc"] - 0.583333) < 1e-6


def test_one_class_gives_null(spark):
    assert area_under_roc(scored(spark, [(0.1, 1.0), (0.2, 1.0)])).first()["auc"] is None
    assert area_under_roc_binned(scored(spark, [(0.1, 0.0), (0.2, 0.0)])).first()["auc"] is None


def test_exact_auc_with_many_ties_and_buckets(spark, monkeypatch):
    import labelflow.operators.evaluation as ev

    rng = np.random.default_rng(1)
    pairs = [(float(np.round(rng.normal(), 1)), float(rng.random() < 0.4)) for _ in range(2000)]
    monkeypatch.setattr(ev, "SCORES_PER_BUCKET", 7)
    got = area_under_roc(scored(spark, pairs)).first()["auc"]
    assert abs(got - brute_auc(pairs)) < 1e-12


def test_binned_auc_within_one_percent(spark):
    rng = np.random.default_rng(2)
    y = rng.random(5000) < 0.3
    s = rng.normal(size=5000) + y * 0.8
    pairs = [(float(a), float(b)) for a, b in zip(s, y)]
    exact = area_under_roc(scored(spark, pairs)).first()["auc"]
    approx = area_under_roc_binned(scored(spark, pairs)).first()["auc"]
    assert abs(approx - exact) / exact < 0.01


def test_accuracy(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0)], "prediction double, label double")
    r = accuracy(df).first()
    assert r["n_test"] == 3 and abs(r["accuracy"] - 2 / 3) < 1e-12
    assert accuracy(df.limit(0)).first()["accuracy"] is None
