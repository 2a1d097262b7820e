"""Polarity training against NumPy, on made-up reviews whose words stems leave unchanged."""

import hashlib
import random

import numpy as np
import pytest

from labelflow.plans.polarity import review_label_rounds, review_polarity_svm

WORDS = {"neg": ["bab", "dom", "fip", "gat"], "pos": ["kuv", "lom", "mip", "nat"], "both": ["pov", "rab", "tif", "vog"]}


def _reviews(n=260):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        source = rng.choice(["neg", "pos"])
        words = rng.choices(WORDS[source] + WORDS["both"] * 2 + WORDS["neg"], k=rng.randint(1, 5))
        rows.append((i, source, i, " ".join(words).upper() + " the!"))
    return rows + [(n, "pos", n, "..."), (n + 1, "neg", n + 1, "unique")]


@pytest.fixture(scope="module")
def tables(spark):
    from labelflow.session import run_dir

    folder = run_dir(spark, "reviews")
    spark.createDataFrame(_reviews(), "doc_id long, source string, line_no long, text string").write.parquet(
        f"{folder}/review_snippets.parquet")
    spark.createDataFrame([("The", "base")], "term string, list string").write.parquet(f"{folder}/stop_terms.parquet")
    return folder


@pytest.fixture(scope="module")
def split():
    terms = sorted(sum(WORDS.values(), []))
    rows = []
    for i, source, _, text in _reviews()[:-2]:
        words = text.lower().split()
        u = int(hashlib.md5(f"2:{i}".encode()).hexdigest()[:8], 16) / 2**32
        rows.append((u, int(source == "pos"), tuple(words.count(t) for t in terms)))
    held = {(y, x) for u, y, x in rows if u < 0.1}
    return rows, [r for r in rows if r[0] < 0.1], [r for r in rows if r[0] >= 0.1 and r[1:] not in held]


def _fit(rows):
    x, y = np.array([r[2] for r in rows], float), np.array([r[1] for r in rows])
    w, z = np.zeros(x.shape[1]), 2.0 * y - 1
    for t in range(1, 1001):
        active = z * (x @ w) < 1
        new = (1 - 0.01 / np.sqrt(t)) * w + z[active] @ x[active] / len(x) / np.sqrt(t)
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    return w


def _auc(rows, w):
    pos, neg = ([round(float(np.dot(r[2], w)), 9) for r in rows if r[1] == y] for y in (1, 0))
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_svm_on_words_equals_numpy(spark, tables, split):
    rows, test, train = split
    found = review_polarity_svm(spark, tables).first()
    assert tuple(found)[:3] == (len(rows), len(test), len(train))
    assert found.auc == pytest.approx(_auc(test, _fit(train)), abs=1e-3)


def test_label_rounds_equal_numpy(spark, tables, split):
    _, test, train = split
    labelled = [r for r in train if r[0] < 0.2]
    for row in review_label_rounds(spark, tables).orderBy("round").collect():
        w = _fit(labelled)
        chosen = [r for r in train if r not in labelled and abs(np.dot(r[2], w)) < 1]
        assert (row.n_labelled, row.n_selected) == (len(labelled), len(chosen))
        assert row.auc == pytest.approx(_auc(test, w), abs=1e-3)
        labelled = labelled + chosen
    assert row.round == 3
