import numpy as np
import pytest

from labelflow.operators.linear import (LeastSquaresPaths, TrainingBlocks, fit_classes, fit_hinge,
                                        least_squares_steps, with_class_probabilities)
from brute import ls_steps

ROWS = [(1.0, [1.0, 0.0]), (0.0, [0.0, 1.0]), (0.0, [0.6, 0.8]), (1.0, [0.8, 0.6])]


def frame(spark, rows):
    return spark.createDataFrame(rows, "label double, features array<double>")


@pytest.mark.parametrize("steps,expected", [(1, [0.3, -0.3]), (3, [0.680271, -0.680271])])
def test_hinge_steps(spark, steps, expected):
    fit = fit_hinge(frame(spark, ROWS), max_steps=steps)
    assert np.allclose(fit["weights"], expected, atol=1e-6)


def test_hinge_early_stop_matches_numpy(spark):
    x = np.array([r[1] for r in ROWS])
    y = np.array([r[0] for r in ROWS])
    w = np.zeros(2)
    for t in range(1, 1001):
        z = 2 * y - 1
        a = z * (x @ w) < 1
        g = -(z[a] @ x[a]) / len(y)
        w_new = (1 - 0.01 / np.sqrt(t)) * w - g / np.sqrt(t)
        stop = t >= 2 and np.linalg.norm(w_new - w) < 0.001 * max(np.linalg.norm(w_new), 1)
        w = w_new
        if stop:
            break
    fit = fit_hinge(frame(spark, ROWS), max_steps=1000)
    assert fit["steps"] == t == 238
    assert np.allclose(fit["weights"], w, atol=1e-9)
    assert np.allclose(fit["weights"], [1.968402, -1.968402], atol=1e-6)


def test_least_squares_on_statistics():
    x = np.array([r[1] for r in ROWS])
    y = np.array([r[0] for r in ROWS])
    for steps, expected in [(1, [0.45, 0.15]), (3, [0.657416, 0.095831]), (200, [0.964614, -0.153813])]:
        w, _ = least_squares_steps(x.T @ x, x.T @ y, len(y), np.zeros(2), max_steps=steps)
        assert np.allclose(w, expected, atol=1e-6)
        assert np.allclose(w, ls_steps(x, y, np.zeros(2), max_steps=steps), atol=1e-12)
    w3, _ = least_squares_steps(x.T @ x, x.T @ y, len(y), np.zeros(2), max_steps=3)
    x2 = np.array([[0.0, 1.0], [1.0, 0.0]])
    y2 = np.array([1.0, 0.0])
    w, _ = least_squares_steps(x2.T @ x2, x2.T @ y2, 2, w3, max_steps=3)
    assert np.allclose(w, [0.1512, 0.7921], atol=1e-4)


def test_prepared_descents_equal_step_by_step_ones():
    rng = np.random.default_rng(2)
    sets = []
    for n in [1, 2, 3, 40] * 25:
        x = rng.random((n, 4))
        x /= np.linalg.norm(x, axis=1)[:, None]
        sets.append((x.T @ x, x.T @ rng.integers(0, 2, n), float(n)))
    sets.append((np.eye(4), np.array([np.inf, 0, 0, 0]), 2.0))  # A label sum beyond all numbers.
    for steps in (1, 2, 200):
        paths = LeastSquaresPaths(*(np.array(part) for part in zip(*sets)), max_steps=steps)
        w = v = np.zeros(4)
        for i, (xtx, xty, n) in enumerate(sets):
            with np.errstate(invalid="ignore"):
                w, _ = least_squares_steps(xtx, xty, n, w, max_steps=steps)
                v = paths.follow(i, v)
            assert np.allclose(v, w, atol=1e-12, equal_nan=True)


@pytest.mark.parametrize("value,size", [(5.0, 1), (300.0, 2), (0.5, 4), (-0.0, 4), (0.1, 8), (1e300, 8)])
def test_training_blocks_are_small_and_exact(spark, value, size):
    blocks = TrainingBlocks(frame(spark, [(1.0, [1.0, value])]))
    (_, x), = blocks.blocks.collect()
    assert x.itemsize == size and x.astype(float).tolist() == [[1.0, value]]
    assert blocks.reduce(lambda y, x: y @ x).tolist() == [1.0, value]
    blocks.release()


def test_hinge_matches_numpy_on_random_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, size=(300, 4)).astype(float)
    y = (rng.random(300) < 0.3).astype(float)
    fit = fit_hinge(frame(spark, [(float(a), b.tolist()) for a, b in zip(y, x)]).repartition(5), max_steps=20)
    w = np.zeros(4)
    for t in range(1, 21):
        z = 2 * y - 1
        a = z * (x @ w) < 1
        g = -(z[a] @ x[a]) / len(y)
        w = (1 - 0.01 / np.sqrt(t)) * w - g / np.sqrt(t)
    assert np.allclose(fit["weights"], w, atol=1e-9)


def test_logistic_gradient_vanishes_at_the_fit(spark):
    from labelflow.operators.linear import fit_logistic

    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(-(x @ np.array([1.0, -2.0, 0.5]))))).astype(float)
    w = fit_logistic(frame(spark, [(float(a), b.tolist()) for a, b in zip(y, x)]))
    p = 1 / (1 + np.exp(-(x @ w)))
    assert np.max(np.abs(x.T @ (y - p))) < 1e-4


def test_multinomial_weights_are_relative_to_class_zero(spark):
    from labelflow.operators.linear import fit_logistic

    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 2))
    y = rng.integers(0, 3, size=300).astype(float)
    w = fit_logistic(frame(spark, [(float(a), b.tolist()) for a, b in zip(y, x)]), num_classes=3)
    assert w.shape == (2, 2)


def test_class_probabilities_are_the_likeliest(spark):
    rng = np.random.default_rng(8)
    x = np.c_[np.ones(400), rng.normal(size=(400, 2)) * [1, 20]]
    true = np.array([[0, 0, 0], [0.5, 1, 0.02], [-0.5, -1, 0.05]])
    y = (x @ true.T + rng.gumbel(size=(400, 3))).argmax(axis=1)
    w = np.zeros((2, 3))
    for _ in range(30):  # Newton's method.
        p = np.exp(np.c_[np.zeros(400), x @ w.T])
        p /= p.sum(axis=1, keepdims=True)
        slope = ((np.eye(3)[y] - p)[:, 1:].T @ x).ravel()
        bend = np.block([[(x * (p[:, i] * ((i == j) - p[:, j]))[:, None]).T @ x for j in (1, 2)] for i in (1, 2)])
        w += np.linalg.solve(bend, slope).reshape(2, 3)
    rows = [(i, int(c + (c > 0)), [float(v) for v in f]) for i, (c, f) in enumerate(zip(y, x))]  # Class 1 has no examples.
    examples = spark.createDataFrame(rows, "id int, label int, features array<double>")
    found = with_class_probabilities(examples, fit_classes(examples), 4).orderBy("id").toPandas()
    assert np.allclose(found[["p0", "p2", "p3"]], p, atol=1e-4) and (found.p1 == 0).all()
    assert (found.prediction == found[["p0", "p1", "p2", "p3"]].to_numpy().argmax(axis=1)).all()


def test_class_probabilities_without_a_choice(spark):
    one = spark.createDataFrame([(2, [1.0])], "label int, features array<double>")
    assert with_class_probabilities(one, fit_classes(one), 3).select("p0", "p1", "p2", "prediction").first() == (0, 0, 1, 2)
    none = with_class_probabilities(one, fit_classes(one.limit(0)), 2).first()
    assert (none.p0, none.p1, none.prediction) == (0.5, 0.5, 0)
