"""Regression scores worked out by hand on small made-up series."""

import pytest

from pricetide.operators.metrics import METRICS, regression_metrics

CASES = {
    "plain": ([(1, 2), (3, 3), (5, 4)], {"mse": 2 / 3, "rmse": (2 / 3) ** 0.5, "mae": 2 / 3, "r2": 0.75, "explained_variance": 0.75}),
    "biased": ([(1, 2), (2, 3), (3, 4)], {"mse": 1, "mae": 1, "r2": -0.5, "explained_variance": 1}),
    "constant label, right": ([(2, 2), (2, 2)], {"mse": 0, "r2": 1, "explained_variance": 1, "gamma_deviance": 0, "poisson_deviance": 0}),
    "constant label, wrong": ([(2, 1), (2, 3)], {"mse": 1, "r2": 0, "explained_variance": 0}),
    "zero label": ([(0, 1), (2, 2)], {"gamma_deviance": None, "poisson_deviance": 1}),
    "negative prediction": ([(1, -1), (2, 2)], {"gamma_deviance": None, "poisson_deviance": None, "mse": 2}),
    "nulls are not scored": ([(1, 2), (None, 5), (3, None)], {"n": 1, "mse": 1, "r2": 0}),
}


def test_scores_worked_by_hand(spark):
    rows = [(name, "test", label, prediction) for name, (pairs, _) in CASES.items() for label, prediction in pairs]
    rows = [(a, b, None if y is None else float(y), None if p is None else float(p)) for a, b, y, p in rows]
    table = spark.createDataFrame(rows, "symbol string, split string, label double, prediction double")
    found = {r.symbol: r for r in regression_metrics(table).collect()}
    assert set(METRICS) <= set(found["plain"].asDict())
    for name, (_, scores) in CASES.items():
        for score, value in scores.items():
            assert found[name][score] == (None if value is None else pytest.approx(value)), (name, score)
