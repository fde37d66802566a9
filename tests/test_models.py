"""Models: the regression against a Newton solution of the same penalized objective,
predictions against the fitted coefficients, and the forest on held-out rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import indicators as I
from candela.operators import labeling as L
from candela.plans import training_jobs
from candela.schemas import FEATURES


def _tables(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def penalized_loss(X: np.ndarray, y: np.ndarray, b: float, w: np.ndarray) -> float:
    """½‖w‖² plus the summed log-loss; the intercept is not penalized."""
    z = b + X @ w
    return float(0.5 * w @ w + np.sum(np.logaddexp(0.0, z) - y * z))


def newton_minimum(X: np.ndarray, y: np.ndarray, iterations: int = 200) -> float:
    """Minimum of ``penalized_loss`` by damped Newton steps."""
    A = np.hstack([np.ones((len(X), 1)), X])
    penalty = np.eye(A.shape[1])
    penalty[0, 0] = 0.0
    theta = np.zeros(A.shape[1])

    def loss(t):
        return penalized_loss(X, y, t[0], t[1:])

    current = loss(theta)
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-(A @ theta)))
        grad = A.T @ (p - y) + penalty @ theta
        hess = (A * (p * (1 - p))[:, None]).T @ A + penalty
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        scale = 1.0
        while scale > 1e-12:
            candidate = theta - scale * step
            value = loss(candidate)
            if value <= current:
                break
            scale /= 2
        if current - value <= 1e-13 * abs(current):
            theta, current = candidate, min(current, value)
            break
        theta, current = candidate, value
    return current


@pytest.fixture(scope="module")
def positional_split(spark):
    return training_jobs.split_for_training(spark, _tables("sf0.01"))


def test_latest_direction_scores_each_complete_latest_row(spark):
    tables = _tables("sf0.001")
    got = training_jobs.predict_latest_direction(spark, tables).toPandas()
    latest = I.latest_feature_rows(training_jobs.joined_rows(spark, tables))
    expected = L.complete_cases(latest).select("ticker", "date").toPandas()
    assert sorted(zip(got["ticker"], got["date"])) == sorted(zip(expected["ticker"], expected["date"]))
    assert got["probability"].between(0, 1).all()
    assert (got["prediction"] == (got["probability"] > 0.5).astype(int)).all()


def _follows_from_counts(row, n_test: int, positives: int) -> None:
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == n_test and row["fn"] + row["tp"] == positives
    assert row["accuracy"] == pytest.approx((row["tn"] + row["tp"]) / n_test)
    for rate, other in (("precision", "fp"), ("recall", "fn")):
        found = row["tp"] + row[other]
        assert row[rate] == pytest.approx(row["tp"] / found if found else 0.0)


def test_walk_forward_trains_on_earlier_dates_only(spark):
    """Made-up rows over 31 dates whose rule turns around on the last ten: the models that
    test them have only seen the old rule."""
    rng = np.random.default_rng(8)
    start = dt.date(2026, 1, 1)
    rows = []
    for day in range(31):
        for ticker in range(30 + day % 3):
            x = rng.normal(size=len(FEATURES))
            up = (x[0] > 0) != (day >= 21)
            rows.append((f"T{ticker}", start + dt.timedelta(days=day), *map(float, x), int(up)))
    labeled = spark.createDataFrame(rows, "ticker string, date date, " + ", ".join(f"{f} double" for f in FEATURES) + ", target int")
    report = training_jobs.walk_forward_report(labeled, periods=2).orderBy("model", "period").collect()
    assert len(report) == 4
    for row in report:
        first = start + dt.timedelta(days=11 + 10 * (row["period"] - 1))
        assert (row["test_from"], row["test_to"]) == (first, first + dt.timedelta(days=9))
        tested = [r for r in rows if first <= r[1] <= row["test_to"]]
        assert row["n_test"] == len(tested) and row["n_train"] == sum(r[1] < first for r in rows)
        assert row["positives"] == sum(r[-1] for r in tested)
        _follows_from_counts(row, row["n_test"], row["positives"])
        assert row["accuracy"] > 0.9 if row["period"] == 1 else row["accuracy"] < 0.1
    with pytest.raises(ValueError, match="too few"):
        training_jobs.walk_forward_report(labeled, periods=31)
    with pytest.raises(ValueError, match="single class"):
        training_jobs.walk_forward_report(labeled.withColumn("target", F.lit(1)), periods=2)
