"""Model properties: planted coefficients, statuses, exact gradients, training progress."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from demandcast.operators.regression import ols_fit


def planted(spark, n_series=3, n=60, seed=7):
    """Made-up panel with known coefficients: y = 2 + 1.5·a − 0.7·b + noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        for i in range(n):
            a, b = rng.normal(), rng.normal()
            rows.append((s, i, a, b, 2 + 1.5 * a - 0.7 * b + 0.01 * rng.normal()))
    return spark.createDataFrame(rows, "district_id long, t long, a double, b double, y double"), rows


def test_ols_recovers_planted_coefficients_and_matches_lstsq(spark):
    df, rows = planted(spark)
    fit = {r["district_id"]: r for r in ols_fit(df, "y", ["a", "b"]).collect()}
    for s, r in fit.items():
        x = np.array([[1.0, a, b] for (k, _, a, b, _) in rows if k == s])
        y = np.array([y for (k, *_, y) in rows if k == s])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert r["status"] == "ok"
        assert [r["intercept"], r["b_a"], r["b_b"]] == pytest.approx(beta.tolist(), rel=1e-9, abs=1e-9)
        sse = float(((y - x @ beta) ** 2).sum())
        assert r["sse"] == pytest.approx(sse, rel=1e-6)
        cov = sse / (len(y) - 3) * np.linalg.inv(x.T @ x)
        se_a = np.sqrt(r["sse"] / (r["n"] - 3) * r["inv_a"] / r["n"])
        assert se_a == pytest.approx(np.sqrt(cov[1, 1]), rel=1e-6)


def test_ols_statuses(spark):
    rows = [(1, float(i), 5.0, float(i % 3)) for i in range(20)]  # constant regressor: singular
    rows += [(2, float(i), float(i * i), float(i)) for i in range(3)]  # three rows, three terms: too few
    df = spark.createDataFrame(rows, "district_id long, a double, b double, y double")
    status = {r["district_id"]: r["status"] for r in ols_fit(df, "y", ["a", "b"]).collect()}
    assert status == {1: "singular", 2: "too_few_rows"}


def _peak_bytes(call):
    tracemalloc.start()
    try:
        call()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
