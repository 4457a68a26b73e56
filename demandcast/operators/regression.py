"""Ordinary least squares per series.

The data pass is one Spark aggregate per series: counts, means and
population covariances of the regressors and the response (a numerically
stable one-pass form). Only those moments, one row per series, reach Python,
where a batch of small systems is solved at once. Predictions and residuals
are column arithmetic on the joined coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from demandcast.workers import ship_package

KEYS = ("district_id",)
RANK_TOL = 1e-10


def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def ols_moments(df: DataFrame, y: str, xs: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Per-series ``n``, means, population covariances of ``xs`` and with ``y``, and var of ``y``."""
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_y"), F.var_pop(y).alias("var_y")]
    aggs += [F.avg(x).alias(f"mean_{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"cov_{i}_{j}") for i, j in _pairs(k)]
    aggs += [F.covar_pop(x, y).alias(f"cov_{i}_y") for i, x in enumerate(xs)]
    return df.groupBy(*keys).agg(*aggs)


def solve_moments(pdf: pd.DataFrame, k: int, min_rows: int) -> dict[str, np.ndarray]:
    """Solve a batch of centred normal equations.

    Returns coefficients, intercepts, the diagonal of the inverse covariance
    (for standard errors), the residual sum of squares, the condition number
    of the uncentred XᵀX with intercept, and a status per row.
    """
    b = len(pdf)
    n = pdf["n"].to_numpy(float)
    sxx = np.zeros((b, k, k))
    for i, j in _pairs(k):
        v = pdf[f"cov_{i}_{j}"].to_numpy(float, na_value=np.nan)
        sxx[:, i, j] = v
        sxx[:, j, i] = v
    sxy = np.stack([pdf[f"cov_{i}_y"].to_numpy(float, na_value=np.nan) for i in range(k)], axis=1)
    mx = np.stack([pdf[f"mean_{i}"].to_numpy(float, na_value=np.nan) for i in range(k)], axis=1)
    my = pdf["mean_y"].to_numpy(float, na_value=np.nan)
    vy = pdf["var_y"].to_numpy(float, na_value=np.nan)

    status = np.where(n <= min_rows, "too_few_rows", "ok").astype(object)
    finite = np.isfinite(sxx).all(axis=(1, 2)) & np.isfinite(sxy).all(axis=1)
    diag = np.diagonal(sxx, axis1=1, axis2=2)
    scale_ok = (diag > 0).all(axis=1) & finite
    status[(status == "ok") & ~scale_ok] = "singular"
    candidates = np.flatnonzero(status == "ok")

    coef = np.full((b, k), np.nan)
    inv_diag = np.full((b, k), np.nan)
    cond = np.full(b, np.nan)
    if candidates.size:
        s = sxx[candidates]
        d = np.sqrt(np.diagonal(s, axis1=1, axis2=2))
        corr = s / (d[:, :, None] * d[:, None, :])
        eig = np.linalg.eigvalsh(corr)
        full_rank = eig[:, 0] > RANK_TOL * np.maximum(eig[:, -1], 1.0)
        status[candidates[~full_rank]] = "singular"
        good = candidates[full_rank]
        if good.size:
            sg = sxx[good]
            coef[good] = np.linalg.solve(sg, sxy[good][:, :, None])[:, :, 0]
            inv_diag[good] = np.diagonal(np.linalg.inv(sg), axis1=1, axis2=2)
            # Uncentred XᵀX with the intercept column first, for the condition number.
            ng = n[good][:, None, None]
            mg = mx[good]
            xtx = np.empty((good.size, k + 1, k + 1))
            xtx[:, 0, 0] = n[good]
            xtx[:, 0, 1:] = n[good][:, None] * mg
            xtx[:, 1:, 0] = n[good][:, None] * mg
            xtx[:, 1:, 1:] = ng * (sg + mg[:, :, None] * mg[:, None, :])
            ev = np.linalg.eigvalsh(xtx)
            cond[good] = np.sqrt(ev[:, -1] / ev[:, 0])
    intercept = my - np.einsum("bk,bk->b", np.nan_to_num(coef), mx)
    explained = np.einsum("bk,bk->b", np.nan_to_num(coef), np.nan_to_num(sxy))
    sse = np.maximum(n * (vy - explained), 0.0)
    bad = status != "ok"
    intercept[bad] = np.nan
    sse[bad] = np.nan
    return {
        "coef": coef,
        "intercept": intercept,
        "inv_diag": inv_diag,
        "sse": sse,
        "cond": cond,
        "status": status,
    }


def ols_fit(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    keys: Sequence[str] = KEYS,
    min_rows: int | None = None,
) -> DataFrame:
    """Per-series least squares with intercept.

    Output columns: keys, ``n``, ``status`` ('ok', 'too_few_rows' when
    ``n <= min_rows`` (default: the number of terms), 'singular' when the
    design is rank deficient), ``intercept``, ``b_<x>`` per regressor,
    ``inv_<x>`` (diagonal of the inverse covariance matrix), ``sse``,
    ``var_y`` and ``condition_number``. Statistics are NULL unless 'ok'.
    """
    return solved(ols_moments(df, y, xs, keys), xs, keys, len(xs) + 1 if min_rows is None else min_rows)


def within_moments(moments: DataFrame, xs: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Pool the moments of several series into one fit per ``keys`` with a separate intercept for each series.

    Deviations from a series' own means carry no intercept, so their moments just add up. Adds ``n_series``.
    """
    n = F.col("n")
    centred = ["var_y", *[f"cov_{i}_{j}" for i, j in _pairs(len(xs))], *[f"cov_{i}_y" for i in range(len(xs))]]
    pooled = [(F.sum(n * F.col(c)) / F.sum(n)).alias(c) for c in centred]
    zero = [F.lit(0.0).alias(c) for c in ["mean_y", *[f"mean_{i}" for i in range(len(xs))]]]
    sums = moments.groupBy(*keys).agg(F.sum(n).alias("n"), F.count(F.lit(1)).alias("n_series"), *pooled)
    return sums.select("*", *zero)


def solved(moments: DataFrame, xs: Sequence[str], keys: Sequence[str], threshold: int) -> DataFrame:
    """The fits of ``ols_fit`` from the moments of ``ols_moments``."""
    k = len(xs)
    ship_package(moments.sparkSession)
    key_fields = [f for f in moments.schema.fields if f.name in keys]
    out_schema = StructType(
        key_fields
        + [StructField("n", LongType()), StructField("status", StringType()), StructField("intercept", DoubleType())]
        + [StructField(f"b_{x}", DoubleType()) for x in xs]
        + [StructField(f"inv_{x}", DoubleType()) for x in xs]
        + [
            StructField("sse", DoubleType()),
            StructField("var_y", DoubleType()),
            StructField("condition_number", DoubleType()),
        ]
    )

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            res = solve_moments(pdf, k, threshold)
            out = pdf[list(keys)].copy()
            out["n"] = pdf["n"].astype("int64")
            out["status"] = res["status"]
            out["intercept"] = res["intercept"]
            for i, x in enumerate(xs):
                out[f"b_{x}"] = res["coef"][:, i]
            for i, x in enumerate(xs):
                out[f"inv_{x}"] = res["inv_diag"][:, i]
            out["sse"] = res["sse"]
            out["var_y"] = pdf["var_y"].astype(float)
            out["condition_number"] = res["cond"]
            yield out

    fitted = moments.mapInPandas(solve, out_schema)
    # NaN from NumPy becomes NULL so that SQL semantics apply downstream.
    return fitted.select(
        *keys,
        "n",
        "status",
        *[
            F.when(~F.isnan(c), F.col(c)).alias(c)
            for c in ["intercept"] + [f"b_{x}" for x in xs] + [f"inv_{x}" for x in xs]
            + ["sse", "var_y", "condition_number"]
        ],
    )


def linear_prediction(xs: Sequence[str], values: dict[str, Column] | None = None) -> Column:
    """``intercept + Σ b_x · x`` using the joined coefficient columns.

    ``values`` overrides a regressor with another expression (for example a
    scaled price) without changing the row.
    """
    values = values or {}
    pred = F.col("intercept")
    for x in xs:
        pred = pred + F.col(f"b_{x}") * values.get(x, F.col(x))
    return pred
