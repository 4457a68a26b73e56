"""Compare a Spark result with a pandas frame row for row, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("zones", "districts", "weather_obs", "usage_monthly", "population_monthly", "policy_windows",
              "price_scenarios")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual_rows, expected_rows, cols, rtol=1e-9, atol=1e-9):
    assert len(actual_rows) == len(expected_rows), f"row count {len(actual_rows)} != {len(expected_rows)}"
    a_sorted = sorted(actual_rows, key=_sort_key)
    e_sorted = sorted(expected_rows, key=_sort_key)
    for a, e in zip(a_sorted, e_sorted):
        for c, x, y in zip(cols, a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or (x is None and y is None), f"{c}: {a} vs {e}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rtol, abs_tol=atol), f"{c}: {x} != {y} in {a} vs {e}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {a} vs {e}"


def assert_frame_matches(spark_df, expected: pd.DataFrame, keys, rtol=1e-9, atol=1e-9):
    cols = list(spark_df.columns)
    assert set(cols) == set(expected.columns), f"columns {cols} vs {list(expected.columns)}"
    actual = spark_df.toPandas()
    a_rows = rows_of(actual, cols)
    e_rows = rows_of(expected, cols)
    key_idx = [cols.index(k) for k in keys]
    a_keys = [tuple(r[i] for i in key_idx) for r in a_rows]
    assert len(set(a_keys)) == len(a_keys), "duplicate keys in result"
    assert_same_rows(a_rows, e_rows, cols, rtol, atol)
