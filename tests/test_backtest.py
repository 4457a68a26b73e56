"""The forecast backtest against least squares solved by NumPy, year by year."""

import datetime as dt

import numpy as np
import pytest

from demandcast.operators.panel import MODEL_FEATURES
from demandcast.plans.backtest import backtest_log, earlier_fits, year_frames


@pytest.fixture(scope="module")
def months():
    """Four years of a district, one month missing, and a district with too few rows to fit."""
    rng = np.random.default_rng(3)
    dates = [dt.date(2018 + i // 12, i % 12 + 1, 1) for i in range(48) if i != 20]
    rows = [(1, d, *map(float, rng.normal(size=8))) for d in dates]
    return rows + [(2, dt.date(2019, m, 1), *map(float, rng.normal(size=8))) for m in (1, 2)]


def forecasts(spark, months):
    panel = spark.createDataFrame(months, "district_id long, date date, demand double, " + ", ".join(f"{x} double" for x in MODEL_FEATURES))
    frame = year_frames(panel)
    log = backtest_log(frame, frame.join(earlier_fits(panel), ["district_id", "test_year"]))
    return {(r.district_id, r.test_year, r.method, r.date): r.pred for r in log.collect()}


def test_forecasts_equal_numpy(spark, months):
    expected = {}
    for year in (2020, 2021, 2022):
        for district in (1, 2):
            past = [r for r in months if r[0] == district and r[1].year < year]
            frame = [r for r in past if r[1].year == year - 1]
            moved = [r[1].replace(year=year) for r in frame]
            expected |= {(district, year, "naive", d): r[2] for d, r in zip(moved, frame)}
            if len(past) <= 8 or not frame:
                continue
            design = np.array([[1.0, *r[3:]] for r in past])
            weights = np.linalg.lstsq(design, np.array([r[2] for r in past]), rcond=None)[0]
            before = frame[-1][2]
            at = 1 + MODEL_FEATURES.index("prev_demand")
            for d, r in zip(moved, frame):
                x = np.array([1.0, *r[3:]])
                expected[district, year, "direct", d] = x @ weights
                x[at] = before
                before = expected[district, year, "recursive", d] = x @ weights
    got = forecasts(spark, months)
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=1e-8) for k in expected)


def test_later_demand_changes_no_forecast(spark, months):
    later = [r if r[1].year < 2020 else (*r[:2], r[2] + 100, *r[3:]) for r in months]
    before, after = forecasts(spark, months), forecasts(spark, later)
    assert all(before[k] == after[k] for k in before if k[1] == 2020)
    assert any(before[k] != after[k] for k in before if k[1] == 2021)
