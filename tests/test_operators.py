"""Operators on small hand-built inputs with values worked out from their definitions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.functions.dates import decode_year_month, parse_dotted_date
from demandcast.operators import forecast as fc
from demandcast.operators.policy import relief_calendar
from demandcast.operators.reports import linear_trend, price_index
from demandcast.operators.resample import zone_monthly_weather
from demandcast.operators.scaling import fit_scaler, standardize
from demandcast.operators.windows import fill_gaps, index_to_first, lag_feature, normalize_by_mean
from demandcast.sources.usage import first_line_per_key

D = dt.date


def series(spark, values, col="v"):
    rows = [(1, D(2020, i + 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"district_id long, date date, {col} double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_dotted_dates(spark):
    texts = ["2018.1.1", "2018.01.01", "", "N/A", "TBD", "2019.13.01", "2020.02.30", "2021-03-01", "2018.1.31"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_dotted_date(F.col("t")).alias("d")).collect()}
    assert got["2018.1.1"] == D(2018, 1, 1) and got["2018.01.01"] == D(2018, 1, 1)
    assert got["2018.1.31"] == D(2018, 1, 31)
    for bad in ["", "N/A", "TBD", "2019.13.01", "2020.02.30", "2021-03-01"]:
        assert got[bad] is None


def test_year_month_numbers_read_october(spark):
    df = spark.createDataFrame([(2021.01,), (2021.10,), (2021.1,), (2021.11,), (2021.12,)], "v double")
    got = [r["m"] for r in df.select(decode_year_month(F.col("v")).alias("m")).collect()]
    assert got == [D(2021, 1, 1), D(2021, 10, 1), D(2021, 10, 1), D(2021, 11, 1), D(2021, 12, 1)]


def test_first_line_keeps_null_measures(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1), 2, 9.0), (1, D(2020, 1, 1), 1, None)],
                               "district_id long, month date, line_no long, value double")
    out = first_line_per_key(df, ["district_id", "month"], "line_no", ["line_no", "value"]).collect()
    assert len(out) == 1 and out[0]["line_no"] == 1 and out[0]["value"] is None


def test_fill_backward_then_forward(spark):
    df = series(spark, [None, 1.0, None, None, 4.0, None])
    assert ordered(fill_gaps(df, ["v"], ["district_id"]), "v") == [1.0, 1.0, 4.0, 4.0, 4.0, 4.0]


def test_lag_then_fill(spark):
    df = series(spark, [10.0, 20.0, 30.0]).withColumn("p", lag_feature("v", ["district_id"]))
    assert ordered(fill_gaps(df, ["p"], ["district_id"]), "p") == [10.0, 10.0, 20.0]


def test_mean_and_first_indices(spark):
    df = series(spark, [1.0, None, 3.0]).withColumn("n", normalize_by_mean("v", ["district_id"]))
    assert ordered(df, "n") == [0.5, None, 1.5]
    df = series(spark, [None, 2.0, 4.0]).withColumn("n", index_to_first("v", ["district_id"]))
    assert ordered(df, "n") == [None, None, None]


def test_relief_calendar_window_edges(spark):
    zones = spark.createDataFrame([(1,), (2,)], "zone_id long")
    windows = spark.createDataFrame(
        [(1, None, D(2021, 7, 1), D(2022, 6, 30), 0.5, 0.23), (2, 2, D(2019, 3, 15), D(2019, 5, 31), 0.3, 0.5)],
        "window_id long, zone_id long, start_date date, end_date date, rate double, share double",
    )
    cal = {(r["zone_id"], r["month"]): r["discount"] for r in relief_calendar(zones, windows).collect()}
    assert len(cal) == 2 * 84
    assert cal[(1, D(2021, 6, 1))] == 0.0
    assert cal[(1, D(2021, 7, 1))] == pytest.approx(0.115)
    assert cal[(1, D(2022, 6, 1))] == pytest.approx(0.115)
    assert cal[(1, D(2022, 7, 1))] == 0.0
    # A window starting mid-month does not cover that month's first day.
    assert cal[(2, D(2019, 3, 1))] == 0.0 and cal[(2, D(2019, 4, 1))] == pytest.approx(0.15)


def test_monthly_weather_keeps_empty_months(spark):
    ts = dt.datetime
    obs = spark.createDataFrame(
        [(7, 1, ts(2018, 1, 2, 9), 1.0, 2.0), (7, 1, ts(2018, 1, 3, 9), 3.0, None),
         (7, 1, ts(2018, 1, 4, 9), None, 5.0), (7, 1, ts(2018, 3, 1, 9), 10.0, 0.0)],
        "station_id long, zone_id long, obs_ts timestamp_ntz, temperature double, precipitation double",
    )
    zones = spark.createDataFrame([(1,)], "zone_id long")
    got = {r["month"]: r for r in zone_monthly_weather(obs, zones).collect()}
    assert (got[D(2018, 1, 1)]["temperature"], got[D(2018, 1, 1)]["precipitation"]) == (2.0, 7.0)
    assert (got[D(2018, 2, 1)]["temperature"], got[D(2018, 2, 1)]["precipitation"]) == (None, 0.0)
    assert (got[D(2018, 3, 1)]["temperature"], got[D(2018, 3, 1)]["precipitation"]) == (10.0, 0.0)


@pytest.mark.parametrize("train,test,expected", [([1.0, 3.0], [5.0], [-1.0, 1.0, 3.0]),
                                                 ([7.0, 7.0], [9.0], [0.0, 0.0, 2.0])])
def test_scaler_uses_training_rows_only(spark, train, test, expected):
    df = series(spark, train + test).withColumn(
        "split", F.when(F.col("date") < F.lit(D(2020, len(train) + 1, 1)), "train").otherwise("test"))
    scaler = fit_scaler(df.filter(F.col("split") == "train"), ["v"])
    assert ordered(standardize(df, scaler, ["v"]), "v_z") == expected


def test_trend_line(spark):
    out = linear_trend(series(spark, [5.0, 7.0, 9.0], "demand")).orderBy("date").collect()
    assert (out[0]["slope"], out[0]["intercept"]) == (2.0, 5.0)
    assert [r["trend"] for r in out] == [5.0, 7.0, 9.0]


def test_percent_labels(spark):
    df = spark.createDataFrame([(1.25,), (-0.62,), (0.0,), (None,), (-0.001,)], "p double")
    got = [r[0] for r in df.select(fc.signed_percent_label(F.col("p"))).collect()]
    assert got == ["+1.25%", "-0.62%", "+0.00%", None, "+0.00%"]


def test_recursive_fold(spark):
    steps = spark.createDataFrame(
        [(1, "s", D(2025, m, 1), 100.0, float(m)) for m in (3, 1, 2)],
        "district_id long, scenario string, date date, seed double, x double",
    )
    out = fc.recursive_forecast(steps, ["district_id", "scenario"], "seed", ["x"],
                                lambda s, prev: F.lit(10.0) + F.lit(0.5) * prev + s["x"])
    rows = out.orderBy("step").collect()
    assert [r["pred"] for r in rows] == [61.0, 42.5, 34.25]
    assert [r["prev_demand"] for r in rows] == [100.0, 61.0, 42.5]


def test_price_index(spark):
    rows = [(1, D(2020, i + 1, 1), v) for i, v in enumerate([0.0, 10.0, 0.0, 10.0])]
    df = spark.createDataFrame(rows, "district_id long, month date, price_delta_pct double")
    got = [r[0] for r in df.select(price_index(df)).collect()]
    assert got == pytest.approx([100.0, 110.0, 110.0, 121.0])


def test_scenario_totals(spark):
    rows = [(1, "status_quo", 0.0, 10.0), (1, "status_quo", 0.0, 10.0), (1, "up_10", 0.1, 9.0), (1, "up_10", 0.1, 9.0)]
    df = spark.createDataFrame(rows, "district_id long, scenario string, rate double, pred double")
    got = {r["scenario"]: r for r in fc.scenario_totals(df).collect()}
    assert got["up_10"]["total"] == 18.0 and got["up_10"]["base_total"] == 20.0
    assert got["up_10"]["change_pct"] == pytest.approx(-10.0) and got["status_quo"]["change"] == 0.0
