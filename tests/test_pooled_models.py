"""Models over the rows of all series: against NumPy, and stopped runs against unbroken ones."""

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from demandcast.operators.policy import relief_calendar

X = ["x1", "x2"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up standardized months of three series, the last third of each held out."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(90, 2))
    y = np.sin(x[:, 0]) - 0.4 * x[:, 1] + 0.1 * rng.normal(size=90)
    values = [(i % 3, i // 3, "train" if i < 60 else "test", *map(float, x[i]), float(y[i])) for i in range(90)]
    return spark.createDataFrame(values, "district_id long, date long, split string, x1 double, x2 double, y double").cache()


@pytest.mark.parametrize("zone,start,fails", [(1, "2020-03-01", True), (None, "2020-03-01", True), (1, "2020-04-01", False), (2, "2020-03-01", False)])
def test_overlapping_relief_windows_stop_the_job(spark, zone, start, fails):
    day = dt.date.fromisoformat
    windows = [(1, 1, day("2020-01-01"), day("2020-03-31"), 0.5, 0.5), (2, zone, day(start), day("2020-05-31"), 1.0, 0.1)]
    windows = spark.createDataFrame(windows, "window_id long, zone_id long, start_date date, end_date date, rate double, share double")
    calendar = relief_calendar(spark.createDataFrame([(1,), (2,)], "zone_id long"), windows)
    if fails:
        with pytest.raises(Exception, match="relief windows overlap in 2020-03"):
            calendar.collect()
    else:
        assert calendar.where("discount > 0").count() == {1: 5, 2: 6}[zone]
