"""Incremental jobs keep every row through late data, corrections and restarts."""

import datetime as dt

from demandcast.operators.panel import join_covariates
from demandcast.sources.schemas import USAGE_MONTHLY, WEATHER_OBS
from demandcast.streaming.upsert import committed_batches, merge_in_batches
from demandcast.streaming.usage_stream import read_kept, run_usage_stream
from demandcast.streaming.weather_stream import read_monthly, run_weather_stream

LINE = "line_no long, district_id long, period_text string, current_demand long, avg_fee double, price_delta_pct double, price_level double"


def _lines(spark, rows):
    data = [(no, district, text, demand, 1.0, 0.0, 100.0) for no, district, text, demand in rows]
    return spark.createDataFrame(data, LINE).select([f.name for f in USAGE_MONTHLY.fields])


def _land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}-{name}")
    part = next((folder.parent / f"{folder.name}-{name}").glob("part-*"))
    folder.mkdir(exist_ok=True)
    (folder / f"{name}.parquet").write_bytes(part.read_bytes())


def test_relief_reaches_months_after_the_usual_span(spark):
    month = dt.date(2025, 3, 1)
    usage = spark.createDataFrame([(1, month)], "district_id long, month date")
    windows = spark.createDataFrame([(7, None, month, month, 0.5, 0.2)], "window_id long, zone_id long, start_date date, end_date date, rate double, share double")
    weather = spark.createDataFrame([], "zone_id long, month date, temperature double, precipitation double")
    people = spark.createDataFrame([], "district_id long, month date, population double")
    districts = spark.createDataFrame([(1, 3)], "district_id long, zone_id long")
    assert join_covariates(usage, districts, weather, people, windows).first()["discount"] == 0.1


def test_usage_stream_takes_the_smaller_line_that_comes_later(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    _land(_lines(spark, [(5, 1, "2020.01.01", 50)]), landing, "a")
    (tmp_path / "out" / "kept" / "batch_id=0" / "_temporary").mkdir(parents=True)
    run_usage_stream(spark, str(landing), out, str(tmp_path / "checkpoint"))
    _land(_lines(spark, [(2, 1, "2020.01.01", 20)]), landing, "b")
    run_usage_stream(spark, str(landing), out, str(tmp_path / "checkpoint"))
    assert [(r["line_no"], r["current_demand"]) for r in read_kept(spark, out).collect()] == [(2, 20.0)]


def test_merge_resumes_with_another_batch_size(spark, tmp_path):
    lines = _lines(spark, [(no, no, "2020.01.01", no) for no in range(20)])
    merge_in_batches(spark, lines.where("line_no < 8"), str(tmp_path / "store"), batch_size=4)
    merged = merge_in_batches(spark, lines, str(tmp_path / "store"), batch_size=9)
    assert sorted(r["line_no"] for r in merged.collect()) == list(range(20))
    assert committed_batches(spark, str(tmp_path / "store")) == [3, 7, 16, 19]


def test_weather_stream_counts_late_rows_and_moves_corrected_zones(spark, tmp_path):
    at, landing, out = dt.datetime(2020, 1, 5, 9), tmp_path / "landing", str(tmp_path / "out")
    row = lambda station, zone, loaded, t: (station, zone, at, t, 0.0, loaded)
    names = "station_id long, zone_id long, obs_ts timestamp_ntz, temperature double, precipitation double, loaded_at timestamp_ntz"
    frame = lambda rows: spark.createDataFrame(rows, names).select([f.name for f in WEATHER_OBS.fields])
    _land(frame([row(1, 1, at, 3.0)]), landing, "a")
    run_weather_stream(spark, str(landing), out, str(tmp_path / "checkpoint"))
    _land(frame([row(1, 2, at + dt.timedelta(days=2), 4.0), row(2, 2, at + dt.timedelta(days=100), 6.0)]), landing, "b")
    run_weather_stream(spark, str(landing), out, str(tmp_path / "checkpoint"))
    zones = spark.createDataFrame([(1,), (2,)], "zone_id long")
    january = read_monthly(spark, out, zones).where("month = date'2020-01-01'").orderBy("zone_id").collect()
    assert [(r["n_obs"], r["temperature"]) for r in january] == [(0, None), (2, 5.0)]
