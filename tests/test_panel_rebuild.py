"""Incremental panel rebuild: change detection, stopped runs that resume, and equality with a full build."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from demandcast.plans.common import feature_panel_plan
from demandcast.plans.panel_rebuild import rebuild_panel, stored_panel
from demandcast.sources.schemas import RAW_TABLES
from demandcast.sources.tables import read_table
from tests.compare import assert_frame_matches

BUCKETS = 4


def _write_tables(spark, source_dir, target_dir, changes=None):
    for name in RAW_TABLES:
        df = read_table(spark, source_dir, name)
        if changes and name in changes:
            df = changes[name](df)
        df.write.mode("overwrite").parquet(os.path.join(target_dir, f"{name}.parquet"))


def _panel_matches(spark, data_dir):
    stored = stored_panel(spark, data_dir, BUCKETS)
    assert_frame_matches(stored, feature_panel_plan(spark, data_dir).toPandas(), ["district_id", "date"])


@pytest.fixture(scope="module")
def source_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_first_run_builds_everything_then_nothing_changes(spark, source_dir):
    data_dir = tempfile.mkdtemp(prefix="rebuild-input-")
    _write_tables(spark, source_dir, data_dir)
    first = rebuild_panel(spark, data_dir, BUCKETS).toPandas()
    assert set(first["status"]) == {"new"}
    assert first["rebuilt"].all()
    _panel_matches(spark, data_dir)
    second = rebuild_panel(spark, data_dir, BUCKETS).toPandas()
    assert set(second["status"]) == {"unchanged"}
    assert not second["rebuilt"].any()
    assert sorted(second["n_rows"]) == sorted(first["n_rows"])


def test_changed_districts_are_rebuilt_and_a_stopped_run_resumes(spark, source_dir, monkeypatch):
    data_dir = tempfile.mkdtemp(prefix="rebuild-input-")
    _write_tables(spark, source_dir, data_dir)
    rebuild_panel(spark, data_dir, BUCKETS).count()

    districts = read_table(spark, source_dir, "districts").toPandas()
    zone = int(districts["zone_id"].value_counts().index[0])
    outside = districts[districts["zone_id"] != zone]["district_id"].tolist()
    district = int(min(outside))
    expected = set(districts[districts["zone_id"] == zone]["district_id"].astype(int)) | {district}

    _write_tables(spark, source_dir, data_dir, {
        "usage_monthly": lambda df: df.withColumn(
            "current_demand",
            F.when(F.col("district_id") == district, F.col("current_demand") + 1).otherwise(F.col("current_demand"))),
        "weather_obs": lambda df: df.withColumn(
            "temperature", F.when(F.col("zone_id") == zone, F.col("temperature") + 0.5).otherwise(F.col("temperature"))),
    })

    written = []

    def stop_after_one(rows, path):
        if written:
            raise KeyboardInterrupt
        written.append(path)
        rows.write.mode("overwrite").parquet(path)

    with monkeypatch.context() as stopped:
        stopped.setattr("demandcast.plans.panel_rebuild._write_bucket", stop_after_one)
        try:
            rebuild_panel(spark, data_dir, BUCKETS)
        except KeyboardInterrupt:
            pass
    resumed = rebuild_panel(spark, data_dir, BUCKETS).toPandas()
    assert set(resumed[resumed["rebuilt"]]["district_id"].astype(int)) == expected
    _panel_matches(spark, data_dir)

    again = rebuild_panel(spark, data_dir, BUCKETS).toPandas()
    assert set(again["status"]) == {"unchanged"}
