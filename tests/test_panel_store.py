"""The stored feature panel follows its input files: a changed table rebuilds it."""

import os
import tempfile

from pyspark.sql import functions as F

from demandcast.plans.common import feature_panel, feature_panel_plan
from demandcast.sources.schemas import RAW_TABLES
from demandcast.sources.tables import read_table
from tests.compare import assert_frame_matches


def test_stored_panel_is_rebuilt_when_an_input_changes(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    data_dir = tempfile.mkdtemp(prefix="panel-store-input-")
    for name in RAW_TABLES:
        read_table(spark, source, name).write.mode("overwrite").parquet(os.path.join(data_dir, f"{name}.parquet"))
    first = feature_panel(spark, data_dir)
    assert_frame_matches(first, feature_panel_plan(spark, data_dir).toPandas(), ["district_id", "date"])
    dropped = int(first.agg(F.min("district_id")).first()[0])

    usage = read_table(spark, source, "usage_monthly").filter(F.col("district_id") != dropped)
    usage.write.mode("overwrite").parquet(os.path.join(data_dir, "usage_monthly.parquet"))
    second = feature_panel(spark, data_dir)
    assert second.filter(F.col("district_id") == dropped).count() == 0
    assert_frame_matches(second, feature_panel_plan(spark, data_dir).toPandas(), ["district_id", "date"])
