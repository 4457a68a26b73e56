"""Incremental jobs over the raw usage export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.store import input_fingerprint, table_path
from demandcast.sources.tables import read_table
from demandcast.streaming.upsert import merge_in_batches
from demandcast.workers import package_digest


def usage_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the stored monthly table in line_no batches, resuming after a stop."""
    fp = input_fingerprint(spark, data_dir, ["usage_monthly"], package_digest())
    store = table_path(spark, f"usage_merge/fp={fp}", data_dir)
    return merge_in_batches(spark, read_table(spark, data_dir, "usage_monthly"), store)
