"""Ingest jobs: validated usage, decoded population, current weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.plans.common import observations, population_months, usage_months
from demandcast.sources.store import new_version
from demandcast.sources.tables import read_table
from demandcast.sources.usage import quarantine_usage


def write_usage_quarantine(spark: SparkSession, data_dir: str) -> str:
    """Write the invalid usage lines with ``line_no`` and raw period text; returns the path."""
    path = new_version(spark, "usage_quarantine", data_dir)
    quarantine_usage(read_table(spark, data_dir, "usage_monthly")).write.mode("overwrite").parquet(path)
    return path


def ingest_usage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated monthly usage: quarantine bad lines, keep the first line per district and month."""
    write_usage_quarantine(spark, data_dir)
    validated = usage_months(spark, data_dir)
    path = new_version(spark, "usage_validated", data_dir)
    validated.write.mode("overwrite").parquet(path)
    return spark.read.schema(validated.schema).parquet(path)


def ingest_population_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded monthly population, first line per district and month."""
    decoded = population_months(spark, data_dir)
    path = new_version(spark, "population_decoded", data_dir)
    decoded.write.mode("overwrite").parquet(path)
    return spark.read.schema(decoded.schema).parquet(path)


def ingest_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current observation per station and time, NaN read as missing."""
    current = observations(spark, data_dir)
    path = new_version(spark, "weather_current", data_dir)
    current.write.mode("overwrite").parquet(path)
    return spark.read.schema(current.schema).parquet(path)
