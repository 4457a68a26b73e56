"""Shared building blocks of the jobs: inputs, the panel and its cleaned form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators.panel import build_panel, clean_panel, with_split
from demandcast.operators.policy import relief_calendar
from demandcast.operators.resample import zone_monthly_weather
from demandcast.sources.population import population_by_month
from demandcast.sources.schemas import PANEL
from demandcast.sources.store import input_fingerprint, reuse_or_build, new_version
from demandcast.sources.tables import read_table
from demandcast.sources.usage import usage_by_month
from demandcast.sources.weather import current_observations
from demandcast.workers import package_digest


def usage_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_by_month(read_table(spark, data_dir, "usage_monthly"))


def population_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_by_month(read_table(spark, data_dir, "population_monthly"))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_observations(read_table(spark, data_dir, "weather_obs"))


def zone_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_monthly_weather(observations(spark, data_dir), read_table(spark, data_dir, "zones"))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return relief_calendar(read_table(spark, data_dir, "zones"), read_table(spark, data_dir, "policy_windows"))


PANEL_INPUTS = ("usage_monthly", "population_monthly", "weather_obs", "districts", "policy_windows", "zones")


def feature_panel_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled monthly feature panel as a lazy plan over the raw tables."""
    return build_panel(
        usage_months(spark, data_dir),
        read_table(spark, data_dir, "districts"),
        zone_weather(spark, data_dir),
        population_months(spark, data_dir),
        read_table(spark, data_dir, "policy_windows"),
    )


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature panel, built once per state of its input files and code, then read back.

    Jobs read the panel several times (fit, score, forecast); computing it
    from the raw tables each time would rescan the weather feed, the largest
    input, once per use. The stored table is keyed by a fingerprint of the
    input files and the package code, so any change to either rebuilds it.
    """
    fp = input_fingerprint(spark, data_dir, PANEL_INPUTS, "panel:" + package_digest())
    stored = reuse_or_build(spark, "panel_store", data_dir, fp, lambda: feature_panel_plan(spark, data_dir))
    return stored.select(*[f.name for f in PANEL.fields])


def modelling_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned panel rows with their train/test split."""
    return with_split(clean_panel(feature_panel(spark, data_dir)))


def materialize(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write ``df`` as Parquet in the store and return the table read back.

    Used where a plan is read several times (model fits, then scoring): the
    written table cuts the lineage, and a lost executor recomputes from it
    rather than from the raw inputs.
    """
    path = new_version(spark, f"_stage/{name}", data_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
