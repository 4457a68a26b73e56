"""Jobs over the feature panel and the raw feeds: build, coverage and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import reports
from demandcast.operators.resample import late_arrivals, station_activity as station_activity_op
from demandcast.plans.common import (
    calendar,
    feature_panel,
    feature_panel_plan,
    modelling_panel,
    observations,
    usage_months,
    zone_weather,
)
from demandcast.plans.ingest import write_usage_quarantine
from demandcast.sources.csv_io import read_csv, write_csv
from demandcast.sources.population import decoded_population
from demandcast.sources.schemas import PANEL
from demandcast.sources.store import new_version, table_path
from demandcast.sources.tables import read_table
from demandcast.sources.usage import parse_usage, valid_usage

CANONICAL_CLASSES = ("residential", "commercial", "industrial", "mixed")


def build_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, quarantine bad usage lines, and store the panel partitioned by year."""
    write_usage_quarantine(spark, data_dir)
    path = new_version(spark, "feature_panel", data_dir)
    feature_panel_plan(spark, data_dir).write.mode("overwrite").partitionBy("year").parquet(path)
    stored = spark.read.schema(PANEL).parquet(path)
    return stored.select(*[f.name for f in PANEL.fields])


def monthly_zone_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly zone temperature, precipitation and observation count."""
    return zone_weather(spark, data_dir)


def relief_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discount in force for every zone and month."""
    return calendar(spark, data_dir)


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and observations per zone and month."""
    return station_activity_op(observations(spark, data_dir), read_table(spark, data_dir, "zones"))


def late_weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals and resends per zone and month, for feed monitoring."""
    return late_arrivals(read_table(spark, data_dir, "weather_obs"))


def usage_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each district's usage series."""
    return reports.missing_months(usage_months(spark, data_dir).select("district_id", "month"))


def price_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published tariff index against the one rebuilt from monthly steps."""
    months = usage_months(spark, data_dir)
    rebuilt = months.select(
        "district_id",
        "month",
        F.col("price_level").alias("published_level"),
        reports.price_index(months).alias("rebuilt_level"),
    )
    return rebuilt.withColumn("abs_gap", F.abs(F.col("published_level") - F.col("rebuilt_level")))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null, repeat and invalid-value counts of the raw inputs."""
    usage = read_table(spark, data_dir, "usage_monthly")
    pop = read_table(spark, data_dir, "population_monthly")
    weather = read_table(spark, data_dir, "weather_obs")
    districts = read_table(spark, data_dir, "districts")

    parsed = parse_usage(usage)
    usage_counts = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        *reports.null_counts(usage),
        F.count_if(F.col("period_date").isNull()).alias("invalid_period"),
    )
    usage_repeats = reports.repeat_count(valid_usage(usage), ["district_id", "month"]).withColumnRenamed(
        "n", "repeat_month"
    )
    pop_counts = pop.agg(F.count(F.lit(1)).alias("rows"), *reports.null_counts(pop))
    pop_repeats = reports.repeat_count(decoded_population(pop), ["district_id", "month"]).withColumnRenamed(
        "n", "repeat_month"
    )
    weather_counts = weather.agg(
        F.count(F.lit(1)).alias("rows"),
        *reports.null_counts(weather),
        F.count_if(F.isnan("temperature")).alias("nan_temperature"),
    )
    resends = reports.repeat_count(weather, weather.columns).withColumnRenamed("n", "exact_resend")
    cls = F.col("service_class")
    district_counts = districts.agg(
        F.count(F.lit(1)).alias("rows"),
        *reports.null_counts(districts),
        F.count_if(cls.isNotNull() & ~cls.isin(*CANONICAL_CLASSES)).alias("class_not_canonical"),
    )
    parts = [
        reports.checks_to_rows("usage_monthly", usage_counts),
        reports.checks_to_rows("usage_monthly", usage_repeats),
        reports.checks_to_rows("population_monthly", pop_counts),
        reports.checks_to_rows("population_monthly", pop_repeats),
        reports.checks_to_rows("weather_obs", weather_counts),
        reports.checks_to_rows("weather_obs", resends),
        reports.checks_to_rows("districts", district_counts),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def panel_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last month per district, overall and per split, of the cleaned panel."""
    return reports.coverage_summary(modelling_panel(spark, data_dir))


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten months of every district's panel."""
    head = reports.first_rows(feature_panel(spark, data_dir), 10)
    return head.select(
        "district_id", "row_number", "date", "demand", "prev_demand", "temperature", "precipitation", "population", "price"
    )


SNAPSHOT_COLUMNS = (
    "demand",
    "prev_demand",
    "price",
    "temperature",
    "precipitation",
    "population_norm",
    "month_sin",
    "month_cos",
)


def latest_district_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's most recent panel month with its features."""
    return reports.latest_row(feature_panel(spark, data_dir), SNAPSHOT_COLUMNS)


def policy_cohort_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel month labelled discounted or normal."""
    return reports.policy_cohorts(feature_panel(spark, data_dir))


def policy_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last discounted month and their count per district."""
    return reports.policy_window_summary(feature_panel(spark, data_dir))


def period_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand in relief months against other months per district."""
    return reports.period_contrast(feature_panel(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per season with peak and low season per district."""
    return reports.seasonal_profile(feature_panel(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff steps with mean demand in the year after against the year before."""
    return reports.price_change_events(feature_panel(spark, data_dir))


def _panel_with_districts(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    districts = read_table(spark, data_dir, "districts").select("district_id", *cols)
    return feature_panel(spark, data_dir).join(districts, "district_id", "left")


def zone_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone totals of demand and population per month."""
    return reports.zone_monthly_demand(_panel_with_districts(spark, data_dir, "zone_id"))


def class_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly demand per zone and service class, with a total over classes."""
    return reports.class_demand_summary(_panel_with_districts(spark, data_dir, "zone_id", "service_class"))


def demand_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight line of demand on month position per district since 2023."""
    recent = feature_panel(spark, data_dir).filter(
        F.col("demand").isNotNull() & (F.col("date") >= F.lit("2023-01-01").cast("date"))
    )
    fitted = reports.linear_trend(recent.select("district_id", "date", "demand"))
    return fitted.select("district_id", "date", "demand", "position", "slope", "intercept", "trend")


def panel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as headed CSV in place of the last export, and return it read back with its schema."""
    path = table_path(spark, "feature_panel_csv", data_dir)
    write_csv(feature_panel(spark, data_dir), path)
    return read_csv(spark, path, PANEL)
