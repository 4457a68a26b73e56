"""Declared schemas of the raw inputs.

Every source is read with its schema, so a file with a wrong or missing
column fails at the scan instead of far downstream.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ZONES = _schema(
    ("zone_id", LongType()),
    ("zone_name", StringType()),
    ("climate", StringType()),
    ("elevation_m", DoubleType()),
)

DISTRICTS = _schema(
    ("district_id", LongType()),
    ("zone_id", LongType()),
    ("district_name", StringType()),
    ("service_class", StringType()),
    ("opened_on", DateType()),
    ("meters", IntegerType()),
)

WEATHER_OBS = _schema(
    ("station_id", LongType()),
    ("zone_id", LongType()),
    ("obs_ts", TimestampNTZType()),
    ("temperature", DoubleType()),
    ("precipitation", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)

USAGE_MONTHLY = _schema(
    ("line_no", LongType()),
    ("district_id", LongType()),
    ("period_text", StringType()),
    ("current_demand", LongType()),
    ("avg_fee", DoubleType()),
    ("price_delta_pct", DoubleType()),
    ("price_level", DoubleType()),
)

POPULATION_MONTHLY = _schema(
    ("line_no", LongType()),
    ("district_id", LongType()),
    ("period_value", DoubleType()),
    ("population", DoubleType()),
)

POLICY_WINDOWS = _schema(
    ("window_id", LongType()),
    ("zone_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("rate", DoubleType()),
    ("share", DoubleType()),
)

PRICE_SCENARIOS = _schema(
    ("scenario", StringType()),
    ("rate", DoubleType()),
)

# Spreadsheet files of single sites, one row per file.
WORKBOOKS = _schema(
    ("file_id", LongType()),
    ("site_id", LongType()),
    ("kind", StringType()),
    ("content", BinaryType()),
)

# Demand exports of the same sites, as CSV files.
DEMAND_FILES = _schema(
    ("site_id", LongType()),
    ("content", BinaryType()),
)

RAW_TABLES = {
    "zones": ZONES,
    "districts": DISTRICTS,
    "weather_obs": WEATHER_OBS,
    "usage_monthly": USAGE_MONTHLY,
    "population_monthly": POPULATION_MONTHLY,
    "policy_windows": POLICY_WINDOWS,
    "price_scenarios": PRICE_SCENARIOS,
    "workbooks": WORKBOOKS,
    "demand_files": DEMAND_FILES,
}

# The monthly feature panel, in output order.
PANEL = _schema(
    ("district_id", LongType()),
    ("date", DateType()),
    ("demand", DoubleType()),
    ("avg_fee", DoubleType()),
    ("price_delta_pct", DoubleType()),
    ("price_level", DoubleType()),
    ("temperature", DoubleType()),
    ("precipitation", DoubleType()),
    ("population", DoubleType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("prev_demand", DoubleType()),
    ("effective_fee", DoubleType()),
    ("population_norm", DoubleType()),
    ("month_sin", DoubleType()),
    ("month_cos", DoubleType()),
    ("discount", DoubleType()),
    ("price", DoubleType()),
)

# The same panel for sites, which are single series outside the districts.
SITE_PANEL = _schema(("site_id", LongType()), *[(f.name, f.dataType) for f in PANEL.fields[1:]])
