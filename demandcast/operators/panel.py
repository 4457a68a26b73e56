"""The monthly feature panel.

One lazy plan: the validated usage months decide which rows exist; zone
weather, population and the relief windows are left-joined on month; the
features are derived per district in date order; and finally every column's
gaps are filled (backward, then forward).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import cyclic_cos, cyclic_sin
from demandcast.operators.policy import with_relief
from demandcast.operators.windows import fill_gaps, index_to_first, lag_feature, normalize_by_mean
from demandcast.sources.schemas import PANEL

KEYS = ("district_id",)

# The seven model inputs, in model order.
MODEL_FEATURES = (
    "temperature",
    "precipitation",
    "prev_demand",
    "population_norm",
    "month_sin",
    "month_cos",
    "price",
)
LABEL = "demand"

PANEL_COLUMNS = tuple(f.name for f in PANEL.fields)
FILLED_COLUMNS = tuple(c for c in PANEL_COLUMNS if c not in ("district_id", "date"))


def adjust_price(fee: str, discount: str):
    """Fee after a relative discount: ``fee × (1 − discount)``."""
    return F.col(fee) * (F.lit(1.0) - F.col(discount))


def join_covariates(
    usage: DataFrame, districts: DataFrame, zone_weather: DataFrame, population: DataFrame, windows: DataFrame
) -> DataFrame:
    """Left-join the district's zone, zone weather, population and discount onto usage months."""
    zone_of = districts.select("district_id", "zone_id")
    weather = zone_weather.select("zone_id", "month", "temperature", "precipitation")
    pop = population.select("district_id", "month", "population")
    joined = (
        usage.join(zone_of, "district_id", "left")
        .join(pop, ["district_id", "month"], "left")
        .join(weather, ["zone_id", "month"], "left")
    )
    return with_relief(joined, windows)


def derive_features(joined: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Calendar parts, lag, fee and population indices, cyclic month and price."""
    df = joined.select(
        *keys,
        F.col("month").alias("date"),
        F.col("current_demand").alias("demand"),
        "avg_fee",
        "price_delta_pct",
        "price_level",
        "temperature",
        "precipitation",
        "population",
        F.coalesce("discount", F.lit(0.0)).alias("discount"),
    )
    df = df.withColumns(
        {
            "month": F.month("date"),
            "year": F.year("date"),
            "prev_demand": lag_feature("demand", keys),
            "effective_fee": normalize_by_mean("avg_fee", keys),
            "population_norm": index_to_first("population", keys),
        }
    )
    df = df.withColumns(
        {
            "month_sin": cyclic_sin(F.col("month")),
            "month_cos": cyclic_cos(F.col("month")),
            "price": adjust_price("effective_fee", "discount"),
        }
    )
    return df


def build_panel(
    usage: DataFrame,
    districts: DataFrame,
    zone_weather: DataFrame,
    population: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """The filled feature panel, with the columns of ``schemas.PANEL``."""
    derived = derive_features(join_covariates(usage, districts, zone_weather, population, windows), keys)
    filled = fill_gaps(derived, FILLED_COLUMNS, keys)
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in PANEL.fields])


def clean_panel(panel: DataFrame) -> DataFrame:
    """Rows usable for modelling: demand and all seven features present."""
    cond = F.col(LABEL).isNotNull()
    for c in MODEL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return panel.filter(cond)


def with_split(df: DataFrame, last_train_month: str = "2022-12-01", date_col: str = "date") -> DataFrame:
    """``split`` is 'train' up to the last training month, else 'test'."""
    return df.withColumn(
        "split",
        F.when(F.col(date_col) <= F.lit(last_train_month).cast("date"), F.lit("train")).otherwise(F.lit("test")),
    )
