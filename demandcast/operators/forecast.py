"""Forecast frames, what-if scenarios and their totals.

Every series is evaluated under every scenario, so scenarios are a table that
is paired with all rows; dashboard settings are fixed lists that are expanded in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import shift_years
from demandcast.operators.panel import MODEL_FEATURES

KEYS = ("district_id",)
POINT_RATES = (0.0, 0.10, -0.10)
GRID_PRICE_CHANGES = tuple(range(-30, 31, 5))
GRID_YEARS = tuple(range(1, 11))


def future_frame(panel: DataFrame, template_year: int = 2024, years: int = 10,
                 features: Sequence[str] = MODEL_FEATURES, keys: Sequence[str] = KEYS) -> DataFrame:
    """Repeat the template year's rows for horizon years 1..years; only date and year move."""
    start = F.lit(f"{template_year}-01-01").cast("date")
    end = F.lit(f"{template_year + 1}-01-01").cast("date")
    template = panel.filter((F.col("date") >= start) & (F.col("date") < end))
    expanded = template.select(*keys, "date", "year", *features,
                               F.explode(F.sequence(F.lit(1), F.lit(years))).alias("horizon_year"))
    return expanded.select(
        *keys,
        shift_years(F.col("date"), F.col("horizon_year")).alias("date"),
        "horizon_year",
        (F.col("year") + F.col("horizon_year")).alias("year"),
        *features,
    )


def with_scenarios(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One copy of every row per scenario, with ``scenario`` and ``rate``."""
    return df.crossJoin(scenarios.select("scenario", F.col("rate").cast("double").alias("rate")))


def with_rates(df: DataFrame, rates: Sequence[float] = POINT_RATES) -> DataFrame:
    """One copy of every row per relative price change ``rate``."""
    return df.withColumn("rate", F.explode(F.array(*[F.lit(float(r)) for r in rates])))


def elasticity_scaled(base: Column, elasticity: Column, rate: Column) -> Column:
    """``base × (1 + e × rate)``: the linear elasticity rule."""
    return base * (F.lit(1.0) + elasticity * rate)


def scenario_totals(df: DataFrame, value: str = "pred", baseline: str = "status_quo",
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """Horizon total per series and scenario, its change from the baseline and the percent."""
    totals = df.groupBy(*keys, "scenario", "rate").agg(F.sum(value).alias("total"))
    base = F.max(F.when(F.col("scenario") == F.lit(baseline), F.col("total"))).over(Window.partitionBy(*keys))
    totals = totals.withColumn("base_total", base)
    return totals.withColumns(
        {
            "change": F.col("total") - F.col("base_total"),
            "change_pct": F.try_divide(F.col("total") - F.col("base_total"), F.col("base_total")) * 100,
        }
    )


def policy_grid(baseline: DataFrame, elasticity: DataFrame, value: str = "pred",
                price_changes: Sequence[int] = GRID_PRICE_CHANGES, years: Sequence[int] = GRID_YEARS,
                keys: Sequence[str] = KEYS) -> DataFrame:
    """Totals for every price change and horizon, from yearly baseline sums.

    ``baseline`` has ``horizon_year`` and ``value``; ``elasticity`` has
    ``keys`` and ``elasticity_used``.
    """
    yearly = baseline.groupBy(*keys, "horizon_year").agg(F.sum(value).alias("year_total"))
    running = Window.partitionBy(*keys).orderBy("horizon_year").rowsBetween(Window.unboundedPreceding, 0)
    horizon = yearly.select(
        *keys, F.col("horizon_year").alias("years"), F.sum("year_total").over(running).alias("base_total")
    ).filter(F.col("years").isin(*years))
    grid = horizon.join(elasticity.select(*keys, "elasticity_used"), list(keys), "inner").withColumn(
        "price_change_pct", F.explode(F.array(*[F.lit(int(p)) for p in price_changes]))
    )
    total = elasticity_scaled(F.col("base_total"), F.col("elasticity_used"), F.col("price_change_pct") / F.lit(100.0))
    grid = grid.withColumn("total", total)
    return grid.select(
        *keys,
        F.col("price_change_pct").cast("int").alias("price_change_pct"),
        F.col("years").cast("int").alias("years"),
        "base_total",
        "total",
        (F.col("total") - F.col("base_total")).alias("change"),
        (F.try_divide(F.col("total") - F.col("base_total"), F.col("base_total")) * 100).alias("change_pct"),
    )


def recursive_forecast(
    steps: DataFrame,
    group_keys: Sequence[str],
    seed: str,
    step_fields: Sequence[str],
    predict: Callable[[Column, Column], Column],
) -> DataFrame:
    """Feed each prediction back as the next step's ``prev_demand``.

    ``steps`` holds one row per group and step, with ``date``, the
    ``step_fields`` the model needs, the ``seed`` (the first step's previous
    demand) and any per-group model columns. ``predict(step, prev)`` builds
    the model as a column expression of a step struct and the previous
    demand. Steps are gathered per group (a bounded horizon), sorted by date
    and folded with ``aggregate`` inside the JVM, then exploded back to rows.
    """
    model_cols = [c for c in steps.columns if c not in (*group_keys, "date", seed, *step_fields)]
    grouped = steps.groupBy(*group_keys).agg(
        F.array_sort(F.collect_list(F.struct("date", *step_fields))).alias("_steps"),
        F.first(seed).alias("_seed"),
        *[F.first(c).alias(c) for c in model_cols],
    )
    out_type = "array<struct<date:date,prev_demand:double,pred:double>>"
    init = F.struct(F.col("_seed").cast("double").alias("prev"), F.array().cast(out_type).alias("out"))

    def merge(acc, s):
        pred = predict(s, acc["prev"]).cast("double")
        row = F.struct(s["date"].alias("date"), acc["prev"].alias("prev_demand"), pred.alias("pred"))
        return F.struct(pred.alias("prev"), F.concat(acc["out"], F.array(row)).alias("out"))

    folded = grouped.select(*group_keys, F.aggregate("_steps", init, merge)["out"].alias("_out"))
    exploded = folded.select(*group_keys, F.posexplode("_out").alias("_pos", "_r"))
    return exploded.select(
        *group_keys,
        F.col("_r.date").alias("date"),
        (F.col("_pos") + 1).cast("int").alias("step"),
        F.col("_r.prev_demand").alias("prev_demand"),
        F.col("_r.pred").alias("pred"),
    )


def round_half_up(col: Column, digits: int = 2) -> Column:
    return F.round(col, digits)


def signed_percent_label(col: Column, digits: int = 2) -> Column:
    """'+1.25%' / '-0.62%' from a percent value rounded half up; NULL stays NULL."""
    r = F.round(col, digits)
    sign = F.when(r >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.when(r.isNotNull(), F.concat(sign, F.format_string(f"%.{digits}f", F.abs(r)), F.lit("%")))


def report_units(df: DataFrame, divisor: float = 1e6, digits: int = 2, keys: Sequence[str] = KEYS) -> DataFrame:
    """Scenario totals in reporting units with signed percent labels."""
    suffix = {1e4: "1e4", 1e6: "1e6", 1e8: "1e8"}.get(divisor, "units")
    return df.select(
        *keys,
        "scenario",
        round_half_up(F.col("total") / F.lit(divisor), digits).alias(f"total_{suffix}"),
        round_half_up(F.col("change") / F.lit(divisor), digits).alias(f"change_{suffix}"),
        signed_percent_label(F.col("change_pct"), digits).alias("pct_label"),
    )
