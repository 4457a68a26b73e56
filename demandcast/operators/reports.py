"""Summary tables over the panel and the raw inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import season_of, season_order
from demandcast.functions.dates import month_sequence
from demandcast.operators.windows import row_position, series_window, whole_series

KEYS = ("district_id",)


def coverage_summary(df: DataFrame, keys: Sequence[str] = KEYS, split_col: str = "split") -> DataFrame:
    """Rows, first and last month per series and split, plus split 'all'; one pass."""
    agg = df.groupingSets([[*keys, split_col], list(keys)], *keys, split_col).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
        F.grouping(split_col).alias("_all"),
    )
    return agg.select(
        *keys,
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col(split_col)).alias("split"),
        "n_months",
        "first_month",
        "last_month",
    )


def first_rows(df: DataFrame, n: int = 10, keys: Sequence[str] = KEYS) -> DataFrame:
    """The ``n`` earliest rows per series with their 1-based ``row_number``."""
    numbered = df.withColumn("row_number", F.row_number().over(series_window(keys)).cast("int"))
    return numbered.filter(F.col("row_number") <= n)


def latest_row(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """The row with the greatest date per series (one aggregate, no sort)."""
    packed = F.max_by(F.struct("date", *columns), F.col("date")).alias("_last")
    return df.groupBy(*keys).agg(packed).select(*keys, "_last.*")


def policy_cohorts(df: DataFrame) -> DataFrame:
    """Label each month 'discounted' (discount > 0) or 'normal'."""
    return df.select(
        *KEYS,
        "date",
        F.when(F.col("discount") > 0, F.lit("discounted")).otherwise(F.lit("normal")).alias("cohort"),
        "discount",
        "demand",
    )


def policy_window_summary(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """First and last discounted month, their count and the summed discount."""
    inside = F.col("discount") > 0
    return df.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("date"))).alias("first_discount_month"),
        F.max(F.when(inside, F.col("date"))).alias("last_discount_month"),
        F.count_if(inside).cast("bigint").alias("n_discount_months"),
        F.coalesce(F.sum(F.when(inside, F.col("discount"))), F.lit(0.0)).alias("total_discount"),
    )


def period_contrast(df: DataFrame, inside=None, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean demand inside against outside a period, and the gap in percent."""
    inside = F.col("discount") > 0 if inside is None else inside
    agg = df.groupBy(*keys).agg(
        F.avg(F.when(inside, F.col("demand"))).alias("mean_inside"),
        F.avg(F.when(~inside, F.col("demand"))).alias("mean_outside"),
        F.count_if(inside).cast("bigint").alias("n_inside"),
        F.count_if(~inside).cast("bigint").alias("n_outside"),
    )
    gap = F.try_divide(F.col("mean_inside") - F.col("mean_outside"), F.col("mean_outside")) * 100
    return agg.withColumn("gap_pct", gap)


def seasonal_profile(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean demand per season, flagging the peak and the low season of each series."""
    seasons = df.groupBy(*keys, season_of(F.col("month")).alias("season")).agg(
        F.avg("demand").alias("mean_demand"), F.count(F.lit(1)).cast("bigint").alias("n_months")
    )
    order = season_order(F.col("season"))
    peak = Window.partitionBy(*keys).orderBy(F.col("mean_demand").desc_nulls_last(), order)
    low = Window.partitionBy(*keys).orderBy(F.col("mean_demand").asc_nulls_last(), order)
    return seasons.select(
        *keys,
        "season",
        "mean_demand",
        "n_months",
        (F.row_number().over(peak) == 1).alias("is_peak"),
        (F.row_number().over(low) == 1).alias("is_low"),
    )


def price_change_events(df: DataFrame, span: int = 12, keys: Sequence[str] = KEYS) -> DataFrame:
    """Tariff-step months with mean demand of the ``span`` rows before and from the step on."""
    w = series_window(keys)
    before = w.rowsBetween(-span, -1)
    after = w.rowsBetween(0, span - 1)
    events = df.select(
        *keys,
        "date",
        "price_delta_pct",
        F.avg("demand").over(before).alias("mean_before"),
        F.avg("demand").over(after).alias("mean_after"),
        F.count(F.lit(1)).over(before).cast("bigint").alias("n_before"),
        F.count(F.lit(1)).over(after).cast("bigint").alias("n_after"),
    ).filter(F.col("price_delta_pct") != 0)
    change = F.try_divide(F.col("mean_after") - F.col("mean_before"), F.col("mean_before")) * 100
    return events.select(
        *keys, "date", "price_delta_pct", "mean_before", "mean_after", change.alias("change_pct"), "n_before", "n_after"
    )


def price_index(df: DataFrame, step_col: str = "price_delta_pct", order: str = "month", keys: Sequence[str] = KEYS):
    """100 × running product of (1 + step/100) per series."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.lit(100.0) * F.product(F.lit(1.0) + F.col(step_col) / F.lit(100.0)).over(w)


def linear_trend(df: DataFrame, value: str = "demand", keys: Sequence[str] = KEYS) -> DataFrame:
    """Least-squares line of ``value`` on row position 0..n−1 per series, with fitted values."""
    positioned = df.withColumn("position", row_position(keys))
    whole = whole_series(keys)
    fitted = positioned.withColumns(
        {
            "slope": F.regr_slope(F.col(value), F.col("position").cast("double")).over(whole),
            "intercept": F.regr_intercept(F.col(value), F.col("position").cast("double")).over(whole),
        }
    )
    return fitted.withColumn("trend", F.col("intercept") + F.col("slope") * F.col("position"))


def missing_months(months: DataFrame, keys: Sequence[str] = KEYS, month_col: str = "month") -> DataFrame:
    """Months strictly between a series' first and last month that have no row."""
    bounds = months.groupBy(*keys).agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))
    spine = bounds.select(*keys, F.explode(month_sequence(F.col("_lo"), F.col("_hi"))).alias(month_col))
    present = months.select(*keys, month_col)
    return spine.join(present, [*keys, month_col], "left_anti")


def zone_monthly_demand(panel_with_zone: DataFrame) -> DataFrame:
    """Zone-month demand, reporting districts, population and demand per resident."""
    agg = panel_with_zone.groupBy("zone_id", "date").agg(
        F.sum("demand").alias("total_demand"),
        F.count(F.lit(1)).cast("bigint").alias("n_districts"),
        F.sum("population").alias("total_population"),
    )
    return agg.withColumn("demand_per_resident", F.try_divide(F.col("total_demand"), F.col("total_population")))


def canonical_class(col) -> object:
    """Service class after trimming and lower-casing; 'unknown' when missing."""
    return F.coalesce(F.lower(F.trim(col)), F.lit("unknown"))


def class_demand_summary(panel_with_class: DataFrame) -> DataFrame:
    """Yearly demand and district counts per zone and class, with class 'all'."""
    df = panel_with_class.withColumn("service_class", canonical_class(F.col("service_class")))
    agg = df.groupingSets(
        [["zone_id", "year", "service_class"], ["zone_id", "year"]], "zone_id", "year", "service_class"
    ).agg(
        F.sum("demand").alias("total_demand"),
        F.countDistinct("district_id").alias("n_districts"),
        F.grouping("service_class").alias("_all"),
    )
    return agg.select(
        "zone_id",
        "year",
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("service_class")).alias("service_class"),
        "total_demand",
        F.col("n_districts").cast("bigint").alias("n_districts"),
    )


def checks_to_rows(table_name: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into ``(table_name, check, n)`` rows."""
    return counts.select([F.col(c).cast("bigint").alias(c) for c in counts.columns]).unpivot(
        [], counts.columns, "check", "n"
    ).select(F.lit(table_name).alias("table_name"), "check", "n")


def null_counts(df: DataFrame, skip_first: bool = True) -> list:
    cols = df.columns[1:] if skip_first else df.columns
    return [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols]


def repeat_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key already occurs on another row: Σ (k − 1) over key groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("k")).agg(
        F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).alias("n")
    )
