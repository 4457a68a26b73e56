"""Tariff-relief windows as a zone-by-month calendar.

A window covers the months whose first day lies in its closed date range,
for its zone or, when its zone is NULL, for every zone. The calendar is built
by expanding each window into its months and equi-joining on
``(zone_id, month)``, so no range or cross join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import SPAN_END, SPAN_START, month_sequence, span_months


def window_months(windows: DataFrame) -> DataFrame:
    """One row per window and covered month: ``window_id, zone_id, month, discount``."""
    months = windows.select(
        "window_id",
        "zone_id",
        "start_date",
        "end_date",
        (F.col("rate") * F.col("share")).alias("discount"),
        F.explode(
            month_sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"))
        ).alias("month"),
    )
    return months.filter(F.col("month").between(F.col("start_date"), F.col("end_date"))).select(
        "window_id", "zone_id", "month", "discount"
    )


def zone_month_spine(zones: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Every zone and month start of the span."""
    return zones.select("zone_id", F.explode(span_months(start, end)).alias("month"))


def relief_calendar(
    zones: DataFrame, windows: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """``zone_id, month, window_id, discount`` for every zone and month of the span."""
    joined = with_relief(zone_month_spine(zones, start, end), windows)
    return joined.select("zone_id", "month", "window_id", F.coalesce("discount", F.lit(0.0)).alias("discount"))


def without_overlaps(covered: DataFrame) -> DataFrame:
    """``covered``, failing when read if two windows hold in one zone and month.

    A window for every zone overlaps with any other window of its months.
    """
    months = covered.groupBy("month").agg(
        F.count(F.lit(1)).alias("windows"), F.count_distinct("zone_id").alias("zones"), F.max(F.col("zone_id").isNull()).alias("everywhere")
    )
    overlap = F.col("windows") > F.when(F.col("everywhere"), F.lit(1)).otherwise(F.col("zones"))
    message = F.concat(F.lit("relief windows overlap in "), F.date_format("month", "yyyy-MM"))
    checked = F.when(overlap, F.raise_error(message).cast("double")).otherwise(F.col("discount"))
    return covered.join(months, "month").select("window_id", "zone_id", "month", checked.alias("discount"))


def with_relief(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``window_id`` and ``discount`` of the window covering each row's ``zone_id`` and ``month``, else nulls.

    Overlapping windows would give a month two discounts, so they stop the job.
    """
    covered = without_overlaps(window_months(windows))
    zonal = covered.filter(F.col("zone_id").isNotNull()).select(
        "zone_id", "month", F.col("window_id").alias("z_window"), F.col("discount").alias("z_discount")
    )
    general = covered.filter(F.col("zone_id").isNull()).select(
        "month", F.col("window_id").alias("g_window"), F.col("discount").alias("g_discount")
    )
    joined = rows.join(zonal, ["zone_id", "month"], "left").join(general, ["month"], "left")
    return joined.select(
        *rows.columns,
        F.coalesce("z_window", "g_window").alias("window_id"),
        F.coalesce("z_discount", "g_discount").alias("discount"),
    )
