"""Roll daily station observations up to zone months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import SPAN_END, SPAN_START, month_start
from demandcast.operators.policy import zone_month_spine


def station_months(obs: DataFrame) -> DataFrame:
    """Partial sums per zone, station and month of ``obs_ts``.

    This level runs first so the zone roll-up only shuffles one row per
    station and month, whatever the number of raw rows in a hot zone.
    """
    return obs.groupBy("zone_id", "station_id", month_start(F.col("obs_ts")).alias("month")).agg(
        F.sum("temperature").alias("t_sum"),
        F.count("temperature").alias("t_n"),
        F.sum("precipitation").alias("p_sum"),
        F.count("precipitation").alias("p_n"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def zone_weather_from_station_months(
    per_station: DataFrame, zones: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """Zone-month mean temperature, mean station precipitation total and count.

    Temperature is the mean of all non-null readings of the zone. Precipitation
    is the mean over stations that reported any precipitation of their monthly
    sums, 0 when none did. Months without observations are kept.
    """
    per_zone = per_station.groupBy("zone_id", "month").agg(
        F.try_divide(F.sum("t_sum"), F.sum("t_n")).alias("temperature"),
        F.avg(F.when(F.col("p_n") > 0, F.col("p_sum"))).alias("p_mean"),
        F.sum("n_obs").alias("n_obs"),
    )
    return (
        zone_month_spine(zones, start, end)
        .join(per_zone, ["zone_id", "month"], "left")
        .select(
            "zone_id",
            "month",
            "temperature",
            F.coalesce("p_mean", F.lit(0.0)).alias("precipitation"),
            F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
        )
    )


def zone_monthly_weather(
    obs: DataFrame, zones: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """Monthly zone weather from current (deduplicated) observations."""
    return zone_weather_from_station_months(station_months(obs), zones, start, end)


def station_activity(
    obs: DataFrame, zones: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """Stations reporting, observations and readings with a temperature per zone month."""
    per_zone = obs.groupBy("zone_id", month_start(F.col("obs_ts")).alias("month")).agg(
        F.countDistinct("station_id").alias("n_stations"),
        F.count(F.lit(1)).alias("n_obs"),
        F.count("temperature").alias("n_temperature"),
    )
    return (
        zone_month_spine(zones, start, end)
        .join(per_zone, ["zone_id", "month"], "left")
        .select(
            "zone_id",
            "month",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_stations", "n_obs", "n_temperature")],
        )
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per zone and month of ``obs_ts``: rows, late rows, largest delay and resends.

    Equal rows are grouped first; a group of ``k`` equal rows adds ``k - 1``
    resends. Every raw row counts in ``n_rows``.
    """
    cols = raw.columns
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("obs_ts"), F.col("loaded_at"))
    late = delay_us >= F.lit(86_400 * 1_000_000)
    return groups.groupBy("zone_id", month_start(F.col("obs_ts")).alias("month")).agg(
        F.sum("k").cast("bigint").alias("n_rows"),
        F.sum(F.when(late, F.col("k")).otherwise(0)).cast("bigint").alias("n_late"),
        F.max(delay_us / F.lit(3_600 * 1_000_000.0)).alias("max_delay_hours"),
        F.sum(F.col("k") - 1).cast("bigint").alias("n_resends"),
    )
