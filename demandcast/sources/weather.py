"""Ingest of the raw daily weather feed.

The feed has resends (exact copies), corrections (same station and time,
another value, loaded later) and late rows. The current observation of a
station and time is the row loaded last; among rows loaded at the same
instant the larger temperature wins, then the larger precipitation, with
missing values lowest in both. NaN temperatures are read as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NULL for NaN, the value otherwise."""
    return F.when(~F.isnan(col), col)


def current_observations(raw: DataFrame) -> DataFrame:
    """One row per ``(station_id, obs_ts)`` with ``n_copies`` counting every raw row."""
    cleaned = raw.withColumn("temperature", nan_to_null(F.col("temperature")))
    # Ordering of the candidates: load time, then having a temperature, then its value.
    rank = F.struct(
        F.col("loaded_at"),
        F.col("temperature").isNotNull().alias("has_t"),
        F.coalesce(F.col("temperature"), F.lit(0.0)).alias("t_key"),
        F.col("temperature"),
        F.col("precipitation"),
        F.col("zone_id"),
    )
    best = cleaned.groupBy("station_id", "obs_ts").agg(
        F.max(rank).alias("_best"), F.count(F.lit(1)).alias("n_copies")
    )
    return best.select(
        "station_id",
        "obs_ts",
        F.col("_best.zone_id").alias("zone_id"),
        F.col("_best.temperature").alias("temperature"),
        F.col("_best.precipitation").alias("precipitation"),
        F.col("_best.loaded_at").alias("loaded_at"),
        "n_copies",
    )
