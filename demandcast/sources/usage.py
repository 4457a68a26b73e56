"""Ingest of the monthly usage export.

A line is valid when its period text is ``yyyy.M.d`` (padded or not) and names
a real calendar date. Invalid lines go to quarantine with their raw text. Of
the valid lines of one district and month, the one earliest in the export
(smallest ``line_no``) wins, even when its measures are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import parse_dotted_date

USAGE_COLUMNS = ("line_no", "current_demand", "avg_fee", "price_delta_pct", "price_level")


def parse_usage(raw: DataFrame) -> DataFrame:
    """Add ``period_date`` (NULL when the period text is invalid)."""
    return raw.withColumn("period_date", parse_dotted_date(F.col("period_text")))


def valid_usage(raw: DataFrame) -> DataFrame:
    """Valid lines with ``month`` (first day of the period's month)."""
    return (
        parse_usage(raw)
        .filter(F.col("period_date").isNotNull())
        .withColumn("month", F.trunc("period_date", "month"))
        .drop("period_date")
    )


def quarantine_usage(raw: DataFrame) -> DataFrame:
    """Invalid lines with their raw period text."""
    return (
        parse_usage(raw.select("line_no", "district_id", "period_text"))
        .filter(F.col("period_date").isNull())
        .select(
            "line_no",
            "district_id",
            "period_text",
            F.lit("invalid_period").alias("reason"),
        )
    )


def first_line_per_key(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    One ``min_by`` per column, so numbers are kept in a hash aggregate with
    map-side combine and nothing is sorted; ``order`` must be unique per key.
    """
    payload = [order] + [c for c in columns if c != order]
    return (
        df.groupBy(*keys)
        .agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in payload[1:]])
    )


def usage_by_month(raw: DataFrame) -> DataFrame:
    """The validated monthly table: one row per district and month."""
    kept = first_line_per_key(valid_usage(raw), ["district_id", "month"], "line_no", list(USAGE_COLUMNS))
    return kept.select(
        "district_id",
        "month",
        "line_no",
        F.col("current_demand").cast("double").alias("current_demand"),
        "avg_fee",
        "price_delta_pct",
        "price_level",
    )
