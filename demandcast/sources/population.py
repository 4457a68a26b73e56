"""Ingest of the monthly population export (a workbook saved as a table).

Periods are numbers ``year + month/100``; they are decoded through a decimal
so that ``2018.1`` is October. The earliest line per district and month wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import decode_year_month
from demandcast.sources.usage import first_line_per_key


def decoded_population(raw: DataFrame) -> DataFrame:
    """Lines with a decodable period, with ``month``."""
    return raw.withColumn("month", decode_year_month(F.col("period_value"))).filter(
        F.col("month").isNotNull()
    )


def population_by_month(raw: DataFrame) -> DataFrame:
    """One row per district and month: ``district_id, month, line_no, population``."""
    kept = first_line_per_key(
        decoded_population(raw), ["district_id", "month"], "line_no", ["line_no", "population"]
    )
    return kept.select("district_id", "month", "line_no", "population")
