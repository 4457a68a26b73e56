"""Headed CSV export of the feature panel and its read-back.

Dates are written as ``yyyy-MM-dd``; doubles are written by Spark's CSV
writer in their shortest round-trip form, so they read back to the same
values with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV files, columns in the frame's order."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema; malformed rows fail the read."""
    return spark.read.schema(schema).options(mode="FAILFAST", **CSV_OPTIONS).csv(path)
