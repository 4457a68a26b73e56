"""Scans of the raw Parquet inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.schemas import RAW_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
