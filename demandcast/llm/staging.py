"""Intermediate tables of multi-step operators, written where every executor can read them."""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.sources.store import store_root
from demandcast.workers import ship_package


def new_folder(spark: SparkSession) -> str:
    """A folder of its own for one run of an operator."""
    return f"{store_root(spark)}/corpus/{uuid.uuid4().hex}"


def staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once and return the written table, so that later steps don't compute it again."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_tasks(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
