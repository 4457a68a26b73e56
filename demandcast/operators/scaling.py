"""Per-series standardization with training statistics.

The scaler holds the mean and the population standard deviation of each
column over the training rows; a zero deviation becomes 1. MLlib's
``StandardScaler`` uses the sample deviation, so it is not used here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("district_id",)


def fit_scaler(train: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Wide scaler: ``keys, mean_<c>, scale_<c>`` per series, one aggregate."""
    aggs = []
    for c in cols:
        sd = F.stddev_pop(c)
        aggs.append(F.avg(c).alias(f"mean_{c}"))
        aggs.append(F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"scale_{c}"))
    return train.groupBy(*keys).agg(*aggs)


def scaler_long(wide: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Long form ``keys, feature, mean, scale``."""
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias("mean"), F.col(f"scale_{c}").alias("scale"))
            for c in cols
        ]
    )
    return wide.select(*keys, F.explode(entries).alias("_e")).select(*keys, "_e.*")


def standardize(df: DataFrame, scaler: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS,
                suffix: str = "_z") -> DataFrame:
    """Join the scaler and add ``(x − mean) / scale`` as ``<c><suffix>``; rows without a scaler drop."""
    joined = df.join(scaler, list(keys), "inner")
    return joined.withColumns(
        {f"{c}{suffix}": (F.col(c) - F.col(f"mean_{c}")) / F.col(f"scale_{c}") for c in cols}
    )
