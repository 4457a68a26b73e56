"""Per-series window operators.

``keys`` are the series key columns; rows are ordered by ``order`` (the
month) explicitly, never by storage order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def whole_series(keys: Sequence[str], order: str = "date") -> WindowSpec:
    """All rows of the series, sharing the ordering of ``series_window``."""
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_feature(col: str, keys: Sequence[str], order: str = "date", n: int = 1) -> Column:
    """Value ``n`` rows earlier in the series, even across a missing month."""
    return F.lag(col, n).over(series_window(keys, order))


def normalize_by_mean(col: str, keys: Sequence[str], order: str = "date") -> Column:
    """Value divided by the series mean of its non-null values."""
    return F.try_divide(F.col(col), F.avg(col).over(whole_series(keys, order)))


def index_to_first(col: str, keys: Sequence[str], order: str = "date") -> Column:
    """Value divided by the first row's value; all NULL when that value is NULL."""
    first = F.first(col, ignorenulls=False).over(whole_series(keys, order))
    return F.try_divide(F.col(col), first)


def fill_gaps(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: str = "date") -> DataFrame:
    """Backward fill, then forward fill, per series.

    A NULL takes the next non-null value later in the series; when there is
    none, the last earlier one. Both come from one descending window: a
    running ``last`` gives the next later value, and the first non-null of the
    whole descending series is the latest value overall, which is what a
    forward fill yields after the last non-null row. Running frames keep this
    linear in the series length.
    """
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    running = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = desc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {
        c: F.coalesce(F.last(c, ignorenulls=True).over(running), F.first(c, ignorenulls=True).over(whole))
        for c in cols
    }
    return df.withColumns(filled)


def row_position(keys: Sequence[str], order: str = "date") -> Column:
    """0, 1, 2, ... in series order."""
    return (F.row_number().over(series_window(keys, order)) - 1).cast("int")
