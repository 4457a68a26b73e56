"""Calendar encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month groups of the seasonal profile, in tie-break order.
SEASONS = ("winter", "spring", "summer", "autumn")
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def cyclic_sin(value: Column, period: int = 12) -> Column:
    """sin(2π·value/period); January (1) is the first step of the cycle."""
    return F.sin(F.lit(2 * math.pi) * value / F.lit(period))


def cyclic_cos(value: Column, period: int = 12) -> Column:
    """cos(2π·value/period)."""
    return F.cos(F.lit(2 * math.pi) * value / F.lit(period))


def season_of(month: Column) -> Column:
    """Season name of a month number."""
    expr = None
    for name in SEASONS:
        cond = month.isin(*SEASON_MONTHS[name])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_order(season: Column) -> Column:
    """Position of a season in ``SEASONS`` (0 = winter)."""
    expr = None
    for i, name in enumerate(SEASONS):
        cond = season == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
