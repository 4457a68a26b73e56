"""Content fingerprints of table rows per key.

A fingerprint is a 64-bit hash of a group's rows that ignores row order:
each row is hashed with ``xxhash64`` and the group keeps the row count and
the sums of the hashes' low and high 32-bit halves, as decimals that no row count overflows, so
the aggregate combines map-side and a hot key shuffles one partial row per
task. Repeated rows count, so adding or removing a resend changes the
fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_32 = 0xFFFFFFFF


def row_hash(cols: Sequence[str]) -> Column:
    """64-bit hash of a row's values, NULLs included."""
    return F.xxhash64(*[F.col(c) for c in cols])


def group_fingerprint(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str) -> DataFrame:
    """``keys…, name``: the order-free fingerprint of each key's rows over ``cols``."""
    h = row_hash(cols)
    parts = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(h.bitwiseAND(F.lit(LOW_32)).cast("decimal(20)")).alias("_lo"),
        F.sum(F.shiftright(h, 32).cast("decimal(20)")).alias("_hi"),
    )
    return parts.select(*keys, F.xxhash64("_n", "_lo", "_hi").alias(name))


def combine(*cols: Column | str) -> Column:
    """One fingerprint from several; a missing part hashes as NULL."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
