"""Merge batches of usage lines into a stored monthly table keyed by district and month.

Batch ``b`` holds the lines up to ``line_no`` b that no earlier batch holds. Merging it writes
the batch's first valid line per key to ``data/batch=<b>`` and then a commit
marker ``_commits/batch=<b>``. The stored table is the latest compacted
snapshot plus the committed batches after it, resolved per key by the
smallest ``line_no``: a new key is inserted, a smaller ``line_no`` replaces
the stored row, a larger one is ignored. Re-applying a batch rewrites the
same files, and a restart goes on behind the last committed line, with any batch size. Every ``compact_every``
batches the resolved table is written as a snapshot so reads stay short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.store import committed, list_children
from demandcast.sources.usage import USAGE_COLUMNS, first_line_per_key, valid_usage

KEYS = ["district_id", "month"]
OUT_COLUMNS = ["district_id", "month", "line_no", "current_demand", "avg_fee", "price_delta_pct", "price_level"]


def _numbered(names: list[str], prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def committed_batches(spark: SparkSession, store: str) -> list[int]:
    return _numbered(list_children(spark, f"{store}/_commits"), "batch=")


def latest_snapshot(spark: SparkSession, store: str) -> int | None:
    snaps = [s for s in _numbered(list_children(spark, store), "snapshot=") if committed(spark, f"{store}/snapshot={s}")]
    return snaps[-1] if snaps else None


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The merged table as of the last committed batch; None when nothing is stored."""
    done = committed_batches(spark, store)
    snap = latest_snapshot(spark, store)
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(f"{store}/snapshot={snap}").select(*OUT_COLUMNS))
    newer = [b for b in done if snap is None or b > snap]
    for b in newer:
        parts.append(spark.read.parquet(f"{store}/data/batch={b}").select(*OUT_COLUMNS))
    if not parts:
        return None
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return first_line_per_key(merged, KEYS, "line_no", OUT_COLUMNS[2:]).select(*OUT_COLUMNS)


def merge_batch(spark: SparkSession, lines: DataFrame, store: str, batch: int) -> None:
    """Merge one batch of raw usage lines and commit it."""
    kept = first_line_per_key(valid_usage(lines), KEYS, "line_no", list(USAGE_COLUMNS)).select(
        "district_id", "month", "line_no", F.col("current_demand").cast("double").alias("current_demand"),
        "avg_fee", "price_delta_pct", "price_level",
    )
    kept.write.mode("overwrite").parquet(f"{store}/data/batch={batch}")
    spark.createDataFrame([(batch,)], "batch bigint").write.mode("overwrite").parquet(f"{store}/_commits/batch={batch}")


def compact(spark: SparkSession, store: str, upto: int) -> None:
    """Write the resolved table as snapshot ``upto``."""
    current = read_store(spark, store)
    if current is not None:
        current.write.mode("overwrite").parquet(f"{store}/snapshot={upto}")


def merge_in_batches(spark: SparkSession, raw: DataFrame, store: str, batch_size: int | None = None,
                     n_batches: int = 8, compact_every: int = 4) -> DataFrame:
    """Apply ``raw`` in ``line_no`` batches, resuming after the last committed one; returns the table."""
    bounds = raw.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).first()
    if bounds["lo"] is None:
        return read_store(spark, store)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    size = batch_size or max(1, math.ceil((hi - lo + 1) / n_batches))
    start = max([lo, *(b + 1 for b in committed_batches(spark, store))])
    merged = 0
    while start <= hi:
        last = min(start + size - 1, hi)
        merge_batch(spark, raw.filter(F.col("line_no").between(start, last)), store, last)
        merged += 1
        if compact_every and merged % compact_every == 0:
            compact(spark, store, last)
        start = last + 1
    return read_store(spark, store)
