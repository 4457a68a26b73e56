"""Near-duplicate documents by MinHash signatures sorted as an LSH forest.

Every document gets several short MinHash signatures, one for each tree. In the order of
a tree's signatures, documents that share a prefix stand together; they are candidates. Two
common values suffice in most regions. Where more than ``CROWD`` documents share them, the region
is cut by the next value, and so on, so the depth follows the crowd.

All members of a region are compared, whatever stands between them in the order: first by
bitmaps of their shingles, which rule out pairs only for certain, then on the full shingle
sets. Documents with equal sets are one class from the start, so copies never meet pairwise.

Null, empty or blank texts have no shingles and are linked with nothing. Texts of
fewer words than a shingle count as one shingle. A row without id is in no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.set_similarity import class_of, linked_by_tiles, shingle_sets
from demandcast.llm.staging import in_tasks, new_folder, staged

TREES, DEPTH = 12, 5
LEAST_DEPTH = 2
CROWD = 1000
SEEDS = bytesops.mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(bytesops.BASE))
FACTORS = bytesops.mix(SEEDS) | np.uint64(1)
SIGNATURE = "row long, doc_id long, n_shingles long, class long, prefixes array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = np.full(len(SEEDS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        part = (shingles[k : k + 4096] ^ SEEDS[:, None]) * FACTORS[:, None]
        low = np.minimum(low, part.min(1))
    return bytesops.mix(low)


def prefixes(shingles: np.ndarray) -> np.ndarray:
    """A hash of each tree's prefix of ``LEAST_DEPTH`` values and of every longer one, tree by tree."""
    values, prefix = minima(shingles).reshape(TREES, DEPTH), np.arange(TREES, dtype=np.uint64)
    out = []
    for depth in range(DEPTH):
        prefix = bytesops.mix(prefix * np.uint64(bytesops.BASE) + values[:, depth])
        out.append(prefix)
    return np.stack(out[LEAST_DEPTH - 1 :], 1).ravel()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Set size, class of equal sets and tree prefixes of every document; the last two are null without shingles."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            sets = shingle_sets(block.column("text"), size)
            classes = [class_of(found) if len(found) else None for found in sets]
            trees = [prefixes(found).view(np.int64) if len(found) else None for found in sets]
            columns = [pa.array(map(len, sets), pa.int64()), pa.array(classes, pa.int64()), pa.array(trees, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([block.column("row"), block.column("doc_id"), *columns], ["row", "doc_id", "n_shingles", "class", "prefixes"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return in_tasks(rows, signed, SIGNATURE)


def regions(rows: DataFrame, folder: str) -> DataFrame:
    """``class, tile`` of every document in every tree: the region where it stands, as deep as the crowd asks."""
    levels = DEPTH - LEAST_DEPTH + 1
    starts = F.sequence(F.lit(1), F.lit(TREES * levels), F.lit(levels))
    rows = staged(rows.select("class", "prefixes"), folder, "prefixes")
    trees = rows.select("class", F.explode(F.transform(starts, lambda at: F.slice("prefixes", at, levels))).alias("prefix"))
    trees = trees.withColumn("tile", F.col("prefix")[0])
    for level in range(1, levels):
        crowds = trees.groupBy("tile").count().where(F.col("count") > CROWD).select("tile", F.lit(True).alias("crowded"))
        crowds = staged(crowds, folder, f"crowds-at-{level}")
        if crowds.isEmpty():
            break
        trees = trees.join(crowds, "tile", "left").withColumn("tile", F.when(F.col("crowded"), F.col("prefix")[level]).otherwise(F.col("tile"))).drop("crowded")
    return staged(trees.select("class", "tile"), folder, "regions")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``."""
    folder = new_folder(docs.sparkSession)
    signed = staged(signatures(docs, size), folder, "signatures")
    found = linked_by_tiles(docs, signed, lambda rows: regions(rows, folder), size, percent, folder)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on three-word shingles at 85 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=85)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged.

    Rows of one id stay or go together, and stay if any of them does.
    """
    extra = near_duplicate_groups(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
