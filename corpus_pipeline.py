"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.decontamination import drop_contaminated
from demandcast.llm.fuzzy_lines import drop_repeated_lines
from demandcast.llm.near_duplicates import drop_near_duplicates
from demandcast.llm.packing import pack_sequences
from demandcast.llm.quality import keep_good
from demandcast.llm.staging import new_folder, staged

STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to what the one before kept."""
    folder = new_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
