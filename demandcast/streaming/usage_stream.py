"""Usage lines as a stream: validate, quarantine and keep the first line per district and month.

Files of usage lines land in a folder in export order. Each micro-batch
writes its invalid lines to ``quarantine/batch_id=<id>`` and its first line of
each key to ``kept/batch_id=<id>``, without reading earlier batches. The stored
monthly table is the union of the kept batches, resolved by smallest ``line_no``
on read, which makes the result independent of how lines were cut into files and
of the order in which the files came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.schemas import USAGE_MONTHLY
from demandcast.sources.usage import USAGE_COLUMNS, first_line_per_key, parse_usage

KEYS = ["district_id", "month"]
KEPT = "district_id bigint, month date, line_no bigint, current_demand double, avg_fee double, price_delta_pct double, price_level double"
OUT_COLUMNS = ["district_id", "month", "line_no", "current_demand", "avg_fee", "price_delta_pct", "price_level"]


def _process_batch(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_usage(batch)
        parsed.filter(F.col("period_date").isNull()).select(
            "line_no", "district_id", "period_text"
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        valid = parsed.filter(F.col("period_date").isNotNull()).withColumn("month", F.trunc("period_date", "month"))
        fresh = first_line_per_key(valid, KEYS, "line_no", list(USAGE_COLUMNS))
        fresh.select(
            "district_id", "month", "line_no", F.col("current_demand").cast("double").alias("current_demand"),
            "avg_fee", "price_delta_pct", "price_level",
        ).write.mode("overwrite").parquet(f"{out_dir}/kept/batch_id={batch_id}")

    return handle


def run_usage_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 1) -> None:
    """Consume every file now in ``source_dir`` and stop; a later call resumes from the checkpoint."""
    stream = (
        spark.readStream.schema(USAGE_MONTHLY)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_process_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_kept(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored monthly table: one row per district and month."""
    kept = spark.read.schema(KEPT).parquet(f"{out_dir}/kept")
    resolved = first_line_per_key(kept, KEYS, "line_no", OUT_COLUMNS[2:])
    return resolved.select(*OUT_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every quarantined line once (a replayed batch rewrote its own folder)."""
    return spark.read.parquet(f"{out_dir}/quarantine").select("line_no", "district_id", "period_text")
