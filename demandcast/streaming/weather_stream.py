"""Monthly zone weather maintained from a stream of observations.

Each micro-batch reduces its rows to one candidate per station and time and
stores them under ``obs/batch_id=<id>/month=<m>``. It then recomputes only
the months it touched, from the candidates of all batches up to itself
(latest load wins, as in the batch ingest), and writes those zone months to
``monthly/batch_id=<id>``. Reading the table keeps, per zone and month, the
row of the latest batch. Rows count however late they come, and a zone that
loses its last observation of a month to a correction is written with none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import SPAN_END, SPAN_START, month_start
from demandcast.operators.policy import zone_month_spine
from demandcast.operators.resample import station_months
from demandcast.sources.schemas import WEATHER_OBS
from demandcast.sources.weather import current_observations


def _process_batch(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = current_observations(batch).withColumn("month", month_start(F.col("obs_ts")))
        stored = f"{out_dir}/obs/batch_id={batch_id}"
        candidates.write.mode("overwrite").partitionBy("month").parquet(stored)
        # Read back, the months are known without reducing the batch again.
        touched = [r["month"] for r in spark.read.schema(candidates.schema).parquet(stored).select("month").distinct().collect()]
        if not touched:
            return
        history = spark.read.parquet(f"{out_dir}/obs").filter(
            (F.col("batch_id") <= batch_id) & F.col("month").isin(touched)
        )
        # Re-apply the current-row rule across batches; resends and corrections collapse here.
        current = current_observations(
            history.select("station_id", "zone_id", "obs_ts", "temperature", "precipitation", "loaded_at")
        )
        per_zone = station_months(current).groupBy("zone_id", "month").agg(
            F.try_divide(F.sum("t_sum"), F.sum("t_n")).alias("temperature"),
            F.coalesce(F.avg(F.when(F.col("p_n") > 0, F.col("p_sum"))), F.lit(0.0)).alias("precipitation"),
            F.sum("n_obs").cast("bigint").alias("n_obs"),
        )
        seen = history.select("zone_id", "month").distinct()
        per_zone = seen.join(per_zone, ["zone_id", "month"], "left").fillna(0, ["precipitation", "n_obs"])
        per_zone.write.mode("overwrite").parquet(f"{out_dir}/monthly/batch_id={batch_id}")

    return handle


def run_weather_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1) -> None:
    """Consume every file now in ``source_dir`` and stop; a later call resumes from the checkpoint."""
    stream = (
        spark.readStream.schema(WEATHER_OBS)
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


def read_monthly(spark: SparkSession, out_dir: str, zones: DataFrame,
                 start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Latest version of every zone month, over all zones and months of the span."""
    versions = spark.read.parquet(f"{out_dir}/monthly")
    latest = versions.withColumn(
        "_v", F.row_number().over(Window.partitionBy("zone_id", "month").orderBy(F.col("batch_id").desc()))
    ).filter(F.col("_v") == 1)
    return (
        zone_month_spine(zones, start, end)
        .join(latest, ["zone_id", "month"], "left")
        .select(
            "zone_id",
            "month",
            "temperature",
            F.coalesce("precipitation", F.lit(0.0)).alias("precipitation"),
            F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
        )
    )
