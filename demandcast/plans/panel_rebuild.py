"""Incremental rebuild of the feature panel, district by district, resumable.

A district's panel rows depend only on its usage and population lines, its
zone, its zone's weather observations and zone row, and the relief windows of
its zone or of every zone. The job fingerprints exactly those inputs per
district (``operators.fingerprint``), compares them with the fingerprints the
last completed run stored, and rebuilds only districts that are new or changed.

Districts are spread over a fixed number of buckets by a hash of their id, and
each bucket's rows are kept in a folder named by the bucket's fingerprint. A
run first writes the rebuilt rows of all changed districts once, partitioned by
bucket; then, bucket by bucket, it merges them with the bucket's unchanged
rows of the last run and commits the bucket's new folder. A stop at any point
leaves each folder either committed or unfinished; the next run computes the
same fingerprints, skips every bucket already committed and resumes with the
rest. The run's state is written last, so it always names a complete panel.
Folders of earlier versions are left in place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from demandcast.operators.fingerprint import combine, group_fingerprint
from demandcast.operators.panel import build_panel
from demandcast.operators.resample import zone_monthly_weather
from demandcast.sources.population import population_by_month
from demandcast.sources.schemas import PANEL, RAW_TABLES
from demandcast.sources.store import committed, ensure_checkpoint_dir, table_path
from demandcast.sources.tables import read_table
from demandcast.sources.usage import usage_by_month
from demandcast.sources.weather import current_observations
from demandcast.workers import package_digest

STORE = "panel_rebuild"
BUCKETS = 32
STAGED = StructType([*PANEL.fields, StructField("bucket", IntegerType())])


def bucket_of(district_id: str, buckets: int):
    """Bucket of a district: a hash of its id modulo the bucket count."""
    return F.pmod(F.xxhash64(district_id), F.lit(buckets)).cast("int")


def _cols(name: str) -> list[str]:
    return [f.name for f in RAW_TABLES[name].fields]


def district_fingerprints(spark: SparkSession, data_dir: str, buckets: int = BUCKETS, salt: str = "") -> DataFrame:
    """``district_id, zone_id, bucket, fp`` for every district named by the districts, usage or population table."""
    t = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    usage = group_fingerprint(t["usage_monthly"], ["district_id"], _cols("usage_monthly"), "usage_fp")
    pop = group_fingerprint(t["population_monthly"], ["district_id"], _cols("population_monthly"), "pop_fp")
    weather = group_fingerprint(t["weather_obs"], ["zone_id"], _cols("weather_obs"), "weather_fp")
    zone_rows = group_fingerprint(t["zones"], ["zone_id"], _cols("zones"), "zone_row_fp")
    windows = t["policy_windows"]
    zone_windows = group_fingerprint(windows.filter(F.col("zone_id").isNotNull()), ["zone_id"],
                                     _cols("policy_windows"), "zone_windows_fp")
    # Windows without a zone apply everywhere; their one fingerprint is a single aggregated row.
    every_zone = group_fingerprint(windows.filter(F.col("zone_id").isNull()).withColumn("_all", F.lit(1)),
                                   ["_all"], _cols("policy_windows"), "fp").first()
    every_zone_fp = every_zone["fp"] if every_zone else 0
    zone_fp = (
        zone_rows.join(weather, "zone_id", "full")
        .join(zone_windows, "zone_id", "left")
        .select("zone_id", combine("zone_row_fp", "weather_fp", "zone_windows_fp",
                                   F.lit(every_zone_fp)).alias("zone_fp"))
    )
    districts = t["districts"].select("district_id", "zone_id")
    per_district = usage.join(pop, "district_id", "full").join(districts, "district_id", "full")
    return per_district.join(zone_fp, "zone_id", "left").select(
        "district_id",
        "zone_id",
        bucket_of("district_id", buckets).alias("bucket"),
        combine("zone_id", "usage_fp", "pop_fp", "zone_fp", F.lit(salt)).alias("fp"),
    )


def panel_for_districts(spark: SparkSession, data_dir: str, keys: DataFrame | None) -> DataFrame:
    """The feature panel of the districts in ``keys`` (``district_id``), or of all when None.

    The raw lines are cut to those districts, and the weather feed to their
    zones, before any aggregation, so the work follows the size of the change.
    """
    t = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    districts, usage_raw, pop_raw, obs = t["districts"], t["usage_monthly"], t["population_monthly"], t["weather_obs"]
    if keys is not None:
        districts = districts.join(keys, "district_id", "left_semi")
        usage_raw = usage_raw.join(keys, "district_id", "left_semi")
        pop_raw = pop_raw.join(keys, "district_id", "left_semi")
        obs = obs.join(districts.select("zone_id").distinct(), "zone_id", "left_semi")
    usage = usage_by_month(usage_raw)
    population = population_by_month(pop_raw)
    weather = zone_monthly_weather(current_observations(obs), t["zones"])
    return build_panel(usage, districts, weather, population, t["policy_windows"])


def _bucket_dir(root: str, bucket: int, fp: int) -> str:
    return f"{root}/buckets/bucket={bucket}/fp={fp}"


def _read_state(spark: SparkSession, root: str, buckets: int) -> DataFrame | None:
    path = f"{root}/state"
    if not committed(spark, path):
        return None
    state = spark.read.parquet(path)
    if state.filter(F.col("buckets") != buckets).limit(1).count():
        return None
    return state


def _bucket_fps(df: DataFrame) -> dict[int, int]:
    """Fingerprint per bucket of its districts' fingerprints (one row per bucket)."""
    rows = group_fingerprint(df, ["bucket"], ["district_id", "fp"], "bucket_fp").collect()
    return {int(r["bucket"]): int(r["bucket_fp"]) for r in rows}


def stored_panel(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame | None:
    """The panel named by the last completed run, or None before the first one."""
    root = table_path(spark, "panel_rebuild", data_dir)
    state = _read_state(spark, root, buckets)
    if state is None:
        return None
    folders = [_bucket_dir(root, int(r["bucket"]), int(r["bucket_fp"]))
               for r in state.select("bucket", "bucket_fp").distinct().collect()]
    return spark.read.schema(PANEL).parquet(*folders) if folders else None


def _write_bucket(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


def rebuild_panel(spark: SparkSession, data_dir: str, buckets: int = BUCKETS, store: str = STORE) -> DataFrame:
    """Bring the stored panel up to date with the inputs; returns the status of every district.

    A run stopped at any point resumes at the first bucket it had not written.
    Columns: ``district_id, status`` (new, changed, unchanged, removed), ``rebuilt``
    (its rows were rebuilt from the raw inputs) and ``n_rows`` in the stored panel.
    """
    root = table_path(spark, store, data_dir)
    ensure_checkpoint_dir(spark)
    current = district_fingerprints(spark, data_dir, buckets, package_digest()).checkpoint()
    prev = _read_state(spark, root, buckets)
    cur_fps = _bucket_fps(current)
    prev_fps = {} if prev is None else {
        int(r["bucket"]): int(r["bucket_fp"]) for r in prev.select("bucket", "bucket_fp").distinct().collect()
    }

    before = (prev.select("district_id", F.col("bucket").alias("prev_bucket"), F.col("fp").alias("prev_fp"))
              if prev is not None else spark.createDataFrame([], "district_id bigint, prev_bucket int, prev_fp bigint"))
    status = current.join(before, "district_id", "full").select(
        "district_id",
        F.coalesce("bucket", "prev_bucket").alias("bucket"),
        F.when(F.col("fp").isNull(), "removed")
        .when(F.col("prev_fp").isNull(), "new")
        .when(F.col("fp") != F.col("prev_fp"), "changed")
        .otherwise("unchanged")
        .alias("status"),
    ).checkpoint()

    todo = sorted(k for k, fp in cur_fps.items()
                  if prev_fps.get(k) != fp and not committed(spark, _bucket_dir(root, k, fp)))
    if todo:
        run = hashlib.sha1(repr((sorted(cur_fps.items()), sorted(prev_fps.items()))).encode()).hexdigest()[:16]
        staging = f"{root}/staging/run={run}"
        if not committed(spark, staging):
            keys = None if prev is None else status.filter(
                F.col("status").isin("new", "changed") & F.col("bucket").isin(todo)).select("district_id")
            rebuilt = panel_for_districts(spark, data_dir, keys).withColumn("bucket", bucket_of("district_id", buckets))
            rebuilt.filter(F.col("bucket").isin(todo)).write.mode("overwrite").partitionBy("bucket").parquet(staging)
        staged = spark.read.schema(STAGED).parquet(staging)
        for k in todo:
            rows = staged.filter(F.col("bucket") == k).drop("bucket")
            if k in prev_fps:
                keep = status.filter((F.col("bucket") == k) & (F.col("status") == "unchanged")).select("district_id")
                old = spark.read.schema(PANEL).parquet(_bucket_dir(root, k, prev_fps[k]))
                rows = rows.unionByName(old.join(keep, "district_id", "left_semi"))
            _write_bucket(rows, _bucket_dir(root, k, cur_fps[k]))

    fps = spark.createDataFrame(sorted(cur_fps.items()), "bucket int, bucket_fp bigint")
    current.join(fps, "bucket").select(
        "district_id", "bucket", "fp", "bucket_fp", F.lit(buckets).alias("buckets")
    ).write.mode("overwrite").parquet(f"{root}/state")
    paths = [_bucket_dir(root, k, fp) for k, fp in sorted(cur_fps.items())]
    panel = spark.read.schema(PANEL).parquet(*paths) if paths else spark.createDataFrame([], PANEL)
    counts = panel.groupBy("district_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return status.join(counts, "district_id", "left").select(
        "district_id",
        "status",
        F.col("status").isin("new", "changed").alias("rebuilt"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def panel_rebuild_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored panel for districts whose inputs changed; status per district."""
    return rebuild_panel(spark, data_dir)


def first_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for a store in which nothing has been built yet."""
    return rebuild_panel(spark, data_dir, store=f"{STORE}_{uuid.uuid4().hex}")
