"""How far twelve-month forecasts can be trusted: each past year forecast from earlier data only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import shift_years
from demandcast.operators.forecast import recursive_forecast
from demandcast.operators.metrics import regression_metrics
from demandcast.operators.panel import LABEL, MODEL_FEATURES
from demandcast.operators.regression import linear_prediction, ols_fit
from demandcast.plans.common import materialize, modelling_panel
from demandcast.plans.linear import COEF_COLUMNS, MIN_TRAIN_ROWS
from demandcast.sources.store import new_version

KEYS = ("district_id", "test_year")
FIRST_YEAR, LAST_YEAR = 2020, 2024


def earlier_fits(panel: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Least-squares coefficients per district and ``test_year``, fitted on all rows before that year."""
    years = F.sequence(F.greatest(F.year("date") + 1, F.lit(first)), F.lit(last))
    past = panel.where(F.year("date") < last).withColumn("test_year", F.explode(years))
    fits = ols_fit(past, LABEL, MODEL_FEATURES, KEYS, MIN_TRAIN_ROWS)
    return fits.where("status = 'ok'").select(*KEYS, *COEF_COLUMNS)


def year_frames(panel: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """The rows of each year moved to the next, with their demand as ``repeated`` and the year's last demand as ``seed``."""
    rows = panel.where(F.year("date").between(first - 1, last - 1))
    frame = rows.select(
        "district_id",
        (F.year("date") + 1).alias("test_year"),
        shift_years(F.col("date"), 1).alias("date"),
        F.col(LABEL).alias("repeated"),
        *MODEL_FEATURES,
    )
    return frame.withColumn("seed", F.max_by("repeated", "date").over(Window.partitionBy(*KEYS)))


def backtest_log(frame: DataFrame, fitted: DataFrame) -> DataFrame:
    """``pred`` per district, ``test_year``, month and method.

    ``naive`` repeats last year's demand in all of ``frame``. ``fitted`` holds
    the frame rows that have a model: ``direct`` scores them as they stand, and
    ``recursive`` feeds each prediction back as the next month's previous demand.
    """
    columns = [*KEYS, "date", "method", "pred"]
    naive = frame.withColumn("method", F.lit("naive")).withColumnRenamed("repeated", "pred").select(columns)
    direct = fitted.withColumn("method", F.lit("direct")).withColumn("pred", linear_prediction(MODEL_FEATURES)).select(columns)
    fixed = linear_prediction(MODEL_FEATURES, {"prev_demand": F.lit(0.0)})
    steps = fitted.select(*KEYS, "date", "seed", fixed.alias("fixed"), "b_prev_demand")
    fed = recursive_forecast(steps, KEYS, "seed", ["fixed"], lambda step, prev: step["fixed"] + F.col("b_prev_demand") * prev)
    return naive.unionByName(direct).unionByName(fed.withColumn("method", F.lit("recursive")).select(columns))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per district, year and method; every forecast month is stored with its actual demand."""
    panel = modelling_panel(spark, data_dir)
    frame = year_frames(panel)
    fitted = materialize(spark, frame.join(earlier_fits(panel), list(KEYS)), "backtest", data_dir)
    log = backtest_log(frame, fitted).withColumnRenamed("test_year", "year")
    log = log.join(panel.select("district_id", "date", F.col(LABEL).alias("actual")), ["district_id", "date"], "left")
    path = new_version(spark, "prediction_log/backtest", data_dir)
    log.write.parquet(path)
    scored = spark.read.schema(log.schema).parquet(path).where("actual is not null")
    return regression_metrics(scored, ["district_id", "year", "method"])
