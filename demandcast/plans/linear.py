"""Least-squares jobs: holdout fit and metrics, forecasts, elasticity and what-if tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import elasticity as el
from demandcast.operators import forecast as fc
from demandcast.operators.metrics import parity_table as parity_op
from demandcast.operators.metrics import regression_metrics
from demandcast.operators.metrics import residual_histogram as histogram_op
from demandcast.operators.panel import LABEL, MODEL_FEATURES
from demandcast.operators.regression import linear_prediction, ols_fit
from demandcast.operators.reports import canonical_class, latest_row
from demandcast.operators.scaling import fit_scaler, scaler_long, standardize
from demandcast.plans.common import feature_panel, modelling_panel
from demandcast.sources.store import new_version
from demandcast.sources.tables import read_table

MIN_TRAIN_ROWS = 8
PREDICTION_LOG = "prediction_log/linear"
COEF_COLUMNS = ["intercept", *[f"b_{x}" for x in MODEL_FEATURES]]


def linear_models(panel: DataFrame) -> DataFrame:
    """Per-district OLS of demand on the seven features over training rows; fitted districts only."""
    train = panel.filter(F.col("split") == "train")
    fit = ols_fit(train, LABEL, MODEL_FEATURES, min_rows=MIN_TRAIN_ROWS)
    return fit.filter(F.col("status") == "ok").select("district_id", *COEF_COLUMNS)


def score_linear(df: DataFrame, models: DataFrame, **overrides) -> DataFrame:
    """Join the district's coefficients and add ``pred``."""
    return df.join(models, "district_id").withColumn("pred", linear_prediction(MODEL_FEATURES, overrides))


def linear_prediction_log(panel: DataFrame) -> DataFrame:
    scored = score_linear(panel, linear_models(panel))
    return scored.select(
        "district_id",
        "date",
        "split",
        F.col(LABEL).alias("actual"),
        "pred",
        (F.col(LABEL) - F.col("pred")).alias("residual"),
    )


def linear_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district least-squares fit on training months; RMSE, MAE, MAPE and R² per split."""
    log = linear_prediction_log(modelling_panel(spark, data_dir))
    return regression_metrics(log, ["district_id", "split"])


def holdout_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and residual demand of every month; stored for later comparison."""
    log = linear_prediction_log(modelling_panel(spark, data_dir))
    path = new_version(spark, PREDICTION_LOG, data_dir)
    log.write.mode("overwrite").parquet(path)
    return spark.read.schema(log.schema).parquet(path)


def parity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted demand with the district's axis range."""
    return parity_op(linear_prediction_log(modelling_panel(spark, data_dir)))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty residual bins per district and split."""
    return histogram_op(linear_prediction_log(modelling_panel(spark, data_dir)))


SCALED_COLUMNS = (*MODEL_FEATURES, LABEL)


def feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population deviation of each feature and the label per district."""
    train = modelling_panel(spark, data_dir).filter(F.col("split") == "train")
    return scaler_long(fit_scaler(train, SCALED_COLUMNS), SCALED_COLUMNS)


def standardized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label standardized with the district's training statistics."""
    panel = modelling_panel(spark, data_dir)
    scaler = fit_scaler(panel.filter(F.col("split") == "train"), SCALED_COLUMNS)
    z = standardize(panel, scaler, SCALED_COLUMNS)
    return z.select("district_id", "date", "split", *[f"{c}_z" for c in SCALED_COLUMNS])


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's 2024 rows repeated for the next ten years."""
    return fc.future_frame(modelling_panel(spark, data_dir))


def _direct_forecast(panel: DataFrame, years: int = 3) -> DataFrame:
    frame = fc.future_frame(panel, years=years)
    return score_linear(frame, linear_models(panel))


def direct_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year forecast by scoring the future frame without feedback."""
    return _direct_forecast(modelling_panel(spark, data_dir)).select("district_id", "date", "horizon_year", "pred")


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent actuals and the three-year forecast on one timeline."""
    panel = modelling_panel(spark, data_dir)
    forecast = _direct_forecast(panel).select(
        "district_id", "date", F.lit("forecast").alias("kind"), F.col("pred").alias("value")
    )
    actual = panel.filter(F.col("date") >= F.lit("2023-01-01").cast("date")).select(
        "district_id", "date", F.lit("actual").alias("kind"), F.col(LABEL).alias("value")
    )
    actual = actual.join(forecast.select("district_id").distinct(), "district_id", "left_semi")
    return actual.unionByName(forecast)


def elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.price_elasticity(feature_panel(spark, data_dir))


def price_elasticity_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-log price elasticity per district with statistics and the guarded value."""
    return elasticities(spark, data_dir)


def pooled_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price elasticity of the whole utility and of each service class, from all their districts' months."""
    districts = read_table(spark, data_dir, "districts")
    segments = districts.select("district_id", F.explode(F.array(F.lit("all"), canonical_class(F.col("service_class")))).alias("segment"))
    return el.pooled_elasticity(feature_panel(spark, data_dir), segments)


def ols_diagnostics_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of each district's elasticity regression."""
    return el.ols_diagnostics(feature_panel(spark, data_dir))


def elasticity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile elasticity per zone."""
    values = elasticities(spark, data_dir).filter(F.col("status") == "ok")
    zones = read_table(spark, data_dir, "districts").select("district_id", "zone_id")
    q = F.percentile_approx("elasticity_used", [0.1, 0.5, 0.9], 10_000)
    agg = values.join(zones, "district_id").groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_districts"), q.alias("_q")
    )
    return agg.select(
        "zone_id",
        F.col("n_districts").cast("bigint"),
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def _used_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return elasticities(spark, data_dir).filter(F.col("elasticity_used").isNotNull()).select(
        "district_id", "elasticity_used"
    )


def _scenarios(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "price_scenarios")


def _hybrid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = modelling_panel(spark, data_dir)
    base = _direct_forecast(panel, years=1).select("district_id", "date", F.col("pred").alias("baseline"))
    joined = base.join(_used_elasticity(spark, data_dir), "district_id")
    with_s = fc.with_scenarios(joined, _scenarios(spark, data_dir))
    return with_s.withColumn(
        "pred", fc.elasticity_scaled(F.col("baseline"), F.col("elasticity_used"), F.col("rate"))
    )


def hybrid_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's monthly demand per price scenario: baseline scaled by the elasticity."""
    return _hybrid_forecast(spark, data_dir).select("district_id", "date", "scenario", "rate", "baseline", "pred")


def scenario_totals_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's total per scenario and its change from the status quo."""
    totals = fc.scenario_totals(_hybrid_forecast(spark, data_dir))
    return totals.select("district_id", "scenario", "rate", "total", "base_total", "change", "change_pct")


def scenario_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario totals in millions with signed percent labels."""
    return fc.report_units(scenario_totals_linear(spark, data_dir), 1e6)


def policy_grid_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every dashboard price change and horizon on the least-squares baseline."""
    panel = modelling_panel(spark, data_dir)
    baseline = _direct_forecast(panel, years=10)
    return fc.policy_grid(baseline, _used_elasticity(spark, data_dir))


def _latest(panel: DataFrame) -> DataFrame:
    return latest_row(panel, (LABEL, *MODEL_FEATURES))


def point_sensitivity_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest month rescored at unchanged, +10% and −10% price."""
    panel = modelling_panel(spark, data_dir)
    latest = fc.with_rates(_latest(panel))
    scored = latest.join(linear_models(panel), "district_id").select(
        "district_id",
        "rate",
        "date",
        F.col(LABEL).alias("actual"),
        linear_prediction(MODEL_FEATURES, {"price": F.col("price") * (1 + F.col("rate"))}).alias("pred"),
        linear_prediction(MODEL_FEATURES).alias("_base"),
    )
    return scored.select(
        "district_id",
        "rate",
        "date",
        "actual",
        "pred",
        (F.try_divide(F.col("pred") - F.col("actual"), F.col("actual")) * 100).alias("pct_vs_actual"),
        (F.try_divide(F.col("pred") - F.col("_base"), F.col("_base")) * 100).alias("pct_vs_base"),
    )


def hybrid_point_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest month scored once, then scaled by the elasticity for 0 and ±10%."""
    panel = modelling_panel(spark, data_dir)
    base = score_linear(_latest(panel), linear_models(panel)).select("district_id", F.col("pred").alias("base"))
    joined = fc.with_rates(base.join(_used_elasticity(spark, data_dir), "district_id"))
    return joined.select(
        "district_id",
        "rate",
        "base",
        F.col("elasticity_used").alias("elasticity"),
        fc.elasticity_scaled(F.col("base"), F.col("elasticity_used"), F.col("rate")).alias("pred"),
        (F.col("elasticity_used") * F.col("rate") * 100).alias("change_pct"),
    )


def _recursive_linear(panel: DataFrame, scenarios) -> DataFrame:
    models = linear_models(panel)
    seed = _latest(panel).select("district_id", F.col(LABEL).alias("seed"))
    steps = fc.future_frame(panel, years=1)
    other = [x for x in MODEL_FEATURES if x != "prev_demand"]
    steps = fc.with_scenarios(steps, scenarios).withColumn("price", F.col("price") * (1 + F.col("rate")))
    steps = steps.join(models, "district_id").join(seed, "district_id")
    # Everything but the fed-back term is fixed per step.
    fixed = F.col("intercept")
    for x in other:
        fixed = fixed + F.col(f"b_{x}") * F.col(x)
    steps = steps.select("district_id", "scenario", "date", "seed", fixed.alias("fixed"), "b_prev_demand")

    def predict(step, prev):
        return step["fixed"] + F.col("b_prev_demand") * prev

    return fc.recursive_forecast(steps, ["district_id", "scenario"], "seed", ["fixed"], predict)


def recursive_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month recursive forecast per district and price scenario."""
    return _recursive_linear(modelling_panel(spark, data_dir), _scenarios(spark, data_dir))
