"""The demand models as ML estimators: one evaluation, saving, and tuning."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from demandcast.operators.estimators import DemandModel, FuzzyDemand, LinearDemand, TreeDemand, holdout_evaluate
from demandcast.operators.panel import MODEL_FEATURES


@pytest.fixture(scope="module")
def panel(spark):
    """Made-up months of two districts whose demand is linear in two features, apart from little noise."""
    rng = np.random.default_rng(6)
    rows = []
    for district in (1, 2):
        for month in range(48):
            x = rng.normal(size=len(MODEL_FEATURES))
            demand = 10.0**district * (5 + x[0] - 0.5 * x[6] + 0.02 * rng.normal())
            rows.append((district, dt.date(2018 + month // 12, month % 12 + 1, 1), "train" if month < 36 else "test", float(demand), *map(float, x)))
    return spark.createDataFrame(rows, "district_id long, date date, split string, demand double, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)).cache()


@pytest.mark.parametrize("estimator,least", [(LinearDemand(), 0.99), (FuzzyDemand(rules=2, epochs=300), 0.7), (TreeDemand(rounds=20, stepSize=0.3), 0.4)])
def test_every_model_is_evaluated_and_saved_alike(panel, tmp_path, estimator, least):
    log, metrics = holdout_evaluate(estimator, panel)
    found = {(r["district_id"], r["split"]): r for r in metrics.collect()}
    assert {key: r["n"] for key, r in found.items()} == {(1, "train"): 36, (1, "test"): 12, (2, "train"): 36, (2, "test"): 12}
    assert all(r["r2"] > least for r in found.values())
    model = estimator.fit(panel.where("split = 'train'"))
    model.save(f"{tmp_path}/model")
    before, after = ({(r["district_id"], r["date"]): r["prediction"] for r in m.transform(panel).collect()} for m in (model, DemandModel.load(f"{tmp_path}/model")))
    assert before == after and len(after) == 96


def test_settings_are_chosen_on_held_out_rows(panel):
    estimator = TreeDemand(depth=2, stepSize=0.3)
    grid = ParamGridBuilder().addGrid(estimator.rounds, [1, 25]).build()
    tuned = TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=RegressionEvaluator(labelCol="demand", metricName="r2"), seed=3).fit(panel)
    assert len(tuned.validationMetrics) == 2 and tuned.validationMetrics[1] > tuned.validationMetrics[0]
    assert tuned.bestModel.ensemble.getNumTrees == 25
