"""The demand models as Spark ML estimators, and one evaluation for all of them.

Each estimator learns its own scaling from the rows it is fitted on and keeps it in the fitted
model, so a model can be saved, read back and applied to new months alone. They work with
``Pipeline``, ``CrossValidator`` and ``TrainValidationSplit``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators import fuzzy, trees
from demandcast.operators.metrics import regression_metrics
from demandcast.operators.panel import LABEL, MODEL_FEATURES
from demandcast.operators.regression import linear_prediction, ols_fit
from demandcast.operators.scaling import fit_scaler, standardize
from demandcast.sources.store import ensure_checkpoint_dir

SCALED = (*MODEL_FEATURES, LABEL)
X_COLS = [f"{c}_z" for c in MODEL_FEATURES]
MIN_LINEAR_ROWS, MIN_FUZZY_ROWS = 8, 6


class _Demand(Params):
    """Settings of all demand models."""

    predictionCol = Param(Params._dummy(), "predictionCol", "name of the added prediction", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(predictionCol="prediction")


class DemandModel(Model, _Demand, MLWritable, MLReadable):
    """A fitted model: a table with one row per district, its scaling included, and trees if it has any.

    Districts that were not fitted get no predictions and are left out.
    """

    def __init__(self, table: DataFrame | None = None, ensemble: trees.BoostedTrees | None = None) -> None:
        super().__init__()
        self.table, self.ensemble = table, ensemble

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns, out = dataset.columns, self.getOrDefault("predictionCol")
        if "intercept" in self.table.columns:
            scored = dataset.join(self.table, "district_id").withColumn(out, linear_prediction(MODEL_FEATURES))
            return scored.select(*columns, out)
        scored = standardize(dataset, self.table, MODEL_FEATURES)
        if self.ensemble is not None:
            scored = trees.gbt_predict(scored, self.ensemble, X_COLS, "_z")
        else:
            value = fuzzy.fuzzy_eval(F.array(*X_COLS), F.col("rules"), len(X_COLS))
            scored = scored.withColumn("_z", value["pred_std"])
        return scored.withColumn(out, F.col("_z") * F.col(f"scale_{LABEL}") + F.col(f"mean_{LABEL}")).select(*columns, out)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: DemandModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"trees": self.model.ensemble is not None})
        self.model.table.write.parquet(f"{path}/table")
        if self.model.ensemble is not None:
            self.model.ensemble.save(f"{path}/trees")


class _ModelReader(MLReader):
    def load(self, path: str) -> DemandModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        ensemble = trees.BoostedTrees.load(f"{path}/trees") if metadata["trees"] else None
        model = DemandModel(self.sparkSession.read.parquet(f"{path}/table"), ensemble)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class _DemandEstimator(Estimator, _Demand, DefaultParamsWritable, DefaultParamsReadable):
    def _model(self, table: DataFrame, ensemble: trees.BoostedTrees | None = None) -> DemandModel:
        return self._copyValues(DemandModel(table, ensemble))


class LinearDemand(_DemandEstimator):
    """Least squares on the seven features, one fit per district."""

    def _fit(self, dataset: DataFrame) -> DemandModel:
        fit = ols_fit(dataset, LABEL, MODEL_FEATURES, min_rows=MIN_LINEAR_ROWS).where("status = 'ok'")
        return self._model(fit.select("district_id", "intercept", *[f"b_{c}" for c in MODEL_FEATURES]))


class FuzzyDemand(_DemandEstimator):
    """The neuro-fuzzy model, one fit per district. Its checkpoint is chosen on the rows it is fitted on."""

    rules = Param(Params._dummy(), "rules", "number of rules", TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "number of epochs", TypeConverters.toInt)
    weightDecay = Param(Params._dummy(), "weightDecay", "decay of all parameters", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, rules: int = 6, epochs: int = 1000, weightDecay: float = 1e-3) -> None:
        super().__init__()
        self._setDefault(rules=6, epochs=1000, weightDecay=1e-3)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> DemandModel:
        scaler = fit_scaler(dataset, SCALED)
        z = standardize(dataset, scaler, SCALED).select("district_id", "date", *X_COLS, f"{LABEL}_z")
        z = z.withColumn("split", F.explode(F.array(F.lit("train"), F.lit("test"))))
        settings = {"k": self.getOrDefault("rules"), "epochs": self.getOrDefault("epochs"), "weight_decay": self.getOrDefault("weightDecay")}
        fit = fuzzy.fit_fuzzy(z, X_COLS, f"{LABEL}_z", min_train_rows=max(MIN_FUZZY_ROWS, settings["k"]), **settings)
        ensure_checkpoint_dir(dataset.sparkSession)
        # Training is costly, so its result is kept instead of being repeated for every use of the model.
        return self._model(fit.select("district_id", "rules").join(scaler, "district_id").checkpoint())


class TreeDemand(_DemandEstimator):
    """Boosted trees shared by all districts."""

    rounds = Param(Params._dummy(), "rounds", "number of trees", TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "depth of each tree", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "learning rate", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, rounds: int = 1000, depth: int = 3, stepSize: float = 0.01) -> None:
        super().__init__()
        self._setDefault(rounds=1000, depth=3, stepSize=0.01)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> DemandModel:
        scaler = fit_scaler(dataset, SCALED)
        z = standardize(dataset, scaler, SCALED).select(*X_COLS, f"{LABEL}_z")
        settings = {"max_iter": self.getOrDefault("rounds"), "max_depth": self.getOrDefault("depth"), "step_size": self.getOrDefault("stepSize")}
        return self._model(scaler, trees.gbt_fit(z, X_COLS, f"{LABEL}_z", **settings))


def holdout_evaluate(estimator: Estimator, panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit on the train rows of ``panel``; the prediction log of all rows, and the metrics per district and split."""
    model = estimator.fit(panel.where("split = 'train'"))
    log = model.transform(panel).select("district_id", "date", "split", F.col(LABEL).alias("actual"), F.col(model.getOrDefault("predictionCol")).alias("pred"))
    return log, regression_metrics(log, ["district_id", "split"])
