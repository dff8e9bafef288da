"""Model specs, fitting and scoring on top of the feature stages.

A :class:`ModelSpec` names the feature vector, target and estimator. Fitting
persists only the training rows (forests make several passes) and releases
them afterwards. Scoring never drops a row: the fitted stages run with assemblers that keep
incomplete rows, and rows missing a numeric input get
``error = 'invalid_features'`` and null outputs, so scoring is a single pass
over the input with no shuffle and no union.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.features import FeatureSpec, complete_rows, feature_stages, features_column
from tidepool.workspace import persisted

INVALID_FEATURES = "invalid_features"

# Answer labels of the two classifiers, for class 0 and class 1.
PEAK_LABELS = ("Not Peak Hour", "Peak Hour")
EFFICIENCY_LABELS = ("Tidak Efisien", "Efisien")

TRAFFIC_CATEGORIES = ("city", "vehicle_type", "weather", "economic_condition", "day_of_week")
TRAFFIC_INPUTS = ("hour_of_day", "speed", "is_peak_hour", "random_event_occurred",
                  "energy_consumption", "traffic_density")
HOME_INPUTS = ("usage_hours_per_day", "energy_consumption", "user_preferences", "device_age_months",
               "malfunction_incidents")


@dataclass(frozen=True)
class ModelSpec:
    name: str
    kind: str                     # forest_regressor | forest_classifier | logistic | linear | kmeans
    features: FeatureSpec
    target: str | None = None
    seed: int = 42
    params: dict = field(default_factory=dict)

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.features.numerics


def traffic_forest(name: str, target: str, classifier: bool = False) -> ModelSpec:
    """Forest over the five traffic one-hot blocks and the numerics except the target."""
    numerics = tuple(c for c in TRAFFIC_INPUTS if c != target)
    kind = "forest_classifier" if classifier else "forest_regressor"
    return ModelSpec(name, kind, FeatureSpec(TRAFFIC_CATEGORIES, numerics, "keep", "skip"), target, seed=42,
                     params={"numTrees": 20, "maxDepth": 5, "maxBins": 32, "bootstrap": True,
                             "featureSubsetStrategy": "auto",
                             "impurity": "gini" if classifier else "variance"})


DENSITY_MODEL = traffic_forest("traffic_density_model", "traffic_density")
PEAK_MODEL = traffic_forest("peak_hour_model", "is_peak_hour", classifier=True)
ENERGY_MODEL = traffic_forest("energy_consumption_model", "energy_consumption")
TRAFFIC_MODELS = (DENSITY_MODEL, PEAK_MODEL, ENERGY_MODEL)
TRAFFIC_PARTS = {DENSITY_MODEL.name: 1, PEAK_MODEL.name: 2, ENERGY_MODEL.name: 3}


def home_features(with_malfunctions: bool = True) -> FeatureSpec:
    numerics = HOME_INPUTS if with_malfunctions else HOME_INPUTS[:-1]
    return FeatureSpec(("device_type",), numerics, "zero", "error")


def efficiency_model(seed: int = 100) -> ModelSpec:
    """Unregularised logistic classifier of smart_home_efficiency."""
    return ModelSpec("efficiency_model", "logistic", home_features(True), "smart_home_efficiency", seed,
                     {"maxIter": 100, "regParam": 0.0, "threshold": 0.5})


def malfunction_model(seed: int = 200) -> ModelSpec:
    """Least-squares regression of malfunction_incidents (with intercept, no regularisation)."""
    return ModelSpec("malfunction_model", "linear", home_features(False), "malfunction_incidents", seed,
                     {"regParam": 0.0})


def clustering_model(seed: int = 300, k: int = 4) -> ModelSpec:
    """k-means device segments."""
    return ModelSpec("clustering_model", "kmeans", home_features(True), None, seed, {"k": k, "maxIter": 20})


def estimator(spec: ModelSpec):
    feats = features_column(spec.features)
    p = dict(spec.params)
    if spec.kind == "forest_regressor":
        return RandomForestRegressor(featuresCol=feats, labelCol="label", seed=spec.seed, **p)
    if spec.kind == "forest_classifier":
        return RandomForestClassifier(featuresCol=feats, labelCol="label", seed=spec.seed, **p)
    if spec.kind == "logistic":
        return LogisticRegression(featuresCol=feats, labelCol="label", **p)
    if spec.kind == "linear":
        return LinearRegression(featuresCol=feats, labelCol="label", **p)
    if spec.kind == "kmeans":
        return KMeans(featuresCol=feats, seed=spec.seed, **p)
    raise ValueError(f"unknown model kind {spec.kind!r}")


def usable(spec: ModelSpec) -> Column:
    """Rows a model can train on: no null numeric input, and a non-null target."""
    cols = list(spec.inputs) + ([spec.target] if spec.target else [])
    return complete_rows(cols)


def training_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    out = df.where(usable(spec))
    return out.withColumn("label", F.col(spec.target).cast("double")) if spec.target else out


def fit(spec: ModelSpec, rows: DataFrame) -> PipelineModel:
    """Fit features and estimator on a training part.

    Categories are indexed over all rows of the part, so one that occurs only
    in incomplete rows has its slot too; everything else is fitted on the
    usable rows, which this call persists.
    """
    stages = [stage.fit(rows) if isinstance(stage, StringIndexer) else stage for stage in feature_stages(spec.features)]
    with persisted(training_rows(rows, spec)) as train:
        return Pipeline(stages=[*stages, estimator(spec)]).fit(train)


def num_features(model: PipelineModel) -> int:
    last = model.stages[-1]
    if hasattr(last, "numFeatures"):
        return int(last.numFeatures)
    return len(last.clusterCenters()[0])


def scoring_model(model: PipelineModel) -> PipelineModel:
    """The same fitted stages, with assemblers keeping incomplete rows (as NaN) instead of dropping them."""
    stages = [st.copy({st.handleInvalid: "keep"}) if isinstance(st, VectorAssembler) else st for st in model.stages]
    return PipelineModel(stages)


def predict(model: PipelineModel, records: DataFrame, spec: ModelSpec, key: Sequence[str],
            shape: callable) -> DataFrame:
    """Score every record in one pass: rows missing a numeric input get an error and null outputs.

    ``shape(scored)`` maps the model output to the output columns (besides key and error).
    """
    scored = scoring_model(model).transform(records.withColumn("_ok", complete_rows(spec.inputs)))
    shaped = scored.select(*key, "_ok", *shape(scored))
    outputs = [c for c in shaped.columns if c not in set(key) | {"_ok"}]
    return shaped.select(*key, F.when(~F.col("_ok"), F.lit(INVALID_FEATURES)).alias("error"),
                         *[F.when(F.col("_ok"), F.col(c)).alias(c) for c in outputs])


def class_label(prediction: Column, labels: tuple[str, str]) -> Column:
    """Text label of a 0/1 class prediction."""
    return F.when(prediction == 1, F.lit(labels[1])).otherwise(F.lit(labels[0]))


def probability_of_prediction(prob_col: str = "probability", pred_col: str = "prediction") -> Column:
    """Probability the classifier gives to its own predicted class."""
    return F.get(vector_to_array(F.col(prob_col)), F.col(pred_col).try_cast("int"))
