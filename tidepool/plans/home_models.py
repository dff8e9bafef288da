"""Smart-home models: efficiency classifier, malfunction regression, device segments.

Features are the device-type one-hot block of width n (null and unseen give
all zeros) and the device measures, scaled by sample standard deviation.
Each model's set is numbered; scoring jobs use the newest set in which all
three models are complete.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import evaluation, features, models, registry, requests, segments, splits
from tidepool.operators.models import ModelSpec
from tidepool.plans.records import home_records
from tidepool.workspace import persisted, read_table, run_folder

KEY = ("topic_partition", "msg_offset")


def _split_fit(records: DataFrame, spec: ModelSpec, counted: bool = False) -> tuple[PipelineModel, dict]:
    """Fit on the train side of the seeded split; report the test metric and, if asked for, row counts."""
    with persisted(splits.split_train_test(records, spec.seed)) as rows:
        included = rows.where(models.usable(spec))
        model = models.fit(spec, included.where(F.col("split") == "train"))
        test = model.transform(models.training_rows(included.where(F.col("split") == "test"), spec))
        metric = (evaluation.accuracy(test) if spec.kind == "logistic" else evaluation.rmse(test)).collect()[0]
        counts = rows.agg(F.count_if(models.usable(spec) & (F.col("split") == "train")).alias("train"),
                          F.count_if(models.usable(spec) & (F.col("split") == "test")).alias("test"),
                          F.count_if(~models.usable(spec)).alias("excluded")).collect()[0].asDict() if counted else {}
    return model, {**counts, "metric": metric[1]}


def train_efficiency_logistic(spark: SparkSession, tables_dir: str, seed: int = 100) -> DataFrame:
    """Unregularised logistic classifier of efficiency with its held-out accuracy."""
    spec = models.efficiency_model(seed)
    model, r = _split_fit(home_records(spark, tables_dir), spec, counted=True)
    return spark.createDataFrame(
        [(r["train"], r["test"], r["excluded"], models.num_features(model), r["metric"])],
        "training_rows bigint, test_rows bigint, excluded_rows bigint, num_features int, accuracy double")


def train_malfunction_linear(spark: SparkSession, tables_dir: str, seed: int = 200) -> DataFrame:
    """Least-squares regression of malfunctions with its held-out RMSE."""
    spec = models.malfunction_model(seed)
    model, r = _split_fit(home_records(spark, tables_dir), spec, counted=True)
    return spark.createDataFrame(
        [(r["train"], r["test"], r["excluded"], models.num_features(model), r["metric"])],
        "training_rows bigint, test_rows bigint, excluded_rows bigint, num_features int, rmse double")


def fit_segments(records: DataFrame, seed: int = 300) -> tuple[PipelineModel, DataFrame]:
    """k-means over all complete records: the model and the clustered rows."""
    spec = models.clustering_model(seed)
    model = models.fit(spec, records)
    return model, model.transform(records.where(models.usable(spec)))


def train_device_kmeans(spark: SparkSession, tables_dir: str, seed: int = 300) -> DataFrame:
    """Four device segments: rows clustered and excluded, width, silhouette."""
    spec = models.clustering_model(seed)
    with persisted(home_records(spark, tables_dir)) as records:
        model, clustered = fit_segments(records, seed)
        sil = evaluation.silhouette(clustered.select(features.as_array("scaled").alias("x"), "prediction"),
                                    "x", "prediction").collect()[0]
        excluded = records.where(~models.usable(spec)).count()
    return spark.createDataFrame(
        [(sil["points"], excluded, model.stages[-1].getK(), models.num_features(model), sil["silhouette"])],
        "rows bigint, excluded_rows bigint, k int, num_features int, silhouette double")


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids of the device segments in scaled feature space: (segment_id, feature, value, k)."""
    model, _ = fit_segments(home_records(spark, tables_dir))
    km = model.stages[-1]
    rows = [(i, j, float(v), km.getK()) for i, c in enumerate(km.clusterCenters()) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "segment_id int, feature int, value double, k int")


def latest_complete_set(spark: SparkSession, tables_dir: str) -> int | None:
    """Number of the newest set in which all three smart-home models are complete."""
    row = model_latest_set(spark, tables_dir).limit(1).collect()
    return row[0]["latest_complete_set"] if row else None


def model_latest_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest set per smart-home model and the newest set complete for all of them."""
    listing = read_table(spark, tables_dir, "model_sets")
    return registry.latest_sets(listing, root=registry.models_root(listing))


def save_and_load(model: PipelineModel, root: str, name: str, set_id: int | None) -> PipelineModel:
    """Save a fitted model as ``<name>_set_<n>`` under a root (overwriting) and load it back."""
    path = f"{root}/{name}_set_{set_id}" if set_id is not None else f"{root}/{name}"
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def train_set(records: DataFrame, root: str, set_id: int) -> None:
    """Fit the three smart-home models and save them as one numbered set under a root."""
    fitted = {"efficiency_model": _split_fit(records, models.efficiency_model(100))[0],
              "malfunction_model": _split_fit(records, models.malfunction_model(200))[0],
              "clustering_model": fit_segments(records, 300)[0]}
    for name, model in fitted.items():
        model.write().save(f"{root}/{name}_set_{set_id}")


def efficiency_output(scored: DataFrame) -> list:
    cls = F.col("prediction").try_cast("int")
    return [cls.alias("predicted_efficiency_class"),
            models.class_label(cls, models.EFFICIENCY_LABELS).alias("label"),
            models.probability_of_prediction().alias("probability_of_predicted_class")]


def malfunction_output(scored: DataFrame) -> list:
    return [F.round("prediction", 2).alias("predicted_malfunctions")]


def score_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efficiency class, label and probability for every home record, with the set used."""
    set_id = latest_complete_set(spark, tables_dir)
    spec = models.efficiency_model(100)
    model, _ = _split_fit(home_records(spark, tables_dir), spec)
    model = save_and_load(model, run_folder(spark, "home-models"), spec.name, set_id)
    out = models.predict(model, home_records(spark, tables_dir), spec, KEY, efficiency_output)
    return out.select(*KEY, F.lit(set_id).cast("int").alias("set_id"), "error", "predicted_efficiency_class",
                      "label", "probability_of_predicted_class")


def score_malfunction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted malfunctions (2 places, not clamped) for every home record."""
    set_id = latest_complete_set(spark, tables_dir)
    spec = models.malfunction_model(200)
    model, _ = _split_fit(home_records(spark, tables_dir), spec)
    model = save_and_load(model, run_folder(spark, "home-models"), spec.name, set_id)
    return models.predict(model, home_records(spark, tables_dir), spec, KEY, malfunction_output)


def score_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest device segment of every home record (null with an error when inputs are missing)."""
    spec = models.clustering_model(300)
    records = home_records(spark, tables_dir)
    model, _ = fit_segments(records)
    return models.predict(model, records, spec, KEY,
                          lambda s: [F.col("prediction").try_cast("int").alias("segment_id")])


def request_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prediction request projected onto its model's typed input schema."""
    return requests.request_coerce(read_table(spark, tables_dir, "score_requests"))


def home_device_energy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy use and usage hours per device type, with the type's share of each device segment."""
    path = run_folder(spark, "segment-shares")
    with persisted(home_records(spark, tables_dir)) as records:
        model, clustered = fit_segments(records)
        k = model.stages[-1].getK()
        segments.shares_by_type(clustered, k).write.parquet(path)
    return segments.profile_by_type(home_records(spark, tables_dir), ("energy_consumption", "usage_hours_per_day"),
                                    spark.read.parquet(path), k)
