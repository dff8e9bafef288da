"""Traffic features, forests, evaluation and scoring jobs.

Three random forests (20 trees, depth 5, 32 bins, seed 42) are trained on
disjoint thirds of the traffic records: density on part 1, peak hour on part
2 and energy on part 3. Features are the five one-hot category blocks
(width n+1) and the numeric inputs other than the target, scaled by their
sample standard deviation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import evaluation, features, models, splits
from tidepool.operators.models import DENSITY_MODEL, ENERGY_MODEL, PEAK_MODEL, TRAFFIC_PARTS, ModelSpec
from tidepool.plans.records import home_records, traffic_records
from tidepool.workspace import persisted, run_folder

KEY = ("topic_partition", "msg_offset")
DENSITY_FEATURES = DENSITY_MODEL.features
HOME_ENCODING = features.FeatureSpec(("device_type",), (), "zero", "error", scale=False)


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of every traffic category value by descending frequency."""
    return features.category_index(traffic_records(spark, tables_dir), DENSITY_FEATURES.categories)


def one_hot_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic one-hot blocks of width n+1, fitted on all records: slot and width per record and column."""
    records = traffic_records(spark, tables_dir)
    spec = features.FeatureSpec(DENSITY_FEATURES.categories, (), "keep", "skip", scale=False)
    stages = Pipeline(stages=[features.indexer(spec), features.encoder(spec)]).fit(records)
    return features.one_hot_slots(stages.transform(records), spec, KEY)


def one_hot_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smart-home device one-hot of width n: slot (null when all zeros) and width per record."""
    records = home_records(spark, tables_dir)
    spec = HOME_ENCODING
    stages = Pipeline(stages=[features.indexer(spec), features.encoder(spec)]).fit(records)
    return features.one_hot_slots(stages.transform(records), spec, KEY).drop("column_name")


def _assembled(records: DataFrame) -> DataFrame:
    spec = features.FeatureSpec(DENSITY_FEATURES.categories, DENSITY_FEATURES.numerics, "keep", "skip",
                                scale=False)
    return features.fit_features(spec, records).transform(records)


def vector_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density-model feature vectors (index fitted on all records); incomplete rows dropped."""
    assembled = _assembled(traffic_records(spark, tables_dir))
    return assembled.select(*KEY, features.as_array("features").alias("features"))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assembled vectors divided by each slot's sample standard deviation."""
    assembled = _assembled(traffic_records(spark, tables_dir))
    scaled = features.scaler().fit(assembled).transform(assembled)
    return scaled.select(*KEY, features.as_array("scaled").alias("scaled"))


def feature_chain_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature chain fitted on part 1 of the three-way split, applied to every complete record."""
    records = splits.split_three_way(traffic_records(spark, tables_dir))
    with persisted(records.where(F.col("part") == 1)) as train:
        chain = features.fit_features(DENSITY_FEATURES, train)
    return chain.transform(records).select(*KEY, features.as_array("scaled").alias("scaled"))


def fit_traffic_model(records_with_parts: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit one forest on its own part of the three-way split."""
    return models.fit(spec, records_with_parts.where(F.col("part") == TRAFFIC_PARTS[spec.name]))


def fit_traffic_models(records_with_parts: DataFrame, specs=(DENSITY_MODEL, PEAK_MODEL, ENERGY_MODEL)
                       ) -> dict[str, PipelineModel]:
    """Fit independent forests at the same time, the way MLlib's tuning fits models in parallel threads.

    Each fit is its own set of Spark jobs; running them together fills cores that
    one fit's small stages would leave idle.
    """
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        futures = {spec.name: pool.submit(fit_traffic_model, records_with_parts, spec) for spec in specs}
        return {name: f.result() for name, f in futures.items()}


def holdout(model: PipelineModel, records_with_parts: DataFrame, spec: ModelSpec) -> DataFrame:
    """Metric on the records outside the model's training part: (rows, value)."""
    rest = models.training_rows(records_with_parts.where(F.col("part") != TRAFFIC_PARTS[spec.name]), spec)
    scored = model.transform(rest)
    if spec.kind == "forest_classifier":
        return evaluation.accuracy(scored, "prediction", "label").withColumnRenamed("accuracy", "value")
    return evaluation.rmse(scored, "prediction", "label").withColumnRenamed("rmse", "value")


def train_forest(spark: SparkSession, tables_dir: str, spec: ModelSpec) -> DataFrame:
    """Fit one traffic forest and report its size and held-out metric."""
    records = splits.split_three_way(traffic_records(spark, tables_dir))
    with persisted(records) as rows:
        model = fit_traffic_model(rows, spec)
        used = models.training_rows(rows.where(F.col("part") == TRAFFIC_PARTS[spec.name]), spec).count()
        metric = holdout(model, rows, spec).collect()[0]
    forest = model.stages[-1]
    return spark.createDataFrame(
        [(spec.name, used, models.num_features(model), forest.getNumTrees, forest.getOrDefault("maxDepth"),
          metric["value"])],
        "model_name string, training_rows bigint, num_features int, num_trees int, max_depth int, "
        "holdout_metric double")


def train_density_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_forest(spark, tables_dir, DENSITY_MODEL)


def train_peak_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_forest(spark, tables_dir, PEAK_MODEL)


def train_energy_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_forest(spark, tables_dir, ENERGY_MODEL)


def traffic_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forest's metric on the records it was not trained on."""
    records = splits.split_three_way(traffic_records(spark, tables_dir))
    out = []
    with persisted(records) as rows:
        fitted = fit_traffic_models(rows)
        for spec in (DENSITY_MODEL, PEAK_MODEL, ENERGY_MODEL):
            m = holdout(fitted[spec.name], rows, spec).collect()[0]
            out.append((spec.name, m["rows"], "accuracy" if spec.kind == "forest_classifier" else "rmse",
                        m["value"]))
    return spark.createDataFrame(out, "model_name string, rows bigint, metric string, value double")


def density_output(scored: DataFrame) -> list:
    return [F.round("prediction", 4).alias("predicted_traffic_density")]


def energy_output(scored: DataFrame) -> list:
    return [F.round("prediction", 4).alias("predicted_energy_consumption")]


def peak_output(scored: DataFrame) -> list:
    cls = F.col("prediction").try_cast("int")
    return [cls.alias("predicted_is_peak_hour"),
            models.class_label(cls, models.PEAK_LABELS).alias("label"),
            F.round(models.probability_of_prediction(), 4).alias("probability_of_predicted_class")]


def _score(spark: SparkSession, tables_dir: str, spec: ModelSpec, shape) -> DataFrame:
    records = splits.split_three_way(traffic_records(spark, tables_dir))
    model = fit_traffic_model(records, spec)
    return models.predict(model, records.drop("part"), spec, KEY, shape)


def score_traffic_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted traffic density (4 places) for every record; incomplete ones flagged."""
    return _score(spark, tables_dir, DENSITY_MODEL, density_output)


def score_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted peak-hour class, its label and probability for every record."""
    return _score(spark, tables_dir, PEAK_MODEL, peak_output)


def score_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted energy consumption (4 places) for every record."""
    return _score(spark, tables_dir, ENERGY_MODEL, energy_output)


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the density forest, save it (overwriting), load it back; both score every complete record."""
    records = splits.split_three_way(traffic_records(spark, tables_dir))
    model = fit_traffic_model(records, DENSITY_MODEL)
    path = f"{run_folder(spark, 'models')}/{DENSITY_MODEL.name}"
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    complete = records.drop("part").where(features.complete_rows(DENSITY_MODEL.inputs))
    # Both models score the same rows in one pass: no join between two scored tables.
    before = model.transform(complete).select(*complete.columns, F.col("prediction").alias("before"))
    return reloaded.transform(before).select(*KEY, "before", F.col("prediction").alias("after"))


def traffic_density_by_city_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the density model is off: observed and predicted density per city and hour of day.

    Scores every record with the density forest and aggregates in the same
    pass (the grouping columns ride along with the scored rows, no join).
    """
    records = splits.split_three_way(traffic_records(spark, tables_dir))
    model = fit_traffic_model(records, DENSITY_MODEL)
    carried = (*KEY, "city", "hour_of_day", "traffic_density")
    scored = models.predict(model, records.drop("part"), DENSITY_MODEL, carried,
                            lambda s: [F.col("prediction").alias("predicted")])
    judged = scored.where(F.col("error").isNull() & F.col("traffic_density").isNotNull())
    return judged.groupBy("city", "hour_of_day").agg(
        F.count(F.lit(1)).alias("records"), F.avg("traffic_density").alias("avg_observed"),
        F.avg("predicted").alias("avg_predicted"),
        F.avg(F.abs(F.col("predicted") - F.col("traffic_density"))).alias("mean_abs_error"))


def peak_hour_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against actual peak-hour class on the records the classifier did not train on, per city."""
    records = splits.split_three_way(traffic_records(spark, tables_dir))
    model = fit_traffic_model(records, PEAK_MODEL)
    held_out = records.where(F.col("part") != TRAFFIC_PARTS[PEAK_MODEL.name]).drop("part")
    carried = (*KEY, "city", "is_peak_hour")
    scored = models.predict(model, held_out, PEAK_MODEL, carried,
                            lambda s: [F.col("prediction").try_cast("int").alias("predicted")])
    judged = scored.where(F.col("error").isNull() & F.col("is_peak_hour").isNotNull())
    return judged.groupBy("city", F.col("is_peak_hour").alias("actual"), "predicted").agg(
        F.count(F.lit(1)).alias("records"))
