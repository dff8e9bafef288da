"""Whole jobs chaining ingest, training, scoring and reporting.

Each job lands what it needs with the ingest stream first (a new run folder
below the session's working root), then works on the landed batches the way
a scheduled job would.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import evaluation, features, models, prepare, profiling, registry, segments, splits
from tidepool.operators.models import DENSITY_MODEL, ENERGY_MODEL, PEAK_MODEL, TRAFFIC_PARTS
from tidepool.operators.requests import HOME_ENDPOINTS, TRAFFIC_ENDPOINTS, request_coerce
from tidepool.plans import home_models, ingest, traffic_models
from tidepool.plans.records import traffic_records
from tidepool.sources.feeds import HOME_FIELDS, TRAFFIC_CATEGORIES, TRAFFIC_FIELDS, TRAFFIC_NUMERICS
from tidepool.workspace import persisted, read_table, run_folder

TRAFFIC_MIN_ROWS = 100
HOME_SET_MIN_ROWS = 50
#: Home sets that are trained at the same time.
SETS_AT_A_TIME = 8
#: Records of a home set for each task of a fit; its many short passes cost more in tasks than in rows.
ROWS_PER_TASK = 50_000
MODEL_UNAVAILABLE = "model_unavailable"


def landed_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ingest.land(spark, tables_dir, "traffic_feed", TRAFFIC_FIELDS, ingest.TRAFFIC_BATCH)
    return ingest.landed_records(spark, out, TRAFFIC_FIELDS)


def landed_home(spark: SparkSession, tables_dir: str, batch_size: int = ingest.HOME_BATCH) -> DataFrame:
    out = ingest.land(spark, tables_dir, "home_feed", HOME_FIELDS, batch_size)
    return ingest.landed_records(spark, out, HOME_FIELDS)


def cumulative_set_sizes(landed: DataFrame) -> DataFrame:
    """(set_id, rows): records with batch_id <= n for every batch number n present."""
    per_batch = landed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    # One row per batch number: a small table, so a global running sum is cheap.
    return per_batch.select(F.col("batch_id").alias("set_id"), F.sum("n").over(upto).cast("bigint").alias("rows"))


def min_rows_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each training set against its minimum: traffic (100) and each cumulative home set (50)."""
    traffic = traffic_records(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("traffic").alias("gate"), "rows", F.lit(TRAFFIC_MIN_ROWS).alias("min_rows"))
    home = cumulative_set_sizes(landed_home(spark, tables_dir)).select(
        F.concat(F.lit("home_set_"), F.col("set_id").cast("string")).alias("gate"), "rows",
        F.lit(HOME_SET_MIN_ROWS).alias("min_rows"))
    return prepare.min_rows_gate(traffic.unionByName(home))


def traffic_forest_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate the landed traffic batches, split them three ways, fit and save one forest per part."""
    schema = ("model_name string, part int, training_rows bigint, num_features int, num_trees int, "
              "max_depth int, saved boolean")
    root = f"{run_folder(spark, 'traffic-models')}"
    with persisted(splits.split_three_way(landed_traffic(spark, tables_dir).drop("batch_id"))) as rows:
        if rows.count() < TRAFFIC_MIN_ROWS:
            return spark.createDataFrame([], schema)
        out = []
        fitted = traffic_models.fit_traffic_models(rows)
        for spec in (DENSITY_MODEL, PEAK_MODEL, ENERGY_MODEL):
            part = TRAFFIC_PARTS[spec.name]
            model = fitted[spec.name]
            model.write().overwrite().save(f"{root}/{spec.name}")
            used = models.training_rows(rows.where(F.col("part") == part), spec).count()
            forest = model.stages[-1]
            out.append((spec.name, part, used, models.num_features(model), forest.getNumTrees,
                        forest.getOrDefault("maxDepth"), True))
    return spark.createDataFrame(out, schema)


def train_home_set(landed: DataFrame, root: str, i: int, n: int) -> list[tuple]:
    """Fit, evaluate and save the three models of set i, which has n records; a set under 50 is skipped."""
    if n < HOME_SET_MIN_ROWS:
        return [(i, name, n, False, metric, None) for name, metric in
                (("efficiency_model", "accuracy"), ("malfunction_model", "rmse"), ("clustering_model", "silhouette"))]
    out, subset = [], landed.where(F.col("batch_id") <= i).coalesce(-(-n // ROWS_PER_TASK))
    for spec, metric in ((models.efficiency_model(100 + i - 1), "accuracy"),
                         (models.malfunction_model(200 + i - 1), "rmse")):
        model, r = home_models._split_fit(subset, spec)
        model.write().overwrite().save(f"{root}/{spec.name}_set_{i}")
        out.append((i, spec.name, n, True, metric, r["metric"]))
    model, clustered = home_models.fit_segments(subset, 300 + i - 1)
    model.write().overwrite().save(f"{root}/clustering_model_set_{i}")
    sil = evaluation.silhouette(clustered.select(features.as_array("scaled").alias("x"), "prediction"),
                                "x", "prediction").collect()[0]["silhouette"]
    return [*out, (i, "clustering_model", n, True, "silhouette", sil)]


def home_cumulative_retrain(spark: SparkSession, tables_dir: str, batch_size: int = ingest.HOME_BATCH) -> DataFrame:
    """After each home batch: refit all three models on batches 1..i, evaluate, save set i.

    Sets under 50 rows are skipped, leaving a gap in the numbering. One cached
    table serves every set through a filter on batch_id. No set needs another's
    models, so several are trained at the same time.
    """
    root = run_folder(spark, "home-model-sets")
    with persisted(landed_home(spark, tables_dir, batch_size)) as landed:
        sizes = cumulative_set_sizes(landed).orderBy("set_id").collect()
        with ThreadPoolExecutor(max_workers=SETS_AT_A_TIME) as pool:
            sets = pool.map(lambda size: train_home_set(landed, root, size["set_id"], size["rows"]), sizes)
            out = [row for rows in sets for row in rows]
    return spark.createDataFrame(out, "set_id int, model_name string, rows bigint, trained boolean, "
                                      "metric string, value double")


def home_set_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether retraining helps: each model's metric per cumulative set and its change from the previous set.

    The per-set table has one row per (set, model), so the window over it is small.
    """
    sets = home_cumulative_retrain(spark, tables_dir).where(F.col("trained"))
    previous = Window.partitionBy("model_name").orderBy("set_id")
    return sets.select("set_id", "model_name", "rows", "metric", "value",
                       (F.col("value") - F.lag("value").over(previous)).alias("change"))


def traffic_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the landed traffic batches; the detailed reports are written as tables."""
    landed = landed_traffic(spark, tables_dir)
    run = run_folder(spark, "traffic-profile")
    columns = [f.column for f in TRAFFIC_FIELDS]
    order = ("topic_partition", "msg_offset")
    with persisted(landed) as data:
        profiling.profile_numeric(data, TRAFFIC_NUMERICS).write.parquet(f"{run}/numeric")
        profiling.profile_categorical(data, TRAFFIC_CATEGORIES).write.parquet(f"{run}/categorical")
        profiling.profile_missing(data, columns).write.parquet(f"{run}/missing")
        profiling.profile_value_domain(data, columns, order).write.parquet(f"{run}/value_domain")
    types = {f.name: f.dataType.simpleString() for f in landed.schema.fields}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                        for c in columns])
    long = landed.select(F.inline(entries))
    stats = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"),
                                           F.count_distinct("value").alias("distinct_values"))
    meta = spark.createDataFrame([(i, c, types[c]) for i, c in enumerate(columns)],
                                 "position int, column_name string, data_type string")
    return (F.broadcast(meta).join(stats, "column_name", "left")
            .select("column_name", "data_type", "rows", "non_null", (F.col("rows") - F.col("non_null")).alias("missing"),
                    "distinct_values"))


def home_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment every landed home record with the newest complete clustering set and report each segment.

    Returns per (segment, numeric column): size, stored description, mean, std,
    min, max and quartiles. Records that lack an input of the model have no segment; a row
    without one tells their number. Value distributions are written beside the assigned records.
    """
    set_id = home_models.latest_complete_set(spark, tables_dir)
    seed = 300 + (set_id - 1 if set_id else 0)
    landed = landed_home(spark, tables_dir)
    model, _ = home_models.fit_segments(landed, seed)
    model = home_models.save_and_load(model, run_folder(spark, "home-segment-model"), "clustering_model", set_id)
    usable = models.usable(models.clustering_model(seed))
    run = run_folder(spark, "home-segment-report")
    # Written once, as every report reads the assigned records.
    model.transform(landed.where(usable)).select(
        *landed.columns, F.col("prediction").try_cast("int").alias("segment_id")).write.parquet(f"{run}/assigned")
    scored = spark.read.parquet(f"{run}/assigned")
    k = model.stages[-1].getK()
    numeric = ("usage_hours_per_day", "energy_consumption", "malfunction_incidents", "device_age_months")
    segments.segment_distribution(scored, ("device_type", "user_preferences")).write.parquet(f"{run}/distribution")
    incomplete = landed.where(~usable).agg(F.lit(None).cast("int").alias("segment_id"), F.count("*").alias("n"))
    sizes = segments.segment_sizes(scored, k).union(incomplete)
    described = segments.segment_describe(sizes, read_table(spark, tables_dir, "segment_notes"))
    stats = segments.segment_numeric_stats(scored, numeric).join(
        segments.segment_quartiles(scored, numeric), ["segment_id", "column_name"])
    return (described.join(stats, "segment_id", "left")
            .select(F.lit(set_id).cast("int").alias("set_id"), "segment_id", F.col("n").alias("records"),
                    "description", "column_name", "mean", "std", "min", "max", "p25", "p50", "p75"))


def _coerced(spark: SparkSession, requests: DataFrame, endpoints: tuple[str, ...]) -> DataFrame:
    """Requests of these endpoints with typed inputs, written once, as each endpoint's model reads them."""
    path = run_folder(spark, "coerced-requests")
    request_coerce(requests.where(F.col("endpoint").isin(list(endpoints)))).write.parquet(path)
    return spark.read.parquet(path)


def _score_requests(coerced: DataFrame, scorers: dict, out_cols: list[tuple[str, str]]) -> DataFrame:
    """Score each endpoint's valid requests with its model; keep every request exactly once."""
    parts = []
    for endpoint, (model, shape) in scorers.items():
        rows = coerced.where((F.col("endpoint") == endpoint) & F.col("error").isNull())
        if model is None:
            parts.append(rows.select("request_id", "endpoint", F.lit(MODEL_UNAVAILABLE).alias("error"),
                                     *[F.lit(None).cast(t).alias(c) for c, t in out_cols]))
            continue
        scored = model.transform(rows)
        parts.append(scored.select("request_id", "endpoint", F.lit(None).cast("string").alias("error"),
                                   *shape(scored)))
    failed = coerced.where(F.col("error").isNotNull() | ~F.col("endpoint").isin(list(scorers)))
    parts.append(failed.select("request_id", "endpoint", "error", *[F.lit(None).cast(t).alias(c) for c, t in out_cols]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_traffic_requests(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Answer traffic requests with the models saved under a root; nothing is trained.

    Each model is loaded once. Requests whose model is missing get the error ``model_unavailable``.
    """
    saved = registry.load_models(spark, root, (DENSITY_MODEL.name, PEAK_MODEL.name, ENERGY_MODEL.name))
    none = F.lit(None)
    scorers = {
        "traffic_density": (saved[DENSITY_MODEL.name], lambda s: [
            F.round("prediction", 4).alias("prediction"), none.cast("string").alias("label"),
            none.cast("double").alias("probability")]),
        "energy_consumption": (saved[ENERGY_MODEL.name], lambda s: [
            F.round("prediction", 4).alias("prediction"), none.cast("string").alias("label"),
            none.cast("double").alias("probability")]),
        "peak_hour": (saved[PEAK_MODEL.name], lambda s: [
            F.col("prediction").alias("prediction"),
            models.class_label(F.col("prediction"), models.PEAK_LABELS).alias("label"),
            F.round(models.probability_of_prediction(), 4).alias("probability")]),
    }
    return _score_requests(_coerced(spark, requests, TRAFFIC_ENDPOINTS), scorers,
                           [("prediction", "double"), ("label", "string"), ("probability", "double")])


def traffic_request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the three traffic models, then answer every traffic request with the saved ones."""
    root = run_folder(spark, "traffic-serving")
    with persisted(splits.split_three_way(traffic_records(spark, tables_dir))) as rows:
        for name, model in traffic_models.fit_traffic_models(rows).items():
            model.write().save(f"{root}/{name}")
    return answer_traffic_requests(spark, root, read_table(spark, tables_dir, "score_requests"))


def answer_home_requests(spark: SparkSession, root: str, requests: DataFrame, notes: DataFrame) -> DataFrame:
    """Answer smart-home requests with the newest complete model set saved under a root; nothing is trained.

    Each model is loaded once. Without a complete set, valid requests get the error ``model_unavailable``.
    """
    set_id, saved = registry.load_latest_set(spark, root)
    none = F.lit(None)
    no_segment = none.cast("int").alias("_segment")
    scorers = {
        "efficiency": (saved["efficiency_model"], lambda s: [
            F.col("prediction").alias("prediction"),
            models.class_label(F.col("prediction"), models.EFFICIENCY_LABELS).alias("label"),
            models.probability_of_prediction().alias("probability"), no_segment]),
        "malfunction": (saved["malfunction_model"], lambda s: [
            F.round("prediction", 2).alias("prediction"), none.cast("string").alias("label"),
            none.cast("double").alias("probability"), no_segment]),
        "segment": (saved["clustering_model"], lambda s: [
            F.col("prediction").cast("double").alias("prediction"), none.cast("string").alias("label"),
            none.cast("double").alias("probability"), F.col("prediction").try_cast("int").alias("_segment")]),
    }
    cols = [("prediction", "double"), ("label", "string"), ("probability", "double"), ("_segment", "int")]
    scored = _score_requests(_coerced(spark, requests, HOME_ENDPOINTS), scorers, cols)
    described = scored.join(notes.select(F.col("segment_id").alias("_segment"), F.col("description").alias("_note")),
                            "_segment", "left")
    answered_segment = (F.col("endpoint") == "segment") & F.col("error").isNull()
    return described.select(
        "request_id", "endpoint", F.lit(set_id).cast("int").alias("set_id"), "error", "prediction", "label",
        "probability",
        F.when(answered_segment, F.coalesce("_note", F.lit(segments.FALLBACK_DESCRIPTION))).alias("description"))


def home_request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the set that the listing names as newest, then answer every smart-home request with it."""
    set_id = home_models.latest_complete_set(spark, tables_dir)
    root = run_folder(spark, "home-serving")
    if set_id is not None:
        with persisted(home_models.home_records(spark, tables_dir)) as records:
            home_models.train_set(records, root, set_id)
    return answer_home_requests(spark, root, read_table(spark, tables_dir, "score_requests"),
                                read_table(spark, tables_dir, "segment_notes"))
