"""Feature stages and models, checked by properties and independent numerics."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidepool.operators import evaluation, features, models


def test_index_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {(r["value"], r["index"], r["freq"]) for r in features.category_index(df, ["v"]).collect()}
    assert got == {("c", 0, 2), ("a", 1, 1), ("b", 2, 1), (None, 3, None)}
    model = features.indexer(features.FeatureSpec(("v",), ())).fit(df)
    assert model.labelsArray[0] == ["c", "a", "b"]


@pytest.mark.parametrize("encoding,width,unseen", [("keep", 4, [0.0, 0.0, 0.0, 1.0]), ("zero", 3, [0.0, 0.0, 0.0])])
def test_one_hot_widths(spark, encoding, width, unseen):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    spec = features.FeatureSpec(("v",), (), encoding, "skip", scale=False)
    fitted = Pipeline(stages=[features.indexer(spec), features.encoder(spec)]).fit(train)
    test = spark.createDataFrame([("zz",), (None,), ("c",)], "v string")
    rows = fitted.transform(test).select("v", vector_to_array("v__vec").alias("a")).collect()
    got = {r.v: r.a for r in rows}
    assert len(got["c"]) == width and got["c"][0] == 1.0
    assert got["zz"] == unseen and got[None] == unseen


def test_standard_scale_no_centring(spark):
    df = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "x double, y double")
    spec = features.FeatureSpec((), ("x", "y"), "keep", "skip")
    out = features.fit_features(spec, df).transform(df).select(vector_to_array("scaled").alias("s")).collect()
    assert [[round(v, 4) for v in r.s] for r in out] == [[0.7071, 0.0], [2.1213, 0.0]]


def test_assembler_skip_and_strict(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    skip = features.FeatureSpec((), ("x",), "keep", "skip", scale=False)
    assert features.assembler(skip).transform(df).count() == 2
    strict = features.FeatureSpec((), ("x",), "zero", "error", scale=False)
    with pytest.raises(Exception):
        features.assembler(strict).transform(df).collect()


def _home_like(spark, n=240, seed=3):
    """Made-up smart-home device records with a planted signal."""
    rng = np.random.default_rng(seed)
    kinds = ["Lights", "Thermostat", "Camera", "Smart Speaker"]
    rows = []
    for i in range(n):
        k = kinds[i % 4]
        use, energy = float(rng.uniform(0, 24)), float(rng.uniform(0, 10))
        age, prefs = int(rng.integers(1, 60)), int(i % 2)
        mal = int(age // 20 + (i % 3 == 0))
        eff = int(prefs * 5 - energy + rng.normal(0, 1) > 0)
        rows.append((0, i, i, k, use, energy, prefs, mal, age, eff))
    rows.append((0, n, n, None, None, 1.0, 1, 1, 1, 1))  # made-up incomplete record
    return spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, user_id bigint, device_type string, "
                                       "usage_hours_per_day double, energy_consumption double, user_preferences int, "
                                       "malfunction_incidents int, device_age_months int, smart_home_efficiency int")


def test_linear_predictions_match_least_squares(spark):
    df = _home_like(spark)
    spec = models.malfunction_model(200)
    model = models.fit(spec, df)
    pdf = model.transform(models.training_rows(df, spec)).select(
        vector_to_array("scaled").alias("x"), "label", "prediction").toPandas()
    x = np.column_stack([np.vstack(pdf.x.values), np.ones(len(pdf))])
    beta, *_ = np.linalg.lstsq(x, pdf.label.values, rcond=None)
    assert np.allclose(x @ beta, pdf.prediction.values, atol=1e-4)


def test_scoring_keeps_every_row_and_reload_is_identical(spark, tmp_path):
    df = _home_like(spark)
    spec = models.efficiency_model(100)
    model = models.fit(spec, df)
    shape = lambda s: [F.col("prediction").alias("p"), models.probability_of_prediction().alias("prob")]
    scored = models.predict(model, df, spec, ("topic_partition", "msg_offset"), shape)
    rows = {r.msg_offset: r for r in scored.collect()}
    assert len(rows) == df.count()
    assert rows[240].error == models.INVALID_FEATURES and rows[240].p is None
    assert all(0.5 <= r.prob <= 1 for r in rows.values() if r.error is None)
    model.write().overwrite().save(str(tmp_path / "m"))
    again = models.predict(PipelineModel.load(str(tmp_path / "m")), df, spec, ("topic_partition", "msg_offset"), shape)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))


def test_kmeans_assigns_nearest_centre(spark):
    df = _home_like(spark)
    model = models.fit(models.clustering_model(300), df)
    centres = np.array(model.stages[-1].clusterCenters())
    pdf = model.transform(df.where(models.usable(models.clustering_model()))).select(
        vector_to_array("scaled").alias("x"), "prediction").toPandas()
    for x, p in zip(pdf.x, pdf.prediction):
        d = ((centres - np.array(x)) ** 2).sum(axis=1)
        assert d[int(p)] <= d.min() + 1e-9


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(1)
    pts = [(int(c), float(x), float(y)) for c in range(3) for x, y in rng.normal(c * 3, 1, size=(15, 2))]
    pts.append((7, 0.5, 0.5))  # a cluster of one point scores 0
    df = spark.createDataFrame(pts, "c int, x double, y double")
    got = evaluation.silhouette(df, ["x", "y"], "c").collect()[0]
    arr = np.array([(x, y) for _, x, y in pts])
    lab = np.array([c for c, _, _ in pts])
    s = []
    for i in range(len(pts)):
        d = ((arr - arr[i]) ** 2).sum(axis=1)
        same = (lab == lab[i]) & (np.arange(len(pts)) != i)
        if same.sum() == 0:
            s.append(0.0)
            continue
        a = d[same].mean()
        b = min(d[lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert got.points == len(pts) and math.isclose(got.silhouette, float(np.mean(s)), rel_tol=1e-9)


def test_accuracy_and_rmse(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 2.0), (0, 1, 3.0, 3.0), (None, 0, None, 1.0)],
                               "p int, l int, x double, y double")
    acc = evaluation.accuracy(df, "p", "l").collect()[0]
    assert (acc.rows, acc.accuracy) == (2, 0.5)
    err = evaluation.rmse(df, "x", "y").collect()[0]
    assert (err.rows, err.rmse) == (2, math.sqrt(0.5))
