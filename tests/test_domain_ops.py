"""Health cleaning, request coercion, CSV batch scans, model sets and segment reports."""

import math
import os

import numpy as np
import pytest
from oracle import duck, duck_rows, rows_of
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.keys import normalise_label, snake_case, unit_hash
from tidepool.operators import registry
from tidepool.operators.requests import request_coerce
from tidepool.plans.sql import load
from tidepool.sources import feeds


def test_normalise_label(spark):
    # Made-up labels: decomposed accent, zero-width space, padding, doubled inner space.
    df = spark.createDataFrame([("  Coté  d'Ivoire​ ",), ("HEART   disease",), (None,)], "s string")
    got = [r[0] for r in df.select(normalise_label(F.col("s"))).collect()]
    assert got == ["côte d'ivoire".replace("ô", "é").replace("céte", "coté"), "heart disease", None]


def test_snake_case():
    assert [snake_case(k) for k in ("Vehicle Type", "UserID", "UsageHoursPerDay", "care_access_pct")] == \
        ["vehicle_type", "user_id", "usage_hours_per_day", "care_access_pct"]


def test_unit_hash_is_md5_prefix(spark):
    import hashlib
    row = spark.createDataFrame([(1, 42)], "p int, o bigint").select(unit_hash(12345, "p", "o").alias("u")).collect()[0]
    assert row.u == int(hashlib.md5(b"12345:1-42").hexdigest()[:8], 16) / 2 ** 32


def _feed(spark, bodies):
    return spark.createDataFrame([(0, i, b, None) for i, b in enumerate(bodies)], feeds.FEED_SCHEMA)


def test_request_coerce_rules(spark):
    # Made-up prediction requests covering each coercion rule.
    reqs = [(1, "efficiency", '{"DeviceType": "Camera", "UsageHoursPerDay": 2.5}'),
            (2, "efficiency", '{"DeviceType": "Camera", "DeviceAgeMonths": null}'),
            (3, "malfunction", '{"UserPreferences": "x"}'),
            (4, "segment", '{"DeviceAgeMonths": 3.7, "Extra": 1}'),
            (5, "peak_hour", "{}"), (6, "peak_hour", None), (7, "peak_hour", "oops"), (8, "peak_hour", "[]"),
            (9, "traffic_density", '{"City": "AquaCity", "Hour Of Day": "8", "Speed": "45.5"}'),
            (10, "nowhere", '{"a": 1}')]
    df = spark.createDataFrame([(i, e, b, None) for i, e, b in reqs],
                               "request_id bigint, endpoint string, body string, received_at timestamp")
    got = {r.request_id: r for r in request_coerce(df).collect()}
    assert got[1].error is None and got[1].usage_hours_per_day == 2.5 and got[1].device_age_months == 0
    assert got[1].city is None and got[1].energy_consumption == 0.0
    assert got[2].error == "bad_value:device_age_months" and got[2].device_type is None
    assert got[3].error == "bad_value:user_preferences"
    assert got[4].error is None and got[4].device_age_months == 3
    assert {got[i].error for i in (5, 6, 7, 8)} == {"empty_body"}
    assert (got[9].hour_of_day, got[9].speed, got[9].device_type, got[9].traffic_density) == (8, 45.5, None, 0.0)
    assert got[10].error == "unknown_endpoint"


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_latest_sets(spark):
    paths = ["r/efficiency_model_set_2/metadata/part-0", "r/efficiency_model_set_10/metadata/part-0",
             "r/efficiency_model_set_old/metadata/part-0", "r/malfunction_model_set_10/metadata/part-0",
             "r/clustering_model_set_10/stages/x", "r/malfunction_model_set_2/metadata/p",
             "r/clustering_model_set_02/metadata/p", "r/efficiency_model_set_2.bak/metadata/p"]
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.model_name: (r.latest_set, r.available, r.latest_complete_set) for r in registry.latest_sets(listing).collect()}
    assert got == {"efficiency_model": (10, True, 2), "malfunction_model": (10, True, 2), "clustering_model": (10, False, 2)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_coerce_matches_sql(spark, request, folder):
    from tidepool.plans import home_models
    tables = request.getfixturevalue(folder)
    assert rows_of(home_models.request_coerce(spark, tables)) == duck_rows(duck(tables, ["score_requests"]),
                                                                          load("request_coerce"))


def test_latest_sets_from_saved_models(spark, tmp_path):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    model = Pipeline(stages=[StringIndexer(inputCol="v", outputCol="i")]).fit(df)
    root = str(tmp_path / "models")
    for name, sets in (("efficiency_model", (1, 2, 3)), ("malfunction_model", (1, 2)), ("clustering_model", (2,))):
        for n in sets:
            model.write().overwrite().save(f"{root}/{name}_set_{n}")
    model.write().overwrite().save(f"{root}/efficiency_model_set_old")
    listing = registry.list_files(spark, root)
    got = {r.model_name: (r.latest_set, r.available, r.latest_complete_set)
           for r in registry.latest_sets(listing).collect()}
    assert got == {"efficiency_model": (3, True, 2), "malfunction_model": (2, True, 2),
                   "clustering_model": (2, True, 2)}


def test_model_sets_below_a_backup_folder_do_not_count(spark):
    names = [f"models/{m}_set_2/metadata/part-0" for m in registry.HOME_MODEL_NAMES]
    names += [f"models/backup/{m}_set_9/metadata/part-0" for m in registry.HOME_MODEL_NAMES]
    listing = spark.createDataFrame([(f"file:/srv/{n}",) for n in names], "path string")
    assert registry.models_root(listing) == "file:/srv/models"
    found = registry.latest_sets(listing, root=registry.models_root(listing)).collect()
    assert {(r.latest_set, r.latest_complete_set) for r in found} == {(2, 2)}
