"""Answering requests with saved models, and reports by device type."""

import pandas as pd
import pytest

from tidepool.operators import registry
from tidepool.plans import home_models, jobs, records, serving
from tidepool.workspace import read_table, run_folder


@pytest.fixture(scope="module")
def models_root(spark, sf0001):
    """Set 1 holds all three smart-home models, set 2 lacks one, and a newer set lies in a folder further down."""
    root = run_folder(spark, "serving-test")
    with_types = records.home_records(spark, sf0001)
    home_models.train_set(with_types, root, 1)
    saved = registry.load_models(spark, root, registry.HOME_MODEL_NAMES, 1)
    for name, model in saved.items():
        model.write().save(f"{root}/backup/{name}_set_9")
        if name != "clustering_model":
            model.write().save(f"{root}/{name}_set_2")
    return root


def answers(spark, tables, root):
    out = jobs.answer_home_requests(spark, root, read_table(spark, tables, "score_requests"),
                                    read_table(spark, tables, "segment_notes"))
    return {r.request_id: r for r in out.collect()}


def test_newest_complete_set_answers(spark, sf0001, models_root):
    coerced = {r.request_id: r for r in home_models.request_coerce(spark, sf0001).collect()
               if r.endpoint in ("efficiency", "malfunction", "segment")}
    got = answers(spark, sf0001, models_root)
    assert got.keys() == coerced.keys()
    for key, r in got.items():
        assert r.set_id == 1 and r.error == coerced[key].error
        assert (r.prediction is None) == (r.error is not None)
        if r.error is None and r.endpoint == "efficiency":
            assert r.label == ("Efisien" if r.prediction == 1 else "Tidak Efisien")
            assert 0.5 <= r.probability <= 1
        assert (r.description is not None) == (r.error is None and r.endpoint == "segment")


def test_requests_are_refused_without_models(spark, sf0001):
    root = run_folder(spark, "no-models")
    home = answers(spark, sf0001, root)
    traffic = jobs.answer_traffic_requests(spark, root, read_table(spark, sf0001, "score_requests")).collect()
    coerced = {r.request_id: r.error for r in home_models.request_coerce(spark, sf0001).collect()}
    assert home and traffic
    for r in [*home.values(), *traffic]:
        assert r.error == (coerced[r.request_id] or jobs.MODEL_UNAVAILABLE) and r.prediction is None


def test_energy_profile_by_device_type(spark, sf0001):
    got = home_models.home_device_energy_profile(spark, sf0001).toPandas()
    feed = records.home_records(spark, sf0001).toPandas()
    kinds = feed.device_type.str.strip().str.lower().str.replace(r"\s+", " ", regex=True)
    for column in ("energy_consumption", "usage_hours_per_day"):
        rows = got[got.column_name == column]
        assert rows.n.sum() == feed[column].notna().sum()
        assert abs(pd.DataFrame(rows.segment_shares.tolist()).sum() - 1).max() < 1e-9
        for r in rows[rows.device_type.notna()].itertuples():
            values = feed[column][kinds == r.device_type].dropna()
            assert r.n == len(values) and r.min == values.min() and r.max == values.max()
            assert abs(r.mean - values.mean()) < 0.0051 and abs(r.std - values.std(ddof=0)) < 0.0051
            assert r.p50 in set(values)


def test_segment_report_counts_every_record(spark, sf0001):
    rows = jobs.home_segment_report(spark, sf0001).toPandas()
    sizes = rows.drop_duplicates("segment_id")
    assert sizes.records.sum() == records.home_records(spark, sf0001).count()
    assert sizes.segment_id.isna().sum() == 1 and set(sizes.segment_id.dropna()) == {0, 1, 2, 3}


def test_requests_for_missing_models_are_refused_whatever_they_hold(spark, sf0001, models_root):
    requests = read_table(spark, sf0001, "score_requests")
    coerced = {r.request_id: r.error for r in home_models.request_coerce(spark, sf0001).collect()}
    for r in serving.answer_requests(spark, models_root, requests).collect():
        if r.endpoint in serving.TRAFFIC_MODELS:  # none of these is saved there
            assert (r.model, r.error, r.prediction) == (None, jobs.MODEL_UNAVAILABLE, None)
        else:
            assert r.model == f"{serving.HOME_MODELS[r.endpoint]}_set_1" and r.error == coerced[r.request_id]
            assert (r.prediction is None) == (r.error is not None)
    assert {r.error for r in serving.answer_requests(spark, f"{models_root}/none", requests).collect()} == {jobs.MODEL_UNAVAILABLE}
