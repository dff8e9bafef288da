"""Model jobs without SQL: brute-force feature vectors, held-out quality, set gating."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tidepool.operators import features
from tidepool.plans import home_models, jobs, records, traffic_models
from tidepool.sources import feeds


def _index(pdf, column):
    counts = pdf[column].dropna().value_counts()
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    return {v: i for i, (v, _) in enumerate(ordered)}, len(ordered)


def test_assembled_and_scaled_vectors_match_brute_force(spark, sf0001):
    pdf = records.traffic_records(spark, sf0001).toPandas()
    blocks = [_index(pdf, c) for c in feeds.TRAFFIC_CATEGORIES]
    numerics = ["hour_of_day", "speed", "is_peak_hour", "random_event_occurred", "energy_consumption"]
    want = {}
    for row in pdf.itertuples():
        if any(getattr(row, c) is None or np.isnan(getattr(row, c)) for c in numerics):
            continue
        vec = []
        for c, (idx, n) in zip(feeds.TRAFFIC_CATEGORIES, blocks):
            slot = [0.0] * (n + 1)
            v = getattr(row, c)
            slot[idx.get(v, n) if v is not None else n] = 1.0
            vec += slot
        want[(row.topic_partition, row.msg_offset)] = vec + [float(getattr(row, c)) for c in numerics]
    got = {(r.topic_partition, r.msg_offset): r.features for r in traffic_models.vector_assemble(spark, sf0001).collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k]) for k in want)
    matrix = np.array(list(want.values()))
    std = matrix.std(axis=0, ddof=1)
    scaled = {(r.topic_partition, r.msg_offset): r.scaled for r in traffic_models.standard_scale(spark, sf0001).collect()}
    for k, v in want.items():
        expect = np.where(std > 0, np.array(v) / np.where(std > 0, std, 1), 0.0)
        assert np.allclose(scaled[k], expect)


def test_holdout_quality(spark, sf001):
    metrics = {r.model_name: r for r in traffic_models.traffic_holdout_metrics(spark, sf001).collect()}
    pdf = records.traffic_records(spark, sf001).toPandas()
    share = pdf["is_peak_hour"].dropna().value_counts(normalize=True).max()
    assert metrics["peak_hour_model"].value >= share - 0.01
    assert metrics["traffic_density_model"].value < pdf["traffic_density"].std()
    assert metrics["energy_consumption_model"].value < pdf["energy_consumption"].std()


def test_forest_predictions_stay_within_training_targets(spark, sf0001):
    scored = traffic_models.score_traffic_density(spark, sf0001).toPandas()
    target = records.traffic_records(spark, sf0001).toPandas()["traffic_density"]
    ok = scored[scored.error.isna()]
    assert len(scored) == len(target)
    assert ok.predicted_traffic_density.between(target.min() - 1e-4, target.max() + 1e-4).all()


def test_efficiency_beats_majority(spark, sf001):
    row = home_models.train_efficiency_logistic(spark, sf001).collect()[0]
    labels = records.home_records(spark, sf001).toPandas()["smart_home_efficiency"].dropna()
    assert row.accuracy > labels.value_counts(normalize=True).max() - 0.05
    assert row.num_features == 10 or row.num_features > 5


def test_cumulative_sets_skip_small_ones(spark, sf0001, tmp_path):
    # A made-up three-batch feed: the first 90 accepted home messages, in batches of 30.
    feed = pq.read_table(f"{sf0001}/home_feed.parquet").to_pandas()
    accepted = records.home_records(spark, sf0001).select("topic_partition", "msg_offset").toPandas()
    keep = accepted.sort_values(["topic_partition", "msg_offset"]).head(90)
    small = feed.merge(keep, on=["topic_partition", "msg_offset"])
    os.makedirs(tmp_path / "tables")
    small.to_parquet(tmp_path / "tables" / "home_feed.parquet", index=False)
    out = jobs.home_cumulative_retrain(spark, str(tmp_path / "tables"), batch_size=30).collect()
    trained = {(r.set_id, r.model_name): r.trained for r in out}
    assert {k for k, v in trained.items() if not v} == {(1, m) for m in
                                                        ("efficiency_model", "malfunction_model", "clustering_model")}
    assert all(trained[(i, "clustering_model")] for i in (2, 3))
    assert {r.set_id: r.rows for r in out} == {1: 30, 2: 60, 3: 90}


def test_small_home_sets_are_fitted_in_one_task_each(spark, sf0001, tmp_path, monkeypatch):
    seen, fit = [], jobs.home_models._split_fit
    monkeypatch.setattr(jobs.home_models, "_split_fit",
                        lambda rows, spec: seen.append(rows.rdd.getNumPartitions()) or fit(rows, spec))
    landed = records.home_records(spark, sf0001).withColumn("batch_id", F.lit(1)).repartition(4)
    rows = jobs.train_home_set(landed, str(tmp_path), 1, landed.count())
    assert seen == [1, 1] and [r[1] for r in rows] == ["efficiency_model", "malfunction_model", "clustering_model"]


def test_rows_are_counted_only_for_fits_that_report_them(spark, sf0001):
    home, spec = records.home_records(spark, sf0001), jobs.models.malfunction_model(200)
    fitted, counted = (jobs.home_models._split_fit(home, spec, **asked)[1] for asked in ({}, {"counted": True}))
    assert set(fitted) == {"metric"} and abs(fitted["metric"] - counted["metric"]) < 1e-9
    assert sum(counted[side] for side in ("train", "test", "excluded")) == home.count()


def test_density_by_city_hour_matches_direct_means(spark, sf0001):
    got = {(r.city, r.hour_of_day): r for r in traffic_models.traffic_density_by_city_hour(spark, sf0001).collect()}
    pdf = records.traffic_records(spark, sf0001).toPandas()
    inputs = ["hour_of_day", "speed", "is_peak_hour", "random_event_occurred", "energy_consumption"]
    pdf = pdf.dropna(subset=inputs + ["traffic_density"])
    want = pdf.groupby(["city", "hour_of_day"], dropna=False)["traffic_density"].agg(["count", "mean"])
    assert sum(r.records for r in got.values()) == len(pdf)
    for (city, hour), row in want.iterrows():
        key = (None if city != city else city, int(hour))
        assert got[key].records == row["count"] and abs(got[key].avg_observed - row["mean"]) < 1e-9
        assert got[key].mean_abs_error >= 0


def test_peak_confusion_counts_held_out_records(spark, sf0001):
    from tidepool.operators import splits
    rows = traffic_models.peak_hour_confusion(spark, sf0001).collect()
    parts = splits.split_three_way(records.traffic_records(spark, sf0001)).toPandas()
    inputs = ["hour_of_day", "speed", "random_event_occurred", "energy_consumption", "traffic_density"]
    held = parts[parts.part != 2].dropna(subset=inputs + ["is_peak_hour"])
    assert sum(r.records for r in rows) == len(held)
    assert {r.predicted for r in rows} <= {0, 1}
    correct = sum(r.records for r in rows if r.actual == r.predicted)
    assert correct / len(held) >= held.is_peak_hour.value_counts(normalize=True).max() - 0.05
