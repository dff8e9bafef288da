"""Record reports and profiles against SQL, plus small hand-made edge cases."""

from decimal import Decimal

import numpy as np
import pytest
from oracle import duck, duck_rows, rows_of

from tidepool.operators import prepare, profiling, splits
from tidepool.operators.quantiles import exact_quantiles
from tidepool.plans import reports
from tidepool.plans.sql import over_records

NAMES = ["drop_and_cast", "preview_rows", "validate_domains", "split_three_way", "split_train_test",
         "profile_schema", "profile_numeric", "profile_categorical", "profile_missing",
         "profile_value_domain", "profile_distinct_sample"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    con = duck(tables, ["traffic_feed", "home_feed"])
    assert rows_of(getattr(reports, name)(spark, tables)) == duck_rows(con, over_records(name))


def test_profile_numeric_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profiling.profile_numeric(df, ["x"]).collect()[0]
    assert (r["count"], r.mean, round(r.std, 3), r.p25, r.p50, r.p75) == (4, 2.5, 1.291, 1.75, 2.5, 3.25)
    one = profiling.profile_numeric(spark.createDataFrame([(5.0,)], "x double"), ["x"]).collect()[0]
    assert one.std is None and one.p50 == 5.0


def test_value_domain_counts_null_as_value(spark):
    df = spark.createDataFrame([(0, 1, "a"), (0, 2, None), (0, 3, "a"), (0, 4, "b")],
                               "topic_partition int, msg_offset bigint, c string")
    rows = profiling.profile_value_domain(df, ["c"], ["topic_partition", "msg_offset"]).collect()
    assert [(r.position, r.value) for r in sorted(rows, key=lambda r: r.position)] == [(1, "a"), (2, None), (3, "b")]
    assert {r.distinct_values for r in rows} == {3}
    sample = profiling.profile_distinct_sample(df, ["c", "nope"], ["topic_partition", "msg_offset"]).collect()
    assert {r.distinct_count for r in sample if r.found} == {2}
    assert [(r.column_name, r.found) for r in sample if not r.found] == [("nope", False)]


def test_value_domain_numbers_read_back(spark):
    vals = [(0, i, float(v)) for i, v in enumerate([0.0004, 23.0, 1.5, -2.25] + list(range(30)))]
    df = spark.createDataFrame(vals, "topic_partition int, msg_offset bigint, x double")
    rows = profiling.profile_value_domain(df, ["x"], ["topic_partition", "msg_offset"]).collect()
    assert [r.value for r in sorted(rows, key=lambda r: r.position)] == ["0.0004", "23.0", "1.5", "-2.25", "0.0"]
    assert (rows[0].min_value, rows[0].max_value, rows[0].complete) == ("-2.25", "29.0", False)


def test_header_echo(spark):
    df = spark.createDataFrame([("c", 1), ("c", 3)], "c string, n int")
    got = {r.column_name: tuple(r)[1:] for r in profiling.profile_header_echo(df).collect()}
    assert got == {"c": (True, None, None, None), "n": (None, 2.0, 1.0, 3.0)}
    nulls = spark.createDataFrame([("c",), (None,)], "c string")
    assert profiling.profile_header_echo(nulls).collect()[0].header_echo is False


def test_validate_and_cast_edges(spark):
    df = spark.createDataFrame([(0, 0, "AquaCity ", 24, -1.0), (0, 1, None, None, 0.0)],
                               "topic_partition int, msg_offset bigint, city string, hour_of_day int, speed double")
    got = {r.msg_offset: r.violations for r in prepare.validate_domains(df).collect()}
    assert got == {0: ["city", "hour_of_day", "speed"], 1: []}
    home = spark.createDataFrame([(7, "1", 2)], "user_id bigint, smart_home_efficiency string, malfunction_incidents int")
    assert prepare.drop_and_cast(home).collect()[0].asDict() == {"smart_home_efficiency": 1, "malfunction_incidents": 2.0}


def test_splits_ignore_partitioning(spark):
    df = spark.range(2000).selectExpr("cast(id % 3 as int) as topic_partition", "id as msg_offset")
    a = {(r.topic_partition, r.msg_offset): r.part for r in splits.split_three_way(df).collect()}
    b = {(r.topic_partition, r.msg_offset): r.part for r in splits.split_three_way(df.repartition(7)).collect()}
    assert a == b and set(a.values()) == {1, 2, 3}
    shares = [sum(1 for v in a.values() if v == p) / len(a) for p in (1, 2, 3)]
    assert all(abs(s - w) < 0.05 for s, w in zip(shares, (0.33, 0.33, 0.34)))


def test_positions_match_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tidepool.operators.ranking import positions
    df = spark.range(5000).selectExpr("cast(id % 3 as string) as g", "(id * 7919) % 5003 as o")
    got = {(r.g, r.o): r.position for r in positions(df, "g", "o").collect()}
    w = Window.partitionBy("g").orderBy("o")
    want = {(r.g, r.o): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want


def test_value_domain_keeps_every_number_exact(spark):
    numbers = [0.0012345678901234567, 0.001234567890123456, 1.5e-20, 2.5e-20, 0.0, 23.0, -1.25e-7, 1e7, 123456789.125,
               -3e22, 0.1, None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(numbers * 2)], "at int, x double")
    rows = profiling.profile_value_domain(df, ["x"], ["at"]).orderBy("position").collect()
    assert {r.distinct_values for r in rows} == {len(numbers)}
    assert [r.value for r in rows] == [x if x is None else plain(x) for x in numbers]


def test_distinct_sample_counts_beyond_the_sample(spark):
    df = spark.createDataFrame([(i, None if i == 1 else f"v{i % 30:02}", i / 8) for i in range(90)], "at int, t string, x double")
    rows = profiling.profile_distinct_sample(df, ["t", "x", "gone"], ["at"], 3).collect()
    assert sorted((r.column_name, r.position, r.value, r.distinct_count) for r in rows if r.found) == [
        ("t", 1, "v00", 30), ("t", 2, None, 30), ("t", 3, "v02", 30),
        ("x", 1, "0.0", 90), ("x", 2, "0.125", 90), ("x", 3, "0.25", 90)]


def plain(x: float) -> str:
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


@pytest.mark.parametrize("few", [5, 400, 1_000_000])
def test_quantiles_found_by_narrowing_brackets_are_exact(spark, few):
    draw = np.random.default_rng(few)
    columns = {"normal": draw.normal(size=5000), "one": np.array([3.5]), "mostly": np.where(draw.random(3000) < 0.9, 1.0, draw.random(3000)),
               "steps": draw.integers(0, 4, 2500).astype(float)}
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    long = spark.createDataFrame(rows, "column_name string, value double").repartition(4)
    found = exact_quantiles(long, (0.0, 0.25, 0.5, 0.75, 0.999), few)
    for name, values in columns.items():
        assert np.allclose(found[name], np.quantile(values, (0.0, 0.25, 0.5, 0.75, 0.999)), rtol=0, atol=1e-12)


def test_value_domain_of_an_empty_table_is_empty(spark):
    df = spark.createDataFrame([], "x double, t string, at int")
    assert profiling.profile_value_domain(df, ["x", "t"], ["at"]).count() == 0
