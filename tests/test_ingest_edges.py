"""Ingest of awkward messages, which are made up for these tests."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import json as js
from tidepool.plans import ingest
from tidepool.sources import feeds
from tidepool.sources.feeds import Field
from tidepool.streaming.batches import FeedLander, landed_fields, read_batches
from tidepool.workspace import run_folder

FIELDS = (Field("City", "city", "string"), Field("Speed", "speed", "double"))
FEED = "topic_partition int, msg_offset bigint, value string, published_at timestamp"


def test_rejects_first_then_text_with_breaks_and_empty_text(spark):
    out = run_folder(spark, "edges")
    lander = FeedLander(out, FIELDS, 2)
    lander(spark.createDataFrame([(0, 0, "oops", None), (0, 1, "7", None)], FEED), 0)
    assert lander.lock(spark) is None
    texts = ["two\nlines", "", None, "plain, with a comma"]
    rows = [(0, 2 + i, json.dumps({"City": t, "Speed": float(i)}), None) for i, t in enumerate(texts)]
    lander(spark.createDataFrame(rows, FEED), 1)
    landed = read_batches(spark, out, landed_fields(spark, out, FIELDS)).orderBy("msg_offset").collect()
    assert [r.city for r in landed] == texts
    assert [r.speed for r in landed] == [0.0, 1.0, 2.0, 3.0]
    assert [r.batch_id for r in landed] == [1, 1, 2, 2]


def test_numbering_spreads_a_long_partition_over_tasks(spark):
    rows = 400_000
    records = spark.range(rows).select(F.lit(0).alias("topic_partition"), (F.col("id") * 2).alias("msg_offset"),
                                       F.sha2(F.col("id").cast("string"), 256).alias("text"))
    lander = FeedLander(run_folder(spark, "edges"), FIELDS, 1_000)
    numbered = lander.number(records, records.select("topic_partition", "msg_offset"), lander.totals(spark))
    wrong = F.count_if(F.col("record_number") != F.col("msg_offset") / 2 + 1)
    tasks = numbered.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), wrong.alias("wrong"), F.max("text")).collect()
    assert sum(t.n for t in tasks) == rows and not any(t.wrong for t in tasks)
    assert max(t.n for t in tasks) <= rows / 2


def test_bare_nan_is_no_object(spark):
    df = spark.createDataFrame([("NaN",), ('{"a": NaN}',), ("null",), ("nope",)], "v string")
    reasons = [r[0] for r in df.select(js.reject_reason(F.col("v"), js.parse_wrapped(F.col("v")))).collect()]
    assert reasons == ["not_object", None, "not_object", "not_json"]


def test_first_message_with_a_quote_in_a_key(spark):
    out = run_folder(spark, "edges")
    lander = FeedLander(out, FIELDS, 10)
    body = {"City": "x", "driver's `note`": "late, again"}
    lander(spark.createDataFrame([(0, 0, json.dumps(body), None)], FEED), 0)
    landed = read_batches(spark, out, landed_fields(spark, out, FIELDS)).collect()
    assert [(r.city, r.driver_s_note) for r in landed] == [("x", "late, again")]


def test_first_message_with_names_that_clash(spark):
    # A made-up message: two keys that differ in case alone, and two that landed files use themselves.
    out = run_folder(spark, "edges")
    lander = FeedLander(out, FIELDS, 10)
    body = {"city": "lower", "City": "x", "epoch": "7", "batch_id": "b", "Speed": 2.5, "": "no name"}
    for epoch in range(2):
        lander(spark.createDataFrame([(0, epoch, json.dumps(body), None)], FEED), epoch)
    landed = read_batches(spark, out, landed_fields(spark, out, FIELDS)).collect()
    assert {(r.city, r.city_2, r.epoch_2, r.batch_id_2, r.speed) for r in landed} == {("x", "lower", "7", "b", 2.5)}
    assert sorted(r.epoch for r in landed) == [0, 1]


def test_feed_of_rejects_alone_lands_nothing(spark, tmp_path):
    spark.createDataFrame([(0, 0, "oops", None), (1, 0, None, None)], FEED).write.parquet(str(tmp_path / "traffic_feed.parquet"))
    assert ingest.traffic_feed_to_batches(spark, str(tmp_path)).count() == 0
    assert ingest.stream_schema_lock(spark, str(tmp_path)).count() == 0
    counts = {r.topic_partition: (r.messages, r.saved, r.batches) for r in ingest.stream_ingest_counts(spark, str(tmp_path)).collect()}
    assert counts == {0: (1, 0, 0), 1: (1, 0, 0)}


def test_large_feeds_are_kept_in_partitions_of_bounded_size(spark):
    feed = spark.range(1000).selectExpr("repeat('x', 100) AS value")
    dealt = feeds.spread_by_size(feed, task_bytes=1000)
    assert dealt.rdd.getNumPartitions() == 100 and dealt.count() == 1000
    assert max(dealt.rdd.glom().map(len).collect()) <= 20


def in_one_split(spark, path):
    """A feed read in many splits, of which one has all messages, as they stand in one row group of the file."""
    spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 512).alias("value")).coalesce(1).write.parquet(path)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session.read.parquet(path)


def test_messages_that_lie_in_one_split_are_kept_in_many_partitions(spark, tmp_path):
    feed = in_one_split(spark, str(tmp_path / "feed"))
    dealt = feeds.spread_by_size(feed, task_bytes=256_000)
    held = dealt.rdd.glom().map(len).collect()
    assert sum(held) == 20_000 and max(held) <= 3_000


def test_messages_that_lie_in_one_split_are_decoded_by_all_cores(spark, tmp_path):
    held = feeds.spread(in_one_split(spark, str(tmp_path / "feed"))).rdd.glom().map(len).collect()
    assert sum(held) == 20_000 and max(held) <= 2 * 20_000 / spark.sparkContext.defaultParallelism
