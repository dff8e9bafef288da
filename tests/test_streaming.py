"""Streaming ingest: exact batch numbering across micro-batches, restarts, bronze and scoring."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidepool.plans import streams, traffic_models
from tidepool.sources import feeds
from tidepool.streaming import batches, lakehouse


def _split_feed(src, folder, pieces):
    """Copy a feed into several files, each holding the next offset range of every partition."""
    table = pq.read_table(src).to_pandas()
    table["_rank"] = table.groupby("topic_partition")["msg_offset"].rank(method="first")
    size = table.groupby("topic_partition")["msg_offset"].transform("count")
    table["_piece"] = ((table["_rank"] - 1) * pieces // size).astype(int)
    os.makedirs(folder)
    for i in range(pieces):
        part = table[table["_piece"] == i].drop(columns=["_rank", "_piece"])
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), f"{folder}/feed-{i:03d}.parquet")
        os.utime(f"{folder}/feed-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def _expected_batches(spark, feed_path, n):
    accepted = feeds.traffic_records(spark.read.parquet(feed_path)).select("topic_partition", "msg_offset")
    pdf = accepted.toPandas().sort_values(["topic_partition", "msg_offset"])
    pdf["number"] = pdf.groupby("topic_partition").cumcount() + 1
    pdf["batch_id"] = (pdf["number"] - 1) // n + 1
    return {(int(r.topic_partition), int(r.msg_offset)): int(r.batch_id) for r in pdf.itertuples()}


def test_numbering_spans_micro_batches_and_restart_adds_nothing(spark, sf0001, tmp_path):
    src = f"{sf0001}/traffic_feed.parquet"
    folder = str(tmp_path / "feed")
    _split_feed(src, folder, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    batches.land_feed(spark, folder, out, ckpt, feeds.TRAFFIC_FIELDS, 70, max_files_per_trigger=1)
    landed = batches.read_batches(spark, out, batches.landed_fields(spark, out, feeds.TRAFFIC_FIELDS))
    assert landed.select("epoch").distinct().count() == 3
    got = {(r.topic_partition, r.msg_offset): r.batch_id for r in landed.collect()}
    assert got == _expected_batches(spark, src, 70)
    batches.land_feed(spark, folder, out, ckpt, feeds.TRAFFIC_FIELDS, 70, max_files_per_trigger=1)
    again = batches.read_batches(spark, out, batches.landed_fields(spark, out, feeds.TRAFFIC_FIELDS))
    assert again.count() == len(got)
    counts = batches.ingest_counts(spark, out, 70).collect()
    total = spark.read.parquet(src).count()
    assert sum(r.messages for r in counts) == total
    assert all(r.messages == r.saved + r.rejected for r in counts)
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == sum(r.rejected for r in counts)


def test_landed_values_equal_decoded_records(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    batches.land_feed(spark, f"{sf0001}/traffic_feed.parquet", out, str(tmp_path / "ckpt"), feeds.TRAFFIC_FIELDS, 100)
    landed = batches.read_batches(spark, out, batches.landed_fields(spark, out, feeds.TRAFFIC_FIELDS))
    cols = ["topic_partition", "msg_offset"] + [f.column for f in feeds.TRAFFIC_FIELDS]
    direct = feeds.traffic_records(spark.read.parquet(f"{sf0001}/traffic_feed.parquet"))
    assert landed.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(landed.select(*cols)).count() == 0


def test_bronze_restart_is_exactly_once(spark, sf0001, tmp_path):
    src = f"{sf0001}/health_feed.parquet"
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    first = lakehouse.append_bronze(spark, src, bronze, ckpt).count()
    second = lakehouse.append_bronze(spark, src, bronze, ckpt).count()
    assert first == second == spark.read.parquet(src).count()


def test_stream_scoring_equals_batch_scoring(spark, sf0001):
    stream = streams.traffic_stream_scoring(spark, sf0001)
    batch = traffic_models.score_traffic_density(spark, sf0001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_published_messages_read_back(spark, sf0001):
    import json
    published = streams.traffic_replay_publish(spark, sf0001).collect()
    records = {(r.topic_partition, r.msg_offset): r for r in
               feeds.traffic_records(spark.read.parquet(f"{sf0001}/traffic_feed.parquet")).collect()}
    assert len(published) == len(records)
    for m in published[:200]:
        body = json.loads(m.value)
        assert list(body) == [f.key for f in feeds.TRAFFIC_FIELDS]
        rec = records[(m.topic_partition, m.msg_offset)]
        assert all(body[f.key] == rec[f.column] for f in feeds.TRAFFIC_FIELDS)


def test_replayed_micro_batch_changes_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    lander = batches.FeedLander(out, feeds.TRAFFIC_FIELDS, 70)
    feed = spark.read.parquet(f"{sf0001}/traffic_feed.parquet")
    first, second = feed.where("msg_offset < 150"), feed.where("msg_offset >= 150")
    lander(first, 0)
    lander(second, 1)
    lander(second, 1)  # the same micro-batch again, as after a failure before its commit
    landed = batches.read_batches(spark, out, batches.landed_fields(spark, out, feeds.TRAFFIC_FIELDS))
    keys = [(r.topic_partition, r.msg_offset) for r in landed.collect()]
    assert len(keys) == len(set(keys)) == feeds.traffic_records(feed).count()
    got = {(r.topic_partition, r.msg_offset): r.batch_id for r in landed.collect()}
    assert got == _expected_batches(spark, f"{sf0001}/traffic_feed.parquet", 70)
    counts = batches.ingest_counts(spark, out, 70).collect()
    assert sum(r.messages for r in counts) == feed.count()


def test_stream_decode_equals_batch_decode(spark, sf0001, tmp_path):
    from tidepool.plans.streams import DecodeToTables
    from tidepool.streaming.source import read_feed_stream, run_until_drained
    src = f"{sf0001}/traffic_feed.parquet"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        query = (read_feed_stream(spark, src).writeStream.foreachBatch(DecodeToTables(out, feeds.TRAFFIC_FIELDS))
                 .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        run_until_drained(query)
    feed = spark.read.parquet(src)
    got = spark.read.parquet(f"{out}/records").drop("epoch")
    want = feeds.traffic_records(feed)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    rejects = spark.read.parquet(f"{out}/rejects").drop("epoch")
    assert rejects.exceptAll(feeds.reject_messages(feed)).count() == 0
    assert rejects.count() + got.count() == feed.count()
