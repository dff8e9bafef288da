"""Tables kept up to date from a stream equal those built from the whole feed at once."""

import json

import pytest
from pyspark.sql import functions as F
from tidepool.sources import feeds
from tidepool.streaming import lakehouse, live
from tidepool.workspace import read_table, run_folder


def grow_feed(spark, feed, folder, piece, pieces):
    """Append a part of a feed to a folder; which message goes where has nothing to do with its time or offset."""
    part = feed.where(F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(pieces)) == piece)
    part.coalesce(1).write.mode("append").parquet(folder)


def same(a, b, key, digits=9):
    def rows(df):
        return sorted((tuple(round(x, digits) if isinstance(x, float) else x for x in r) for r in df.select(*sorted(df.columns)).collect()),
                      key=str)
    return a.columns and rows(a) == rows(b)


@pytest.mark.parametrize("pieces", [2, 3])
def test_hourly_figures_do_not_depend_on_cuts_order_or_restarts(spark, sf0001, pieces):
    feed = read_table(spark, sf0001, "traffic_feed")
    run = run_folder(spark, "hours")
    for piece in range(pieces):
        grow_feed(spark, feed, f"{run}/feed", piece, pieces)
        found = live.keep_congestion_current(spark, f"{run}/feed", run, max_files_per_trigger=1)
    again = live.keep_congestion_current(spark, f"{run}/feed", run)
    whole = live.hourly_congestion(feeds.decode_records(feed, feeds.TRAFFIC_FIELDS, keep=("published_at",)))
    assert same(found, whole, live.KEY) and same(again, whole, live.KEY)
    assert found.agg(F.sum("records")).first()[0] == feeds.traffic_records(feed).count()


def test_records_repeated_in_a_later_batch_count_once(spark):
    # Made-up health messages: the second file repeats the first one's record in other spelling.
    groups = spark.createDataFrame([("Flu", "communicable")], "disease string, disease_group string")
    run = run_folder(spark, "lake")
    schema = "topic_partition int, msg_offset bigint, value string, published_at timestamp"
    for offset, country in enumerate(["Aria", " ARIA ", "Borea"]):
        body = json.dumps({"country": country, "disease": "flu", "year": 2001, "dalys": 4.0 + (offset == 2)})
        spark.createDataFrame([(0, offset, body, None)], schema).write.mode("append").parquet(f"{run}/feed")
        silver, gold = lakehouse.refine_health(spark, f"{run}/feed", groups, run)
    assert sorted(r.country for r in silver.collect()) == ["aria", "borea"]
    assert sorted((r.country, r.records, r.avg_dalys) for r in gold.collect()) == [("aria", 1, 4.0), ("borea", 1, 5.0)]
