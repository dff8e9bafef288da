"""Ingest jobs: stream the feeds into numbered CSV batches and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources import feeds
from tidepool.sources.feeds import HOME_FIELDS, TRAFFIC_FIELDS, Field, spark_type
from tidepool.streaming import batches
from tidepool.streaming.source import read_feed_stream, run_until_drained
from tidepool.workspace import run_folder

TRAFFIC_BATCH = 100_000
HOME_BATCH = 1_000


def feed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def land(spark: SparkSession, tables_dir: str, feed: str, fields, batch_size: int,
         run: str | None = None) -> str:
    """Run the ingest stream for one feed into a new (or given) run folder; returns the output folder."""
    run = run or run_folder(spark, f"{feed}-ingest")
    batches.land_feed(spark, feed_path(tables_dir, feed), f"{run}/out", f"{run}/checkpoint", fields, batch_size)
    return f"{run}/out"


def landed_records(spark: SparkSession, out_dir: str, fields: tuple[Field, ...]) -> DataFrame:
    """Landed batches read back, with every known record column (null where not locked)."""
    locked = batches.landed_fields(spark, out_dir, fields)
    df = batches.read_batches(spark, out_dir, locked)
    have = {f.column for f in locked}
    cols = [F.col(f.column) if f.column in have else F.lit(None).cast(spark_type(f.kind)).alias(f.column)
            for f in fields]
    return df.select("topic_partition", "msg_offset", *cols, "batch_id")


def traffic_feed_to_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole traffic ingest: batches of 100,000 records landed as CSV, read back."""
    out = land(spark, tables_dir, "traffic_feed", TRAFFIC_FIELDS, TRAFFIC_BATCH)
    return landed_records(spark, out, TRAFFIC_FIELDS)


def home_feed_to_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole smart-home ingest: batches of 1,000 records landed as CSV, read back."""
    out = land(spark, tables_dir, "home_feed", HOME_FIELDS, HOME_BATCH)
    return landed_records(spark, out, HOME_FIELDS)


def stream_schema_lock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record columns fixed by the first accepted traffic message: (position, column_name); none without one."""
    run = run_folder(spark, "traffic-lock")
    lander = batches.FeedLander(f"{run}/out", TRAFFIC_FIELDS, TRAFFIC_BATCH)

    def resolve(batch: DataFrame, epoch: int) -> None:
        lander.lock(batch.sparkSession, feeds.classify(batch))

    query = (read_feed_stream(spark, feed_path(tables_dir, "traffic_feed")).writeStream
             .foreachBatch(resolve).option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_drained(query)
    keys = lander.lock(spark) or []
    return spark.createDataFrame([(i, key) for i, key in enumerate(keys, 1)], "position int, column_name string")


def stream_count_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per smart-home partition and batch of 1,000: records and first and last offset."""
    out = land(spark, tables_dir, "home_feed", HOME_FIELDS, HOME_BATCH)
    return batches.batch_report(landed_records(spark, out, HOME_FIELDS))


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traffic partition: messages seen, saved, rejected and 100,000-record batches filled."""
    out = land(spark, tables_dir, "traffic_feed", TRAFFIC_FIELDS, TRAFFIC_BATCH)
    return batches.ingest_counts(spark, out, TRAFFIC_BATCH)


def stream_drain_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the traffic feed, rerun on the same checkpoint; each landed record with its run."""
    run = run_folder(spark, "traffic-resume")
    out = land(spark, tables_dir, "traffic_feed", TRAFFIC_FIELDS, TRAFFIC_BATCH, run=run)
    first_run_last_epoch = spark.read.parquet(f"{out}/_state").agg(F.max("epoch")).collect()[0][0]
    land(spark, tables_dir, "traffic_feed", TRAFFIC_FIELDS, TRAFFIC_BATCH, run=run)
    landed = batches.read_batches(spark, out, batches.landed_fields(spark, out, TRAFFIC_FIELDS))
    return landed.select("topic_partition", "msg_offset",
                         F.when(F.col("epoch") <= F.lit(first_run_last_epoch), 1).otherwise(2).cast("int")
                         .alias("run"))
