"""Medallion flow for a message feed: bronze (raw), silver (clean), gold (aggregates).

* bronze: every message appended unchanged with its offsets by a checkpointed
  file-sink stream; the sink's commit log makes restarts exactly-once.
* silver: decoded, typed, normalised, deduplicated and enriched records. The
  stream's state knows the records seen before, so only new messages are read.
* gold: aggregates per (country, disease). Sums and counts of the new silver
  records are added to those of the version before.

Each micro-batch writes silver rows, the number of dropped records and a gold
version under its own number. Run again after a failure it overwrites them, and
with no new messages there is no micro-batch, so all tables stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import health
from tidepool.streaming.source import disk_backed_state, read_feed_stream, run_until_drained
from tidepool.streaming.versions import Versions
from tidepool.workspace import persisted


def append_bronze(spark: SparkSession, source: str | dict, bronze_dir: str, checkpoint: str) -> DataFrame:
    """Drain the feed into the bronze table (Parquet, append) and return the table."""
    stream = read_feed_stream(spark, source)
    query = (stream.select("topic_partition", "msg_offset", "value", "published_at")
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(bronze_dir))
    run_until_drained(query)
    return spark.read.parquet(bronze_dir)


def refine_health(spark: SparkSession, bronze: str, disease_groups: DataFrame, run: str,
                  max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring the silver and gold tables below ``run`` up to date with new bronze messages; returns both.

    Silver keeps the disease group that the lookup had when a record arrived;
    start a new run folder after changing the lookup.
    """
    sums = Versions(spark, f"{run}/gold_sums")

    def grow(batch: DataFrame, epoch: int) -> None:
        with persisted(batch) as records:
            records.where(~F.col("complete")).agg(F.count(F.lit(1)).alias("dropped_missing_key")).write.mode(
                "overwrite").parquet(f"{run}/silver_dropped/epoch={epoch}")
            new = records.where("complete").select(*health.SILVER_COLUMNS)
            new.write.mode("overwrite").parquet(f"{run}/silver/epoch={epoch}")
            added, before = health.burden_sums(new), sums.read(epoch)
            sums.write(added if before is None else health.added_sums(before, added), epoch)
            write_table(health.burden_means(sums.read(epoch + 1)), f"{run}/gold")

    messages = read_feed_stream(spark, bronze, max_files_per_trigger)
    with disk_backed_state(spark):
        query = (health.first_of_each(health.cleaned(messages, disease_groups)).writeStream.foreachBatch(grow)
                 .option("checkpointLocation", f"{run}/silver_checkpoint").trigger(availableNow=True).start())
        run_until_drained(query)
    return spark.read.parquet(f"{run}/silver").drop("epoch"), spark.read.parquet(f"{run}/gold")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return it read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to SQL as a temporary view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
