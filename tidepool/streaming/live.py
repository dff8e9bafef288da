"""Hourly traffic figures per city, kept up to date from a stream of messages.

Spark keeps the sums of every city and hour in the stream's state, so a
message counts in the hour in which it was published however late it comes, and
a micro-batch costs what is new in it. Each micro-batch writes the hours that it
changed; the table is the newest row of each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.keys import normalise_label
from tidepool.sources import feeds
from tidepool.streaming.source import disk_backed_state, read_feed_stream, run_until_drained

MEASURES = ("traffic_density", "speed", "energy_consumption")
KEY = ("city", "hour_start")


def hourly_congestion(records: DataFrame) -> DataFrame:
    """Records and mean density, speed and energy use per city and UTC hour of publication; for streams and tables."""
    city = normalise_label(F.col("city"))
    hours = records.groupBy(F.when(city != "", city).alias("city"), F.window("published_at", "1 hour").alias("hour"))
    figures = hours.agg(F.count(F.lit(1)).alias("records"), *[F.avg(m).alias(f"avg_{m}") for m in MEASURES])
    return figures.select("city", F.col("hour.start").alias("hour_start"), "records", *[f"avg_{m}" for m in MEASURES])


def keep_congestion_current(spark: SparkSession, source: str | dict, run: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the hourly table below ``run`` up to date with the feed and return it; rerunnable after any stop."""
    def write_changed(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{run}/hours/epoch={epoch}")

    messages = read_feed_stream(spark, source, max_files_per_trigger)
    records = feeds.decode_records(messages, feeds.TRAFFIC_FIELDS, keep=("published_at",))
    with disk_backed_state(spark):
        query = (hourly_congestion(records).writeStream.outputMode("update").foreachBatch(write_changed)
                 .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
        run_until_drained(query)
    written = spark.read.parquet(f"{run}/hours")
    figures = [c for c in written.columns if c not in (*KEY, "epoch")]
    newest = written.groupBy(*KEY).agg(F.max_by(F.struct(*figures), "epoch").alias("newest"))
    return newest.select(*KEY, "newest.*")
