"""Streaming jobs over the traffic feed: replay publishing and stream scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import models, splits
from tidepool.operators.models import DENSITY_MODEL
from tidepool.plans.records import traffic_records
from tidepool.plans.traffic_models import KEY, density_output, fit_traffic_model
from tidepool.sources import feeds, publish
from tidepool.streaming.live import keep_congestion_current
from tidepool.streaming.source import read_feed_stream, run_until_drained
from tidepool.workspace import run_folder


def traffic_replay_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traffic record published as one flat JSON message to a JSON-lines folder, read back."""
    out = f"{run_folder(spark, 'traffic-replay')}/messages"
    publish.publish(publish.to_messages(traffic_records(spark, tables_dir), feeds.TRAFFIC_FIELDS), out)
    return publish.read_published(out, spark)


def traffic_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the traffic feed as a stream with the saved density model into a checkpointed table."""
    run = run_folder(spark, "traffic-stream-scoring")
    records = splits.split_three_way(traffic_records(spark, tables_dir))
    path = f"{run}/models/{DENSITY_MODEL.name}"
    fit_traffic_model(records, DENSITY_MODEL).write().overwrite().save(path)
    model = PipelineModel.load(path)
    stream = feeds.traffic_records(read_feed_stream(spark, f"{tables_dir.rstrip('/')}/traffic_feed.parquet"))
    scored = models.predict(model, stream, DENSITY_MODEL, KEY, density_output)
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/scored"))
    run_until_drained(query)
    return spark.read.parquet(f"{run}/scored")


class DecodeToTables:
    """``foreachBatch`` function writing one micro-batch's records and rejects below ``epoch=<n>``.

    Each epoch overwrites only its own folders, so a replayed micro-batch changes nothing.
    """

    def __init__(self, out_dir: str, fields):
        self.out_dir = out_dir.rstrip("/")
        self.fields = tuple(fields)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        classified = feeds.classify(feeds.spread_by_size(batch)).persist()
        try:
            feeds.decode_classified(classified, self.fields).write.mode("overwrite").parquet(
                f"{self.out_dir}/records/epoch={epoch}")
            feeds.reject_messages_of(classified).write.mode("overwrite").parquet(
                f"{self.out_dir}/rejects/epoch={epoch}")
        finally:
            classified.unpersist()


def stream_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the traffic feed from the earliest offset, keep JSON objects as typed records.

    Rejected messages go to a quarantine table beside the records; the stream
    stops once the feed is drained and can be rerun on its checkpoint.
    """
    run = run_folder(spark, "traffic-stream-ingest")
    sink = DecodeToTables(f"{run}/out", feeds.TRAFFIC_FIELDS)
    stream = read_feed_stream(spark, f"{tables_dir.rstrip('/')}/traffic_feed.parquet")
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_drained(query)
    return spark.read.parquet(f"{run}/out/records").drop("epoch")


def traffic_live_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly density, speed and energy use per city, brought up to date from the traffic feed."""
    return keep_congestion_current(spark, f"{tables_dir.rstrip('/')}/traffic_feed.parquet",
                                   run_folder(spark, "traffic-congestion"))
