"""Feed streams: (topic_partition, msg_offset, value, published_at) from Kafka or files.

``source`` is either a path of Parquet files holding those four columns
(a folder or one file; new files are new messages) or a dict of Kafka options
(``kafka.bootstrap.servers``, ``subscribe``, ...). Kafka streams start at the
earliest offset. The Kafka connector must be on the classpath for that form.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.feeds import FEED_SCHEMA


def read_feed_stream(spark: SparkSession, source: str | dict, max_files_per_trigger: int | None = None,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of feed messages."""
    if isinstance(source, dict):
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        raw = reader.options(**source).load()
        return raw.select(F.col("partition").cast("int").alias("topic_partition"),
                          F.col("offset").alias("msg_offset"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("published_at"))
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        # A file stream watches a folder: watch the file's folder for that one name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


@contextlib.contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state on disk (RocksDB), so it may outgrow the executors' memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_until_drained(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
