"""Stream a feed into numbered CSV batches of N records, quarantining bad messages.

Within each topic partition, accepted records are numbered 1, 2, ... in
offset order and ``batch_id = ceil(number / N)``. Rejected messages take no
number. Layout under the output folder::

    records/topic_partition=<p>/batch_id=<b>/epoch=<e>/part-*.csv   headed CSV batches
    rejects/epoch=<e>/                                              quarantine (Parquet)
    _state/epoch=<e>/                                               per-partition totals up to this micro-batch
    _lock/                                                          locked column keys

Numbering never sorts a whole partition in one task: offsets are cut into
fixed buckets, each bucket is ranked on its own, and a bucket's starting
number is the running sum of the earlier buckets' counts (a small table of one
row per bucket) plus the partition's total from the micro-batch before.

Every micro-batch writes only below ``epoch=<e>`` folders, overwriting them,
so a replay after a failure rewrites the same files and never duplicates
rows. The column lock is resolved once, from the first accepted message, and
stored next to the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import json as js
from tidepool.functions.keys import snake_case
from tidepool.sources import feeds
from tidepool.sources.csv_batches import EMPTY_TEXT, as_sent
from tidepool.sources.feeds import Field
from tidepool.streaming.source import read_feed_stream, run_until_drained
from tidepool.streaming.versions import Versions
from tidepool.workspace import path_exists

#: Offsets whose records are numbered together, in one task: some ten megabytes of records.
OFFSET_BUCKET = 1 << 16
#: Columns of the landed files besides the message's own keys.
OWN_COLUMNS = ("topic_partition", "batch_id", "epoch", "msg_offset")
TOTALS = ("messages", "saved", "rejected")


def free_name(name: str, taken: set[str]) -> str:
    """The name, with a number behind it if one that differs in case at most is taken; marks the result as taken."""
    found, n = name or "unnamed", 1
    while found.lower() in taken:
        n += 1
        found = f"{name or 'unnamed'}_{n}"
    taken.add(found.lower())
    return found


def headers(fields: Sequence[Field]) -> list[str]:
    """Column names of landed files: the message keys, told apart where only their case differs."""
    taken = {c.lower() for c in OWN_COLUMNS}
    return [free_name(f.key, taken) for f in fields]


class FeedLander:
    """``foreachBatch`` function that lands one micro-batch of a feed."""

    def __init__(self, out_dir: str, fields: Sequence[Field], batch_size: int):
        self.out_dir = out_dir.rstrip("/")
        self.fields = tuple(fields)
        self.batch_size = int(batch_size)

    # -- column lock ---------------------------------------------------------------------------
    def lock(self, spark: SparkSession, classified: DataFrame | None = None) -> list[str] | None:
        """Keys of the first accepted message; none are stored, and None is returned, until there is one."""
        path = f"{self.out_dir}/_lock"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            if classified is None:
                return None
            first = (classified.where(F.col(feeds._REASON).isNull())
                     .agg(F.min_by("value", F.struct("topic_partition", "msg_offset")).alias("value")))
            if first.first().value is None:
                return None
            keys = first.select(F.posexplode(js.object_keys(F.col("value"))).alias("pos", "key"))
            keys.select((F.col("pos") + 1).cast("int").alias("position"), "key").coalesce(1) \
                .write.mode("overwrite").parquet(path)
        return [r.key for r in spark.read.parquet(path).orderBy("position").collect()]

    def locked_fields(self, keys: Sequence[str] | None) -> list[Field]:
        """The field of each locked key; unknown keys become text columns, named so that none clashes with another."""
        known = {f.key: f for f in self.fields}
        taken = {*OWN_COLUMNS, *(f.column.lower() for f in self.fields)}
        return [known.get(k) or Field(k, free_name(snake_case(k), taken), "string") for k in keys or ()]

    def land_records(self, spark: SparkSession, classified: DataFrame, keys: Sequence[str], epoch: int) -> None:
        fields = self.locked_fields(keys)
        accepted = feeds.decode_classified(classified, fields)
        offsets = classified.where(F.col(feeds._REASON).isNull()).select("topic_partition", "msg_offset")
        numbered = self.number(accepted, offsets, self.totals(spark, epoch))
        records = numbered.select("topic_partition", "batch_id", F.lit(epoch).alias("epoch"), "msg_offset",
                                  *[F.col(f.column).alias(name) for f, name in zip(fields, headers(fields))])
        # One task per batch (a batch never exceeds N rows), so one file per batch and epoch.
        (records.repartition("topic_partition", "batch_id")
         .sortWithinPartitions("topic_partition", "batch_id", "msg_offset")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("header", True).option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .partitionBy("topic_partition", "batch_id", "epoch")
         .csv(f"{self.out_dir}/records"))

    # -- numbering -----------------------------------------------------------------------------
    def totals(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Messages, saved and rejected ones per partition, up to the micro-batch before the given one."""
        found = Versions(spark, f"{self.out_dir}/_state").read(before)
        return found if found is not None else spark.createDataFrame(
            [], "topic_partition int, messages bigint, saved bigint, rejected bigint")

    def add_totals(self, classified: DataFrame, epoch: int) -> None:
        spark, accepted = classified.sparkSession, F.col(feeds._REASON).isNull()
        new = classified.groupBy("topic_partition").agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(accepted).alias("saved"),
            F.count_if(~accepted).alias("rejected"))
        both = self.totals(spark, epoch).unionByName(new).groupBy("topic_partition").agg(*[F.sum(c).alias(c) for c in TOTALS])
        Versions(spark, f"{self.out_dir}/_state").write(both.coalesce(1), epoch)

    def number(self, accepted: DataFrame, offsets: DataFrame, totals: DataFrame) -> DataFrame:
        """The accepted records with their number and batch; ``offsets`` has their keys alone, so counting decodes nothing."""
        bucket = F.floor(F.col("msg_offset") / OFFSET_BUCKET).alias("_bucket")
        bucketed = accepted.select("*", bucket)
        counts = offsets.groupBy("topic_partition", bucket).agg(F.count(F.lit(1)).alias("_n"))
        running = Window.partitionBy("topic_partition").orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)
        starts = (counts.join(totals.select("topic_partition", "saved"), "topic_partition", "left")
                  .select("topic_partition", "_bucket",
                          (F.coalesce(F.sum("_n").over(running), F.lit(0))
                           + F.coalesce(F.col("saved"), F.lit(0))).alias("_start")))
        in_bucket = Window.partitionBy("topic_partition", "_bucket").orderBy("msg_offset")
        # Broadcast, as a shuffled join may bring all records of a topic partition to one task.
        numbered = (bucketed.join(F.broadcast(starts), ["topic_partition", "_bucket"])
                    .withColumn("record_number", F.col("_start") + F.row_number().over(in_bucket)))
        return (numbered.withColumn("batch_id", (F.floor((F.col("record_number") - 1) / self.batch_size) + 1)
                                    .cast("int"))
                .drop("_bucket", "_start"))

    # -- one micro-batch -----------------------------------------------------------------------
    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        classified = feeds.classify(feeds.spread_by_size(batch)).persist()
        try:
            keys = self.lock(spark, classified)
            if keys is not None:
                self.land_records(spark, classified, keys, epoch)
            (classified.where(F.col(feeds._REASON).isNotNull())
             .select("topic_partition", "msg_offset", F.col(feeds._REASON).alias("reason"), "value")
             .write.mode("overwrite").parquet(f"{self.out_dir}/rejects/epoch={epoch}"))
            self.add_totals(classified, epoch)
        finally:
            classified.unpersist()


def land_feed(spark: SparkSession, source: str | dict, out_dir: str, checkpoint: str,
              fields: Sequence[Field], batch_size: int, max_files_per_trigger: int | None = None) -> FeedLander:
    """Run the ingest stream until the feed is drained (``availableNow``); rerunnable on the checkpoint."""
    lander = FeedLander(out_dir, fields, batch_size)
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lander).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_drained(query)
    return lander


def batch_schema(fields: Sequence[Field]) -> T.StructType:
    """Declared schema of the landed CSV files: the offset then the locked keys."""
    return T.StructType([T.StructField("msg_offset", T.LongType())]
                        + [T.StructField(name, feeds.spark_type(f.kind)) for f, name in zip(fields, headers(fields))])


def read_batches(spark: SparkSession, out_dir: str, fields: Sequence[Field]) -> DataFrame:
    """The landed records read back with their declared types, partition and batch number.

    Headers are checked against the declared names, so a file whose columns
    are in another order fails instead of being mislabelled. A feed without
    any accepted message has no batches.
    """
    folder = f"{out_dir.rstrip('/')}/records"
    if path_exists(spark, folder):
        df = (spark.read.schema(batch_schema(fields)).option("header", True).option("enforceSchema", False)
              .option("multiLine", True).option("nullValue", "").option("emptyValue", EMPTY_TEXT)
              .option("mode", "FAILFAST").csv(folder))
    else:
        df = spark.createDataFrame([], T.StructType([
            *batch_schema(fields), *[T.StructField(c, T.IntegerType()) for c in OWN_COLUMNS if c != "msg_offset"]]))
    return df.select(F.col("topic_partition").cast("int").alias("topic_partition"), "msg_offset",
                     *[as_sent(F.col("`" + name.replace("`", "``") + "`"), f.kind == "string").alias(f.column)
                       for f, name in zip(fields, headers(fields))],
                     F.col("batch_id").cast("int").alias("batch_id"), F.col("epoch").cast("int").alias("epoch"))


def landed_fields(spark: SparkSession, out_dir: str, fields: Sequence[Field]) -> list[Field]:
    lander = FeedLander(out_dir, fields, 1)
    return lander.locked_fields(lander.lock(spark))


def ingest_counts(spark: SparkSession, out_dir: str, batch_size: int) -> DataFrame:
    """Per topic partition: messages seen, records saved, messages rejected and batches filled."""
    return FeedLander(out_dir, (), batch_size).totals(spark).select("topic_partition", *TOTALS).withColumn(
        "batches", F.ceil(F.col("saved") / F.lit(batch_size)).cast("bigint"))


def batch_report(landed: DataFrame) -> DataFrame:
    """Per (topic_partition, batch_id): records, first and last offset."""
    return (landed.groupBy("topic_partition", "batch_id")
            .agg(F.count(F.lit(1)).alias("records"), F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset")))
