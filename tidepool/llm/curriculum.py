"""Mixing of sources to target weights along a training run.

Each source has a weight that may change during training. The integral of that
weight over the run is the share of words the source contributes in total, and
the integral up to a moment is the demand by then. Documents of a source stand
in a fixed shuffled order; the moment at which the demand reaches a document's
first word is its training position. A source that is asked for more words
than it has starts over, up to a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.components import written
from tidepool.llm.words import SPACED, annotate, field, find_words
from tidepool.workspace import read_table

#: Weight at the start and at the end of training, given to the sources in turn; their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
REPEATS = 3
BUCKETS = 1024


def with_word_counts(docs: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """Documents with ``size``: the number of runs of anything but ASCII white space; 0 for null."""
    return annotate(docs, text, [field("size", T.LongType())],
                    lambda texts: [pa.array(np.diff(find_words(texts, SPACED).first), pa.int64())], keep=keep)


def source_targets(sizes: DataFrame, source: str, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   repeats: int = REPEATS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, and the ``__tilt`` of its weight over time.

    Sources take the schedules in turn, by code point, the null source last.
    Together they are asked for as many words as exist. A target stops at
    ``repeats`` times the source's size; what is left over goes to the other
    sources by weight. The order by size over weight tells which ones stop.
    """
    table = F.array(*(F.struct(F.lit((a + b) / 2).alias("w"), F.lit((b - a) / (a + b) if a + b else 0.0).alias("tilt"))
                      for a, b in schedules))
    total = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    one = total.withColumn("__s", F.get(table, F.pmod(turn, F.lit(len(schedules)))))
    one = one.select(source, "source_size", F.col("__s.w").alias("__w"), F.col("__s.tilt").alias("__tilt"),
                     (F.lit(float(repeats)) * F.col("source_size")).alias("__most"))
    order = Window.orderBy(F.col("__most") / F.col("__w"), F.col(source).asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("__most").over(before), F.lit(0.0)))
             / F.sum("__w").over(order.rowsBetween(0, Window.unboundedFollowing)))
    # the first source whose own limit lies above the level sets it for all that follow
    open_level = F.when(F.col("__level") * F.col("__w") <= F.col("__most"), F.col("__level"))
    return (one.withColumn("__level", level)
            .withColumn("__final", F.max(open_level).over(everyone))
            .withColumn("target", F.least(F.col("__most"), F.coalesce(F.col("__final") * F.col("__w"), F.col("__most"))))
            .select(source, "source_size", "target", "__tilt"))


def moment(share: Column, tilt: Column) -> Column:
    """When a weight that changes linearly by the tilt has delivered this share of its demand (both from 0 to 1)."""
    straight = F.abs(tilt) < 1e-9
    bend = F.when(straight, F.lit(1.0)).otherwise(tilt)
    return F.when(straight, share).otherwise(F.abs(
        (F.sqrt((1 - bend) * (1 - bend) + 4 * bend * share) - (1 - bend)) / (2 * bend)))


def schedule(df: DataFrame, source: str, key: list[str], schedules: Sequence[tuple[float, float]] = SCHEDULES,
             repeats: int = REPEATS) -> DataFrame:
    """Rows of a table with a ``size`` column, with how often and when each is trained on.

    Adds ``source_size``, ``target``, ``copies`` and ``positions`` (one in [0, 1)
    for each copy). A row is taken when the middle of it lies within the
    demand, so a source misses its target by half a row at most. ``key``
    identifies rows; the order within a source follows its hash alone, so a
    second run agrees. Rows of size 0 are never taken. Columns that have the
    names of the added ones are replaced.
    """
    df = df.drop(*(c for c in df.columns if c.lower() in ("source_size", "target", "copies", "positions")))
    sums = source_targets(df, source, schedules, repeats)
    # one column for source and bucket, null source included, so that numbering and join share one shuffle of the rows
    hashed = df.withColumn("__h", F.xxhash64(*key)).withColumn(
        "__cell", F.struct(F.col(source).alias("source"), F.pmod("__h", F.lit(BUCKETS)).alias("bucket")))
    buckets = hashed.groupBy("__cell").agg(F.sum("size").alias("__n"))
    start = F.sum("__n").over(Window.partitionBy("__cell.source").orderBy("__cell.bucket")) - F.col("__n")
    buckets = buckets.select(F.col("__cell").alias("__at"), start.alias("__start"))
    sums = sums.withColumnRenamed(source, "__of")
    starts = buckets.join(sums, F.col("__at.source").eqNullSafe(F.col("__of"))).drop("__of")
    inner = Window.partitionBy("__cell").orderBy("__h", *key, "size")
    inside = F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = hashed.withColumn("__inside", inside).join(starts, F.col("__cell") == F.col("__at"))
    begin = F.col("__start") + F.col("__inside")
    passes = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda p: begin + p * F.col("source_size"))
    taken = F.filter(passes, lambda x: (F.col("size") > 0) & (x + F.col("size") / 2 < F.col("target")))
    positions = F.transform(taken, lambda x: moment(x / F.col("target"), F.col("__tilt")))
    return placed.withColumn("positions", positions).withColumn("copies", F.size("positions")).select(
        *(f"`{c}`" for c in df.columns), "source_size", "target", "copies", "positions")


def document_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in training order, with the words that the mix takes of each; those never taken come last."""
    # the schedule reads sizes several times, the texts only once
    docs = written(with_word_counts(read_table(spark, tables, "documents"), "text", ["doc_id", "source"]), "sizes")
    return (schedule(docs, "source", ["doc_id"])
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), F.xxhash64("doc_id")))


def mixed(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The training mix itself: each document as often as it is taken, in the order of training positions.

    The columns are those of the input, numbered meanwhile so that none clashes with the schedule's.
    """
    own = {c: f"__column{i}" for i, c in enumerate(docs.columns)}
    sized = with_word_counts(docs.toDF(*own.values()), own[text])
    plan = schedule(sized, own[source], [own[key]])
    return (plan.select(*own.values(), F.explode("positions").alias("__position"))
            .orderBy("__position", F.xxhash64(own[key])).drop("__position").toDF(*docs.columns))
