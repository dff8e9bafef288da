"""Connected components of a graph whose nodes are 64-bit numbers, by joins alone."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.workspace import run_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, name: str) -> str:
    """Write a table to a new folder. As it is complete then, the shuffle files behind it are removed at once."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """The table, written to the session's shared folder and read back: later steps don't depend on lost executors."""
    return df.sparkSession.read.parquet(_write(df, name))


@contextlib.contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`written`, for a large table that is needed in this block only; its folder is removed after it."""
    spark, path = df.sparkSession, _write(df, name)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _least(pairs: DataFrame) -> DataFrame:
    """Smallest neighbour of each left node. Written, so that a join may split what a frequent node brings."""
    return written(pairs.groupBy("a").agg(F.min("b").alias("m")), "least").withColumnRenamed("a", "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every node of an undirected edge table (a, b).

    Alternates between linking all larger neighbours of a node, then all
    smaller ones, to the smallest of them, until every component is a star.
    Loops and repeated edges are ignored; nodes without another neighbour are
    absent; no edges give an empty table.
    """
    edge = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).alias("e")
    edges = written(edges.where("a != b").select(edge).select("e.*").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = _least(both)
        large = (both.join(least, both["a"] == least["node"]).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        edges = written(large.where("a != b").distinct(), "edges")
        least = _least(edges)
        small = edges.join(least, edges["a"] == least["node"]).where("b != m").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(small.union(least.select("node", "m")).where("a != b").distinct(), "edges")
