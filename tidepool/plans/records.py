"""Decode jobs over the raw feeds: typed records, rejects and the column lock.

Each job takes the folder that holds the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources import feeds
from tidepool.workspace import read_table


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A feed table, spread over the cluster's cores when it arrives in too few splits."""
    return feeds.spread(read_table(spark, tables_dir, name))


def traffic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed traffic observations, one per accepted message of ``traffic_feed``."""
    return feeds.traffic_records(read_feed(spark, tables_dir, "traffic_feed"))


def home_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed smart-home records, one per accepted message of ``home_feed``."""
    return feeds.home_records(read_feed(spark, tables_dir, "home_feed"))


def traffic_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: traffic messages that are null, not JSON or not an object."""
    return feeds.reject_messages(read_feed(spark, tables_dir, "traffic_feed"))


def traffic_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed quality: per topic partition and reason, quarantined messages and their offset range."""
    rejects = traffic_rejects(spark, tables_dir)
    return rejects.groupBy("topic_partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"))
