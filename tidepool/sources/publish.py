"""Publish table rows as flat JSON messages, replaying a table into a topic.

Each row becomes one JSON object keyed by the original field names, nulls
written as ``null`` rather than left out. The sink is a Kafka topic (options
dict) or a folder of JSON lines holding (topic_partition, msg_offset, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.sources.feeds import Field


def to_messages(records: DataFrame, fields: Sequence[Field],
                key: Sequence[str] = ("topic_partition", "msg_offset")) -> DataFrame:
    """(key..., value) with value the record as one flat JSON object."""
    body = F.struct(*[F.col(f.column).alias(f.key) for f in fields])
    return records.select(*key, F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish(messages: DataFrame, sink: str | dict) -> None:
    """Write messages to a Kafka topic (dict of options with ``topic``) or a JSON-lines folder."""
    if isinstance(sink, dict):
        messages.select(F.col("value")).write.format("kafka").options(**sink).save()
    else:
        messages.write.mode("errorifexists").json(sink)


def read_published(messages_dir: str, spark) -> DataFrame:
    """A JSON-lines message folder read back with its declared types."""
    return spark.read.schema("topic_partition int, msg_offset bigint, value string").json(messages_dir)
