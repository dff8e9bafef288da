"""Message feeds: a topic as rows of (topic_partition, msg_offset, value, published_at).

A feed is decoded into typed records by a list of :class:`Field` specs. One
parse per message (see :mod:`tidepool.functions.json`) classifies it as a
record or a reject; records and rejects partition the feed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import json as js

FEED_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

#: Bytes of message text that one task keeps.
TASK_BYTES = 64 << 20

_DOC = "_doc"
_REASON = "_reason"


@dataclass(frozen=True)
class Field:
    """One message key and the typed record column it fills."""

    key: str
    column: str
    kind: str  # string | int | bigint | double


# Traffic observation keys, in the order the producer writes them.
TRAFFIC_FIELDS = (
    Field("City", "city", "string"),
    Field("Vehicle Type", "vehicle_type", "string"),
    Field("Weather", "weather", "string"),
    Field("Economic Condition", "economic_condition", "string"),
    Field("Day Of Week", "day_of_week", "string"),
    Field("Hour Of Day", "hour_of_day", "int"),
    Field("Speed", "speed", "double"),
    Field("Is Peak Hour", "is_peak_hour", "int"),
    Field("Random Event Occurred", "random_event_occurred", "int"),
    Field("Energy Consumption", "energy_consumption", "double"),
    Field("Traffic Density", "traffic_density", "double"),
)

# Smart-home device keys.
HOME_FIELDS = (
    Field("UserID", "user_id", "bigint"),
    Field("DeviceType", "device_type", "string"),
    Field("UsageHoursPerDay", "usage_hours_per_day", "double"),
    Field("EnergyConsumption", "energy_consumption", "double"),
    Field("UserPreferences", "user_preferences", "int"),
    Field("MalfunctionIncidents", "malfunction_incidents", "int"),
    Field("DeviceAgeMonths", "device_age_months", "int"),
    Field("SmartHomeEfficiency", "smart_home_efficiency", "int"),
)

# Health statistics keys.
HEALTH_FIELDS = (
    Field("country", "country", "string"),
    Field("year", "year", "int"),
    Field("disease", "disease", "string"),
    Field("age_group", "age_group", "string"),
    Field("sex", "sex", "string"),
    Field("population_affected", "population_affected", "bigint"),
    Field("mortality_rate", "mortality_rate", "double"),
    Field("dalys", "dalys", "double"),
    Field("income_per_capita", "income_per_capita", "double"),
    Field("education_index", "education_index", "double"),
    Field("doctors_per_1000", "doctors_per_1000", "double"),
    Field("care_access_pct", "care_access_pct", "double"),
)

TRAFFIC_CATEGORIES = ("city", "vehicle_type", "weather", "economic_condition", "day_of_week")
TRAFFIC_NUMERICS = ("hour_of_day", "speed", "is_peak_hour", "random_event_occurred",
                    "energy_consumption", "traffic_density")


def spark_type(kind: str) -> T.DataType:
    return {"string": T.StringType(), "int": T.IntegerType(),
            "bigint": T.LongType(), "double": T.DoubleType()}[kind]


def classify(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The feed with its parsed document (``_doc``) and reject reason (``_reason``)."""
    js.keep_last_of_repeated_keys(feed.sparkSession)
    return (feed.select("topic_partition", "msg_offset", "value", *keep, js.parse_wrapped(F.col("value")).alias(_DOC))
            .withColumn(_REASON, js.reject_reason(F.col("value"), F.col(_DOC))))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame whose rows lie in fewer partitions than the cluster has cores.

    Large inputs already come in many splits and are left alone; a feed held in
    one file would otherwise be decoded by a few tasks. A row group of a file is
    read with one of its splits, however large it is, and the others may be empty.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    few = (df.rdd.getNumPartitions() < parallelism
           or df.select(F.spark_partition_id()).distinct().count() < parallelism)
    return df.repartition(parallelism) if few else df


def spread_by_size(df: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Deal messages that are kept once decoded over so many partitions that none holds much more text than given.

    A compressed file split can hold many times its size in messages, or none, so the text in each is measured.
    """
    held = df.groupBy(F.spark_partition_id()).agg(F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("size"))
    filled, size, most = held.agg(F.count("size"), F.sum("size"), F.max("size")).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if filled >= parallelism and most <= task_bytes:
        return df
    return df.repartition(max(parallelism, -(-(size or 0) // task_bytes)))


def decode_classified(classified: DataFrame, fields: tuple[Field, ...] | list[Field],
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records from a classified feed (only accepted messages).

    Accepted messages are emitted by a generator (``inline`` of a one-element
    array) rather than a filter: a filter on the reject reason would be pushed
    below the parse and repeat it, while the generator keeps one parse per message.
    """
    cols = [F.col("topic_partition").alias("topic_partition"), F.col("msg_offset").alias("msg_offset"),
            *[F.col(c).alias(c) for c in keep]]
    cols += [js.field_value(F.col(_DOC), f.key, f.kind).alias(f.column) for f in fields]
    one = F.when(F.col(_REASON).isNull(), F.array(F.struct(*cols)))
    return classified.select(F.inline(one))


def decode_records(feed: DataFrame, fields: tuple[Field, ...] | list[Field], keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed record per accepted message; rejected messages are left out.

    A key that is absent, JSON null or NaN gives null; numeric text converts;
    other text in a numeric column gives null; integer columns truncate toward
    zero. Unknown keys are ignored and key names match exactly. ``keep`` names
    columns of the feed to pass on.
    """
    return decode_classified(classify(feed, keep), fields, keep)


def reject_messages_of(classified: DataFrame) -> DataFrame:
    """Rejected messages of a classified feed, with the reason and the text unchanged."""
    row = F.struct(F.col("topic_partition").alias("topic_partition"), F.col("msg_offset").alias("msg_offset"),
                   F.col(_REASON).alias("reason"), F.col("value").alias("value"))
    return classified.select(F.inline(F.when(F.col(_REASON).isNotNull(), F.array(row))))


def reject_messages(feed: DataFrame) -> DataFrame:
    """Messages that cannot become records, with the reason and the text unchanged."""
    return reject_messages_of(classify(feed))


def traffic_records(feed: DataFrame) -> DataFrame:
    """Typed traffic observations: the shared input of every traffic job."""
    return decode_records(feed, TRAFFIC_FIELDS)


def home_records(feed: DataFrame) -> DataFrame:
    """Typed smart-home device records."""
    return decode_records(feed, HOME_FIELDS)
