"""Record-level reports over the decoded feeds: previews, validation, splits, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import prepare, profiling, splits
from tidepool.plans.records import home_records, traffic_records
from tidepool.sources.feeds import TRAFFIC_CATEGORIES, TRAFFIC_FIELDS, TRAFFIC_NUMERICS

KEY = ("topic_partition", "msg_offset")
TRAFFIC_COLUMNS = tuple(f.column for f in TRAFFIC_FIELDS)


def drop_and_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home records without the user id, class label as int and regression label as double."""
    return prepare.drop_and_cast(home_records(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten traffic records in feed order."""
    return prepare.preview_rows(traffic_records(spark, tables_dir), 10, KEY,
                                ("topic_partition", "msg_offset", "city", "speed", "traffic_density"))


def validate_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traffic record, the columns whose value is outside its allowed domain or range."""
    return prepare.validate_domains(traffic_records(spark, tables_dir))


def split_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part 1, 2 or 3 of every traffic record (seed 12345; 0.33 / 0.33 / 0.34)."""
    return splits.split_three_way(traffic_records(spark, tables_dir)).select(*KEY, "part")


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 train and test split of home records with the first classifier seed (100)."""
    return splits.split_train_test(home_records(spark, tables_dir), seed=100).select(*KEY, "split")


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema report of the traffic records: position, type and non-null count per column."""
    return profiling.profile_schema(traffic_records(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summary of the traffic measures."""
    return profiling.profile_numeric(traffic_records(spark, tables_dir), TRAFFIC_NUMERICS)


def profile_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category summary of the traffic text columns."""
    return profiling.profile_categorical(traffic_records(spark, tables_dir), TRAFFIC_CATEGORIES)


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per traffic record column."""
    return profiling.profile_missing(traffic_records(spark, tables_dir), TRAFFIC_COLUMNS)


def profile_value_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value domains of the traffic record columns, first seen in feed order."""
    return profiling.profile_value_domain(traffic_records(spark, tables_dir), TRAFFIC_COLUMNS, KEY)


def profile_distinct_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First distinct values of city and weather; reports that icon does not exist."""
    return profiling.profile_distinct_sample(traffic_records(spark, tables_dir), ("city", "weather", "icon"), KEY)
