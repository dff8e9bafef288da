"""Delimited text at the edges: typed TSV scans and sinks, and CSV batch folders.

Scans use declared schemas so no extra inference pass runs over the data;
fields that are empty or do not parse become null (PERMISSIVE mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

FAVOURITES_SCHEMA = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("avg_rating", T.DoubleType()),
])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """Delimited text with a declared schema; unparsable or empty fields are null."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header)
            .option("mode", "PERMISSIVE").option("nullValue", "")
            .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False,
                    mode: str = "errorifexists") -> None:
    """Headerless (by default) delimited part files; nulls become empty fields.

    Doubles are written in their shortest exact form, so they read back equal.
    """
    (df.write.mode(mode).option("sep", sep).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").csv(path))


def tsv_scan_typed(spark: SparkSession, path: str, schema: T.StructType = RATINGS_SCHEMA) -> DataFrame:
    """Headerless tab-separated text read with a declared schema, one row per line."""
    return read_delimited(spark, path, schema, sep="\t", header=False)


def tsv_sink(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write a folder of headerless TSV part files, then read it back with ``schema``."""
    write_delimited(df.select(*schema.fieldNames()), path, sep="\t", header=False)
    return tsv_scan_typed(df.sparkSession, path, schema)
