"""Catalog tables over delimited text: create a database and table, then load a file.

Loading copies: ``INSERT OVERWRITE`` reads the source file with Spark and
writes the table's own files, so the source stays in place and a rerun leaves
exactly one copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.workspace import work_root


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_delimited_table(spark: SparkSession, database: str, table: str, columns: list[tuple[str, str]],
                           sep: str = "\t", location: str | None = None) -> str:
    """CREATE DATABASE / CREATE TABLE ... USING csv over delimited text; returns the table name."""
    base = location or f"{work_root(spark)}/catalog"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{base}/{database}.db'")
    cols = ", ".join(f"{_quote(c)} {t}" for c, t in columns)
    full = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING csv "
              f"OPTIONS (sep '{sep}', header 'false', nullValue '', mode 'PERMISSIVE') "
              f"LOCATION '{base}/{database}.db/{table}'")
    return full


def load_into_table(spark: SparkSession, full_name: str, source_path: str, columns: list[tuple[str, str]],
                    sep: str = "\t") -> None:
    """Copy a delimited file into a table, replacing what a previous load put there."""
    schema = ", ".join(f"{_quote(c)} {t}" for c, t in columns)
    src = (spark.read.schema(schema).option("sep", sep).option("header", False)
           .option("nullValue", "").option("mode", "PERMISSIVE").csv(source_path))
    src.write.insertInto(full_name, overwrite=True)


def table_create_load(spark: SparkSession, source_path: str, database: str = "movies",
                      table: str = "ratings", columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Create the ratings database and table, load the file into it and return the table."""
    cols = columns or [("user_id", "INT"), ("item_id", "INT"), ("rating", "INT"), ("timestamp", "BIGINT")]
    full = create_delimited_table(spark, database, table, cols)
    load_into_table(spark, full, source_path, cols)
    return spark.table(full)
