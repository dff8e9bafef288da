"""Ratings jobs: mean per film, favourites, top ten, as batch and SQL jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import ratings as ops
from tidepool.sources import catalog, delimited
from tidepool.workspace import read_table, run_folder

# The ten best films by mean rating, over the catalog table, ties by film id.
TOP_TEN_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, item_id) AS INT) AS rank, item_id, avg_rating
FROM (SELECT item_id, CAST(avg(rating) AS DOUBLE) AS avg_rating
      FROM {table} WHERE item_id IS NOT NULL GROUP BY item_id
      HAVING avg(rating) IS NOT NULL
      ORDER BY avg_rating DESC, item_id LIMIT 10) best
"""


def avg_rating_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per film over ``movie_ratings``."""
    return ops.avg_rating_by_item(read_table(spark, tables_dir, "movie_ratings"))


def favourite_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films averaging 4.0 or more."""
    return ops.favourite_items(read_table(spark, tables_dir, "movie_ratings"))


def top_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films with the highest mean rating."""
    return ops.top_rated_items(read_table(spark, tables_dir, "movie_ratings"))


def favourites_to_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favourite films stored as headerless TSV part files in a new folder, read back."""
    favourites = ops.favourite_items(read_table(spark, tables_dir, "movie_ratings"))
    return delimited.tsv_sink(favourites, f"{run_folder(spark, 'favourites')}/tsv", delimited.FAVOURITES_SCHEMA)


def favourite_films_job(spark: SparkSession, ratings_tsv: str, out_dir: str) -> DataFrame:
    """Whole batch job: TSV ratings in, favourite films out as TSV, read back.

    Read with the declared schema, average per film, keep films averaging 4.0
    or more, store them as headerless tab-separated part files.
    """
    ratings = delimited.tsv_scan_typed(spark, ratings_tsv, delimited.RATINGS_SCHEMA)
    return delimited.tsv_sink(ops.favourite_items(ratings), out_dir, delimited.FAVOURITES_SCHEMA)


def top_ten_sql_job(spark: SparkSession, ratings_tsv: str, database: str = "movies",
                    table: str = "ratings") -> DataFrame:
    """Whole SQL job: create and load the ratings table, then rank the ten best films."""
    catalog.table_create_load(spark, ratings_tsv, database, table)
    return spark.sql(TOP_TEN_TABLE_SQL.format(table=f"`{database}`.`{table}`"))
