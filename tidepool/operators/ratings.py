"""Film rating aggregates: mean per film, favourites above a threshold, top k.

The mean is a plain ``groupBy().agg(avg)``: Spark aggregates partially in
every task before the shuffle, so a film holding a tenth of all ratings costs
one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Mean rating per film, as SQL over a `movie_ratings` view.
AVG_RATING_BY_ITEM_SQL = """
SELECT item_id, CAST(avg(rating) AS DOUBLE) AS avg_rating
FROM movie_ratings
WHERE item_id IS NOT NULL
GROUP BY item_id
"""

# Films whose unrounded mean rating is at least 4.0.
FAVOURITE_ITEMS_SQL = """
SELECT item_id, CAST(avg(rating) AS DOUBLE) AS avg_rating
FROM movie_ratings
WHERE item_id IS NOT NULL
GROUP BY item_id
HAVING avg(rating) >= 4.0
"""

# The ten films with the highest mean rating, ties by film id.
TOP_RATED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, item_id) AS INTEGER) AS rank, item_id, avg_rating
FROM (SELECT item_id, CAST(avg(rating) AS DOUBLE) AS avg_rating
      FROM movie_ratings WHERE item_id IS NOT NULL GROUP BY item_id) t
WHERE avg_rating IS NOT NULL
ORDER BY rank
LIMIT 10
"""


def avg_rating_by_item(ratings: DataFrame, item: str = "item_id", rating: str = "rating") -> DataFrame:
    """Exact mean rating per item; null ratings are ignored, every line counts."""
    return (ratings.where(F.col(item).isNotNull())
            .groupBy(item).agg(F.avg(rating).cast("double").alias("avg_rating")))


def favourite_items(ratings: DataFrame, threshold: float = 4.0,
                    item: str = "item_id", rating: str = "rating") -> DataFrame:
    """Items whose unrounded mean rating is >= threshold (a HAVING clause)."""
    return avg_rating_by_item(ratings, item, rating).where(F.col("avg_rating") >= F.lit(threshold))


def top_rated_items(ratings: DataFrame, k: int = 10, item: str = "item_id",
                    rating: str = "rating") -> DataFrame:
    """The k items with the highest mean rating, ties by item id, ranked 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top k and only k rows per task reach the final step.
    """
    top = (avg_rating_by_item(ratings, item, rating).where(F.col("avg_rating").isNotNull())
           .orderBy(F.desc("avg_rating"), F.asc(item)).limit(k))
    w = Window.orderBy(F.desc("avg_rating"), F.asc(item))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), item, "avg_rating")
