"""Ratings aggregates against SQL, and the text jobs' round trips."""

import pytest
from oracle import duck, duck_rows, rows_of

from tidepool.operators import ratings as ops
from tidepool.plans import ratings as jobs
from tidepool.sources import delimited


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.avg_rating_by_item, ops.AVG_RATING_BY_ITEM_SQL),
    (jobs.favourite_items, ops.FAVOURITE_ITEMS_SQL),
    (jobs.top_rated_items, ops.TOP_RATED_ITEMS_SQL),
    (jobs.favourites_to_tsv, ops.FAVOURITE_ITEMS_SQL),
])
def test_ratings_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert rows_of(job(spark, tables)) == duck_rows(duck(tables, ["movie_ratings"]), sql)


def test_favourite_threshold_is_inclusive(spark):
    # Made-up ratings, with a null film id and a null rating.
    df = spark.createDataFrame([(1, 1, 3), (1, 1, 5), (2, 2, 3), (3, 2, 4), (4, 3, 5), (5, None, 5),
                                (6, 4, None)], "user_id int, item_id int, rating int")
    assert sorted(tuple(r) for r in ops.favourite_items(df).collect()) == [(1, 4.0), (3, 5.0)]
    means = {r.item_id: r.avg_rating for r in ops.avg_rating_by_item(df).collect()}
    assert means == {1: 4.0, 2: 3.5, 3: 5.0, 4: None}


def test_top_rated_breaks_ties_by_item(spark):
    df = spark.createDataFrame([(i, 5 if i % 3 else 4) for i in range(1, 30)], "item_id int, rating int")
    top = [tuple(r) for r in ops.top_rated_items(df, k=3).collect()]
    assert top == [(1, 1, 5.0), (2, 2, 5.0), (3, 4, 5.0)]


def test_favourite_films_job_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 1, 4, 10), (2, 1, None, 11), (3, None, 5, 12), (4, 2, 2, 13)],
                               delimited.RATINGS_SCHEMA)
    src = str(tmp_path / "ratings")
    delimited.write_delimited(df, src)
    back = jobs.favourite_films_job(spark, src, str(tmp_path / "out"))
    assert [tuple(r) for r in back.collect()] == [(1, 4.0)]
    ten = jobs.top_ten_sql_job(spark, src, database="t_movies", table="t_ratings")
    again = jobs.top_ten_sql_job(spark, src, database="t_movies", table="t_ratings")
    assert [tuple(r) for r in again.collect()] == [(1, 1, 4.0), (2, 2, 2.0)] == [tuple(r) for r in ten.collect()]
    assert spark.table("t_movies.t_ratings").count() == 4
