"""Physical plans: filters reach the scan, facts shuffle once, no Python in relational jobs."""

import pytest

from pyspark.sql import functions as F

from kvarn.plans import analysis, bookstore, films, members
from kvarn.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf):
    text = plan_of(bookstore.books_in_language(spark, sf))
    assert "PushedFilters: [IsNotNull(language), IsNotNull(price), EqualTo(language,Svenska)" in text
    assert "ReadSchema: struct<isbn:string,title:string,price:decimal(10,2),language:string>" in text
    text = plan_of(films.movies_genre_prefix(spark, sf))
    assert "StringStartsWith(genres,Drama)" in text


def test_sales_report_shuffles_each_fact_table_once(spark, sf):
    text = plan_of(bookstore.store_sales_report(spark, sf))
    assert text.count("hashpartitioning(order_no") == 2
    assert "SinglePartition" not in text


@pytest.mark.parametrize("job", [
    bookstore.store_sales_report, bookstore.author_inventory_report, bookstore.city_revenue_share,
    bookstore.stock_after_sales, members.member_referrer_label, members.member_shop_sequence,
    films.movie_rating_stats,
    films.current_ratings, films.tag_tfidf_vectors, analysis.book_price_box, analysis.rating_histogram,
])
def test_relational_jobs_stay_in_the_jvm(spark, sf, job):
    text = plan_of(job(spark, sf))
    assert "Python" not in text and "ArrowEval" not in text


def test_global_positions_use_range_partitions(spark, sf):
    placed = members.order_position(spark, sf)
    text = plan_of(placed)
    # the ranges are checkpointed: each partition holds one range of positions, and there are several
    ranges = placed.groupBy(F.spark_partition_id().alias("p")).agg(F.min("position").alias("a"), F.max("position").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    assert len(ranges) > 1 and all(r["b"] - r["a"] + 1 == r["n"] for r in ranges)


def test_film_tables_are_not_broadcast_for_recommendations(spark, sf):
    movies = Tables(spark, sf).movies
    vectors = films.genre_counts(movies)
    ratings = movies.selectExpr("movie_id", "cast(movie_id as double) as weighted_rating")
    searches = spark.createDataFrame([("silent harbor",)], "search string")
    top = films.R.cosine_top_n(vectors, movies, "movie_id", "genre", 3, seeds=movies.select("movie_id").where("movie_id < 9"))
    for df in (films._with_titles(films.R.rerank_by_rating(top, ratings, "movie_id"), movies), films.R.resolve_titles(movies, searches)):
        assert "BroadcastHashJoin" not in plan_of(df)
