"""Film catalogue jobs: rating statistics, tag cleaning, feature tables and recommendations.

Every public function takes ``(spark, folder)`` with the film tables as
``<name>.parquet`` in ``folder``.  Film 1 holds about a tenth of all ratings,
so everything per film is a partial (map-side) aggregate before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvarn.functions.text import before_first, contains_ignore_case, normalize_text, starts_with
from kvarn.operators import recommend as R
from kvarn.operators.forecast import fit_ratings
from kvarn.operators.maintenance import update_where
from kvarn.operators.spelling_search import closest_names
from kvarn.operators.stats import exact_quantiles
from kvarn.operators.tastes import recommend_unseen
from kvarn.session import cut_lineage, folder_key, work_path
from kvarn.sources.sinks import materialize
from kvarn.sources.tables import Tables

TOP_N = 10
TAG_ORDER = ["tagged_at", "user_id"]


# ---------------------------------------------------------------------------
# Ratings


def rating_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    ratings = Tables(spark, folder).movie_ratings
    return ratings.filter(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def movie_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated rating quantiles per film, from per-(film, value) counts."""
    ratings = Tables(spark, folder).movie_ratings.select("movie_id", "rating")
    q = exact_quantiles(ratings, "movie_id", "rating", [0.25, 0.5, 0.9], ["q25", "q50", "q90"])
    return q.select("movie_id", "q25", "q50", "q90")


def rating_median_approx(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median per film: a mergeable quantile sketch, rank error at most n / accuracy."""
    ratings = Tables(spark, folder).movie_ratings.filter(F.col("rating").isNotNull())
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("rating", 0.5, accuracy).alias("median_approx")
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each film (ties: greatest rating, nulls last)."""
    latest = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("_l"))
    return latest.select("user_id", "movie_id", F.col("_l.rating").alias("rating"), F.col("_l.rated_at").alias("rated_at"))


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest rating of each film."""
    return latest_ratings(Tables(spark, folder).movie_ratings)


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    stats = R.rating_stats(Tables(spark, folder).movie_ratings)
    return stats.select("movie_id", "mean_rating", "rating_count")


def movie_weighted_rating(spark: SparkSession, folder: str) -> DataFrame:
    stats = R.rating_stats(Tables(spark, folder).movie_ratings)
    return R.weighted_rating(stats).select("movie_id", "rating_count", "mean_rating", "weighted_rating")


def known_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest rating of each film, where that is on the scale."""
    return current_ratings(spark, folder).filter(F.col("rating").isin(R.VALID_RATINGS))


def rating_forecast(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Forecast the ratings given from ``cutoff`` on with a model of the earlier ones, which is stored for later use."""
    ratings = known_ratings(spark, folder)
    early = F.col("rated_at") < F.lit(cutoff).cast("timestamp_ntz")
    model = fit_ratings(ratings.filter(early)).store(work_path(spark, "models", folder_key(folder), "ratings"))
    return replace(model, low=min(R.VALID_RATINGS), high=max(R.VALID_RATINGS)).predict(ratings.filter(~early)).select(
        "user_id", "movie_id", "rating", "prediction")


# ---------------------------------------------------------------------------
# Cleaning


def clean_tags(spark: SparkSession, folder: str) -> DataFrame:
    tags = Tables(spark, folder).movie_tags
    return tags.select("user_id", "movie_id", normalize_text(F.col("tag")).alias("tag"), "tagged_at")


def strip_title_year(spark: SparkSession, folder: str) -> DataFrame:
    """Titles cut before their first '(' (the space before it stays), written as a new snapshot."""
    movies = Tables(spark, folder).movies
    updated = update_where(movies, {"title": before_first(F.col("title"), "(")}, F.col("title").contains("("))
    return materialize(updated, work_path(spark, "tables", folder_key(folder), "movies_stripped"))


def genre_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of the pipe-separated list, positions from 1; null lists keep one row."""
    movies = Tables(spark, folder).movies
    exploded = movies.select("movie_id", F.posexplode_outer(R.split_list(F.col("genres"))).alias("_pos", "genre"))
    return exploded.select("movie_id", (F.col("_pos") + 1).cast("int").alias("position"), "genre")


def movies_genre_prefix(spark: SparkSession, folder: str, prefix: str = "Drama") -> DataFrame:
    movies = Tables(spark, folder).movies
    return movies.filter(starts_with(F.col("genres"), prefix)).select("movie_id", "genres")


def title_search(spark: SparkSession, folder: str, text: str = "harbor") -> DataFrame:
    movies = Tables(spark, folder).movies
    return movies.filter(contains_ignore_case(F.col("title"), text)).select("movie_id", "title")


# ---------------------------------------------------------------------------
# Feature tables


def genre_counts(movies: DataFrame) -> DataFrame:
    return R.multi_hot(movies, "movie_id", "genres")


def genre_units(movies: DataFrame) -> DataFrame:
    return R.unit_rows(genre_counts(movies), "movie_id")


def tag_docs(movies: DataFrame, tags: DataFrame) -> DataFrame:
    return R.tag_documents(movies, tags, "movie_id", "tag", TAG_ORDER)


def tag_model(movies: DataFrame, tags: DataFrame, max_features: int = 2000):
    """(term counts per film, vocabulary) of the tag documents."""
    docs = tag_docs(movies, tags)
    # the term counts feed both the vocabulary and the vectors: computed once
    counts = cut_lineage(R.document_terms(docs, "movie_id"))
    return docs, counts, R.vocabulary(counts, max_features)


def tag_vectors(movies: DataFrame, tags: DataFrame) -> DataFrame:
    _, counts, vocab = tag_model(movies, tags)
    # one document per film, empty ones included
    n_docs = movies.select("movie_id").distinct().agg(F.count(F.lit(1))).scalar()
    return R.tfidf(counts, vocab, n_docs, "movie_id")


def hybrid_vectors(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag block scaled 0.7 and genre block 0.3 (cosine weighs them 0.49 : 0.09), renormalised."""
    return R.blend([(tag_vectors(movies, tags), "tag:", 0.7), (genre_units(movies), "genre:", 0.3)], "movie_id")


def movie_genre_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return genre_counts(Tables(spark, folder).movies).select("movie_id", "genre", "weight")


def genre_unit_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return genre_units(Tables(spark, folder).movies).select("movie_id", "genre", "weight")


def movie_tag_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_docs(t.movies, t.movie_tags)


def tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, _, vocab = tag_model(t.movies, t.movie_tags)
    return vocab.select("term", "frequency", "doc_freq")


def tag_tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_vectors(t.movies, t.movie_tags).select("movie_id", "term", "weight")


def hybrid_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hybrid_vectors(t.movies, t.movie_tags).select("movie_id", "feature", "weight")


# ---------------------------------------------------------------------------
# Similarity and recommendations


def _with_titles(top: DataFrame, movies: DataFrame) -> DataFrame:
    return top.join(movies.select("movie_id", "title").hint("merge"), "movie_id")


def similar_by_genre(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    movies = Tables(spark, folder).movies
    top = R.cosine_top_n(genre_counts(movies), movies, "movie_id", "genre", n)
    return _with_titles(top, movies).select("seed_id", "rank", "movie_id", "title", "similarity")


def similar_by_tags(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    t = Tables(spark, folder)
    top = R.cosine_top_n(tag_vectors(t.movies, t.movie_tags), t.movies, "movie_id", "term", n)
    return _with_titles(top, t.movies).select("seed_id", "rank", "movie_id", "title", "similarity")


def hybrid_recommendations(movies: DataFrame, tags: DataFrame, ratings: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top n by blended similarity, reordered by weighted rating.

    The similarity lists and the rating priors each run a few small jobs while
    the plan is built; they are independent, so they are prepared side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=2) as pool:
        top_job = pool.submit(R.cosine_top_n, hybrid_vectors(movies, tags), movies, "movie_id", "feature", n)
        rated_job = pool.submit(lambda: R.weighted_rating(R.rating_stats(ratings)))
        top, rated = top_job.result(), rated_job.result()
    return _with_titles(R.rerank_by_rating(top, rated, "movie_id"), movies)


def recommend_hybrid(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    t = Tables(spark, folder)
    out = hybrid_recommendations(t.movies, t.movie_tags, t.movie_ratings, n)
    return out.select("seed_id", "rank", "movie_id", "title", "similarity", "weighted_rating")


def recommend_for_users(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """For every user who rated a film of the catalogue, the films closest to their taste that they never rated."""
    t = Tables(spark, folder)
    ratings = known_ratings(spark, folder).join(t.movies.select("movie_id"), "movie_id", "left_semi")
    # stored once: the vectors make up both the tastes and the films
    vectors = cut_lineage(hybrid_vectors(t.movies, t.movie_tags))
    top = recommend_unseen(ratings, t.movie_ratings.select("user_id", "movie_id"), vectors, t.movies, n)
    return _with_titles(top, t.movies).select("user_id", "rank", "movie_id", "title", "similarity")


#: Where movie_feature_build stores the vectors of each recommendation mode, and their feature column.
STORED_VECTORS = {"genre": ("genre_vectors", "genre"), "tags": ("tag_vectors", "term"), "hybrid": ("hybrid_vectors", "feature")}


def _features_path(spark: SparkSession, folder: str) -> str:
    return work_path(spark, "features", folder_key(folder))


def stored_features(spark: SparkSession, folder: str, mode: str) -> tuple[DataFrame, DataFrame]:
    """The vectors of a mode and the weighted ratings that movie_feature_build left."""
    vectors, rated = (spark.read.parquet(f"{_features_path(spark, folder)}/{name}") for name in (STORED_VECTORS[mode][0], "weighted_ratings"))
    return vectors, rated


def recommend_titles(spark: SparkSession, folder: str, searches: DataFrame, mode: str = "hybrid",
                     n: int = TOP_N, stored: bool = False) -> DataFrame:
    """Resolve each search and return that film's recommendations; one schema for every mode.

    Only the films found are compared with the catalogue.  With ``stored``, vectors
    and ratings are read from the tables that movie_feature_build left, so a request
    computes no features.
    """
    if mode not in STORED_VECTORS:
        raise ValueError(f"unknown recommendation mode: {mode!r}")
    t = Tables(spark, folder)
    feature = STORED_VECTORS[mode][1]
    if stored:
        vectors, rated = stored_features(spark, folder, mode)
    else:
        vectors = {"genre": lambda: genre_units(t.movies), "tags": lambda: tag_vectors(t.movies, t.movie_tags),
                   "hybrid": lambda: hybrid_vectors(t.movies, t.movie_tags)}[mode]()
        rated = R.weighted_rating(R.rating_stats(t.movie_ratings))
    resolved = cut_lineage(R.resolve_titles(t.movies, searches).filter(F.col("status") == "resolved").select("search", "movie_id"))
    top = R.cosine_top_n(vectors, t.movies, "movie_id", feature, n, seeds=resolved)
    if mode == "hybrid":
        recs = R.rerank_by_rating(top, rated, "movie_id")
    else:
        recs = top.join(rated.select("movie_id", "weighted_rating").hint("merge"), "movie_id", "left")
    found = resolved.withColumnRenamed("movie_id", "seed_id").join(_with_titles(recs, t.movies).hint("merge"), "seed_id")
    return found.select("search", "rank", "movie_id", "title", "similarity", "weighted_rating")


def movie_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recommender's feature tables and rating priors once and store them.

    Writes genre_vectors, tag_vectors, hybrid_vectors and weighted_ratings below
    the work folder, replacing earlier versions, and reports their row counts.
    """
    from concurrent.futures import ThreadPoolExecutor

    t = Tables(spark, folder)
    base = _features_path(spark, folder)
    # independent tables are written side by side; the blend starts from the stored vectors
    with ThreadPoolExecutor(max_workers=3) as pool:
        tags_job = pool.submit(lambda: materialize(tag_vectors(t.movies, t.movie_tags), f"{base}/tag_vectors"))
        genres_job = pool.submit(lambda: materialize(genre_units(t.movies), f"{base}/genre_vectors"))
        rated_job = pool.submit(lambda: materialize(R.weighted_rating(R.rating_stats(t.movie_ratings)),
                                                    f"{base}/weighted_ratings"))
        tags, genres = tags_job.result(), genres_job.result()
        hybrid = R.blend([(tags, "tag:", 0.7), (genres, "genre:", 0.3)], "movie_id")
        materialize(hybrid, f"{base}/hybrid_vectors")
        rated_job.result()
    names = ["genre_vectors", "tag_vectors", "hybrid_vectors", "weighted_ratings"]
    counts = None
    for name in names:
        one = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("tbl"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def similar_by_tags_approx(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Opt-in approximate tag similarity: candidates from each film's heaviest terms, exact scores."""
    t = Tables(spark, folder)
    top = R.approx_cosine_top_n(tag_vectors(t.movies, t.movie_tags), t.movies, "movie_id", "term", n)
    return top.select("seed_id", "rank", "movie_id", "similarity")


def monthly_rating_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per calendar month of rated_at: rows, distinct users and mean of the valid ratings.

    All rows as stored count in ``ratings`` (late rows fall in the month they
    were made); ``users`` is the exact distinct count; ``mean_rating`` averages
    only ratings on the 0.5 .. 5 scale.
    """
    ratings = Tables(spark, folder).movie_ratings
    valid = F.col("rating").isin(R.VALID_RATINGS)
    return ratings.groupBy(F.date_trunc("month", "rated_at").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
        F.avg(F.when(valid, F.col("rating"))).alias("mean_rating"))


def suggest_titles(movies: DataFrame, searches: DataFrame) -> DataFrame:
    """The films whose names are closest to each ``search`` that no title contains, at most two edits away.

    A film's name is its title in lower case before the first '('; films of equal name are suggested together.
    """
    missed = R.resolve_titles(movies, searches).where("status = 'not_found'").select("search")
    named = movies.select("movie_id", "title", R.search_text(F.col("title")).alias("name")).distinct()
    return closest_names(missed, named).join(named, "name").select("search", "movie_id", "title", "distance")
