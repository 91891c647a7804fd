"""The four-film recommender case, computed by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvarn.operators import recommend as R
from kvarn.plans import films


@pytest.fixture(scope="module")
def catalogue(spark):
    # made-up films, tags and ratings
    movies = spark.createDataFrame([(1, "Alpha", "A|B"), (2, "Alpha II", "A|B"), (3, "Beta", "B"), (4, "Gamma", "C")],
                                   "movie_id long, title string, genres string")
    tags = spark.createDataFrame(
        [(1, 1, "space", "2020-01-01 00:00:00"), (1, 1, "robot", "2020-01-02 00:00:00"),
         (1, 2, "space", "2020-01-01 00:00:00"), (1, 4, "robot", "2020-01-01 00:00:00")],
        "user_id long, movie_id long, tag string, tagged_at string",
    ).withColumn("tagged_at", F.to_timestamp_ntz("tagged_at"))
    ratings = spark.createDataFrame(
        [(u, 1, 4.0) for u in range(4)] + [(9, 2, 5.0), (9, 3, 2.0), (8, 3, 3.0)],
        "user_id long, movie_id long, rating double",
    ).withColumn("rated_at", F.lit(None).cast("timestamp_ntz"))
    return movies, tags, ratings


def test_weighted_rating(catalogue):
    _, _, ratings = catalogue
    out = {r["movie_id"]: r["weighted_rating"] for r in R.weighted_rating(R.rating_stats(ratings)).collect()}
    assert out[1] == pytest.approx(3.921053, abs=1e-6)
    assert out[2] == pytest.approx(4.086957, abs=1e-6)
    assert out[3] == pytest.approx(3.357143, abs=1e-6)


def test_tag_idf_and_cosines(spark, catalogue):
    movies, tags, ratings = catalogue
    docs = {r["movie_id"]: r["document"] for r in films.tag_docs(movies, tags).collect()}
    assert docs == {1: "space robot", 2: "space", 3: "", 4: "robot"}
    vocab = {r["term"]: r for r in films.tag_model(movies, tags)[2].collect()}
    assert set(vocab) == {"space", "robot", "space robot"}
    top = R.cosine_top_n(films.tag_vectors(movies, tags), movies, "movie_id", "term", 3).collect()
    sims = {(r["seed_id"], r["movie_id"]): r["similarity"] for r in top}
    assert sims[(1, 2)] == pytest.approx(0.526405, abs=1e-6)
    assert sims[(1, 4)] == pytest.approx(0.526405, abs=1e-6)
    hyb = R.cosine_top_n(films.hybrid_vectors(movies, tags), movies, "movie_id", "feature", 3).collect()
    h = {(r["seed_id"], r["movie_id"]): r["similarity"] for r in hyb}
    assert h[(1, 2)] == pytest.approx(0.599894, abs=1e-6)
    assert h[(1, 3)] == pytest.approx(0.278543, abs=1e-6)
    assert h[(1, 4)] == pytest.approx(0.444722, abs=1e-6)
    recs = films.hybrid_recommendations(movies, tags, ratings, 2).filter("seed_id = 1").orderBy("rank").collect()
    assert [r["movie_id"] for r in recs] == [2, 4]


def test_resolve_titles(spark, catalogue):
    movies, _, _ = catalogue
    searches = spark.createDataFrame([("alpha",), ("alp",), ("zeta",), ("",)], "search string")
    out = {r["search"]: (r["status"], r["movie_id"], r["candidates"]) for r in R.resolve_titles(movies, searches).collect()}
    assert out["alpha"] == ("resolved", 1, 2)
    assert out["alp"] == ("ambiguous", None, 2)
    assert out["zeta"] == ("not_found", None, 0)
    assert out[""] == ("ambiguous", None, 4)


def test_resolve_titles_equal_all_pairs(spark):
    """Made-up titles, some far longer than the longest stretch."""
    import random

    pick = random.Random(4)
    titles = ["".join(pick.choice("Abå 🙂") for _ in range(pick.choice([0, 1, 2, 4, 9, 70]))) for _ in range(150)]
    searches = {t[i:i + n].lower() for t in titles for i, n in ((0, 2), (1, 5), (3, 60), (0, 99))} | {"no such film", "x"}
    movies = spark.createDataFrame(list(enumerate(titles)), "movie_id long, title string")
    found = R.resolve_titles(movies, spark.createDataFrame([(s,) for s in searches], "search string"))
    for r in found.collect():
        held = [i for i, t in enumerate(titles) if r.search in t.lower()]
        exact = [i for i in held if titles[i].lower() == r.search and r.search]
        only = held if len(held) == 1 else exact if len(exact) == 1 else [None]
        assert (r.candidates, r.movie_id) == (len(held), only[0]), r.search


def test_title_stretches_are_not_broadcast(spark, sf):
    from kvarn.sources.tables import Tables

    movies = Tables(spark, sf).movies
    found = R.resolve_titles(movies, movies.select(R.search_text(movies["title"]).alias("search")))
    assert "BroadcastHashJoin [gram" not in found._jdf.queryExecution().executedPlan().toString()


def test_unit_vectors_have_unit_norm(spark, sf):
    from kvarn.sources.tables import Tables

    t = Tables(spark, sf)
    norms = films.hybrid_vectors(t.movies, t.movie_tags).groupBy("movie_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    vals = np.array([r["s"] for r in norms.collect()])
    assert np.allclose(vals, 1.0)


def test_feature_build_writes_the_four_tables(spark, sf):
    out = {r["tbl"]: r["row_count"] for r in films.movie_feature_build(spark, sf).collect()}
    assert out == {
        "genre_vectors": films.genre_unit_vectors(spark, sf).count(),
        "tag_vectors": films.tag_tfidf_vectors(spark, sf).count(),
        "hybrid_vectors": films.hybrid_feature_vectors(spark, sf).count(),
        "weighted_ratings": films.movie_weighted_rating(spark, sf).count(),
    }
    again = {r["tbl"]: r["row_count"] for r in films.movie_feature_build(spark, sf).collect()}
    assert again == out


@pytest.mark.parametrize("mode", ["genre", "tags", "hybrid"])
def test_stored_features_give_the_same_recommendations(spark, mode):
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    films.movie_feature_build(spark, folder)
    movies = spark.read.parquet(f"{folder}/movies.parquet")
    searches = movies.select(R.search_text(F.col("title")).alias("search")).distinct().orderBy("search").limit(40)

    def rows(stored):
        found = films.recommend_titles(spark, folder, searches, mode, 5, stored)
        return sorted((r.search, r.rank, r.movie_id, round(r.similarity, 8), round(r.weighted_rating or 0, 8)) for r in found.collect())

    fresh = rows(False)
    assert fresh and fresh == rows(True)


def test_unknown_mode_is_refused(spark):
    with pytest.raises(ValueError, match="unknown recommendation mode"):
        films.recommend_titles(spark, "unused", None, "plot")
