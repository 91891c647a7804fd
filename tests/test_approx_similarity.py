"""The approximate tag search: exact reported scores, n items per seed, and its recall bound."""

import pytest

from kvarn.operators.recommend import approx_cosine_top_n
from kvarn.plans import films


def test_recall_and_exact_scores(spark, sf):
    approx = films.similar_by_tags_approx(spark, sf).toPandas()
    exact = films.similar_by_tags(spark, sf).toPandas()
    nth = exact.groupby("seed_id").similarity.min()
    counts = approx.groupby("seed_id").size()
    assert (counts == 10).all() and set(counts.index) == set(nth.index)
    approx["nth"] = approx.seed_id.map(nth)
    recall = (approx.similarity >= approx.nth - 1e-9).mean()
    assert recall >= 0.9
    # every reported similarity is the exact cosine of its pair
    full = films.tag_tfidf_vectors(spark, sf).toPandas()
    vec = {m: dict(zip(g.term, g.weight)) for m, g in full.groupby("movie_id")}
    for row in approx.sample(200, random_state=1).itertuples():
        a, b = vec.get(row.seed_id, {}), vec.get(row.movie_id, {})
        assert row.similarity == pytest.approx(sum(w * b.get(t, 0.0) for t, w in a.items()), abs=1e-6)


def test_close_items_under_common_features_are_found(spark):
    """Made-up items: many hold one of two features, and a few hold both."""
    single = [(i, "ab"[i % 2], 1.0) for i in range(800)]
    both = [(i, f, w) for i in range(800, 812) for f, w in (("a", 1.0), ("b", 1 + i / 10_000))]
    vectors = spark.createDataFrame(single + both, "movie_id long, term string, weight double")
    got = approx_cosine_top_n(vectors, vectors.select("movie_id"), "movie_id", "term", 10).where("seed_id >= 800").collect()
    assert len(got) == 120 and all(r.movie_id >= 800 and r.similarity > 0.999 for r in got)
