"""Films recommended to users against plain scores of every user and film."""

import tracemalloc

import numpy as np
import pandas as pd
from kvarn.plans import films
from kvarn.sources.tables import Tables
from tests.conftest import data_dir


def test_recommendations_equal_plain_scores(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    vectors = {}
    for r in films.hybrid_feature_vectors(spark, folder).collect():
        vectors.setdefault(r.movie_id, {})[r.feature] = r.weight
    catalogue = sorted(r.movie_id for r in t.movies.collect())
    seen, tastes = {}, {}
    for r in t.movie_ratings.collect():
        seen.setdefault(r.user_id, set()).add(r.movie_id)
    for r in films.known_ratings(spark, folder).collect():
        if r.movie_id in catalogue:
            taste = tastes.setdefault(r.user_id, {})
            for f, w in vectors.get(r.movie_id, {}).items():
                taste[f] = taste.get(f, 0) + r.rating * w
    got = {}
    for r in films.recommend_for_users(spark, folder).collect():
        got.setdefault(r.user_id, []).append((r["rank"], r.movie_id, round(r.similarity, 8)))
    length = lambda v: np.sqrt(sum(w * w for w in v.values()))

    def cosine(a, b):
        return sum(w * b.get(f, 0) for f, w in a.items()) / (length(a) * length(b)) if a and b else 0.0

    users_with_candidates = 0
    for user, taste in tastes.items():
        scores = {m: cosine(taste, vectors.get(m, {})) for m in catalogue if m not in seen[user]}
        best = sorted(scores, key=lambda m: (-round(scores[m], 9), m))[:10]
        assert sorted(got.get(user, [])) == [(i, m, round(scores[m], 8)) for i, m in enumerate(best, 1)], user
        users_with_candidates += bool(best)
    assert len(got) == users_with_candidates > 0
