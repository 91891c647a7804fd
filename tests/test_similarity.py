"""Exact cosine top-n against a brute-force numpy ranking over every pair."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kvarn.operators import recommend as R
from kvarn.plans import films
from kvarn.sources.tables import Tables


def brute_force(vectors_pd, ids, feature, n):
    feats = sorted(vectors_pd[feature].unique())
    fi = {f: i for i, f in enumerate(feats)}
    ii = {m: i for i, m in enumerate(ids)}
    mat = np.zeros((len(ids), max(len(feats), 1)))
    for m, f, w in vectors_pd[["movie_id", feature, "weight"]].itertuples(index=False):
        mat[ii[m], fi[f]] += w
    norms = np.linalg.norm(mat, axis=1)
    norms[norms == 0] = 1
    mat = mat / norms[:, None]
    scores = mat @ mat.T
    out = {}
    for a, seed in enumerate(ids):
        cand = [(round(scores[a, b], 9), ids[b], scores[a, b]) for b in range(len(ids)) if b != a]
        cand.sort(key=lambda c: (-c[0], c[1]))
        out[seed] = [(c[1], c[2]) for c in cand[: min(n, len(ids) - 1)]]
    return out


def check(spark, vectors, movies, feature, n, budget):
    got = R.cosine_top_n(vectors, movies, "movie_id", feature, n, dense_budget_bytes=budget).toPandas()
    ids = sorted(r[0] for r in movies.select("movie_id").collect())
    want = brute_force(vectors.toPandas(), ids, feature, n)
    assert len(got) == sum(len(v) for v in want.values())
    for seed, grp in got.groupby("seed_id"):
        grp = grp.sort_values("rank")
        assert list(grp["movie_id"]) == [m for m, _ in want[seed]], seed
        assert np.allclose(grp["similarity"], [s for _, s in want[seed]], atol=1e-9)


@pytest.mark.parametrize("budget", [256 << 20, 200], ids=["one_block", "many_blocks"])
def test_genre_top_n_matches_brute_force(spark, budget):
    from tests.conftest import data_dir

    movies = Tables(spark, data_dir("sf0.001")).movies
    check(spark, films.genre_counts(movies), movies, "genre", 10, budget)


@pytest.mark.parametrize("budget", [256 << 20, 200], ids=["one_block", "many_blocks"])
def test_hybrid_top_n_matches_brute_force(spark, budget):
    from tests.conftest import data_dir

    t = Tables(spark, data_dir("sf0.001"))
    check(spark, films.hybrid_vectors(t.movies, t.movie_tags), t.movies, "feature", 10, budget)


def test_handmade_catalogue(spark):
    # a made-up four-film catalogue: genres 'A|B', 'A|B', 'B', 'C' and one film without genres
    movies = spark.createDataFrame(
        [(1, "Alpha", "A|B"), (2, "Alpha II", "A|B"), (3, "Beta", "B"), (4, "Gamma", "C"), (5, "Delta", None)],
        "movie_id long, title string, genres string",
    )
    out = R.cosine_top_n(films.genre_counts(movies), movies, "movie_id", "genre", 3).toPandas()
    seed1 = out[out.seed_id == 1].sort_values("rank")
    assert list(seed1.movie_id) == [2, 3, 4]
    assert np.allclose(seed1.similarity, [1.0, 0.7071067811865475, 0.0])
    seed5 = out[out.seed_id == 5].sort_values("rank")
    assert list(seed5.movie_id) == [1, 2, 3]
    assert np.allclose(seed5.similarity, 0.0)


def test_lists_of_chosen_items_equal_those_of_the_whole_catalogue(spark):
    from tests.conftest import data_dir

    t = Tables(spark, data_dir("sf0.001"))
    vectors = films.genre_counts(t.movies)
    everything = R.cosine_top_n(vectors, t.movies, "movie_id", "genre", 5)
    chosen = spark.createDataFrame([(1,), (7,), (7,), (-4,)], "movie_id long")
    got = R.cosine_top_n(vectors, t.movies, "movie_id", "genre", 5, seeds=chosen)
    want = everything.where("seed_id in (1, 7)")
    assert want.count() == 10 and sorted(got.collect()) == sorted(want.collect())


def test_memory_does_not_grow_with_all_features():
    """Made-up items of many rare features, scored in one block, against plain sums over common features."""
    import tracemalloc

    pick = np.random.default_rng(2)
    rows = pd.DataFrame({"sig": np.arange(2000), "feats": [np.unique(np.append(pick.integers(0, 30, 3), pick.integers(0, 30_000, 15))) for _ in range(2000)]})
    rows["weights"] = [pick.random(len(f)) + 0.1 for f in rows["feats"]]
    tracemalloc.start()
    got = R._best_of_block(5)(rows[:40], rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    unit = [dict(zip(f, w / np.linalg.norm(w))) for f, w in zip(rows["feats"], rows["weights"])]
    for seed, found in got.groupby("sig_a"):
        scores = [sum(w * other.get(f, 0) for f, w in unit[seed].items()) for other in unit]
        best = sorted(range(2000), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert list(found["sig_b"]) == best and np.allclose(found["score"], [scores[i] for i in best])
    assert got["sig_a"].nunique() == 40


def test_equal_vectors_are_found_once(spark):
    # a made-up catalogue in which films 1 and 3 have the same vector
    vectors = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 1.0), (3, "b", 2.0), (3, "a", 1.0)], "movie_id long, feature string, weight double")
    items, kept = R._signatures(vectors, "movie_id", "feature")
    assert sorted(map(tuple, items.collect())) == [(1, 1), (2, 2), (3, 1)]
    assert sorted((r.sig, list(r.feats)) for r in kept.collect()) == [(1, ["a", "b"]), (2, ["a"])]
    # the search reads this table several times, so it is stored and not joined anew each time
    assert "Join" not in items._jdf.queryExecution().executedPlan().toString()


def test_large_block_equals_plain_products():
    """Made-up items of few and of many features, so that seeds are scored by both ways."""
    pick = np.random.default_rng(4)
    n, width = 9000, 400
    chance = 1 / np.arange(1, width + 1)
    sizes = np.where(np.arange(n) % 3 == 0, 60, 4)
    rows = pd.DataFrame({"sig": pick.permutation(n), "feats": [np.sort(pick.choice(width, k, False, chance / chance.sum())) for k in sizes]})
    rows["weights"] = [pick.choice([1.0, 1.5], len(f)) for f in rows["feats"]]
    got = R._best_of_block(5)(rows[:60], rows)
    dense = np.zeros((n, width))
    for line, f, w in zip(dense, rows["feats"], rows["weights"]):
        line[f] = w / np.linalg.norm(w)
    for i in range(60):
        scores = dense @ dense[i]
        best = np.lexsort((rows["sig"], -np.round(scores, 9)))[:5]
        found = got[got["sig_a"] == rows["sig"][i]]
        assert list(found["sig_b"]) == list(rows["sig"][best]) and np.allclose(found["score"], scores[best])


def test_folded_vectors_bound_every_cosine():
    pick = np.random.default_rng(11)
    vectors = np.where(pick.random((60, 900)) < 0.05, pick.random((60, 900)), 0.0)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    row, place = np.nonzero(vectors)
    for columns in (16, 128, 2048):
        folded = R._folded(row, place, vectors[row, place], 60, columns)
        assert (folded @ folded.T >= vectors @ vectors.T - 1e-5).all()
    assert np.allclose(folded @ folded.T, vectors @ vectors.T, atol=1e-5)
