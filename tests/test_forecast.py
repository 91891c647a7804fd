"""The rating forecast on made-up ratings whose structure is known, and its laws on the real tables."""

import datetime as dt
import math

import numpy as np
import pytest
from kvarn.plans import films

RATINGS = "user_id long, movie_id long, rating double, rated_at timestamp"


def made_up(seed=0, users=120, catalogue=60):
    """Ratings with good and bad films, generous users and one taste, in random order of time."""
    pick = np.random.default_rng(seed)
    film, user = pick.normal(0, 0.5, catalogue), pick.normal(0, 0.4, users)
    likes, has = pick.choice([-1, 1], users), pick.choice([-1, 1], catalogue)
    rows = [(u, m, float(3 + film[m] + user[u] + 0.8 * likes[u] * has[m] + pick.normal(0, 0.3))) for u in range(users) for m in range(catalogue) if pick.random() < 0.6]
    pick.shuffle(rows)
    start = dt.datetime(2025, 1, 1)
    return [(int(u), int(m), float(r), start + dt.timedelta(minutes=i)) for i, (u, m, r) in enumerate(rows)]


def error(rows):
    return math.sqrt(sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows))


def test_forecast_of_the_ratings_table(spark, sf):
    found = films.rating_forecast(spark, sf).collect()
    known = films.known_ratings(spark, sf).collect()
    early, late = ([r for r in known if (r.rated_at < dt.datetime(2026, 1, 1)) == is_early] for is_early in (True, False))
    assert sorted((r.user_id, r.movie_id, r.rating) for r in found) == sorted((r.user_id, r.movie_id, r.rating) for r in late)
    assert all(0.5 <= r.prediction <= 5 for r in found)
    sums = {}
    for r in early:
        n, s = sums.get(r.movie_id, (0, 0.0))
        sums[r.movie_id] = n + 1, s + r.rating
    mean = sum(r.rating for r in early) / len(early)
    by_film = math.sqrt(sum((r.rating - (sums[r.movie_id][1] / sums[r.movie_id][0] if r.movie_id in sums else mean)) ** 2 for r in late) / len(late))
    assert error(found) <= 1.02 * by_film
    assert len({r.prediction for r in found if r.movie_id == 1}) > 1


def test_forecast_ignores_the_scored_ratings(spark, tmp_path):
    rows = made_up(seed=1, users=30, catalogue=20)
    cut = rows[len(rows) * 4 // 5][3]
    guesses = []
    for changed in (False, True):
        folder = f"{tmp_path}/{changed}"
        table = [(u, m, (5.0 if changed else 1.0) if at >= cut else round(2 * min(max(r, 0.5), 5)) / 2, at) for u, m, r, at in rows]
        spark.createDataFrame(table, RATINGS.replace("timestamp", "timestamp_ntz")).write.parquet(f"{folder}/movie_ratings.parquet")
        guesses.append({(r.user_id, r.movie_id): r.prediction for r in films.rating_forecast(spark, folder, cut).collect()})
    assert guesses[0].keys() == guesses[1].keys()
    assert all(guesses[0][k] == pytest.approx(guesses[1][k], abs=1e-9) for k in guesses[0])
