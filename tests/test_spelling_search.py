"""Closest names against a comparison of all pairs, on made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from kvarn.operators.spelling_search import closest_names
from kvarn.plans import films


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_closest_names_equal_all_pairs(spark, edits):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abå 🙂") for _ in range(pick.randint(0, 12)))
    names, searches = [word() for _ in range(250)] + [None, ""], [word() for _ in range(120)] + [None, ""]
    searches += searches[:5]
    want = set()
    for s in {s for s in searches if s is not None}:
        found = {n: distance(s, n) for n in names if n is not None}
        best = min(found.values())
        want |= {(s, n, d) for n, d in found.items() if d == best <= edits}
    frame = lambda rows, column: spark.createDataFrame([(r,) for r in rows], f"{column} string")
    got = [tuple(r) for r in closest_names(frame(searches, "search"), frame(names, "name"), edits).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert closest_names(frame([], "search"), frame(names, "name")).isEmpty()


def test_films_of_equal_name_are_suggested_together(spark):
    movies = spark.createDataFrame([(1, "Lantern (1999)", None), (2, "LANTERN (2004)", None), (3, "Lanterns (2001)", None), (4, None, None)],
                                   "movie_id long, title string, genres string")
    searches = spark.createDataFrame([("latern",), ("lantern",), ("harbour",)], "search string")
    got = films.suggest_titles(movies, searches).collect()
    assert sorted((r.search, r.movie_id, r.distance) for r in got) == [("latern", 1, 1), ("latern", 2, 1)]


def test_stretches_of_names_are_not_broadcast(spark, sf):
    names = spark.read.parquet(f"{sf}/movies.parquet").select(F.col("title").alias("name"))
    found = closest_names(names.select(F.col("name").alias("search")), names)
    assert "BroadcastHashJoin [size" not in found._jdf.queryExecution().executedPlan().toString()
