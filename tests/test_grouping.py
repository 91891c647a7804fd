"""Groups around centres against plain numpy distances."""

import numpy as np
import pytest

from kvarn.operators import grouping
from kvarn.operators.grouping import group_by_centres


def _matrix(rows):
    """Dense vectors of (id, feature, weight) rows, and the place of each id."""
    ids, names = ({v: i for i, v in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    dense = np.zeros((len(ids), len(names)))
    for i, name, weight in rows:
        dense[ids[i], names[name]] = weight
    return dense, ids


def _distances(dense, groups):
    """Of each row to each group's centre, in order of group number."""
    centres = np.array([dense[groups == g].mean(axis=0) for g in sorted(set(groups))])
    return np.sqrt(((dense[:, None, :] - centres[None]) ** 2).sum(axis=2))


def _check(dense, ids, got, start, groups):
    """Every group used, distances right, nobody nearer to another centre, and no looser than ``start``."""
    assert {r[0] for r in got} == set(ids) and len(got) == len(ids)
    number, told = np.zeros(len(ids), int), np.zeros(len(ids))
    for i, g, d in got:
        number[ids[i]], told[ids[i]] = g, d
    assert set(number) == set(range(1, groups + 1))
    far = _distances(dense, number)
    own = far[np.arange(len(ids)), number - 1]
    assert np.allclose(own, told, atol=1e-6) and (own - far.min(axis=1) <= 0.001).all()
    first = _distances(dense, start)
    places = np.searchsorted(sorted(set(start)), start)
    assert (own ** 2).sum() <= (first[np.arange(len(ids)), places] ** 2).sum() + 1e-9


def test_empty_groups_are_filled(spark):
    # three clumps and a start that puts all rows in one of four groups
    rows = [(i, f"f{i % 3}", 1.0) for i in range(30)] + [(i, "own", i / 100) for i in range(1, 30)]
    vectors = spark.createDataFrame(rows, "id long, feature string, weight double")
    start = vectors.select("id").distinct().selectExpr("id", "2 as group")
    dense, ids = _matrix(rows)
    _check(dense, ids, [tuple(r) for r in group_by_centres(vectors, start, 4).collect()], np.ones(30, int), 4)


def test_equal_and_unrelated_vectors(spark):
    rows = [(i, "same", 1.0) for i in range(5)] + [(9, "other", 1.0)]
    vectors = spark.createDataFrame(rows, "id long, feature string, weight double")
    start = spark.createDataFrame([(i, 1) for i in (0, 1, 2, 3, 9)] + [(4, 2)], "id long, group int")
    got = group_by_centres(vectors, start, 3).collect()
    assert sorted({r.group for r in got}) == [1, 2, 3] and len(got) == 6
    empty = group_by_centres(vectors.limit(0), start.limit(0), 0)
    assert empty.collect() == []


def test_rounds_store_nothing(spark, monkeypatch):
    # random points whose start says nothing about where they are
    points = np.random.default_rng(3).random((200, 2))
    rows = [(i, name, float(x)) for i, point in enumerate(points) for name, x in zip("xy", point)]
    vectors = spark.createDataFrame(rows, "id long, feature string, weight double")
    start = vectors.select("id").distinct().selectExpr("id", "cast(id % 4 as int) + 1 as group")
    stored, real = [], grouping.cut_lineage
    monkeypatch.setattr(grouping, "cut_lineage", lambda df: stored.append(1) or real(df))
    got = [tuple(r) for r in group_by_centres(vectors, start, 4).collect()]
    dense, ids = _matrix(rows)
    _check(dense, ids, got, np.arange(200) % 4, 4)
    assert len(stored) == 3
