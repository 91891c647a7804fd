"""The regression with many levels against the dummy-coded one, and with more levels than that takes."""

import random

import pytest

from kvarn.operators.level_regression import fit_levels
from kvarn.operators.regression import MAX_LEVELS, fit
from kvarn.sources.tables import Tables


def test_equals_the_dummy_coded_fit(spark, sf):
    books = Tables(spark, sf).books
    dummy = fit(books, ["pub_year"], ["language"], "price")
    want = {term: (b, se, t, p) for term, b, se, t, p in dummy.t_tests()}
    model = fit_levels(books, ["pub_year"], "language", "price")
    got = {r.term: tuple(r)[1:] for r in model.coefficients().collect()}
    assert got.keys() == want.keys() and (model.df_error, model.n) == (dummy.df_error, dummy.n)
    for term, values in want.items():
        assert got[term] == pytest.approx(values, rel=1e-6, abs=1e-9), term
    key = books.where("price is not null").select("isbn", "pub_year", "language")
    fitted = {r.isbn: r.prediction for r in model.predict(key).collect()}
    for r in dummy.predict(key).collect():
        assert fitted[r.isbn] == (None if r.pub_year is None or r.language is None else pytest.approx(r.prediction))


def test_more_levels_than_fit_on_the_driver(spark):
    pick = random.Random(4)
    levels = MAX_LEVELS + 500
    rows = [(f"l{i:06}", float(x := pick.random()), 3 * x + i % 7) for i in range(levels) for _ in range(2)] + [(None, 1.0, 1.0), ("l000000", None, 1.0)]
    model = fit_levels(spark.createDataFrame(rows, "name string, x double, y double"), ["x"], "name", "y")
    terms = {r.term: r.estimate for r in model.coefficients().collect()}
    assert len(terms) == levels + 1 and terms["x"] == pytest.approx(3) and terms["Intercept"] == pytest.approx(0, abs=1e-9)
    assert all(terms[f"name=l{i:06}"] == pytest.approx(i % 7, abs=1e-9) for i in range(1, levels))


def test_no_rows_and_a_repeated_column(spark):
    schema = "name string, x double, z double, y double"
    assert fit_levels(spark.createDataFrame([], schema), ["x"], "name", "y").coefficients().count() == 0
    rows = [(n, float(x), 2.0 * x, 5.0 * x + len(n) + (x % 3 == 0)) for n in ("a", "bb") for x in range(9)]
    model = fit_levels(spark.createDataFrame(rows, schema), ["x", "z"], "name", "y")
    assert model.df_error == 18 - 2 - 1
    assert model.slopes[0] + 2 * model.slopes[1] == pytest.approx(fit_levels(spark.createDataFrame(rows, schema), ["x"], "name", "y").slopes[0])
