"""Least squares against hand-checked values and numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvarn.operators import regression as R
from kvarn.operators.stats import betainc, f_upper, t_quantile, t_two_sided
from kvarn.sources.tables import Tables


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")


def test_small_case(five):
    m = R.fit(five, ["x"], [], "y")
    assert np.allclose(m.coef, [2.2, 0.6])
    tt = m.t_tests()
    assert np.allclose([r[2] for r in tt], [0.938083, 0.282843], atol=1e-6)
    assert np.allclose([r[3] for r in tt], [2.345208, 2.121320], atol=1e-6)
    assert np.allclose([r[4] for r in tt], [0.100743, 0.124027], atol=1e-6)
    ci = m.intervals(0.05)
    assert np.allclose([ci[0][1], ci[0][2], ci[1][1], ci[1][2]], [-0.785399, 5.185399, -0.300132, 1.500132], atol=1e-6)
    assert m.sse == pytest.approx(2.4) and m.sst == pytest.approx(6.0) and m.ssr == pytest.approx(3.6)
    assert m.mse == pytest.approx(0.8) and m.rmse() == pytest.approx(0.894427, abs=1e-6)
    assert m.r2() == pytest.approx(0.6) and m.adj_r2() == pytest.approx(0.466667, abs=1e-6)
    f, p = m.f_test()
    assert f == pytest.approx(4.5) and p == pytest.approx(0.124027, abs=1e-6)
    assert m.rank == 2


def test_without_intercept(five):
    m = R.fit(five, ["x"], [], "y", intercept=False)
    assert m.r2() == pytest.approx(-0.133333, abs=1e-6)


def test_distribution_tails():
    assert t_quantile(0.975, 3) == pytest.approx(3.182446, abs=1e-6)
    assert t_two_sided(2.0, 10) == pytest.approx(0.0733880, abs=1e-6)
    assert f_upper(4.5, 1, 3) == pytest.approx(0.124027, abs=1e-6)
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-10)


def test_books_match_numpy(spark, sf):
    books = Tables(spark, sf).books
    m = R.fit(books, ["pub_year"], ["language"], "price")
    pdf = books.toPandas().dropna(subset=["price", "pub_year", "language"])
    levels = sorted(pdf["language"].unique())
    X = np.column_stack([np.ones(len(pdf)), pdf["pub_year"].astype(float)] +
                        [(pdf["language"] == lv).astype(float) for lv in levels[1:]])
    y = pdf["price"].astype(float).to_numpy()
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert m.terms == ["Intercept", "pub_year"] + [f"language={lv}" for lv in levels[1:]]
    assert np.allclose(m.coef, coef, rtol=1e-7, atol=1e-7)
    assert m.sse == pytest.approx(float(((y - X @ coef) ** 2).sum()), rel=1e-9)
    cov = m.mse * np.linalg.inv(X.T @ X)
    assert np.allclose(m.covariance(), cov, rtol=1e-6, atol=1e-9)


def test_singular_design_is_minimum_norm(spark):
    rows = [(float(i), float(2 * i), float(3 * i + (i % 3))) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    m = R.fit(df, ["a", "b"], [], "y")
    X = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    assert m.rank == 2
    assert np.allclose(m.coef, np.linalg.pinv(X.T @ X) @ X.T @ y, atol=1e-6)


def test_unseen_level_fails(spark):
    fit_rows = spark.createDataFrame([(1.0, "a", 1.0), (2.0, "b", 3.0), (3.0, "a", 2.0), (4.0, "b", 5.0)],
                                     "x double, g string, y double")
    m = R.fit(fit_rows, ["x"], ["g"], "y")
    score = spark.createDataFrame([(5.0, "c")], "x double, g string")
    with pytest.raises(Exception, match="unseen level"):
        m.predict(score).collect()


def test_pearson_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 1.0), (3.0, 5.0, 1.0), (4.0, 4.0, 1.0), (5.0, 5.0, None)],
                               "x double, y double, c double")
    rows = {(a, b): (n, r, p) for a, b, n, r, p in R.pearson(df, ["x", "y", "c"])}
    assert rows[("x", "y")][1] == pytest.approx(0.774597, abs=1e-6)
    assert rows[("x", "y")][2] == pytest.approx(0.124027, abs=1e-6)
    assert rows[("x", "c")][0] == 4 and rows[("x", "c")][1] is None
    assert rows[("x", "x")][1] == 1.0 and rows[("x", "x")][2] is None


def test_design_correlations_match_numpy(spark, sf):
    from kvarn.plans import analysis

    rows = analysis.pearson_design(spark, sf).collect()
    books = Tables(spark, sf).books.toPandas().dropna(subset=["price", "pub_year", "language"])
    levels = sorted(books["language"].unique())
    cols = {"pub_year": books["pub_year"].astype(float).to_numpy()}
    for lv in levels[1:]:
        cols[f"language={lv}"] = (books["language"] == lv).astype(float).to_numpy()
    for r in rows:
        a, b = r["term_a"], r["term_b"]
        if a == b:
            assert r["r"] == 1.0 and r["p_value"] is None
        elif "Intercept" in (a, b):
            assert r["r"] is None
        else:
            want = np.corrcoef(cols[a], cols[b])[0, 1]
            assert r["r"] == pytest.approx(want, abs=1e-9)


def test_held_out_books_and_residuals_match_numpy(spark):
    from kvarn.plans import analysis
    from tests.conftest import data_dir

    folder = data_dir("sf0.1")
    books = Tables(spark, folder).books.toPandas()
    books = books[books["language"].notna() & books["pub_year"].notna()]
    used = books[books["price"].notna()]

    def design(rows, levels):
        return np.column_stack([np.ones(len(rows)), rows["pub_year"].astype(float), *[(rows["language"] == lv).astype(float) for lv in levels[1:]]])

    def predicted(fitted, rows):
        levels = sorted(fitted["language"].unique())
        coef, *_ = np.linalg.lstsq(design(fitted, levels), fitted["price"].astype(float).to_numpy(), rcond=None)
        return design(rows, levels) @ coef

    later = books[books["pub_year"] > 2015]
    for got, isbns, want in (
            (analysis.ols_holdout_predict(spark, folder), later["isbn"], predicted(used[used["pub_year"] <= 2015], later)),
            (analysis.ols_residuals(spark, folder), used["isbn"], used["price"].astype(float) - predicted(used, used))):
        found = sorted(map(tuple, got.collect()))
        wanted = sorted(zip(isbns, want))
        assert [f[0] for f in found] == [w[0] for w in wanted]
        assert np.allclose([f[1] for f in found], [w[1] for w in wanted], rtol=1e-6, atol=1e-5)
