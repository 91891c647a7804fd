"""Profiling edge cases from hand-computed values."""

import pytest
from pyspark.sql import functions as F
from kvarn.operators.stats import exact_quantiles


def values(spark, xs, name="v"):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], f"{name} double")




def test_quantiles(spark):
    df = values(spark, [1, 2, 3, 10])
    row = exact_quantiles(df, None, "v", [0.25, 0.5, 0.9]).first()
    assert (row["q0"], row["q1"]) == (1.75, 2.5) and row["q2"] == pytest.approx(7.9)


def test_histogram_counts_sum_to_non_null(spark, sf):
    from kvarn.plans import analysis

    h = analysis.rating_histogram(spark, sf).agg(F.sum("n")).first()[0]
    from kvarn.sources.tables import Tables

    assert h == Tables(spark, sf).movie_ratings.filter(F.col("rating").isNotNull()).count()


def test_quantiles_of_a_group_spread_over_tasks(spark):
    # one group has most rows, and a group without a name has some
    rows = [("hot" if i % 5 else None, float((i * 7919) % 1009)) for i in range(4000)] + [("one", 3.0), ("none", None)]
    table = spark.createDataFrame(rows, "name string, v double")
    levels = [0.0, 0.25, 0.5, 0.9, 1.0]
    spread, whole = (sorted(map(tuple, exact_quantiles(table, "name", "v", levels, large=large).collect()), key=repr) for large in (True, False))
    assert spread == whole and len(whole) == 3
    hot = sorted(v for n, v in rows if n == "hot")
    at = 0.9 * (len(hot) - 1)
    want = hot[int(at)] + (at - int(at)) * (hot[int(at) + 1] - hot[int(at)])
    assert abs(next(r for r in spread if r[0] == "hot")[5] - want) < 1e-9
