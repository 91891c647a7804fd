"""Property checks on random rows (few examples: every example runs Spark jobs)."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from kvarn.operators.relational import running_total, with_position
from kvarn.operators.stats import exact_quantiles

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60)


@SETTINGS
@given(values)
def test_positions_are_a_permutation_in_order(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, v int")
    out = with_position(df, [F.col("v").asc_nulls_last(), F.col("id").asc()], partitions=3).collect()
    got = [r["id"] for r in sorted(out, key=lambda r: r["position"])]
    want = [i for i, _ in sorted(enumerate(xs), key=lambda p: (p[1] is None, p[1] if p[1] is not None else 0, p[0]))]
    assert got == want and sorted(r["position"] for r in out) == list(range(len(xs)))


@SETTINGS
@given(values)
def test_running_total_and_quantiles(spark, xs):
    present = [x for x in xs if x is not None]
    df = spark.createDataFrame([(x,) for x in xs], "v int")
    q = exact_quantiles(df, None, "v", [0.0, 0.25, 0.5, 0.9, 1.0]).first()
    if present:
        want = np.quantile(np.array(present, dtype=float), [0.0, 0.25, 0.5, 0.9, 1.0])
        assert np.allclose([q[f"q{i}"] for i in range(5)], want)
    counts = df.filter("v is not null").groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    cum = {r["v"]: r["cum"] for r in running_total(counts, "v", "c", partitions=3).collect()}
    for v in cum:
        assert cum[v] == sum(1 for x in present if x <= v)
