"""Statistics helpers: exact grouped quantiles on Spark, and distribution tails for the driver.

Quantiles first count each distinct value per group (a map-side partial
aggregate), so a group's work is bounded by its distinct values rather than its
rows; the linear-interpolation positions are then read off cumulative counts.
In large tables these are put together from ranges of a group, so that a hot one spreads.

The distribution functions are small scalar routines for the driver-side p x p
algebra of the regression: the regularised incomplete beta function (continued
fraction), Student t and F tails, and the Student quantile by bisection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvarn.session import cut_lineage


#: From this estimated size on, the values of one group may be too many for a task.
LARGE_BYTES = 4 << 30


def _estimated_bytes(df: DataFrame) -> int:
    """The optimizer's estimate, by which it chooses join strategies too; no data is read, and an unknown size is a huge one."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _ranks_across_tasks(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``counts`` with ``_cum`` and ``_n`` as windows over whole groups would give them, no group lying in one task.

    Rows are cut into ranges of (group, value).  Each range sums up its own part of a group, and what
    the group has in earlier ranges, one small row each, is added.
    """
    ranged = counts.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id())
    # stored, so that the ranges and their sums come from one partitioning
    ranged = cut_lineage(ranged)
    own = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", *keys).agg(F.sum("_c").alias("_s")).select(
        F.col("_part").alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before"), F.sum("_s").over(group).alias("_n"))
    same = [F.col("_part") == F.col("_p"), *[F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]]
    return ranged.withColumn("_own", F.sum("_c").over(own)).join(parts, same).select(
        *keys, value, "_c", (F.col("_own") + F.col("_before")).alias("_cum"), "_n")


def exact_quantiles(df: DataFrame, key: str | Sequence[str] | None, value: str, levels: Sequence[float],
                    names: Sequence[str] | None = None, large: bool | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``key`` (all rows when ``key`` is None).

    For sorted values x(0..n-1) and level q: h = q(n - 1), result
    x(floor h) + (h - floor h)(x(floor h + 1) - x(floor h)).  Nulls are ignored.
    Output: the key columns, ``n`` and one column per level (``names`` or q0, q1, ...).

    A group is sorted in one task unless the input is ``large`` (by default, if its estimated size is):
    then its values spread over many.  The results are the same.
    """
    keys = [] if key is None else ([key] if isinstance(key, str) else list(key))
    names = list(names) if names else [f"q{i}" for i in range(len(levels))]
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    if keys and (_estimated_bytes(df) >= LARGE_BYTES if large is None else large):
        counts = _ranks_across_tasks(counts, keys, value)
    elif keys:
        w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(value)
        counts = counts.withColumns({
            "_cum": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        })
    else:
        # one global group: a distributed running total instead of a single-partition window
        from kvarn.operators.relational import running_total

        total = counts.agg(F.sum("_c")).scalar()
        counts = running_total(counts, value, "_c", "_cum").withColumn("_n", total)
    aggs = [F.first("_n").alias("n")]
    for q, name in zip(levels, names):
        h = F.lit(float(q)) * (F.col("_n") - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("_n") - 1)
        counts = counts.withColumns({f"_h_{name}": h, f"_lo_{name}": lo, f"_hi_{name}": hi})
        aggs += [
            F.first(f"_h_{name}").alias(f"_h_{name}"),
            F.min(F.when(F.col("_cum") > F.col(f"_lo_{name}"), F.col(value))).alias(f"_xlo_{name}"),
            F.min(F.when(F.col("_cum") > F.col(f"_hi_{name}"), F.col(value))).alias(f"_xhi_{name}"),
        ]
    grouped = counts.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("n")]
    for name in names:
        xlo, xhi, h = F.col(f"_xlo_{name}").cast("double"), F.col(f"_xhi_{name}").cast("double"), F.col(f"_h_{name}")
        out.append((xlo + (h - F.floor(h)) * (xhi - xlo)).alias(name))
    return grouped.select(*out)


# ---------------------------------------------------------------------------
# Distribution tails (driver side, scalar)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1 / (1 + d1 / (1 + d2 / (1 + ...))) of the incomplete beta function.

    It is evaluated from its tail, with twice as many terms until the value stands.
    """
    def term(n: int) -> float:
        m = n // 2
        if n % 2:
            return -(a + m) * (a + b + m) * x / ((a + n - 1) * (a + n))
        return m * (b - m) * x / ((a + n - 1) * (a + n))

    value, terms = math.nan, 32
    while True:
        tail = 1.0
        for n in range(terms, 0, -1):
            tail = 1.0 + term(n) / tail
        if abs(1.0 / tail - value) <= 1e-15 * abs(value) or terms > 100_000:
            return 1.0 / tail
        value, terms = 1.0 / tail, terms * 2


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """Two-sided Student t probability P(|T| >= |t|), clipped to [0, 1]."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    p = betainc(df / 2.0, 0.5, df / (df + t * t))
    return min(max(p, 0.0), 1.0)


def f_upper(f: float, d1: float, d2: float) -> float:
    """Upper-tail probability of the F(d1, d2) distribution at f."""
    if math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return min(max(betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f)), 0.0), 1.0)


def t_quantile(p: float, df: float) -> float:
    """Student t quantile at probability p (0 < p < 1) by bisection on the tail."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie strictly between 0 and 1")
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    tail = 2.0 * (1.0 - p) if upper else 2.0 * p  # two-sided tail mass at |t|
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, df) > tail:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided(mid, df) > tail:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    q = (lo + hi) / 2.0
    return q if upper else -q
