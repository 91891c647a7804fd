"""Least squares with one category of any number of levels, such as a price by year and publisher.

With a dummy column per level the cross products would grow with the square of the
levels.  They needn't be formed: the slopes follow from how the rows vary within their levels,
and a level's own term from its means.  So one aggregate per level stays a distributed table, and
only sums over the numeric columns reach the driver.  Results equal those of the dummy-coded fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvarn.operators.regression import INTERCEPT, complete_cases
from kvarn.operators.stats import t_two_sided
from kvarn.session import cut_lineage


@dataclass(frozen=True)
class LevelModel:
    """``levels`` has each level's count and means; slopes and their covariance shape belong to the ``numeric`` columns."""

    levels: DataFrame
    category: str
    numeric: list[str]
    slopes: np.ndarray
    shape: np.ndarray
    n: int
    df_error: int
    sse: float

    def _own(self) -> Column:
        """The mean of a level's rows with the numeric columns at 0."""
        return F.col("_y") - sum((F.col(f"_m{i}") * float(b) for i, b in enumerate(self.slopes)), F.lit(0.0))

    def coefficients(self) -> DataFrame:
        """``term``, ``estimate``, ``std_error``, ``t`` and ``p_value``: intercept, numeric columns, then each level against the first.

        Levels are in binary order.  Errors are null without more rows than terms, and
        so are those of numeric columns that only repeat others or the levels.
        """
        if not self.n:
            return self.levels.sparkSession.createDataFrame([], "term string, estimate double, std_error double, t double, p_value double")
        variance = self.sse / self.df_error if self.df_error > 0 else float("nan")
        first = self.levels.orderBy(self.category).select(self.category, "_n", self._own().alias("own"), *[f"_m{i}" for i in range(len(self.numeric))]).first()
        away = [F.col(f"_m{i}") - F.when(F.col("_first"), 0.0).otherwise(float(m)) for i, m in enumerate(first[3:])]
        spread = sum((a * b * float(self.shape[i, j]) for i, a in enumerate(away) for j, b in enumerate(away)), F.lit(0.0))
        of_levels = self.levels.withColumn("_first", F.col(self.category) == F.lit(first[0])).select(
            F.when(F.col("_first"), INTERCEPT).otherwise(F.concat(F.lit(f"{self.category}="), F.col(self.category).cast("string"))).alias("term"),
            (self._own() - F.when(F.col("_first"), 0.0).otherwise(float(first.own))).alias("estimate"),
            F.sqrt(variance * (1 / F.col("_n") + F.when(F.col("_first"), 0.0).otherwise(1 / first._n) + spread)).alias("std_error"))
        errors = np.sqrt(variance * np.diag(self.shape))
        numeric = [(c, float(b), float(e)) for c, b, e in zip(self.numeric, self.slopes, errors)]
        terms = of_levels.unionByName(self.levels.sparkSession.createDataFrame(numeric, of_levels.schema)) if numeric else of_levels
        rest = self.df_error

        @F.pandas_udf("double")
        def p_value(t: pd.Series) -> pd.Series:
            return t.map(lambda x: None if pd.isna(x) else t_two_sided(x, rest))

        error = F.when((F.col("std_error") > 0) & ~F.isnan("std_error"), F.col("std_error"))
        return terms.select("term", "estimate", error.alias("std_error"), (F.col("estimate") / error).alias("t")).withColumn("p_value", p_value("t"))

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """``df`` with the fitted value of each row; null where the level wasn't in the fit or a numeric column is null."""
        own = self.levels.select(F.col(self.category).alias("_level"), self._own().alias("_own"))
        value = F.col("_own") + sum((F.col(c).cast("double") * float(b) for c, b in zip(self.numeric, self.slopes)), F.lit(0.0))
        return df.join(own, F.col(self.category) == F.col("_level"), "left").select(*[df[c] for c in df.columns], value.alias(name))


def fit_levels(df: DataFrame, numeric: Sequence[str], category: str, target: str) -> LevelModel:
    """Fit ``target`` on the ``numeric`` columns and a term for each level of ``category``, over the complete rows of ``df``.

    A level with a large share of the rows is summed up where they lie.
    """
    used = complete_cases(df, [*numeric, category, target])
    xs, y, k = [F.col(c).cast("double") for c in numeric], F.col(target).cast("double"), len(numeric)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    levels = cut_lineage(used.groupBy(category).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_y"), F.var_pop(y).alias("_v"), *[F.avg(x).alias(f"_m{i}") for i, x in enumerate(xs)],
        *[F.covar_pop(xs[i], xs[j]).alias(f"_c{i}_{j}") for i, j in pairs], *[F.covar_pop(x, y).alias(f"_d{i}") for i, x in enumerate(xs)]))
    within = lambda c: F.coalesce(F.sum(F.col("_n") * F.col(c)), F.lit(0.0))
    sums = levels.agg(F.count(F.lit(1)), F.coalesce(F.sum("_n"), F.lit(0)), within("_v"), *[within(f"_c{i}_{j}") for i, j in pairs],
                      *[within(f"_d{i}") for i in range(k)]).first()
    count, n, total = sums[:3]
    cross = np.zeros((k, k))
    for (i, j), value in zip(pairs, sums[3:]):
        cross[i, j] = cross[j, i] = value
    with_target = np.array(sums[3 + len(pairs):], float)
    # columns of very different size are brought to one before anything is inverted
    scale = np.sqrt(np.where(np.diag(cross) > 0, np.diag(cross), 1.0))
    shape = np.linalg.pinv(cross / np.outer(scale, scale), hermitian=True) / np.outer(scale, scale) if k else cross
    rank = int(np.linalg.matrix_rank(cross / np.outer(scale, scale), hermitian=True)) if k else 0
    slopes = shape @ with_target
    return LevelModel(levels, category, list(numeric), slopes, shape, n, n - count - rank, max(total - float(with_target @ slopes), 0.0))
