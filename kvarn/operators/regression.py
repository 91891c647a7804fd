"""Ordinary least squares with inference, fitted from distributed moments.

Data passes run on Spark; only p x p algebra and distribution tails run on the
driver, so only O(p^2) numbers ever leave the executors:

one aggregate grouped by the categorical levels yields, per level
combination, the count and the means and population (co)variances of the
numeric terms and the target.  The centred cross-product matrix, X'y, the
total and the residual sums of squares are all assembled from those moments.

Centring keeps the cross products well conditioned; the intercept is mapped
back afterwards.  A singular design is solved with the
pseudo-inverse of the uncentred cross-product matrix, which gives the
minimum-norm coefficients.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvarn.operators.stats import f_upper, t_quantile, t_two_sided

INTERCEPT = "Intercept"
MAX_LEVELS = 10_000


@dataclass
class Design:
    """How raw columns become design terms: ``Intercept``, numeric columns, ``col=level`` dummies."""

    numeric: list[str]
    categorical: dict[str, list[str]]  # column -> levels kept (first level dropped)
    all_levels: dict[str, list[str]]   # column -> every level seen when fitting
    intercept: bool = True

    @property
    def terms(self) -> list[str]:
        names = [INTERCEPT] if self.intercept else []
        names += list(self.numeric)
        for c, levels in self.categorical.items():
            names += [f"{c}={lv}" for lv in levels]
        return names

    def columns(self) -> list[Column]:
        cols = [F.lit(1.0)] if self.intercept else []
        cols += [F.col(c).cast("double") for c in self.numeric]
        for c, levels in self.categorical.items():
            cols += [(F.col(c) == F.lit(lv)).cast("double") for lv in levels]
        return cols

    def check_levels(self, df: DataFrame) -> None:
        """Raise when ``df`` holds a level unseen at fitting time (one small distinct aggregate)."""
        for c, levels in self.all_levels.items():
            unseen = df.select(c).filter(F.col(c).isNotNull() & ~F.col(c).isin(levels)).distinct().limit(5).collect()
            if unseen:
                raise ValueError(f"unseen level of {c}: {', '.join(repr(r[0]) for r in unseen)}")

    def guarded(self, df: DataFrame) -> DataFrame:
        """Fail the job when a row carries a level unseen at fitting time."""
        self.check_levels(df)
        for c, levels in self.all_levels.items():
            known = F.col(c).isin(levels)
            df = df.withColumn(c, F.when(known | F.col(c).isNull(), F.col(c)).otherwise(
                F.raise_error(F.concat(F.lit(f"unseen level of {c}: "), F.col(c)))))
        return df


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null (or NaN) in ``columns``."""
    cond = F.lit(True)
    for c in columns:
        dtype = df.schema[c].dataType.typeName()
        ok = F.col(c).isNotNull()
        if dtype in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.filter(cond)


def make_design(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], intercept: bool = True) -> Design:
    """Sorted levels (binary order) of each categorical column, the first one dropped."""
    cats, seen = {}, {}
    for c in categorical:
        levels = [r[0] for r in df.select(c).distinct().orderBy(c).limit(MAX_LEVELS + 1).collect()]
        if len(levels) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels; level_regression.fit_levels takes any number")
        seen[c] = levels
        cats[c] = levels[1:] if intercept else levels
    return Design(list(numeric), cats, seen, intercept)


@dataclass
class OlsModel:
    terms: list[str]
    coef: list[float]
    xtx_pinv: list[list[float]]   # (X'X)^-1 of the uncentred design, pseudo-inverse if singular
    n: int
    p: int
    rank: int
    sse: float
    sst: float
    means: list[float]            # column means of the design terms
    corr_moments: list[list[float]]  # centred cross products of the design terms
    design: Design
    target: str

    # -- fitted quantities -------------------------------------------------
    @property
    def d(self) -> int:
        return self.p - (1 if self.design.intercept else 0)

    @property
    def df_error(self) -> int:
        return self.n - self.p

    @property
    def mse(self) -> float:
        if self.n <= self.p:
            raise ValueError("the mean squared error needs more rows than terms (n > p)")
        return self.sse / (self.n - self.p)

    @property
    def ssr(self) -> float:
        return self.sst - self.sse

    @property
    def msr(self) -> float | None:
        return self.ssr / self.d if self.d > 0 else None

    def r2(self) -> float | None:
        return None if abs(self.sst) < 1e-300 else 1.0 - self.sse / self.sst

    def adj_r2(self) -> float | None:
        r2 = self.r2()
        if r2 is None or self.n - self.p <= 0:
            return None
        return 1.0 - (1.0 - r2) * (self.n - 1) / (self.n - self.p)

    def rmse(self) -> float:
        return math.sqrt(self.mse)

    def f_test(self) -> tuple[float | None, float | None]:
        mse = self.mse
        if self.d == 0 or mse == 0:
            return None, None
        f = self.msr / mse
        return f, f_upper(f, self.d, self.n - self.p)

    def covariance(self) -> np.ndarray:
        return self.mse * np.array(self.xtx_pinv)

    def standard_errors(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.covariance()), 0.0, None))

    def t_tests(self) -> list[tuple[str, float, float, float | None, float | None]]:
        out = []
        for term, b, se in zip(self.terms, self.coef, self.standard_errors()):
            t = b / se if se > 0 else None
            p = float(t_two_sided(t, self.n - self.p)) if t is not None else None
            out.append((term, float(b), float(se), None if t is None else float(t), p))
        return out

    def intervals(self, alpha: float = 0.05) -> list[tuple[str, float, float]]:
        if not 0.0 < alpha < 1.0:
            raise ValueError("alpha must lie strictly between 0 and 1")
        if self.n <= self.p:
            raise ValueError("intervals need more rows than terms (n > p)")
        crit = t_quantile(1.0 - alpha / 2.0, self.n - self.p)
        return [(t, float(b - crit * se), float(b + crit * se))
                for t, b, se in zip(self.terms, self.coef, self.standard_errors())]

    # -- scoring -----------------------------------------------------------
    def prediction(self) -> Column:
        expr = F.lit(0.0)
        for c, b in zip(self.design.columns(), self.coef):
            expr = expr + c * F.lit(float(b))
        return expr

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return self.design.guarded(df).withColumn(name, self.prediction())

    def residuals(self, df: DataFrame, name: str = "residual") -> DataFrame:
        return df.withColumn(name, F.col(self.target).cast("double") - self.prediction())

    # -- persistence -------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> OlsModel:
        raw = json.loads(text)
        raw["design"] = Design(**raw["design"])
        return OlsModel(**raw)


def fit(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], target: str,
        intercept: bool = True, max_groups: int = MAX_LEVELS) -> OlsModel:
    """Least squares of ``target`` on the encoded design of the complete rows of ``df``.

    One aggregate pass groups the rows by their categorical levels and keeps,
    per group, the count, the means of the numeric terms and the target, and
    their population (co)variances (Spark's numerically stable merges).  Every
    cross product of the design, the total and the residual sums of squares
    follow exactly from these per-group moments, so the rows are read once and
    only O(groups x p^2) numbers reach the driver.
    """
    used = complete_cases(df, [*numeric, *categorical, target])
    k = len(numeric)
    xs = [F.col(c).cast("double") for c in numeric]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(xs[i], y).alias(f"cy{i}") for i in range(k)]
    rows = used.groupBy(*categorical).agg(*aggs).limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise ValueError(f"more than {max_groups} level combinations of {list(categorical)}; level_regression.fit_levels takes any number")

    def utf8(v: str) -> bytes:
        return v.encode("utf-8")

    seen = {c: sorted({r[c] for r in rows}, key=utf8) for c in categorical}
    cats = {c: (lv[1:] if intercept else lv) for c, lv in seen.items()}
    design = Design(list(numeric), cats, seen, intercept)
    terms = design.terms
    p = len(terms)
    num_at = (1 if intercept else 0)
    n = int(sum(r["n"] for r in rows))

    # per group: term means (intercept 1, numeric means, dummies 0/1) and within-group moments
    groups = []
    for r in rows:
        mu = [1.0] if intercept else []
        mu += [float(r[f"m{i}"]) for i in range(k)]
        for c, levels in cats.items():
            mu += [1.0 if r[c] == lv else 0.0 for lv in levels]
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = float(r[f"c{i}_{j}"] or 0.0)
        cy = np.array([float(r[f"cy{i}"] or 0.0) for i in range(k)])
        groups.append((int(r["n"]), np.array(mu), cov, cy, float(r["my"]), float(r["vy"] or 0.0)))

    if n:
        means = sum(g[0] * g[1] for g in groups) / n
        my = sum(g[0] * g[4] for g in groups) / n
    else:
        means, my = np.zeros(p), 0.0
    shift = means.copy() if intercept else np.zeros(p)
    if intercept:
        shift[0] = 0.0
    yshift = my if intercept else 0.0
    gc = np.zeros((p, p))
    gy = np.zeros(p)
    yy = 0.0
    block = slice(num_at, num_at + k)
    for ng, mu, cov, cy, mgy, vgy in groups:
        d = mu - shift
        gc += ng * np.outer(d, d)
        gc[block, block] += ng * cov
        gy += ng * d * (mgy - yshift)
        gy[block] += ng * cy
        yy += ng * (vgy + (mgy - my) ** 2)
    sst = float(yy)

    b_mat = np.eye(p)
    if intercept and p:
        b_mat[0, :] += shift
    b_inv = np.linalg.inv(b_mat) if p else b_mat
    # X'y of the centred terms: Xc'y = Xc'(y - yshift) + yshift Xc'1, and Xc'1 is the intercept column
    rhs = gy + (gc[:, 0] * yshift if intercept and p else 0.0)

    scale = np.sqrt(np.clip(np.diag(gc), 1e-300, None))
    scaled = gc / np.outer(scale, scale)
    sv = np.linalg.svd(scaled, compute_uv=False) if p else np.array([])
    tol = (sv.max() if sv.size else 0.0) * max(p, 1) * np.finfo(float).eps * 1e3
    rank = int((sv > tol).sum())
    if rank == p and p:
        c = np.linalg.solve(scaled, rhs / scale) / scale
        coef = b_inv @ c
        gc_inv = np.diag(1 / scale) @ np.linalg.inv(scaled) @ np.diag(1 / scale)
        pinv = b_inv @ gc_inv @ b_inv.T
    else:
        # minimum-norm solution in the original terms: pinv of the uncentred X'X
        g = b_mat.T @ gc @ b_mat
        pinv = np.linalg.pinv(g) if p else np.zeros((0, 0))
        coef = pinv @ (b_mat.T @ rhs) if p else np.zeros(0)

    # residual sum of squares from the same moments: within-group variance plus squared group mean
    sse = 0.0
    b_num = coef[block]
    for ng, mu, cov, cy, mgy, vgy in groups:
        mean_r = mgy - float(coef @ mu)
        var_r = vgy - 2.0 * float(b_num @ cy) + float(b_num @ cov @ b_num)
        sse += ng * (max(var_r, 0.0) + mean_r * mean_r)

    return OlsModel(terms=terms, coef=[float(b) for b in coef], xtx_pinv=pinv.tolist(), n=n, p=p, rank=rank,
                    sse=float(sse), sst=sst, means=means.tolist(), corr_moments=gc.tolist(), design=design,
                    target=target)


def design_long(df: DataFrame, design: Design, id_col: str) -> DataFrame:
    """One row per (row, term) with the term's value, zeros included."""
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), c.alias("value")) for t, c in zip(design.terms, design.columns())])
    return df.select(id_col, F.explode(pairs).alias("_p")).select(id_col, "_p.term", "_p.value")


def correlation_rows(names: Sequence[str], n: Sequence[Sequence[int]], sxx: np.ndarray) -> list[tuple]:
    """(a, b, n, r, p) for every ordered pair from centred cross products; r null when undefined."""
    rows = []
    k = len(names)
    for i in range(k):
        for j in range(k):
            nij = int(n[i][j])
            if i == j:
                rows.append((names[i], names[j], nij, 1.0, None))
                continue
            denom = sxx[i][i] * sxx[j][j]
            r = None
            if nij >= 3 and sxx[i][i] > 1e-12 and sxx[j][j] > 1e-12 and denom > 0:
                r = float(max(-1.0, min(1.0, sxx[i][j] / math.sqrt(denom))))
            p = None
            if r is not None:
                p = 0.0 if abs(r) >= 1.0 else float(t_two_sided(r * math.sqrt((nij - 2) / (1.0 - r * r)), nij - 2))
            rows.append((names[i], names[j], nij, r, p))
    return rows


def pearson(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Pairwise-complete Pearson r and two-sided p for every ordered pair, in one aggregate."""
    k = len(columns)
    aggs = []
    for i in range(k):
        for j in range(k):
            a, b = F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")
            aggs += [F.regr_count(a, b).alias(f"n{i}_{j}"), F.regr_sxy(a, b).alias(f"sxy{i}_{j}"),
                     F.regr_sxx(a, b).alias(f"sbb{i}_{j}"), F.regr_syy(a, b).alias(f"saa{i}_{j}")]
    row = df.agg(*aggs).first()
    rows = []
    for i in range(k):
        for j in range(k):
            nij = int(row[f"n{i}_{j}"] or 0)
            if i == j:
                rows.append((columns[i], columns[j], nij, 1.0, None))
                continue
            saa, sbb, sxy = row[f"saa{i}_{j}"], row[f"sbb{i}_{j}"], row[f"sxy{i}_{j}"]
            r = None
            if nij >= 3 and saa and sbb and saa > 0 and sbb > 0:
                r = float(max(-1.0, min(1.0, sxy / math.sqrt(saa * sbb))))
            p = None
            if r is not None:
                p = 0.0 if abs(r) >= 1.0 else float(t_two_sided(r * math.sqrt((nij - 2) / (1.0 - r * r)), nij - 2))
            rows.append((columns[i], columns[j], nij, r, p))
    return rows


def save_model(spark: SparkSession, model: OlsModel, path: str) -> None:
    """Store the fitted model (O(p^2) numbers) as a one-row table; no training rows are kept."""
    spark.createDataFrame([(model.to_json(),)], "model string").write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> OlsModel:
    return OlsModel.from_json(spark.read.parquet(path).first()["model"])
