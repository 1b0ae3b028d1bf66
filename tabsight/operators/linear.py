"""Least squares from one distributed moment matrix, and its diagnostics.

``moment_matrix`` makes one pass over the rows: each task folds its Arrow
batches into a count, a mean vector and a centred cross-product matrix, and
the per-task pieces are merged with Chan's parallel update, which stays
accurate where raw sums of squares would cancel.  The driver then holds a
p x p matrix, and every refit -- dropping a term, a VIF regression, a step of
backward elimination -- is a sub-matrix solve with no further pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions import special
from tabsight.functions.columns import q

COLLINEAR_TOL = 1e-10


@dataclass
class Moments:
    """Count, means and centred cross-products of named columns."""
    names: list[str]
    n: int
    mean: np.ndarray
    m2: np.ndarray

    def index(self, cols: Sequence[str]) -> list[int]:
        return [self.names.index(c) for c in cols]

    def standardised(self) -> Moments:
        """The same with every column in units of its own deviation; constant columns stay zero."""
        spread = np.sqrt(np.diag(self.m2))
        spread = np.where(spread > 0, spread, 1.0)
        return Moments(self.names, self.n, self.mean / spread, self.m2 / np.outer(spread, spread))


def _partial_moments(columns: list[str]):
    p = len(columns)

    def fold(batches):
        n = 0
        mean = np.zeros(p)
        m2 = np.zeros((p, p))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            k = x.shape[0]
            if k == 0:
                continue
            mb = x.mean(axis=0)
            xc = x - mb
            mb2 = xc.T @ xc
            tot = n + k
            delta = mb - mean
            m2 = m2 + mb2 + np.outer(delta, delta) * (n * k / tot)
            mean = mean + delta * (k / tot)
            n = tot
        if n:
            yield pd.DataFrame({"n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()]})
    return fold


def merge_moments(parts: Sequence[tuple[int, np.ndarray, np.ndarray]], p: int) -> tuple[int, np.ndarray, np.ndarray]:
    n = 0
    mean = np.zeros(p)
    m2 = np.zeros((p, p))
    for k, mb, mb2 in parts:
        if not k:
            continue
        tot = n + k
        delta = mb - mean
        m2 = m2 + mb2 + np.outer(delta, delta) * (n * k / tot)
        mean = mean + delta * (k / tot)
        n = tot
    return n, mean, m2


def moment_matrix(df: DataFrame, columns: Sequence[str], group: str | None = None) -> Moments | dict:
    """Moments of complete rows of ``columns`` (rows with a null are skipped).

    With ``group``, returns {group value: Moments} computed in the same pass.
    """
    cols = list(columns)
    safe = [f"c{i}" for i in range(len(cols))]
    sel = [q(c).cast("double").alias(s) for c, s in zip(cols, safe)]
    base = df.select(*sel, *([q(group).alias("_grp")] if group else []))
    cond = F.lit(True)
    for s in safe:
        cond = cond & F.col(s).isNotNull() & ~F.isnan(s)
    base = base.where(cond)
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("mean", T.ArrayType(T.DoubleType())),
                           T.StructField("m2", T.ArrayType(T.DoubleType()))])
    p = len(cols)
    if group is None:
        parts = base.mapInPandas(_partial_moments(safe), schema).collect()
        n, mean, m2 = merge_moments([(r["n"], np.array(r["mean"]), np.array(r["m2"]).reshape(p, p))
                                     for r in parts], p)
        return Moments(cols, n, mean, m2)
    gschema = T.StructType(schema.fields + [T.StructField("_grp", base.schema["_grp"].dataType)])

    def per_group(batches):
        # running (n, mean, m2) per group: task memory grows with groups, not rows
        state: dict = {}
        for pdf in batches:
            for g, sub in pdf.groupby("_grp", dropna=False):
                x = sub[safe].to_numpy(dtype=float)
                mb = x.mean(axis=0)
                xc = x - mb
                prev = state.get(g, (0, np.zeros(p), np.zeros((p, p))))
                state[g] = merge_moments([prev, (x.shape[0], mb, xc.T @ xc)], p)
        for g, (n, mean, m2) in state.items():
            yield pd.DataFrame({"n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()], "_grp": [g]})
    parts = base.mapInPandas(per_group, gschema).collect()
    grouped: dict = {}
    for r in parts:
        grouped.setdefault(r["_grp"], []).append((r["n"], np.array(r["mean"]), np.array(r["m2"]).reshape(p, p)))
    return {g: Moments(cols, *merge_moments(v, p)) for g, v in grouped.items()}


@dataclass
class OLSFit:
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    n: int
    p: int
    rss: float
    tss: float
    collinear: bool

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def df_resid(self) -> int:
        return self.n - self.p

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / (self.n - self.p)

    @property
    def rmse(self) -> float:
        return float(np.sqrt(self.rss / self.df_resid)) if self.df_resid > 0 else float("nan")


def _rank_deficient(cxx: np.ndarray) -> bool:
    if cxx.size == 0:
        return False
    d = np.sqrt(np.clip(np.diag(cxx), 0, None))
    if np.any(d == 0):
        return True
    corr = cxx / np.outer(d, d)
    ev = np.linalg.eigvalsh(corr)
    return bool(ev.min() < COLLINEAR_TOL * max(1.0, ev.max()))


def ols_from_moments(m: Moments, target: str, features: Sequence[str], intercept: bool = True) -> OLSFit:
    """Least squares of ``target`` on ``features`` plus a constant, from moments."""
    xi = m.index(features)
    yi = m.index([target])[0]
    cxx = m.m2[np.ix_(xi, xi)]
    cxy = m.m2[xi, yi]
    tss = float(m.m2[yi, yi])
    collinear = _rank_deficient(cxx)
    beta = np.linalg.lstsq(cxx, cxy, rcond=None)[0] if len(xi) else np.zeros(0)
    rss = max(tss - float(beta @ cxy), 0.0) if len(xi) else tss
    k = len(xi) + (1 if intercept else 0)
    b0 = float(m.mean[yi] - m.mean[xi] @ beta)
    coef = np.concatenate([[b0], beta])
    se = np.full(k, np.nan)
    if not collinear and m.n > k:
        s2 = rss / (m.n - k)
        inv = np.linalg.inv(cxx) if len(xi) else np.zeros((0, 0))
        xbar = m.mean[xi]
        var_b = s2 * np.diag(inv)
        var_0 = s2 * (1.0 / m.n + xbar @ inv @ xbar)
        se = np.sqrt(np.concatenate([[var_0], var_b]))
    return OLSFit(["const"] + list(features), coef, se, m.n, k, rss, tss, collinear)


def ols_table(fit: OLSFit) -> pd.DataFrame:
    """One row per term: coef, std_err, t, p_value, ci_lo, ci_hi and model statistics."""
    dfr = fit.df_resid
    t = fit.coef / fit.std_err
    p = special.t_two_sided(t, np.full(t.shape, dfr)) if dfr > 0 else np.full(t.shape, np.nan)
    tq = float(special.t_ppf([0.975], [dfr])[0]) if dfr > 0 else float("nan")
    k = fit.p - 1
    f_stat = ((fit.tss - fit.rss) / k) / (fit.rss / dfr) if k > 0 and dfr > 0 and fit.rss > 0 else float("nan")
    f_p = float(special.f_sf([f_stat], [k], [dfr])[0]) if np.isfinite(f_stat) else float("nan")
    rows = []
    for i, term in enumerate(fit.terms):
        se = fit.std_err[i]
        ok = np.isfinite(se)
        rows.append({"term": term, "coef": float(fit.coef[i]), "std_err": float(se) if ok else None,
                     "t": float(t[i]) if ok else None, "p_value": float(p[i]) if ok else None,
                     "ci_lo": float(fit.coef[i] - tq * se) if ok else None,
                     "ci_hi": float(fit.coef[i] + tq * se) if ok else None,
                     "n": int(fit.n), "r2": fit.r2, "adj_r2": fit.adj_r2,
                     "f_stat": None if not np.isfinite(f_stat) else float(f_stat),
                     "f_p_value": None if not np.isfinite(f_p) else f_p})
    return pd.DataFrame(rows)


OLS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType()),
    T.StructField("std_err", T.DoubleType()), T.StructField("t", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("ci_lo", T.DoubleType()),
    T.StructField("ci_hi", T.DoubleType()), T.StructField("n", T.LongType()), T.StructField("r2", T.DoubleType()),
    T.StructField("adj_r2", T.DoubleType()), T.StructField("f_stat", T.DoubleType()),
    T.StructField("f_p_value", T.DoubleType())])


def vif_from_moments(m: Moments, features: Sequence[str]) -> list[tuple[str, float | None]]:
    """1 / (1 - R2_j) of each feature on the others; inf when R2_j is 1, null when constant."""
    out = []
    for j in features:
        others = [c for c in features if c != j]
        jj = m.m2[m.index([j])[0], m.index([j])[0]]
        if jj <= 0:
            out.append((j, None))
            continue
        fit = ols_from_moments(m, j, others)
        r2 = 1.0 - fit.rss / jj
        out.append((j, float("inf") if 1.0 - r2 <= 1e-12 else float(1.0 / (1.0 - r2))))
    return out


def drop_effect(m: Moments, target: str, features: Sequence[str]) -> list[tuple[str, int, float, float]]:
    """(dropped, p, adj_r2, rmse) for the full model and each single-term drop."""
    rows = []
    full = ols_from_moments(m, target, features)
    rows.append(("none", full.p, full.adj_r2, full.rmse))
    for c in features:
        fit = ols_from_moments(m, target, [f for f in features if f != c])
        rows.append((c, fit.p, fit.adj_r2, fit.rmse))
    return rows


def backward_elimination(m: Moments, target: str, features: Sequence[str], threshold: float = 0.05
                         ) -> tuple[list[tuple[int, str, float]], list[str]]:
    """Drop the largest-p term while it exceeds ``threshold``; the constant stays.

    Returns the drops (step, term, p_value) and the surviving features.
    """
    keep = list(features)
    steps = []
    while keep:
        fit = ols_from_moments(m, target, keep)
        table = ols_table(fit)
        cand = table[table["term"] != "const"].dropna(subset=["p_value"])
        if cand.empty:
            break
        worst = cand.sort_values(["p_value", "term"], ascending=[False, True]).iloc[0]
        if worst["p_value"] <= threshold:
            break
        steps.append((len(steps) + 1, worst["term"], float(worst["p_value"])))
        keep.remove(worst["term"])
    return steps, keep


def fitted_column(fit: OLSFit) -> Column:
    """intercept + sum(coef * feature) as a column expression."""
    expr = F.lit(float(fit.coef[0]))
    for term, b in zip(fit.terms[1:], fit.coef[1:]):
        expr = expr + F.lit(float(b)) * q(term).cast("double")
    return expr


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & q(c).isNotNull()
    return df.where(cond)


def residual_trend(df: DataFrame, x: str, resid: str, points: int = 50, frac: float = 0.3) -> DataFrame:
    """Smoothed residual trend: a tricube-weighted local line at each point of a
    fixed grid over ``x`` (a LOWESS-style curve without robustness passes).

    Each row contributes only to grid points within the bandwidth
    (``frac`` of the x range), and the weighted sums are aggregated per grid
    point, so the curve costs one pass and a shuffle of points x tasks rows.
    """
    rng = df.agg(F.min(q(x)).alias("lo"), F.max(q(x)).alias("hi")).first()
    lo, hi = float(rng["lo"]), float(rng["hi"])
    step = (hi - lo) / (points - 1) if points > 1 and hi > lo else 0.0
    h = max(frac * (hi - lo), 1e-12)
    reach = int(np.ceil(h / step)) if step > 0 else 0
    base = df.select(q(x).cast("double").alias("_x"), q(resid).cast("double").alias("_r")) \
        .where(F.col("_x").isNotNull() & F.col("_r").isNotNull())
    centre = F.round((F.col("_x") - F.lit(lo)) / F.lit(step if step > 0 else 1.0)).cast("int")
    grid = base.select("*", F.explode(F.sequence(F.greatest(F.lit(0), centre - reach),
                                                 F.least(F.lit(points - 1), centre + reach))).alias("point"))
    gx = F.lit(lo) + F.col("point") * F.lit(step)
    u = F.abs(F.col("_x") - gx) / F.lit(h)
    w = F.when(u < 1, F.pow(1 - F.pow(u, 3), 3)).otherwise(F.lit(0.0))
    dx = F.col("_x") - gx
    sums = grid.withColumn("_w", w).where(F.col("_w") > 0).groupBy("point").agg(
        F.sum("_w").alias("sw"), F.sum(F.col("_w") * dx).alias("sx"), F.sum(F.col("_w") * dx * dx).alias("sxx"),
        F.sum(F.col("_w") * F.col("_r")).alias("sy"), F.sum(F.col("_w") * dx * F.col("_r")).alias("sxy"))
    det = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    level = F.when(F.abs(det) > 1e-12, (F.col("sxx") * F.col("sy") - F.col("sx") * F.col("sxy")) / det) \
        .otherwise(F.col("sy") / F.col("sw"))
    return sums.select(F.col("point").cast("int").alias("point"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                       level.alias("trend"))
