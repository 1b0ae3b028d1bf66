"""Pearson correlations on pairwise-complete rows, as long tables.

Every pair's moments come from one pass over the table: each task folds its
Arrow batches into pairwise-complete moments with NumPy matrix products on
presence masks, and the executors merge them into one set of p x p arrays.  The result
has one row per pair and never needs the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions.columns import q


def _merge(a: dict, b: dict) -> dict:
    """Chan's parallel update of pairwise moments, element by element."""
    n = a["n"] + b["n"]
    with np.errstate(divide="ignore", invalid="ignore"):
        f = np.where(n > 0, a["n"] * b["n"] / np.where(n > 0, n, 1), 0.0)
        w = np.where(n > 0, b["n"] / np.where(n > 0, n, 1), 0.0)
    da, db = b["ma"] - a["ma"], b["mb"] - a["mb"]
    return {"n": n, "ma": a["ma"] + da * w, "mb": a["mb"] + db * w,
            "m2a": a["m2a"] + b["m2a"] + da * da * f, "m2b": a["m2b"] + b["m2b"] + db * db * f,
            "cab": a["cab"] + b["cab"] + da * db * f,
            "lo": np.minimum(a["lo"], b["lo"]), "hi": np.maximum(a["hi"], b["hi"])}


def _batch_moments(x: np.ndarray) -> dict:
    """Pairwise-complete moments of one batch: entry [a, b] uses rows where both are present."""
    present = ~np.isnan(x)
    shift = np.where(present.any(axis=0), np.nanmean(np.where(present, x, np.nan), axis=0), 0.0) \
        if present.any() else np.zeros(x.shape[1])
    y = np.where(present, x - shift, 0.0)
    m = present.astype(float)
    n = m.T @ m
    sa = y.T @ m
    saa = (y * y).T @ m
    sab = y.T @ y
    with np.errstate(divide="ignore", invalid="ignore"):
        inv = np.where(n > 0, 1.0 / np.where(n > 0, n, 1), 0.0)
    sb, sbb = sa.T, saa.T
    # range of a over the rows where b is present: a constant column has none, whatever sums round to
    lo, hi = np.full_like(n, np.inf), np.full_like(n, -np.inf)
    for b in range(x.shape[1]):
        rows = x[present[:, b]]
        lo[:, b] = np.fmin.reduce(rows, axis=0, initial=np.inf)
        hi[:, b] = np.fmax.reduce(rows, axis=0, initial=-np.inf)
    return {"n": n, "ma": sa * inv + shift[:, None], "mb": sb * inv + shift[None, :],
            "m2a": saa - sa * sa * inv, "m2b": sbb - sb * sb * inv, "cab": sab - sa * sb * inv, "lo": lo, "hi": hi}


_KEYS = ("n", "ma", "mb", "m2a", "m2b", "cab", "lo", "hi")


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> dict:
    """Pairwise-complete counts, means, centred sums of squares and co-moments.

    Each task folds its Arrow batches with NumPy matrix products on presence
    masks into p x p arrays, sized by columns, not rows.
    """
    cols = list(columns)
    p = len(cols)
    safe = [f"c{i}" for i in range(p)]
    base = df.select(*[q(c).cast("double").alias(s) for c, s in zip(cols, safe)])
    schema = T.StructType([T.StructField(k, T.ArrayType(T.DoubleType())) for k in _KEYS])

    def fold(batches):
        state = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            part = _batch_moments(pdf[safe].to_numpy(dtype=float, na_value=np.nan))
            state = part if state is None else _merge(state, part)
        if state is not None:
            yield pd.DataFrame({k: [state[k].ravel().tolist()] for k in _KEYS})

    def combine(batches):
        state = None
        for pdf in batches:
            for row in pdf.to_dict("records"):
                part = {k: np.array(row[k]).reshape(p, p) for k in _KEYS}
                state = part if state is None else _merge(state, part)
        if state is not None:
            yield pd.DataFrame({k: [state[k].ravel().tolist()] for k in _KEYS})

    # the tasks' arrays are merged on the executors, so one set reaches the driver
    parts = base.mapInPandas(fold, schema).repartition(32).mapInPandas(combine, schema) \
        .repartition(1).mapInPandas(combine, schema).collect()
    return {k: np.array(parts[0][k]).reshape(p, p) if parts else np.zeros((p, p)) for k in _KEYS}


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """col_a, col_b, n_pairs, corr for the listed pairs, in one pass.

    corr is null when fewer than two complete rows remain or either column
    is constant over them; a column with itself gives exactly 1.
    """
    names = sorted({c for pair in pairs for c in pair})
    idx = {c: i for i, c in enumerate(names)}
    mom = pairwise_moments(df, names)
    rows = []
    for a, b in pairs:
        i, j = idx[a], idx[b]
        n = int(round(mom["n"][i, j]))
        va, vb, c = mom["m2a"][i, j], mom["m2b"][i, j], mom["cab"][i, j]
        value = None
        varied = mom["hi"][i, j] > mom["lo"][i, j] and mom["hi"][j, i] > mom["lo"][j, i]
        if n >= 2 and varied and va > 0 and vb > 0:
            value = 1.0 if a == b else float(max(-1.0, min(1.0, c / np.sqrt(va * vb))))
        rows.append((a, b, n, value))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n_pairs bigint, corr double")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every ordered pair of ``columns``, diagonal included, from len*(len+1)/2 moments."""
    upper = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    half = correlation_pairs(df, upper)
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(F.struct("col_a", "col_b"))).otherwise(
        F.array(F.struct("col_a", "col_b"),
                F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"))))
    return half.select(F.explode(both).alias("p"), "n_pairs", "corr") \
        .select("p.col_a", "p.col_b", "n_pairs", "corr")


def target_correlation(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Correlation of each column with ``target``, ranked descending, null last."""
    pairs = correlation_pairs(df, [(c, target) for c in columns])
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("col_a").asc())
    return pairs.select(F.col("col_a").alias("column_name"), "corr",
                        F.row_number().over(w).alias("rank"))


def strongest_pair(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The pair (col_a < col_b by name) with the largest signed correlation."""
    names = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    long = correlation_pairs(df, pairs).where(F.col("corr").isNotNull())
    return long.orderBy(F.col("corr").desc(), "col_a", "col_b").limit(1) \
        .select("col_a", "col_b", "corr")
