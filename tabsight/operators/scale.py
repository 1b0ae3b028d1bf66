"""Feature scaling: min-max, division by the column norm, and z-scores.

One aggregation learns min, max, sum of squares, mean and deviation for
every column; the scaling itself is a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.columns import q


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, float]]:
    aggs = []
    for i, c in enumerate(columns):
        x = q(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.sum(x * x).alias(f"ss{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: {"min": row[f"lo{i}"], "max": row[f"hi{i}"], "ss": row[f"ss{i}"],
                "mean": row[f"m{i}"], "std": row[f"s{i}"]} for i, c in enumerate(columns)}


def scale_columns(df: DataFrame, columns: Sequence[str], names: dict[str, str] | None = None) -> DataFrame:
    """Add ``<name>_minmax``, ``<name>_l2`` and ``<name>_z`` for each column.

    minmax is null when max = min; z is null when the deviation is 0 or
    undefined; l2 divides by the column's Euclidean norm (not per row).
    """
    stats = fit_scalers(df, columns)
    out = df
    for c in columns:
        s = stats[c]
        base = (names or {}).get(c, c)
        x = q(c).cast("double")
        rng = None if s["min"] is None else s["max"] - s["min"]
        norm = None if s["ss"] is None else s["ss"] ** 0.5
        out = out.withColumns({
            f"{base}_minmax": (x - F.lit(s["min"])) / F.lit(rng) if rng else F.lit(None).cast("double"),
            f"{base}_l2": x / F.lit(norm) if norm else F.lit(None).cast("double"),
            f"{base}_z": (x - F.lit(s["mean"])) / F.lit(s["std"]) if s["std"] else F.lit(None).cast("double"),
        })
    return out


def zscore(df: DataFrame, column: str, mean: float | None = None, std: float | None = None,
           out: str | None = None) -> DataFrame:
    """(x - mean) / std with given or sample parameters (sample deviation, n - 1)."""
    if mean is None or std is None:
        row = df.agg(F.avg(q(column)).alias("m"), F.stddev_samp(q(column)).alias("s")).first()
        mean = row["m"] if mean is None else mean
        std = row["s"] if std is None else std
    value = (q(column) - F.lit(mean)) / F.lit(std) if std else F.lit(None).cast("double")
    return df.withColumn(out or f"{column}_z", value)
