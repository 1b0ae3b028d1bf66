"""The small tables behind common charts, computed as aggregations.

A plot needs a few hundred numbers, never the raw rows: histograms are
counts per bin, box plots are quartiles and fence-bounded extremes, density
curves are kernel sums on a grid, scatter plots are 2-D bin counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.columns import join_on_keys, percent_label, q
from tabsight.functions.order import numbered, quantile_columns
from tabsight.session import stored

Z_95 = 1.959964
# Two-sided 95% normal critical value, as rounded in the interval reports.


def _const_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the single row of ``right`` to every row of ``left``."""
    return left.withColumn("_j", F.lit(0)).join(F.broadcast(right.withColumn("_j", F.lit(0))), "_j").drop("_j")


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins over the shared [min, max] of ``value``; empty bins kept.

    Bin b covers [lo + b w, lo + (b + 1) w); the last bin also holds max.
    density = n / (group count * w), null when max = min (all in bin 0).
    """
    base = df.select(*[q(b) for b in by], q(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    rng = base.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    tagged = _const_join(base, rng)
    b = F.when(F.col("w") > 0, F.least(F.floor((F.col("_x") - F.col("lo")) / F.col("w")), F.lit(bins - 1))) \
        .otherwise(F.lit(0)).cast("int")
    counts = tagged.groupBy(*[q(g) for g in by], b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    groups = base.groupBy(*[q(g) for g in by]).agg(F.count(F.lit(1)).alias("_gn"))
    grid = _const_join(groups, rng).select(*[q(g) for g in by], "_gn", "lo", "w",
                                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = join_on_keys(grid, counts, list(by) + ["bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(*[q(g) for g in by], "bin",
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
                      n.alias("n"), F.when(F.col("w") > 0, n / (F.col("_gn") * F.col("w"))).alias("density"))


def pair_density(df: DataFrame, x: str, y: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """2-D bin counts (occupied cells only) on equal-width axes, last bins closed."""
    base = df.select(*[q(b) for b in by], q(x).cast("double").alias("_x"), q(y).cast("double").alias("_y")) \
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    rng = base.agg(F.min("_x").alias("xlo"), F.max("_x").alias("xhi"), F.min("_y").alias("ylo"),
                   F.max("_y").alias("yhi"))
    tagged = _const_join(base, rng)

    def binof(v: str, lo: str, hi: str) -> Column:
        w = (F.col(hi) - F.col(lo)) / F.lit(bins)
        return F.when(w > 0, F.least(F.floor((F.col(v) - F.col(lo)) / w), F.lit(bins - 1))) \
            .otherwise(F.lit(0)).cast("int")
    return tagged.groupBy(*[q(b) for b in by], binof("_x", "xlo", "xhi").alias("bin_x"),
                          binof("_y", "ylo", "yhi").alias("bin_y")).agg(F.count(F.lit(1)).alias("n"))


def box_stats(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """n, quartiles, mean, whisker ends (last data inside the fences), outlier count."""
    base = df.where(q(value).isNotNull())
    quart = quantile_columns(base, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by)
    # Spark then knows how small they are, and sends them to the rows instead of the rows to them.
    quart = stored(quart, "quartiles")
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("_lo", F.col("q1") - F.lit(k) * iqr).withColumn("_hi", F.col("q3") + F.lit(k) * iqr)
    x = q(value).cast("double")
    joined = join_on_keys(base, fences.select(*by, "_lo", "_hi"), list(by))
    ext = joined.groupBy(*[q(b) for b in by]).agg(
        F.avg(x).alias("mean"),
        F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_lo"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_hi"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("n_outliers"))
    out = join_on_keys(quart, ext, list(by))
    return out.select(*by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "mean",
                      "whisker_lo", "whisker_hi", F.col("n_outliers").cast("bigint").alias("n_outliers"))


def kernel_density(df: DataFrame, value: str, by: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s * n^(-1/5) on a grid.

    The grid runs from min - 3h to max + 3h.  Each task adds its values to one array of grid points
    per group, and only these arrays are shuffled.  Groups with n < 2 or zero deviation give no rows.
    """
    base = df.select(*[q(b) for b in by], q(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    fit = base.groupBy(*[q(b) for b in by]).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"), F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi")).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    fit = fit.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))) \
        .withColumn("_a", F.col("_lo") - 3 * F.col("_h")) \
        .withColumn("_step", (F.col("_hi") - F.col("_lo") + 6 * F.col("_h")) / F.lit(points - 1)) \
        .withColumn("_g", F.monotonically_increasing_id())
    fit = stored(fit, "bandwidths")
    grid = np.arange(points)

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            for g, part in pdf.groupby("_g"):
                x, (h, a, step) = part["_x"].to_numpy(), part[["_h", "_a", "_step"]].iloc[0]
                u = (a + grid * step - x[:, None]) / h
                sums[g] = sums.get(g, 0) + np.exp(-0.5 * u * u).sum(axis=0)
        for g, k in sums.items():
            yield pd.DataFrame({"_g": g, "point": grid, "_k": k})

    values = join_on_keys(base, fit.select(*[q(b) for b in by], "_g", "_h", "_a", "_step"), list(by)).select("_g", "_x", "_h", "_a", "_step")
    summed = values.mapInPandas(partial, "_g long, point int, _k double").groupBy("_g", "point").agg(F.sum("_k").alias("_k"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return summed.join(fit, "_g").select(*[q(b) for b in by], "point", (F.col("_a") + F.col("point") * F.col("_step")).alias("x"),
                                         (F.col("_k") / norm).alias("density"))


def group_mean_interval(df: DataFrame, value: str | Column, by: Sequence[str | Column], z: float = Z_95) -> DataFrame:
    """n, mean, sample sd and a normal band mean -/+ z sd / sqrt(n) per group."""
    v = q(value) if isinstance(value, str) else value
    stats = df.where(v.isNotNull()).groupBy(*[q(b) if isinstance(b, str) else b for b in by]).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))
    sd = F.when(F.col("n") >= 2, F.col("sd"))
    half = F.lit(z) * sd / F.sqrt("n")
    keys = [c for c in stats.columns if c not in ("n", "mean", "sd")]
    return stats.select(*keys, F.col("n").cast("bigint").alias("n"), "mean", sd.alias("sd"),
                        (F.col("mean") - half).alias("lo"), (F.col("mean") + half).alias("hi"))


def group_trend_line(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares line y = intercept + slope x per group, with R squared.

    All three are null when x is constant in the group.
    """
    X, Y = q(x).cast("double"), q(y).cast("double")
    stats = df.where(q(x).isNotNull() & q(y).isNotNull()).groupBy(*[q(b) for b in by]).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(X, Y).alias("_cxy"), F.var_pop(X).alias("_vx"),
        F.var_pop(Y).alias("_vy"), F.avg(X).alias("_mx"), F.avg(Y).alias("_my"))
    ok = F.col("_vx") > 0
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(ok & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return stats.select(*by, F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
                        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"))


def distribution_by_target(df: DataFrame, predictors: Sequence[str], target: str, bins: int = 30) -> DataFrame:
    """Histogram and box-plot numbers of each predictor within each class of ``target``.

    The bins of a predictor are the same for all classes: ``bins`` equal widths from its smallest to
    its largest value.  Bin numbers of whole numbers are computed without rounding.  A class's
    counts are one array, filled in a single aggregation.
    """
    whole = all(df.schema[p].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint") for p in predictors)
    kind = "decimal(20,0)" if whole else "double"
    pairs = F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), q(p).cast(kind).alias("x")) for p in predictors]))
    long = df.select(q(target), pairs.alias("p")).select(q(target), "p.predictor", "p.x").where("x is not null")
    span = long.groupBy("predictor").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    above, width = F.col("x") - F.col("_lo"), F.col("_hi") - F.col("_lo")
    # The remainder of a division by the width settles which side of an edge a whole number lies on.
    place = F.expr(f"({bins} * (x - _lo)) div nullif(_hi - _lo, 0)") if whole else F.floor(F.try_divide(above * bins, width))
    by = ["predictor", target]
    # Without the hint Spark may send out the rows: it takes both sides for equally large.
    counted = join_on_keys(long, F.broadcast(span), ["predictor"]).withColumn("_bin", F.least(F.coalesce(place, F.lit(0)), F.lit(bins - 1)))
    counts = counted.groupBy(*[q(b) for b in by]).agg(
        F.min("x").cast("double").alias("min"), F.max("x").cast("double").alias("max"),
        (F.max(width).cast("double") / bins).alias("bin_width"),
        F.array(*[F.count_if(F.col("_bin") == i) for i in range(bins)]).alias("bin_counts"))
    return join_on_keys(box_stats(long, "x", by), counts, by).select(
        "predictor", q(target), "n", "mean", "min", "q1", "median", "q3", "max", "whisker_lo", "whisker_hi", "n_outliers",
        "bin_width", "bin_counts")


def bar_labels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Display text for a bar chart of each categorical column, tallest bar first.

    ``feature, level, position, count_label, percent_label``; shares are of all rows, also those
    without a level.  Equal counts are ordered by level.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), q(f).cast("string").alias("level")) for f in features]))
    counts = df.select(levels.alias("l")).groupBy("l.feature", "l.level").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "levels")
    rows = counts.groupBy("feature").agg(F.sum("n").alias("_all"))
    ranked = numbered(counts.where("level is not null").withColumn("_fewer", -F.col("n")), ["_fewer", "level"],
                      out="position", start=1, by=["feature"])
    return ranked.join(rows, "feature").select("feature", "level", F.col("position").cast("int").alias("position"),
                                               F.col("n").cast("string").alias("count_label"),
                                               percent_label(F.col("n"), F.col("_all")).alias("percent_label"))
