"""Projections, filters, grouping, windows, top-k and key alignment.

Thin where Spark already has the operator, explicit where the natural
formulation would put a whole group in one task: group statistics attached
to rows are aggregated and joined back instead of computed by an unbounded
window, and per-group heads rely on Spark's window group limit, which trims
each partition to k rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.columns import join_on_keys, numeric_columns, q, string_columns
from tabsight.functions.order import numbered


# ----------------------------------------------------------- projections

def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    out = df.select(*[q(c) for c in keep]) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def split_label(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Features (every other column) and the label name, from one frame."""
    return df.drop(label), label


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: Iterable[str] = ()) -> DataFrame:
    cols = numeric_columns(df, exclude) if kind == "numeric" else string_columns(df, exclude)
    return df.select(*[q(c) for c in cols])


def drop_by_prefix(df: DataFrame, prefix: str, groups: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Drop a variable with its indicator columns.

    With ``groups`` (variable -> its indicator columns, as produced by the
    one-hot encoder) only the named columns go; the prefix rule alone may hit
    unrelated columns that share the prefix.
    """
    if groups is not None and prefix in groups:
        return df.drop(*groups[prefix])
    return df.drop(*[c for c in df.columns if c == prefix or c.startswith(prefix + "_")])


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    return df.where(condition)


def not_equal_keep_missing(c: Column, value) -> Column:
    """``c != value`` that keeps missing values, as pandas masks do."""
    return ~c.eqNullSafe(F.lit(value))


def rows_with_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns or df.columns)
    cond = F.lit(False)
    for c in cols:
        cond = cond | q(c).isNull()
    return df.where(cond)


def slice_rows(df: DataFrame, order_by: Sequence[str], start: int, stop: int) -> DataFrame:
    """Rows at positions [start, stop) in ``order_by`` order (stop excluded)."""
    return df.orderBy(*[q(c) for c in order_by]).offset(start).limit(max(0, stop - start))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast named columns; text that does not convert becomes null unless ``strict``."""
    return df.withColumns({c: q(c).cast(t) if strict else q(c).try_cast(t)
                           for c, t in types.items()})


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def level_order(df: DataFrame, column: str, order: str, out: str = "position") -> DataFrame:
    """The levels of a category numbered 1, 2, ... by first appearance.

    A Spark table has no row order, so ``order`` names the column, such as a time, whose smallest
    value tells when a level first appears.  Levels that appear at once are ordered by name.
    """
    first = df.where(q(column).isNotNull() & q(order).isNotNull()).groupBy(q(column)).agg(F.min(q(order)).alias("_first"))
    return numbered(first, ["_first", column], out=out, start=1).withColumn(out, q(out).cast("int")).drop("_first")


# -------------------------------------------------------------- grouping

def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                    drop_null_keys: bool = True) -> DataFrame:
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(q(k).isNotNull())
    return src.groupBy(*[q(k) for k in keys]).agg(*aggs)


def group_transform(df: DataFrame, keys: Sequence[str], value: str, out: str,
                    fn=F.avg) -> DataFrame:
    """Attach a group statistic to every row by aggregate-and-join.

    Rows with a null key get a null statistic.
    """
    stats = df.groupBy(*[q(k) for k in keys]).agg(fn(q(value)).alias(out))
    for k in keys:
        stats = stats.where(q(k).isNotNull())
    return join_on_keys(df, stats, keys, "left")


def head_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                   rank_col: str = "rn") -> DataFrame:
    """First ``n`` rows of each group in the given order, numbered from 1."""
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], n: int = 5, rank_col: str = "rn") -> DataFrame:
    """The first ``n`` rows in ``order``; a map-side top-k, then numbered."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def arg_extreme(df: DataFrame, key: str, value: Column) -> DataFrame:
    """The key with the largest and the smallest value, ties by the smallest key."""
    vals = df.select(q(key).alias("_k"), value.alias("_v")).where(F.col("_v").isNotNull())
    out = vals.agg(F.min_by("_k", F.struct(-F.col("_v"), F.col("_k"))).alias("max_k"),
                   F.max("_v").alias("max_v"),
                   F.min_by("_k", F.struct(F.col("_v"), F.col("_k"))).alias("min_k"),
                   F.min("_v").alias("min_v"))
    return out.select(F.explode(F.array(
        F.struct(F.lit("max").alias("which"), F.col("max_k").alias(key), F.col("max_v").alias("value")),
        F.struct(F.lit("min").alias("which"), F.col("min_k").alias(key), F.col("min_v").alias("value")),
    )).alias("e")).select("e.*")


def max_group_total(df: DataFrame, outer: str, inner: str, value: str) -> DataFrame:
    """Sum by (outer, inner); per outer the inner with the largest sum (ties: smallest)."""
    sums = df.groupBy(q(outer), q(inner)).agg(F.sum(q(value)).alias("_s"))
    return sums.groupBy(q(outer)).agg(
        F.min_by(q(inner), F.struct(-F.col("_s"), q(inner))).alias(f"top_{inner}"),
        F.max("_s").alias(f"top_{value}"),
        F.count(F.lit(1)).alias(f"n_{inner}s"))


def frequent_level_filter(df: DataFrame, column: str, min_share: float | None = None,
                          min_count: int | None = None, count_col: str = "level_n") -> DataFrame:
    """Rows whose level occurs at least ``min_count`` times or ``min_share`` of rows."""
    counts = df.groupBy(q(column)).agg(F.count(F.lit(1)).alias(count_col))
    if min_share is not None:
        total = counts.agg(F.sum(count_col).alias("_tot")).withColumn("_j", F.lit(0))
        counts = counts.withColumn("_j", F.lit(0)).join(total, "_j") \
            .where(F.col(count_col) >= F.lit(min_share) * F.col("_tot")).drop("_tot", "_j")
    if min_count is not None:
        counts = counts.where(F.col(count_col) >= min_count)
    return df.join(counts, column, "inner")


def align_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Put separately derived columns side by side on a shared key."""
    return join_on_keys(left, right, keys, "left")


def renumber_rows(df: DataFrame, order_by: Sequence[str], out: str = "row_no") -> DataFrame:
    """Dense row numbers from 0 in ``order_by`` order, without a single-task sort."""
    return numbered(df, order_by, out=out, start=0)


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool = True) -> DataFrame:
    """Sort with missing values last in either direction."""
    return df.orderBy(*[(q(c).asc_nulls_last() if ascending else q(c).desc_nulls_last()) for c in by])


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def head_tail(df: DataFrame, order_by: Sequence[str], n: int = 5, tail: bool = False) -> DataFrame:
    """First (or last) ``n`` rows in key order; a map-side top-k either way."""
    order = [q(c).desc() if tail else q(c).asc() for c in order_by]
    out = df.orderBy(*order).limit(n)
    return out.orderBy(*[q(c).asc() for c in order_by])


def calendar_profile(df: DataFrame, ts: Column, value: str, by: Sequence[str] = (),
                     parts: Sequence[str] = ("month", "weekday", "hour")) -> DataFrame:
    """Sum, row count and mean of ``value`` by calendar part (full month name,
    full weekday name, two-digit hour, year, day) per group, one pass."""
    fmt = {"month": "MMMM", "weekday": "EEEE", "hour": "HH", "year": "yyyy", "day": "dd"}
    cells = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), F.date_format(ts, fmt[p]).alias("level"))
                                for p in parts]))
    long = df.where(ts.isNotNull()).select(*[q(b) for b in by], q(value).alias("_v"), cells.alias("c")) \
        .select(*by, "c.part", "c.level", "_v")
    return long.groupBy(*[q(b) for b in by], "part", "level").agg(
        F.sum("_v").alias("total"), F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean"))
