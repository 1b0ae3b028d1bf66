"""Contingency tables, pivots and target rates per level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.columns import check_cardinality, q, safe_div


def count_pivot(df: DataFrame, row: str, spread: Mapping[str, Column]) -> DataFrame:
    """Counts per ``row`` value with one column per named condition (zero when none)."""
    return df.groupBy(q(row)).agg(*[F.count_if(F.coalesce(c, F.lit(False))).cast("bigint").alias(n)
                                    for n, c in spread.items()])


def pivot_table(df: DataFrame, index: Sequence[str], value: str) -> DataFrame:
    """Sum, row count and mean of ``value`` per combination of ``index`` keys."""
    return df.groupBy(*[q(i) for i in index]).agg(
        F.sum(q(value)).alias("total"), F.count(F.lit(1)).alias("n"), F.avg(q(value)).alias("mean"))


def crosstab_margins(df: DataFrame, row: str, spread: Mapping[str, Column],
                     total_label: str = "All", row_alias: str | None = None) -> DataFrame:
    """Zero-filled counts per ``row`` level plus a totals row and a total column.

    One ``rollup`` pass produces the level rows and the column sums together.
    """
    alias = row_alias or row
    names = list(spread)
    counted = df.rollup(q(row)).agg(
        F.grouping(q(row)).alias("_g"),
        *[F.count_if(F.coalesce(c, F.lit(False))).cast("bigint").alias(n) for n, c in spread.items()])
    total = F.lit(0).cast("bigint")
    for n in names:
        total = total + F.col(n)
    label = F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(q(row).cast("string"))
    return counted.select(label.alias(alias), *names, total.alias("total"))


def levels_of(df: DataFrame, column: str, limit: int = 10000) -> list:
    """Sorted distinct non-null values of a low-cardinality column (checked)."""
    vals = [r[0] for r in df.select(q(column)).where(q(column).isNotNull()).distinct()
            .limit(limit + 1).collect()]
    check_cardinality(len(vals), limit, column)
    return sorted(vals)


def crosstab_normalized(df: DataFrame, row: str, col: str, limit: int = 10000) -> DataFrame:
    """(row, col) counts zero-filled over observed levels, with row and total shares."""
    col_levels = levels_of(df, col, limit)
    wide = df.where(q(row).isNotNull() & q(col).isNotNull()) \
        .groupBy(q(row).alias(row)).pivot(col, col_levels).agg(F.count(F.lit(1)))
    cells = F.explode(F.array(*[
        F.struct(F.lit(v).alias(col), F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias("n"))
        for v in col_levels])).alias("e")
    long = wide.select(q(row), cells).select(q(row), f"e.{col}", "e.n")
    by_row = Window.partitionBy(q(row))
    everything = Window.partitionBy()
    return long.select(q(row), q(col), "n",
                       safe_div(F.col("n"), F.sum("n").over(by_row)).alias("row_share"),
                       safe_div(F.col("n"), F.sum("n").over(everything)).alias("total_share"))


def target_rate_by_level(df: DataFrame, features: Sequence[str], target: str,
                         positive=1, negative=0) -> DataFrame:
    """Per (feature, level): rows, counts of each class, positive share and its rank."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), q(f).cast("string").alias("level")) for f in features]))
    long = df.select(cells.alias("e"), q(target).alias("_y")).select("e.*", "_y") \
        .where(F.col("level").isNotNull())
    counts = long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_y") == F.lit(negative)).alias("n_neg"),
        F.count_if(F.col("_y") == F.lit(positive)).alias("n_pos"))
    counts = counts.withColumn("share_pos", safe_div(F.col("n_pos"), F.col("n")))
    w = Window.partitionBy("feature").orderBy(F.col("share_pos").desc(), F.col("level").asc())
    return counts.withColumn("rank", F.row_number().over(w))
