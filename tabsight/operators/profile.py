"""Profiling: shapes, null counts, summaries, distinct values, value counts.

All column-wise statistics of one table come from a single aggregation pass
where possible; per-value counts go through ``groupBy`` so repeated values
fold map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.columns import dealt, q, safe_div, strip
from tabsight.functions.order import exact_quantiles, numbered


def _long_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-null cell of ``columns``, as text."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value"))
        for c in columns]))
    return df.select(cells.alias("_cell")).select("_cell.*").where(F.col("value").isNotNull())


def column_profile(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Per column: type, rows, non-null and null counts; per table ('*'): complete
    rows, rows with a null, exact copies and repeated values of ``key``.

    ``key`` defaults to the first column.  NaN counts as a value.
    """
    cols = df.columns
    key = key or cols[0]
    per_col = [F.count(q(c)).alias(f"_nn{i}") for i, c in enumerate(cols)]
    any_null = F.greatest(*[q(c).isNull().cast("int") for c in cols]) if len(cols) > 1 \
        else q(cols[0]).isNull().cast("int")
    stats = df.agg(F.count(F.lit(1)).alias("_n"), F.sum(any_null).alias("_rows_null"), *per_col)
    # Equal rows agree in these columns; fractions are left out, as 0.0 and -0.0 are equal but may be dealt apart.
    whole = [f.name for f in df.schema.fields if f.dataType.simpleString() not in ("float", "double")]
    distinct_rows = (dealt(df, whole) if whole else df).distinct().agg(F.count(F.lit(1)).alias("_d"))
    distinct_keys = df.select(q(key)).distinct().agg(F.count(F.lit(1)).alias("_dk"))
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").cast("bigint").alias("non_null"))
               for i, c in enumerate(cols)]
    col_rows = stats.select(F.col("_n").alias("n_rows"), F.explode(F.array(*entries)).alias("e")) \
        .select(F.lit(table_name).alias("table_name"), "e.column_name", "e.data_type", "n_rows",
                "e.non_null")
    col_rows = col_rows.select(
        "table_name", "column_name", "data_type", "n_rows", "non_null",
        (F.col("n_rows") - F.col("non_null")).alias("nulls"),
        safe_div(F.col("n_rows") - F.col("non_null"), F.col("n_rows")).alias("null_share"),
        F.lit(None).cast("bigint").alias("dup_rows"), F.lit(None).cast("bigint").alias("dup_keys"))
    one = stats.withColumn("_j", F.lit(1)) \
        .join(distinct_rows.withColumn("_j", F.lit(1)), "_j") \
        .join(distinct_keys.withColumn("_j", F.lit(1)), "_j")
    tab_row = one.select(
        F.lit(table_name).alias("table_name"), F.lit("*").alias("column_name"),
        F.lit(None).cast("string").alias("data_type"), F.col("_n").alias("n_rows"),
        (F.col("_n") - F.coalesce(F.col("_rows_null"), F.lit(0))).cast("bigint").alias("non_null"),
        F.coalesce(F.col("_rows_null"), F.lit(0)).cast("bigint").alias("nulls"),
        safe_div(F.coalesce(F.col("_rows_null"), F.lit(0)), F.col("_n")).alias("null_share"),
        (F.col("_n") - F.col("_d")).alias("dup_rows"),
        (F.col("_n") - F.col("_dk")).alias("dup_keys"))
    return col_rows.unionByName(tab_row)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, n_rows, nulls, null_share — one aggregation pass."""
    cols = list(columns or df.columns)
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(q(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").alias("nulls"))
               for i, c in enumerate(cols)]
    out = stats.select(F.col("_n").alias("n_rows"), F.explode(F.array(*entries)).alias("e"))
    return out.select("e.column_name", "n_rows", F.col("e.nulls").cast("bigint").alias("nulls"),
                      safe_div(F.col("e.nulls"), F.col("n_rows")).alias("null_share"))


def drop_sparse_columns(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Null share per column and, for each named limit, whether it is strictly above."""
    prof = null_profile(df)
    return prof.select("column_name", "null_share",
                       *[(F.col("null_share") > F.lit(v)).alias(name) for name, v in limits.items()])


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std (n - 1), min, quartiles (linear interpolation), max per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = q(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    moments = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    moments = moments.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("value"))
        for c in columns])).alias("e")).select("e.*")
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"])
    quart = quart.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == v, F.col("value"))).alias(n)
          for n, v in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))])
    out = moments.join(quart, "column_name", "left")
    return out.select("column_name", F.col("count").cast("bigint").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def _value_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _long_strings(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its frequency."""
    counts = _value_counts_long(df, columns)
    top = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"))
    nn = df.agg(*[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(columns)])
    nn = nn.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"))
        for i, c in enumerate(columns)])).alias("e")).select("e.*")
    out = nn.join(top, "column_name", "left")
    return out.select("column_name", F.col("count").cast("bigint").alias("count"),
                      F.coalesce(F.col("n_unique"), F.lit(0)).cast("bigint").alias("n_unique"),
                      "top", F.col("freq").cast("bigint").alias("freq"))


def distinct_profile(df: DataFrame, columns: Sequence[str] | None = None,
                     max_levels: int = 20) -> DataFrame:
    """Distinct count, null flag, identifier flag and (for few levels) the sorted levels."""
    cols = list(columns or df.columns)
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stats = stats.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null"))
        for i, c in enumerate(cols)])).alias("e")).select("_n", "e.*")
    distinct = _long_strings(df, cols).distinct()
    n_distinct = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    few = n_distinct.where(F.col("n_distinct") <= max_levels).select("column_name")
    levels = distinct.join(few, "column_name", "left_semi").groupBy("column_name").agg(
        F.array_sort(F.collect_list("value")).alias("levels"))
    out = stats.join(n_distinct, "column_name", "left").join(levels, "column_name", "left")
    nd = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint")
    has_null = F.col("non_null") < F.col("_n")
    return out.select("column_name", nd.alias("n_distinct"), has_null.alias("has_null"),
                      ((nd == F.col("_n")) & ~has_null).alias("is_id"), "levels")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """value, n, share of all rows (nulls included), rank by n then value, null last.

    The rank is a dense numbering over the distinct values through range
    buckets, so a column with millions of distinct values is not ranked by
    one task.
    """
    counts = df.groupBy(q(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_tot")).withColumn("_j", F.lit(0))
    keyed = counts.withColumns({"_neg": -F.col("n"), "_isnull": F.col("value").isNull().cast("int"),
                                "_v": F.coalesce(F.col("value"), F.lit(""))})
    ranked = numbered(keyed, ["_neg", "_isnull", "_v"], out="_rank", start=1)
    ranked = ranked.withColumn("_j", F.lit(0)).join(total, "_j")
    return ranked.select("value", "n", (F.col("n") / F.col("_tot")).alias("share"),
                         F.col("_rank").cast("int").alias("rank"))


def mode_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every most-frequent value per column (ties all kept) and its share of non-nulls."""
    counts = _value_counts_long(df, columns)
    per_col = counts.groupBy("column_name").agg(F.max("n").alias("_max"), F.sum("n").alias("_nn"))
    out = counts.join(per_col, "column_name").where(F.col("n") == F.col("_max"))
    return out.select("column_name", F.col("value").alias("mode"), F.col("n").cast("bigint").alias("n"),
                      (F.lit(100.0) * F.col("n") / F.col("_nn")).alias("pct"))


def conditional_share(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count and share of rows meeting each condition; null counts as not met."""
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"),
                   *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_c{i}")
                     for i, c in enumerate(conditions.values())])
    entries = [F.struct(F.lit(name).alias("condition"), F.col(f"_c{i}").alias("n_true"))
               for i, name in enumerate(conditions)]
    out = stats.select("n_rows", F.explode(F.array(*entries)).alias("e"))
    return out.select("e.condition", F.col("e.n_true").cast("bigint").alias("n_true"), "n_rows",
                      safe_div(F.col("e.n_true"), F.col("n_rows")).alias("share"))


DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A plain decimal number: optional sign, digits, optional point and digits.


def type_census(df: DataFrame, column: str) -> DataFrame:
    """Classify trimmed text cells as numeric, token, blank or null; list tokens."""
    t = strip(q(column))
    kind = (F.when(q(column).isNull(), "null").when(t == "", "blank")
            .when(t.rlike(DECIMAL_PATTERN), "numeric").otherwise("token"))
    return df.select(kind.alias("kind"), F.when(kind == "token", t).alias("token")) \
        .groupBy("kind", "token").agg(F.count(F.lit(1)).alias("n"))


def duplicate_report(df: DataFrame, id_column: str) -> DataFrame:
    """Distinct rows seen more than once (all columns compared, nulls equal)."""
    grouped = df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select(
        q(id_column), F.col("copies"), (F.col("copies") - 1).alias("extra"))


def column_aggregates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """min, max, sum, mean, exact median and sample deviation of each column."""
    aggs = []
    for i, c in enumerate(columns):
        x = q(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.sum(x).alias(f"s{i}"),
                 F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"sd{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                        F.col(f"s{i}").alias("sum"), F.col(f"m{i}").alias("mean"), F.col(f"sd{i}").alias("std"))
               for i, c in enumerate(columns)]
    moments = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("v")) for c in columns])).alias("e")) \
        .select("e.*")
    med = exact_quantiles(long, "v", [0.5], by=["column_name"]).select("column_name", F.col("value").alias("median"))
    return moments.join(med, "column_name", "left")


def complete_row_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` and rows with at least one."""
    cols = list(columns or df.columns)
    complete = F.lit(True)
    for c in cols:
        complete = complete & q(c).isNotNull()
    return df.agg(F.count_if(complete).alias("complete_rows"), F.count_if(~complete).alias("rows_with_nulls"))


def top_values(df: DataFrame, column: str, n: int, dropna: bool = False) -> DataFrame:
    """The ``n`` most frequent values with counts and shares of all rows."""
    out = value_counts(df.where(q(column).isNotNull()) if dropna else df, column)
    return out.where(F.col("rank") <= n)
