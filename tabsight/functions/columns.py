"""Small column-expression helpers shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
# Spark SQL short names of the numeric types treated as measurements.


def q(name: str) -> Column:
    """A column reference that survives dots, spaces and slashes in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() in NUMERIC_TYPES and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in skip]


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is null or zero (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def null_safe_join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column | None:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal, keeping one copy of each key.

    Without keys the right side must be a one-row global aggregate, attached
    to every left row.
    """
    if not keys:
        # no segment keys: the right side is a one-row global aggregate
        return left.withColumn("_jk", F.lit(0)).join(F.broadcast(right.withColumn("_jk", F.lit(0))), "_jk", how).drop("_jk")
    r = right.select(*[q(k).alias(f"__r_{i}") for i, k in enumerate(keys)],
                     *[q(c) for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = q(k).eqNullSafe(F.col(f"__r_{i}"))
        cond = c if cond is None else (cond & c)
    out = left.join(r, cond, how)
    return out.drop(*[f"__r_{i}" for i in range(len(keys))])


def dealt(df: DataFrame, keys: Sequence[str], rows: int = 500_000, total: int | None = None) -> DataFrame:
    """Rows with equal ``keys`` in one partition, and about ``rows`` of them in each.

    ``total`` is the number of all rows; they are counted if it isn't given.

    An aggregation of nearly unique keys holds the groups of a partition in memory.  Its partitions
    should then grow in number with the table, not in size.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil((df.count() if total is None else total) / rows))
    return df.repartition(parts, *[q(k) for k in keys])


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and key columns.

    The value is ``hash_bits`` divided by 2^52, so it can reach every row of a very large
    table.  DuckDB computes the same number:
    ('0x' || substr(md5(text), 1, 13))::BIGINT / 4503599627370496.
    """
    return hash_bits(seed, *keys) / F.lit(float(1 << 52))


def hash_bits(seed: int, *keys: Column | str) -> Column:
    """The first 52 bits of md5("seed:key1:key2...") as a long.

    They depend only on the seed and the key, never on row order, partitioning or file layout.
    """
    parts = [F.lit(str(seed))] + [(q(k) if isinstance(k, str) else k).cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def strip(c: Column) -> Column:
    """Text without white space at its ends: blanks, tabs and line ends."""
    return F.trim(c, F.lit(" \t\n\x0b\x0c\r"))


def trimmed_lower(c: Column) -> Column:
    return F.lower(strip(c))


def language_level(c: Column) -> Column:
    """Trim and case-fold a language label, written with a leading capital."""
    return F.initcap(F.lower(strip(c)))


def check_cardinality(n: int, limit: int, what: str) -> None:
    if n > limit:
        raise ValueError(f"{what}: {n} distinct values exceed the limit of {limit}")


def day_first_time(c: Column) -> Column:
    """'dd-MM-yyyy HH:mm' text as a time without zone; text that does not parse becomes null."""
    iso = F.regexp_replace(c, r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}:\d{2})$", "$3-$2-$1 $4:00")
    return F.when(iso != c, iso).try_cast("timestamp_ntz")


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, day of month, hour, and full English month and weekday names."""
    return {"year": F.year(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts),
            "month_name": F.date_format(ts, "MMMM"), "day_name": F.date_format(ts, "EEEE")}


def contains_ignore_case(c: Column, pattern: str) -> Column:
    """Literal, Unicode case-blind containment; null never matches."""
    return F.coalesce(F.lower(c).contains(pattern.lower()), F.lit(False))


def percent_label(n: Column, total: Column) -> Column:
    """'12.3%' for n of total; exact halves of a tenth are rounded up.

    Whole-number arithmetic: the text is the same in every language and region.
    """
    n, total = n.cast("decimal(30,0)"), total.cast("decimal(30,0)")
    tenths = F.floor((n * 2000 + total) / (total * 2)).cast("bigint")
    return F.concat(F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%"))
