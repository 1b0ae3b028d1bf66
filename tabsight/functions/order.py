"""Order statistics, row numbers and running totals on many tasks at once.

A window over a whole table, or over a segment that holds a third of it, sends all those rows
to one task.  Nothing here does that, and no limit or switch depends on the size of the data:

- A value at a given rank is found by repeated narrowing.  Count the rows in equal ranges between
  the smallest and the largest value, keep the range that holds the rank, and count again
  inside it until it holds a single value.
- Row numbers and running totals come from a range-partitioned sort.  Each partition counts
  its own rows, and the totals of the partitions before it are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.columns import join_on_keys, q
from tabsight.session import stored

_ALL = "__all"
RANGES = 1 << 16        # ranges of one narrowing


def _with_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def extent(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Size, smallest and largest ``v`` of each group: ``by, n, lo, hi``."""
    return stored(values.groupBy(*[q(k) for k in by]).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")), "extent")


def values_at(values: DataFrame, wanted: DataFrame, by: Sequence[str], ranges: int = RANGES,
              span: DataFrame | None = None) -> DataFrame:
    """The values at given ranks of each group, exactly.

    ``values`` has the columns ``by`` and a numeric, non-null ``v``; ``wanted`` has ``by`` and
    ``rank``, a 0-based rank below the number of the group's rows.  Returns ``by``, ``rank``,
    ``v`` and ``below``, the number of the group's rows with a smaller value.  Each narrowing reads
    the rows that are still in question; the first one reads all.  ``span`` is the ``extent`` of
    ``values`` if it is known already.
    """
    keys, node = list(by), [*by, "_node"]
    span = (extent(values, keys) if span is None else span).drop("n") \
        .withColumns({"_node": F.lit(0).cast("long"), "start": F.lit(0).cast("long")})
    rows, targets = values.withColumn("_node", F.lit(0).cast("long")), wanted.withColumn("_node", F.lit(0).cast("long"))
    found = None
    while True:
        # Halves keep the difference of two very large values finite; that of two tiny ones may vanish.
        share = F.try_divide(F.col("v") / 2 - F.col("lo") / 2, F.col("hi") / 2 - F.col("lo") / 2)
        place = F.coalesce(F.floor(share * ranges), (F.col("v") > F.col("lo")).cast("long"))
        place = F.least(place, F.lit(ranges - 1))
        placed = join_on_keys(rows, span, node).withColumn("_place", place.cast("long")).drop("lo", "hi")
        counts = placed.groupBy(*[q(k) for k in node], "_place").agg(
            F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"), F.max("start").alias("start"))
        earlier = Window.partitionBy(*[q(k) for k in node]).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("start", F.col("start") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        # Ranges and ranks in one order: a rank lies in the last range that starts at or before it.
        marks = counts.select(*[q(k) for k in node], F.col("start").alias("rank"), F.lit(0).alias("_ask"),
                              F.struct("_place", "lo", "hi", "start").alias("at"))
        asked = targets.select(*[q(k) for k in node], "rank", F.lit(1).alias("_ask"), F.lit(None).cast(marks.schema["at"].dataType).alias("at"))
        order = Window.partitionBy(*[q(k) for k in node]).orderBy("rank", "_ask")
        hits = marks.union(asked).withColumn("at", F.last("at", ignorenulls=True).over(order)).where("_ask = 1") \
            .select(*[q(k) for k in node], "rank", "at.*")
        hits = stored(hits, "ranks")
        done = hits.where("lo >= hi").select(*[q(k) for k in keys], "rank", F.col("lo").alias("v"), F.col("start").alias("below"))
        found = done if found is None else found.union(done)
        still = hits.where("lo < hi")
        if not still.take(1):
            return found
        inner = [*node, "_place"]
        span = still.select(*[q(k) for k in inner], "lo", "hi", "start").distinct().withColumn("_next", F.monotonically_increasing_id())
        span = stored(span, "ranges")
        ids = span.select(*[q(k) for k in inner], "_next")
        rows = stored(join_on_keys(placed.drop("start"), ids, inner).drop("_node", "_place").withColumnRenamed("_next", "_node"), "values")
        targets = join_on_keys(still.drop("lo", "hi", "start"), ids, inner).drop("_node", "_place").withColumnRenamed("_next", "_node")
        span = span.drop("_node", "_place").withColumnRenamed("_next", "_node")


def exact_quantiles(df: DataFrame, value: str | Column, qs: Sequence[float], by: Sequence[str] = (),
                    approx: bool = False, accuracy: int = 10000, ranges: int = RANGES) -> DataFrame:
    """Quantiles of ``value`` per group by linear interpolation.

    For each group of n non-null values and each q, the result is the value
    at 0-based position (n - 1) q of the sorted values, interpolating between
    neighbours (the rule pandas and NumPy use by default).  NaN counts as
    missing.  Returns ``by..., q, n, value``; groups without values are
    absent.  ``approx=True`` swaps in ``percentile_approx`` for dashboards.
    """
    vcol = q(value) if isinstance(value, str) else value
    base = df.select(*[q(b) for b in by], vcol.cast("double").alias("v"))
    base = base.where(F.col("v").isNotNull() & ~F.isnan("v"))
    base, keys = _with_group(base, by)
    shares = F.array(*[F.lit(float(x)) for x in qs])
    if approx:
        agg = base.groupBy(*[q(k) for k in keys]).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("v", list(qs), accuracy).alias("_vals"))
        out = agg.select(*keys, "n", F.posexplode("_vals").alias("_i", "value"))
        return out.withColumn("q", F.element_at(shares, F.col("_i") + 1)).select(*[q(b) for b in by], "q", "n", "value")
    span = extent(base, keys)
    asked = span.select(*[q(k) for k in keys], "n", F.explode(F.array_distinct(shares)).alias("q")).withColumn("_pos", (F.col("n") - 1) * F.col("q"))
    asked = asked.withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("_pos").cast("long"), F.ceil("_pos").cast("long")))))
    at = values_at(base, asked.select(*[q(k) for k in keys], "rank").distinct(), keys, ranges, span).drop("below")
    out = join_on_keys(asked, at, [*keys, "rank"]).groupBy(*[q(k) for k in keys], "n", "q") \
        .agg(F.min("v").alias("_vlo"), F.max("v").alias("_vhi"), F.min(F.col("_pos") - F.floor("_pos")).alias("_share"))
    # equal neighbours may be infinite
    between = F.col("_vlo") + F.col("_share") * (F.col("_vhi") - F.col("_vlo"))
    out = out.withColumn("value", F.when(F.col("_vlo") == F.col("_vhi"), F.col("_vlo")).otherwise(between))
    return out.select(*[q(b) for b in by], "q", "n", "value")


def quantile_columns(df: DataFrame, value: str | Column, named_qs: dict[str, float],
                     by: Sequence[str] = (), **kw) -> DataFrame:
    """``exact_quantiles`` spread into one column per name: ``by..., n, <names>``."""
    long = exact_quantiles(df, value, list(named_qs.values()), by, **kw)
    long, keys = _with_group(long, by)
    aggs = [F.max(F.when(F.col("q") == F.lit(float(v)), F.col("value"))).alias(name)
            for name, v in named_qs.items()]
    wide = long.groupBy(*[q(k) for k in keys]).agg(F.max("n").alias("n"), *aggs)
    return wide.select(*[q(b) for b in by], "n", *named_qs.keys())


def _in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort across partitions; ``_part`` and ``_at`` give each row's partition and place in it."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return stored(rows.withColumns({"_part": F.spark_partition_id(), "_at": place}), "in-order")


def _before(parts: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Totals of the earlier partitions; one row for each partition, so a single window is small."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part").agg(*[c.alias(name) for name, c in sums.items()])
    return totals.select("_part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums])


def numbered(df: DataFrame, order_cols: Sequence[str], out: str = "row_no", start: int = 0,
             by: Sequence[str] = ()) -> DataFrame:
    """Dense row numbers ``start, start+1, ...`` in ascending ``order_cols``, nulls first.

    With ``by``, each group is numbered on its own.  Rows tied on every column get consecutive
    numbers in any order.
    """
    rows = _in_order(df, [q(c) for c in [*by, *order_cols]])
    rows = rows.join(_before(rows, {"_before": F.count(F.lit(1))}), "_part").withColumn(out, (F.col("_before") + F.col("_at") + start).cast("bigint")).drop("_part", "_at", "_before")
    if by:
        first = rows.groupBy(*[q(b) for b in by]).agg(F.min(q(out)).alias("_first"))
        rows = join_on_keys(rows, first, list(by)).withColumn(out, q(out) - F.col("_first") + start).drop("_first")
    return rows


def running_totals(df: DataFrame, order_col: str, sums: Sequence[str], descending: bool = True) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows at or before this one in order.

    "Before" means a larger ``order_col`` when ``descending``.  Rows should be
    unique per ``order_col``, as after a ``groupBy`` on the score.
    """
    rows = _in_order(df, [q(order_col).desc() if descending else q(order_col).asc()])
    offsets = _before(rows, {f"_o_{c}": F.sum(q(c)) for c in sums})
    inner = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"cum_{c}": F.sum(q(c)).over(inner) for c in sums}).join(offsets, "_part")
    return rows.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.col(f"cum_{c}") for c in sums}) \
        .drop("_part", "_at", *[f"_o_{c}" for c in sums])
