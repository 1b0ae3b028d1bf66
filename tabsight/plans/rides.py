"""Hourly ride pickup jobs: calendar profiles, group statistics and intervals.

Pickup times arrive as day-first text ('dd-MM-yyyy HH:mm'); every job parses
them without a time zone, and unparseable text becomes null instead of
failing the job.  Exact copies of a row are kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.columns import date_parts, day_first_time
from tabsight.operators import chartdata, clean, inference, table
from tabsight.session import output_root
from tabsight.sources import read_table, write_table

TABLE = "ride_pickups"


def _rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).dropDuplicates()


def pickup_time(c: Column | None = None) -> Column:
    return day_first_time(c if c is not None else F.col("pickup_dt"))


def borough_or_unknown() -> Column:
    return F.coalesce(F.col("borough"), F.lit("Unknown"))


_DEDUP_SQL = "d AS (SELECT DISTINCT * FROM ride_pickups)"
_TS_SQL = "try_strptime(pickup_dt, '%d-%m-%Y %H:%M')"


def group_mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pickups per hour of day with a 95% normal band."""
    df = _rides(spark, base_dir).withColumn("hour", F.hour(pickup_time())).where(F.col("hour").isNotNull())
    out = chartdata.group_mean_interval(df, "pickups", ["hour"])
    return out.select(F.col("hour").cast("int").alias("hour"), "n", "mean", "sd", "lo", "hi")


GROUP_MEAN_INTERVAL_SQL = f"""
WITH {_DEDUP_SQL},
h AS (SELECT CAST(hour({_TS_SQL}) AS INTEGER) AS hour, pickups FROM d WHERE {_TS_SQL} IS NOT NULL),
s AS (SELECT hour, count(*) AS n, avg(pickups) AS mean,
             CASE WHEN count(*) >= 2 THEN stddev_samp(pickups) END AS sd
      FROM h WHERE pickups IS NOT NULL GROUP BY 1)
SELECT hour, n, mean, sd, mean - 1.959964 * sd / sqrt(n) AS lo, mean + 1.959964 * sd / sqrt(n) AS hi FROM s
"""


def group_trend_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of pickups on temperature per borough, with R squared."""
    df = _rides(spark, base_dir).where(F.col("borough").isNotNull())
    return chartdata.group_trend_line(df, "temp", "pickups", ["borough"])


GROUP_TREND_LINE_SQL = f"""
WITH {_DEDUP_SQL},
s AS (SELECT borough, count(*) AS n, covar_pop(pickups, temp) AS cxy, var_pop(temp) AS vx, var_pop(pickups) AS vy,
             avg(temp) AS mx, avg(pickups) AS my
      FROM d WHERE borough IS NOT NULL AND pickups IS NOT NULL AND temp IS NOT NULL GROUP BY 1)
SELECT borough, n, CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM s
"""


def missing_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null sea-level pressure readings per month and borough."""
    df = _rides(spark, base_dir).withColumn("month", F.month(pickup_time())).where(F.col("month").isNotNull())
    out = df.groupBy(F.col("month").cast("int").alias("month"), borough_or_unknown().alias("borough")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("slp").isNull()).alias("n_null"))
    return out.select("month", "borough", "n_rows", F.col("n_null").cast("bigint").alias("n_null"),
                      (F.col("n_null") / F.col("n_rows")).alias("null_share"))


MISSING_BREAKDOWN_SQL = f"""
WITH {_DEDUP_SQL}
SELECT CAST(month({_TS_SQL}) AS INTEGER) AS month, coalesce(borough, 'Unknown') AS borough, count(*) AS n_rows,
       count(*) FILTER (WHERE slp IS NULL) AS n_null, count(*) FILTER (WHERE slp IS NULL) / count(*) AS null_share
FROM d WHERE {_TS_SQL} IS NOT NULL GROUP BY 1, 2
"""


def top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five busiest zone-hours by pickups."""
    df = _rides(spark, base_dir)
    order = [F.col("pickups").desc(), pickup_time().asc_nulls_last(), F.col("zone").asc()]
    out = table.top_k(df, order, 5)
    return out.select(F.col("rn").cast("int").alias("rn"), "pickup_dt", "zone", "borough", "pickups")


TOP_K_SQL = f"""
WITH {_DEDUP_SQL}
SELECT CAST(row_number() OVER (ORDER BY pickups DESC NULLS LAST, {_TS_SQL} ASC NULLS LAST, zone) AS INTEGER) AS rn,
       pickup_dt, zone, borough, pickups
FROM d QUALIFY rn <= 5
"""


def arg_extreme(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boroughs with the highest and the lowest mean pickups."""
    df = _rides(spark, base_dir).where(F.col("borough").isNotNull())
    means = df.groupBy("borough").agg(F.avg("pickups").alias("mean_pickups"))
    out = table.arg_extreme(means, "borough", F.col("mean_pickups"))
    return out.withColumnRenamed("value", "mean_pickups")


ARG_EXTREME_SQL = f"""
WITH {_DEDUP_SQL},
m AS (SELECT borough, avg(pickups) AS mean_pickups FROM d WHERE borough IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT 'max' AS which, borough, mean_pickups FROM m ORDER BY mean_pickups DESC, borough LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'min' AS which, borough, mean_pickups FROM m ORDER BY mean_pickups ASC, borough LIMIT 1)
"""


def pivot_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean pickups per borough and holiday flag."""
    df = _rides(spark, base_dir).where(F.col("borough").isNotNull())
    out = table.group_aggregate(df, ["borough", "hday"], [
        F.sum("pickups").cast("bigint").alias("pickups"), F.count(F.lit(1)).alias("n_hours")], drop_null_keys=False)
    return out.withColumn("mean_pickups", F.col("pickups") / F.col("n_hours"))


PIVOT_TABLE_SQL = f"""
WITH {_DEDUP_SQL}
SELECT borough, hday, CAST(sum(pickups) AS BIGINT) AS pickups, count(*) AS n_hours,
       sum(pickups) / count(*) AS mean_pickups
FROM d WHERE borough IS NOT NULL GROUP BY 1, 2
"""


def max_group_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borough, the zone with the largest total pickups."""
    df = _rides(spark, base_dir).withColumn("borough", borough_or_unknown())
    out = table.max_group_total(df, "borough", "zone", "pickups")
    return out.select("borough", "top_zone", F.col("top_pickups").cast("bigint").alias("top_pickups"),
                      F.col("n_zones").cast("bigint").alias("n_zones"))


MAX_GROUP_TOTAL_SQL = f"""
WITH {_DEDUP_SQL},
s AS (SELECT coalesce(borough, 'Unknown') AS borough, zone, sum(pickups) AS total FROM d GROUP BY 1, 2)
SELECT borough, arg_min(zone, (-total, zone)) AS top_zone, CAST(max(total) AS BIGINT) AS top_pickups,
       count(*) AS n_zones
FROM s GROUP BY 1
"""


def group_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pickup row with the mean pickups of its borough and calendar month."""
    df = _rides(spark, base_dir).withColumn("_month", F.month(pickup_time()))
    keyed = df.withColumn("_b", F.col("borough"))
    out = table.group_transform(keyed, ["_b", "_month"], "pickups", "group_mean")
    return out.select("pickup_dt", "zone", "pickups", "group_mean")


GROUP_TRANSFORM_SQL = f"""
WITH {_DEDUP_SQL},
m AS (SELECT *, month({_TS_SQL}) AS mon FROM d),
g AS (SELECT borough, mon, avg(pickups) AS group_mean FROM m
      WHERE borough IS NOT NULL AND mon IS NOT NULL GROUP BY 1, 2)
SELECT pickup_dt, zone, pickups, group_mean FROM m LEFT JOIN g USING (borough, mon)
"""


def mean_confidence_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pickups per borough with a z interval (sigma 150) and a t interval."""
    df = _rides(spark, base_dir).where(F.col("borough").isNotNull())
    return inference.mean_intervals(df, "pickups", ["borough"], sigma=150.0, z=chartdata.Z_95)


def ordered_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total pickups per month and weekday with each level's place in a chart.

    Months come in the order in which they first appear in time, weekdays from Monday on.
    """
    rides = _rides(spark, base_dir).select("pickups", pickup_time().alias("time")).where("time is not null")
    rides = rides.select("pickups", "time", date_parts(F.col("time"))["month_name"].alias("month"),
                         date_parts(F.col("time"))["day_name"].alias("day"), (F.weekday("time") + 1).alias("position"))
    months = rides.groupBy("month").agg(F.sum("pickups").alias("pickups")).join(table.level_order(rides, "month", "time"), "month")
    days = rides.groupBy("day", "position").agg(F.sum("pickups").alias("pickups"))
    return months.select(F.lit("month").alias("variable"), F.col("month").alias("level"), "position", "pickups") \
        .union(days.select(F.lit("weekday"), "day", "position", "pickups"))


ORDERED_CATEGORY_SQL = f"""
WITH {_DEDUP_SQL},
g AS (SELECT pickups, {_TS_SQL} AS ts FROM d WHERE {_TS_SQL} IS NOT NULL),
m AS (SELECT strftime(ts, '%B') AS level, min(ts) AS first, sum(pickups) AS pickups FROM g GROUP BY 1)
SELECT 'month' AS variable, level, CAST(row_number() OVER (ORDER BY first) AS INTEGER) AS position, CAST(pickups AS BIGINT) AS pickups FROM m
UNION ALL SELECT 'weekday', strftime(ts, '%A'), CAST(isodow(ts) AS INTEGER), CAST(sum(pickups) AS BIGINT) FROM g GROUP BY 2, 3
"""


def ride_demand_profile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pickups per borough by month name, weekday name and two-digit hour.

    Rows whose time does not parse are written to a quarantine table with a
    count; the profile is written as Parquet and returned from the written
    copy, so its lineage ends at the write.
    """
    out_dir = out_dir or output_root(spark, "ride_demand_profile")
    df = _rides(spark, base_dir).withColumn("_ts", pickup_time())
    bad = df.where(F.col("_ts").isNull()).drop("_ts")
    write_table(bad, f"{out_dir}/quarantine", mode="overwrite")
    good = df.where(F.col("_ts").isNotNull()).withColumn("borough", borough_or_unknown())
    parts = F.explode(F.array(
        F.struct(F.lit("month").alias("part"), F.date_format(F.to_date("_ts"), "MMMM").alias("level")),
        F.struct(F.lit("weekday").alias("part"), F.date_format(F.to_date("_ts"), "EEEE").alias("level")),
        F.struct(F.lit("hour").alias("part"), F.lpad(F.hour("_ts").cast("string"), 2, "0").alias("level"))))
    long = good.select("borough", "pickups", parts.alias("p")).select("borough", "p.part", "p.level", "pickups")
    prof = long.groupBy("borough", "part", "level").agg(
        F.sum("pickups").cast("bigint").alias("pickups"), F.count(F.lit(1)).alias("n_hours"))
    prof = prof.withColumn("mean_pickups", F.col("pickups") / F.col("n_hours"))
    write_table(prof, f"{out_dir}/profile", mode="overwrite")
    counts = spark.read.parquet(f"{out_dir}/quarantine").agg(F.count(F.lit(1)).alias("quarantined"))
    write_table(counts, f"{out_dir}/quarantine_count", mode="overwrite")
    return spark.read.parquet(f"{out_dir}/profile")


RIDE_DEMAND_PROFILE_SQL = f"""
WITH {_DEDUP_SQL},
g AS (SELECT coalesce(borough, 'Unknown') AS borough, pickups, {_TS_SQL} AS ts FROM d WHERE {_TS_SQL} IS NOT NULL),
long AS (SELECT borough, 'month' AS part, strftime(ts, '%B') AS level, pickups FROM g
         UNION ALL SELECT borough, 'weekday', strftime(ts, '%A'), pickups FROM g
         UNION ALL SELECT borough, 'hour', strftime(ts, '%H'), pickups FROM g)
SELECT borough, part, level, CAST(sum(pickups) AS BIGINT) AS pickups, count(*) AS n_hours,
       sum(pickups) / count(*) AS mean_pickups
FROM long GROUP BY 1, 2, 3
"""


def column_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The period that the data covers and the size of hourly demand, in one row."""
    v = F.col("pickups")
    return _rides(spark, base_dir).agg(
        F.count("*").alias("n_rows"), F.min(pickup_time()).alias("first_hour"), F.max(pickup_time()).alias("last_hour"),
        F.sum(v).alias("pickups_sum"), F.min(v).alias("pickups_min"), F.max(v).alias("pickups_max"),
        F.avg(v).alias("pickups_mean"), F.percentile(v, F.lit(0.5)).alias("pickups_median"),
        F.stddev_samp(v).alias("pickups_std"))


COLUMN_AGGREGATES_SQL = f"""
WITH {_DEDUP_SQL}
SELECT count(*) AS n_rows, min({_TS_SQL}) AS first_hour, max({_TS_SQL}) AS last_hour,
       sum(pickups)::BIGINT AS pickups_sum, min(pickups) AS pickups_min, max(pickups) AS pickups_max,
       avg(pickups) AS pickups_mean, quantile_cont(pickups, 0.5) AS pickups_median, stddev_samp(pickups) AS pickups_std
FROM d"""


def impute_from_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing sea-level pressure with the mean reading of March, the month of the sensor outage."""
    df = _rides(spark, base_dir)
    filled = clean.impute_from_slice(df.withColumn("stored", F.col("slp")), "slp", F.month(pickup_time()) == 3)
    return filled.select("pickup_dt", "zone", "slp", (F.col("stored").isNull() & F.col("slp").isNotNull()).alias("filled"))


IMPUTE_FROM_SLICE_SQL = f"""
WITH {_DEDUP_SQL}, m AS (SELECT avg(slp) AS v FROM d WHERE month({_TS_SQL}) = 3)
SELECT pickup_dt, zone, coalesce(slp, v) AS slp, slp IS NULL AND v IS NOT NULL AS filled FROM d, m"""
