"""Property listing jobs: dirty-column census, sparse columns, duplicates,
scaling, text match, frequent suburbs and the cleaned export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.operators import clean, profile, scale, table
from tabsight.session import output_root
from tabsight.sources import read_table, write_table
from tabsight.sources.tables import SCHEMAS

TABLE = "housing_listings"
DATE_FORMAT = "d/MM/yyyy"


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def type_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the text building-area column by kind, with each token listed."""
    return profile.type_census(_listings(spark, base_dir), "BuildingArea")


TYPE_CENSUS_SQL = """
WITH t AS (SELECT BuildingArea AS raw, trim(BuildingArea) AS v FROM housing_listings),
k AS (SELECT CASE WHEN raw IS NULL THEN 'null' WHEN v = '' THEN 'blank'
                  WHEN regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'numeric' ELSE 'token' END AS kind, v
      FROM t)
SELECT kind, CASE WHEN kind = 'token' THEN v END AS token, count(*) AS n FROM k GROUP BY 1, 2
"""


def drop_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null share per column and whether it passes the 25% and 50% drop cut-offs."""
    return profile.drop_sparse_columns(_listings(spark, base_dir), {"drop_at_25": 0.25, "drop_at_50": 0.5})


def _sparse_sql() -> str:
    parts = [f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE \"{f.name}\" IS NULL) / count(*) AS null_share "
             f"FROM housing_listings" for f in SCHEMAS[TABLE].fields]
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH s AS ({body})
SELECT column_name, null_share, null_share > 0.25 AS drop_at_25, null_share > 0.5 AS drop_at_50 FROM s
"""


DROP_SPARSE_COLUMNS_SQL = _sparse_sql()


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows that arrive more than once, with their copy counts."""
    return profile.duplicate_report(_listings(spark, base_dir), "listing_id")


DUPLICATE_REPORT_SQL = """
SELECT listing_id, copies, copies - 1 AS extra FROM (
  SELECT listing_id, Suburb, Address, Rooms, Type, Price, SellerG, Date, Distance, Postcode, Bedroom, Bathroom, Car,
         Landsize, BuildingArea, YearBuilt, Regionname, count(*) AS copies
  FROM housing_listings GROUP BY ALL) WHERE copies >= 2
"""


def feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min-max, column-norm and z scalings of price and distance per listing."""
    df = _listings(spark, base_dir).dropDuplicates()
    out = scale.scale_columns(df, ["Price", "Distance"], names={"Price": "price", "Distance": "distance"})
    return out.select("listing_id", "price_minmax", "price_l2", "price_z", "distance_minmax", "distance_l2",
                      "distance_z")


FEATURE_SCALING_SQL = """
WITH d AS (SELECT DISTINCT * FROM housing_listings),
s AS (SELECT min(Price) AS pmin, max(Price) AS pmax, sqrt(sum(Price * Price)) AS pn, avg(Price) AS pm,
             stddev_samp(Price) AS ps, min(Distance) AS dmin, max(Distance) AS dmax,
             sqrt(sum(Distance * Distance)) AS dn, avg(Distance) AS dm, stddev_samp(Distance) AS ds FROM d)
SELECT listing_id,
       CASE WHEN pmax > pmin THEN (Price - pmin) / (pmax - pmin) END AS price_minmax,
       CASE WHEN pn > 0 THEN Price / pn END AS price_l2,
       CASE WHEN ps > 0 THEN (Price - pm) / ps END AS price_z,
       CASE WHEN dmax > dmin THEN (Distance - dmin) / (dmax - dmin) END AS distance_minmax,
       CASE WHEN dn > 0 THEN Distance / dn END AS distance_l2,
       CASE WHEN ds > 0 THEN (Distance - dm) / ds END AS distance_z
FROM d, s
"""


def string_contains(spark: SparkSession, base_dir: str, pattern: str = "vel") -> DataFrame:
    """Listings per suburb whose name contains ``pattern`` (Unicode case folded)."""
    df = _listings(spark, base_dir).dropDuplicates()
    hit = F.coalesce(F.lower(F.col("Suburb")).contains(pattern.lower()), F.lit(False))
    return df.where(hit).groupBy("Suburb").agg(F.count(F.lit(1)).alias("n"))


STRING_CONTAINS_SQL = """
SELECT Suburb, count(*) AS n FROM (SELECT DISTINCT * FROM housing_listings)
WHERE contains(lower(Suburb), 'vel') GROUP BY 1
"""


def frequent_level_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings in suburbs holding at least 5% of all distinct listings."""
    df = _listings(spark, base_dir).dropDuplicates()
    out = table.frequent_level_filter(df, "Suburb", min_share=0.05, count_col="suburb_n")
    return out.select("listing_id", "Suburb", "suburb_n")


FREQUENT_LEVEL_FILTER_SQL = """
WITH d AS (SELECT DISTINCT * FROM housing_listings),
c AS (SELECT Suburb, count(*) AS suburb_n FROM d GROUP BY 1)
SELECT listing_id, d.Suburb, suburb_n FROM d JOIN c ON d.Suburb IS NOT DISTINCT FROM c.Suburb
WHERE suburb_n >= 0.05 * (SELECT count(*) FROM d)
"""


def clean_listings(df: DataFrame) -> DataFrame:
    """Drop exact copies, turn building-area tokens into nulls and numbers,
    parse the sale date, and number rows by listing id."""
    d = df.dropDuplicates()
    d = clean.sentinels_to_null(d, "BuildingArea", cast_to="double")
    d = d.withColumn("sale_date", F.to_date(F.try_to_timestamp(F.col("Date"), F.lit(DATE_FORMAT))))
    cols = [("sale_date" if c == "Date" else c) for c in df.columns]
    d = d.select(*cols)
    return table.renumber_rows(d, ["listing_id"], out="row_no")


def housing_clean_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned listings as Parquet, with a count of removed copies.

    Returns the written table.
    """
    out_dir = out_dir or output_root(spark, "housing_clean_export")
    raw = _listings(spark, base_dir)
    cleaned = clean_listings(raw)
    write_table(cleaned, f"{out_dir}/listings", mode="overwrite")
    written = spark.read.parquet(f"{out_dir}/listings")
    report = raw.agg(F.count(F.lit(1)).alias("rows_in")).withColumn("_j", F.lit(0)).join(
        written.agg(F.count(F.lit(1)).alias("rows_out")).withColumn("_j", F.lit(0)), "_j") \
        .select("rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("copies_removed"))
    write_table(report, f"{out_dir}/copies_removed", mode="overwrite")
    return written


HOUSING_CLEAN_EXPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM housing_listings),
c AS (SELECT *, trim(BuildingArea) AS ba FROM d)
SELECT listing_id, Suburb, Address, Rooms, Type, Price, SellerG,
       CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) AS sale_date, Distance, Postcode, Bedroom, Bathroom, Car, Landsize,
       CASE WHEN regexp_full_match(ba, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(ba AS DOUBLE) END AS BuildingArea,
       YearBuilt, Regionname, CAST(row_number() OVER (ORDER BY listing_id) - 1 AS BIGINT) AS row_no
FROM c
"""
