"""Arrival profile of the raw tables: types, null counts, copies and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsight.operators import profile
from tabsight.session import output_root
from tabsight.sources import read_table, write_table
from tabsight.sources.tables import SCHEMAS

RAW_TABLES = ["page_visits", "subscribers", "ride_pickups", "housing_listings", "credit_applications",
              "hotel_bookings", "visa_cases", "used_devices"]


def quality_profile(spark: SparkSession, base_dir: str, tables=RAW_TABLES) -> DataFrame:
    """One row per (table, column) and one per table ('*'), unioned."""
    out = None
    for name in tables:
        part = profile.column_profile(read_table(spark, base_dir, name, check=True), name)
        out = part if out is None else out.unionByName(part)
    return out


def data_quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile every raw table with its declared schema and write the report.

    Reading fails when a file's schema differs from the declaration.
    Returns the written report.
    """
    out_dir = out_dir or output_root(spark, "data_quality_report")
    write_table(quality_profile(spark, base_dir), f"{out_dir}/report", mode="overwrite")
    return spark.read.parquet(f"{out_dir}/report")


def _quality_sql() -> str:
    parts = []
    for name in RAW_TABLES:
        schema = SCHEMAS[name]
        key = schema.fields[0].name
        any_null = " OR ".join(f'"{f.name}" IS NULL' for f in schema.fields)
        for f in schema.fields:
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                f"count(*) AS n_rows, count(\"{f.name}\") AS non_null, count(*) - count(\"{f.name}\") AS nulls, "
                f"(count(*) - count(\"{f.name}\")) / count(*) AS null_share, NULL::BIGINT AS dup_rows, "
                f"NULL::BIGINT AS dup_keys FROM {name}")
        parts.append(
            f"SELECT '{name}', '*', NULL::VARCHAR, count(*), count(*) FILTER (WHERE NOT ({any_null})), "
            f"count(*) FILTER (WHERE {any_null}), (count(*) FILTER (WHERE {any_null})) / count(*), "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})), "
            f"count(*) - (SELECT count(DISTINCT \"{key}\") + max(CASE WHEN \"{key}\" IS NULL THEN 1 ELSE 0 END) "
            f"FROM {name}) FROM {name}")
    return "\nUNION ALL ".join(parts)


DATA_QUALITY_REPORT_SQL = _quality_sql()
