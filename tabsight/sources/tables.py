"""Declared schemas of the raw tables, and readers that enforce them.

Schemas are declared, not inferred: inference costs a scan and silently
changes types when a file changes.  ``read_table`` compares each file's
footer schema with the declaration (a metadata read, no data scan) and
fails on any difference, before a job computes on the wrong types.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabsight.functions.columns import q
from tabsight.session import stored

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "page_visits": _schema(
        ("visit_id", L), ("user_id", L), ("visit_ts", TS), ("group", S), ("landing_page", S),
        ("time_spent_on_the_page", D), ("converted", S), ("language_preferred", S), ("referrer", S)),
    "subscribers": _schema(
        ("subscriber_id", L), ("State", S), ("Account_Length", I), ("Area_Code", I), ("Phone", S),
        ("Intl_Plan", I), ("VMail_Plan", I), ("VMail_Message", I),
        ("Day_Mins", D), ("Day_Calls", I), ("Day_Charge", D),
        ("Eve_Mins", D), ("Eve_Calls", I), ("Eve_Charge", D),
        ("Night_Mins", D), ("Night_Calls", I), ("Night_Charge", D),
        ("Intl_Mins", D), ("Intl_Calls", I), ("Intl_Charge", D),
        ("CustServ_Calls", I), ("Churn", I), ("dataset", S)),
    "ride_pickups": _schema(
        ("pickup_dt", S), ("zone", S), ("borough", S), ("pickups", I), ("spd", D), ("vsb", D),
        ("temp", D), ("dewp", D), ("slp", D), ("pcp01", D), ("pcp06", D), ("pcp24", D), ("sd", D),
        ("hday", S)),
    "housing_listings": _schema(
        ("listing_id", L), ("Suburb", S), ("Address", S), ("Rooms", I), ("Type", S), ("Price", D),
        ("SellerG", S), ("Date", S), ("Distance", D), ("Postcode", I), ("Bedroom", D),
        ("Bathroom", D), ("Car", D), ("Landsize", D), ("BuildingArea", S), ("YearBuilt", I),
        ("Regionname", S)),
    "credit_applications": _schema(
        ("applicant_id", L), ("Age", I), ("Sex", S), ("Job", I), ("Housing", S),
        ("Saving_accounts", S), ("Checking_account", S), ("Credit_amount", I), ("Duration", I),
        ("Purpose", S), ("Risk", I)),
    "hotel_bookings": _schema(
        ("Booking_ID", S), ("no_of_adults", I), ("no_of_children", I), ("no_of_weekend_nights", I),
        ("no_of_week_nights", I), ("type_of_meal_plan", S), ("required_car_parking_space", I),
        ("room_type_reserved", S), ("lead_time", I), ("arrival_year", I), ("arrival_month", I),
        ("arrival_date", I), ("market_segment_type", S), ("repeated_guest", I),
        ("no_of_previous_cancellations", I), ("no_of_previous_bookings_not_canceled", I),
        ("avg_price_per_room", D), ("no_of_special_requests", I), ("booking_status", S)),
    "visa_cases": _schema(
        ("case_id", S), ("continent", S), ("education_of_employee", S), ("has_job_experience", S),
        ("requires_job_training", S), ("no_of_employees", L), ("yr_of_estab", I),
        ("region_of_employment", S), ("prevailing_wage", D), ("unit_of_wage", S),
        ("full_time_position", S), ("case_status", S)),
    "used_devices": _schema(
        ("device_id", L), ("brand_name", S), ("os", S), ("screen_size", D), ("has_4g", S),
        ("has_5g", S), ("main_camera_mp", D), ("selfie_camera_mp", D), ("int_memory", D),
        ("ram", D), ("battery", D), ("weight", D), ("release_year", I), ("days_used", I),
        ("normalized_used_price", D), ("normalized_new_price", D)),
}


class SchemaMismatch(ValueError):
    """A file's stored schema differs from the declared one."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema.

    Tables without a declaration are read with the file's own schema.
    """
    path = table_path(base_dir, name)
    declared = SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if check:
        found = spark.read.parquet(path).schema
        if _shape(found) != _shape(declared):
            raise SchemaMismatch(
                f"{name}: stored schema {_shape(found)} differs from declared {_shape(declared)}")
    return spark.read.schema(declared).parquet(path)


# How text files tell values apart: nothing between commas is null, "" is an empty text, and a quote
# inside quotes is doubled.  White space and line breaks belong to the value.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The records of a CSV data set with a header, and those that don't fit ``schema``.

    Dots in the header stand for underscores; a header with other names than ``schema`` is an error.
    Returns the typed rows and the text of broken records: too few or many fields, or a value of
    the wrong type.  The broken ones are looked for and written aside first.  Values may hold line
    breaks, so one task reads a file from end to end: deliver a large data set as many files.
    """
    named = T.StructType([T.StructField(f.name.replace("_", "."), f.dataType) for f in schema])
    broken = "_broken_record"
    raw = spark.read.schema(named.add(broken, "string")).options(**CSV_FORMAT | {"emptyValue": "", "nullValue": f"null {uuid.uuid4()}"}) \
        .options(multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=broken, enforceSchema=False).csv(path)
    rows = raw.toDF(*schema.names, broken)
    aside = stored(rows.where(q(broken).isNotNull()).select(q(broken).alias("record"), q(schema.names[0])), "broken-records")
    return rows.where(q(broken).isNull()).drop(broken), aside.select("record")


def literal_table(spark: SparkSession, columns: dict[str, list], index: list | None = None,
                  index_name: str = "label", schema: T.StructType | str | None = None) -> DataFrame:
    """A small lookup table from column lists; row labels become a key column."""
    names = list(columns)
    n = len(columns[names[0]]) if names else 0
    rows = []
    for i in range(n):
        row = [columns[c][i] for c in names]
        if index is not None:
            row = [index[i]] + row
        rows.append(tuple(row))
    cols = ([index_name] if index is not None else []) + names
    return spark.createDataFrame(rows, schema=schema or cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write a result table; the default refuses to overwrite an existing path."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(**CSV_FORMAT)
    writer.save(path)
    return path
