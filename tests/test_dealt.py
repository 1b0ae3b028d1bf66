"""Aggregations of nearly unique keys: partitions grow in number with the table, not in size."""

from pyspark.sql import functions as F

from tabsight.functions.columns import dealt
from tabsight.operators.profile import column_profile


def test_partitions_grow_in_number_and_keep_keys_together(spark):
    df = spark.range(20_000).select((F.col("id") % 10_000).alias("k"))
    got = dealt(df, ["k"], rows=500).groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.count_distinct("k").alias("keys")).collect()
    assert len(got) == 40 and max(r["n"] for r in got) < 800
    assert all(r["n"] == 2 * r["keys"] for r in got)


def test_equal_rows_are_found_whatever_the_sign_of_zero(spark):
    df = spark.createDataFrame([(1, 0.0), (1, -0.0), (1, None), (None, 0.0), (None, -0.0)], "k long, x double")
    whole = column_profile(df, "t").where("column_name = '*'").first()
    assert (whole["n_rows"], whole["dup_rows"], whole["dup_keys"]) == (5, 2, 3)
