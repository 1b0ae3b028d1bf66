"""Constant columns, time zones, white space and extreme values; all rows are made up for the tests."""

import numpy as np
import pytest
from tabsight.operators.correlation import correlation_pairs
from tabsight.operators.profile import type_census
from tabsight.plans.rides import pickup_time


def test_correlation_of_a_column_constant_on_shared_rows_is_null(spark):
    rows = [(0.1, float(i), None) for i in range(50)] + [(float(i), None, float(i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, "x double, y double, z double").repartition(5)
    got = {(r["col_a"], r["col_b"]): (r["n_pairs"], r["corr"]) for r in
           correlation_pairs(df, [("x", "y"), ("x", "z"), ("y", "z")]).collect()}
    assert got["x", "y"] == (50, None) and got["y", "z"] == (0, None)
    want = np.corrcoef(np.arange(50.0), np.arange(50) % 7)[0, 1]
    assert got["x", "z"][1] == pytest.approx(want, abs=1e-12)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_pickup_hour_is_the_hour_in_the_text(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 on this day does not exist in New York
        df = spark.createDataFrame([("10-03-2024 02:30",), ("31-02-2024 01:00",), ("x",), (None,)], "pickup_dt string")
        got = [r[0] for r in df.select(pickup_time().cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 02:30:00", None, None, None]
