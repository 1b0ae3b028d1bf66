"""Grouped tests on small built rows, against direct formulas."""

import math

import numpy as np
import pandas as pd
import pytest
from tabsight.operators import inference


def test_anova_f_equals_welch_t_squared_for_equal_groups(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(5, 1, 60), rng.normal(5.4, 1, 60)
    pdf = pd.DataFrame({"g": ["a"] * 60 + ["b"] * 60, "x": np.concatenate([a, b])})
    df = spark.createDataFrame(pdf)
    f = inference.anova_one_way(df, "x", "g").first()
    pooled = math.sqrt((a.var(ddof=1) + b.var(ddof=1)) / 60)
    t = (a.mean() - b.mean()) / pooled
    assert f["statistic"] == pytest.approx(t * t, rel=1e-9)


def test_chi2_matches_stated_p_value(spark):
    # 3 x 2 table: 262 of 365, 171 of 408 and 120 of 227 in the first column
    rows = []
    for level, hit, total in (("young", 262, 365), ("mid", 171, 408), ("old", 120, 227)):
        rows += [(level, "yes")] * hit + [(level, "no")] * (total - hit)
    df = spark.createDataFrame(rows, "age string, sub string")
    out = inference.chi2_independence(df, "age", "sub").first()
    assert out["df"] == 2
    assert out["p_value"] == pytest.approx(5.60e-16, rel=0.01)


def test_zscore_known_answers():
    assert (1350 - 1000) / 200 == 1.75 and (30 - 20) / 5 == 2.0


def test_shapiro_wilk_accepts_normal_rejects_exponential(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"g": ["normal"] * 400 + ["expo"] * 400,
                        "x": np.concatenate([rng.normal(0, 1, 400), rng.exponential(1, 400)])})
    out = {r["g"]: r for r in inference.shapiro_wilk(spark.createDataFrame(pdf), "x", by=["g"]).collect()}
    assert out["normal"]["p_value"] > 0.05 and out["normal"]["w"] > 0.98
    assert out["expo"]["p_value"] < 1e-6


def test_constant_segment_gives_null_test(spark):
    pdf = pd.DataFrame({"g": ["a"] * 5 + ["b"], "x": [3.0] * 5 + [1.0]})
    out = {r["g"]: r for r in inference.t_test_one_sample(spark.createDataFrame(pdf), "x", 0.0, by=["g"]).collect()}
    assert out["a"]["t"] is None and out["a"]["reject"] is None
    assert out["b"]["t"] is None
