"""Least squares from the distributed moment matrix against NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabsight.operators.linear import (backward_elimination, moment_matrix, ols_from_moments, ols_table,
                                       vif_from_moments)


def _planted(spark, n=4000, seed=11):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(10, 3, n)
    x2 = rng.normal(-5, 1, n) + 0.3 * x1
    x3 = rng.normal(0, 1, n)
    y = 2.0 + 1.5 * x1 - 0.7 * x2 + rng.normal(0, 0.5, n)
    pdf = pd.DataFrame({"y": y, "x1": x1, "x2": x2, "x3": x3})
    return spark.createDataFrame(pdf).repartition(6), pdf


def test_coefficients_match_lstsq(spark):
    df, pdf = _planted(spark)
    m = moment_matrix(df, ["y", "x1", "x2", "x3"])
    fit = ols_from_moments(m, "y", ["x1", "x2", "x3"])
    X = np.column_stack([np.ones(len(pdf)), pdf[["x1", "x2", "x3"]].to_numpy()])
    beta, res, *_ = np.linalg.lstsq(X, pdf.y.to_numpy(), rcond=None)
    assert np.allclose(fit.coef, beta, rtol=1e-9, atol=1e-9)
    assert fit.rss == pytest.approx(float(res[0]), rel=1e-8)
    cov = fit.rss / (len(pdf) - 4) * np.linalg.inv(X.T @ X)
    assert np.allclose(fit.std_err, np.sqrt(np.diag(cov)), rtol=1e-7)
    assert fit.coef[1] == pytest.approx(1.5, abs=0.05)


def test_collinear_terms_get_null_errors_and_infinite_vif(spark):
    df, _ = _planted(spark)
    df = df.withColumn("x4", df.x1 * 2 - df.x3)
    m = moment_matrix(df, ["y", "x1", "x2", "x3", "x4"])
    table = ols_table(ols_from_moments(m, "y", ["x1", "x2", "x3", "x4"]))
    assert table.std_err.isna().all()
    vifs = dict(vif_from_moments(m, ["x1", "x2", "x3", "x4"]))
    assert vifs["x4"] == float("inf") and vifs["x1"] == float("inf")
    assert np.isfinite(vifs["x2"])


def test_backward_elimination_drops_noise(spark):
    df, _ = _planted(spark)
    m = moment_matrix(df, ["y", "x1", "x2", "x3"])
    steps, keep = backward_elimination(m, "y", ["x1", "x2", "x3"])
    assert [s[1] for s in steps] == ["x3"] and keep == ["x1", "x2"]


def test_grouped_moments_equal_separate_passes(spark):
    df, pdf = _planted(spark)
    df = df.withColumn("part", (df.x3 > 0).cast("int"))
    parts = moment_matrix(df, ["y", "x1"], group="part")
    for g in (0, 1):
        sub = pdf[(pdf.x3 > 0).astype(int) == g]
        assert parts[g].n == len(sub)
        assert parts[g].mean[1] == pytest.approx(sub.x1.mean(), rel=1e-12)


def test_residual_trend_follows_a_curve(spark):
    from tabsight.operators.linear import residual_trend
    x = np.linspace(0, 10, 2000)
    pdf = pd.DataFrame({"x": x, "r": np.sin(x)})
    trend = residual_trend(spark.createDataFrame(pdf), "x", "r", points=21, frac=0.05).toPandas().sort_values("x")
    assert len(trend) == 21
    assert np.allclose(trend.trend, np.sin(trend.x), atol=0.05)


def test_logit_vif(spark, data_dir, tmp_path):
    from tabsight.plans import credit
    df = spark.read.parquet(f"{data_dir}/sf0.001/credit_applications.parquet")
    got = dict(credit.logit_vif(spark, f"{data_dir}/sf0.001").collect())
    pdf = df.toPandas()
    x = pd.get_dummies(pdf[["Age", "Credit_amount", "Duration", "Sex", "Housing", "Purpose"]], drop_first=True, dtype=float)
    assert set(got) == set(x.columns)
    inverse = np.linalg.inv(np.corrcoef(x.to_numpy(), rowvar=False))
    assert np.allclose([got[c] for c in x.columns], np.diag(inverse), rtol=1e-7)
    # made up for the test: housing follows from the sex, and all loans last a year
    tied = df.withColumns({"Housing": F.expr("if(Sex = 'male', 'own', 'rent')"), "Duration": F.lit(12)})
    tied.write.parquet(f"{tmp_path}/credit_applications.parquet")
    got = dict(credit.logit_vif(spark, str(tmp_path)).collect())
    assert got["Sex_male"] == got["Housing_rent"] == float("inf") and got["Duration"] is None
    assert all(v >= 1 and np.isfinite(v) for k, v in got.items() if k not in ("Sex_male", "Housing_rent", "Duration"))
