"""Exact quantiles, dense row numbers and running totals against NumPy."""

import numpy as np
import pandas as pd
import pytest

from tabsight.functions.order import exact_quantiles, numbered, quantile_columns, running_totals, values_at


def _frame(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "g": rng.choice(["a", "b", "c"], n, p=[0.7, 0.2, 0.1]),
        "v": np.round(rng.normal(50, 10, n), 1),
        "k": np.arange(n),
    })
    pdf.loc[::97, "v"] = np.nan  # a few missing values
    return spark.createDataFrame(pdf), pdf


@pytest.mark.parametrize("ranges", [40, 1 << 16])      # 4: several narrowings
def test_exact_quantiles_match_numpy(spark, ranges):
    df, pdf = _frame(spark)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "v", qs, by=["g"], ranges=ranges).toPandas()
    for g, sub in pdf.dropna().groupby("g"):
        for qv in qs:
            row = got[(got.g == g) & (np.isclose(got.q, qv))]
            assert len(row) == 1
            assert row.value.iloc[0] == pytest.approx(np.quantile(sub.v, qv), rel=1e-12)
            assert row.n.iloc[0] == len(sub)


def test_quantiles_survive_repartitioning(spark):
    df, _ = _frame(spark)
    a = quantile_columns(df, "v", {"med": 0.5}, ranges=200).first()["med"]
    b = quantile_columns(df.repartition(7, "k"), "v", {"med": 0.5}, ranges=200).first()["med"]
    assert a == b


def test_numbered_is_dense_and_ordered(spark):
    df, pdf = _frame(spark)
    out = numbered(df.where("v is not null"), ["v", "k"]).toPandas()
    assert sorted(out.row_no) == list(range(len(out)))
    out = out.sort_values("row_no")
    assert list(zip(out.v, out.k)) == sorted(zip(out.v, out.k))


def test_numbers_start_anew_in_each_group(spark):
    df, pdf = _frame(spark)
    out = numbered(df, ["k"], by=["g"], start=1).toPandas().sort_values("k")
    assert list(out.row_no) == list(pdf.groupby("g").cumcount() + 1)


def test_values_at_extreme_and_repeated_values(spark):
    values = [-1.7e308, -5e-324, 0.0, 0.0, 0.0, 3.0, 3.0, 1.7e308]
    df = spark.createDataFrame([(None, v) for v in values], "g string, v double")
    wanted = spark.createDataFrame([(None, r) for r in range(8)], "g string, rank long")
    got = sorted(tuple(r)[1:] for r in values_at(df, wanted, ["g"], ranges=3).collect())
    assert got == [(r, v, values.index(v)) for r, v in enumerate(values)]


def test_running_totals_descending(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"s": np.unique(rng.random(500)), })
    pdf["c"] = rng.integers(0, 5, len(pdf))
    got = running_totals(spark.createDataFrame(pdf), "s", ["c"]).toPandas().sort_values("s")
    want = pdf.sort_values("s", ascending=False).assign(cum=lambda d: d.c.cumsum()).sort_values("s")
    assert list(got.cum_c) == list(want.cum)


def test_column_aggregates_match_pandas(spark):
    from tabsight.operators.profile import column_aggregates
    df, pdf = _frame(spark)
    row = column_aggregates(df, ["v", "k"]).where("column_name = 'v'").first()
    v = pdf.v.dropna()
    assert row["median"] == pytest.approx(v.median()) and row["std"] == pytest.approx(v.std())
    assert row["sum"] == pytest.approx(v.sum()) and row["min"] == v.min()


def test_head_tail_orders_by_key(spark):
    from tabsight.operators.table import head_tail
    df, _ = _frame(spark)
    assert [r.k for r in head_tail(df, ["k"], 3).collect()] == [0, 1, 2]
    assert [r.k for r in head_tail(df, ["k"], 2, tail=True).collect()] == [2998, 2999]
