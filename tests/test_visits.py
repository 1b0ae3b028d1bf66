"""Landing-page jobs against plain pandas counts."""

import math
import os

import pandas as pd
import pytest

from tabsight.plans import visits


def upper_tail(z):
    return math.erfc(z / math.sqrt(2)) / 2


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def clean(base):
    df = pd.read_parquet(os.path.join(base, "page_visits.parquet"))
    for c in ("group", "landing_page"):
        df[c] = df[c].str.strip().str.lower()
    return df, df.drop_duplicates("visit_id")


def test_conversion_by_day(spark, base):
    _, df = clean(base)
    df = df.dropna(subset=["landing_page", "converted"])
    got = {r["visit_date"]: r for r in visits.proportion_test_two_by_day(spark, base).collect()}
    days = df.groupby(df["visit_ts"].dt.date)
    assert set(got) == set(days.groups)
    for day, own in days:
        yes = [(own["converted"] == "yes")[own["landing_page"] == p] for p in ("new", "old")]
        n, k = [len(y) for y in yes], [int(y.sum()) for y in yes]
        row = got[day]
        assert [row["n_new"], row["n_old"]] == n
        p = sum(k) / sum(n)
        if min(n) == 0 or p in (0, 1):
            assert row["z"] is None and row["p_value"] is None and row["reject"] is None
            continue
        z = (k[0] / n[0] - k[1] / n[1]) / math.sqrt(p * (1 - p) * (1 / n[0] + 1 / n[1]))
        assert row["z"] == pytest.approx(z, abs=1e-12)
        assert row["p_value"] == pytest.approx(upper_tail(z), rel=1e-6) and row["reject"] == (upper_tail(z) < 0.05)


def test_health_check(spark, base):
    rows, df = clean(base)
    paged = df.dropna(subset=["landing_page"])
    wrong = paged["landing_page"] != paged["group"].map({"control": "old", "treatment": "new"})
    pages, arms = paged.groupby("user_id")["landing_page"].nunique(), df.groupby("user_id")["group"].agg(["nunique", "first"])
    arms = arms[arms["nunique"] == 1]["first"]
    want = {"repeated_views": (len(rows), len(rows) - len(df)), "wrong_page": (len(paged), int(wrong.sum())),
            "both_pages": (len(pages), int((pages == 2).sum())), "arm_sizes": (len(arms), int((arms == "treatment").sum())),
            "busiest_visitor": (len(df), int(df["user_id"].value_counts().max()))}
    got = {r["check_name"]: r for r in visits.ab_test_health_check(spark, base).collect()}
    assert {k: (r["n_total"], r["n_found"]) for k, r in got.items()} == want
    n, k = want["arm_sizes"]
    assert got["arm_sizes"]["p_value"] == pytest.approx(2 * upper_tail(abs(2 * k - n) / math.sqrt(n)), rel=1e-6)
    assert all((r["p_value"] is None) == (name != "arm_sizes") for name, r in got.items())


def test_health_check_without_visits(spark, data_dir, tmp_path):
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "page_visits.parquet")).limit(0).write.parquet(f"{tmp_path}/page_visits.parquet")
    got = visits.ab_test_health_check(spark, str(tmp_path)).collect()
    assert len(got) == 5 and all(r["n_total"] == r["n_found"] == 0 and r["share"] is None and r["p_value"] is None for r in got)
    assert visits.subscription_curve(spark, str(tmp_path)).count() == 0
