"""Chart tables on rows whose figures are known."""

from pyspark.sql import functions as F

from tabsight.operators.chartdata import distribution_by_target


def test_distribution_sends_out_the_statistics_and_not_the_rows(spark, tmp_path):
    ids = F.col("id")
    spark.range(6000).select((ids % 60).cast("int").alias("a"), (ids % 7).cast("int").alias("b"), (ids % 2).cast("int").alias("y")) \
        .write.parquet(str(tmp_path / "rows"))
    out = distribution_by_target(spark.read.parquet(str(tmp_path / "rows")), ["a", "b"], "y", bins=30)
    plan = out._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "predictor" in line and "y#" not in line]
    assert joins and all("BuildRight" in line for line in joins)
    got = {(r["predictor"], r["y"]): r for r in out.collect()}
    assert len(got) == 4
    assert got["a", 0]["bin_counts"] == [100] * 30
    assert (got["a", 1]["min"], got["a", 1]["max"], got["a", 1]["median"]) == (1.0, 59.0, 30.0)
