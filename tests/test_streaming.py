"""The streaming daily-visitor job agrees with the batch job on closed days."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tabsight.plans.visits import approx_distinct_visitors
from tabsight.streaming.visitors import start_daily_visitors


def test_stream_matches_batch_visits(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    run = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(run, "src")
    os.makedirs(src)
    shutil.copy(os.path.join(base, "page_visits.parquet"), os.path.join(src, "part-0.parquet"))
    q = start_daily_visitors(spark, src, os.path.join(run, "out"), os.path.join(run, "ckpt"), available_now=True)
    q.awaitTermination(600)
    streamed = spark.read.parquet(os.path.join(run, "out"))
    batch = approx_distinct_visitors(spark, base)
    joined = streamed.alias("s").join(batch.alias("b"), ["visit_date", "group"])
    assert streamed.count() > 0
    assert joined.count() == streamed.count()
    assert joined.where(F.col("s.visits") != F.col("b.visits")).count() == 0
