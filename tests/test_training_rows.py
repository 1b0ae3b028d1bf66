"""Rows that hundreds of small fits read lie in few partitions, whatever the number of shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from tabsight.plans import devices
from tabsight.sources.tables import SCHEMAS


class Reached(Exception):
    pass


class OneAfterAnother:
    """Stands in for a thread pool, so that the first fit ends the test."""
    def __init__(self, max_workers):
        self.map = map

    def __enter__(self):
        return self

    def __exit__(self, *error):
        return False


def made_up(spark, folder, table, rows=240, **given):
    values = {"string": lambda i: F.concat(F.lit("v"), (F.col("id") % (2 + i % 3)).cast("string")),
              "int": (whole := lambda i: 2000 + F.col("id") % (5 + i)), "bigint": whole, "double": lambda i: F.col("id") * (i + 3) % 101 / 10 + 1}
    fields = SCHEMAS[table].fields
    columns = [F.col("id")] + [given.get(f.name, values[f.dataType.simpleString()](i)) for i, f in enumerate(fields[1:])]
    spark.range(rows).select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, fields)]).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("plan, job, table, first", [(devices, "used_price_ensemble_regression", "used_devices", "forest_regressor"),
                                                     ])
def test_fits_read_few_partitions(spark, tmp_path, monkeypatch, plan, job, table, first):
    outcome = F.when(F.col("id") % 3 == 0, "Denied").otherwise("Certified")
    folder, seen = made_up(spark, tmp_path, table, case_status=outcome), []

    class Model:
        def fit(self, df):
            seen.append(df.rdd.getNumPartitions())
            raise Reached

    monkeypatch.setattr(plan, "ThreadPoolExecutor", OneAfterAnother)
    monkeypatch.setattr(plan.ensembles, first, lambda *data, **settings: Model().fit(data[0]) if data else Model())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "48")
    try:
        with pytest.raises(Reached):
            getattr(plan, job)(spark, folder, out_dir=str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen and seen[0] <= 2 * spark.sparkContext.defaultParallelism
