"""Text files: what is written comes back, and broken records are set aside."""

import pytest
from pyspark.sql import types as T

from tabsight.plans.subscribers import from_files
from tabsight.sources import read_csv, write_table

SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("some_text", T.StringType()), T.StructField("x", T.DoubleType())])


def test_text_survives_the_file(spark, tmp_path):
    texts = [None, "", " ", "  outer\t", "a,b", '"', '""', 'say "hi"', "\\", '\\"', "two\nlines", "\r\nends\r\n", "\r", "é ß 漢 😀", "null", "#", "'", ",", '",\n"']
    rows = [(i, t, None if i % 3 else i / 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).toDF("row.id", "some.text", "x")
    path = write_table(df.coalesce(1), str(tmp_path / "t"), fmt="csv")
    good, broken = read_csv(spark, path, SCHEMA)
    assert sorted(map(tuple, good.collect())) == rows and broken.count() == 0


def test_broken_records_are_set_aside(spark, tmp_path):
    # records damaged on purpose
    (tmp_path / "t.csv").write_text('row.id,some.text,x\n1,fine,0.5\ntwo,wrong type,1\n3,short\n4,long,1,2\n5,"",\n')
    good, broken = read_csv(spark, str(tmp_path), SCHEMA)
    assert sorted(map(tuple, good.collect())) == [(1, "fine", 0.5), (5, "", None)]
    assert sorted(r["record"] for r in broken.collect()) == ["3,short", "4,long,1,2", "two,wrong type,1"]


def test_other_headers_and_broken_files_stop_the_load(spark, tmp_path):
    (tmp_path / "t.csv").write_text("row.id,other,x\n1,a,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path), SCHEMA)[0].collect()
    header = "subscriber.id,State,Account.Length,Area.Code,Phone,Intl.Plan,VMail.Plan,VMail.Message," + ",".join(
        f"{p}.{m}" for p in ("Day", "Eve", "Night", "Intl") for m in ("Mins", "Calls", "Charge")) + ",CustServ.Calls,Churn\n"
    (tmp_path / "s").mkdir()
    (tmp_path / "s" / "t.csv").write_text(header + "1,OH\n")
    with pytest.raises(ValueError, match="broken record '1,OH'"):
        from_files(spark, {"train": str(tmp_path / "s")})
