"""Named analysis jobs over the raw tables, grouped by subject.

Each job is a function ``job(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` (one Parquet file per table) and returns a
result with a fixed schema.  Where plain SQL can state the result, the SQL
is kept beside the job as a constant named ``<JOB>_SQL``; tests run it on
DuckDB over the same files and compare.
"""
