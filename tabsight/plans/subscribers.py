"""Telecom subscriber jobs: usage distributions, correlations with churn,
summaries, resampling and the churn model comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from tabsight.functions.columns import hash_uniform, numeric_columns
from tabsight.functions.order import values_at
from tabsight.operators import chartdata, correlation, crosstab, inference, profile, sampling, table
from tabsight.operators.linear import complete_rows
from tabsight.operators.models import (boosted_classifier, fit_pipeline, forest_classifier,
                                       multiclass_summary, tree_classifier)
from tabsight.session import output_root
from tabsight.sources import read_csv, read_table, write_table
from tabsight.sources.tables import SCHEMAS

TABLE = "subscribers"
SEED = 42
PERIODS = ("Day", "Eve", "Night", "Intl")
USAGE = ["Account_Length", "VMail_Message"] + [f"{p}_{m}" for p in PERIODS for m in ("Mins", "Calls", "Charge")] \
    + ["CustServ_Calls"]
# The fifteen numeric usage columns of an account.


def _subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty equal-width bins of day minutes per churn class, empty bins kept."""
    df = _subscribers(spark, base_dir).withColumnRenamed("Churn", "churn")
    out = chartdata.histogram(df, "Day_Mins", 30, by=["churn"])
    return out.select(F.col("churn").cast("int").alias("churn"), F.col("bin").cast("int").alias("bin"),
                      "bin_lo", "bin_hi", "n", "density")


HISTOGRAM_SQL = """
WITH v AS (SELECT Churn AS churn, Day_Mins AS x FROM subscribers WHERE Day_Mins IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM v),
b AS (SELECT churn, CASE WHEN w > 0 THEN least(floor((x - lo) / w), 29) ELSE 0 END AS bin FROM v, r),
c AS (SELECT churn, bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT churn, count(*) AS gn FROM v GROUP BY 1),
grid AS (SELECT churn, gn, unnest(range(30)) AS bin FROM g)
SELECT CAST(grid.churn AS INTEGER) AS churn, CAST(grid.bin AS INTEGER) AS bin, lo + grid.bin * w AS bin_lo,
       lo + (grid.bin + 1) * w AS bin_hi, coalesce(n, 0) AS n,
       CASE WHEN w > 0 THEN coalesce(n, 0) / (gn * w) END AS density
FROM grid CROSS JOIN r LEFT JOIN c ON c.churn IS NOT DISTINCT FROM grid.churn AND c.bin = grid.bin
"""


def pair_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """2-D bin counts of day against evening minutes per churn class."""
    df = _subscribers(spark, base_dir).withColumnRenamed("Churn", "churn")
    out = chartdata.pair_density(df, "Day_Mins", "Eve_Mins", 20, by=["churn"])
    return out.select(F.col("churn").cast("int").alias("churn"), "bin_x", "bin_y", "n")


PAIR_DENSITY_SQL = """
WITH v AS (SELECT Churn AS churn, Day_Mins AS x, Eve_Mins AS y FROM subscribers
           WHERE Day_Mins IS NOT NULL AND Eve_Mins IS NOT NULL),
r AS (SELECT min(x) AS xlo, (max(x) - min(x)) / 20 AS wx, min(y) AS ylo, (max(y) - min(y)) / 20 AS wy FROM v)
SELECT CAST(churn AS INTEGER) AS churn,
       CAST(CASE WHEN wx > 0 THEN least(floor((x - xlo) / wx), 19) ELSE 0 END AS INTEGER) AS bin_x,
       CAST(CASE WHEN wy > 0 THEN least(floor((y - ylo) / wy), 19) ELSE 0 END AS INTEGER) AS bin_y,
       count(*) AS n
FROM v, r GROUP BY 1, 2, 3
"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of the usage columns and churn, pairwise complete."""
    return correlation.correlation_matrix(_subscribers(spark, base_dir), USAGE + ["Churn"])


def _pairs_sql(cols: list[str], pairs: str) -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM subscribers"
        for a, b in pairs)
    return unions


def _correlation_sql(pairs: list[tuple[str, str]]) -> str:
    body = _pairs_sql([], pairs)
    return f"""
WITH p AS ({body}),
s AS (SELECT col_a, col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs,
             corr(x, y) AS r,
             var_samp(CASE WHEN y IS NOT NULL THEN x END) AS va, var_samp(CASE WHEN x IS NOT NULL THEN y END) AS vb
      FROM p GROUP BY 1, 2)
SELECT col_a, col_b, n_pairs,
       CASE WHEN n_pairs >= 2 AND va > 0 AND vb > 0 THEN (CASE WHEN col_a = col_b THEN 1.0
            ELSE greatest(-1.0, least(1.0, r)) END) END AS corr
FROM s"""


_ALL17 = USAGE + ["Churn"]
CORRELATION_MATRIX_SQL = _correlation_sql([(a, b) for a in _ALL17 for b in _ALL17])


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage columns ranked by signed correlation with churn."""
    out = correlation.target_correlation(_subscribers(spark, base_dir), USAGE, "Churn")
    return out.select("column_name", "corr", F.col("rank").cast("int").alias("rank"))


TARGET_CORRELATION_SQL = f"""
WITH c AS ({_correlation_sql([(a, "Churn") for a in USAGE])})
SELECT col_a AS column_name, corr,
       CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, col_a) AS INTEGER) AS rank FROM c
"""


def strongest_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pair of distinct usage columns with the largest signed correlation."""
    return correlation.strongest_pair(_subscribers(spark, base_dir), USAGE)


_SORTED = sorted(USAGE)
STRONGEST_PAIR_SQL = f"""
WITH c AS ({_correlation_sql([(a, b) for i, a in enumerate(_SORTED) for b in _SORTED[i + 1:]])})
SELECT col_a, col_b, corr FROM c WHERE corr IS NOT NULL ORDER BY corr DESC, col_a, col_b LIMIT 1
"""


def count_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers per international plan with churn outcomes in two columns."""
    out = crosstab.count_pivot(_subscribers(spark, base_dir), "Intl_Plan",
                               {"churn_0": F.col("Churn") == 0, "churn_1": F.col("Churn") == 1})
    return out.select(F.col("Intl_Plan").cast("int").alias("intl_plan"), "churn_0", "churn_1")


COUNT_PIVOT_SQL = """
SELECT CAST(Intl_Plan AS INTEGER) AS intl_plan, count(*) FILTER (WHERE Churn = 0) AS churn_0,
       count(*) FILTER (WHERE Churn = 1) AS churn_1
FROM subscribers GROUP BY 1
"""


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column."""
    df = _subscribers(spark, base_dir)
    return profile.describe_numeric(df, numeric_columns(df, exclude=["subscriber_id"]))


def _describe_sql() -> str:
    cols = [f.name for f in SCHEMAS[TABLE].fields
            if f.dataType.simpleString() in ("int", "bigint", "double") and f.name != "subscriber_id"]
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"""
WITH long AS (UNPIVOT (SELECT {casts} FROM subscribers) ON {", ".join(cols)} INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM long GROUP BY 1
"""


DESCRIBE_NUMERIC_SQL = _describe_sql()


def chi2_variance_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-tail chi-square test per state that day-minute variance exceeds 2500."""
    return inference.chi2_variance_test(_subscribers(spark, base_dir), "Day_Mins", 2500.0, by=["State"])


def stratified_sample(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """A seeded sample of about 80% of each churn class."""
    df = _subscribers(spark, base_dir).dropDuplicates()
    out = sampling.stratified_sample(df, "subscriber_id", "Churn", {0: 0.8, 1: 0.8}, seed)
    return out.select("subscriber_id", "Churn")


STRATIFIED_SAMPLE_SQL = f"""
SELECT subscriber_id, Churn FROM (SELECT DISTINCT * FROM subscribers)
WHERE Churn IN (0, 1)
  AND ('0x' || substr(md5('{SEED}:' || CAST(subscriber_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 < 0.8
"""


def from_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One typed table from the CSV data sets that subscribers arrive in.

    ``paths`` maps a data set's name, kept in ``dataset``, to its folder.  The plan flags are text, as
    models take them for categories.  A broken record stops the load with an example.
    """
    flags = ("Intl_Plan", "VMail_Plan")
    schema = StructType([StructField(f.name, StringType() if f.name in flags else f.dataType)
                         for f in SCHEMAS[TABLE] if f.name != "dataset"])
    tables = []
    for name, path in paths.items():
        rows, broken = read_csv(spark, path, schema)
        example = broken.first()
        if example is not None:
            raise ValueError(f"{path}: broken record {example['record']!r}")
        tables.append(rows.withColumn("dataset", F.lit(name)))
    return reduce(DataFrame.union, tables)


def resampled_means(spark: SparkSession, base_dir: str, replicates: int = 1000, size: int = 50,
                    seed: int = SEED) -> DataFrame:
    """Means of ``replicates`` draws of ``size`` day-minute values with replacement.

    A draw picks rank floor(hash(seed, draw) * N) of the sorted values, and every row is
    equally likely to stand there.  Only the ranks drawn are looked up, so the table is neither
    sorted nor numbered.  The number of draws is set by the parameters, not the data.
    """
    pop = _subscribers(spark, base_dir).select("subscriber_id", "Day_Mins").where(F.col("Day_Mins").isNotNull())
    pop = pop.select(F.lit(0).alias("all"), F.col("Day_Mins").cast("double").alias("v"))
    n_pop = pop.count()
    draws = spark.range(replicates * size).select(
        (F.col("id") / size).cast("int").alias("replicate"),
        F.floor(hash_uniform(seed, F.col("id")) * F.lit(n_pop)).cast("bigint").alias("rank"))
    at = values_at(pop, draws.select(F.lit(0).alias("all"), "rank").distinct(), ["all"])
    picked = draws.join(at.select("rank", F.col("v").alias("Day_Mins")), "rank")
    out = picked.groupBy("replicate").agg(F.count(F.lit(1)).cast("int").alias("n_drawn"),
                                          F.avg("Day_Mins").alias("mean"))
    return out.select((F.col("replicate") + 1).cast("int").alias("replicate"), "n_drawn", "mean")


def churn_model_comparison(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           seed: int = SEED) -> DataFrame:
    """Tree, forest and boosted churn classifiers trained on the train file.

    Train rows are sampled ~80% per class with a seed, then split ~80/20
    into fit and validation rows by key hash; test rows come from the test
    file.  Each fitted pipeline (assembly plus model) is saved; the metric
    table is written and returned from the written copy.
    """
    out_dir = out_dir or output_root(spark, "churn_model_comparison")
    raw = _subscribers(spark, base_dir).dropDuplicates()
    prepared = raw.withColumns({"Intl_Plan": F.col("Intl_Plan").cast("string"),
                                "VMail_Plan": F.col("VMail_Plan").cast("string"),
                                "label": F.col("Churn").cast("int").cast("double")})
    prepared = complete_rows(prepared, USAGE + ["label"])
    train_file = prepared.where(F.col("dataset") == "train")
    test_rows = prepared.where(F.col("dataset") == "test")
    sampled = sampling.stratified_sample(train_file, "subscriber_id", "Churn", {0: 0.8, 1: 0.8}, seed)
    split = sampling.random_split(sampled, "subscriber_id", 0.2, seed + 1)
    fit_rows = split.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    valid_rows = split.where(F.col("split") == "test")
    models = {"decision_tree": tree_classifier(max_depth=5, seed=seed),
              "random_forest": forest_classifier(trees=100, max_depth=5, seed=seed),
              "gbt": boosted_classifier(rounds=50, max_depth=5, seed=seed)}
    results = []
    try:
        for name, est in models.items():
            pipe = fit_pipeline(fit_rows, USAGE, est)
            pipe.write().overwrite().save(f"{out_dir}/models/{name}")
            for split_name, part in (("validation", valid_rows), ("test", test_rows)):
                row = multiclass_summary(pipe.transform(part)).first()
                results.append((name, split_name, row["n_rows"], row["accuracy"], row["weighted_recall"],
                                row["weighted_precision"]))
    finally:
        fit_rows.unpersist()
    table = spark.createDataFrame(results, "model string, split string, n_rows bigint, accuracy double, "
                                           "weighted_recall double, weighted_precision double")
    write_table(table, f"{out_dir}/metrics", mode="overwrite")
    return spark.read.parquet(f"{out_dir}/metrics")


def head_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first and the last five subscribers by id, with all columns."""
    df = read_table(spark, base_dir, TABLE).dropDuplicates()
    order = Window.partitionBy("part").orderBy("subscriber_id")
    ends = [table.head_tail(df, ["subscriber_id"], 5, tail=last).withColumn("part", F.lit("tail" if last else "head"))
            for last in (False, True)]
    return ends[0].union(ends[1]).select("part", F.row_number().over(order).alias("position"), *df.columns)


HEAD_TAIL_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscribers),
r AS (SELECT *, row_number() OVER (ORDER BY subscriber_id) AS up, row_number() OVER (ORDER BY subscriber_id DESC) AS down FROM d)
SELECT 'head' AS part, up::INT AS position, * EXCLUDE (up, down) FROM r WHERE up <= 5
UNION ALL
SELECT 'tail', (row_number() OVER (ORDER BY subscriber_id))::INT, * EXCLUDE (up, down) FROM r WHERE down <= 5"""
