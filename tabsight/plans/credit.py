"""Credit application jobs: categorical profiles, imputation and encoding,
risk rates per level, rebalancing, and the risk models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tabsight.functions.columns import safe_div, string_columns
from tabsight.operators import chartdata, clean, crosstab, forest, linear, metrics, profile, sampling
from tabsight.operators.encode import fit_levels, one_hot_encode, ordinal_encode as encode_codes
from tabsight.operators.models import (class1_metrics, fit_l2_logistic, fit_logit,
                                       logit_backward_elimination, positive_probability, tree_classifier,
                                       with_features)
from tabsight.sources import read_table
from tabsight.sources.tables import SCHEMAS

TABLE = "credit_applications"
SEED = 42
ATTRIBUTES = ["Sex", "Job", "Housing", "Saving_accounts", "Checking_account", "Purpose"]

SAVING_CODES = {"little": 0, "moderate": 1, "quite rich": 2, "rich": 3}
CHECKING_CODES = {"little": 0, "moderate": 1, "rich": 2}
# Ordered code tables of the account-balance levels.


def _applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def distribution_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """How age, credit amount and duration are distributed among good and bad risks."""
    return chartdata.distribution_by_target(_applications(spark, base_dir), ["Age", "Credit_amount", "Duration"], "Risk")


DISTRIBUTION_BY_TARGET_SQL = """
WITH v AS (UNPIVOT (SELECT Risk, Age::BIGINT AS Age, Credit_amount::BIGINT AS Credit_amount, Duration::BIGINT AS Duration
                    FROM credit_applications) ON Age, Credit_amount, Duration INTO NAME predictor VALUE x),
s AS (SELECT predictor, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1),
b AS (SELECT v.*, lo, hi, CASE WHEN hi = lo THEN 0 ELSE least(30 * (x - lo) // (hi - lo), 29) END AS bin FROM v JOIN s USING (predictor)),
f AS (SELECT predictor, Risk, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1, 2)
SELECT predictor, Risk, count(*) AS n, avg(x) AS mean, min(x)::DOUBLE AS min, any_value(q1) AS q1, median(x) AS median,
       any_value(q3) AS q3, max(x)::DOUBLE AS max,
       min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))::DOUBLE AS whisker_lo, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))::DOUBLE AS whisker_hi,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers, any_value(hi - lo) / 30 AS bin_width,
       list_transform(range(30), lambda i: len(list_filter(list(bin), lambda y: y = i))) AS bin_counts
FROM b JOIN f USING (predictor, Risk) GROUP BY 1, 2
"""


def format_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and percentages of every categorical column as bar labels."""
    return chartdata.bar_labels(_applications(spark, base_dir), ["Risk", *ATTRIBUTES])


FORMAT_LABELS_SQL = """
WITH v AS (UNPIVOT (SELECT Risk::VARCHAR AS Risk, Sex, Job::VARCHAR AS Job, Housing, Saving_accounts, Checking_account, Purpose
                    FROM credit_applications) ON COLUMNS(*) INTO NAME feature VALUE level),
c AS (SELECT feature, level, count(*) AS n, (SELECT count(*) FROM credit_applications) AS total FROM v GROUP BY 1, 2),
t AS (SELECT *, (n * 2000 + total) // (total * 2) AS tenths FROM c)
SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, level) AS INTEGER) AS position,
       CAST(n AS VARCHAR) AS count_label, (tenths // 10) || '.' || (tenths % 10) || '%' AS percent_label
FROM t
"""


def impute_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing savings and checking levels filled with each column's mode."""
    df = clean.impute_by_type(_applications(spark, base_dir), text_columns=["Saving_accounts", "Checking_account"])
    return df.select("applicant_id", "Saving_accounts", "Checking_account")


IMPUTE_BY_TYPE_SQL = """
WITH m AS (SELECT
  (SELECT Saving_accounts FROM credit_applications WHERE Saving_accounts IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS s,
  (SELECT Checking_account FROM credit_applications WHERE Checking_account IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS c)
SELECT applicant_id, coalesce(Saving_accounts, s) AS Saving_accounts, coalesce(Checking_account, c) AS Checking_account
FROM credit_applications, m
"""


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Savings and checking levels as fixed codes, -1 for null or unknown."""
    df = encode_codes(_applications(spark, base_dir),
                      {"Saving_accounts": SAVING_CODES, "Checking_account": CHECKING_CODES},
                      names={"Saving_accounts": "saving_code", "Checking_account": "checking_code"})
    return df.select("applicant_id", "saving_code", "checking_code")


ORDINAL_ENCODE_SQL = """
SELECT applicant_id,
  CAST(CASE Saving_accounts WHEN 'little' THEN 0 WHEN 'moderate' THEN 1 WHEN 'quite rich' THEN 2
       WHEN 'rich' THEN 3 ELSE -1 END AS INTEGER) AS saving_code,
  CAST(CASE Checking_account WHEN 'little' THEN 0 WHEN 'moderate' THEN 1 WHEN 'rich' THEN 2 ELSE -1 END AS INTEGER)
    AS checking_code
FROM credit_applications
"""


def crosstab_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purpose by risk, zero-filled, with totals."""
    df = _applications(spark, base_dir).where(F.col("Purpose").isNotNull() & F.col("Risk").isNotNull())
    out = crosstab.crosstab_margins(df, "Purpose", {"risk_0": F.col("Risk") == 0, "risk_1": F.col("Risk") == 1},
                                    row_alias="purpose")
    return out.select("purpose", "risk_0", "risk_1", "total")


CROSSTAB_MARGINS_SQL = """
WITH c AS (SELECT Purpose AS purpose, count(*) FILTER (WHERE Risk = 0) AS risk_0,
                  count(*) FILTER (WHERE Risk = 1) AS risk_1
           FROM credit_applications WHERE Purpose IS NOT NULL AND Risk IS NOT NULL GROUP BY 1)
SELECT purpose, risk_0, risk_1, risk_0 + risk_1 AS total FROM c
UNION ALL SELECT 'All', CAST(sum(risk_0) AS BIGINT), CAST(sum(risk_1) AS BIGINT),
                 CAST(sum(risk_0 + risk_1) AS BIGINT) FROM c
"""


def target_rate_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good and bad risk counts and the bad-risk share per attribute level, ranked."""
    out = crosstab.target_rate_by_level(_applications(spark, base_dir), ATTRIBUTES, "Risk")
    return out.select("feature", "level", F.col("n").cast("bigint").alias("n"),
                      F.col("n_neg").cast("bigint").alias("n_risk_0"), F.col("n_pos").cast("bigint").alias("n_risk_1"),
                      F.col("share_pos").alias("share_risk_1"), F.col("rank").cast("int").alias("rank"))


def _rate_sql() -> str:
    body = "\n  UNION ALL ".join(
        f"SELECT '{a}' AS feature, CAST({a} AS VARCHAR) AS level, Risk FROM credit_applications" for a in ATTRIBUTES)
    return f"""
WITH long AS ({body}),
c AS (SELECT feature, level, count(*) AS n, count(*) FILTER (WHERE Risk = 0) AS n_risk_0,
             count(*) FILTER (WHERE Risk = 1) AS n_risk_1 FROM long WHERE level IS NOT NULL GROUP BY 1, 2)
SELECT feature, level, n, n_risk_0, n_risk_1, n_risk_1 / n AS share_risk_1,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n_risk_1 / n DESC, level) AS INTEGER) AS rank FROM c
"""


TARGET_RATE_BY_LEVEL_SQL = _rate_sql()


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, distinct count, top level and its frequency for every text column."""
    df = _applications(spark, base_dir)
    return profile.describe_categorical(df, string_columns(df))


def _text_long_sql() -> str:
    cols = [f.name for f in SCHEMAS[TABLE].fields if f.dataType.simpleString() == "string"]
    return "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM credit_applications" for c in cols)


DESCRIBE_CATEGORICAL_SQL = f"""
WITH long AS ({_text_long_sql()}),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
names AS (SELECT column_name, count(value) AS count FROM long GROUP BY 1)
SELECT names.column_name, names.count, count(c.value) AS n_unique, arg_min(c.value, (-c.n, c.value)) AS top,
       max(c.n) AS freq
FROM names LEFT JOIN c USING (column_name) GROUP BY names.column_name, names.count
"""


def distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct counts, null and identifier flags, and levels of small columns."""
    return profile.distinct_profile(_applications(spark, base_dir))


def _distinct_sql() -> str:
    cols = [f.name for f in SCHEMAS[TABLE].fields]
    body = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM credit_applications" for c in cols)
    return f"""
WITH long AS ({body}),
s AS (SELECT column_name, count(*) AS n_rows, count(value) AS non_null, count(DISTINCT value) AS n_distinct,
             list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS lv
      FROM long GROUP BY 1)
SELECT column_name, n_distinct, non_null < n_rows AS has_null, n_distinct = n_rows AND non_null = n_rows AS is_id,
       CASE WHEN n_distinct <= 20 THEN lv END AS levels
FROM s
"""


DISTINCT_PROFILE_SQL = _distinct_sql()


def mode_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every most frequent value of each text column and its percentage."""
    df = _applications(spark, base_dir)
    return profile.mode_share(df, string_columns(df))


MODE_SHARE_SQL = f"""
WITH long AS ({_text_long_sql()}),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
m AS (SELECT column_name, max(n) AS mx, sum(n) AS nn FROM c GROUP BY 1)
SELECT c.column_name, value AS mode, n, 100.0 * n / nn AS pct FROM c JOIN m USING (column_name) WHERE n = mx
"""


def undersample(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """All bad-risk rows and as many hash-chosen good-risk rows."""
    df = _applications(spark, base_dir).where(F.col("Risk").isNotNull())
    return sampling.undersample(df, "applicant_id", "Risk", seed).select("applicant_id", "Risk")


# ------------------------------------------------------------- models

NUMERIC = ["Age", "Credit_amount", "Duration"]
LOGIT_CATEGORIES = ["Sex", "Housing", "Purpose"]
TREE_CATEGORIES = ["Sex", "Housing", "Saving_accounts", "Checking_account", "Purpose"]


def credit_design(df: DataFrame, categories: list[str]) -> tuple[DataFrame, list[str]]:
    """Numeric terms plus one-hot indicators (first sorted level dropped, null
    giving zeros); returns the frame and the feature names in order."""
    levels = fit_levels(df, categories)
    out, groups = one_hot_encode(df, levels, drop_first=True, keep_source=True)
    return out, NUMERIC + [n for c in categories for n in groups[c]]


def logit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised logit of bad risk with Wald tests, intervals and odds ratios."""
    df = _applications(spark, base_dir).where(F.col("Risk").isNotNull())
    design, features = credit_design(df, LOGIT_CATEGORIES)
    table, _ = fit_logit(design, "Risk", features)
    return spark.createDataFrame(table, "term string, coef double, std_err double, z double, p_value double, "
                                        "ci_lo double, ci_hi double, odds_ratio double, pct_change double, "
                                        "n bigint, converged boolean")


def logit_vif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation factor of each term of the credit logit, without its constant.

    Infinite for a term that the others determine exactly, null for one that never varies.
    """
    design, features = credit_design(_applications(spark, base_dir), LOGIT_CATEGORIES)
    moments = linear.moment_matrix(design, features).standardised()
    return spark.createDataFrame(linear.vif_from_moments(moments, features), "term string, vif double")


def logistic_classifier(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    """Coefficients of the L2-penalised (C = 1) logistic classifier of risk."""
    df = _applications(spark, base_dir).where(F.col("Risk").isNotNull())
    design, features = credit_design(df, LOGIT_CATEGORIES)
    model, n = fit_l2_logistic(design, "Risk", features, C=C)
    rows = [("intercept", float(model.intercept), n)] + [
        (f, float(b), n) for f, b in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coef double, n bigint")


def _train_test(df: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    split = sampling.random_split(df, "applicant_id", 0.3, seed)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def validation_curve(spark: SparkSession, base_dir: str, depths=range(1, 11), seed: int = SEED) -> DataFrame:
    """Train and test accuracy, recall and F1 of Gini trees of depth 1 to 10.

    One tree of the greatest depth is grown.  A smaller depth is the same tree cut earlier, so a
    single pass over the rows scores all depths.
    """
    df = _applications(spark, base_dir).where(F.col("Risk").isNotNull())
    design, features = credit_design(df, TREE_CATEGORIES)
    split = sampling.random_split(design, "applicant_id", 0.3, seed).withColumn("fold", (F.col("split") == "test").cast("int"))
    rows = forest.binned(split, features, "Risk", "applicant_id", "fold", seed)
    tree = forest.grow(rows.where("fold = 0"), [forest.TreeSpec(-1, len(features), resampled=False)], len(features), max(depths))
    scores = forest.fold_scores(rows, tree, len(features), [(d, 2) for d in depths], [1], own_fold=False)
    return scores.select(F.col("depth").alias("max_depth"), F.when(F.col("fold") == 0, "train").otherwise("test").alias("split"),
                         ((F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))).alias("accuracy"),
                         F.coalesce(safe_div(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"),
                         F.coalesce(safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)).alias("f1"))


def credit_risk_scoring(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Logit with insignificant terms removed; thresholds from the ROC (Youden)
    and precision-recall (balanced) curves; train and test metrics at each.

    Columns: threshold_rule, threshold, split, n_rows, accuracy, recall,
    precision, f1, n_terms.
    """
    df = _applications(spark, base_dir).where(F.col("Risk").isNotNull())
    design, features = credit_design(df, LOGIT_CATEGORIES)
    train, test = _train_test(design, seed)
    keep, _ = logit_backward_elimination(train, "Risk", features)
    table, model = fit_logit(train, "Risk", keep)
    coef = dict(zip(table["term"], table["coef"]))
    eta = F.lit(float(coef["const"]))
    for f in keep:
        eta = eta + F.lit(float(coef[f])) * F.col(f"`{f}`").cast("double")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    scored_train = train.select(F.col("Risk").alias("label"), prob.alias("score"))
    scored_test = test.select(F.col("Risk").alias("label"), prob.alias("score"))
    youden = metrics.threshold_youden(metrics.roc_curve(scored_train, "label", "score")).first()["threshold"]
    balanced = metrics.threshold_balanced(
        metrics.precision_recall_curve(scored_train, "label", "score")).first()["threshold"]
    rows = []
    for rule, t in (("default", 0.5), ("youden", youden), ("balanced", balanced)):
        for split, part in (("train", scored_train), ("test", scored_test)):
            m = class1_metrics(part, "label", "score", float(t)).first()
            rows.append((rule, float(t), split, m["n_rows"], m["accuracy"], m["recall"], m["precision"], m["f1"],
                         len(keep) + 1))
    return spark.createDataFrame(rows, "threshold_rule string, threshold double, split string, n_rows bigint, "
                                       "accuracy double, recall double, precision double, f1 double, n_terms int")
