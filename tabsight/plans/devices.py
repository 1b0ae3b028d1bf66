"""Used-device jobs: price distributions and fits, group imputation, outlier
clipping, a fixed-rule regression check, and the least-squares price model
with its diagnostics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tabsight.functions import distributions as dist, special
from tabsight.functions.order import numbered
from tabsight.operators import chartdata, clean, ensembles, inference, metrics, sampling
from tabsight.operators.encode import fit_levels, one_hot_encode
from tabsight.operators.linear import (backward_elimination as eliminate, complete_rows, drop_effect,
                                       fitted_column, moment_matrix, ols_from_moments, OLS_SCHEMA, ols_table,
                                       vif_from_moments)
from tabsight.operators.models import with_features
from tabsight.session import output_root, stored
from tabsight.sources import read_table, write_table

TABLE = "used_devices"
MEASUREMENTS = ["screen_size", "main_camera_mp", "selfie_camera_mp", "int_memory", "ram", "battery", "weight"]
# Device measurements clipped to their interquartile fences.
MODEL_FEATURES = ["normalized_new_price", "screen_size", "ram", "battery", "weight", "days_used", "release_year"]
# The seven measurements of the used-price least-squares model, in model order.
TARGET = "normalized_used_price"


def _devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of used price per operating system on 200 points."""
    return chartdata.kernel_density(_devices(spark, base_dir), TARGET, ["os"], points=200)


KERNEL_DENSITY_SQL = """
WITH v AS (SELECT os, normalized_used_price AS x FROM used_devices WHERE normalized_used_price IS NOT NULL),
f AS (SELECT os, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
      FROM v GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT os, n, h, CAST(p AS INTEGER) AS point, lo - 3 * h + p * (hi - lo + 6 * h) / 199 AS gx
      FROM f, range(200) t(p))
SELECT g.os, point, gx AS x, sum(exp(-0.5 * ((gx - x) / h) * ((gx - x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.os IS NOT DISTINCT FROM v.os GROUP BY g.os, point, gx, n, h
"""


def impute_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-camera resolution filled by brand-year, then brand, then overall medians."""
    out = clean.impute_by_group(_devices(spark, base_dir), "main_camera_mp",
                                [["brand_name", "release_year"], ["brand_name"], []])
    return out.select("device_id", "main_camera_mp", "fill_level")


IMPUTE_BY_GROUP_SQL = """
WITH l1 AS (SELECT d.*, CASE WHEN main_camera_mp IS NOT NULL THEN 0 END AS lvl,
                   median(main_camera_mp) OVER (PARTITION BY brand_name, release_year) AS m1 FROM used_devices d),
f1 AS (SELECT * REPLACE (coalesce(main_camera_mp, m1) AS main_camera_mp),
              CASE WHEN lvl IS NULL AND m1 IS NOT NULL THEN 1 ELSE lvl END AS lvl1 FROM l1),
l2 AS (SELECT *, median(main_camera_mp) OVER (PARTITION BY brand_name) AS m2 FROM f1),
f2 AS (SELECT * REPLACE (coalesce(main_camera_mp, m2) AS main_camera_mp),
              CASE WHEN lvl1 IS NULL AND m2 IS NOT NULL THEN 2 ELSE lvl1 END AS lvl2 FROM l2),
l3 AS (SELECT *, median(main_camera_mp) OVER () AS m3 FROM f2)
SELECT device_id, coalesce(main_camera_mp, m3) AS main_camera_mp,
       CAST(CASE WHEN lvl2 IS NULL AND m3 IS NOT NULL THEN 3 ELSE lvl2 END AS INTEGER) AS fill_level
FROM l3
"""


def clip_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device measurements clipped to their IQR fences, nulls kept."""
    return clean.clip_outliers(_devices(spark, base_dir), MEASUREMENTS).select("device_id", *MEASUREMENTS)


def _clip_sql() -> str:
    stats = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in MEASUREMENTS)
    cols = ", ".join(
        f"CASE WHEN {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
        f"WHEN {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) ELSE {c} END AS {c}"
        for c in MEASUREMENTS)
    return f"WITH s AS (SELECT {stats} FROM used_devices) SELECT device_id, {cols} FROM used_devices, s"


CLIP_OUTLIERS_SQL = _clip_sql()


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit of the rule used = new - 0.9 against the actual used prices."""
    df = _devices(spark, base_dir).where(F.col(TARGET).isNotNull() & F.col("normalized_new_price").isNotNull())
    return metrics.regression_metrics(df, TARGET, F.col("normalized_new_price") - F.lit(0.9), k=1)


REGRESSION_METRICS_SQL = """
WITH v AS (SELECT normalized_used_price AS a, normalized_used_price - (normalized_new_price - 0.9) AS e
           FROM used_devices WHERE normalized_used_price IS NOT NULL AND normalized_new_price IS NOT NULL),
s AS (SELECT count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae, sum(e * e) AS ss_res,
             var_pop(a) * count(*) AS ss_tot, avg(CASE WHEN a <> 0 THEN abs(e) / a END) AS mape,
             count(*) FILTER (WHERE a = 0) AS n_zero FROM v)
SELECT n, sqrt(mse) AS rmse, mae, 1 - ss_res / ss_tot AS r2,
       1 - (ss_res / ss_tot) * (n - 1) / (n - 1 - 1) AS adj_r2, 100 * mape AS mape, n_zero FROM s
"""


def normal_fit_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal fit of used price per OS, with each device's density and CDF."""
    return inference.normal_fit_score(_devices(spark, base_dir), TARGET, ["os"], ["device_id"])


def uniform_fit_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniform range of days in use per OS and the chance of <= 1 and > 2 years."""
    out = inference.uniform_fit_score(_devices(spark, base_dir), "days_used", ["os"], 365.0, 730.0)
    return out.withColumnsRenamed({"p_le": "p_le_365", "p_gt": "p_gt_730"})


UNIFORM_FIT_SCORE_SQL = """
WITH f AS (SELECT os, count(days_used) AS n, CAST(min(days_used) AS DOUBLE) AS a, CAST(max(days_used) AS DOUBLE) AS b
           FROM used_devices WHERE days_used IS NOT NULL GROUP BY 1)
SELECT os, n, a, b, least(1.0, greatest(0.0, (365 - a) / (b - a))) AS p_le_365,
       1 - least(1.0, greatest(0.0, (730 - a) / (b - a))) AS p_gt_730, (a + b) / 2 AS median
FROM f WHERE b > a
"""


def t_test_paired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired t test per brand that used price is below new price."""
    return inference.t_test_paired(_devices(spark, base_dir), TARGET, "normalized_new_price", by=["brand_name"],
                                   alternative="less")


def shapiro_wilk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk normality test of used price per operating system."""
    return inference.shapiro_wilk(_devices(spark, base_dir), TARGET, by=["os"])


# ----------------------------------------------------- least-squares model

def _model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_rows(_devices(spark, base_dir), [TARGET] + MODEL_FEATURES)


def _model_fit(rows: DataFrame):
    m = moment_matrix(rows, [TARGET] + MODEL_FEATURES)
    return m, ols_from_moments(m, TARGET, MODEL_FEATURES)


def ols_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares of used price on seven measurements: terms and fit statistics."""
    _, fit = _model_fit(_model_rows(spark, base_dir))
    return spark.createDataFrame(ols_table(fit), OLS_SCHEMA)


def vif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation factor of each model measurement."""
    rows = _devices(spark, base_dir)
    m = moment_matrix(complete_rows(rows, MODEL_FEATURES), MODEL_FEATURES)
    return spark.createDataFrame(vif_from_moments(m, MODEL_FEATURES), "feature string, vif double")


def collinearity_drop_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted R squared and residual error after dropping each measurement."""
    m, _ = _model_fit(_model_rows(spark, base_dir))
    return spark.createDataFrame(drop_effect(m, TARGET, MODEL_FEATURES), "dropped string, p int, adj_r2 double, rmse double")


ENCODED = ["brand_name", "os"]
FLAGS = ["has_4g", "has_5g"]


def encoded_model_rows(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Complete rows with brand and OS indicators (first sorted level dropped)
    and 4G/5G flags; returns the frame and the term names in order."""
    rows = complete_rows(df, [TARGET] + MODEL_FEATURES + ENCODED + FLAGS)
    levels = fit_levels(rows, ENCODED)
    rows, groups = one_hot_encode(rows, levels, drop_first=True)
    rows = rows.withColumns({f"{c}_yes": (F.col(c) == "yes").cast("double") for c in FLAGS})
    terms = MODEL_FEATURES + [n for c in ENCODED for n in groups[c]] + [f"{c}_yes" for c in FLAGS]
    return rows, terms


def backward_elimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms dropped one at a time, largest p-value first, while it exceeds 0.05."""
    rows, terms = encoded_model_rows(_devices(spark, base_dir))
    m = moment_matrix(rows, [TARGET] + terms)
    steps, _ = eliminate(m, TARGET, terms)
    return spark.createDataFrame(steps, "step int, term string, p_value double")


def residual_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual, fitted and residual used price of every device in the fit."""
    rows = _model_rows(spark, base_dir)
    _, fit = _model_fit(rows)
    fitted = fitted_column(fit)
    return rows.select("device_id", F.col(TARGET).alias("actual"), fitted.alias("fitted"),
                       (F.col(TARGET) - fitted).alias("residual"))


def qq_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal probability plot of the model residuals with its reference line."""
    res = residual_diagnostics(spark, base_dir).select("residual")
    ranked = numbered(res, ["residual"], out="_r")
    n = ranked.count()
    i = F.col("_r") + 1
    m_n = 0.5 ** (1.0 / n)
    pos = F.when(i == n, F.lit(m_n)).when(i == 1, F.lit(1 - m_n)).otherwise((i - 0.3175) / F.lit(n + 0.365))
    pts = ranked.select(i.cast("bigint").alias("i"), dist.norm_ppf(pos).alias("theoretical"),
                        F.col("residual").alias("ordered"))
    line = pts.agg((F.covar_pop("ordered", "theoretical") / F.var_pop("theoretical")).alias("slope"),
                   F.avg("ordered").alias("_my"), F.avg("theoretical").alias("_mx"),
                   F.corr("ordered", "theoretical").alias("r"))
    line = line.select("slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"), "r") \
        .withColumn("_j", F.lit(0))
    return pts.withColumn("_j", F.lit(0)).join(line, "_j").drop("_j")


def goldfeld_quandt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goldfeld-Quandt test of residual variance rising with days in use."""
    rows = _model_rows(spark, base_dir)
    n = rows.count()
    ranked = numbered(rows, ["days_used", "device_id"], out="_r")
    ranked = ranked.withColumn("_part", F.when(F.col("_r") < F.lit(n // 2), 1).otherwise(2))
    parts = moment_matrix(ranked, [TARGET] + MODEL_FEATURES, group="_part")
    f1 = ols_from_moments(parts[1], TARGET, MODEL_FEATURES)
    f2 = ols_from_moments(parts[2], TARGET, MODEL_FEATURES)
    stat = (f2.rss / f2.df_resid) / (f1.rss / f1.df_resid)
    p = float(special.f_sf([stat], [f2.df_resid], [f1.df_resid])[0])
    return spark.createDataFrame([(float(stat), int(f2.df_resid), int(f1.df_resid), p)],
                                 "f_stat double, df_num bigint, df_den bigint, p_value double")


IMPUTED = ["main_camera_mp", "selfie_camera_mp", "int_memory", "ram", "battery", "weight"]
# Measurements with missing values, filled from training-row group medians.
FILL_LEVELS = [["brand_name", "release_year"], ["brand_name"], []]
ALL_MEASUREMENTS = ["screen_size", "main_camera_mp", "selfie_camera_mp", "int_memory", "ram", "battery", "weight",
                    "release_year", "days_used", "normalized_new_price"]


def imputed_split(spark: SparkSession, base_dir: str, seed: int = 42, test_fraction: float = 0.3):
    """70/30 split by device id; nulls filled with medians learned on train rows."""
    df = sampling.random_split(_devices(spark, base_dir), "device_id", test_fraction, seed)
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    fitted = clean.fit_group_medians(train, IMPUTED, FILL_LEVELS)
    return (clean.apply_group_medians(train, fitted, IMPUTED), clean.apply_group_medians(test, fitted, IMPUTED))


def used_price_ols_diagnostics(spark: SparkSession, base_dir: str, seed: int = 42, vif_limit: float = 5.0
                               ) -> DataFrame:
    """The used-price least-squares workflow as a report, one row per finding.

    Impute from training rows, encode brand and OS, drop the measurement with
    the highest VIF while any exceeds ``vif_limit``, eliminate terms with
    p > 0.05, test the training residuals (Shapiro-Wilk, Goldfeld-Quandt by
    days in use) and report train and test fit.  Columns: section, item,
    value, p_value.
    """
    train, test = imputed_split(spark, base_dir, seed)
    train, terms = encoded_model_rows_all(train)
    test, _ = encoded_model_rows_all(test, like=terms)
    report = []
    numeric = list(ALL_MEASUREMENTS)
    m = moment_matrix(train, [TARGET] + terms)
    while True:
        vifs = [v for v in vif_from_moments(m, numeric) if v[1] is not None]
        worst = max(vifs, key=lambda v: (v[1], v[0]))
        if worst[1] <= vif_limit:
            break
        report.append(("vif_drop", worst[0], float(worst[1]), None))
        numeric.remove(worst[0])
    kept = [t for t in terms if t in numeric or t not in ALL_MEASUREMENTS]
    steps, kept = eliminate(m, TARGET, kept)
    report += [("eliminated", t, p, p) for _, t, p in steps]
    fit = ols_from_moments(m, TARGET, kept)
    report += [("coefficient", t, float(b), None) for t, b in zip(fit.terms, fit.coef)]
    fitted = fitted_column(fit)
    resid = train.withColumn("_res", F.col(TARGET) - fitted)
    sw = inference.shapiro_wilk(resid, "_res").first()
    report.append(("residual_test", "shapiro_w", sw["w"], sw["p_value"]))
    n = resid.count()
    ranked = numbered(resid, ["days_used", "device_id"], out="_r") \
        .withColumn("_part", F.when(F.col("_r") < F.lit(n // 2), 1).otherwise(2))
    parts = moment_matrix(ranked, [TARGET] + kept, group="_part")
    f1, f2 = (ols_from_moments(parts[g], TARGET, kept) for g in (1, 2))
    gq = (f2.rss / f2.df_resid) / (f1.rss / f1.df_resid)
    report.append(("residual_test", "goldfeld_quandt_f", float(gq),
                   float(special.f_sf([gq], [f2.df_resid], [f1.df_resid])[0])))
    for split, part in (("train", train), ("test", test)):
        r = metrics.regression_metrics(part, TARGET, fitted, k=len(kept)).first()
        for key in ("rmse", "mae", "r2", "adj_r2", "mape"):
            report.append((f"fit_{split}", key, float(r[key]), None))
    return spark.createDataFrame(report, "section string, item string, value double, p_value double")


def encoded_model_rows_all(df: DataFrame, like: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """All measurements plus brand and OS indicators (first level dropped) and
    4G/5G flags; with ``like``, the same indicator columns as a fitted frame."""
    rows = complete_rows(df, [TARGET] + ALL_MEASUREMENTS)
    if like is None:
        levels = fit_levels(rows, ENCODED)
    else:
        levels = {c: [""] + sorted(t[len(c) + 1:] for t in like if t.startswith(c + "_")) for c in ENCODED}
    rows, groups = one_hot_encode(rows, levels, drop_first=True)
    rows = rows.withColumns({f"{c}_yes": (F.col(c) == "yes").cast("double") for c in FLAGS})
    terms = ALL_MEASUREMENTS + [n for c in ENCODED for n in groups[c]] + [f"{c}_yes" for c in FLAGS]
    return rows, terms


TEXT = ["brand_name", "os", "has_4g", "has_5g"]


def _encode_like(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """One-hot text columns with levels learned on train (first level dropped)."""
    levels = fit_levels(train, TEXT)
    tr, groups = one_hot_encode(train, levels, drop_first=True)
    te, _ = one_hot_encode(test, levels, drop_first=True)
    numeric = [c for c in ALL_MEASUREMENTS]
    return tr, te, numeric + [n for c in TEXT for n in groups[c]]


def used_price_ensemble_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                   seed: int = 42, folds: int = 5) -> DataFrame:
    """Forest, AdaBoost.R2, gradient and weighted boosting on used price, default
    and tuned by k-fold grid search on R squared within train rows.

    Grids and round counts are kept small so the comparison stays a few
    minutes at small scale; the importances of the best test-R2 model and the
    comparison table are written and the table is returned.
    """
    out_dir = out_dir or output_root(spark, "used_price_ensemble_regression")
    train, test = imputed_split(spark, base_dir, seed)
    train, test, features = _encode_like(train, test)
    # Hundreds of small jobs read these rows: stored, they have as many partitions as their size asks for.
    train = stored(with_features(train, features).withColumn("label", F.col(TARGET)), "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = stored(with_features(test, features).withColumn("label", F.col(TARGET)), "test").persist(StorageLevel.MEMORY_AND_DISK)
    r2 = RegressionEvaluator(metricName="r2", labelCol="label", predictionCol="prediction")

    def mllib(make):
        def fit(df, params):
            return make(**params).fit(df)
        return fit, lambda model, df: r2.evaluate(model.transform(df))

    def boost_fit(df, params):
        return ensembles.adaboost_regressor(df, features, "label", seed=seed, **params)

    def boost_eval(model, df):
        return r2.evaluate(model.score(df, out="prediction"))

    specs = {
        "random_forest": (*mllib(lambda **p: ensembles.forest_regressor(seed=seed, **p)),
                          {"trees": 50, "max_depth": 8}, [{"trees": 30, "max_depth": 6}, {"trees": 60, "max_depth": 10}]),
        "adaboost": (boost_fit, boost_eval, {"n_estimators": 15},
                     [{"n_estimators": 6, "learning_rate": 0.5}, {"n_estimators": 6, "learning_rate": 1.0}]),
        "gbt": (*mllib(lambda **p: GBTRegressor(seed=seed, **p)), {"maxIter": 20, "maxDepth": 5},
                [{"maxIter": 10, "maxDepth": 3}, {"maxIter": 10, "maxDepth": 6}]),
        "weighted_boosting": (*mllib(lambda **p: ensembles.weighted_boosting_regressor(seed=seed, **p)),
                              {"rounds": 20}, [{"rounds": 10, "subsample": 0.7}, {"rounds": 10, "subsample": 0.9}]),
    }
    def run(name):
        fit, evaluate, default, grid = specs[name]
        out = []
        for tuned in (False, True):
            params = default
            if tuned:
                params, _ = ensembles.grid_search(train, grid, fit, evaluate, "device_id", k=folds, seed=seed)
            model = fit(train, params)
            for split, part in (("train", train), ("test", test)):
                scored = model.score(part, out="prediction") if name == "adaboost" else model.transform(part)
                r = metrics.regression_metrics(scored, "label", "prediction", k=len(features)).first()
                out.append(((name, tuned, split, r["n"], r["rmse"], r["mae"], r["r2"], r["adj_r2"], r["mape"]),
                            model))
        return out

    try:
        # the four model families are independent: fit them side by side
        with ThreadPoolExecutor(max_workers=4) as pool:
            results = [r for part in pool.map(run, list(specs)) for r in part]
    finally:
        train.unpersist()
        test.unpersist()
    rows = [r for r, _ in results]
    best = None
    for r, model in results:
        if r[2] == "test" and r[0] != "adaboost" and (best is None or r[6] > best[0]):
            best = (r[6], r[0], model)
    if best is not None:
        imp = best[2].featureImportances.toArray()
        order = sorted(range(len(features)), key=lambda i: (-imp[i], features[i]))
        write_table(spark.createDataFrame([(best[1], features[i], float(imp[i]), r + 1) for r, i in enumerate(order)],
                                          "model string, feature string, importance double, rank int"),
                    f"{out_dir}/importances", mode="overwrite")
    table = spark.createDataFrame(rows, "model string, tuned boolean, split string, n_rows bigint, rmse double, "
                                        "mae double, r2 double, adj_r2 double, mape double")
    write_table(table, f"{out_dir}/comparison", mode="overwrite")
    return spark.read.parquet(f"{out_dir}/comparison")
