"""Hypothesis tests and distribution fits, run per segment in one job.

Each test is an aggregation of sufficient statistics per segment (counts,
means, variances, cell counts), followed by a tail probability computed on
the aggregated rows.  ``by`` lists segment columns; an empty ``by`` gives a
single row for the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions import distributions as dist
from tabsight.functions import special
from tabsight.functions.columns import join_on_keys, q
from tabsight.functions.order import exact_quantiles, numbered
from tabsight.operators.crosstab import levels_of

ALPHA = 0.05


def _g(by: Sequence[str]) -> list[Column]:
    return [q(b) for b in by]


def z_test(df: DataFrame, value: str, mu: float, sigma: float, by: Sequence[str] = (),
           alternative: str = "greater", alpha: float = ALPHA, critical: float | None = None) -> DataFrame:
    """One-sample z test with known sigma: n, mean, z, p_value, critical, reject.

    ``critical`` overrides the computed critical value (reports often state
    it rounded, as 1.644854).
    """
    stats = df.where(q(value).isNotNull()).groupBy(*_g(by)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(q(value)).alias("mean"))
    z = (F.col("mean") - F.lit(mu)) / (F.lit(sigma) / F.sqrt("n"))
    stats = stats.withColumn("z", z)
    if alternative == "greater":
        p = dist.norm_sf(F.col("z"))
        crit = float(special.norm_ppf(1 - alpha))
        reject = F.col("z") > F.lit(crit)
    elif alternative == "less":
        p = dist.norm_cdf(F.col("z"))
        crit = float(special.norm_ppf(alpha))
        reject = F.col("z") < F.lit(crit)
    else:
        p = 2 * dist.norm_sf(F.abs(F.col("z")))
        crit = float(special.norm_ppf(1 - alpha / 2))
        reject = F.abs(F.col("z")) > F.lit(crit)
    if critical is not None:
        crit = critical
        reject = {"greater": F.col("z") > F.lit(crit), "less": F.col("z") < F.lit(crit)}.get(
            alternative, F.abs(F.col("z")) > F.lit(abs(crit)))
    return stats.select(*by, "n", "mean", "z", p.alias("p_value"), F.lit(crit).alias("critical"),
                        reject.alias("reject"))


def t_test_one_sample(df: DataFrame, value: str | Column, mu: float, by: Sequence[str] = (),
                      alternative: str = "two-sided", alpha: float = ALPHA) -> DataFrame:
    """n, mean, sd, t, df, p_value, reject; null test when n < 2 or sd = 0."""
    v = q(value) if isinstance(value, str) else value
    stats = df.select(*_g(by), v.cast("double").alias("_x")).where(F.col("_x").isNotNull()) \
        .groupBy(*_g(by)).agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean"),
                              F.stddev_samp("_x").alias("sd"))
    ok = (F.col("n") >= 2) & (F.col("sd") > 0)
    t = F.when(ok, (F.col("mean") - F.lit(mu)) / (F.col("sd") / F.sqrt("n")))
    stats = stats.withColumn("t", t).withColumn("df", (F.col("n") - 1).cast("bigint"))
    if alternative == "greater":
        p = dist.t_sf(F.col("t"), F.col("df"))
    elif alternative == "less":
        p = dist.t_cdf(F.col("t"), F.col("df"))
    else:
        p = dist.t_two_sided(F.col("t"), F.col("df"))
    stats = stats.withColumn("p_value", F.when(ok, p))
    return stats.select(*by, "n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "t", "df",
                        "p_value", (F.col("p_value") < alpha).alias("reject"))


def t_test_paired(df: DataFrame, x: str, y: str, by: Sequence[str] = (), alternative: str = "less",
                  alpha: float = ALPHA) -> DataFrame:
    """Paired t test on d = x - y over rows with both present."""
    d = df.where(q(x).isNotNull() & q(y).isNotNull()).withColumn("_d", q(x) - q(y))
    out = t_test_one_sample(d, "_d", 0.0, by, alternative, alpha)
    return out.withColumnsRenamed({"mean": "mean_diff", "sd": "sd_diff"})


def t_test_welch(df: DataFrame, value: str, group: Column, first, second, by: Sequence[str] = (),
                 alternative: str = "greater", alpha: float = ALPHA) -> DataFrame:
    """Welch's two-sample t test of mean(first) - mean(second), Satterthwaite df."""
    x = q(value)
    a, b = group == F.lit(first), group == F.lit(second)
    stats = df.where(x.isNotNull()).groupBy(*_g(by)).agg(
        F.count_if(a).alias("n1"), F.avg(F.when(a, x)).alias("m1"), F.var_samp(F.when(a, x)).alias("v1"),
        F.count_if(b).alias("n2"), F.avg(F.when(b, x)).alias("m2"), F.var_samp(F.when(b, x)).alias("v2"))
    se1 = F.col("v1") / F.col("n1")
    se2 = F.col("v2") / F.col("n2")
    t = (F.col("m1") - F.col("m2")) / F.sqrt(se1 + se2)
    dof = (se1 + se2) * (se1 + se2) / (se1 * se1 / (F.col("n1") - 1) + se2 * se2 / (F.col("n2") - 1))
    stats = stats.withColumn("statistic", t).withColumn("df", dof)
    if alternative == "greater":
        p = dist.t_sf(F.col("statistic"), F.col("df"))
    elif alternative == "less":
        p = dist.t_cdf(F.col("statistic"), F.col("df"))
    else:
        p = dist.t_two_sided(F.col("statistic"), F.col("df"))
    return stats.select(*by, (F.col("n1") + F.col("n2")).cast("bigint").alias("n"), "statistic",
                        F.col("df").cast("double").alias("df"), p.alias("p_value"),
                        (p < alpha).alias("reject"))


def proportion_test_one(df: DataFrame, success: Column, p0: float, by: Sequence[str] = (),
                        alpha: float = ALPHA) -> DataFrame:
    """Two-sided one-sample z test of a share, variance from the sample share."""
    stats = df.groupBy(*_g(by)).agg(F.count(F.lit(1)).alias("n"),
                                    F.count_if(F.coalesce(success, F.lit(False))).alias("k"))
    share = F.col("k") / F.col("n")
    ok = (F.col("k") > 0) & (F.col("k") < F.col("n"))
    z = F.when(ok, (share - F.lit(p0)) / F.sqrt(share * (1 - share) / F.col("n")))
    stats = stats.withColumn("share", share).withColumn("z", z)
    p = F.when(ok, 2 * dist.norm_sf(F.abs(F.col("z"))))
    return stats.select(*by, F.col("n").cast("bigint").alias("n"), F.col("k").cast("bigint").alias("k"),
                        "share", "z", p.alias("p_value"), F.when(ok, p < alpha).alias("reject"))


def proportion_test_two(df: DataFrame, success: Column, group: Column, first, second,
                        by: Sequence[str] = (), alternative: str = "greater",
                        alpha: float = ALPHA) -> DataFrame:
    """Two-proportion z test (pooled variance) of share(first) - share(second)."""
    a, b = group == F.lit(first), group == F.lit(second)
    s = F.coalesce(success, F.lit(False))
    stats = df.groupBy(*_g(by)).agg(F.count_if(a).alias("n1"), F.count_if(a & s).alias("k1"),
                                    F.count_if(b).alias("n2"), F.count_if(b & s).alias("k2"))
    p1 = F.col("k1") / F.col("n1")
    p2 = F.col("k2") / F.col("n2")
    pooled = (F.col("k1") + F.col("k2")) / (F.col("n1") + F.col("n2"))
    z = (p1 - p2) / F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    stats = stats.withColumn("statistic", z)
    if alternative == "greater":
        p = dist.norm_sf(F.col("statistic"))
    elif alternative == "less":
        p = dist.norm_cdf(F.col("statistic"))
    else:
        p = 2 * dist.norm_sf(F.abs(F.col("statistic")))
    return stats.select(*by, (F.col("n1") + F.col("n2")).cast("bigint").alias("n"), "statistic",
                        F.lit(None).cast("double").alias("df"), p.alias("p_value"), (p < alpha).alias("reject"))


def chi2_independence(df: DataFrame, row: str | Column, col: str | Column, alpha: float = ALPHA,
                      limit: int = 1000) -> DataFrame:
    """Chi-square test of independence over the zero-filled contingency table.

    Yates' continuity correction applies only at one degree of freedom.
    Returns one row: n, statistic, df, p_value, reject.
    """
    r = q(row) if isinstance(row, str) else row
    c = q(col) if isinstance(col, str) else col
    cells = df.select(r.cast("string").alias("_r"), c.cast("string").alias("_c")) \
        .where(F.col("_r").isNotNull() & F.col("_c").isNotNull())
    col_levels = levels_of(cells, "_c", limit)
    wide = cells.groupBy("_r").pivot("_c", col_levels).agg(F.count(F.lit(1)))
    long = wide.select("_r", F.explode(F.array(*[
        F.struct(F.lit(v).alias("_c"), F.coalesce(F.col(f"`{v}`"), F.lit(0)).alias("o")) for v in col_levels]))
        .alias("e")).select("_r", "e._c", "e.o")
    rt = long.groupBy("_r").agg(F.sum("o").alias("rt"))
    ct = long.groupBy("_c").agg(F.sum("o").alias("ct"))
    tot = long.agg(F.sum("o").alias("N"), F.countDistinct("_r").alias("R"),
                   F.countDistinct("_c").alias("C")).withColumn("_j", F.lit(0))
    full = long.join(rt, "_r").join(ct, "_c").withColumn("_j", F.lit(0)).join(tot, "_j")
    e = F.col("rt") * F.col("ct") / F.col("N")
    dof = (F.col("R") - 1) * (F.col("C") - 1)
    diff = F.abs(F.col("o") - e)
    adj = F.when(dof == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    stat = full.groupBy("N", "R", "C").agg(F.sum(adj * adj / e).alias("statistic"))
    stat = stat.withColumn("df", ((F.col("R") - 1) * (F.col("C") - 1)).cast("double"))
    p = dist.chi2_sf(F.col("statistic"), F.col("df"))
    return stat.select(F.col("N").cast("bigint").alias("n"), "statistic", "df", p.alias("p_value"),
                       (p < alpha).alias("reject"))


def chi2_variance_test(df: DataFrame, value: str, sigma2: float, by: Sequence[str] = (),
                       alpha: float = ALPHA) -> DataFrame:
    """Upper-tail test that the variance exceeds ``sigma2``: (n - 1) s^2 / sigma2."""
    stats = df.where(q(value).isNotNull()).groupBy(*_g(by)).agg(
        F.count(F.lit(1)).alias("n"), F.var_samp(q(value)).alias("var"))
    ok = F.col("n") >= 2
    stat = F.when(ok, (F.col("n") - 1) * F.col("var") / F.lit(sigma2))
    stats = stats.withColumn("statistic", stat).withColumn("df", F.when(ok, F.col("n") - 1).cast("bigint"))
    p = F.when(ok, dist.chi2_sf(F.col("statistic"), F.col("df")))
    return stats.select(*by, F.col("n").cast("bigint").alias("n"), F.when(ok, F.col("var")).alias("var"),
                        "statistic", "df", p.alias("p_value"), (p < alpha).alias("reject"))


def anova_one_way(df: DataFrame, value: str | Column, group: str | Column, by: Sequence[str] = (),
                  alpha: float = ALPHA) -> DataFrame:
    """One-way ANOVA F per segment: k groups, n rows, statistic, df1, df2, p_value."""
    v = q(value) if isinstance(value, str) else value
    g = q(group) if isinstance(group, str) else group
    base = df.select(*_g(by), g.alias("_g"), v.cast("double").alias("_x")) \
        .where(F.col("_g").isNotNull() & F.col("_x").isNotNull())
    per = base.groupBy(*_g(by), "_g").agg(F.count(F.lit(1)).alias("ng"), F.avg("_x").alias("mg"),
                                          F.var_pop("_x").alias("vg"))
    seg = per.groupBy(*_g(by)).agg(
        F.count(F.lit(1)).alias("k"), F.sum("ng").alias("n"),
        (F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("grand"),
        F.sum(F.col("ng") * F.col("vg")).alias("ssw"))
    between = join_on_keys(per, seg, list(by)).groupBy(*_g(by)).agg(
        F.sum(F.col("ng") * (F.col("mg") - F.col("grand")) * (F.col("mg") - F.col("grand"))).alias("ssb"))
    out = join_on_keys(seg, between, list(by))
    df1 = F.col("k") - 1
    df2 = F.col("n") - F.col("k")
    stat = F.when((df1 > 0) & (df2 > 0) & (F.col("ssw") > 0), (F.col("ssb") / df1) / (F.col("ssw") / df2))
    out = out.withColumn("statistic", stat).withColumn("df1", df1.cast("bigint")).withColumn("df2", df2.cast("bigint"))
    p = dist.f_sf(F.col("statistic"), F.col("df1"), F.col("df2"))
    return out.select(*by, F.col("k").cast("int").alias("k"), F.col("n").cast("bigint").alias("n"), "statistic",
                      "df1", "df2", p.alias("p_value"), (p < alpha).alias("reject"))


def levene_test(df: DataFrame, value: str, group: str, by: Sequence[str] = (),
                alpha: float = ALPHA) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test: ANOVA of |x - group median|."""
    base = df.where(q(value).isNotNull() & q(group).isNotNull())
    keys = list(by) + [group]
    med = exact_quantiles(base, value, [0.5], by=keys).select(*keys, F.col("value").alias("_med"))
    z = join_on_keys(base, med, keys).withColumn("_z", F.abs(q(value) - F.col("_med")))
    return anova_one_way(z, "_z", group, by, alpha)


def mean_intervals(df: DataFrame, value: str, by: Sequence[str] = (), sigma: float | None = None,
                   level: float = 0.95, z: float | None = None) -> DataFrame:
    """n, mean, sd and a z interval (known sigma) and a t interval per segment.

    ``z`` overrides the normal critical value (for reports that round it).
    """
    stats = df.where(q(value).isNotNull()).groupBy(*_g(by)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(q(value)).alias("mean"), F.stddev_samp(q(value)).alias("sd"))
    zc = z if z is not None else float(special.norm_ppf(0.5 + level / 2))
    ok = F.col("n") >= 2
    tq = dist.t_ppf(F.lit(0.5 + level / 2), F.col("n") - 1)
    half_t = F.when(ok, tq * F.col("sd") / F.sqrt("n"))
    cols = [*by, F.col("n").cast("bigint").alias("n"), "mean", F.when(ok, F.col("sd")).alias("sd")]
    if sigma is not None:
        half_z = F.lit(zc * sigma) / F.sqrt("n")
        cols += [(F.col("mean") - half_z).alias("z_lo"), (F.col("mean") + half_z).alias("z_hi")]
    cols += [(F.col("mean") - half_t).alias("t_lo"), (F.col("mean") + half_t).alias("t_hi")]
    return stats.select(*cols)


def normal_fit_score(df: DataFrame, value: str, by: Sequence[str], keep: Sequence[str],
                     quantiles: dict[str, float] | None = None) -> DataFrame:
    """Fit mean and sample deviation per segment; score each row's density and CDF.

    Rows in segments whose deviation is null or 0 are left out.
    """
    quantiles = quantiles or {"q90": 0.90, "q95": 0.95}
    base = df.where(q(value).isNotNull())
    fit = base.groupBy(*_g(by)).agg(F.avg(q(value)).alias("mu"), F.stddev_samp(q(value)).alias("sigma")) \
        .where(F.col("sigma") > 0)
    scored = join_on_keys(base, fit, list(by))
    zcol = (q(value) - F.col("mu")) / F.col("sigma")
    out = scored.select(*[q(k) for k in keep], *[q(b) for b in by], "mu", "sigma",
                        (dist.norm_pdf(zcol) / F.col("sigma")).alias("pdf"), dist.norm_cdf(zcol).alias("cdf"),
                        *[(F.col("mu") + F.lit(float(special.norm_ppf(p))) * F.col("sigma")).alias(n)
                          for n, p in quantiles.items()])
    return out


def uniform_fit_score(df: DataFrame, value: str, by: Sequence[str], at_most: float,
                      more_than: float) -> DataFrame:
    """Uniform range [min, max] per segment and two tail probabilities; median."""
    fit = df.where(q(value).isNotNull()).groupBy(*_g(by)).agg(
        F.count(F.lit(1)).alias("n"), F.min(q(value)).cast("double").alias("a"),
        F.max(q(value)).cast("double").alias("b")).where(F.col("b") > F.col("a"))
    width = F.col("b") - F.col("a")

    def clamp(c: Column) -> Column:
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))
    return fit.select(*by, F.col("n").cast("bigint").alias("n"), "a", "b",
                      clamp((F.lit(at_most) - F.col("a")) / width).alias("p_le"),
                      (F.lit(1.0) - clamp((F.lit(more_than) - F.col("a")) / width)).alias("p_gt"),
                      ((F.col("a") + F.col("b")) / 2).alias("median"))


def binomial_group_probability(df: DataFrame, group: str, success: Column) -> DataFrame:
    """Per group: trials n, successes k, and binomial pmf, cdf and P(X >= k)
    under the overall success share."""
    per = df.groupBy(q(group)).agg(F.count(F.lit(1)).alias("n"), F.count_if(success).alias("k"))
    overall = per.agg((F.sum("k") / F.sum("n")).alias("_p")).withColumn("_j", F.lit(0))
    per = per.withColumn("_j", F.lit(0)).join(overall, "_j").drop("_j")
    n, k, p = F.col("n"), F.col("k"), F.col("_p")
    return per.select(q(group), n.cast("bigint").alias("n"), k.cast("bigint").alias("k"),
                      dist.binom_pmf(k, n, p).alias("pmf"), dist.binom_cdf(k, n, p).alias("cdf"),
                      dist.binom_sf(k, n, p).alias("sf"))


def shapiro_wilk(df: DataFrame, value: str, by: Sequence[str] = (), calibrated_max: int = 5000,
                 alpha: float = ALPHA) -> DataFrame:
    """Shapiro-Wilk W and Royston's p-value per segment, without collecting a group.

    Values are ranked inside each segment by one sort across partitions; each row
    gets its normal score m_i = Phi^-1((i - 3/8) / (n + 1/4)); the weights
    follow Royston (1992); W = (sum a_i x_(i))^2 / sum (x - mean)^2 is one
    aggregation.  ``p_calibrated`` is false above ``calibrated_max`` rows,
    where the p-value approximation was not fitted.
    """
    keys = list(by)
    base = df.select(*_g(keys), q(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    ranked = numbered(base, ["_x"], out="_r", by=keys)
    seg = base.groupBy(*_g(keys)).agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("_mean"),
                                      F.var_pop("_x").alias("_vp")).where(F.col("n") >= 3)
    rows = join_on_keys(ranked, seg, keys)
    i = F.col("_r") + 1
    rows = rows.withColumn("_m", dist.norm_ppf((i - F.lit(0.375)) / (F.col("n") + F.lit(0.25))))
    ssm = rows.groupBy(*_g(keys)).agg(F.sum(F.col("_m") * F.col("_m")).alias("_ssm"))
    seg = join_on_keys(seg, ssm, keys)
    n = F.col("n")
    m_n = dist.norm_ppf((n - F.lit(0.375)) / (n + F.lit(0.25)))
    m_n1 = dist.norm_ppf((n - F.lit(1.375)) / (n + F.lit(0.25)))
    seg = seg.withColumn("_e", dist.shapiro_end_weights(n, m_n, m_n1, F.col("_ssm"))) \
        .select(*_g(keys), "n", "_mean", "_vp", "_e.a_n", "_e.a_n1", "_e.phi")
    rows = join_on_keys(rows.drop("n", "_mean", "_vp"), seg, keys)
    root2 = F.lit(0.5 ** 0.5)
    middle = F.col("_m") / F.sqrt("phi")
    a = (F.when(n == 3, F.when(i == 1, -root2).when(i == 3, root2).otherwise(F.lit(0.0)))
         .when(i == n, F.col("a_n")).when(i == 1, -F.col("a_n"))
         .when((n > 5) & (i == n - 1), F.col("a_n1")).when((n > 5) & (i == 2), -F.col("a_n1"))
         .otherwise(middle))
    stat = rows.groupBy(*_g(keys), "n", "_vp").agg(F.sum(a * F.col("_x")).alias("_ax"))
    w = F.least(F.lit(1.0), F.col("_ax") * F.col("_ax") / (F.col("_vp") * F.col("n")))
    stat = stat.withColumn("w", F.when(F.col("_vp") > 0, w))
    p = dist.shapiro_p(F.col("w"), F.col("n"))
    return stat.select(*keys, F.col("n").cast("bigint").alias("n"), "w", p.alias("p_value"),
                       (p < alpha).alias("reject"), (F.col("n") <= calibrated_max).alias("p_calibrated"))
