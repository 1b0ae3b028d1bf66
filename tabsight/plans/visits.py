"""Landing-page A/B test jobs over the page-visit log.

Re-delivered copies share a ``visit_id`` and are kept once.  Arm, page and
language labels arrive with stray case and trailing spaces and are
normalised before any test.  The log is skewed (one monitoring account holds
a large share of the rows), so everything per visitor is a partial
aggregation, never a window over a visitor's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions import distributions as dist
from tabsight.functions.columns import dealt, language_level, safe_div, trimmed_lower
from tabsight.operators import inference, profile
from tabsight.sources import read_table

TABLE = "page_visits"
TIME = "time_spent_on_the_page"
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).dropDuplicates(["visit_id"])


def normalised(df: DataFrame) -> DataFrame:
    """Arm and page lower-cased and trimmed; language written 'English' etc."""
    return df.withColumns({"group": trimmed_lower(F.col("group")),
                           "landing_page": trimmed_lower(F.col("landing_page")),
                           "language": language_level(F.col("language_preferred"))})


def _valid_time() -> Column:
    return F.col(TIME).isNotNull() & (F.col(TIME) >= 0)


def ab_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four tests of the new page against the old, one row each."""
    df = normalised(_visits(spark, base_dir))
    page = F.col("landing_page")
    timed = df.where(page.isNotNull() & _valid_time())
    welch = inference.t_test_welch(timed, TIME, page, "new", "old", alternative="greater") \
        .select(F.lit("time_welch").alias("test"), "*")
    conv = df.where(page.isNotNull() & F.col("converted").isNotNull())
    ztest = inference.proportion_test_two(conv, F.col("converted") == "yes", page, "new", "old",
                                          alternative="greater").select(F.lit("conversion_ztest").alias("test"), "*")
    lang = df.where(F.col("converted").isNotNull() & F.col("language").isNotNull())
    chi = inference.chi2_independence(lang, "converted", "language") \
        .select(F.lit("conversion_by_language").alias("test"), "*")
    new_timed = df.where((page == "new") & _valid_time() & F.col("language").isNotNull())
    anova = inference.anova_one_way(new_timed, TIME, "language").select(
        F.lit("time_by_language").alias("test"), "n", "statistic", F.col("df1").cast("double").alias("df"),
        "p_value", "reject")
    cols = ["test", F.col("n").cast("bigint").alias("n"), F.col("statistic").cast("double").alias("statistic"),
            F.col("df").cast("double").alias("df"), "p_value", "reject"]
    return welch.select(*cols).unionByName(ztest.select(*cols)).unionByName(chi.select(*cols)) \
        .unionByName(anova.select(*cols))


def approx_distinct_visitors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact visits and approximate distinct visitors per calendar day and arm.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch;
    0.01 keeps estimates well within 5% of the exact count.
    """
    df = _visits(spark, base_dir)
    out = df.groupBy(F.to_date("visit_ts").alias("visit_date"), trimmed_lower(F.col("group")).alias("group")).agg(
        F.count(F.lit(1)).alias("visits"), F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    return out.select("visit_date", "group", "visits", F.col("approx_users").cast("bigint").alias("approx_users"))


def approx_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate time-on-page percentiles per language (rank error 1/accuracy)."""
    df = normalised(_visits(spark, base_dir)).where(F.col("language").isNotNull() & _valid_time())
    agg = df.groupBy("language").agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx(TIME, QUANTILES, accuracy).alias("_v"))
    qarr = F.array(*[F.lit(x) for x in QUANTILES])
    out = agg.select("language", "n", F.posexplode("_v").alias("_i", "value"))
    return out.select("language", F.element_at(qarr, F.col("_i") + 1).alias("q"), "n", "value")


def binomial_group_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binomial probabilities of each visitor's conversions at the overall rate."""
    df = _visits(spark, base_dir).where(F.col("converted").isNotNull())
    return inference.binomial_group_probability(df, "user_id", F.col("converted") == "yes")


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per stored language value, nulls included, with shares and ranks."""
    df = read_table(spark, base_dir, TABLE)
    out = profile.value_counts(df, "language_preferred")
    return out.select("value", F.col("n").cast("bigint").alias("n"), "share", F.col("rank").cast("int").alias("rank"))


VALUE_COUNTS_SQL = """
WITH c AS (SELECT language_preferred AS value, count(*) AS n FROM page_visits GROUP BY 1)
SELECT value, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM c
"""


APPROX_DISTINCT_VISITORS_EXACT_SQL = """
SELECT CAST(visit_ts AS DATE) AS visit_date, lower(trim("group")) AS "group", count(*) AS visits,
       count(DISTINCT user_id) AS exact_users
FROM (SELECT * FROM page_visits QUALIFY row_number() OVER (PARTITION BY visit_id) = 1) GROUP BY 1, 2
"""


def z_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-sided z test per language that mean time on the new page exceeds 5."""
    df = normalised(_visits(spark, base_dir))
    df = df.where((F.col("landing_page") == "new") & F.col("language").isNotNull() & _valid_time())
    out = inference.z_test(df, TIME, 5.0, 2.5, by=["language"], alternative="greater", critical=1.644854)
    return out.select("language", F.col("n").cast("bigint").alias("n"), "mean", "z", "p_value", "critical", "reject")


def levene_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-centred Levene test per landing page across languages."""
    df = normalised(_visits(spark, base_dir))
    df = df.where(F.col("landing_page").isNotNull() & F.col("language").isNotNull() & _valid_time())
    return inference.levene_test(df, TIME, "language", by=["landing_page"])


def proportion_test_two_by_day(spark: SparkSession, base_dir: str, alpha: float = inference.ALPHA) -> DataFrame:
    """Conversion on the new against the old page, tested for each calendar day.

    A late view counts on its own day.  Without visits to one of the pages, or when all or no
    visits of a day convert, there is no test.
    """
    df = read_table(spark, base_dir, TABLE).select("visit_id", "visit_ts", "landing_page", "converted").dropDuplicates(["visit_id"])
    df = df.where(F.col("landing_page").isNotNull() & F.col("converted").isNotNull())
    page, yes = trimmed_lower(F.col("landing_page")), F.col("converted") == "yes"
    day = df.groupBy(F.to_date("visit_ts").alias("visit_date")).agg(
        F.count_if(page == "new").alias("n_new"), F.count_if(page == "old").alias("n_old"),
        F.count_if((page == "new") & yes).alias("_new"), F.count_if((page == "old") & yes).alias("_old"))
    day = day.withColumns({"share_new": safe_div(F.col("_new"), F.col("n_new")), "share_old": safe_div(F.col("_old"), F.col("n_old")),
                           "_p": safe_div(F.col("_new") + F.col("_old"), F.col("n_new") + F.col("n_old"))})
    spread = F.col("_p") * (1 - F.col("_p")) * (safe_div(F.lit(1), F.col("n_new")) + safe_div(F.lit(1), F.col("n_old")))
    day = day.withColumn("z", safe_div(F.col("share_new") - F.col("share_old"), F.sqrt(spread)))
    p = F.when(F.col("z").isNotNull(), dist.norm_sf(F.col("z")))
    return day.withColumn("p_value", p).select("visit_date", "n_new", "n_old", "share_new", "share_old", "z", "p_value",
                                               (F.col("p_value") < alpha).alias("reject"))


def ab_test_health_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """What could spoil the landing-page test, one row per check.

    Repeated deliveries, views of the other arm's page, visitors who saw both pages, arms of
    unequal size (with a p-value) and the share of the busiest visitor.  Views are folded to
    visits, visits to visitors and visitors to one row, so a very busy visitor costs no more
    than others.
    """
    first = {c: F.first(c).alias(c) for c in ("user_id", "group", "landing_page")}
    views = dealt(read_table(spark, base_dir, TABLE).select("visit_id", *first), ["visit_id"])
    visits = views.groupBy("visit_id").agg(F.count(F.lit(1)).alias("views"), *first.values())
    arm, page = trimmed_lower(F.col("group")), trimmed_lower(F.col("landing_page"))
    wrong = ((arm == "control") & (page == "new")) | ((arm == "treatment") & (page == "old"))
    visitors = visits.groupBy("user_id").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("visits"), F.count(page).alias("paged"), F.count_if(wrong).alias("wrong"),
        (F.count_if(page == "new") > 0).alias("new"), (F.count_if(page == "old") > 0).alias("old"),
        F.min(arm).alias("arm"), F.max(arm).alias("last_arm"))
    one_arm = F.col("arm") == F.col("last_arm")
    total = visitors.agg(
        F.sum("views").alias("views"), F.sum("visits").alias("visits"), F.sum("paged").alias("paged"), F.sum("wrong").alias("wrong"),
        F.count_if(F.col("paged") > 0).alias("saw"), F.count_if(F.col("new") & F.col("old")).alias("both"),
        F.count_if(one_arm).alias("placed"), F.count_if(one_arm & (F.col("arm") == "treatment")).alias("treated"),
        F.max("visits").alias("busiest"))
    checks = {"repeated_views": (F.col("views"), F.col("views") - F.col("visits")), "wrong_page": (F.col("paged"), F.col("wrong")),
              "both_pages": (F.col("saw"), F.col("both")), "arm_sizes": (F.col("placed"), F.col("treated")),
              "busiest_visitor": (F.col("visits"), F.col("busiest"))}
    rows = total.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n_total"),
                 F.coalesce(found, F.lit(0)).cast("bigint").alias("n_found")) for name, (n, found) in checks.items()])).alias("c")).select("c.*")
    z = safe_div(F.abs(2 * F.col("n_found") - F.col("n_total")), F.sqrt("n_total"))
    rows = rows.withColumn("_z", F.when(F.col("check_name") == "arm_sizes", z))
    return rows.select("check_name", "n_total", "n_found", safe_div(F.col("n_found"), F.col("n_total")).alias("share"),
                       F.when(F.col("_z").isNotNull(), 2 * dist.norm_sf(F.col("_z"))).alias("p_value"))


def subscription_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each arm's visitors who have subscribed by each day after their first visit.

    Visitors who have not subscribed yet count as at risk until the newest visit of the table
    (the Kaplan-Meier estimate).  Repeated deliveries change no first date, so they are not
    removed first.
    """
    df = read_table(spark, base_dir, TABLE)
    day = F.to_date("visit_ts")
    newest = df.agg(F.max(day)).first()[0]
    arm = trimmed_lower(F.col("group"))
    visitors = df.groupBy("user_id").agg(F.min(day).alias("first"), F.min(F.when(F.col("converted") == "yes", day)).alias("subscribed"),
                                         F.min(arm).alias("group"), F.max(arm).alias("last_group")).where("group = last_group")
    ends = visitors.groupBy("group", F.date_diff(F.coalesce("subscribed", F.lit(newest).cast("date")), "first").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count("subscribed").alias("subscribed"))
    # one row per arm and day from here on
    by_day = Window.partitionBy("group").orderBy("day")
    ends = ends.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    left = F.product(1 - F.col("subscribed") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ends.withColumn("share_subscribed", 1 - left).where("subscribed > 0") \
        .select("group", "day", "at_risk", "subscribed", "share_subscribed")


SUBSCRIPTION_CURVE_SQL = """
WITH d AS (SELECT DISTINCT user_id, lower(trim("group")) AS "group", CAST(visit_ts AS DATE) AS day, coalesce(converted = 'yes', false) AS yes
           FROM page_visits),
v AS (SELECT user_id, any_value("group") AS "group", min(day) FILTER (yes) AS subscribed,
             coalesce(min(day) FILTER (yes), (SELECT max(day) FROM d)) - min(day) AS t
      FROM d GROUP BY 1 HAVING count(DISTINCT "group") = 1),
r AS (SELECT e."group", e.t, count(*) AS at_risk, count(*) FILTER (v.t = e.t AND v.subscribed IS NOT NULL) AS subscribed
      FROM (SELECT DISTINCT "group", t FROM v WHERE subscribed IS NOT NULL) e JOIN v ON v."group" = e."group" AND v.t >= e.t GROUP BY 1, 2)
SELECT "group", t::INT AS day, at_risk, subscribed,
       1 - product(1 - subscribed / at_risk) OVER (PARTITION BY "group" ORDER BY t) AS share_subscribed FROM r
"""
