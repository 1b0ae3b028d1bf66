"""Hotel booking jobs: price profiles, cleaning, cancellation score evaluation,
splits and weights, and per-segment tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.columns import numeric_columns
from tabsight.functions.order import quantile_columns
from tabsight.operators import chartdata, clean, inference, metrics, profile, sampling, table, trees
from tabsight.operators.encode import fit_levels, one_hot_encode, recode_values as recode
from tabsight.operators.models import tree_classifier, with_features
from tabsight.session import checkpoint_root, output_root
from tabsight.sources import read_table, write_table
from tabsight.sources.tables import SCHEMAS

TABLE = "hotel_bookings"
SEED = 42
SEGMENT = "market_segment_type"
PRICE = "avg_price_per_room"


def _bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def lead_time_scores(df: DataFrame) -> DataFrame:
    """label (1 Canceled, 0 Not_Canceled, other statuses dropped) and the
    lead-time score s = lead_time / (lead_time + 100)."""
    lab = F.when(F.col("booking_status") == "Canceled", 1).when(F.col("booking_status") == "Not_Canceled", 0)
    lead = F.col("lead_time").cast("double")
    return df.select(lab.alias("label"), (lead / (lead + F.lit(100.0))).alias("score")) \
        .where(F.col("label").isNotNull())


_SCORES_SQL = """scored AS (
    SELECT CASE booking_status WHEN 'Canceled' THEN 1 ELSE 0 END AS label,
           lead_time / (lead_time + 100.0::DOUBLE) AS score
    FROM hotel_bookings WHERE booking_status IN ('Canceled', 'Not_Canceled'))"""


# ------------------------------------------------------------ profiles

def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of room price per market segment."""
    return chartdata.box_stats(_bookings(spark, base_dir), PRICE, [SEGMENT])


BOX_STATS_SQL = """
WITH v AS (SELECT market_segment_type, avg_price_per_room AS x FROM hotel_bookings
           WHERE avg_price_per_room IS NOT NULL),
qs AS (SELECT market_segment_type, count(*) AS n, quantile_cont(x, 0.25) AS q1,
              quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, avg(x) AS mean
       FROM v GROUP BY 1)
SELECT qs.market_segment_type, n, q1, median, q3, mean,
       min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS whisker_lo,
       max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN qs ON v.market_segment_type IS NOT DISTINCT FROM qs.market_segment_type
GROUP BY qs.market_segment_type, n, q1, median, q3, mean
"""


def quantiles_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles and IQR of room price per market segment."""
    out = quantile_columns(_bookings(spark, base_dir), PRICE, {"q1": 0.25, "median": 0.5, "q3": 0.75},
                           by=[SEGMENT])
    return out.select(SEGMENT, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      (F.col("q3") - F.col("q1")).alias("iqr"))


QUANTILES_IQR_SQL = """
SELECT market_segment_type, count(avg_price_per_room) AS n,
       quantile_cont(avg_price_per_room, 0.25) AS q1, quantile_cont(avg_price_per_room, 0.5) AS median,
       quantile_cont(avg_price_per_room, 0.75) AS q3,
       quantile_cont(avg_price_per_room, 0.75) - quantile_cont(avg_price_per_room, 0.25) AS iqr
FROM hotel_bookings WHERE avg_price_per_room IS NOT NULL GROUP BY 1
"""


def group_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings, mean and median price, nights and mean lead time per segment and room type."""
    df = _bookings(spark, base_dir)
    keys = [SEGMENT, "room_type_reserved"]
    nights = F.col("no_of_weekend_nights") + F.col("no_of_week_nights")
    agg = table.group_aggregate(df, keys, [
        F.count(F.lit(1)).alias("n"), F.avg(PRICE).alias("mean_price"),
        F.sum(nights).cast("bigint").alias("nights"), F.avg("lead_time").alias("mean_lead_time")])
    keyed = df.where(F.col(SEGMENT).isNotNull() & F.col("room_type_reserved").isNotNull())
    med = quantile_columns(keyed, PRICE, {"median_price": 0.5}, by=keys).drop("n")
    out = agg.join(med, keys, "left")
    return out.select(*keys, F.col("n").cast("bigint").alias("n"), "mean_price", "median_price", "nights",
                      "mean_lead_time")


GROUP_AGGREGATE_SQL = """
SELECT market_segment_type, room_type_reserved, count(*) AS n, avg(avg_price_per_room) AS mean_price,
       quantile_cont(avg_price_per_room, 0.5) AS median_price,
       CAST(sum(no_of_weekend_nights + no_of_week_nights) AS BIGINT) AS nights,
       avg(lead_time) AS mean_lead_time
FROM hotel_bookings WHERE market_segment_type IS NOT NULL AND room_type_reserved IS NOT NULL
GROUP BY 1, 2
"""


def head_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three bookings of each segment in booking-id order."""
    out = table.head_per_group(_bookings(spark, base_dir), [SEGMENT], [F.col("Booking_ID").asc()], 3)
    return out.select(SEGMENT, F.col("rn").cast("int").alias("rn"), "Booking_ID", "lead_time", PRICE)


HEAD_PER_GROUP_SQL = """
SELECT market_segment_type, rn, Booking_ID, lead_time, avg_price_per_room FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY market_segment_type ORDER BY Booking_ID) AS INTEGER) AS rn
  FROM hotel_bookings) WHERE rn <= 3
"""


def conditional_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of bookings meeting five fixed conditions."""
    return profile.conditional_share(_bookings(spark, base_dir), {
        "canceled": F.col("booking_status") == "Canceled",
        "free_price": F.col(PRICE) == 0,
        "long_lead": F.col("lead_time") > 150,
        "repeated_guest": F.col("repeated_guest") == 1,
        "with_children": F.col("no_of_children") > 0,
    })


CONDITIONAL_SHARE_SQL = """
WITH c AS (SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE booking_status = 'Canceled') AS canceled,
  count(*) FILTER (WHERE avg_price_per_room = 0) AS free_price,
  count(*) FILTER (WHERE lead_time > 150) AS long_lead,
  count(*) FILTER (WHERE repeated_guest = 1) AS repeated_guest,
  count(*) FILTER (WHERE no_of_children > 0) AS with_children FROM hotel_bookings)
SELECT 'canceled' AS condition, canceled AS n_true, n_rows, canceled / n_rows AS share FROM c
UNION ALL SELECT 'free_price', free_price, n_rows, free_price / n_rows FROM c
UNION ALL SELECT 'long_lead', long_lead, n_rows, long_lead / n_rows FROM c
UNION ALL SELECT 'repeated_guest', repeated_guest, n_rows, repeated_guest / n_rows FROM c
UNION ALL SELECT 'with_children', with_children, n_rows, with_children / n_rows FROM c
"""


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights for booking status."""
    out = sampling.class_weights(_bookings(spark, base_dir), "booking_status")
    return out.select("booking_status", F.col("count").cast("bigint").alias("count"), "weight")


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT booking_status, count(*) AS count FROM hotel_bookings
           WHERE booking_status IS NOT NULL GROUP BY 1)
SELECT booking_status, count, (SELECT sum(count) FROM c) / ((SELECT count(*) FROM c) * count) AS weight FROM c
"""


# ------------------------------------------------------------ cleaning

def impute_zeros(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero room prices replaced by the median price computed with the zeros."""
    return clean.impute_zeros(_bookings(spark, base_dir), PRICE).select("Booking_ID", PRICE)


IMPUTE_ZEROS_SQL = """
SELECT Booking_ID, CASE WHEN avg_price_per_room = 0
  THEN (SELECT quantile_cont(avg_price_per_room, 0.5) FROM hotel_bookings WHERE avg_price_per_room IS NOT NULL)
  ELSE avg_price_per_room END AS avg_price_per_room
FROM hotel_bookings
"""


def outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR fences, counts outside them and a 5% flag for every numeric column."""
    df = _bookings(spark, base_dir)
    return clean.outlier_report(df, numeric_columns(df), limit=0.05)


def _outlier_sql() -> str:
    cols = [f.name for f in SCHEMAS[TABLE].fields if f.dataType.simpleString() in ("int", "double", "bigint")]
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"""
WITH long AS (UNPIVOT (SELECT {casts} FROM hotel_bookings) ON {", ".join(cols)}
              INTO NAME column_name VALUE v),
f AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(v) AS n
      FROM long GROUP BY 1)
SELECT f.column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1)) AS n_below,
       count(*) FILTER (WHERE v > q3 + 1.5 * (q3 - q1)) AS n_above,
       (count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))) / n AS outlier_share,
       (count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))) / n > 0.05 AS flagged
FROM long JOIN f USING (column_name) GROUP BY f.column_name, q1, q3, n
"""


OUTLIER_REPORT_SQL = _outlier_sql()


def cap_above_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room prices at or above 500 set to the upper IQR fence."""
    return clean.cap_above_threshold(_bookings(spark, base_dir), PRICE, 500.0).select("Booking_ID", PRICE)


CAP_ABOVE_THRESHOLD_SQL = """
WITH f AS (SELECT quantile_cont(avg_price_per_room, 0.75)
                  + 1.5 * (quantile_cont(avg_price_per_room, 0.75) - quantile_cont(avg_price_per_room, 0.25)) AS upper
           FROM hotel_bookings WHERE avg_price_per_room IS NOT NULL)
SELECT Booking_ID, CASE WHEN avg_price_per_room >= 500 THEN upper ELSE avg_price_per_room END AS avg_price_per_room
FROM hotel_bookings, f
"""


def recode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking status to 0/1 by lookup; 'Not Selected' meal plan renamed 'None'."""
    df = _bookings(spark, base_dir)
    df = recode(df, "booking_status", {"Canceled": 1, "Not_Canceled": 0}, keep_unlisted=False, out="status_code")
    df = recode(df, "type_of_meal_plan", {"Not Selected": "None"}, keep_unlisted=True, out="meal_plan")
    return df.select("Booking_ID", F.col("status_code").cast("int").alias("status_code"), "meal_plan")


RECODE_VALUES_SQL = """
SELECT Booking_ID,
       CAST(CASE booking_status WHEN 'Canceled' THEN 1 WHEN 'Not_Canceled' THEN 0 END AS INTEGER) AS status_code,
       CASE WHEN type_of_meal_plan = 'Not Selected' THEN 'None' ELSE type_of_meal_plan END AS meal_plan
FROM hotel_bookings
"""


# ---------------------------------------------- cancellation score metrics

def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the lead-time cancellation score at 0.3, 0.5 and 0.7."""
    scored = lead_time_scores(_bookings(spark, base_dir))
    out = metrics.binary_metrics(scored, "label", "score", [0.3, 0.5, 0.7])
    return out.select("threshold", F.col("n").cast("bigint").alias("n"),
                      *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
                      "accuracy", "recall", "precision", "f1")


BINARY_METRICS_SQL = f"""
WITH {_SCORES_SQL},
t AS (SELECT unnest([0.3, 0.5, 0.7]::DOUBLE[]) AS threshold),
c AS (SELECT threshold, count(*) AS n,
        count(*) FILTER (WHERE score > threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE score > threshold AND label = 0) AS fp,
        count(*) FILTER (WHERE score <= threshold AND label = 1) AS fn,
        count(*) FILTER (WHERE score <= threshold AND label = 0) AS tn
      FROM t, scored GROUP BY threshold),
r AS (SELECT *, (tp + tn) / n AS accuracy,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision FROM c)
SELECT threshold, n, tp, fp, fn, tn, accuracy, recall, precision,
       CASE WHEN precision IS NOT NULL AND recall IS NOT NULL AND precision + recall > 0
            THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""


def _predicted_at_half(df: DataFrame) -> DataFrame:
    return lead_time_scores(df).withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of the lead-time score at 0.5, zero-filled, with shares."""
    scored = _predicted_at_half(_bookings(spark, base_dir))
    out = metrics.confusion_matrix(scored, "label", F.col("prediction"))
    return out.select(F.col("actual").cast("int").alias("actual"), F.col("predicted").cast("int").alias("predicted"),
                      "n", "share")


CONFUSION_MATRIX_SQL = f"""
WITH {_SCORES_SQL},
cells AS (SELECT a AS actual, p AS predicted FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p)),
c AS (SELECT CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted,
             count(label) AS n
      FROM cells LEFT JOIN scored ON label = actual AND CAST(score > 0.5 AS INTEGER) = predicted
      GROUP BY 1, 2)
SELECT actual, predicted, n, n / (SELECT count(*) FROM scored) AS share FROM c
"""


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 of the lead-time score at 0.5."""
    scored = _predicted_at_half(_bookings(spark, base_dir))
    return metrics.classification_report(scored, "label", F.col("prediction"))


CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORES_SQL},
p AS (SELECT label, CAST(score > 0.5 AS INTEGER) AS pred FROM scored),
k AS (SELECT c,
        count(*) FILTER (WHERE pred = c AND label = c) AS tp,
        count(*) FILTER (WHERE pred = c) AS pp,
        count(*) FILTER (WHERE label = c) AS sup
      FROM (VALUES (0), (1)) v(c), p GROUP BY c),
m AS (SELECT c, coalesce(CASE WHEN pp > 0 THEN tp / pp END, 0.0) AS precision,
             coalesce(CASE WHEN sup > 0 THEN tp / sup END, 0.0) AS recall, sup FROM k),
f AS (SELECT c, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
             sup FROM m),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE pred = label) AS ok FROM p)
SELECT CAST(c AS VARCHAR) AS row_label, precision, recall, f1, sup AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, ok / n, n FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * sup) / (SELECT n FROM n), sum(recall * sup) / (SELECT n FROM n),
                 sum(f1 * sup) / (SELECT n FROM n), (SELECT n FROM n) FROM f
"""


def roc_curve_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the lead-time score (one per distinct score) and the AUC."""
    return metrics.roc_curve(lead_time_scores(_bookings(spark, base_dir)), "label", "score")


_CURVE_SQL = f"""{_SCORES_SQL},
c AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS p,
             count(*) FILTER (WHERE label = 0) AS q FROM scored GROUP BY 1),
tot AS (SELECT sum(p) AS tot_pos, sum(q) AS tot_neg FROM c),
cum AS (SELECT threshold, p, q, sum(p) OVER (ORDER BY threshold DESC) AS cp,
               sum(q) OVER (ORDER BY threshold DESC) AS cq FROM c)"""

ROC_CURVE_AUC_SQL = f"""
WITH {_CURVE_SQL},
pts AS (SELECT threshold, cq / tot_neg AS fpr, cp / tot_pos AS tpr, (q / tot_neg) * (cp / tot_pos + (cp - p) / tot_pos) / 2 AS a
        FROM cum, tot)
SELECT threshold, fpr, tpr, (SELECT sum(a) FROM pts) AS auc FROM pts
UNION ALL SELECT 'Infinity'::DOUBLE, 0.0, 0.0, (SELECT sum(a) FROM pts)
"""


def threshold_youden(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lead-time score threshold maximising tpr - fpr."""
    roc = metrics.roc_curve(lead_time_scores(_bookings(spark, base_dir)), "label", "score")
    return metrics.threshold_youden(roc)


THRESHOLD_YOUDEN_SQL = f"""
WITH {_CURVE_SQL},
pts AS (SELECT threshold, cq / tot_neg AS fpr, cp / tot_pos AS tpr FROM cum, tot)
SELECT threshold, fpr, tpr, tpr - fpr AS j FROM pts ORDER BY tpr - fpr DESC, threshold DESC LIMIT 1
"""


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of the lead-time score at every distinct score."""
    return metrics.precision_recall_curve(lead_time_scores(_bookings(spark, base_dir)), "label", "score")


PRECISION_RECALL_CURVE_SQL = f"""
WITH {_CURVE_SQL}
SELECT threshold, CAST(cp AS BIGINT) AS tp, CAST(cq AS BIGINT) AS fp, cp / (cp + cq) AS precision, cp / tot_pos AS recall
FROM cum, tot
"""


def threshold_balanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lead-time score threshold where precision and recall are closest."""
    pr = metrics.precision_recall_curve(lead_time_scores(_bookings(spark, base_dir)), "label", "score")
    return metrics.threshold_balanced(pr)


THRESHOLD_BALANCED_SQL = f"""
WITH {_CURVE_SQL},
pts AS (SELECT threshold, cp / (cp + cq) AS precision, cp / tot_pos AS recall FROM cum, tot)
SELECT threshold, precision, recall, abs(precision - recall) AS gap FROM pts
ORDER BY abs(precision - recall), threshold LIMIT 1
"""


# ------------------------------------------------------ splits and tests

def random_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded 70/30 split decided by each booking id alone."""
    return sampling.random_split(_bookings(spark, base_dir), "Booking_ID", 0.3, seed).select("Booking_ID", "split")


RANDOM_SPLIT_SQL = f"""
SELECT Booking_ID,
       CASE WHEN ('0x' || substr(md5('{SEED}:' || Booking_ID), 1, 13))::BIGINT / 4503599627370496.0 < 0.3
            THEN 'test' ELSE 'train' END AS split
FROM hotel_bookings
"""


def t_test_one_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sided one-sample t test per segment that mean room price differs from 100."""
    return inference.t_test_one_sample(_bookings(spark, base_dir), PRICE, 100.0, by=[SEGMENT])


# ------------------------------------------------------ cancellation tree

TEXT_FEATURES = ["type_of_meal_plan", "room_type_reserved", "market_segment_type"]
SPLITS = {"train": 0.6, "validation": 0.2, "test": 0.2}


def hotel_cancellation_tree(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = SEED,
                            max_depth: int = 10) -> DataFrame:
    """Class-weighted Gini tree pruned by cost complexity on validation F1.

    Extreme prices are capped first; text columns become indicators; rows
    are split 60/20/20 by label and booking id.  The kept tree's rules, its
    feature importances and the pruning path are written beside the metric
    table, which is returned from its written copy.
    """
    out_dir = out_dir or output_root(spark, "hotel_cancellation_tree")
    df = clean.cap_above_threshold(_bookings(spark, base_dir), PRICE, 500.0)
    df = df.withColumn("label", (F.col("booking_status") == "Canceled").cast("int"))
    levels = fit_levels(df, TEXT_FEATURES)
    df, groups = one_hot_encode(df, levels, drop_first=False)
    numeric = [c for c in numeric_columns(df, exclude=["label"]) if c not in sum(groups.values(), [])]
    features = numeric + [n for c in TEXT_FEATURES for n in groups[c]]
    split = sampling.stratified_split(df, "Booking_ID", "label", SPLITS, seed)
    checkpoint_root(spark)
    split = split.select("split", "label", *features).checkpoint(eager=True)
    # balanced class weights n / (2 x class count), learned on training rows only
    train_counts = {r["label"]: r["count"] for r in split.where(F.col("split") == "train").groupBy("label")
                    .count().collect()}
    n_train = sum(train_counts.values())
    weight = F.when(F.col("label") == 1, F.lit(n_train / (2.0 * max(train_counts.get(1, 1), 1)))) \
        .otherwise(F.lit(n_train / (2.0 * max(train_counts.get(0, 1), 1))))
    split = split.withColumn("weight", weight)
    train = split.where(F.col("split") == "train")
    model = tree_classifier(max_depth=max_depth, weight_col="weight", max_bins=64, seed=seed).fit(
        with_features(train, features).select("features", F.col("label").cast("double").alias("label"), "weight"))
    nodes = trees.parse_tree(model.toDebugString)
    by_split = trees.leaf_counts_by(split, nodes, features, "label", "split", weight="weight")
    leaf_n = {name: by_split.get(name, ({}, {}))[0] for name in SPLITS}
    path, node_w = trees.cost_complexity_path(nodes, by_split.get("train", ({}, {}))[1])
    scored = []
    for i, t in enumerate(path):
        tr = trees.rates(*trees.class1_counts(nodes, t.leaves, node_w, leaf_n["train"]))
        va = trees.rates(*trees.class1_counts(nodes, t.leaves, node_w, leaf_n["validation"]))
        scored.append((i, t.alpha, len(t.leaves), t.depth, tr["f1"], va["f1"]))
    best = max(scored, key=lambda r: (r[5], -r[2]))
    kept = path[best[0]]
    rows = []
    for name in SPLITS:
        r = trees.rates(*trees.class1_counts(nodes, kept.leaves, node_w, leaf_n[name]))
        rows.append((name, r["n_rows"], r["accuracy"], r["recall"], r["precision"], r["f1"], len(kept.leaves),
                     kept.depth))
    write_table(spark.createDataFrame([s[1:] for s in scored], "alpha double, n_leaves int, depth int, "
                                                               "train_f1 double, validation_f1 double"),
                f"{out_dir}/pruning_path", mode="overwrite")
    write_table(spark.createDataFrame(trees.tree_rules(nodes, kept.leaves, node_w, features),
                                      "leaf int, rule string, weight_0 double, weight_1 double, prediction int"),
                f"{out_dir}/rules", mode="overwrite")
    write_table(spark.createDataFrame(trees.impurity_importances(nodes, kept.leaves, node_w, features),
                                      "feature string, importance double, rank int"),
                f"{out_dir}/importances", mode="overwrite")
    metrics_df = spark.createDataFrame(rows, "split string, n_rows bigint, accuracy double, recall double, "
                                             "precision double, f1 double, n_leaves int, depth int")
    write_table(metrics_df, f"{out_dir}/metrics", mode="overwrite")
    return spark.read.parquet(f"{out_dir}/metrics")


def hotel_night_occupancy(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rooms taken, rooms released by cancellation and revenue of every calendar night.

    A booking covers its nights in a row from the arrival date.  Bookings whose date does not
    exist are written aside with their number; the calendar is written and returned from the
    written copy.
    """
    out_dir = out_dir or output_root(spark, "hotel_night_occupancy")
    text = F.format_string("%04d-%02d-%02d", "arrival_year", "arrival_month", "arrival_date")
    df = _bookings(spark, base_dir).withColumn("arrival", text.try_cast("date"))
    aside = write_table(df.where("arrival is null").drop("arrival"), f"{out_dir}/no-such-date")
    write_table(spark.read.parquet(aside).agg(F.count(F.lit(1)).alias("n_bookings")), f"{out_dir}/no-such-date-count")
    nights = F.col("no_of_weekend_nights") + F.col("no_of_week_nights")
    stays = df.where(F.col("arrival").isNotNull() & (nights > 0)).select(
        "booking_status", PRICE, F.explode(F.sequence("arrival", F.date_add("arrival", nights - 1))).alias("night"))
    taken = F.col("booking_status") == "Not_Canceled"
    calendar = stays.groupBy("night").agg(
        F.count_if(taken).alias("rooms_taken"), F.count_if(F.col("booking_status") == "Canceled").alias("rooms_released"),
        F.coalesce(F.sum(F.when(taken, F.col(PRICE))), F.lit(0.0)).alias("revenue"))
    return spark.read.parquet(write_table(calendar, f"{out_dir}/calendar"))


HOTEL_NIGHT_OCCUPANCY_SQL = """
WITH b AS (SELECT *, try_cast(arrival_year || '-' || arrival_month || '-' || arrival_date AS DATE) AS arrival FROM hotel_bookings),
s AS (SELECT *, unnest(range(no_of_weekend_nights + no_of_week_nights)) AS i FROM b WHERE arrival IS NOT NULL)
SELECT (arrival + i::INT)::DATE AS night, count(*) FILTER (booking_status = 'Not_Canceled') AS rooms_taken,
       count(*) FILTER (booking_status = 'Canceled') AS rooms_released,
       coalesce(sum(avg_price_per_room) FILTER (booking_status = 'Not_Canceled'), 0) AS revenue
FROM s GROUP BY 1
"""
