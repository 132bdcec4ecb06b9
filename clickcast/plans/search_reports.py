"""Evaluation reports over the search log.

The log is read as impressions (one row per distinct ``(srch_id, prop_id)``;
repeated rows are exact copies). The baseline classifier is the ranking
rule "a click in the top three positions", and the baseline score is
``1 / position``; the same reports apply unchanged to model predictions.

Each ``name(spark, data_dir)`` function returns a DataFrame; the ``*_SQL``
constants state the same result in SQL over views of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.metrics import (auc_hard_col, confusion_aggs, error_col, f1_col,
                                         precision_col, recall_col, tnr_col, tpr_col)
from clickcast.operators import ranking
from clickcast.operators.split import assign_splits
from clickcast.sources.tables import (IMPRESSION_KEY, impressions, labelled_vectors as _lv,
                                      position_rule, position_score, table)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "search_results")


def rule_predictions(search_results: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Impressions with the ranking rule's ``prediction`` and ``label``."""
    imp = impressions(search_results, ["position", "click_bool"] + list(extra or []))
    return imp.withColumn("prediction", position_rule()).withColumn(
        "label", F.col("click_bool").cast("double"))


_IMP_SQL = """
WITH imp AS (SELECT DISTINCT srch_id, prop_id, {cols} FROM search_results),
r AS (SELECT *, CASE WHEN position <= 3 THEN 1.0 ELSE 0.0 END AS prediction,
             CAST(click_bool AS DOUBLE) AS label FROM imp)"""

_COUNTS_SQL = """count(*) AS rows,
       count_if(prediction = 1 AND label = 1) AS tp, count_if(prediction = 1 AND label = 0) AS fp,
       count_if(prediction = 0 AND label = 1) AS fn, count_if(prediction = 0 AND label = 0) AS tn"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    c = rule_predictions(_log(spark, data_dir)).agg(*confusion_aggs())
    return c.select("tp", "fp", "fn", "tn", (F.col("tp") + F.col("tn")).alias("correct"),
                    (F.col("fp") + F.col("fn")).alias("wrong"), "rows")


CONFUSION_MATRIX_SQL = _IMP_SQL.format(cols="position, click_bool") + """,
c AS (SELECT """ + _COUNTS_SQL + """ FROM r)
SELECT tp, fp, fn, tn, tp + tn AS correct, fp + fn AS wrong, rows FROM c
"""


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = rule_predictions(_log(spark, data_dir)).agg(*confusion_aggs())
    return c.select("rows", (F.col("fp") + F.col("fn")).alias("wrong"), error_col().alias("error"))


ERROR_RATE_SQL = _IMP_SQL.format(cols="position, click_bool") + """,
c AS (SELECT """ + _COUNTS_SQL + """ FROM r)
SELECT rows, fp + fn AS wrong, CASE WHEN rows > 0 THEN (fp + fn) / rows END AS error FROM c
"""


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    c = rule_predictions(_log(spark, data_dir), ["site_id"]).groupBy("site_id").agg(*confusion_aggs())
    return c.select("site_id", "tp", "fp", "fn", precision_col().alias("precision"),
                    recall_col().alias("recall"), f1_col().alias("f1"))


PRECISION_RECALL_F1_SQL = _IMP_SQL.format(cols="site_id, position, click_bool") + """,
c AS (SELECT site_id, """ + _COUNTS_SQL + """ FROM r GROUP BY site_id)
SELECT site_id, tp, fp, fn,
       CAST(round(CASE WHEN tp + fp > 0 THEN tp::DECIMAL(38,18) / (tp + fp) END, 3) AS DOUBLE) AS precision,
       CAST(round(CASE WHEN tp + fn > 0 THEN tp::DECIMAL(38,18) / (tp + fn) END, 3) AS DOUBLE) AS recall,
       CAST(round(CASE WHEN 2 * tp + fp + fn > 0 THEN (2 * tp)::DECIMAL(38,18) / (2 * tp + fp + fn) END, 3) AS DOUBLE) AS f1
FROM c
"""


def auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    c = rule_predictions(_log(spark, data_dir)).agg(*confusion_aggs())
    return c.select(tpr_col().alias("tpr"), tnr_col().alias("tnr"), auc_hard_col().alias("auc_hard"))


AUC_HARD_SQL = _IMP_SQL.format(cols="position, click_bool") + """,
c AS (SELECT """ + _COUNTS_SQL + """ FROM r),
t AS (SELECT CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS tpr,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS tnr FROM c)
SELECT tpr, tnr, (tpr + tnr) / 2 AS auc_hard FROM t
"""

# Exact ROC area per group over a (g, score, label) relation named `s`.
_AUC_SQL = """
sc AS (SELECT g, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM s GROUP BY g, score),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY g ORDER BY score ASC NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM sc),
auc AS (SELECT g, sum(pos) AS positives, sum(neg) AS negatives,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
        FROM cum GROUP BY g)"""


def auc_score(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = impressions(_log(spark, data_dir), ["srch_destination_id", "position", "click_bool"])
    res = ranking.exact_auc(imp.withColumn("score", position_score()), "score", "click_bool",
                            ["srch_destination_id"])
    return res.select("srch_destination_id", "rows", "positives", F.col("auc").alias("auc_score"))


AUC_SCORE_SQL = """
WITH imp AS (SELECT DISTINCT srch_id, prop_id, srch_destination_id, position, click_bool FROM search_results),
s AS (SELECT srch_destination_id AS g, 1.0 / position AS score, click_bool AS label FROM imp),""" + _AUC_SQL + """
SELECT g AS srch_destination_id, CAST(positives + negatives AS BIGINT) AS rows,
       CAST(positives AS BIGINT) AS positives, auc AS auc_score FROM auc
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = impressions(_log(spark, data_dir), ["position", "click_bool"])
    return ranking.roc_points(imp.withColumn("score", position_score()), "score", "click_bool")


ROC_CURVE_SQL = """
WITH imp AS (SELECT DISTINCT srch_id, prop_id, position, click_bool FROM search_results),
sc AS (SELECT 1.0 / position AS score, count_if(click_bool = 1) AS pos, count_if(click_bool = 0) AS neg
       FROM imp GROUP BY 1),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
               sum(pos) OVER () AS p_total, sum(neg) OVER () AS n_total FROM sc)
SELECT score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / p_total AS tpr, fp / n_total AS fpr FROM cum
"""


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["site_id", "visitor_location_country_id"]
    c = rule_predictions(_log(spark, data_dir), keys).groupBy(*keys).agg(*confusion_aggs())
    return c.select(*keys, "rows", "tp", "fp", "fn", "tn", error_col().alias("error"),
                    auc_hard_col().alias("auc_hard"))


SITE_METRICS_SQL = _IMP_SQL.format(cols="site_id, visitor_location_country_id, position, click_bool") + """,
c AS (SELECT site_id, visitor_location_country_id, """ + _COUNTS_SQL + """ FROM r GROUP BY ALL)
SELECT site_id, visitor_location_country_id, rows, tp, fp, fn, tn, (fp + fn) / rows AS error,
       (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) / 2 AS auc_hard
FROM c
"""


def destination_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched destination: counts, the rule's confusion cells and the
    exact ROC area of ``1 / position``. The destination key is heavily
    skewed, so the rows are first counted per (destination, position); all
    statistics come from those counts, and the catalog name is joined to the
    per-destination result, not to the rows."""
    key = "srch_destination_id"
    r = rule_predictions(_log(spark, data_dir), [key, "booking_bool"])
    out = ranking.exact_auc(
        r.withColumn("score", position_score()), "score", "label", [key], prediction="prediction",
        sums={"n": F.lit(1), "clicks": F.col("click_bool"), "bookings": F.col("booking_bool")})
    names = table(spark, data_dir, "destinations").select(
        F.col("destination_id").alias(key), "destination_name")
    return out.join(names, key, "left").select(
        key, "destination_name", F.col("n").alias("rows"), "clicks", "bookings",
        "tp", "fp", "fn", "tn", F.col("auc").alias("auc_score"))


DESTINATION_METRICS_SQL = """
WITH imp AS (SELECT DISTINCT srch_id, prop_id, srch_destination_id, position, click_bool, booking_bool
             FROM search_results),
r AS (SELECT *, CASE WHEN position <= 3 THEN 1.0 ELSE 0.0 END AS prediction,
             CAST(click_bool AS DOUBLE) AS label FROM imp),
s AS (SELECT srch_destination_id AS g, 1.0 / position AS score, click_bool AS label FROM imp),""" + _AUC_SQL + """,
c AS (SELECT srch_destination_id, """ + _COUNTS_SQL + """,
             CAST(sum(click_bool) AS BIGINT) AS clicks, CAST(sum(booking_bool) AS BIGINT) AS bookings
      FROM r GROUP BY srch_destination_id)
SELECT c.srch_destination_id, d.destination_name, rows, clicks, bookings, tp, fp, fn, tn, auc.auc AS auc_score
FROM c LEFT JOIN auc ON auc.g = c.srch_destination_id
LEFT JOIN destinations d ON d.destination_id = c.srch_destination_id
"""


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lv(_log(spark, data_dir))


LABELLED_VECTORS_SQL = """
SELECT DISTINCT srch_id, prop_id, CAST(click_bool AS DOUBLE) AS label,
       [coalesce(CAST(position AS DOUBLE), 0.0), coalesce(price_usd, 0.0),
        coalesce(CAST(prop_starrating AS DOUBLE), 0.0), coalesce(prop_review_score, 0.0),
        coalesce(CAST(promotion_flag AS DOUBLE), 0.0), coalesce(prop_location_score2, 0.0),
        coalesce(orig_destination_distance, 0.0), coalesce(CAST(srch_length_of_stay AS DOUBLE), 0.0),
        coalesce(CAST(srch_booking_window AS DOUBLE), 0.0)] AS features
FROM search_results
"""


def join_predictions(search_results: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pair stored predictions with labels by impression key. Both sides are
    keyed, so the join is a co-partitioned shuffle join on the key and repeated
    log rows are collapsed before it."""
    labels = impressions(search_results, ["click_bool"]).select(
        *IMPRESSION_KEY, F.col("click_bool").cast("double").alias("label"))
    preds = predictions.select(*IMPRESSION_KEY, F.col("prediction").cast("double"))
    return preds.join(labels, IMPRESSION_KEY, "inner").select(
        *IMPRESSION_KEY, "prediction", "label")


def approx_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    imp = impressions(_log(spark, data_dir), ["prop_location_score2", "click_bool"])
    scored = imp.select(F.coalesce(F.col("prop_location_score2"), F.lit(0.0)).alias("score"),
                        "click_bool")
    return ranking.binned_auc(scored, "score", "click_bool", bins=bins)


def approx_split_sizes(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """An 8:1:1 split of all impressions drawn per row from the key hash."""
    imp = impressions(_log(spark, data_dir), ["click_bool"])
    return assign_splits(imp, IMPRESSION_KEY, seed=seed).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click_bool").cast("long").alias("clicks"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of each distinct destination name, as exact text."""
    return ranking.dense_index(table(spark, data_dir, "destinations"), "destination_name")
