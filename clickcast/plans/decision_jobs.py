"""Jobs that turn model scores into decisions: a click threshold, and booking
probabilities that match real rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.columns import ratio
from clickcast.functions.metrics import auc_hard_col, confusion_aggs, error_col, f1_col, precision_col, recall_col
from clickcast.operators import ranking, sgd, tree
from clickcast.operators.scaler import fit_scaler
from clickcast.plans import exports
from clickcast.plans.model_jobs import KEY, feed_data
from clickcast.session import fresh_path, written
from clickcast.sources.feeds import BOOKING, feed_rows
from clickcast.sources.tables import table

GROUPS = 10


def click_threshold_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train the default click tree and choose the click probability from which it
    predicts a click: the one with the highest balanced accuracy on validation. Few
    leaves hold a majority of clicks, so the majority rule predicts too few.

    Returns validation, test and scoring metrics at that threshold, with the balanced
    accuracy of the majority rule beside them. Writes the ``model``, its ``threshold``
    and the ``predictions`` of the scoring feed below ``out``. Without validation rows
    the threshold is 0.5."""
    out = out or fresh_path(spark, "click_threshold")
    data = feed_data(spark, data_dir, "click")
    try:
        rows = tree.vectorize(data.labelled)
        model = tree.fit(rows.where("split = 'train'"), **tree.DEFAULT_PARAMS)
        model.write().save(f"{out}/model")
        scored = written(tree.score(model, rows.where("split <> 'train'")).select(
            F.col("split").alias("set"), *KEY, "label", "probability", F.col("prediction").alias("majority")), "scored_lines")
    finally:
        data.parsed.unpersist()
    found = ranking.best_threshold(scored.where("set = 'validation'"), "probability", "label")
    threshold = 0.5 if found is None else found
    spark.createDataFrame([(threshold,)], "threshold double").coalesce(1).write.parquet(f"{out}/threshold")
    decided = scored.withColumn("prediction", (F.col("probability") >= threshold).cast("double"))
    exports.write_predictions_csv(decided.where("set = 'score'"), f"{out}/predictions")
    right = [F.count_if((F.col("majority") == k) & (F.col("label") == k)).alias(f"right_{k}") for k in (0, 1)]
    counts = decided.groupBy("set").agg(*confusion_aggs(), *right)
    majority = (ratio("right_1", F.col("tp") + F.col("fn")) + ratio("right_0", F.col("tn") + F.col("fp"))) / 2
    return counts.select("set", F.lit(threshold).alias("threshold"), "rows", "tp", "fp", "fn", "tn", error_col().alias("error"),
                         precision_col(None).alias("precision"), recall_col(None).alias("recall"), f1_col(None).alias("f1"),
                         auc_hard_col().alias("auc_hard"), majority.alias("auc_hard_majority"))


def equal_groups(rows: DataFrame, order: list, groups: int = GROUPS) -> DataFrame:
    """``rows`` with ``group_no`` from 1: consecutive groups of the given order whose
    sizes differ by one at most, larger ones first. No task sees the whole order."""
    placed = ranking.running_totals(rows.withColumn("place", F.lit(1).cast("long")), F.struct(*order).asc(), ["place"])
    n = rows.count()
    size, larger = divmod(n, groups)
    at = F.col("place_cum") - 1
    number = F.when(at < larger * (size + 1), F.floor(at / (size + 1))).otherwise(
        larger + F.floor((at - larger * (size + 1)) / max(size, 1)))
    return placed.withColumn("group_no", (number + 1).cast("int")).drop("place", "place_cum")


def booking_probability_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit the booking model with a free intercept on all training lines, so that its
    probabilities match real booking rates, and compare the two in ten groups of the
    scoring feed from the most to the least likely.

    Writes the ``model`` (weights, intercept, scaler) and each scored line's
    ``probabilities`` below ``out``."""
    out = out or fresh_path(spark, "booking_probability")
    lines = table(spark, data_dir, "landed_lines")
    train = feed_rows(lines, ["booking_train"])
    model = sgd.fit_newton(train, fit_scaler(train, BOOKING.feature_names), fit_intercept=True)
    model.save(spark, f"{out}/model")
    model.transform(feed_rows(lines, ["booking_score"])).select(*KEY, "label", "probability").write.parquet(f"{out}/probabilities")
    scored = equal_groups(spark.read.parquet(f"{out}/probabilities"), [(-F.col("probability")).alias("least"), *KEY])
    return scored.groupBy("group_no").agg(
        F.count("*").alias("rows"), F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("label") == 1).alias("bookings")).withColumn("booking_rate", ratio("bookings", "rows"))
