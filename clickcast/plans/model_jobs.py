"""Training, tuning, scoring and export jobs for the click and booking feeds.

A job reads the landed feed lines, quarantines bad lines, splits the valid
training lines 8:1:1 by a hash of their key, fits a model (a decision tree
or an SGD logistic model on train-only standardized features), evaluates
validation, test and the scoring feed in one grouped aggregate, and writes
the metrics CSV, keyed predictions, the model and its rules.

Run from the command line::

    python -m clickcast.plans.model_jobs tree --data DIR --out DIR --kind click --mode grid
    python -m clickcast.plans.model_jobs sgd --data DIR --out DIR --kind booking --mode sweep
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators import ranking, sgd, tree, tuning
from clickcast.operators.scaler import Scaler, fit_scaler
from clickcast.operators.split import assign_splits
from clickcast.plans import exports
from clickcast.session import fresh_path, materialize
from clickcast.sources.feeds import BOOKING, CLICK, lines_of_feeds, parse_feed_lines, quarantine, valid_rows
from clickcast.sources.tables import table

KEY = ["file_name", "line_no"]
LAYOUTS = {"click": CLICK, "booking": BOOKING}
SPLIT_SEED = 42

METRIC_COLUMNS = ["rows", "tp", "fp", "fn", "tn", "error", "precision", "recall", "f1",
                  "auc_hard", "auc_score"]


@dataclass
class FeedData:
    parsed: DataFrame
    labelled: DataFrame  # valid train lines with split, plus scoring lines as split 'score'
    names: list[str]


def feed_data(spark: SparkSession, data_dir: str, kind: str, seed: int = SPLIT_SEED) -> FeedData:
    """Parsed lines of ``<kind>_train`` and ``<kind>_score``, parsed once and
    checkpointed, with the text of bad lines only; valid training lines get a train/validation/test split,
    scoring lines the set ``score``. Release with ``parsed.unpersist()``."""
    train_feed, score_feed = f"{kind}_train", f"{kind}_score"
    lines = lines_of_feeds(table(spark, data_dir, "landed_lines"), [train_feed, score_feed])
    bad_text = F.when(~F.col("valid"), F.col("line"))
    parsed = materialize(parse_feed_lines(lines).withColumn("line", bad_text))
    valid = valid_rows(parsed)
    train = assign_splits(valid.where(F.col("feed") == train_feed), KEY, seed=seed)
    score = valid.where(F.col("feed") == score_feed).withColumn("split", F.lit("score"))
    return FeedData(parsed, train.unionByName(score), LAYOUTS[kind].feature_names)


METRICS_SCHEMA = ("set string, rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
                  "error double, precision double, recall double, f1 double, "
                  "auc_hard double, auc_score double")


def _ratio(a, b):
    return a / b if b else None


def set_metrics(spark: SparkSession, scored: DataFrame, set_col: str = "set") -> DataFrame:
    """Per evaluation set: confusion counts, error, precision, recall, F1,
    ``auc_hard`` of the 0/1 predictions and exact ``auc_score`` of the class-1
    probability. One aggregate pass; the per-block summary it returns is
    bounded by the sets plus range partitions and is finished here."""
    res = ranking.auc_summary(scored, "probability", "label", [set_col], prediction="prediction")
    rows = []
    for (name,), a in sorted(res.items(), key=lambda kv: str(kv[0][0])):
        tp, fp, fn, tn = a["tp"], a["fp"], a["fn"], a["tn"]
        n = tp + fp + fn + tn
        tpr, tnr = _ratio(tp, tp + fn), _ratio(tn, tn + fp)
        rows.append((name, n, tp, fp, fn, tn, _ratio(fp + fn, n), _ratio(tp, tp + fp), tpr,
                     _ratio(2 * tp, 2 * tp + fp + fn),
                     (tpr + tnr) / 2 if tpr is not None and tnr is not None else None, a["auc"]))
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bring a small result (a few report rows) to a local relation so that
    returning it does not re-run the job."""
    return spark.createDataFrame(df.collect(), df.schema)


@dataclass
class JobResult:
    metrics: DataFrame | None
    table: DataFrame | None
    model: object
    out: str


def _export(spark: SparkSession, scored: DataFrame, metrics: DataFrame, out: str) -> None:
    score_counts = metrics.where(F.col("set") == "score")
    exports.write_metrics_csv(exports.metrics_row(score_counts), f"{out}/metrics_csv")
    exports.write_predictions_csv(scored.where(F.col("set") == "score"), f"{out}/predictions")


def tree_job(spark: SparkSession, data_dir: str, kind: str = "click", mode: str = "default",
             out: str | None = None, parallelism: int = 8, seed: int = SPLIT_SEED) -> JobResult:
    """Decision-tree job. ``mode`` is ``default`` (entropy, depth 10, 10
    bins), ``grid`` (72 settings, winner by validation ``auc_hard``) or
    ``sweep`` (one parameter at a time; returns the sweep table)."""
    out = out or fresh_path(spark, f"{kind}_tree_{mode}")
    data = feed_data(spark, data_dir, kind, seed)
    quarantine(data.parsed).write.parquet(f"{out}/quarantine")
    rows = tree.vectorize(data.labelled)
    try:
        train = rows.where(F.col("split") == "train")
        validation = rows.where(F.col("split") == "validation")
        params = dict(tree.DEFAULT_PARAMS)
        trials = None
        if mode == "sweep":
            sweep = tuning.tree_sweeps(spark, train, validation, parallelism)
            sweep.write.parquet(f"{out}/sweep")
            return JobResult(None, _materialize(spark, sweep), None, out)
        if mode == "grid":
            trials, model, best = tuning.tree_grid(spark, train, validation,
                                                   parallelism=parallelism)
            trials.write.parquet(f"{out}/trials")
            params = {"impurity": best.impurity, "max_depth": best.max_depth,
                      "max_bins": best.max_bins}
        else:
            model = tree.fit(train, **params)
        scored = (tree.score(model, rows.where(F.col("split") != "train"))
                  .withColumn("set", F.col("split")))
        metrics = set_metrics(spark, scored)
        _export(spark, scored, metrics, out)
        model.write().save(f"{out}/model")
        tree.rules_text(tree.nodes(f"{out}/model", model.depth)).write.text(f"{out}/rules")
        if mode == "grid":
            metrics = metrics.select(
                "set", F.lit(params["impurity"]).alias("impurity"),
                F.lit(params["max_depth"]).cast("int").alias("max_depth"),
                F.lit(params["max_bins"]).cast("int").alias("max_bins"), *METRIC_COLUMNS)
        return JobResult(metrics, trials, model, out)
    finally:
        data.parsed.unpersist()


def sgd_job(spark: SparkSession, data_dir: str, kind: str = "booking", mode: str = "default",
            out: str | None = None, seed: int = SPLIT_SEED, fit_intercept: bool = False) -> JobResult:
    """SGD logistic job on features standardized with train-only statistics.
    ``mode`` is ``default`` (25 iterations, step 10, fraction 0.5), ``grid``
    (36 settings) or ``sweep`` (the three one-parameter sweeps)."""
    out = out or fresh_path(spark, f"{kind}_sgd_{mode}")
    data = feed_data(spark, data_dir, kind, seed)
    quarantine(data.parsed).write.parquet(f"{out}/quarantine")
    rows = data.labelled
    try:
        train = rows.where(F.col("split") == "train")
        validation = rows.where(F.col("split") == "validation")
        scaler = fit_scaler(train, data.names)
        prepared = sgd.prepare(train, scaler, KEY, fit_intercept=fit_intercept)
        try:
            if mode == "sweep":
                # All sweep settings share one run: six distinct trajectories.
                settings = [({**fixed, name: v}, name, v)
                            for name, values, fixed in tuning.SGD_SWEEPS for v in values]
                results = tuning.sgd_trials(prepared, validation, scaler, [s for s, _, _ in settings])
                table_rows = [(name, str(v), int(r["iterations"]), float(r["step"]),
                               float(r["fraction"]), r["auc_hard"], r["auc_score"], r["seconds"])
                              for (_, name, v), r in zip(settings, results)]
                sweep = spark.createDataFrame(
                    table_rows, "param string, value string, iterations int, step double, "
                                "fraction double, auc_hard double, auc_score double, seconds double")
                sweep.write.parquet(f"{out}/sweep")
                return JobResult(None, sweep, None, out)
            trials = None
            if mode == "grid":
                results = tuning.sgd_trials(prepared, validation, scaler,
                                            tuning.grid_points(tuning.SGD_GRID))
                trials = sgd_trials_frame(spark, results)
                trials.write.parquet(f"{out}/trials")
                best = None
                for i, r in enumerate(results, start=1):
                    if tuning.better((r["auc_hard"], i), best and (best[0]["auc_hard"], best[1])):
                        best = (r, i)
                model = best[0]["model"]
            else:
                s = tuning.SGD_DEFAULT
                tr = sgd.run(prepared, [sgd.Trajectory(s["step"], s["fraction"], s["iterations"])])[0]
                model = sgd.LinearModel(tr.weights, scaler, tr.iterations_run, dict(s))
        finally:
            prepared.unpersist()
        scored = (model.transform(rows.where(F.col("split") != "train"))
                  .withColumn("set", F.col("split")))
        metrics = set_metrics(spark, scored)
        _export(spark, scored, metrics, out)
        model.save(spark, f"{out}/model")
        if mode == "grid":
            p = model.params
            metrics = metrics.select(
                "set", F.lit(int(p["iterations"])).alias("iterations"),
                F.lit(float(p["step"])).alias("step"), F.lit(float(p["fraction"])).alias("fraction"),
                *METRIC_COLUMNS)
        return JobResult(metrics, trials, model, out)
    finally:
        data.parsed.unpersist()


def sgd_trials_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    rows = [(i, int(r["iterations"]), float(r["step"]), float(r["fraction"]),
             int(r["iterations_run"]), r["auc_hard"], r["auc_score"], float(r["seconds"]))
            for i, r in enumerate(results, start=1)]
    return spark.createDataFrame(
        rows, "trial_id int, iterations int, step double, fraction double, iterations_run int, "
              "auc_hard double, auc_score double, seconds double")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Train, tune, score and export click/booking models.")
    ap.add_argument("model", choices=["tree", "sgd"])
    ap.add_argument("--data", required=True, help="folder holding landed_lines.parquet")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--kind", choices=["click", "booking"], default=None)
    ap.add_argument("--mode", choices=["default", "grid", "sweep"], default="default")
    ap.add_argument("--intercept", action="store_true", help="fit an intercept (sgd only)")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if args.model == "tree":
        res = tree_job(spark, args.data, args.kind or "click", args.mode, args.out)
    else:
        res = sgd_job(spark, args.data, args.kind or "booking", args.mode, args.out,
                      fit_intercept=args.intercept)
    (res.metrics if res.metrics is not None else res.table).show(truncate=False)


if __name__ == "__main__":
    main()
