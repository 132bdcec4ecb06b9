"""Model-level queries over the landed feeds: scaler statistics, SGD and
L-BFGS weights, tree nodes and rules, scoring, tuning tables, exports and
model round trips.

Every ``name(spark, data_dir)`` function reads ``landed_lines`` (and, for
batch scoring, ``search_results``) from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.metrics import auc_hard_col, confusion_aggs
from clickcast.operators import merge, ranking, sgd, tree, tuning
from clickcast.operators.scaler import Scaler, fit_scaler
from clickcast.operators.split import assign_splits
from clickcast.plans import exports
from clickcast.plans.feed_reports import _PARSED_CTE, names_values
from clickcast.plans.model_jobs import KEY, SPLIT_SEED, feed_data, sgd_trials_frame, sgd_job, tree_job
from clickcast.session import fresh_path, materialize
from clickcast.sources.feeds import BOOKING, CLICK, feed_rows
from clickcast.sources.tables import IMPRESSION_KEY, click_features, impressions, table


def _rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return feed_rows(table(spark, data_dir, "landed_lines"), [feed])


# Statistics of the valid booking training rows, with the standardized rows.
_BOOKING_STATS_CTE = _PARSED_CTE + """,
r AS (SELECT file_name, line_no, label, features FROM parsed
      WHERE reason IS NULL AND feed = 'booking_train'),
stats AS (SELECT count(*) AS n,
                 [""" + ", ".join(f"avg(features[{k}])" for k in range(1, 11)) + """] AS m,
                 [""" + ", ".join(f"stddev_samp(features[{k}])" for k in range(1, 11)) + """] AS s
          FROM r),
scaled AS (SELECT r.*, list_transform(features, lambda x, i:
                 CASE WHEN s[i] IS NULL OR s[i] = 0 THEN 0.0 ELSE (x - m[i]) / s[i] END) AS z
           FROM r, stats)"""

SCALER_FIT_SQL = _BOOKING_STATS_CTE + """,
names AS (SELECT * FROM (VALUES """ + names_values(BOOKING) + """) t(feature_no, feature))
SELECT CAST(feature_no AS INTEGER) AS feature_no, feature, n, m[feature_no] AS mean,
       s[feature_no] AS std
FROM names, stats
"""

STANDARDIZE_SQL = _BOOKING_STATS_CTE + """
SELECT file_name, line_no, label, z AS scaled FROM scaled
"""

SCALING_PREVIEW_SQL = _BOOKING_STATS_CTE + """
SELECT file_name, line_no, features AS raw, z AS scaled FROM scaled
ORDER BY file_name, line_no LIMIT 1
"""

# Exhaustive best gini split of all valid click training rows.
TREE_STUMP_TRAIN_SQL = _PARSED_CTE + """,
r AS (SELECT label, features FROM parsed WHERE reason IS NULL AND feed = 'click_train'),
cells AS (SELECT k, features[k] AS v, label FROM r, range(1, 10) t(k)),
c AS (SELECT k, v, count(*) AS n, count_if(label = 1) AS p FROM cells GROUP BY k, v),
cum AS (SELECT k, v, sum(n) OVER (PARTITION BY k ORDER BY v) AS nl,
               sum(p) OVER (PARTITION BY k ORDER BY v) AS pl FROM c),
tot AS (SELECT count(*) AS nn, count_if(label = 1) AS pp FROM r),
g AS (SELECT k, v, nl, pl, nn - nl AS nr, pp - pl AS pr, nn, pp FROM cum, tot WHERE nl < nn)
SELECT CAST(k AS INTEGER) AS feature_no, v AS left_max,
       (1 - (pp / nn) ^ 2 - (1 - pp / nn) ^ 2)
       - nl / nn * (1 - (pl / nl) ^ 2 - (1 - pl / nl) ^ 2)
       - nr / nn * (1 - (pr / nr) ^ 2 - (1 - pr / nr) ^ 2) AS gain,
       CAST(nl AS BIGINT) AS left_rows, CAST(nr AS BIGINT) AS right_rows,
       CAST(pl AS BIGINT) AS left_positives, CAST(pr AS BIGINT) AS right_positives
FROM g ORDER BY gain DESC, feature_no, left_max LIMIT 1
"""

# The top-three rule over valid click scoring lines.
_RULE_SCORED_CTE = _PARSED_CTE + """,
rs AS (SELECT file_name, line_no, label,
              CASE WHEN features[1] <= 3 THEN 1.0 ELSE 0.0 END AS prediction
       FROM parsed WHERE reason IS NULL AND feed = 'click_score')"""

METRICS_EXPORT_SQL = _RULE_SCORED_CTE + """,
c AS (SELECT count(*) AS rows, count_if(prediction = 1 AND label = 1) AS tp,
             count_if(prediction = 1 AND label = 0) AS fp, count_if(prediction = 0 AND label = 1) AS fn,
             count_if(prediction = 0 AND label = 0) AS tn FROM rs)
SELECT (fp + fn) / rows AS error, tp AS "TP", fn AS "FN", fp AS "FP", tn AS "TN" FROM c
"""

PREDICTIONS_EXPORT_SQL = _RULE_SCORED_CTE + """
SELECT file_name, line_no, prediction FROM rs
"""


# ------------------------------------------------------------ standardization

def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each booking feature over all
    valid booking training lines."""
    return fit_scaler(_rows(spark, data_dir, "booking_train"), BOOKING.feature_names).to_frame(spark)


def train_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking scaler fitted on the train split only."""
    rows = assign_splits(_rows(spark, data_dir, "booking_train"), KEY, seed=SPLIT_SEED)
    return fit_scaler(rows.where(F.col("split") == "train"), BOOKING.feature_names).to_frame(spark)


def _standardized(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scaler]:
    rows = _rows(spark, data_dir, "booking_train")
    scaler = fit_scaler(rows, BOOKING.feature_names)
    return scaler.transform(rows), scaler


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid booking training line standardized with statistics of the
    same lines; a constant feature scales to 0."""
    scaled, _ = _standardized(spark, data_dir)
    return scaled.select("file_name", "line_no", "label", "scaled")


def scaling_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid booking training line (by file, then line number)
    before and after scaling. A top-1 by key: each task keeps its own first
    row and only those meet."""
    scaled, _ = _standardized(spark, data_dir)
    return scaled.orderBy("file_name", "line_no").limit(1).select(
        "file_name", "line_no", F.col("features").alias("raw"), "scaled")


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of each click feature over the valid click
    training lines: one pass of mergeable quantile sketches (rank error
    about ``1 / accuracy`` of the rows), every feature in the same
    aggregate."""
    rows = _rows(spark, data_dir, "click_train")
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    names = CLICK.feature_names
    agg = rows.agg(*[F.percentile_approx(F.col("features")[k], qs, accuracy).alias(f"q{k}")
                     for k in range(len(names))])
    cells = F.array(*[F.struct(F.lit(k + 1).alias("feature_no"), F.lit(q).alias("q"),
                               F.lit(name).alias("feature"), F.col(f"q{k}")[j].alias("value"))
                      for k, name in enumerate(names) for j, q in enumerate(qs)])
    return agg.select(F.explode(cells).alias("c")).select("c.feature_no", "c.q", "c.feature",
                                                          "c.value")


# ----------------------------------------------------------------- SGD models

def _full_batch(spark: SparkSession, data_dir: str, iterations: int, step: float,
                fraction: float = 1.0, early_stop: bool = True) -> sgd.LinearModel:
    rows = _rows(spark, data_dir, "booking_train")
    scaler = fit_scaler(rows, BOOKING.feature_names)
    return sgd.train(rows, scaler, KEY, iterations, step, fraction, early_stop)


def sgd_train(spark: SparkSession, data_dir: str, iterations: int = 25,
              step: float = 10.0) -> DataFrame:
    """Full-batch gradient steps on all standardized booking training lines."""
    return _full_batch(spark, data_dir, iterations, step).weights_frame(spark)


SGD_STEPS_SQL = """
BEGIN
  DECLARE t INT = 0;
  DECLARE finished BOOLEAN;
  DECLARE w, g, new_w ARRAY<DOUBLE>;
  DECLARE e DOUBLE;
  DECLARE updates ARRAY<STRUCT<t: INT, w: ARRAY<DOUBLE>>> = array();
  SET finished = NOT EXISTS (SELECT 1 FROM {rows});
  SET w = array_repeat(0D, {features});
  WHILE t < {iterations} AND NOT finished DO
    SET t = t + 1;
    SET e = {step} / sqrt(t);
    -- mean over all rows of (sigmoid(w.x) - y) x
    SET g = (SELECT array({means}) FROM (
      SELECT x, 1 / (1 + exp(-aggregate(zip_with(w, x, (a, b) -> a * b), 0D, (s, v) -> s + v))) - y AS miss FROM {rows}));
    SET new_w = zip_with(w, g, (a, b) -> a * (1 - {reg} * e) - e * b);
    SET finished = t > 1
      AND sqrt(aggregate(zip_with(new_w, w, (a, b) -> (a - b) * (a - b)), 0D, (s, v) -> s + v))
          < {tolerance} * greatest(sqrt(aggregate(new_w, 0D, (s, v) -> s + v * v)), 1);
    SET w = new_w;
    SET updates = array_append(updates, named_struct('t', t, 'w', w));
  END WHILE;
  SELECT u.t, pos + 1 AS feature_no, weight
  FROM (SELECT explode(updates) AS u) LATERAL VIEW posexplode(u.w) AS pos, weight;
END
"""


def sgd_train_sql(spark: SparkSession, data_dir: str, iterations: int = 25, step: float = 10.0) -> DataFrame:
    """The full-batch rule of ``sgd_train`` stated as a SQL script: the weights after
    every update, to check the trainer and to read the rule in one place."""
    scaled, scaler = _standardized(spark, data_dir)
    rows = materialize(scaled.select(F.col("scaled").alias("x"), F.col("label").alias("y")))
    view = f"standardized_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    width = len(scaler.names)
    found = spark.sql(SGD_STEPS_SQL.format(
        rows=view, features=width, iterations=iterations, step=f"{step}D", reg=f"{sgd.REG_PARAM}D", tolerance=f"{sgd.TOLERANCE}D",
        means=", ".join(f"avg(miss * x[{k}])" for k in range(width))))
    found = spark.createDataFrame(found.collect(), "t int, feature_no int, weight double")  # iterations times features
    spark.catalog.dropTempView(view)
    rows.unpersist()
    return found


def sgd_minibatch_train(spark: SparkSession, data_dir: str, iterations: int = 25,
                        step: float = 10.0, fraction: float = 0.5) -> DataFrame:
    """The same model trained on hashed mini-batches drawn at ``fraction``."""
    return _full_batch(spark, data_dir, iterations, step, fraction).weights_frame(spark)


def logistic_lbfgs_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalized no-intercept objective solved to convergence."""
    rows = _rows(spark, data_dir, "booking_train")
    scaler = fit_scaler(rows, BOOKING.feature_names)
    return sgd.fit_lbfgs(rows, scaler).weights_frame(spark).drop("iterations_run")


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking scoring lines scored with the default SGD weights, after
    standardizing them with the training scaler."""
    model = _full_batch(spark, data_dir, 25, 10.0)
    rows = _rows(spark, data_dir, "booking_score")
    return model.transform(rows).select("file_name", "line_no", "label", "margin",
                                        "probability", "prediction")


def sgd_iteration_trace(spark: SparkSession, data_dir: str, iterations: int = 100,
                        step: float = 10.0) -> DataFrame:
    """Weights, step size and training loss after each full-batch iteration,
    without early stopping."""
    rows = _rows(spark, data_dir, "booking_train")
    scaler = fit_scaler(rows, BOOKING.feature_names)
    prepared = sgd.prepare(rows, scaler, KEY)
    try:
        tr = sgd.run(prepared, [sgd.Trajectory(step, 1.0, iterations, early_stop=False)], track_loss=True)[0]
    finally:
        prepared.unpersist()
    out = [(h["t"], h["weights"], h["norm_change"], h["loss"]) for h in tr.history]
    return spark.createDataFrame(out, "t int, weights array<double>, norm_change double, loss double")


def sgd_full_batch_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 full-batch grid points trained on the whole booking training
    feed and compared on the booking scoring feed."""
    rows = _rows(spark, data_dir, "booking_train")
    scaler = fit_scaler(rows, BOOKING.feature_names)
    points = [p for p in tuning.grid_points(tuning.SGD_GRID) if p["fraction"] == 1.0]
    prepared = sgd.prepare(rows, scaler, KEY)
    try:
        steps = sorted({p["step"] for p in points})
        trajs = {s: sgd.Trajectory(s, 1.0, max(p["iterations"] for p in points)) for s in steps}
        sgd.run(prepared, list(trajs.values()))
    finally:
        prepared.unpersist()
    fitted = [sgd.weights_at(trajs[p["step"]], p["iterations"]) for p in points]
    # All twelve models are evaluated on the scoring feed in one pass.
    sums = tuning.linear_summaries(_rows(spark, data_dir, "booking_score"), scaler,
                                   [w for w, _ in fitted])
    out = []
    for i, (p, (w, ran), c) in enumerate(zip(points, fitted, sums), start=1):
        c = c or {"tp": 0, "fp": 0, "fn": 0, "tn": 0}
        tpr = c["tp"] / (c["tp"] + c["fn"]) if c["tp"] + c["fn"] else None
        tnr = c["tn"] / (c["tn"] + c["fp"]) if c["tn"] + c["fp"] else None
        hard = (tpr + tnr) / 2 if tpr is not None and tnr is not None else None
        out.append((i, int(p["iterations"]), float(p["step"]), ran, c["tp"], c["fp"], c["fn"],
                    c["tn"], hard))
    return spark.createDataFrame(
        out, "trial_id int, iterations int, step double, iterations_run int, tp bigint, "
             "fp bigint, fn bigint, tn bigint, auc_hard double")


def _booking_split(spark: SparkSession, data_dir: str):
    data = feed_data(spark, data_dir, "booking")
    rows = materialize(data.labelled)
    data.parsed.unpersist()
    train = rows.where(F.col("split") == "train")
    validation = rows.where(F.col("split") == "validation")
    scaler = fit_scaler(train, data.names)
    return rows, train, validation, scaler


def sgd_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 36 SGD grid settings on the fixed booking validation split."""
    rows, train, validation, scaler = _booking_split(spark, data_dir)
    prepared = sgd.prepare(train, scaler, KEY)
    try:
        results = tuning.sgd_trials(prepared, validation, scaler,
                                    tuning.grid_points(tuning.SGD_GRID))
    finally:
        prepared.unpersist()
        rows.unpersist()
    return sgd_trials_frame(spark, results)


# ---------------------------------------------------------------- tree models

def _click_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid click lines with splits and vectors, checkpointed and cached;
    release with ``unpersist()``."""
    data = feed_data(spark, data_dir, "click")
    rows = materialize(tree.vectorize(data.labelled))
    data.parsed.unpersist()
    return rows


def default_click_tree(spark: SparkSession, data_dir: str):
    """The default click tree fitted on the train split, with its saved
    folder (its node table is read from there)."""
    rows = _click_split(spark, data_dir)
    model = tree.fit(rows.where(F.col("split") == "train"), **tree.DEFAULT_PARAMS)
    path = fresh_path(spark, "click_tree")
    model.write().save(path)
    return model, path, rows


def tree_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the default click tree."""
    model, path, rows = default_click_tree(spark, data_dir)
    rows.unpersist()
    return tree.node_report(tree.nodes(path, model.depth))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One if/else rule per leaf of the default click tree; the rules text
    is written beside the saved model."""
    model, path, rows = default_click_tree(spark, data_dir)
    rows.unpersist()
    found = tree.nodes(path, model.depth)
    tree.rules_text(found).write.text(f"{path}-rules")
    return tree.rules(found)


def tree_stump_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best single gini split over all valid click training lines."""
    rows = materialize(_rows(spark, data_dir, "click_train"))
    best = tree.best_stump(rows, len(CLICK.feature_fields))
    found = spark.createDataFrame(best.collect(), best.schema)
    rows.unpersist()
    return found


def tree_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid click scoring line scored by the default tree."""
    model, _, rows = default_click_tree(spark, data_dir)
    scored = tree.score(model, rows.where(F.col("split") == "score"))
    return scored.select("file_name", "line_no", "label", "prediction", "probability")


def first_n_scored(spark: SparkSession, data_dir: str, n: int = 500_000) -> DataFrame:
    """The first ``n`` valid click scoring lines by file and line number,
    numbered from 1, with the default tree's prediction. Files holding the
    first ``n`` lines are found from per-file counts; only their lines are
    numbered and scored."""
    model, _, rows = default_click_tree(spark, data_dir)
    first = ranking.first_n_by_file(rows.where(F.col("split") == "score"), n)
    scored = tree.score(model, first)
    return scored.select("n", "file_name", "line_no", "label", "prediction")


def trial(spark: SparkSession, data_dir: str, model: str = "tree",
          params: tuple | None = None) -> DataFrame:
    """One timed trial: fit on train, AUCs on validation, with seconds."""
    if model == "tree":
        p = params or ("entropy", 10, 10)
        rows = _click_split(spark, data_dir)
        train = rows.where(F.col("split") == "train")
        validation = rows.where(F.col("split") == "validation")
        hard, soft, secs, _ = tuning.tree_trial(train, validation, p[0], int(p[1]), int(p[2]))
    else:
        p = params or (25, 10.0, 0.5)
        rows, train, validation, scaler = _booking_split(spark, data_dir)
        prepared = sgd.prepare(train, scaler, KEY)
        r = tuning.sgd_trials(prepared, validation, scaler,
                              [{"iterations": int(p[0]), "step": float(p[1]),
                                "fraction": float(p[2])}])[0]
        prepared.unpersist()
        hard, soft, secs = r["auc_hard"], r["auc_score"], r["seconds"]
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    rows.unpersist()
    return spark.createDataFrame(
        [(model, str(p[0]), str(p[1]), str(p[2]), counts.get("train", 0),
          counts.get("validation", 0), hard, soft, secs)],
        "model string, param_1 string, param_2 string, param_3 string, train_rows bigint, "
        "validation_rows bigint, auc_hard double, auc_score double, seconds double")


def tree_grid_trials(spark: SparkSession, data_dir: str, parallelism: int = 8) -> DataFrame:
    """All 72 tree settings on the fixed click validation split; only the
    best model is kept while the grid runs."""
    rows = _click_split(spark, data_dir)
    try:
        trials, _, _ = tuning.tree_grid(spark, rows.where(F.col("split") == "train"),
                                        rows.where(F.col("split") == "validation"),
                                        parallelism=parallelism)
    finally:
        rows.unpersist()
    return trials


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner of the tree grid: highest validation ``auc_hard``, ties to
    the earliest grid point."""
    trials = tree_grid_trials(spark, data_dir)
    return tuning.best_trial(trials).select("trial_id", "impurity", "max_depth", "max_bins",
                                            "auc_hard")


def grid_search_resume(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       stop_after: int | None = None, parallelism: int = 8) -> DataFrame:
    """Run (or resume) the tree grid with every finished trial persisted in
    ``state_dir``; finished trials are never refit."""
    state_dir = state_dir or fresh_path(spark, "tree_grid_state")
    rows = _click_split(spark, data_dir)
    try:
        trials, _, _ = tuning.tree_grid(spark, rows.where(F.col("split") == "train"),
                                        rows.where(F.col("split") == "validation"),
                                        parallelism=parallelism, state_dir=state_dir,
                                        stop_after=stop_after)
    finally:
        rows.unpersist()
    return trials.drop("seconds")


def tree_depth_family(spark: SparkSession, data_dir: str, impurity: str = "entropy", max_bins: int = 10,
                      depths: tuple[int, ...] = tuple(tuning.TREE_GRID["max_depth"])) -> DataFrame:
    """Validation results of every depth from one fit: the deepest tree, cut at each
    depth, beside a separate fit for each, with the seconds that both ways take.

    Validation rows are counted by leaf and label first; a leaf's way from the root
    then says what a shallower tree predicts."""
    rows = _click_split(spark, data_dir)
    with tuning.trial_sets(rows.where("split = 'train'"), rows.where("split = 'validation'")) as (train, validation):
        rows.unpersist()
        validation = validation.withColumn("label", F.col("y"))
        start = time.perf_counter()
        deepest = tree.fit(train, impurity, max(depths), max_bins)
        path = fresh_path(spark, "deepest_tree")
        deepest.write().save(path)
        reached = deepest.setLeafCol("leaf").transform(validation.select("v", "label")).groupBy("leaf", "label").count()
        leaves = ranking.running_totals(tree.nodes(path, deepest.depth).where("is_leaf").withColumn("leaf", F.lit(1)),
                                        F.col("node_id").asc(), ["leaf"]).withColumn("leaf", F.col("leaf_cum") - 1)
        cut = F.array(*[F.struct(F.lit(d).alias("max_depth"), F.coalesce(F.get("steps", F.lit(d))["prediction"], "prediction")
                                 .alias("prediction")) for d in depths])
        cells = reached.join(leaves, "leaf").select("label", "count", F.explode(cut).alias("c"))
        found = cells.groupBy("c.max_depth").agg(*[
            F.coalesce(F.sum(F.when((F.col("c.prediction") == p) & (F.col("label") == y), F.col("count"))), F.lit(0)).alias(name)
            for name, p, y in (("tp", 1, 1), ("fp", 1, 0), ("fn", 0, 1), ("tn", 0, 0))])
        cells = {r.max_depth: (r.tp, r.fp, r.fn, r.tn, r.auc_hard) for r in found.withColumn("auc_hard", auc_hard_col()).collect()}
        family_seconds = time.perf_counter() - start
        out = []
        for d in sorted(cells):
            start = time.perf_counter()
            alone = tree.fit(train, impurity, d, max_bins).transform(validation)
            hard = alone.agg(*confusion_aggs("prediction", "label")).select(auc_hard_col()).first()[0]
            out.append((d, *cells[d], hard, family_seconds, time.perf_counter() - start))
    return spark.createDataFrame(out, "max_depth int, tp long, fp long, fn long, tn long, auc_hard double, "
                                      "separate_auc_hard double, family_seconds double, separate_seconds double")


# ------------------------------------------------------------ held-out report

def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split of the valid click training lines: the ranking rule's
    confusion counts, ``auc_hard`` and the exact ROC area of ``1/position``
    (a ``?`` position reads 0 and scores lowest)."""
    data = feed_data(spark, data_dir, "click")
    rows = data.labelled.where(F.col("split") != "score")
    pos = F.col("features")[0]
    scored = rows.select(
        "split", "label",
        F.when(pos <= 3, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        F.when(pos != 0, F.lit(1.0) / pos).alias("probability"))
    res = ranking.auc_summary(scored, "probability", "label", ["split"], prediction="prediction")
    data.parsed.unpersist()
    out = []
    for (name,), a in res.items():
        tpr = a["tp"] / (a["tp"] + a["fn"]) if a["tp"] + a["fn"] else None
        tnr = a["tn"] / (a["tn"] + a["fp"]) if a["tn"] + a["fp"] else None
        hard = (tpr + tnr) / 2 if tpr is not None and tnr is not None else None
        out.append((name, a["rows"], a["tp"], a["fp"], a["fn"], a["tn"], hard, a["auc"]))
    return spark.createDataFrame(
        out, "split string, rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
             "auc_hard double, auc_score double")


# -------------------------------------------------------------------- exports

def _rule_scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir, "click_score")
    return rows.withColumn(
        "prediction", F.when(F.col("features")[0] <= 3, F.lit(1.0)).otherwise(F.lit(0.0)))


def metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking rule's scoring report written as a one-row CSV file with
    header ``error,TP,FN,FP,TN`` and read back."""
    rows = _rule_scored_lines(spark, data_dir)
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("prediction") == 1) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("prediction") == 0) & (F.col("label") == 1)).alias("fn"),
        F.count_if((F.col("prediction") == 0) & (F.col("label") == 0)).alias("tn"))
    path = fresh_path(spark, "metrics_csv")
    exports.write_metrics_csv(exports.metrics_row(counts), path)
    return exports.read_metrics_csv(spark, path)


def predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per valid click scoring line, keyed by file and line,
    written as CSV in parallel and read back."""
    path = fresh_path(spark, "predictions_csv")
    exports.write_predictions_csv(_rule_scored_lines(spark, data_dir), path)
    return exports.read_predictions_csv(spark, path)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a trained click tree and booking SGD model before and
    after saving and reloading them; the booking model's folder carries its
    scaler, so reloading needs no training data."""
    model, path, rows = default_click_tree(spark, data_dir)
    reloaded = DecisionTreeClassificationModel.load(path)
    score_rows = rows.where(F.col("split") == "score")
    before = tree.score(model, score_rows).select(*KEY, F.col("prediction").alias("prediction_before"))
    after = tree.score(reloaded, score_rows).select(*KEY, F.col("prediction").alias("prediction_after"))
    click = before.join(after, KEY).withColumn("model", F.lit("click_tree"))
    lin = _full_batch(spark, data_dir, 25, 10.0)
    lin_path = fresh_path(spark, "booking_sgd")
    lin.save(spark, lin_path)
    lin2 = sgd.LinearModel.load(spark, lin_path)
    brows = _rows(spark, data_dir, "booking_score")
    b1 = lin.transform(brows).select(*KEY, F.col("prediction").alias("prediction_before"))
    b2 = lin2.transform(brows).select(*KEY, F.col("prediction").alias("prediction_after"))
    booking = b1.join(b2, KEY).withColumn("model", F.lit("booking_sgd"))
    cols = ["model", *KEY, "prediction_before", "prediction_after"]
    return click.select(*cols).unionByName(booking.select(*cols))


# ------------------------------------------------------------- batch scoring

def score_search_log(search_results: DataFrame, model: DecisionTreeClassificationModel) -> DataFrame:
    """Score every impression of the log with a saved click tree: nine click
    features in layout order, NULL read as 0.0. Copies are scored once."""
    cols = ["position", "price_usd", "prop_starrating", "prop_review_score", "promotion_flag",
            "prop_location_score2", "orig_destination_distance", "srch_length_of_stay",
            "srch_booking_window", "date_time", "click_bool"]
    imp = impressions(search_results, cols)
    vec = tree.vectorize(imp.withColumn("features", click_features()).withColumn("label", F.lit(0.0)))
    scored = tree.score(model, vec)
    return scored.select(*IMPRESSION_KEY, F.to_date("date_time").alias("day"), "prediction",
                         "probability", F.col("click_bool").cast("int").alias("click_bool"))


def batch_scoring_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Load a saved click tree (training the default one first when no path
    is given), score all of ``search_results`` and write the predictions
    partitioned by day."""
    if model_path is None:
        model_path = tree_job(spark, data_dir, "click").out + "/model"
    model = DecisionTreeClassificationModel.load(model_path)
    preds = score_search_log(table(spark, data_dir, "search_results"), model)
    out = out or fresh_path(spark, "batch_predictions")
    merge.create(preds, out)
    return spark.read.parquet(out).select(*IMPRESSION_KEY, "day", "prediction", "probability",
                                          "click_bool")


# ------------------------------------------------------------------ the jobs

def click_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_job(spark, data_dir, "click", "default").metrics


def click_tree_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_job(spark, data_dir, "click", "grid").metrics


def click_tree_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_job(spark, data_dir, "click", "sweep").table


def booking_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_job(spark, data_dir, "booking", "default").metrics


def booking_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sgd_job(spark, data_dir, "booking", "default").metrics


def booking_sgd_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sgd_job(spark, data_dir, "booking", "grid").metrics


def booking_sgd_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sgd_job(spark, data_dir, "booking", "sweep").table


def click_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sgd_job(spark, data_dir, "click", "default").metrics
