"""Timed trials, parameter grids, one-parameter sweeps and winner selection
on one fixed validation split.

Tree trials are independent Spark jobs and run concurrently from a bounded
thread pool; only the best model so far is kept. SGD grids advance all of
their distinct trajectories together (see ``clickcast.operators.sgd``).
Finished tree trials can be persisted one by one so that an interrupted
grid resumes without refitting them.
"""

from __future__ import annotations

import itertools
import threading
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators import ranking, sgd, tree
from clickcast.session import committed, exists, materialize, release_shuffles, work_root

# Grid axes, first axis outermost: trial ids follow this order.
TREE_GRID = {
    "impurity": ["gini", "entropy"],
    "max_depth": [3, 5, 10, 15, 20, 25],
    "max_bins": [3, 5, 10, 50, 100, 200],
}
SGD_GRID = {
    "iterations": [70, 80, 100],
    "step": [10.0, 20.0, 50.0, 70.0],
    "fraction": [0.5, 0.8, 1.0],
}
# One-parameter sweeps: (swept parameter, values, the other settings).
TREE_SWEEPS = [
    ("impurity", ["gini", "entropy"], {"max_depth": 10, "max_bins": 10}),
    ("max_depth", [3, 5, 10, 15, 20, 25], {"impurity": "entropy", "max_bins": 10}),
    ("max_bins", [3, 5, 10, 50, 100, 200], {"impurity": "entropy", "max_depth": 10}),
]
SGD_SWEEPS = [
    ("iterations", [5, 15, 20, 60, 100], {"step": 10.0, "fraction": 1.0}),
    ("step", [10.0, 50.0, 100.0, 200.0], {"iterations": 100, "fraction": 1.0}),
    ("fraction", [0.5, 0.8, 1.0], {"iterations": 100, "step": 100.0}),
]
# Linear models whose validation scores are ranked together. An exact ROC area sorts
# the rows once per model, so this bounds how many copies of the scores lie on disk:
# with a tenth of the rows in validation, about as many scores as there are rows.
MODELS_AT_ONCE = 12
SGD_DEFAULT = {"iterations": 25, "step": 10.0, "fraction": 0.5}
# Each level of a tree sends the class counts of every node from every part of the training
# rows, so deep trees cost more the more parts there are.
ROWS_PER_PART = 1_000_000
# Training rows of all trees that are fitted at the same time. Each fit keeps a copy of its
# rows in memory, and copies that don't fit are read from disk again at every level.
ROWS_AT_ONCE = 20_000_000

TRIAL_SCHEMA = ("trial_id int, impurity string, max_depth int, max_bins int, "
                "auc_hard double, auc_score double, seconds double")


def grid_points(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


def validation_auc(scored: DataFrame, label: str = "y") -> tuple[float | None, float | None]:
    """``auc_hard`` of ``prediction`` and exact ``auc_score`` of
    ``probability`` from one aggregate pass."""
    res = ranking.auc_summary(scored, "probability", label, prediction="prediction")
    a = res.get(())
    if a is None:
        return None, None
    tpr = a["tp"] / (a["tp"] + a["fn"]) if a["tp"] + a["fn"] else None
    tnr = a["tn"] / (a["tn"] + a["fp"]) if a["tn"] + a["fp"] else None
    hard = (tpr + tnr) / 2 if tpr is not None and tnr is not None else None
    return hard, a["auc"]


@dataclass
class TreeTrial:
    trial_id: int
    impurity: str
    max_depth: int
    max_bins: int
    auc_hard: float | None = None
    auc_score: float | None = None
    seconds: float | None = None

    def row(self):
        return (self.trial_id, self.impurity, self.max_depth, self.max_bins,
                self.auc_hard, self.auc_score, self.seconds)


def tree_trial(train: DataFrame, validation: DataFrame, impurity: str, max_depth: int,
               max_bins: int, seed: int = tree.TREE_SEED):
    """Fit on ``train`` and measure validation AUCs; returns
    ``(auc_hard, auc_score, seconds, model)`` with seconds covering both.

    Ranking takes several jobs. The scores are stored before, since each job would
    otherwise send the whole tree to its tasks, and deep trees have many nodes."""
    t0 = time.perf_counter()
    model = tree.fit_full_leaves(train, impurity, max_depth, max_bins, seed)
    work_root(train.sparkSession)
    scored = tree.score(model, validation).select("y", "prediction", "probability").checkpoint()
    hard, soft = validation_auc(scored)
    return hard, soft, time.perf_counter() - t0, model


@contextmanager
def trial_sets(train: DataFrame, validation: DataFrame) -> Iterator[list[DataFrame]]:
    """The vectors and labels of both sets, each cached by itself inside the ``with``
    block, so that no trial reads the other set's rows or columns it does not need.

    Training rows in many parts are dealt evenly to one part per core, or one per
    ``ROWS_PER_PART`` rows if that is more."""
    train, validation = (df.select("v", "y") for df in (train, validation))
    cores = train.sparkSession.sparkContext.defaultParallelism
    if train.rdd.getNumPartitions() > cores:
        train = train.repartition(max(cores, -(-train.count() // ROWS_PER_PART)))
    sets = [materialize(df) for df in (train, validation)]
    try:
        yield sets
    finally:
        for df in sets:
            df.unpersist()


def fits_at_once(rows: int, parallelism: int) -> int:
    """How many trees with up to ``rows`` training rows to fit at the same time. A large
    fit keeps all cores busy by itself; small ones mostly wait for their next level."""
    return max(1, min(parallelism, ROWS_AT_ONCE // max(rows, 1)))


def better(a: tuple, b: tuple | None) -> bool:
    """Is trial ``a`` = (auc_hard, trial_id) better than ``b``? Highest AUC
    wins, ties go to the lowest trial id, NULL never beats a number."""
    if b is None:
        return True
    (ha, ia), (hb, ib) = a, b
    if ha is None and hb is None:
        return ia < ib
    if ha is None:
        return False
    if hb is None:
        return True
    return ha > hb or (ha == hb and ia < ib)


def best_trial(trials: DataFrame, auc: str = "auc_hard") -> DataFrame:
    """The winning row of a trials table: highest ``auc``, ties to the lowest
    ``trial_id``, NULL AUCs last."""
    return trials.orderBy(F.col(auc).desc_nulls_last(), F.col("trial_id").asc()).limit(1)


def tree_grid(spark: SparkSession, train: DataFrame, validation: DataFrame,
              grid: dict | None = None, parallelism: int = 8, state_dir: str | None = None,
              stop_after: int | None = None, seed: int = tree.TREE_SEED):
    """Fit and score every grid point; returns ``(trials DataFrame, best model,
    best trial)``. Trials run in a bounded pool, and only the best model so far
    is kept.

    With ``state_dir``, a trial is written there before its worker takes the
    next one, under a folder named for its parameters; trials found there are
    not fitted again, also when the grid has grown since. A model that leads
    when it is finished is saved beside its trial, so the winner is always
    among them. ``stop_after`` ends the run after that many trials."""
    trials = [TreeTrial(i, p["impurity"], p["max_depth"], p["max_bins"])
              for i, p in enumerate(grid_points(grid or TREE_GRID), 1)]
    lock = threading.Lock()
    lead: dict = {"trial": None, "model": None}

    def folder(t: TreeTrial) -> str:
        return f"{state_dir}/trials/{t.impurity}-{t.max_depth}-{t.max_bins}"

    def leads(t: TreeTrial) -> bool:
        best = lead["trial"]
        return better((t.auc_hard, t.trial_id), best and (best.auc_hard, best.trial_id))

    done = [t for t in trials if state_dir and committed(spark, folder(t))]
    if done:
        saved = {(r["impurity"], r["max_depth"], r["max_bins"]): r
                 for r in spark.read.schema(TRIAL_SCHEMA).parquet(*map(folder, done)).collect()}
        for t in done:
            r = saved[t.impurity, t.max_depth, t.max_bins]
            t.auc_hard, t.auc_score, t.seconds = r["auc_hard"], r["auc_score"], r["seconds"]
            if leads(t):
                lead["trial"] = t

    def work(t: TreeTrial, sets: list[DataFrame]) -> None:
        t.auc_hard, t.auc_score, t.seconds, model = tree_trial(
            *sets, t.impurity, t.max_depth, t.max_bins, seed)
        with lock:
            first = leads(t)
            if first:
                lead.update(trial=t, model=model)
        if state_dir:
            if first:
                model.write().overwrite().save(f"{folder(t)}-model")
            spark.createDataFrame([t.row()], TRIAL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder(t))

    todo = [t for t in trials if t not in done][:stop_after]
    if todo:
        with trial_sets(train, validation) as sets, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(lambda t: work(t, sets), todo))
    table = spark.createDataFrame([t.row() for t in trials if t.seconds is not None], TRIAL_SCHEMA)
    if lead["trial"] is not None and lead["model"] is None:
        t = lead["trial"]
        saved = f"{folder(t)}-model"
        # In an earlier, larger grid the trial may not have led, so that its model wasn't saved.
        lead["model"] = tree.load(saved) if exists(spark, saved) else tree.fit_full_leaves(
            train, t.impurity, t.max_depth, t.max_bins, seed)
    return table, lead["model"], lead["trial"]


def tree_sweeps(spark: SparkSession, train: DataFrame, validation: DataFrame,
                parallelism: int = 8, seed: int = tree.TREE_SEED) -> DataFrame:
    """Vary one tree parameter at a time; a setting shared by several sweeps is
    one trial."""
    wanted = [(name, v, {**fixed, name: v}) for name, values, fixed in TREE_SWEEPS for v in values]
    wanted = [(name, v, (p["impurity"], p["max_depth"], p["max_bins"])) for name, v, p in wanted]
    settings = list(dict.fromkeys(p for _, _, p in wanted))
    with trial_sets(train, validation) as sets, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = dict(zip(settings, pool.map(lambda p: tree_trial(*sets, *p, seed)[:3], settings)))
    return spark.createDataFrame(
        [(name, str(v), *p, *results[p]) for name, v, p in wanted],
        "param string, value string, impurity string, max_depth int, max_bins int, "
        "auc_hard double, auc_score double, seconds double")


def linear_summaries(validation: DataFrame, scaler, weight_sets: list[list[float]],
                     label: str = "label") -> list[dict | None]:
    """Confusion cells (prediction 1 when the margin is positive) and exact
    ROC area of the margin for several linear models on the same rows, in
    one pass; see ``linear_validation``."""
    spark = validation.sparkSession
    d = len(weight_sets[0])
    z = [*scaler.scaled_values("features"), F.lit(1.0)][:d]
    rows = validation.select(*[v.alias(f"z{j}") for j, v in enumerate(z)],
                             F.col(label).cast("double").alias("y"),
                             F.explode(F.array(*[F.lit(i) for i in range(len(weight_sets))])).alias("k"))
    state = spark.createDataFrame(
        [(i, *[float(w) for w in ws]) for i, ws in enumerate(weight_sets)],
        "k int, " + ", ".join(f"w{j} double" for j in range(d)))
    joined = rows.join(F.broadcast(state), "k")
    margin = sum((F.col(f"w{j}") * F.col(f"z{j}") for j in range(d)), F.lit(0.0))
    scored = joined.select("k", "y", margin.alias("margin")).withColumn(
        "prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    res = ranking.auc_summary(scored, "margin", "y", ["k"], prediction="prediction")
    return [res.get((i,)) for i in range(len(weight_sets))]


def linear_validation(validation: DataFrame, scaler, weight_sets: list[list[float]],
                      label: str = "label") -> list[tuple]:
    """``(auc_hard, auc_score)`` of several linear models on the same rows,
    ``MODELS_AT_ONCE`` in a pass: rows are paired with the pass's model ids, the
    weights come from a small broadcast table joined on that id, and one grouped
    summary gives every model's confusion cells and exact ROC area (of the margin,
    which orders rows exactly as the probability does). Equal models, such as those
    that stopped early at the same point, are evaluated once."""
    distinct = list(dict.fromkeys(map(tuple, weight_sets)))
    found = {}
    for i in range(0, len(distinct), MODELS_AT_ONCE):
        if i:
            release_shuffles(validation.sparkSession)
        some = distinct[i:i + MODELS_AT_ONCE]
        found.update(zip(some, linear_summaries(validation, scaler, some, label)))
    out = []
    for a in (found[tuple(w)] for w in weight_sets):
        if a is None:
            out.append((None, None))
            continue
        tpr = a["tp"] / (a["tp"] + a["fn"]) if a["tp"] + a["fn"] else None
        tnr = a["tn"] / (a["tn"] + a["fp"]) if a["tn"] + a["fp"] else None
        hard = (tpr + tnr) / 2 if tpr is not None and tnr is not None else None
        out.append((hard, a["auc"]))
    return out


def sgd_trials(prepared_train: DataFrame, validation: DataFrame, scaler, settings: list[dict],
               seed: int = sgd.SAMPLE_SEED):
    """Run SGD for a list of settings, sharing one trajectory among settings
    that differ only in iteration count, and measure the validation AUCs of
    all settings. Returns one dict per setting with its model; its
    seconds run from the start of training to the setting's last iteration,
    plus the validation of all settings."""
    groups = {}
    for s in settings:
        groups.setdefault((float(s["step"]), float(s["fraction"])), []).append(s)
    trajs = {k: sgd.Trajectory(k[0], k[1], max(int(s["iterations"]) for s in v))
             for k, v in groups.items()}
    sgd.run(prepared_train, list(trajs.values()), seed=seed)
    models, fit_seconds = [], []
    for s in settings:
        tr = trajs[(float(s["step"]), float(s["fraction"]))]
        w, ran = sgd.weights_at(tr, int(s["iterations"]))
        models.append(sgd.LinearModel(w, scaler, ran, dict(s)))
        fit_seconds.append(tr.clock[ran - 1])
    start = time.perf_counter()
    aucs = linear_validation(validation, scaler, [m.weights for m in models])
    validated = time.perf_counter() - start
    return [{**s, "iterations_run": m.iterations_run, "auc_hard": h, "auc_score": a,
             "seconds": fitted + validated, "model": m}
            for s, m, fitted, (h, a) in zip(settings, models, fit_seconds, aucs)]
