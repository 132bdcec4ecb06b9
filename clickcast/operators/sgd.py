"""Logistic regression with an L2 penalty by (mini-batch) gradient descent,
one pass over the training rows per iteration.

Update rule for ``t = 1 .. T`` with penalty ``lam`` and step ``a``::

    B   = rows drawn at rate `fraction` (a hash of row key, t and seed)
    g   = mean over B of (sigmoid(w.x) - y) x          (step skipped if B is empty)
    e   = a / sqrt(t)
    w  <- w (1 - e lam) - e g
    from the second update on, stop when ||w_new - w|| < tol * max(||w_new||, 1)

In each iteration every task multiplies its Arrow batches by the weights of all
models and returns one row of gradient sums per model; Spark adds those rows up
and the driver receives one small row per model. Several models (different steps and fractions) are
advanced together in the same pass, so a grid of ``k`` trajectories costs
``T`` passes, not ``k * T``; models that only differ in their iteration
count are prefixes of one trajectory.

An intercept, where asked for, is the weight of a constant feature 1.0 that
comes last; the penalty applies to it as to any other weight.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.columns import sigmoid, unit_hash
from clickcast.operators.scaler import Scaler
from clickcast.session import materialize, work_root

REG_PARAM = 0.01
ROWS_PER_TASK = 500_000
TOLERANCE = 0.001
SAMPLE_SEED = 42


@dataclass
class LinearModel:
    """Logistic model on standardized features: one weight per feature, then
    the intercept if one was fitted."""

    weights: list[float]
    scaler: Scaler
    iterations_run: int = 0
    params: dict = field(default_factory=dict)

    def margin(self, features: str | Column = "features") -> Column:
        z = [*self.scaler.scaled_values(features), F.lit(1.0)]
        terms = [F.lit(float(w)) * v for w, v in zip(self.weights, z)]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add ``margin``, ``probability`` (of class 1) and ``prediction``
        (1.0 when the probability is above 0.5)."""
        return (df.withColumn("margin", self.margin(features))
                .withColumn("probability", sigmoid("margin"))
                .withColumn("prediction",
                            F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))))

    def weights_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(k + 1, n, float(w), int(self.iterations_run))
                for k, (n, w) in enumerate(zip([*self.scaler.names, "intercept"], self.weights))]
        return spark.createDataFrame(
            rows, "feature_no int, feature string, weight double, iterations_run int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Weights and scaler statistics as two small Parquet tables, so the
        model reloads with no training data."""
        self.weights_frame(spark).coalesce(1).write.parquet(f"{path}/weights")
        self.scaler.to_frame(spark).coalesce(1).write.parquet(f"{path}/scaler")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        w = sorted(spark.read.parquet(f"{path}/weights").collect(), key=lambda r: r["feature_no"])
        scaler = Scaler.from_frame(spark.read.parquet(f"{path}/scaler"))
        return LinearModel([r["weight"] for r in w], scaler,
                           int(w[0]["iterations_run"]) if w else 0)


@dataclass
class Trajectory:
    step: float
    fraction: float
    iterations: int
    early_stop: bool = True
    features: int | None = None  # learn from the first so many features only; the other weights stay 0
    weights: list[float] = None
    iterations_run: int = 0
    updates: int = 0
    stopped: bool = False
    history: list = field(default_factory=list)
    clock: list[float] = field(default_factory=list)  # seconds from the start to each iteration's end


def prepare(df: DataFrame, scaler: Scaler, key_cols: list[str],
            features: str = "features", label: str = "label", fit_intercept: bool = False) -> DataFrame:
    """Standardized training rows as scalar columns ``z0..`` plus ``y`` and
    a row hash for mini-batch draws, persisted for the iterations."""
    z = scaler.scaled_values(features) + [F.lit(1.0)] * fit_intercept
    prepared = df.select(*[v.alias(f"z{k}") for k, v in enumerate(z)],
                         F.col(label).cast("double").alias("y"),
                         F.xxhash64(*[F.col(c) for c in key_cols]).alias("_h"))
    spark = df.sparkSession
    work_root(spark)
    ck = prepared.checkpoint(eager=True)
    # Every iteration runs one task per partition: merge tiny partitions
    # (narrow, no shuffle) down to one per core or one per ROWS_PER_TASK rows.
    target = max(spark.sparkContext.defaultParallelism, -(-ck.count() // ROWS_PER_TASK))
    if ck.rdd.getNumPartitions() > target:
        ck = ck.coalesce(target)
    return ck.persist(StorageLevel.MEMORY_AND_DISK)


def _norm(v: list[float]) -> float:
    return math.sqrt(sum(x * x for x in v))


def gradient_sums(prepared: DataFrame, models: dict[int, Trajectory], t: int,
                  seed: int = SAMPLE_SEED) -> dict[int, dict]:
    """Per model: mini-batch size ``n``, gradient sums ``g`` and the mean
    log-loss of all rows, at the models' current weights."""
    zs = [c for c in prepared.columns if c.startswith("z")]
    weights = np.array([tr.weights for tr in models.values()])
    fractions = np.array([[tr.fraction] for tr in models.values()])
    ids = list(models)
    names = ["n", "rows", "loss", *[f"g{j}" for j in range(len(zs))]]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ids), len(names)))
        for batch in batches:
            *z, y, draw = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            x = np.array(z)
            m = weights @ x
            drawn = draw < fractions
            error = np.where(drawn, 0.5 + 0.5 * np.tanh(0.5 * m) - y, 0.0)
            total[:, 0] += drawn.sum(axis=1)
            total[:, 1] += len(y)
            total[:, 2] += (np.logaddexp(0.0, m) - y * m).sum(axis=1)
            total[:, 3:] += error @ x.T
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), *map(pa.array, total.T.copy())],
                                         names=["k", *names])

    parts = prepared.select(*zs, "y", unit_hash("_h", F.lit(t), seed=seed).alias("draw")).mapInArrow(
        sums, "k int, " + ", ".join(f"{c} double" for c in names))
    rows = parts.groupBy("k").agg(*[F.sum(c).alias(c) for c in names]).collect()
    return {r["k"]: {"n": r["n"], "g": list(r[4:]), "loss": r["loss"] / r["rows"] if r["rows"] else None}
            for r in rows}


def run(prepared: DataFrame, trajectories: list[Trajectory], reg: float = REG_PARAM,
        tol: float = TOLERANCE, seed: int = SAMPLE_SEED, track_loss: bool = False) -> list[Trajectory]:
    """Advance all trajectories together, one pass over ``prepared`` per
    iteration. ``track_loss`` adds a last pass for the loss of the final
    weights; the loss of earlier ones comes with the next iteration."""
    start = time.perf_counter()
    for tr in trajectories:
        tr.weights = [0.0] * sum(c.startswith("z") for c in prepared.columns)
    for t in range(1, max(tr.iterations for tr in trajectories) + 1):
        active = {i: tr for i, tr in enumerate(trajectories) if not tr.stopped and tr.iterations >= t}
        if not active:
            break
        found = gradient_sums(prepared, active, t, seed)
        for i, tr in active.items():
            r = found.get(i, {"n": 0, "loss": None})
            if tr.history and tr.history[-1]["loss"] is None:
                tr.history[-1]["loss"] = r["loss"]
            tr.iterations_run = t
            tr.clock.append(time.perf_counter() - start)
            if not r["n"]:
                continue
            eta = tr.step / math.sqrt(t)
            used = len(r["g"]) if tr.features is None else tr.features
            new = [w * (1.0 - eta * reg) - eta * g / r["n"] if j < used else 0.0
                   for j, (w, g) in enumerate(zip(tr.weights, r["g"]))]
            change = _norm([a - b for a, b in zip(new, tr.weights)])
            tr.weights = new
            tr.updates += 1
            tr.history.append({"t": t, "weights": list(new), "norm_change": change, "loss": None})
            if tr.early_stop and tr.updates >= 2 and change < tol * max(_norm(new), 1.0):
                tr.stopped = True
    if track_loss:
        pending = {i: tr for i, tr in enumerate(trajectories) if tr.history}
        for i, r in gradient_sums(prepared, pending, 0, seed).items() if pending else ():
            pending[i].history[-1]["loss"] = r["loss"]
    return trajectories


def weights_at(tr: Trajectory, iterations: int) -> tuple[list[float], int]:
    """Weights a model with ``iterations`` would have: the trajectory's
    state after that iteration, or its final state if it stopped earlier."""
    state = None
    for h in tr.history:
        if h["t"] <= iterations:
            state = h
    if state is None:
        return [0.0] * len(tr.weights), min(iterations, tr.iterations_run)
    last_t = min(iterations, tr.iterations_run)
    return list(state["weights"]), last_t


def train(df: DataFrame, scaler: Scaler, key_cols: list[str], iterations: int = 25,
          step: float = 10.0, fraction: float = 1.0, early_stop: bool = True,
          features: str = "features", label: str = "label", seed: int = SAMPLE_SEED,
          fit_intercept: bool = False) -> LinearModel:
    prepared = prepare(df, scaler, key_cols, features, label, fit_intercept)
    try:
        tr = run(prepared, [Trajectory(step, fraction, iterations, early_stop)], seed=seed)[0]
    finally:
        prepared.unpersist()
    return LinearModel(tr.weights, scaler, tr.iterations_run,
                       {"iterations": iterations, "step": step, "fraction": fraction})


def train_nested(df: DataFrame, scaler: Scaler, key_cols: list[str], sizes: list[int], iterations: int = 25,
                 step: float = 10.0, fraction: float = 1.0, seed: int = SAMPLE_SEED) -> list[LinearModel]:
    """For each of ``sizes`` the model that ``train`` gives on the first so many features,
    all from the same passes over the same prepared rows."""
    prepared = prepare(df, scaler, key_cols)
    try:
        found = run(prepared, [Trajectory(step, fraction, iterations, features=n) for n in sizes], seed=seed)
    finally:
        prepared.unpersist()
    return [LinearModel(tr.weights[:n], Scaler(scaler.names[:n], scaler.n, scaler.means[:n], scaler.stds[:n]), tr.iterations_run,
                        {"iterations": iterations, "step": step, "fraction": fraction}) for n, tr in zip(sizes, found)]


def fit_lbfgs(df: DataFrame, scaler: Scaler, features: str = "features", label: str = "label",
              reg: float = REG_PARAM) -> LinearModel:
    """The same penalized objective solved to convergence with L-BFGS:
    mean log-loss + reg/2 ||w||^2, no intercept, on standardized rows."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    data = df.select(array_to_vector(F.array(*scaler.scaled_values(features))).alias("v"),
                     F.col(label).cast("double").alias("y"))
    lr = LogisticRegression(featuresCol="v", labelCol="y", regParam=reg, elasticNetParam=0.0,
                            fitIntercept=False, standardization=False, maxIter=500, tol=1e-12)
    m = lr.fit(data)
    return LinearModel([float(x) for x in m.coefficients.toArray()], scaler, m.summary.totalIterations)


def curvature(df: DataFrame, weights: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Rows, and sums over them of the log-loss, its gradient and its matrix of second
    derivatives, at ``weights``. ``df`` has the features ``z0..`` and the label last."""
    d = len(weights)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + d + d * d)
        for batch in batches:
            *z, y = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            x = np.array(z).reshape(d, -1)
            m = weights @ x
            p = 0.5 + 0.5 * np.tanh(0.5 * m)
            total += np.concatenate([[len(y), (np.logaddexp(0.0, m) - y * m).sum()], x @ (p - y), (x * (p * (1 - p)) @ x.T).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["k", "v"])

    found = dict(map(tuple, df.mapInArrow(sums, "k long, v double").groupBy("k").agg(F.sum("v")).collect()))
    total = np.array([found.get(k, 0.0) for k in range(2 + d + d * d)])
    return int(total[0]), total[1], total[2:2 + d], total[2 + d:].reshape(d, d)


def fit_newton(df: DataFrame, scaler: Scaler, features: str = "features", label: str = "label", reg: float = REG_PARAM,
               fit_intercept: bool = False, gradient: float = 1e-10, max_steps: int = 50) -> LinearModel:
    """The weights that minimise mean log-loss + reg/2 ||w||^2 on standardized rows, by
    Newton steps of one pass each, until the gradient's norm is below ``gradient``.

    An intercept is not penalized here, so the mean probability over the training rows
    equals their share of class 1. A step that would raise the objective is halved."""
    z = scaler.scaled_values(features) + [F.lit(1.0)] * fit_intercept
    rows = materialize(df.select(*[v.alias(f"z{k}") for k, v in enumerate(z)], F.col(label).cast("double").alias("y")))
    penalty = np.array([reg] * len(scaler.means) + [0.0] * fit_intercept)
    weights, step, last, used = np.zeros(len(z)), np.zeros(len(z)), math.inf, 0
    try:
        while used < max_steps:
            used += 1
            n, loss, slope, bend = curvature(rows, weights)
            value = loss / max(n, 1) + penalty @ weights ** 2 / 2
            if value > last + 1e-12:
                step = step / 2
                weights = weights - step
                continue
            slope = slope / max(n, 1) + penalty * weights
            if np.linalg.norm(slope) < gradient:
                break
            last, step = value, -np.linalg.lstsq(bend / max(n, 1) + np.diag(penalty), slope, rcond=None)[0]
            weights = weights + step
    finally:
        rows.unpersist()
    return LinearModel(weights.tolist(), scaler, used)
