"""Training jobs end to end: what they report and write is worked out again
from the saved model and the landed lines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.operators import tree, tuning
from clickcast.operators.split import assign_splits
from clickcast.plans import model_jobs as mj
from clickcast.plans import model_reports as mr


@pytest.fixture
def out(monkeypatch, tmp_path):
    """The folder that the job under test writes to."""
    path = str(tmp_path / "job")
    monkeypatch.setattr(mj, "fresh_path", lambda spark, name: path)
    return path


def labelled_rows(spark, sf_dir, kind):
    train = assign_splits(mr._rows(spark, sf_dir, f"{kind}_train"), mj.KEY, seed=mj.SPLIT_SEED)
    score = mr._rows(spark, sf_dir, f"{kind}_score").withColumn("split", F.lit("score"))
    return train.unionByName(score)


def roc_area(label, value):
    """Share of (1, 0) label pairs in the right order, ties half."""
    low, high = np.sort(value[label == 0]), value[label == 1]
    return (np.searchsorted(low, high, "left") + np.searchsorted(low, high, "right")).mean() / (2 * len(low))


def assert_winner(spark, out, report, params):
    """The report names the earliest of the trials with the highest validation area."""
    trials = spark.read.parquet(f"{out}/trials").collect()
    best = min(trials, key=lambda r: (-r["auc_hard"], r["trial_id"]))
    assert {tuple(r[p] for p in params) for r in report} == {tuple(best[p] for p in params)}
    validation = next(r for r in report if r["set"] == "validation")
    assert validation["auc_hard"] == pytest.approx(best["auc_hard"])
    return trials


def test_click_tree_sweep_job(spark, sf_dir, out):
    table = mr.click_tree_sweep_job(spark, sf_dir).collect()
    assert {(r["param"], r["value"]) for r in table} == {
        (name, str(v)) for name, values, _ in tuning.TREE_SWEEPS for v in values} and len(table) == 14
    trials = {}
    for r in table:
        assert str(r[r["param"]]) == r["value"] and r["seconds"] > 0
        trials.setdefault((r["impurity"], r["max_depth"], r["max_bins"]), set()).add((r["auc_hard"], r["auc_score"]))
    assert len(trials) == 12 and all(len(found) == 1 for found in trials.values())
    alone = mr.trial(spark, sf_dir, "tree", ("gini", 10, 10)).first()
    assert trials["gini", 10, 10] == {(alone["auc_hard"], alone["auc_score"])}
    assert spark.read.parquet(f"{out}/sweep").count() == 14


def test_full_batch_grid_equals_single_fits(spark, sf_dir):
    trials = mr.sgd_full_batch_grid(spark, sf_dir).orderBy("trial_id").collect()
    assert [(r["iterations"], r["step"]) for r in trials] == [
        (n, s) for n in tuning.SGD_GRID["iterations"] for s in tuning.SGD_GRID["step"]]
    one = trials[6]
    model = mr._full_batch(spark, sf_dir, one["iterations"], one["step"])
    assert model.iterations_run == one["iterations_run"]
    scored = model.transform(mr._rows(spark, sf_dir, "booking_score")).toPandas()
    y, hit = scored["label"].to_numpy(), (scored["margin"] > 0).to_numpy()
    assert [one["tp"], one["fp"], one["fn"], one["tn"]] == [
        int(((hit == p) & (y == t)).sum()) for p, t in ((1, 1), (1, 0), (0, 1), (0, 0))]
    assert one["auc_hard"] == pytest.approx(roc_area(y, hit.astype(float)))
