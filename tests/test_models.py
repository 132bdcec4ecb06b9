import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.operators import sgd, tree, tuning
from clickcast.operators.scaler import fit_scaler
from clickcast.plans import model_reports as mr
from clickcast.sources.feeds import BOOKING
from conftest import assert_same_rows


@pytest.mark.parametrize("name", ["scaler_fit", "standardize", "scaling_preview",
                                  "tree_stump_train", "metrics_export", "predictions_export"])
def test_matches_sql(spark, duck, sf_dir, name):
    assert_same_rows(getattr(mr, name)(spark, sf_dir), duck, getattr(mr, name.upper() + "_SQL"))


def test_scaler_hand_case(spark):
    # made-up rows: one varying feature, one constant
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    sc = fit_scaler(df, ["a", "b"])
    assert sc.means == [2.0, 5.0] and sc.stds[0] == 1.0 and sc.stds[1] == 0.0
    out = [r["scaled"] for r in sc.transform(df).orderBy(F.col("features")[0]).collect()]
    assert out == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def _booking_numpy(spark, sf_dir):
    rows = mr._rows(spark, sf_dir, "booking_train").select("label", "features").collect()
    x = np.array([r["features"] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows], dtype=float)
    m, s = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(s > 0, (x - m) / np.where(s > 0, s, 1), 0.0)
    return z, y


def _numpy_sgd(z, y, iterations, step, early_stop=True):
    w = np.zeros(z.shape[1])
    ran = 0
    for t in range(1, iterations + 1):
        p = 1 / (1 + np.exp(-(z @ w)))
        g = ((p - y)[:, None] * z).mean(axis=0)
        eta = step / math.sqrt(t)
        new = w * (1 - eta * 0.01) - eta * g
        change = np.linalg.norm(new - w)
        w, ran = new, t
        if early_stop and t >= 2 and change < 0.001 * max(np.linalg.norm(new), 1.0):
            break
    return w, ran


def test_sgd_train_matches_numpy(spark, sf_dir):
    z, y = _booking_numpy(spark, sf_dir)
    want, ran = _numpy_sgd(z, y, 25, 10.0)
    got = sorted(mr.sgd_train(spark, sf_dir).collect(), key=lambda r: r["feature_no"])
    assert [r["feature"] for r in got] == BOOKING.feature_names
    assert got[0]["iterations_run"] == ran
    assert np.allclose([r["weight"] for r in got], want, atol=1e-9)


def test_iteration_trace_prefix_property(spark, sf_dir):
    z, y = _booking_numpy(spark, sf_dir)
    trace = sorted(mr.sgd_iteration_trace(spark, sf_dir, iterations=12).collect(), key=lambda r: r["t"])
    assert [r["t"] for r in trace] == list(range(1, 13))
    for t in (1, 7, 12):
        w, _ = _numpy_sgd(z, y, t, 10.0, early_stop=False)
        assert np.allclose(trace[t - 1]["weights"], w, atol=1e-9)
        m = z @ w
        loss = np.mean(np.logaddexp(0, m) - y * m)
        assert abs(trace[t - 1]["loss"] - loss) < 1e-9


def test_lbfgs_gradient_is_zero(spark, sf_dir):
    z, y = _booking_numpy(spark, sf_dir)
    w = np.array([r["weight"] for r in sorted(mr.logistic_lbfgs_train(spark, sf_dir).collect(),
                                              key=lambda r: r["feature_no"])])
    p = 1 / (1 + np.exp(-(z @ w)))
    grad = ((p - y)[:, None] * z).mean(axis=0) + 0.01 * w
    assert np.linalg.norm(grad) < 1e-6


def test_minibatch_is_repeatable(spark, sf_dir):
    a = [r["weight"] for r in mr.sgd_minibatch_train(spark, sf_dir).orderBy("feature_no").collect()]
    b = [r["weight"] for r in mr.sgd_minibatch_train(spark, sf_dir).orderBy("feature_no").collect()]
    full = [r["weight"] for r in mr.sgd_train(spark, sf_dir).orderBy("feature_no").collect()]
    assert a == b and a != full


def test_shared_trajectories_equal_single_runs(spark, sf_dir):
    rows = mr._rows(spark, sf_dir, "booking_train")
    sc = fit_scaler(rows, BOOKING.feature_names)
    prepared = sgd.prepare(rows, sc, ["file_name", "line_no"])
    together = sgd.run(prepared, [sgd.Trajectory(10.0, 1.0, 8), sgd.Trajectory(20.0, 0.5, 8)])
    alone = sgd.run(prepared, [sgd.Trajectory(20.0, 0.5, 8)])
    assert np.allclose(together[1].weights, alone[0].weights, atol=1e-12)
    w5, ran = sgd.weights_at(together[0], 5)
    five = sgd.run(prepared, [sgd.Trajectory(10.0, 1.0, 5)])[0]
    assert ran == five.iterations_run and np.allclose(w5, five.weights, atol=1e-12)


def test_sgd_intercept(spark, sf_dir, tmp_path):
    z, y = _booking_numpy(spark, sf_dir)
    want, _ = _numpy_sgd(np.column_stack([z, np.ones(len(y))]), y, 6, 10.0)
    rows = mr._rows(spark, sf_dir, "booking_train")
    model = sgd.train(rows, fit_scaler(rows, BOOKING.feature_names), ["file_name", "line_no"], 6, fit_intercept=True)
    assert np.allclose(model.weights, want, atol=1e-9)
    model.save(spark, str(tmp_path / "m"))
    again = sgd.LinearModel.load(spark, str(tmp_path / "m"))
    margins = [r["margin"] for r in again.transform(rows).select("margin").collect()]
    assert np.allclose(sorted(margins), np.sort(np.column_stack([z, np.ones(len(y))]) @ want), atol=1e-8)


def test_sgd_grid_trials_equal_single_fits(spark, sf_dir):
    trials = mr.sgd_grid_trials(spark, sf_dir).orderBy("trial_id").collect()
    assert [(r["iterations"], r["step"], r["fraction"]) for r in trials] == [
        tuple(p.values()) for p in tuning.grid_points(tuning.SGD_GRID)]
    assert all(r["iterations_run"] <= r["iterations"] and r["seconds"] > 0 for r in trials)
    one = trials[13]
    alone = mr.trial(spark, sf_dir, "sgd", (one["iterations"], one["step"], one["fraction"])).first()
    assert alone["auc_hard"] == pytest.approx(one["auc_hard"], abs=1e-9)
    assert alone["auc_score"] == pytest.approx(one["auc_score"], abs=1e-9)


def test_train_scaler_uses_train_rows_only(spark, sf_dir):
    from clickcast.operators.split import assign_splits
    rows = assign_splits(mr._rows(spark, sf_dir, "booking_train"), mr.KEY, seed=mr.SPLIT_SEED)
    x = np.array([r["features"] for r in rows.where("split = 'train'").collect()])
    got = sorted(mr.train_scaler_fit(spark, sf_dir).collect(), key=lambda r: r["feature_no"])
    assert np.allclose([r["mean"] for r in got], x.mean(axis=0))
    assert np.allclose([r["std"] for r in got], x.std(axis=0, ddof=1))


def test_logistic_score_uses_training_scaler(spark, sf_dir):
    out = mr.logistic_score(spark, sf_dir).collect()
    for r in out[:50]:
        assert abs(r["probability"] - 1 / (1 + math.exp(-r["margin"]))) < 1e-12
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_tree_nodes_and_rules_laws(spark, sf_dir):
    model, path, rows = mr.default_click_tree(spark, sf_dir)
    found = tree.nodes(path, model.depth)
    nodes = tree.node_report(found).collect()
    by_id = {n.node_id: n for n in nodes}
    children = {}
    for n in sorted(nodes):
        children.setdefault(n.parent_id, []).append(n)
    train_rows = rows.where("split = 'train'").count()
    root = [n for n in nodes if n.parent_id is None][0]
    assert root.rows == train_rows and root.depth == 0
    thresholds = {}
    for n in nodes:
        assert n.depth <= 10
        if not n.is_leaf:
            left, right = children[n.node_id]
            assert left.depth == right.depth == n.depth + 1
            assert left.rows + right.rows == n.rows
            assert left.positives + right.positives == n.positives
            thresholds.setdefault(n.feature_no, set()).add(n.threshold)
        else:
            assert n.prediction == (1.0 if n.positives * 2 > n.rows else 0.0)
    assert all(len(v) <= 9 for v in thresholds.values())
    # every scoring line satisfies exactly one rule, and the rule's class is the prediction
    rules = [(r.leaf_id, r.conditions, r.prediction) for r in tree.rules(found).collect()]
    text = [r.value for r in tree.rules_text(found).collect()]
    assert len(text) == len(nodes) - 1 + len(rules) and model.toDebugString.count("Predict") == len(rules)
    shown = [x.strip().split()[0] for x in model.toDebugString.splitlines()[1:] if x.strip()]
    assert [x.strip().split()[0] for x in text] == shown
    scored = tree.score(model, rows.where("split = 'score'")).select("features", "prediction").collect()
    for r in scored[:200]:
        hits = []
        for _, conds, pred in rules:
            ok = True
            for c in conds:
                parts = c.split()
                v = r["features"][int(parts[1]) - 1]
                t = float(parts[3])
                ok &= (v <= t) if parts[2] == "<=" else (v > t)
            if ok:
                hits.append(pred)
        assert len(hits) == 1 and hits[0] == r["prediction"]
    rows.unpersist()


def test_cut_trees_equal_separate_fits(spark, sf_dir):
    out = mr.tree_depth_family(spark, sf_dir, depths=(1, 3, 12)).orderBy("max_depth").collect()
    assert [r.max_depth for r in out] == [1, 3, 12]
    assert all(r.auc_hard == pytest.approx(r.separate_auc_hard, abs=1e-12) for r in out)
    assert len({r.tp + r.fp + r.fn + r.tn for r in out}) == 1


def test_sql_training_equals_trainer(spark, sf_dir):
    steps = mr.sgd_train_sql(spark, sf_dir).collect()
    last = max(r.t for r in steps)
    model = {r.feature_no: r for r in mr.sgd_train(spark, sf_dir).collect()}
    assert last == model[1].iterations_run
    assert all(r.weight == pytest.approx(model[r.feature_no].weight, abs=1e-9) for r in steps if r.t == last)
    fewer = mr.sgd_train_sql(spark, sf_dir, iterations=2).collect()
    assert {(r.t, r.feature_no): pytest.approx(r.weight, abs=1e-9) for r in fewer} == {
        (r.t, r.feature_no): r.weight for r in steps if r.t <= 2}


def test_best_trial_tie_break(spark):
    # a made-up trials table with a tie and a missing AUC
    trials = spark.createDataFrame([(1, "gini", 3, 3, 0.6), (2, "gini", 3, 5, 0.7), (3, "gini", 3, 10, 0.7),
                                    (4, "gini", 3, 50, None)],
                                   "trial_id int, impurity string, max_depth int, max_bins int, auc_hard double")
    assert tuning.best_trial(trials).first()["trial_id"] == 2
    assert tuning.better((0.7, 2), (0.7, 3)) and not tuning.better((None, 1), (0.1, 9))


def test_grid_resume_fits_only_unfinished(spark, sf_dir, tmp_path, monkeypatch):
    small = {"impurity": ["gini", "entropy"], "max_depth": [2, 3], "max_bins": [5, 10]}
    rows = mr._click_split(spark, sf_dir)
    train, val = rows.where("split = 'train'"), rows.where("split = 'validation'")
    state = str(tmp_path / "state")
    first, _, _ = tuning.tree_grid(spark, train, val, small, parallelism=2, state_dir=state, stop_after=3)
    assert first.count() == 3
    fits = []
    trial = tuning.tree_trial

    def counted(*a, **k):
        fits.append(a[2:5])
        return trial(*a, **k)

    monkeypatch.setattr(tuning, "tree_trial", counted)
    resumed, model, best = tuning.tree_grid(spark, train, val, small, parallelism=2, state_dir=state)
    assert len(fits) == 5 and resumed.count() == 8
    again, loaded, same = tuning.tree_grid(spark, train, val, small, parallelism=2, state_dir=state)
    assert len(fits) == 5 and same.trial_id == best.trial_id
    assert tuning.validation_auc(tree.score(loaded, val)) == (best.auc_hard, best.auc_score)
    grown, _, _ = tuning.tree_grid(spark, train, val, {**small, "max_depth": [2, 3, 4]}, parallelism=2, state_dir=state)
    assert len(fits) == 9 and grown.count() == 12 and {f[1] for f in fits[5:]} == {4}
    full, _, best_full = tuning.tree_grid(spark, train, val, small, parallelism=2)
    a, b = (sorted((r["trial_id"], r["auc_hard"], r["auc_score"]) for r in t.collect()) for t in (again, full))
    assert a == b and best.trial_id == best_full.trial_id
    assert len({r["seconds"] for r in full.collect()}) == 8
    rows.unpersist()


def test_trial_ranks_stored_scores(spark, monkeypatch):
    rows = tree.vectorize(spark.range(200).selectExpr("array(double(id % 7), double(id)) AS features", "double(id % 3 = 0) AS label"))
    ranked, usual = [], tuning.validation_auc
    monkeypatch.setattr(tuning, "validation_auc", lambda scored: ranked.append(scored) or usual(scored))
    for impurity in ("gini", "entropy"):
        hard, soft, _, model = tuning.tree_trial(rows, rows, impurity, 4, 10)
        assert (hard, soft) == usual(tree.score(model, rows))
        assert "UDF" not in ranked[-1]._jdf.queryExecution().toString()


def test_nested_models_equal_separate_ones_in_half_the_passes(spark, monkeypatch):
    df = spark.range(500).selectExpr("id", "array(double(id % 7), double(id % 11), double(id % 5)) AS features", "double(id % 7 > 4) AS label")
    settings = {"iterations": 6, "step": 10.0, "fraction": 0.5}
    names = ["a", "b", "c"]
    alone = [sgd.train(df, fit_scaler(df, names[:n]), ["id"], **settings) for n in (2, 3)]
    passes, usual = [], sgd.gradient_sums
    monkeypatch.setattr(sgd, "gradient_sums", lambda *args: passes.append(args) or usual(*args))
    together = sgd.train_nested(df, fit_scaler(df, names), ["id"], [2, 3], **settings)
    assert len(passes) == max(m.iterations_run for m in alone)
    for a, b in zip(alone, together):
        assert b.weights == pytest.approx(a.weights, abs=1e-12) and b.scaler == a.scaler and b.iterations_run == a.iterations_run


def test_holdout_report_counts(spark, sf_dir):
    rep = mr.holdout_report(spark, sf_dir).collect()
    valid = mr._rows(spark, sf_dir, "click_train").count()
    assert sum(r["rows"] for r in rep) == valid
    for r in rep:
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["rows"]


def test_approx_feature_quantiles_rank_error(spark, sf_dir):
    out = mr.approx_feature_quantiles(spark, sf_dir).collect()
    feats = np.array([r["features"] for r in mr._rows(spark, sf_dir, "click_train").collect()])
    n = len(feats)
    by_feature = {}
    for r in out:
        col = np.sort(feats[:, r["feature_no"] - 1])
        assert r["value"] in set(col.tolist())
        lo = np.searchsorted(col, r["value"], side="left") + 1
        hi = np.searchsorted(col, r["value"], side="right")
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        by_feature.setdefault(r["feature_no"], []).append((r["q"], r["value"]))
    for vals in by_feature.values():
        vs = [v for _, v in sorted(vals)]
        assert vs == sorted(vs)


def test_trial_row_counts_match_split(spark, sf_dir):
    from clickcast.plans import feed_reports as fr
    r = mr.trial(spark, sf_dir).first()
    counts = {(c["feed"], c["split"]): c["rows"] for c in fr.split_counts(spark, sf_dir).collect()}
    assert r["train_rows"] == counts[("click_train", "train")]
    assert r["validation_rows"] == counts[("click_train", "validation")]
    assert r["seconds"] > 0 and (r["param_1"], r["param_2"], r["param_3"]) == ("entropy", "10", "10")


def test_tree_grid_order_and_winner(spark, sf_dir):
    trials = sorted(mr.tree_grid_trials(spark, sf_dir).collect(), key=lambda r: r["trial_id"])
    assert [r["trial_id"] for r in trials] == list(range(1, 73))
    assert (trials[0]["impurity"], trials[0]["max_depth"], trials[0]["max_bins"]) == ("gini", 3, 3)
    assert (trials[1]["impurity"], trials[1]["max_depth"], trials[1]["max_bins"]) == ("gini", 3, 5)
    assert (trials[71]["impurity"], trials[71]["max_depth"], trials[71]["max_bins"]) == ("entropy", 25, 200)
    assert all(r["seconds"] > 0 for r in trials)
    best = max(r["auc_hard"] for r in trials if r["auc_hard"] is not None)
    first_best = min(r["trial_id"] for r in trials if r["auc_hard"] == best)
    tbl = spark.createDataFrame([tuple(r) for r in trials],
                                "trial_id int, impurity string, max_depth int, max_bins int, "
                                "auc_hard double, auc_score double, seconds double")
    assert tuning.best_trial(tbl).first()["trial_id"] == first_best


def test_models_ranked_in_several_passes_score_alike(spark, monkeypatch):
    df = spark.range(300).selectExpr("array(double(id % 7), double(id % 11)) AS features", "double(id % 3 = 0) AS label")
    scaler = fit_scaler(df, ["a", "b"])
    weights = [[1.0, 0.5], [0.0, 1.0], [1.0, 0.5], [-1.0, 2.0], [0.0, 0.0]]
    once = tuning.linear_validation(df, scaler, weights)
    monkeypatch.setattr(tuning, "MODELS_AT_ONCE", 2)
    assert tuning.linear_validation(df, scaler, weights) == once
    assert once[0] == once[2] and once[4] == (0.5, 0.5)


def test_trials_read_training_rows_in_few_equal_parts(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 4000, 1, 5 * cores).selectExpr("id AS v", "id % 2 AS y", "id AS other").where("v < 1000 OR v % 2 = 0")
    with tuning.trial_sets(rows, rows.limit(10)) as (train, validation):
        sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == cores and max(sizes) < 1.2 * min(sizes)
        assert train.agg(F.sum("v")).first() == rows.agg(F.sum("v")).first() and validation.count() == 10
