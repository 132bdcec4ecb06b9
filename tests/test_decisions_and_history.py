import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.operators import ranking, sgd
from clickcast.operators.history import with_click_rate
from clickcast.operators.scaler import fit_scaler
from clickcast.operators.tuning import fits_at_once
from clickcast.plans import decision_jobs


def test_history_of_one_property_spreads_over_blocks(spark):
    # made-up log of one popular property: logged at once, late, at the next search's time, or before its own search
    lag = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 500 WHEN 2 THEN 1 ELSE -3 END"
    log = spark.range(3000).selectExpr(
        "id AS srch_id", "7 AS prop_id", "timestamp_seconds(id) AS date_time", f"timestamp_seconds(id + {lag}) AS logged_at",
        "CAST(id % 3 = 0 AS INT) AS click_bool").repartition(5)
    rows = sorted((r.srch_id, r.date_time, r.logged_at, r.click_bool) for r in log.collect())
    known = {r.srch_id: r for r in with_click_rate(log).collect()}
    times = np.array([r[2].timestamp() for r in rows])
    clicks = np.array([r[3] for r in rows])
    for i, searched, _, _ in rows:
        before = times < searched.timestamp()
        before[i] = False
        assert (known[i].prior_impressions, known[i].prior_clicks) == (before.sum(), clicks[before].sum())


def test_threshold_is_the_best_of_all_and_the_highest_on_a_tie(spark):
    draw = np.random.default_rng(1)
    for n in (1, 7, 60):
        rows = [(float(s), int(y)) for s, y in zip(draw.integers(0, 6, n) / 8, draw.integers(0, 2, n))]
        found = ranking.best_threshold(spark.createDataFrame(rows, "p double, y int"), "p", "y")

        def gain(t):
            hit = [sum(p >= t for p, y in rows if y == k) for k in (0, 1)]
            size = [sum(y == k for _, y in rows) for k in (0, 1)]
            return hit[1] * size[0] - hit[0] * size[1]

        assert found == max((gain(t), t) for t, _ in rows)[1]
    assert ranking.best_threshold(spark.createDataFrame([], "p double, y int"), "p", "y") is None


@pytest.mark.parametrize("intercept", [False, True])
def test_newton_finds_the_minimum(spark, intercept):
    draw = np.random.default_rng(4)
    x = draw.normal(3, 2, (800, 3))
    y = (draw.random(800) < 1 / (1 + np.exp(2 - x[:, 0] + x[:, 1] / 2))).astype(float)
    df = spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(x, y)], "features array<double>, label double")
    model = sgd.fit_newton(df, fit_scaler(df, ["a", "b", "c"]), fit_intercept=intercept)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    z = np.hstack([z, np.ones((800, 1))]) if intercept else z
    w = np.array(model.weights)
    p = 1 / (1 + np.exp(-z @ w))
    penalized = np.where(np.arange(len(w)) < 3, 0.01 * w, 0)
    assert np.linalg.norm(z.T @ (p - y) / 800 + penalized) < 1e-7
    if intercept:
        assert model.transform(df).agg(F.avg("probability")).first()[0] == pytest.approx(y.mean(), abs=1e-7)
    else:
        other = sgd.fit_lbfgs(df, model.scaler)
        assert np.allclose(w, other.weights, atol=1e-5)


@pytest.mark.parametrize("n, sizes", [(23, [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]), (4, [1] * 4), (20, [2] * 10)])
def test_equal_groups(spark, n, sizes):
    rows = decision_jobs.equal_groups(spark.range(n).repartition(4), [(-F.col("id")).alias("last")]).collect()
    assert [g for _, g in sorted((-r.id, r.group_no) for r in rows)] == [k for k, s in enumerate(sizes, 1) for _ in range(s)]


def test_booking_probabilities_follow_the_groups(spark, sf_dir, tmp_path):
    found = decision_jobs.booking_probability_job(spark, sf_dir, str(tmp_path / "out")).orderBy("group_no").collect()
    assert [r.group_no for r in found] == list(range(1, 11))
    assert sorted((r.mean_probability for r in found), reverse=True) == [r.mean_probability for r in found]
    assert sgd.LinearModel.load(spark, str(tmp_path / "out" / "model")).weights[-1] < 0  # bookings are rare


def test_large_trees_are_fitted_one_by_one():
    assert [fits_at_once(rows, 4) for rows in (0, 1_000_000, 10_000_000, 500_000_000)] == [4, 4, 2, 1]
