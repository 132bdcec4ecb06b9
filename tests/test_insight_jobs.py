import itertools
import math

import numpy as np
import pytest

from clickcast.operators.ranking import running_totals
from clickcast.plans import insight_jobs
from clickcast.sources.feeds import feed_rows
from clickcast.sources.tables import CLICK_FEATURE_COLUMNS, table


def test_drift_equals_distance_over_all_values(spark, duck, sf_dir):
    train = np.array([r.features for r in feed_rows(table(spark, sf_dir, "landed_lines"), ["click_train"]).collect()])
    columns = ", ".join(f"coalesce({c}, 0)" for c in CLICK_FEATURE_COLUMNS)
    live = {}
    for week, *x in duck.sql(f"SELECT CAST(date_trunc('week', date_time) AS DATE), {columns} FROM "
                             "(SELECT DISTINCT ON (srch_id, prop_id) * FROM search_results)").fetchall():
        live.setdefault(week, []).append(x)
    found = {(r.week, r.feature_no): r for r in insight_jobs.feature_drift(spark, sf_dir).collect()}
    assert set(found) == {(w, k) for w in live for k in range(1, 10)}
    for (week, k), r in found.items():
        a, b = np.sort(train[:, k - 1]), np.sort(np.array(live[week], float)[:, k - 1])
        at = np.concatenate([a, b])
        distance = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert r.distance == pytest.approx(distance, abs=1e-12)
        assert (r.train_rows, r.rows, r.feature) == (len(a), len(b), CLICK_FEATURE_COLUMNS[k - 1])


def test_each_value_is_dealt_once(spark):
    rows = spark.range(500).selectExpr("id", "array(id * 1.5D) AS features").repartition(4)
    dealt = insight_jobs.with_other_row(rows, ["id"]).collect()
    assert sorted(r.other for r in dealt) == sorted(r.features for r in dealt)
    assert sum(r.other == r.features for r in dealt) == 0
    assert abs(np.corrcoef([r.id for r in dealt], [r.other[0] for r in dealt])[0, 1]) < 0.2


def test_ranking_quality_of_small_lists(spark):
    # made-up lists: (position, probability, hit)
    lists = {1: [(1, 0.1, 0), (2, 0.9, 1), (3, 0.5, 1), (4, 0.5, 0)], 2: [(1, 0.2, 1)], 3: [(1, 0.3, 0), (2, 0.2, 0)]}
    rows = [("click", s, p, p, score, hit) for s, own in lists.items() for p, score, hit in own]
    df = spark.createDataFrame(rows, "label string, srch_id int, prop_id int, position int, probability double, hit int")
    found = {r.srch_id: r for r in insight_jobs.ranking_quality(df, ["srch_id"]).collect()}
    assert set(found) == {1, 2}

    def worth(hits):
        return sum(h / math.log2(1 + r) for r, h in enumerate(hits, 1))

    hits = [h for _, _, h in lists[1]]
    best = worth(sorted(hits, reverse=True))
    assert found[1].shown == pytest.approx(worth(hits) / best)
    assert found[1].model == pytest.approx(worth([1, 1, 0, 0]) / best)
    assert found[1].chance == pytest.approx(np.mean([worth(x) for x in itertools.permutations(hits)]) / best)
    assert found[2].shown == found[2].model == found[2].chance == 1


def test_running_totals_of_groups_that_span_blocks(spark):
    rows = [(g, i, i % 7) for g, n in ((None, 40), ("a", 900), ("b", 3), ("c", 200)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(6)
    found = {(r.g, r.i): r.v_cum for r in running_totals(df, df.i.asc(), ["v"], ["g"], partitions=9).collect()}
    assert found == {(g, i): sum(k % 7 for k in range(i + 1)) for g, i, _ in rows}
