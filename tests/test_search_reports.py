import pytest
from pyspark.sql import functions as F

from clickcast.operators import ranking
from clickcast.plans import search_reports as sr
from clickcast.sources import tables
from clickcast.sources.tables import impressions
from conftest import assert_same_rows

CASES = [
    ("confusion_matrix", sr.confusion_matrix, sr.CONFUSION_MATRIX_SQL),
    ("error_rate", sr.error_rate, sr.ERROR_RATE_SQL),
    ("precision_recall_f1", sr.precision_recall_f1, sr.PRECISION_RECALL_F1_SQL),
    ("auc_hard", sr.auc_hard, sr.AUC_HARD_SQL),
    ("auc_score", sr.auc_score, sr.AUC_SCORE_SQL),
    ("roc_curve", sr.roc_curve, sr.ROC_CURVE_SQL),
    ("site_metrics", sr.site_metrics, sr.SITE_METRICS_SQL),
    ("destination_metrics", sr.destination_metrics, sr.DESTINATION_METRICS_SQL),
    ("labelled_vectors", sr.labelled_vectors, sr.LABELLED_VECTORS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, sf_dir, name, fn, sql):
    assert_same_rows(fn(spark, sf_dir), duck, sql)


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None

    def key(s):
        return float("-inf") if s is None else s
    tot = 0.0
    for p in pos:
        for n in neg:
            tot += 1.0 if key(p) > key(n) else 0.5 if key(p) == key(n) else 0.0
    return tot / (len(pos) * len(neg))


def test_exact_auc_hand_case(spark):
    # made-up scores and labels with ties
    scores = [0.9, 0.8, 0.6, 0.6, 0.5, 0.4, 0.3, 0.3, 0.2, 0.1]
    labels = [1, 1, 1, 0, 1, 0, 0, 1, 0, 0]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label int")
    r = ranking.exact_auc(df, "score", "label").first()
    assert abs(r["auc"] - 0.84) < 1e-12 and r["rows"] == 10


def test_exact_auc_many_blocks_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    # made-up groups of random scores, some NULL, one group with a single class
    rows = []
    for g in range(4):
        for _ in range(300 if g == 0 else 40):
            s = None if rnd.random() < 0.05 else round(rnd.random(), 2)
            rows.append((g, s, 1 if rnd.random() < (0.3 + (s or 0) * 0.4) else 0))
    rows.append((9, 0.5, 1))  # one-class group
    df = spark.createDataFrame(rows, "g int, score double, label int")
    got = {r["g"]: r["auc"] for r in ranking.exact_auc(df, "score", "label", ["g"], partitions=13).collect()}
    for g in set(r[0] for r in rows):
        want = _brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert (got[g] is None and want is None) or abs(got[g] - want) < 1e-12


def test_running_totals_many_blocks(spark):
    # made-up values spread over three groups
    rows = [(i % 3, float(i), 1) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v double, one int")
    out = ranking.running_totals(df, F.col("v").asc(), ["one"], ["g"], partitions=11).collect()
    for r in out:
        assert r["one_cum"] == r["v"] // 3 + 1


def test_roc_area_equals_auc(spark, sf_dir):
    pts = sorted((r["fpr"], r["tpr"]) for r in sr.roc_curve(spark, sf_dir).collect())
    assert pts[-1] == (1.0, 1.0)
    area, prev = 0.0, (0.0, 0.0)
    for p in pts:
        area += (p[0] - prev[0]) * (p[1] + prev[1]) / 2
        prev = p
    imp = sr.rule_predictions(spark.read.parquet(f"{sf_dir}/search_results.parquet"))
    exact = ranking.exact_auc(imp.withColumn("s", 1.0 / F.col("position")), "s", "click_bool").first()["auc"]
    assert abs(area - exact) < 1e-9


def test_binned_auc_close_to_exact(spark, sf_dir):
    got = sr.approx_auc_binned(spark, sf_dir).first()
    imp = spark.read.parquet(f"{sf_dir}/search_results.parquet").dropDuplicates(["srch_id", "prop_id"])
    exact = ranking.exact_auc(imp.withColumn("s", F.coalesce("prop_location_score2", F.lit(0.0))),
                              "s", "click_bool").first()
    assert got["rows"] == exact["rows"] and got["positives"] == exact["positives"]
    assert abs(got["auc_approx"] - exact["auc"]) <= 0.005


def test_split_sizes_near_weights(spark, sf_dir):
    rows = {r["split"]: r for r in sr.approx_split_sizes(spark, sf_dir).collect()}
    n = sum(r["rows"] for r in rows.values())
    for s, p in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        assert abs(rows[s]["rows"] - n * p) <= 0.005 * n + 4 * (n * p * (1 - p)) ** 0.5


def test_category_index_dense(spark, sf_dir, duck):
    out = sr.category_index(spark, sf_dir).collect()
    idx = sorted(r["index"] for r in out)
    assert idx == list(range(len(out)))
    want = dict(duck.sql("SELECT destination_name, count(*) FROM destinations "
                         "WHERE destination_name IS NOT NULL GROUP BY 1").fetchall())
    assert {r["value"]: r["ids"] for r in out} == want


def test_join_predictions_by_key(spark):
    # a made-up log with a repeated row and made-up stored predictions
    log = spark.createDataFrame([(1, 10, 1), (1, 10, 1), (1, 11, 0), (2, 10, 0)],
                                "srch_id long, prop_id long, click_bool int")
    preds = spark.createDataFrame([(1, 10, 1.0), (2, 10, 1.0), (3, 10, 0.0)],
                                  "srch_id long, prop_id long, prediction double")
    out = sorted(tuple(r) for r in sr.join_predictions(log, preds).collect())
    assert out == [(1, 10, 1.0, 1.0), (2, 10, 1.0, 0.0)]


def test_first_n_by_file_matches_sorting(spark):
    # made-up keys: several files of different sizes, lines out of order
    rows = [(f"f{f}", ln) for f in (3, 1, 2, 5) for ln in range(1, 4 + f * 3)]
    import random
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "file_name string, line_no long").repartition(5)
    ordered = sorted(rows)
    for n in (1, 7, 20, len(rows), len(rows) + 10):
        got = [(r["n"], r["file_name"], r["line_no"])
               for r in ranking.first_n_by_file(df, n, block_lines=4).orderBy("n").collect()]
        want = [(i + 1, f, ln) for i, (f, ln) in enumerate(ordered[:n])]
        assert got == want


def test_copies_are_removed_by_a_sort_after_the_shuffle(spark):
    log = spark.createDataFrame([(1, 7, 2), (1, 7, 2), (1, 8, 3), (2, 7, 1)], "srch_id long, prop_id long, position int")
    found = impressions(log, ["position"])
    assert sorted(map(tuple, found.collect())) == [(1, 7, 2), (1, 8, 3), (2, 7, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning")[-1]
    assert "Aggregate" not in plan and "Sort" in plan and "Sort" not in before_shuffle


def test_a_larger_log_is_sorted_in_more_parts(spark, monkeypatch):
    log = spark.range(4000).selectExpr("id % 2000 AS srch_id", "id % 5 AS prop_id", "int(id % 5) AS position")
    monkeypatch.setattr(tables, "ROWS_PER_SORT", 100)
    found = tables.impressions(log, ["position"])
    assert found.rdd.getNumPartitions() == 40 and found.count() == 2000


def test_parts_of_a_larger_log_are_not_merged_again(spark, monkeypatch):
    log = spark.range(4000).selectExpr("id % 2000 AS srch_id", "id % 5 AS prop_id", "int(id % 5) AS position")
    monkeypatch.setattr(tables, "ROWS_PER_SORT", 100)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        found = tables.impressions(log, ["position"])
        assert found.rdd.getNumPartitions() == 40 and found.count() == 2000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
