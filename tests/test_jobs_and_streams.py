import os

import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickcast.plans import data_jobs as dj
from clickcast.plans import model_jobs as mj
from clickcast.plans import model_reports as mr
from clickcast.sources import feeds
from clickcast.streaming import feed_stream
from conftest import assert_same_rows


def test_feed_ingest_matches_sql(spark, duck, sf_dir):
    assert_same_rows(dj.feed_ingest(spark, sf_dir), duck, dj.FEED_INGEST_SQL)


def test_feed_ingest_strict_mode_raises(spark, sf_dir, tmp_path):
    with pytest.raises(feeds.BadLinesError):
        dj.feed_ingest(spark, sf_dir, str(tmp_path / "out"), strict=True)


def test_csv_roundtrip_matches_sql(spark, duck, sf_dir):
    assert_same_rows(dj.csv_roundtrip(spark, sf_dir), duck, dj.CSV_ROUNDTRIP_SQL)


def test_csv_roundtrip_has_no_bad_or_header_lines(spark, sf_dir, tmp_path):
    path = str(tmp_path / "csv")
    dj.render_click_csv(spark.read.parquet(f"{sf_dir}/search_results.parquet"), path)
    parsed = dj.read_click_csv(spark, path)
    assert parsed.where(F.col("reason").isNotNull()).count() == 0
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) >= 1
    for f in files:
        with open(os.path.join(path, f)) as fh:
            assert fh.readline().strip() == feeds.CLICK.header


def test_predictions_merge_matches_sql_and_is_idempotent(spark, duck, sf_dir, tmp_path):
    assert_same_rows(dj.predictions_merge(spark, sf_dir), duck, dj.PREDICTIONS_MERGE_SQL)
    from clickcast.operators import merge
    table = str(tmp_path / "t")
    # made-up predictions table and batch
    rows = spark.createDataFrame(
        [(1, 1, 0.0, 1, "2026-03-01"), (1, 2, 1.0, 1, "2026-04-02"), (2, 1, 0.0, 1, "2026-04-02")],
        "srch_id long, prop_id long, prediction double, version int, d string").withColumn(
        "day", F.to_date("d")).drop("d")
    merge.create(rows, table)
    batch = spark.createDataFrame([(1, 2, 0.0, 2, "2026-04-02"), (3, 3, 1.0, 2, "2026-04-03")],
                                  "srch_id long, prop_id long, prediction double, version int, d string"
                                  ).withColumn("day", F.to_date("d")).drop("d")
    merge.upsert(spark, table, batch, ["srch_id", "prop_id"], str(tmp_path / "s1"))
    once = sorted(tuple(r) for r in spark.read.parquet(table).select(
        "srch_id", "prop_id", "prediction", "version").collect())
    merge.upsert(spark, table, batch, ["srch_id", "prop_id"], str(tmp_path / "s2"))
    twice = sorted(tuple(r) for r in spark.read.parquet(table).select(
        "srch_id", "prop_id", "prediction", "version").collect())
    assert once == twice == [(1, 1, 0.0, 1), (1, 2, 0.0, 2), (2, 1, 0.0, 1), (3, 3, 1.0, 2)]


def _split_source(spark, sf_dir, name, path, parts, order=None):
    """Write a table as ``parts`` files. With ``order``, the files land one
    after another in that column's order, as a log's files do."""
    import time
    df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
    if order is None:
        df.repartition(parts).write.mode("overwrite").parquet(path)
        return
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_r") == i).drop("_r").coalesce(1).write.mode("append").parquet(path)
        time.sleep(1.1)


def test_feed_stream_restarts_exactly_once(spark, duck, sf_dir, tmp_path):
    src = str(tmp_path / "src")
    _split_source(spark, sf_dir, "landed_lines", src, 5)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    class Crash(RuntimeError):
        pass

    def crash_on_second(batch_id):
        if batch_id == 1:
            raise Crash("stopped after writing batch 1")

    with pytest.raises(Exception):
        feed_stream.ingest_stream(spark, src, out, ckpt, max_files_per_trigger=1,
                                  on_batch=crash_on_second)
    feed_stream.ingest_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    valid = feed_stream.read_ingested(spark, out)
    assert_same_rows(valid.select("feed", "file_name", "line_no", "label", "features"), duck,
                     feed_stream.FEED_INGEST_STREAM_SQL)
    bad = feed_stream.read_ingested(spark, out, "quarantine")
    want_bad = duck.sql("SELECT count(*) FROM (" + feed_stream.FEED_INGEST_STREAM_SQL.replace(
        "WHERE reason IS NULL", "WHERE reason IS NOT NULL") + ")").fetchall()[0][0]
    assert bad.count() == want_bad == bad.select("file_name", "line_no").distinct().count()


def _hours_within_bounds(spark, duck, sf_dir, got):
    """Each hour lies between its count without late rows and its full count."""
    want = duck.sql(f"""
        WITH seen AS (SELECT *, max(date_time) OVER (ORDER BY logged_at RANGE BETWEEN UNBOUNDED PRECEDING
                      AND INTERVAL 1 MICROSECOND PRECEDING) AS latest FROM read_parquet('{sf_dir}/search_results.parquet'))
        SELECT date_trunc('hour', date_time) AS h, count(*) AS n,
               count_if(latest IS NULL OR date_time >= latest - INTERVAL 2 HOUR) AS timely FROM seen GROUP BY 1""").fetchall()
    assert len(got) == len({r.window_start for r in got})
    rows = {r.window_start: r["rows"] for r in got}
    assert all(timely <= rows.get(h, 0) <= n for h, n, timely in want)
    assert set(rows) <= {h for h, _, _ in want}


def test_click_tree_job_outputs(spark, sf_dir, tmp_path):
    out = str(tmp_path / "job")
    res = mj.tree_job(spark, sf_dir, "click", "default", out)
    m = {r["set"]: r for r in res.metrics.collect()}
    assert set(m) == {"validation", "test", "score"}
    for r in m.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["rows"]
    n_score = mr._rows(spark, sf_dir, "click_score").count()
    assert m["score"]["rows"] == n_score
    with open([os.path.join(out, "metrics_csv", f) for f in os.listdir(f"{out}/metrics_csv")
               if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "error,TP,FN,FP,TN"
    preds = spark.read.option("header", True).csv(f"{out}/predictions")
    assert preds.count() == n_score == preds.select("file_name", "line_no").distinct().count()
    assert spark.read.parquet(f"{out}/quarantine").count() > 0
    assert "If (feature" in "".join(r[0] for r in spark.read.text(f"{out}/rules").collect())
    reloaded = DecisionTreeClassificationModel.load(f"{out}/model")
    assert reloaded.numNodes == res.model.numNodes


def test_model_roundtrip_agrees(spark, sf_dir):
    out = mr.model_roundtrip(spark, sf_dir)
    assert out.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    assert {r["model"] for r in out.select("model").distinct().collect()} == {"click_tree", "booking_sgd"}


def test_first_n_scored_numbering(spark, sf_dir):
    out = mr.first_n_scored(spark, sf_dir, n=25).orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(1, 26))
    keys = [(r["file_name"], r["line_no"]) for r in out]
    assert keys == sorted(keys)


def test_sgd_sweep_table(spark, sf_dir):
    res = mj.sgd_job(spark, sf_dir, "booking", "sweep")
    rows = res.table.collect()
    assert len(rows) == 12 and all(r["seconds"] > 0 for r in rows)
    assert {(r["param"], r["value"]) for r in rows} >= {("iterations", "5"), ("fraction", "0.5")}
    seconds = [r["seconds"] for r in rows if r["param"] == "iterations"]
    assert seconds == sorted(seconds) and seconds[0] < seconds[1]  # later ones may have stopped early


def test_batch_scoring_writes_few_files_a_day(spark, sf_dir, tmp_path):
    model, path, rows = mr.default_click_tree(spark, sf_dir)
    rows.unpersist()
    out = str(tmp_path / "scores")
    got = mr.batch_scoring_job(spark, sf_dir, path, out)
    want = mr.score_search_log(spark.read.parquet(f"{sf_dir}/search_results.parquet"), model)
    assert got.exceptAll(want.select(got.columns)).count() == 0 and got.count() == want.count()
    files = [len([f for f in os.listdir(f"{out}/{d}") if f.endswith(".parquet")])
             for d in os.listdir(out) if d.startswith("day=")]
    assert len(files) > 1 and max(files) == 1


def test_merge_rerun_after_staging_reuses_staged_days(spark, tmp_path):
    # made-up predictions table and batch
    from clickcast.operators import merge
    table = str(tmp_path / "t")
    schema = "srch_id long, prop_id long, prediction double, version int, d string"
    rows = spark.createDataFrame([(1, 1, 0.0, 1, "2026-04-02"), (2, 2, 1.0, 1, "2026-04-02")], schema) \
        .withColumn("day", F.to_date("d")).drop("d")
    merge.create(rows, table)
    batch = spark.createDataFrame([(1, 1, 1.0, 2, "2026-04-02")], schema) \
        .withColumn("day", F.to_date("d")).drop("d")
    staging = str(tmp_path / "stage-batch-7")
    merge.upsert(spark, table, batch, ["srch_id", "prop_id"], staging)
    first = sorted(tuple(r) for r in spark.read.parquet(table).select("srch_id", "prop_id", "version").collect())
    # a rerun with the same staging folder only repeats the swap
    merge.upsert(spark, table, batch, ["srch_id", "prop_id"], staging)
    again = sorted(tuple(r) for r in spark.read.parquet(table).select("srch_id", "prop_id", "version").collect())
    assert first == again == [(1, 1, 2), (2, 2, 1)]
