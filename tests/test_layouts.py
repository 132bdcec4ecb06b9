import math

from pyspark.ml.classification import DecisionTreeClassificationModel

from clickcast.operators.sgd import LinearModel
from clickcast.plans.partner_jobs import train_feeds
from clickcast.sources import layouts
from conftest import assert_same_rows


def test_partner_feeds_match_sql(spark, duck, sf_dir):
    for name in ("partner_lines", "partner_layouts"):
        duck.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    assert_same_rows(layouts.partner_feed_ingest(spark, sf_dir), duck, layouts.PARTNER_FEED_INGEST_SQL)


def test_folder_of_text_files_with_own_layout(spark, tmp_path):
    # made-up feed: one id field, two features, the label second from the end
    folder = tmp_path / "drop"
    (folder / "shop").mkdir(parents=True)
    body = ["id,a,b,y,note", *(f"{k},{k}.5,-,{k % 2},x" for k in range(3000)), "id,a,b,y,note", "ID,A,B,Y,NOTE", "1,2,3", "9,na,1,1,x", "9,1,1,2,x"]
    (folder / "shop" / "one.csv").write_text("\n".join(body))
    (folder / "shop" / "empty.csv").write_text("id,a,b,y,note\n")
    given = spark.createDataFrame([("shop", 1, 2, "-", -1.0)],
                                  "feed string, skip_fields int, label_from_end int, missing_marker string, fill_value double")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # several parts for one file
    try:
        lines = layouts.read_text_lines(spark, str(folder))
        assert [r.line for r in lines.where("file_name = 'shop/one.csv'").orderBy("line_no").collect()] == body
        rows = layouts.ingest(lines, given, str(tmp_path / "out")).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert [(r.line_no, r.label, r.features) for r in rows] == [(k + 2, k % 2, [k + 0.5, -1.0]) for k in range(3000)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).orderBy("line_no").collect()
    assert [r.reason for r in bad] == ["bad_label", "wrong_width", "bad_feature", "bad_label"]
    files = {r.file_name: tuple(r)[2:] for r in spark.read.parquet(str(tmp_path / "out" / "files")).collect()}
    assert files == {"shop/one.csv": (2, 3000, 4), "shop/empty.csv": (1, 0, 0)}


def test_names_and_line_ends_of_text_files(spark, tmp_path):
    folder = tmp_path / "my feeds+50% ü" / "my feeds+50% ü"
    body = "h\r\none\rpart\r\n\n\u2028x\u0085\nlast\r\r\n"
    names = ["a b/c%20+ä #?.csv", "shop/one.csv"]
    for name in names:
        (folder / name).parent.mkdir(parents=True)
        (folder / name).write_bytes(body.encode())
    rows = layouts.read_text_lines(spark, str(folder) + "/").orderBy("file_name", "line_no").collect()
    lines = ["h", "one\rpart", "", "\u2028x\u0085", "last\r"]
    assert [tuple(r) for r in rows] == [(name, k, x) for name in names for k, x in enumerate(lines, 1)]


def test_training_on_feeds_of_different_widths(spark, tmp_path):
    # made-up feeds: the label follows the first feature, and lines with a missing one are 0
    def lines(width, marker, n):
        for k in range(n):
            x = [math.sin(k * (j + 1)) for j in range(width)]
            yield f"id{k}," + ",".join(marker if k % 50 == 0 else f"{v:.4f}" for v in x) + f",{int(x[0] > 0 and k % 50 > 0)}"

    for feed, width, marker, n in (("wide", 4, "-", 1200), ("narrow", 1, "", 900), ("none", 2, "-", 0)):
        (tmp_path / "in" / feed).mkdir(parents=True)
        head = ",".join(["id", *(f"f{j}" for j in range(width)), "y"])
        (tmp_path / "in" / feed / "a.csv").write_text("\n".join([head, *lines(width, marker, n), "bad line"]) + "\n")
    given = spark.createDataFrame([("wide", 1, 1, "-", -1.0), ("narrow", 1, 1, "", -1.0), ("none", 1, 1, "-", 0.0)], layouts.LAYOUT_SCHEMA)
    out = str(tmp_path / "out")
    found = {(r.feed, r.model, r.set): r for r in train_feeds(spark, str(tmp_path / "in"), given, out).collect()}
    assert set(found) == {(f, m, s) for f in ("wide", "narrow") for m in ("tree", "sgd") for s in ("validation", "test")}
    for (feed, model, part), r in found.items():
        assert r.tp + r.fp + r.fn + r.tn == r.rows == found[feed, "tree", part].rows
        assert r.auc_score > 0.95 and math.isclose(r.error, (r.fp + r.fn) / r.rows)
    assert spark.read.parquet(f"{out}/quarantine").count() == 3
    for feed, path in map(tuple, spark.read.parquet(f"{out}/feeds").collect()):
        width = {"wide": 4, "narrow": 1}[feed]
        assert spark.read.parquet(f"{path}/layout").first().feed == feed
        assert DecisionTreeClassificationModel.load(f"{path}/tree").numFeatures == width
        assert len(LinearModel.load(spark, f"{path}/sgd").scaler.means) == width
