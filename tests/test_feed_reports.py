import pytest
from pyspark.sql import functions as F

from clickcast.plans import feed_reports as fr
from clickcast.sources import feeds
from conftest import assert_same_rows

CASES = [
    ("header_removal", fr.header_removal, fr.HEADER_REMOVAL_SQL),
    ("field_split", fr.field_split, fr.FIELD_SPLIT_SQL),
    ("file_line_counts", fr.file_line_counts, fr.FILE_LINE_COUNTS_SQL),
    ("row_count", fr.row_count, fr.ROW_COUNT_SQL),
    ("missing_marker_cast", fr.missing_marker_cast, fr.MISSING_MARKER_CAST_SQL),
    ("label_projection", fr.label_projection, fr.LABEL_PROJECTION_SQL),
    ("feature_range", fr.feature_range, fr.FEATURE_RANGE_SQL),
    ("bad_line_quarantine", fr.bad_line_quarantine, fr.BAD_LINE_QUARANTINE_SQL),
    ("strict_parse_check", fr.strict_parse_check, fr.STRICT_PARSE_CHECK_SQL),
    ("class_balance", fr.class_balance, fr.CLASS_BALANCE_SQL),
    ("feature_summary", fr.feature_summary, fr.FEATURE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, sf_dir, name, fn, sql):
    assert_same_rows(fn(spark, sf_dir), duck, sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_hand_sized_parse_cases(spark):
    # feed lines made up for the test: one per parsing rule, good and bad
    hdr = feeds.CLICK.header
    good = "1,x,x,x,x,2.5,3,1,1,1,1,1,1,1,1"
    rows = [
        ("click_train/a.csv", 1, hdr),
        ("click_train/a.csv", 2, good),
        ("click_train/a.csv", 3, "2,x,x,x,x,?,1e2,0,0,0,0,0,0,0,0"),
        ("click_train/a.csv", 4, "3,?,,x,x,-1,0,0,0,0,0,0,0,0,0"),
        ("click_train/a.csv", 5, hdr),
        ("click_train/a.csv", 6, "4,x,x,x,x,,3,1,1,1,1,1,1,1,1"),
        ("click_train/a.csv", 7, "5,x,x,x,x,NULL,3,1,1,1,1,1,1,1,1"),
        ("click_train/a.csv", 8, "6,x,x,x,x,1,3,1,1,1,1,1,1,1,?"),
        ("click_train/a.csv", 9, "7,x,x,x,x,1,1"),
        ("click_train/a.csv", 10, ""),
        ("click_train/a.csv", 11, "8,x,x,x,x, 1,3,1,1,1,1,1,1,1,1"),
        ("click_train/a.csv", 12, "9,x,x,x,x,1e999,3,1,1,1,1,1,1,1,1"),
        ("click_train/a.csv", 13, "10,x,x,x,x,5.000000e+00,3,1,1,1,1,1,1,1,1.0"),
    ]
    parsed = {r["line_no"]: r for r in feeds.parse_feed_lines(_lines(spark, rows)).collect()}
    assert 1 not in parsed and 5 not in parsed
    assert parsed[2]["reason"] is None and parsed[2]["features"][:2] == [2.5, 3.0]
    assert parsed[3]["reason"] is None and parsed[3]["features"][:2] == [0.0, 100.0]
    assert parsed[3]["label"] == 0.0
    assert parsed[4]["reason"] is None and parsed[4]["features"][:2] == [-1.0, 0.0]
    assert parsed[6]["reason"] == "bad_feature"
    assert parsed[7]["reason"] == "bad_feature"
    assert parsed[8]["reason"] == "bad_label"
    assert parsed[9]["reason"] == "wrong_width"
    assert parsed[10]["reason"] == "wrong_width"
    assert parsed[11]["reason"] == "bad_feature"
    assert parsed[12]["reason"] == "bad_feature"
    assert parsed[13]["reason"] is None and parsed[13]["features"][0] == 5.0
    assert parsed[13]["label"] == 1.0


def test_header_repeats_dropped_per_file(spark):
    # two made-up files whose headers repeat inside each other
    rows = [
        ("click_train/a.csv", 1, "h1"), ("click_train/a.csv", 2, "x"),
        ("click_train/a.csv", 3, "h1"), ("click_train/a.csv", 4, "h2"),
        ("click_train/b.csv", 1, "h2"), ("click_train/b.csv", 2, "h1"),
        ("click_train/b.csv", 3, "h2"),
    ]
    kept = sorted((r[0], r[1]) for r in feeds.drop_headers(_lines(spark, rows)).collect())
    assert kept == [("click_train/a.csv", 2), ("click_train/a.csv", 4), ("click_train/b.csv", 2)]


def test_number_before_a_line_end_is_bad(spark):
    # made-up lines whose label is followed by a line end
    good = "1,x,x,x,x,1,1,1,1,1,1,1,1,1,1"
    rows = [("click_train/a.csv", k, good + end) for k, end in enumerate(["", "\r", "\n", "\r\n", "\u2028"], 2)]
    parsed = feeds.parse_feed_lines(_lines(spark, rows)).collect()
    assert {r.line_no: r.reason for r in parsed} == {2: None, 3: "bad_label", 4: "bad_label", 5: "bad_label", 6: "bad_label"}
    assert sum(r.label_ok for r in feeds.label_projection(_lines(spark, rows)).collect()) == 1


def test_feed_of_headers_only_has_a_row(spark, tmp_path):
    lines = _lines(spark, [("click_train/a.csv", 1, "h"), ("click_train/a.csv", 2, "h")])
    lines.write.parquet(str(tmp_path / "landed_lines.parquet"))
    assert [tuple(r) for r in fr.row_count(spark, str(tmp_path)).collect()] == [("click_train", 0)]
    assert [tuple(r) for r in feeds.strict_report(lines).collect()] == [("click_train", 0, 0, True, None, None)]


def test_strict_mode_raises(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/landed_lines.parquet")
    with pytest.raises(feeds.BadLinesError):
        feeds.require_clean(lines)
    # a made-up clean file
    clean = _lines(spark, [("click_train/a.csv", 1, feeds.CLICK.header),
                           ("click_train/a.csv", 2, "1,x,x,x,x,1,1,1,1,1,1,1,1,1,0")])
    report = feeds.require_clean(clean).collect()
    assert report[0]["passed"] and report[0]["first_bad_file"] is None


def test_split_assign_is_stable_and_near_weights(spark, sf_dir):
    a = fr.split_assign(spark, sf_dir)
    b = fr.split_assign(spark, sf_dir).repartition(7)
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0
    counts = {(r["feed"], r["split"]): r["rows"] for r in fr.split_counts(spark, sf_dir).collect()}
    for feed in fr.TRAINING_FEEDS:
        n = sum(counts[(feed, s)] for s in ("train", "validation", "test"))
        for s, p in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
            assert abs(counts[(feed, s)] / n - p) <= 0.005 + 4 * (p * (1 - p) / n) ** 0.5
    valid = fr.class_balance(spark, sf_dir).where(F.col("feed").isin(fr.TRAINING_FEEDS))
    assert sum(r["rows"] for r in valid.collect()) == sum(counts.values())
