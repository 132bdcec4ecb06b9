"""Reports over landed feed lines: header removal, positional projections,
validation, quarantine and the per-feed summaries a user checks before
training.

Each public ``name(spark, data_dir)`` function reads ``landed_lines`` from
``data_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over a ``landed_lines`` view; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.columns import marker_value
from clickcast.operators.split import SPLITS, assign_splits
from clickcast.sources import feeds
from clickcast.sources.feeds import BOOKING, CLICK, FEEDS
from clickcast.sources.tables import table

TRAINING_FEEDS = ["click_train", "booking_train"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "landed_lines")


# ---------------------------------------------------------------- SQL pieces

_DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# Data lines (headers removed) of the four feeds with their comma split.
_DATA_LINES_CTE = """
WITH hdr AS (SELECT file_name, line AS header FROM landed_lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.line_no, l.line, split_part(l.file_name, '/', 1) AS feed
  FROM landed_lines l LEFT JOIN hdr h ON l.file_name = h.file_name
  WHERE h.header IS NULL OR l.line <> h.header
),
f AS (
  SELECT *, string_split(line, ',') AS fields, len(string_split(line, ',')) AS n_fields
  FROM data WHERE feed IN ('click_train', 'click_score', 'booking_train', 'booking_score')
)"""

_NUM = ("CASE WHEN regexp_full_match({x}, '" + _DECIMAL_RE + "') "
        "AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END")
_MARK = "CASE WHEN {x} = '?' THEN 0.0 ELSE " + _NUM + " END"

# Parsed data lines: label, features and the first failed check.
_PARSED_CTE = _DATA_LINES_CTE + """,
p0 AS (
  SELECT *, feed LIKE 'click%' AS is_click,
         CASE WHEN feed LIKE 'click%' THEN 15 ELSE 16 END AS width,
         """ + _NUM.format(x="fields[15]") + """ AS label15,
         CASE WHEN feed LIKE 'click%'
              THEN list_transform(fields[6:14], lambda x: """ + _MARK.format(x="x") + """)
              ELSE list_transform(fields[5:14], lambda x: """ + _MARK.format(x="x") + """) END AS feats
  FROM f
),
parsed AS (
  SELECT feed, file_name, line_no, line, fields, n_fields,
         CASE WHEN n_fields = width THEN label15 END AS label,
         CASE WHEN n_fields = width THEN feats END AS features,
         CASE WHEN n_fields <> width THEN 'wrong_width'
              WHEN label15 IS NULL OR label15 NOT IN (0.0, 1.0) THEN 'bad_label'
              WHEN list_count(feats) < len(feats) THEN 'bad_feature' END AS reason
  FROM p0
)"""


# ------------------------------------------------------------------ queries

def header_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line except those equal to their file's line 1."""
    return feeds.drop_headers(_lines(spark, data_dir)).select("file_name", "line_no", "line")


HEADER_REMOVAL_SQL = """
WITH hdr AS (SELECT file_name, line AS header FROM landed_lines WHERE line_no = 1)
SELECT l.file_name, l.line_no, l.line
FROM landed_lines l LEFT JOIN hdr h ON l.file_name = h.file_name
WHERE h.header IS NULL OR l.line <> h.header
"""


def field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data line split positionally at every comma."""
    data = feeds.split_fields(feeds.drop_headers(_lines(spark, data_dir)))
    return data.select("file_name", "line_no", "fields", "n_fields")


FIELD_SPLIT_SQL = """
WITH hdr AS (SELECT file_name, line AS header FROM landed_lines WHERE line_no = 1)
SELECT l.file_name, l.line_no, string_split(l.line, ',') AS fields,
       CAST(len(string_split(l.line, ',')) AS INTEGER) AS n_fields
FROM landed_lines l LEFT JOIN hdr h ON l.file_name = h.file_name
WHERE h.header IS NULL OR l.line <> h.header
"""


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: all, header, valid and bad lines under its layout."""
    return feeds.file_line_counts(_lines(spark, data_dir))


FILE_LINE_COUNTS_SQL = _PARSED_CTE + """,
per_file AS (
  SELECT file_name, count(*) AS lines FROM landed_lines
  WHERE split_part(file_name, '/', 1) IN ('click_train', 'click_score', 'booking_train', 'booking_score')
  GROUP BY file_name
),
per_data AS (
  SELECT file_name, count_if(reason IS NULL) AS valid_lines, count_if(reason IS NOT NULL) AS bad_lines
  FROM parsed GROUP BY file_name
)
SELECT split_part(a.file_name, '/', 1) AS feed, a.file_name, a.lines,
       CAST(a.lines - coalesce(valid_lines, 0) - coalesce(bad_lines, 0) AS BIGINT) AS header_lines,
       CAST(coalesce(valid_lines, 0) AS BIGINT) AS valid_lines,
       CAST(coalesce(bad_lines, 0) AS BIGINT) AS bad_lines
FROM per_file a LEFT JOIN per_data d ON a.file_name = d.file_name
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines per feed after header removal, valid or not."""
    lines = _lines(spark, data_dir)
    counts = feeds.drop_headers(lines).groupBy(feeds.feed_col().alias("feed")).agg(
        F.count(F.lit(1)).alias("data_lines"))
    present = lines.select(feeds.feed_col().alias("feed")).distinct()
    return present.join(counts, "feed", "left").fillna(0, ["data_lines"])


ROW_COUNT_SQL = """
WITH hdr AS (SELECT file_name, line AS header FROM landed_lines WHERE line_no = 1)
SELECT split_part(l.file_name, '/', 1) AS feed,
       count(*) FILTER (WHERE h.header IS NULL OR l.line <> h.header) AS data_lines
FROM landed_lines l LEFT JOIN hdr h ON l.file_name = h.file_name
GROUP BY 1
"""


def missing_marker_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click feature field cast to a number, ``?`` read as 0.0 and
    other non-numbers flagged, for lines of the right width."""
    lines = feeds.lines_of_feeds(_lines(spark, data_dir), ["click_train", "click_score"])
    data = feeds.split_fields(feeds.drop_headers(lines)).where(F.col("n_fields") == CLICK.width)
    field_nos = CLICK.feature_fields
    stacked = data.select(
        "file_name", "line_no",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(i) for i in field_nos]).alias("field_no"),
            F.slice("fields", field_nos[0], len(field_nos)).alias("raw"))).alias("z"))
    return stacked.select(
        "file_name", "line_no", F.col("z.field_no").alias("field_no"),
        F.col("z.raw").alias("raw")).select(
        "file_name", "line_no", "field_no", "raw",
        marker_value("raw").alias("value"),
        (F.col("raw") == "?").alias("is_missing"),
        marker_value("raw").isNull().alias("is_bad"))


MISSING_MARKER_CAST_SQL = """
WITH hdr AS (SELECT file_name, line AS header FROM landed_lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',') AS fields
  FROM landed_lines l LEFT JOIN hdr h ON l.file_name = h.file_name
  WHERE (h.header IS NULL OR l.line <> h.header)
    AND split_part(l.file_name, '/', 1) IN ('click_train', 'click_score')
),
cells AS (
  SELECT file_name, line_no, CAST(k AS INTEGER) AS field_no, fields[k] AS raw
  FROM data, range(6, 15) t(k) WHERE len(fields) = 15
)
SELECT file_name, line_no, field_no, raw,
       """ + _MARK.format(x="raw") + """ AS value,
       raw = '?' AS is_missing,
       (""" + _MARK.format(x="raw") + """) IS NULL AS is_bad
FROM cells
"""


def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label field of every data line by its position from the end."""
    return feeds.label_projection(_lines(spark, data_dir))


LABEL_PROJECTION_SQL = _DATA_LINES_CTE + """,
g AS (
  SELECT file_name, line_no,
         CASE WHEN feed LIKE 'click%' THEN fields[n_fields]
              WHEN n_fields >= 2 THEN fields[n_fields - 1] END AS label_text
  FROM f
)
SELECT file_name, line_no, label_text,
       """ + _NUM.format(x="label_text") + """ AS label,
       coalesce((""" + _NUM.format(x="label_text") + """) IN (0.0, 1.0), false) AS label_ok
FROM g
"""


def feature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature fields of every data line by its own width, as text."""
    return feeds.feature_range(_lines(spark, data_dir))


FEATURE_RANGE_SQL = _DATA_LINES_CTE + """
SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields,
       CASE WHEN n_fields - 6 <= 0 THEN []::VARCHAR[]
            WHEN feed LIKE 'click%' THEN fields[6:n_fields - 1]
            ELSE fields[5:n_fields - 2] END AS features_text
FROM f
"""


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad data line with the first check it fails."""
    return feeds.quarantine(feeds.parse_feed_lines(_lines(spark, data_dir)))


BAD_LINE_QUARANTINE_SQL = _PARSED_CTE + """
SELECT file_name, line_no, reason, CAST(n_fields AS INTEGER) AS n_fields, line
FROM parsed WHERE reason IS NOT NULL
"""


def strict_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: does it pass strict mode, and if not, its first bad line.
    ``feeds.require_clean`` is the raising form a strict job calls."""
    return feeds.strict_report(_lines(spark, data_dir))


STRICT_PARSE_CHECK_SQL = _PARSED_CTE + """
SELECT feed, count(*) AS data_lines, count_if(reason IS NOT NULL) AS bad_lines,
       count_if(reason IS NOT NULL) = 0 AS passed,
       min(CASE WHEN reason IS NOT NULL THEN struct_pack(f := file_name, n := line_no) END).f AS first_bad_file,
       min(CASE WHEN reason IS NOT NULL THEN struct_pack(f := file_name, n := line_no) END).n AS first_bad_line_no
FROM parsed GROUP BY feed
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative labels per feed over its valid lines."""
    rows = feeds.valid_rows(feeds.parse_feed_lines(_lines(spark, data_dir)))
    return rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ).withColumn("positive_rate", F.col("positives") / F.col("rows"))


CLASS_BALANCE_SQL = _PARSED_CTE + """
SELECT feed, count(*) AS rows, count_if(label = 1) AS positives,
       count_if(label = 0) AS negatives, count_if(label = 1) / count(*) AS positive_rate
FROM parsed WHERE reason IS NULL GROUP BY feed
"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and feature: rows, ``?`` markers and statistics of the other
    values. One pass with positional aggregates; the per-feed result is
    unpivoted after aggregation, so no row is ever exploded."""
    parsed = feeds.parse_feed_lines(_lines(spark, data_dir))
    data = parsed.where(F.col("valid")).select(
        "feed", "features", F.split("line", ",", -1).alias("fields"))
    out = None
    for lay in (CLICK, BOOKING):
        names = [f for f, l_ in FEEDS.items() if l_ is lay]
        part = data.where(F.col("feed").isin(names))
        aggs = [F.count(F.lit(1)).alias("rows")]
        for k, field_no in enumerate(lay.feature_fields):
            raw = F.get(F.col("fields"), field_no - 1)
            v = F.when(raw != "?", F.col("features")[k])
            aggs += [F.count_if(raw == "?").alias(f"m{k}"), F.avg(v).alias(f"a{k}"),
                     F.stddev_samp(v).alias(f"s{k}"), F.min(v).alias(f"lo{k}"),
                     F.max(v).alias(f"hi{k}")]
        per_feed = part.groupBy("feed").agg(*aggs)
        stacked = per_feed.select("feed", "rows", F.explode(F.array(*[
            F.struct(F.lit(name).alias("feature"), F.lit(k + 1).alias("feature_no"),
                     F.col(f"m{k}").alias("missing"), F.col(f"a{k}").alias("mean"),
                     F.col(f"s{k}").alias("std"), F.col(f"lo{k}").alias("min"),
                     F.col(f"hi{k}").alias("max"))
            for k, name in enumerate(lay.feature_names)])).alias("s"))
        stacked = stacked.select("feed", "s.feature", "s.feature_no", "rows",
                                 "s.missing", "s.mean", "s.std", "s.min", "s.max")
        out = stacked if out is None else out.unionByName(stacked)
    return out


FEATURE_SUMMARY_SQL = _PARSED_CTE + """,
cells AS (
  SELECT feed, CAST(k AS INTEGER) AS feature_no,
         fields[k + CASE WHEN feed LIKE 'click%' THEN 5 ELSE 4 END] AS raw,
         features[k] AS v
  FROM parsed, range(1, 11) t(k)
  WHERE reason IS NULL AND k <= len(features)
),
names AS (
  SELECT * FROM (VALUES
    ('click', 1, 'position'), ('click', 2, 'price_usd'), ('click', 3, 'prop_starrating'),
    ('click', 4, 'prop_review_score'), ('click', 5, 'promotion_flag'),
    ('click', 6, 'prop_location_score2'), ('click', 7, 'orig_destination_distance'),
    ('click', 8, 'srch_length_of_stay'), ('click', 9, 'srch_booking_window'),
    ('booking', 1, 'position'), ('booking', 2, 'price_usd'), ('booking', 3, 'prop_starrating'),
    ('booking', 4, 'prop_review_score'), ('booking', 5, 'promotion_flag'),
    ('booking', 6, 'prop_location_score2'), ('booking', 7, 'srch_length_of_stay'),
    ('booking', 8, 'srch_booking_window'), ('booking', 9, 'srch_adults_count'),
    ('booking', 10, 'srch_room_count')) t(layout, feature_no, feature)
)
SELECT c.feed, n.feature, c.feature_no, count(*) AS rows, count_if(raw = '?') AS missing,
       avg(v) FILTER (WHERE raw <> '?') AS mean,
       stddev_samp(v) FILTER (WHERE raw <> '?') AS std,
       min(v) FILTER (WHERE raw <> '?') AS min, max(v) FILTER (WHERE raw <> '?') AS max
FROM cells c JOIN names n
  ON n.layout = split_part(c.feed, '_', 1) AND n.feature_no = c.feature_no
GROUP BY ALL
"""


def training_rows(spark: SparkSession, data_dir: str, feeds_: list[str] | None = None,
                  seed: int = 42) -> DataFrame:
    """Valid lines of the training feeds with their split."""
    rows = feeds.feed_rows(_lines(spark, data_dir), feeds_ or TRAINING_FEEDS)
    return assign_splits(rows, ["file_name", "line_no"], seed=seed)


def split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid training line's split, drawn 8:1:1 from a hash of its key."""
    return training_rows(spark, data_dir).select("file_name", "line_no", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split of each training feed; empty splits appear as 0."""
    counts = training_rows(spark, data_dir).groupBy("feed", "split").agg(
        F.count(F.lit(1)).alias("rows"))
    spark_ = counts.sparkSession
    grid = spark_.createDataFrame(
        [(f, s) for f in TRAINING_FEEDS for s in SPLITS], "feed string, split string")
    return (grid.join(counts, ["feed", "split"], "left")
            .select("feed", "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))



def names_values(layout) -> str:
    """``(feature_no, 'name')`` rows of a layout's features, for SQL VALUES."""
    return ", ".join(f"({k}, '{n}')" for k, n in enumerate(layout.feature_names, start=1))
