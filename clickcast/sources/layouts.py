"""Feeds whose layout the caller gives: CSV lines of any width to labelled rows.

A layout says for one feed how many leading fields are ids or text
(``skip_fields``), where the label stands counted from the end
(``label_from_end``), how a missing number is written (``missing_marker``, which
may be the empty text) and what it is read as (``fill_value``). The features are
the fields between the skipped ones and the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.functions.columns import decimal_value, is_binary_label
from clickcast.session import fresh_path, written
from clickcast.sources.feeds import feed_col


LAYOUT_SCHEMA = "feed string, skip_fields int, label_from_end int, missing_marker string, fill_value double"


def path_below(spark: SparkSession, folder: str) -> Column:
    """A file's path below ``folder``, as its name was written.

    Spark gives paths as URIs. The folder's own path is cut off in that form, by its
    length, before the rest is decoded."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.getFileStatus(place).getPath().toUri().getRawPath().rstrip("/")
    raw = F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    # url_decode would read a plus sign as a space.
    return F.url_decode(F.replace(F.substring(raw, len(root) + 2, 1 << 30), F.lit("+"), F.lit("%2B")))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files below ``folder`` as (``file_name``, ``line_no``,
    ``line``), with file names relative to it. Lines end at a line feed, with or
    without a carriage return before it.

    Spark cuts large files into parts. Lines are numbered within their part, and
    the parts' line counts, one row each, give where a part starts."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder).select(
        path_below(spark, folder).alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.regexp_replace("value", r"\r\z", "").alias("line"), F.monotonically_increasing_id().alias("id"))
    lines = written(lines, "text_lines")
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "part").agg(F.min("id").alias("first"), F.count("*").alias("n")) \
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return lines.join(parts, ["file_name", "part"]).select(
        "file_name", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line")


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every line of the feeds in ``layouts``: ``feed``, ``file_name``, ``line_no``,
    ``line``, ``is_header``, ``label``, ``features`` and, for a bad line, ``reason``.

    A file's header is its line 1, and every line equal to it; it also gives the
    number of fields. Files without a line 1 are left out."""
    heads = written(lines.where("line_no = 1").select("file_name", F.col("line").alias("header")), "file_headers")
    data = lines.join(heads, "file_name").withColumn("feed", feed_col()).join(layouts, "feed")
    data = data.withColumn("fields", F.split("line", ",", -1))
    count = F.size("fields")
    features = F.slice("fields", F.col("skip_fields") + 1,
                       F.greatest(count - F.col("skip_fields") - F.col("label_from_end"), F.lit(0)))
    values = F.transform(features, lambda t: F.when(t == F.col("missing_marker"), F.col("fill_value"))
                         .otherwise(decimal_value(t)))
    label = decimal_value(F.get("fields", count - F.col("label_from_end")))
    typed = data.select("feed", "file_name", "line_no", "line", (F.col("line") == F.col("header")).alias("is_header"),
                        (count == F.size(F.split("header", ",", -1))).alias("right_width"),
                        label.alias("label"), values.alias("features"))
    reason = F.when(F.col("is_header"), F.lit(None)).when(~F.col("right_width"), "wrong_width") \
        .when(~F.coalesce(is_binary_label("label"), F.lit(False)), "bad_label") \
        .when(F.exists("features", lambda v: v.isNull()), "bad_feature")
    return typed.withColumn("reason", reason).drop("right_width")


def ingest(lines: DataFrame, layouts: DataFrame, out: str) -> DataFrame:
    """Write ``valid`` rows, the ``quarantine`` of bad lines with their reasons, and
    a line count per file (``files``) below ``out``; return the valid rows."""
    parsed = written(parse_lines(lines, layouts), "parsed_lines")
    good = ~F.col("is_header") & F.col("reason").isNull()
    parsed.where(good).select("feed", "file_name", "line_no", "label", "features").write.parquet(f"{out}/valid")
    parsed.where("reason IS NOT NULL").select("file_name", "line_no", "reason", "line").write.parquet(f"{out}/quarantine")
    parsed.groupBy("feed", "file_name").agg(
        F.count_if("is_header").alias("header_lines"), F.count_if(good).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines")).write.parquet(f"{out}/files")
    return lines.sparkSession.read.parquet(f"{out}/valid")


def partner_feed_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled rows of all partner feeds, by the layout given for each."""
    return ingest(spark.read.parquet(f"{data_dir}/partner_lines.parquet"),
                  spark.read.parquet(f"{data_dir}/partner_layouts.parquet"), out or fresh_path(spark, "partner_feeds"))


PARTNER_FEED_INGEST_SQL = r"""
WITH heads AS (SELECT file_name, line AS header FROM partner_lines WHERE line_no = 1),
split AS (
  SELECT y.*, l.file_name, l.line_no, string_split(l.line, ',') AS f, len(string_split(h.header, ',')) AS width
  FROM partner_lines l JOIN heads h USING (file_name)
  JOIN partner_layouts y ON y.feed = split_part(l.file_name, '/', 1)
  WHERE l.line <> h.header
),
cut AS (
  SELECT *, f[len(f) - label_from_end + 1] AS label_text,
         list_transform(f[skip_fields + 1 : len(f) - label_from_end], lambda t: CASE
           WHEN t = missing_marker THEN fill_value
           WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
           THEN TRY_CAST(t AS DOUBLE) END) AS features
  FROM split WHERE len(f) = width
)
SELECT feed, file_name, line_no, TRY_CAST(label_text AS DOUBLE) AS label, features FROM cut
WHERE regexp_full_match(label_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND TRY_CAST(label_text AS DOUBLE) IN (0, 1) AND len(list_filter(features, lambda v: v IS NULL)) = 0
"""
