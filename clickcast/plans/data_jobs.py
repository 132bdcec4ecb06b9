"""Data-landing jobs: batch feed ingest, the CSV rendering of the search
log and its read-back, and the keyed predictions table.

Run the ingest from the command line::

    python -m clickcast.plans.data_jobs --data DIR --out DIR [--strict]
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators import merge
from clickcast.plans.feed_reports import _PARSED_CTE
from clickcast.session import fresh_path
from clickcast.sources.feeds import (CLICK, FEEDS, feed_col, parse_feed_lines, quarantine,
                                     require_clean, valid_rows)
from clickcast.sources.tables import IMPRESSION_KEY, impressions, position_rule, table
from clickcast.streaming.feed_stream import drop_layout_headers


def ingest(spark: SparkSession, lines: DataFrame, out: str, strict: bool = False) -> None:
    """Land raw feed lines as typed rows. Writes ``<out>/valid`` partitioned
    by feed, ``<out>/quarantine`` (file, line, reason, text) and
    ``<out>/file_counts``. In strict mode nothing is written when any data
    line is bad; the error names the first one."""
    if strict:
        require_clean(lines)
    parsed = parse_feed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid_rows(parsed).write.partitionBy("feed").parquet(f"{out}/valid")
        quarantine(parsed).write.parquet(f"{out}/quarantine")
        data = parsed.groupBy("file_name").agg(
            F.count_if(F.col("valid")).alias("valid_lines"),
            F.count_if(~F.col("valid")).alias("bad_lines"))
        totals = (lines.where(feed_col().isin(list(FEEDS))).groupBy("file_name")
                  .agg(F.count(F.lit(1)).alias("lines")))
        counts = totals.join(data, "file_name", "left").select(
            feed_col().alias("feed"), "file_name", "lines",
            (F.col("lines") - F.coalesce("valid_lines", F.lit(0))
             - F.coalesce("bad_lines", F.lit(0))).alias("header_lines"),
            F.coalesce("valid_lines", F.lit(0)).alias("valid_lines"),
            F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"))
        counts.write.parquet(f"{out}/file_counts")
    finally:
        parsed.unpersist()


# Valid rows of every feed as typed labelled rows.
FEED_INGEST_SQL = _PARSED_CTE + """
SELECT feed, file_name, line_no, label, features FROM parsed WHERE reason IS NULL
"""


def feed_ingest(spark: SparkSession, data_dir: str, out: str | None = None,
                strict: bool = False) -> DataFrame:
    """Ingest ``landed_lines`` of ``data_dir`` and return the landed valid
    rows as read back from the written table."""
    out = out or fresh_path(spark, "feed_ingest")
    ingest(spark, table(spark, data_dir, "landed_lines"), out, strict)
    return spark.read.parquet(f"{out}/valid").select(
        "feed", "file_name", "line_no", "label", "features")


# --------------------------------------------------------------- CSV round trip

def render_click_csv(search_results: DataFrame, path: str) -> None:
    """Write each impression as a click-layout CSV line, NULL as ``?``, one
    header line per file, in parallel. Doubles are written in Java's
    shortest round-trip form, so they read back to the same value."""
    imp = impressions(search_results, [c for c in CLICK.columns if c not in IMPRESSION_KEY])
    imp.select(*CLICK.columns).write.option("header", True) \
        .option("nullValue", "?").csv(path)


def read_click_csv(spark: SparkSession, path: str, feed: str = "click_train") -> DataFrame:
    """Read rendered click files back as text lines and parse them with the
    feed rules. Returns the parsed lines (valid and bad) with the impression
    key taken from fields 1 and 5."""
    text = spark.read.text(path).select(
        F.concat(F.lit(feed + "/"), F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
        .alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))
    parsed = parse_feed_lines(drop_layout_headers(text), headers_dropped=True)
    fields = F.split(F.col("line"), ",", -1)
    return parsed.withColumn("srch_id", fields[0].try_cast("long")).withColumn(
        "prop_id", fields[4].try_cast("long"))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the search log as click CSV files, read them back and return
    the labelled rows keyed by impression."""
    path = fresh_path(spark, "click_csv")
    render_click_csv(table(spark, data_dir, "search_results"), path)
    parsed = read_click_csv(spark, path)
    return parsed.where(F.col("valid")).select(*IMPRESSION_KEY, "label", "features")


# ------------------------------------------------------------ predictions table

MERGE_TARGET_BEFORE = "2026-04-16"
MERGE_BATCH_FROM = "2026-04-01"


def predictions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a predictions table (top-three rule, version 1) from impressions
    searched before 2026-04-16, then upsert a newer batch (top-five rule,
    version 2) of impressions searched from 2026-04-01 on."""
    imp = impressions(table(spark, data_dir, "search_results"), ["position", "date_time"])
    imp = imp.withColumn("day", F.to_date("date_time"))
    target = imp.where(F.col("date_time") < F.lit(MERGE_TARGET_BEFORE).cast("timestamp_ntz")).select(
        *IMPRESSION_KEY, position_rule(3).alias("prediction"), F.lit(1).alias("version"), "day")
    batch = imp.where(F.col("date_time") >= F.lit(MERGE_BATCH_FROM).cast("timestamp_ntz")).select(
        *IMPRESSION_KEY, position_rule(5).alias("prediction"), F.lit(2).alias("version"), "day")
    path = fresh_path(spark, "predictions_table")
    merge.create(target, path)
    merge.upsert(spark, path, batch, IMPRESSION_KEY, staging=fresh_path(spark, "merge_staging"))
    return spark.read.parquet(path).select(*IMPRESSION_KEY, "prediction", "version")


# The round trip recovers exactly the labelled impressions of the log.
CSV_ROUNDTRIP_SQL = """
SELECT DISTINCT srch_id, prop_id, CAST(click_bool AS DOUBLE) AS label,
       [coalesce(CAST(position AS DOUBLE), 0.0), coalesce(price_usd, 0.0),
        coalesce(CAST(prop_starrating AS DOUBLE), 0.0), coalesce(prop_review_score, 0.0),
        coalesce(CAST(promotion_flag AS DOUBLE), 0.0), coalesce(prop_location_score2, 0.0),
        coalesce(orig_destination_distance, 0.0), coalesce(CAST(srch_length_of_stay AS DOUBLE), 0.0),
        coalesce(CAST(srch_booking_window AS DOUBLE), 0.0)] AS features
FROM search_results
"""

PREDICTIONS_MERGE_SQL = """
WITH imp AS (SELECT DISTINCT srch_id, prop_id, position, date_time FROM search_results),
t AS (SELECT srch_id, prop_id, CASE WHEN position <= 3 THEN 1.0 ELSE 0.0 END AS prediction,
             1 AS version FROM imp WHERE date_time < TIMESTAMP '2026-04-16'),
b AS (SELECT srch_id, prop_id, CASE WHEN position <= 5 THEN 1.0 ELSE 0.0 END AS prediction,
             2 AS version FROM imp WHERE date_time >= TIMESTAMP '2026-04-01')
SELECT * FROM b
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.srch_id = t.srch_id AND b.prop_id = t.prop_id)
"""


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Land raw CSV feed lines as typed rows.")
    ap.add_argument("--data", required=True, help="folder holding landed_lines.parquet")
    ap.add_argument("--out", required=True)
    ap.add_argument("--strict", action="store_true", help="fail when any data line is bad")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    ingest(spark, table(spark, args.data, "landed_lines"), args.out, args.strict)


if __name__ == "__main__":
    main()

