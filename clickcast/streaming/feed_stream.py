"""Continuous ingest of landed feed lines.

Lines are read from a folder of Parquet files as they arrive. Each
micro-batch is parsed with the same rules as the batch ingest; header lines
are recognised by text (the layout header of the line's feed), since a
file's line 1 may arrive after its other lines. Valid rows and quarantined
lines are written under a folder named for the micro-batch id, replacing
whatever an interrupted attempt of the same batch left there. Together with
the checkpointed offsets, a restart at any point neither loses nor repeats
a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.plans.feed_reports import _PARSED_CTE
from clickcast.session import committed, fresh_path
from clickcast.sources.feeds import FEEDS, feed_col, parse_feed_lines, quarantine, valid_rows
from clickcast.streaming.folders import checkpoint_tag, table_glob

LANDED_SCHEMA = "file_name string, line_no bigint, line string"


def drop_layout_headers(lines: DataFrame) -> DataFrame:
    """Drop lines equal to the layout header of their feed (stateless)."""
    hdr = None
    for feed, layout in FEEDS.items():
        cond = F.when(feed_col() == F.lit(feed), F.lit(layout.header))
        hdr = cond if hdr is None else hdr.when(feed_col() == F.lit(feed), F.lit(layout.header))
    return lines.where(hdr.isNull() | (F.col("line") != hdr))


def landed_stream(spark: SparkSession, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def ingest_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  on_batch: Callable[[int], None] | None = None) -> None:
    """Process every file available in ``folder`` and stop. Valid rows go to
    ``<out>/valid``, bad lines to ``<out>/quarantine``; ``on_batch`` is called
    with the batch id after both are written."""
    lines = landed_stream(spark, folder, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_lines(drop_layout_headers(batch), headers_dropped=True).persist()
        try:
            # A batch folder already committed by an earlier attempt is kept; an
            # uncommitted one is that attempt's leftover and is replaced.
            for kind, rows in (("valid", valid_rows), ("quarantine", quarantine)):
                folder = f"{out}/{kind}/batch={checkpoint_tag(checkpoint)}-{batch_id}"
                if not committed(spark, folder):
                    rows(parsed).write.mode("overwrite").parquet(folder)
        finally:
            parsed.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    q = (lines.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


VALID_SCHEMA = ("feed string, file_name string, line_no bigint, label double, "
                "features array<double>, batch string")
QUARANTINE_SCHEMA = ("file_name string, line_no bigint, reason string, n_fields int, "
                     "line string, batch string")


def read_ingested(spark: SparkSession, out: str, kind: str = "valid") -> DataFrame:
    schema = VALID_SCHEMA if kind == "valid" else QUARANTINE_SCHEMA
    return spark.read.schema(schema).parquet(f"{out}/{kind}").drop("batch")


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``landed_lines`` of ``data_dir`` to completion and return the
    ingested valid rows."""
    out = fresh_path(spark, "feed_stream")
    ingest_stream(spark, table_glob(data_dir, "landed_lines"), out, f"{out}/_checkpoint")
    return read_ingested(spark, out).select("feed", "file_name", "line_no", "label", "features")


# The streamed result equals the batch ingest's valid rows.
FEED_INGEST_STREAM_SQL = _PARSED_CTE + """
SELECT feed, file_name, line_no, label, features FROM parsed WHERE reason IS NULL
"""
