"""Document lengths from flat token files.

A flat token file is an array of fixed-width token ids in which an
end-of-document id follows each document, with no index beside it. The files
are cut into blocks; each is searched for the end id as a vector. A prefix scan
over the blocks of a file then carries the last end and the number of documents
before each block, so that documents that cross blocks get their full length.

Files are read by Spark's binary source, one row each, so a file can have up to
2 GB; a corpus is a folder of many.

Defined results: two ends in a row enclose a document of no tokens; tokens
after the last end of a file are a last, unfinished document; an empty file has
no document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def token_blocks(spark: SparkSession, path: str, width: int, block: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks (``file``, ``block``, ``data``) of the files in a folder."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    size = block * width
    last = F.expr(f"(length - 1) div {size}")
    return files.select("path", "content", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")).select(
        F.col("path").alias("file"), "block",
        F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("data"))


def document_lengths(blocks: DataFrame, end: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``file``, ``nth`` (from 0), ``start`` and ``n_tokens``."""
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for number, data in zip(batch.column(1).to_pylist(), batch.column(2)):
                ids = np.frombuffer(data.as_buffer(), kind)
                ends.append((np.flatnonzero(ids == end) + number * block, number * block + len(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([e for e, _ in ends], pa.list_(pa.int64())),
                 pa.array([n for _, n in ends], pa.int64())], names=["file", "block", "ends", "stop"])

    found = blocks.select("file", "block", "data").mapInArrow(
        search, "file string, block long, ends array<long>, stop long")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    final = F.col("block") == F.max("block").over(Window.partitionBy("file"))
    scanned = found.select(
        "file", "ends", "stop", final.alias("final"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("done"),
        (F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)) + 1).alias("open"))
    last = F.coalesce(F.array_max("ends") + 1, F.col("open"))
    ends = F.when(F.col("final") & (last < F.col("stop")), F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    each = scanned.select("file", "done", F.posexplode(F.arrays_zip(
        F.slice(starts, F.lit(1), F.size(ends)).alias("start"), ends.alias("end"))).alias("k", "span"))
    return each.select("file", (F.col("done") + F.col("k")).alias("nth"), F.col("span")["start"].alias("start"),
                       (F.col("span")["end"] - F.col("span")["start"]).alias("n_tokens"))
