"""Exact duplicates of documents by two passes of a Bloom filter.

Texts are compared by the SHA-256 digest of their normalised form. The first
pass counts the rows that touch each cell of a blocked Bloom filter (a digest
touches ``CELLS`` cells of one block) and keeps, as bitmaps, the cells that more
than one row touches. The second pass looks every digest up in those bitmaps:
most digests have a cell of their own, are unique for sure and pass straight
through; only the others are shuffled and grouped by digest.

The filter has ``CELLS_PER_ROW`` cells for each row up to ``MAX_BLOCKS`` blocks
of 4 KB, the bound of what is sent to the executors. Beyond that it fills up,
so that more unique rows are shuffled than necessary; results stay exact at any
size. A large group of copies is counted before the shuffle. Everything is
built from column functions and runs inside Spark's own operators.

Defined results: a null text counts as the empty text; rows with the same text
and the largest id all stay if that id is repeated; a null id never stays beside
a row with an id; other columns of the input are ignored, whatever their names;
an empty table gives an empty table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.session import written

#: Cells that a digest touches.
CELLS = 2
CELLS_PER_ROW = 16
#: Bits in a block; the size of Spark's bitmaps.
BLOCK_CELLS = 32768
#: Bound of the filter: 128 MB.
MAX_BLOCKS = 1 << 15


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case, other letters as they are."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def cells(digest: Column, blocks: int) -> list[Column]:
    """Numbers of the filter cells of a digest, all in one block."""
    first = F.pmod(F.xxhash64(digest), F.lit(blocks)) * BLOCK_CELLS
    return [first + F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(BLOCK_CELLS)) for k in range(CELLS)]


def shared_cells(digests: DataFrame, blocks: int) -> DataFrame:
    """Bitmaps (``bucket``, ``bits``) of the cells that more than one row touches."""
    touched = digests.select(F.explode(F.array_distinct(F.array(*cells(F.col("digest"), blocks)))).alias("cell"))
    shared = touched.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    return shared.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))


def has_bit(bits: Column, at: Column) -> Column:
    """Is this bit of a bitmap set? A null bitmap has none."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0, F.lit(False))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the largest id with the same
    normalised text), ``group_size``, ``kept`` and ``text_sha256``."""
    digests = written(docs.select(F.col(doc_id).alias("id"), F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest")),
                      "text-digests")
    blocks = min(MAX_BLOCKS, digests.count() * CELLS_PER_ROW // BLOCK_CELLS + 1)
    # At most MAX_BLOCKS rows of 4 KB.
    shared = F.broadcast(written(shared_cells(digests, blocks), "shared-cells"))
    own = cells(F.col("digest"), blocks)
    looked_up = digests.withColumn("bucket", F.bitmap_bucket_number(own[0])).join(shared, "bucket", "left")
    found = F.lit(True)
    for cell in own:
        found = found & has_bit(F.col("bits"), F.bitmap_bit_position(cell))
    looked_up = looked_up.select("id", "digest", found.alias("maybe_repeated"))
    alone = looked_up.where("NOT maybe_repeated").select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("n"))
    others = looked_up.where("maybe_repeated").select("id", "digest")
    # Written first, so that the join has shuffles of its own, which Spark may split for a large group.
    groups = written(others.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("n")), "text-groups")
    every = alone.union(others.join(groups, "digest").select("id", "digest", "keep_id", "n"))
    return every.select(F.col("id").alias(doc_id), "keep_id", F.col("n").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
