"""Benchmark decontamination with a positional inverted index.

Benchmark items are searched in the documents as word phrases: every run of
``WINDOW`` words of an item (a shorter item as a whole). The index keeps, for
the terms that matter, postings of document and position. For each window the
two rarest terms are looked up and their postings, shifted by the term's place
in the item, are intersected; what is left says in which document and at which
offset the item may lie. There the remaining terms of the item are intersected
in the same way, and unbroken runs of a window's length are matches. The same
postings answer how near two terms stand to each other (``near_terms``).

Only DataFrame functions are used. Terms of the benchmark are joined to the
tokens where they are read, so only postings of its rarest terms, and the
tokens of documents that may match, are ever shuffled.

Defined results: a null text has no words and no match; items without words
match nothing; repeated items count once by their id, and an item with a null
id is reported as an empty id; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickcast.session import written

WINDOW = 13
RAREST = 2
#: A document is contaminated if at least one word in this many is hit.
WORDS_PER_HIT = 20
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: str) -> Column:
    """Words of a text: runs of a-z, 0-9 and non-ASCII characters, after lower-casing A-Z."""
    low = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def tokens_of(table: DataFrame, key: str, text: str) -> DataFrame:
    """One row per word: (``key``, ``pos`` from 0, ``term``)."""
    return table.select(key, F.posexplode(words_of(text)).alias("pos", "term"))


def postings(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """The part of the index that lists the places of ``terms``."""
    return tokens.join(terms.select("term").distinct(), "term")


def near_terms(index: DataFrame, key: str, first: str, second: str, distance: int) -> DataFrame:
    """Places (``key``, ``pos``, ``near``) where ``second`` stands at most
    ``distance`` words from ``first``.

    Positions are cut into blocks of ``distance`` words, so each place is only
    compared with those of its own and the adjacent blocks."""
    block = F.floor(F.col("pos") / max(distance, 1))
    left = index.where(F.col("term") == first).select(
        key, "pos", F.explode(F.array(block - 1, block, block + 1)).alias("block"))
    right = index.where(F.col("term") == second).select(key, F.col("pos").alias("near"), block.alias("block"))
    return left.join(right, [key, "block"]).where(F.abs(F.col("pos") - F.col("near")) <= distance) \
        .select(key, "pos", "near")


def windows_of(phrases: DataFrame, window: int) -> DataFrame:
    """Each item's windows as (``item``, ``start``, ``offset``, ``term``), a row per word."""
    start = F.explode(F.sequence(F.greatest(F.lit(0), F.col("pos") - window + 1),
                                 F.least("pos", F.greatest(F.lit(0), F.col("length") - window))))
    return phrases.select("item", F.col("pos").alias("offset"), "term", start.alias("start"))


def rarest_terms(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest terms of each window; windows with a term that no document has are left out."""
    place = W.partitionBy("item", "start")
    known = windows.join(counts, "term", "left") \
        .withColumn("missing", F.max(F.col("count").isNull()).over(place)).where(~F.col("missing"))
    ranked = known.withColumn("rank", F.row_number().over(place.orderBy("count", "offset")))
    return ranked.where(F.col("rank") <= RAREST) \
        .withColumn("needed", F.count("*").over(place)).select("item", "start", "offset", "term", "needed")


def matches(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
            item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Exact phrase matches: (``doc``, ``item``, ``first``, ``last``), the places of
    the words that lie in a window of the item. ``items`` has a unique ``item``."""
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    tokens = tokens_of(docs, "doc", "text")
    length = F.count("*").over(W.partitionBy("item"))
    phrases = written(tokens_of(items, "item", item_text).withColumn("length", length), "phrases")
    counts = written(postings(tokens, phrases).groupBy("term").count(), "term-counts")
    anchors = written(rarest_terms(windows_of(phrases, window), counts), "rare-terms")
    index = written(postings(tokens, anchors), "postings")
    shifted = index.join(anchors, "term").select("doc", "item", "start", "needed", "offset",
                                                 (F.col("pos") - F.col("offset")).alias("shift"))
    met = shifted.groupBy("doc", "item", "start", "needed", "shift").agg(F.count("*").alias("found"))
    candidates = written(met.where("found = needed").select("doc", "item", "shift").distinct(), "candidates")
    expected = candidates.join(phrases, "item").select(
        "doc", "item", "shift", "length", "term", (F.col("shift") + F.col("pos")).alias("pos"))
    suspects = docs.join(candidates.select("doc").distinct(), "doc", "left_semi")
    aligned = tokens_of(suspects, "doc", "text").join(expected, ["doc", "pos", "term"])
    run = F.col("pos") - F.row_number().over(W.partitionBy("doc", "item", "shift").orderBy("pos"))
    runs = aligned.withColumn("run", run).groupBy("doc", "item", "shift", "length", "run") \
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(window), "length")) \
        .select("doc", "item", "first", "last")


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside a match),
    ``items`` (sorted ids of matched items) and ``contaminated``."""
    items = written(benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                                     F.col(item_text).alias("text")).distinct()
                    .withColumn("row", F.monotonically_increasing_id()), "benchmark")
    found = written(matches(docs, items.select(F.col("row").alias("item"), "text"), doc_id, text, window=window),
                    "matches")
    before = W.partitionBy("doc").orderBy("first", "last").rowsBetween(W.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest(
        F.col("first") - 1, F.coalesce(F.max("last").over(before), F.lit(-1))))
    hit = found.select("doc", "first", "last").distinct().withColumn("fresh", fresh) \
        .groupBy("doc").agg(F.sum("fresh").alias("n_hit"))
    names = found.join(items.select(F.col("row").alias("item"), F.col("item").alias("name")), "item") \
        .groupBy("doc").agg(F.array_sort(F.collect_set("name")).alias("items"))
    sizes = docs.select(F.col(doc_id).alias("doc"), F.size(words_of(text)).cast("long").alias("n_words"))
    out = sizes.join(hit.join(names, "doc"), "doc", "left").select(
        F.col("doc").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return out.withColumn("contaminated",
                          (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
