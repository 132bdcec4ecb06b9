"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import bpe, language, personal_data, phrase_index, simhash
from clickcast.llm.blocks import remainder
from clickcast.session import written


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give documents without a language label the predicted one, and drop those in no
    recognisable language: texts without any letter.

    Without labelled documents no language is known, and all texts with a letter stay."""
    found = language.identify(docs, docs.where(remainder("doc_id", 4) != 2))
    known = F.col("lang_pred") != "und"
    named = found.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred"))))
    return named.where(known | F.col("text").rlike(r"\p{L}")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents contaminated with benchmark text."""
    found = phrase_index.contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    found = personal_data.find_personal_data(docs, personal_data.train(personal_data.labelled_table(docs)))
    clean = personal_data.masked(found)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; the folder of tokenizer files is in TOKENIZER_DIR."""
    coded = bpe.encode_documents(docs, bpe.tokenizer_file(os.environ["TOKENIZER_DIR"]))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data masking", without_personal_data),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
