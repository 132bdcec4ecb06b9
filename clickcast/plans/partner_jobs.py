"""Training on partner feeds: CSV files of any width, by the layout given for each feed.

Reads every text file below a folder, quarantines bad lines, splits the valid ones
8:1:1 and trains a decision tree and a logistic model for each feed. Every model is
saved with its feed's layout, and the logistic one with its scaler, so that later
files of the feed can be scored without the training data.

Run from the command line, with the layouts as a CSV file with a header::

    python -m clickcast.plans.partner_jobs --folder DIR --layouts FILE --out OUT
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators import ranking, sgd, tree
from clickcast.operators.scaler import fit_scaler
from clickcast.operators.split import assign_splits
from clickcast.operators.tuning import SGD_DEFAULT
from clickcast.session import exists, fresh_path, materialize
from clickcast.sources.layouts import LAYOUT_SCHEMA, ingest, read_text_lines

KEY = ["file_name", "line_no"]


def train_feed(rows: DataFrame, layout: DataFrame, width: int, out: str) -> None:
    """Fit both models on the train split of one feed's ``rows`` and write below ``out``:
    ``tree``, ``sgd``, ``layout``, and the ``scored`` validation and test rows."""
    spark = rows.sparkSession
    rows = materialize(tree.vectorize(rows))
    try:
        train, held_out = rows.where("split = 'train'"), rows.where("split <> 'train'")
        if train.isEmpty():
            return
        fitted = tree.fit(train, **tree.DEFAULT_PARAMS)
        scaler = fit_scaler(train, [f"feature {k}" for k in range(1, width + 1)])
        linear = sgd.train(train, scaler, KEY, **SGD_DEFAULT)
        fitted.write().save(f"{out}/tree")
        linear.save(spark, f"{out}/sgd")
        layout.coalesce(1).write.parquet(f"{out}/layout")
        for name, scored in (("tree", tree.score(fitted, held_out)), ("sgd", linear.transform(held_out))):
            scored.select("feed", F.lit(name).alias("model"), F.col("split").alias("set"), *KEY, "label", "prediction",
                          "probability").write.mode("append").parquet(f"{out}/scored")
    finally:
        rows.unpersist()


def train_feeds(spark: SparkSession, folder: str, layouts: DataFrame, out: str | None = None,
                parallelism: int = 4) -> DataFrame:
    """Train and test both models on every feed of the text files below ``folder``.

    One row per feed, model and set (validation, test). Feeds train side by side;
    below ``out`` each has a folder ``models/<number>`` listed in ``feeds``. A feed
    without valid training rows has no models."""
    out = out or fresh_path(spark, "partner_training")
    valid = ingest(read_text_lines(spark, folder), layouts, out)
    rows = assign_splits(valid, KEY)
    size = F.size("features")
    feeds = valid.groupBy("feed").agg(F.min(size).alias("least"), F.max(size).alias("width")).orderBy("feed").collect()
    for f in feeds:
        if f.least != f.width:
            raise ValueError(f"files of feed {f.feed} have from {f.least} to {f.width} features")
    places = [(f.feed, f"{out}/models/{k}") for k, f in enumerate(feeds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda f, place: train_feed(rows.where(F.col("feed") == f.feed), layouts.where(
            F.col("feed") == f.feed), f.width, place[1]), feeds, places))
    spark.createDataFrame(places, "feed string, path string").coalesce(1).write.parquet(f"{out}/feeds")
    schema = ("feed string, model string, set string, file_name string, line_no long, label double, prediction double, "
              "probability double")
    paths = [f"{path}/scored" for _, path in places if exists(spark, f"{path}/scored")]
    found = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    ranking.model_metrics(found, ["feed", "model", "set"]).write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def main() -> None:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--folder", required=True, help="folder of CSV files, one folder per feed")
    p.add_argument("--layouts", required=True, help="CSV file: " + LAYOUT_SCHEMA)
    p.add_argument("--out", required=True)
    a = p.parse_args()
    spark = SparkSession.builder.appName("partner training").getOrCreate()
    # An empty quoted field is the empty marker; an unquoted one would be null.
    layouts = spark.read.schema(LAYOUT_SCHEMA).option("header", "true").csv(a.layouts).fillna("", ["missing_marker"])
    train_feeds(spark, a.folder, layouts, a.out).show(truncate=False)


if __name__ == "__main__":
    main()
