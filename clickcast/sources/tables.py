"""Reading the marketplace tables and the impression view of the search log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Impression key of the search log: one property shown in one search.
IMPRESSION_KEY = ["srch_id", "prop_id"]
# Log rows that one task sorts at most, on average, when copies are removed.
ROWS_PER_SORT = 250_000

# Search-log columns fed to the click model, in click-layout feature order.
CLICK_FEATURE_COLUMNS = [
    "position", "price_usd", "prop_starrating", "prop_review_score",
    "promotion_flag", "prop_location_score2", "orig_destination_distance",
    "srch_length_of_stay", "srch_booking_window",
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def impressions(search_results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``(srch_id, prop_id)``.

    The log repeats about one row in a hundred as an exact copy, so any row
    of a key stands for all of them. Only ``columns`` (plus the key) travel
    through the de-duplicating shuffle; the Parquet scan reads just those.

    Copies are neighbours once each shuffled part is sorted by key. A sort goes
    to disk when memory is short, while a hash table of almost every row of a
    file split, as ``dropDuplicates`` builds it, grows with the split. A larger log is
    sorted in more parts, not in larger ones: their number is given, since Spark would
    otherwise merge parts until there are few more than cores.
    """
    cols = [c for c in (columns or []) if c not in IMPRESSION_KEY]
    copies = Window.partitionBy(*IMPRESSION_KEY).orderBy(*IMPRESSION_KEY)
    parts = -(-search_results.count() // ROWS_PER_SORT)
    spark = search_results.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    by_key = [parts, *IMPRESSION_KEY] if parts > usual else IMPRESSION_KEY
    return (search_results.select(*IMPRESSION_KEY, *cols).repartition(*by_key)
            .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy"))


def position_rule(threshold: int = 3) -> Column:
    """The fixed ranking rule used as a baseline classifier: predict a
    click for the top ``threshold`` positions of a result page."""
    return F.when(F.col("position") <= threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def position_score() -> Column:
    """A continuous click score from the rank: ``1 / position``."""
    return F.lit(1.0) / F.col("position").cast("double")


def click_features(fill: float = 0.0) -> Column:
    """The nine click features as ``array<double>`` with NULL read as
    ``fill``, the same rule the feeds apply to ``?``."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float(fill)))
                     for c in CLICK_FEATURE_COLUMNS])


def labelled_vectors(search_results: DataFrame) -> DataFrame:
    """Click-labelled feature rows, one per impression; values are kept as
    logged, outliers included."""
    imp = impressions(search_results, CLICK_FEATURE_COLUMNS + ["click_bool"])
    return imp.select(*IMPRESSION_KEY,
                      F.col("click_bool").cast("double").alias("label"),
                      click_features().alias("features"))
