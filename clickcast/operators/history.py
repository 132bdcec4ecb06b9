"""What was known about a property when a search ran."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.columns import ratio
from clickcast.operators.ranking import running_totals


def with_click_rate(impressions: DataFrame) -> DataFrame:
    """``impressions`` with ``prior_impressions``, ``prior_clicks`` and ``click_rate`` of
    their property (``prop_id``): all others logged (``logged_at``) before this one's
    search ran (``date_time``). Without any, the rate is NULL.

    Each impression gives two events, its search and its log entry. In the order of
    time a running total of log entries is what each search could know; at the same
    moment searches come first. The order is cut into ranges, so the events of a
    popular property spread over many tasks."""
    own = F.struct(*impressions.columns)
    search = F.struct(F.col("date_time").alias("at"), F.lit(0).alias("logged"), F.lit(0).alias("clicked"), own.alias("own"))
    entry = F.struct(F.col("logged_at").alias("at"), F.lit(1).alias("logged"), F.col("click_bool").cast("int").alias("clicked"),
                     F.lit(None).cast(impressions.schema).alias("own"))
    events = impressions.select("prop_id", "srch_id", F.explode(F.array(search, entry)).alias("e")).select(
        "prop_id", "srch_id", "e.*")
    known = running_totals(events, F.struct("at", "logged", "srch_id").asc(), ["logged", "clicked"], ["prop_id"])
    early = F.col("own.logged_at") < F.col("own.date_time")  # else its own entry isn't among those before
    known = known.where("own IS NOT NULL").select(
        "own.*", (F.col("logged_cum") - early.cast("int")).alias("prior_impressions"),
        (F.col("clicked_cum") - F.when(early, F.col("own.click_bool")).otherwise(0)).alias("prior_clicks"))
    return known.withColumn("click_rate", ratio("prior_clicks", "prior_impressions"))
