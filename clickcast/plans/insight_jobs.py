"""What the models do with their inputs: drift of the live searches, importance of each
feature, and how well predicted orders serve the searchers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.operators import ranking, tree
from clickcast.plans.log_jobs import TIMES, monday
from clickcast.plans.model_jobs import KEY, sgd_job, tree_job
from clickcast.session import fresh_path, materialize, written
from clickcast.sources.feeds import BOOKING, CLICK, feed_rows
from clickcast.sources.tables import CLICK_FEATURE_COLUMNS, IMPRESSION_KEY, click_features, impressions, table

# Search-log columns known before a result page is laid out, so without the position.
RANKING_FEATURE_COLUMNS = [
    "price_usd", "prop_starrating", "prop_review_score", "prop_brand_bool", "promotion_flag", "prop_location_score1",
    "prop_location_score2", "prop_log_historical_price",
]


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of searches and click feature, the largest distance between the
    distributions of the week's values and of the click training lines.

    The distance can only peak at a value that the week has, or just below it, so the
    training share is looked up at those values alone. Values are counted first, and
    running totals over ranges of values give the shares."""
    train = feed_rows(table(spark, data_dir, "landed_lines"), ["click_train"])
    live = impressions(table(spark, data_dir, "search_results"), [*CLICK_FEATURE_COLUMNS, "date_time"])
    rows = train.select(F.lit(None).cast("date").alias("week"), "features").union(
        live.select(monday("date_time").alias("week"), click_features().alias("features")))
    cells = written(rows.select("week", F.posexplode("features").alias("k", "value")).groupBy("week", "k", "value").agg(
        F.count("*").alias("n")), "feature_values")
    sizes = {r.week: r.n for r in cells.where("k = 0").groupBy("week").agg(F.sum("n").alias("n")).collect()}
    train_rows = sizes.pop(None, 0)
    weeks = spark.createDataFrame(list(sizes.items()), "week date, rows long").where(F.lit(train_rows > 0))
    known = cells.groupBy("k", "value").agg(F.sum(F.when(F.col("week").isNull(), F.col("n")).otherwise(0)).alias("t"))
    known = ranking.running_totals(known, F.col("value").asc(), ["t"], ["k"])
    shown = ranking.running_totals(cells.where("week IS NOT NULL"), F.col("value").asc(), ["n"], ["week", "k"])
    gaps = shown.join(known, ["k", "value"]).join(weeks, "week")
    at = F.abs(F.col("t_cum") / train_rows - F.col("n_cum") / F.col("rows")) if train_rows else F.lit(0.0)
    below = F.abs((F.col("t_cum") - F.col("t")) / train_rows - (F.col("n_cum") - F.col("n")) / F.col("rows")) if train_rows else at
    return gaps.groupBy("week", "k").agg(F.max(F.greatest(at, below)).alias("distance"), F.max("rows").alias("rows")).select(
        "week", (F.col("k") + 1).cast("int").alias("feature_no"), F.get(F.array(*map(F.lit, CLICK_FEATURE_COLUMNS)), "k").alias("feature"),
        F.lit(train_rows).cast("long").alias("train_rows"), "rows", "distance")


def with_other_row(rows: DataFrame, key: list[str], seed: int = 42) -> DataFrame:
    """``rows`` with ``other``, the features of another row: each row's features go to
    the one before it in a random order, the first row's to the last. So each value is
    dealt exactly once."""
    order = F.struct(F.xxhash64(F.lit(seed), *key).alias("draw"), *key).asc()
    placed = written(ranking.running_totals(rows.withColumn("place", F.lit(1).cast("long")), order, ["place"]).drop("place"),
                     "random_order")
    n = max(placed.count(), 1)
    others = placed.select(((F.col("place_cum") + n - 2) % n + 1).alias("place_cum"), F.col("features").alias("other"))
    return placed.join(others, "place_cum").drop("place_cum")


def feature_importance_job(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """How much the ROC area on the scoring feeds falls when one feature's values are
    shuffled among the rows, for the default click tree and booking model."""
    lines = table(spark, data_dir, "landed_lines")
    click, booking = tree_job(spark, data_dir, "click").model, sgd_job(spark, data_dir, "booking").model
    out = []
    for name, layout, score in (("tree", CLICK, lambda df: tree.score(click, tree.vectorize(df))), ("sgd", BOOKING, booking.transform)):
        rows = materialize(with_other_row(feed_rows(lines, [f"{layout.name}_score"]), KEY).select("label", "features", "other"))

        def area(k: int | None) -> float | None:
            """ROC area with feature ``k`` from the other row; None: untouched."""
            mixed = rows.select("label", F.array(*[F.get("other" if i == k else "features", F.lit(i))
                                                   for i in range(len(layout.feature_names))]).alias("features"))
            return ranking.auc_summary(score(mixed), "probability", "label").get((), {}).get("auc")

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            whole, *shuffled = pool.map(area, [None, *range(len(layout.feature_names))])
        n = rows.count()
        rows.unpersist()
        out += [(name, k, feature, n, whole, own, None if own is None else whole - own)
                for k, (feature, own) in enumerate(zip(layout.feature_names, shuffled), 1)]
    return spark.createDataFrame(out, "model string, feature_no int, feature string, rows long, auc_score double, "
                                      "shuffled_auc_score double, auc_drop double")


def gain(ranks: Column) -> Column:
    """Sum of 1 / log2(1 + rank) over an array of ranks."""
    return F.aggregate(ranks, F.lit(0.0), lambda total, r: total + 1 / F.log2(1 + r))


def ranking_quality(scored: DataFrame, search: list[str]) -> DataFrame:
    """Per label and list (the columns ``search``): normalised discounted gain of the shown
    order (``position``), of the order by ``probability``, and on average over all orders."""
    lists = Window.partitionBy("label", *search)
    ranked = scored.withColumns({
        "shown": F.row_number().over(lists.orderBy("position", "prop_id")),
        "new_rank": F.row_number().over(lists.orderBy(F.desc("probability"), "prop_id"))})
    worth = {c: F.sum(F.col("hit") / F.log2(1 + F.col(c))).alias(c) for c in ("shown", "new_rank")}
    sums = ranked.groupBy("label", *search).agg(F.sum("hit").cast("int").alias("hits"), F.count("*").cast("int").alias("n"), *worth.values())
    best = gain(F.sequence(F.lit(1), F.col("hits")))
    return sums.where("hits > 0").select(
        "label", *search, (F.col("shown") / best).alias("shown"), (F.col("new_rank") / best).alias("model"),
        (F.col("hits") / F.col("n") * gain(F.sequence(F.lit(1), F.col("n"))) / best).alias("chance"))


def search_ranking_job(spark: SparkSession, data_dir: str, cutoff: str = "2026-05-01 00:00:00", out: str | None = None) -> DataFrame:
    """Order each search's results by predicted clicks and by predicted bookings, and
    measure on searches from ``cutoff`` on how early the chosen properties come.

    Both trees learn from what was logged before the cutoff, and never see the position.
    Writes the ``models`` and every tested impression's probability and ``new_rank``
    (``ranked``) below ``out``."""
    out = out or fresh_path(spark, "search_ranking")
    log = impressions(table(spark, data_dir, "search_results"), [
        *RANKING_FEATURE_COLUMNS, *TIMES, "position", "random_bool", "click_bool", "booking_bool"])
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in RANKING_FEATURE_COLUMNS]
    log = materialize(log.select(*IMPRESSION_KEY, *TIMES, "position", "random_bool", "click_bool", "booking_bool",
                                 F.array(*values).alias("features")))
    moment = F.lit(cutoff).cast("timestamp_ntz")
    lists = Window.partitionBy("srch_id", "random_bool").orderBy(F.desc("probability"), "prop_id")
    for label in ("click_bool", "booking_bool"):
        rows = tree.vectorize(log, label=label)
        model = tree.fit(rows.where(F.col("logged_at") < moment), **tree.DEFAULT_PARAMS)
        model.write().save(f"{out}/models/{label}")
        scored = tree.score(model, rows.where(F.col("date_time") >= moment))
        scored.select(F.lit(label).alias("label"), *IMPRESSION_KEY, "random_bool", "position", F.col(label).alias("hit"), "probability",
                      F.row_number().over(lists).alias("new_rank")).write.mode("append").parquet(f"{out}/ranked")
    log.unpersist()
    found = ranking_quality(spark.read.parquet(f"{out}/ranked").drop("new_rank"), ["srch_id", "random_bool"])
    return found.groupBy("label", "random_bool").agg(
        F.count("*").alias("lists"), F.avg("shown").alias("ndcg_shown"), F.avg("model").alias("ndcg_model"),
        F.avg("chance").alias("ndcg_chance"))
