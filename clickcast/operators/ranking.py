"""Rank-based evaluation: exact ROC area, ROC curve points, binned ROC area
and dense value indexes.

Exact ROC area is the Mann-Whitney statistic with ties counted as half:

    auc = sum over scores s of pos(s) * (neg(< s) + neg(= s) / 2) / (P * N)

Rows are first reduced to one row per (group, score) with map-side partial
aggregation, so a hot group (one destination holding a tenth of the log)
never reaches one task as raw rows. Scores that stay numerous after that
(continuous model outputs) are range-partitioned by (group, score); each
range block computes its own partial sum and totals, and a small per-block
table adds the negatives of earlier blocks. No step needs a whole group, or
the whole table, in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.metrics import auc_hard_col, error_col
from clickcast.session import work_root


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def score_counts(df: DataFrame, score: str | Column, label: str | Column,
                 group_cols: list[str] | None = None,
                 prediction: str | Column | None = None,
                 sums: dict[str, Column] | None = None) -> DataFrame:
    """Positives and negatives per (group, score), with ``prediction`` also the
    confusion cells ``tp, fp, fn, tn``, and the ``sums`` asked for by name. A
    NULL score is kept as its own value and ranks lowest."""
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    aggs = [F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")]
    if prediction is not None:
        p = F.col(prediction) if isinstance(prediction, str) else prediction
        aggs += [F.count_if((p == 1) & (y == 1)).alias("tp"),
                 F.count_if((p == 1) & (y == 0)).alias("fp"),
                 F.count_if((p == 0) & (y == 1)).alias("fn"),
                 F.count_if((p == 0) & (y == 0)).alias("tn")]
    aggs += [F.sum(c).alias(name) for name, c in (sums or {}).items()]
    return df.groupBy(*(group_cols or []), s.cast("double").alias("score")).agg(*aggs)


CELLS = ["tp", "fp", "fn", "tn"]


def auc_blocks(df: DataFrame, score: str | Column, label: str | Column,
               group_cols: list[str] | None = None, prediction: str | Column | None = None,
               partitions: int | None = None, sums: dict[str, Column] | None = None) -> DataFrame:
    """Per (group, range block): the block's own pair count ``_pairs``
    (positives times negatives ranked below them inside the block, ties
    half) and its totals. At most ``groups + partitions`` rows."""
    g = list(group_cols or [])
    counts = score_counts(df, score, label, g, prediction, sums)
    n = _partitions(df, partitions)
    order = F.col("score").asc_nulls_first()
    ranged = (counts.repartitionByRange(n, *[F.col(c) for c in g], order)
              .withColumn("_pid", F.spark_partition_id()))
    w = (Window.partitionBy(*g, "_pid").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    extra = [F.sum(c).alias(c) for c in [*(CELLS if prediction is not None else []), *(sums or {})]]
    return local.groupBy(*g, "_pid").agg(
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") * F.lit(0.5))).alias("_pairs"),
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"), *extra)


def exact_auc(df: DataFrame, score: str | Column, label: str | Column,
              group_cols: list[str] | None = None, partitions: int | None = None,
              prediction: str | Column | None = None,
              sums: dict[str, Column] | None = None) -> DataFrame:
    """Exact ROC area per group: ``group_cols..., rows, positives, negatives,
    auc`` (NULL when a class is absent). Rows whose label is neither 0 nor 1
    are ignored.

    With ``prediction``, the confusion cells follow, then the totals of ``sums``
    over all rows of the group, from the same pass."""
    g = list(group_cols or [])
    more = [*(CELLS if prediction is not None else []), *(sums or {})]
    blocks = auc_blocks(df, score, label, g, prediction, partitions, sums)
    wb = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(wb), F.lit(0)))
    out = blocks.groupBy(*g).agg(
        F.sum(F.col("_pairs") + F.col("_pos") * F.col("_neg_before")).alias("_pairs"),
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        *[F.sum(c).alias(c) for c in more])
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*g, (F.col("positives") + F.col("negatives")).alias("rows"),
                      "positives", "negatives", auc.alias("auc"), *more)


def auc_summary(df: DataFrame, score: str | Column, label: str | Column,
                group_cols: list[str] | None = None, prediction: str | Column | None = None,
                partitions: int | None = None) -> dict[tuple, dict]:
    """Exact ROC area and (with ``prediction``) confusion cells per group,
    finished on the driver from the block table, whose size is bounded by
    the number of groups plus range partitions. For reports over a few
    groups (evaluation sets, one validation split)."""
    g = list(group_cols or [])
    rows = auc_blocks(df, score, label, g, prediction, partitions).collect()
    acc: dict[tuple, dict] = {}
    for r in sorted(rows, key=lambda r: r["_pid"]):
        key = tuple(r[c] for c in g)
        a = acc.setdefault(key, {"pairs": 0.0, "pos": 0, "neg": 0, **{c: 0 for c in CELLS}})
        a["pairs"] += r["_pairs"] + r["_pos"] * a["neg"]
        a["pos"] += r["_pos"]
        a["neg"] += r["_neg"]
        if prediction is not None:
            for c in CELLS:
                a[c] += r[c]
    for a in acc.values():
        a["auc"] = a["pairs"] / (a["pos"] * a["neg"]) if a["pos"] and a["neg"] else None
        a["rows"] = a["pos"] + a["neg"]
    return acc


def running_totals(counts: DataFrame, order: Column, value_cols: list[str],
                   group_cols: list[str] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add ``<v>_cum``: the sum of ``v`` over rows of the same group up to and
    including this row in ``order`` (rows are distinct in the order key).

    The table is range-partitioned; each block takes local running sums and
    its own totals in one pass, which is checkpointed so that the block ids
    are fixed. A per-block offset table (one row per group and block) is
    then built from that same data and joined back.
    """
    g = list(group_cols or [])
    n = _partitions(counts, partitions)
    ranged = (counts.repartitionByRange(n, *[F.col(c) for c in g], order)
              .withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy(*g, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(w).alias(f"_loc_{v}") for v in value_cols])
    work_root(counts.sparkSession)
    local = local.checkpoint(eager=True)
    blocks = local.groupBy(*g, "_pid").agg(*[F.sum(v).alias(f"_blk_{v}") for v in value_cols])
    wb = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*[F.col(c).alias(f"_o_{c}") for c in g], F.col("_pid").alias("_o_pid"),
                            F.count("_pid").over(wb).alias("_earlier"),
                            *[F.sum(f"_blk_{v}").over(wb).alias(f"_off_{v}") for v in value_cols])
    # Only a block's first group can go on from an earlier block: one row per block at most.
    offsets = F.broadcast(offsets.where("_earlier > 0"))
    on = [local["_pid"] == offsets["_o_pid"]] + [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in g]
    joined = local.join(offsets, reduce(lambda a, b: a & b, on), "left")
    return joined.select(*counts.columns,
                         *[(F.col(f"_loc_{v}") + F.coalesce(f"_off_{v}", F.lit(0))).alias(f"{v}_cum")
                           for v in value_cols])


def roc_points(df: DataFrame, score: str | Column, label: str | Column,
               partitions: int | None = None) -> DataFrame:
    """One ROC point per distinct score ``s``: ``threshold, tp, fp, tpr,
    fpr`` with ``tp``/``fp`` the positives/negatives scoring at least ``s``."""
    counts = score_counts(df, score, label)
    # Two class totals: one scalar aggregate brought to the driver.
    totals = counts.agg(F.sum("pos"), F.sum("neg")).first()
    p_total, n_total = float(totals[0] or 0), float(totals[1] or 0)
    cum = running_totals(counts, F.col("score").desc_nulls_last(), ["pos", "neg"],
                         partitions=partitions)
    return cum.select(
        F.col("score").alias("threshold"),
        F.col("pos_cum").cast("long").alias("tp"), F.col("neg_cum").cast("long").alias("fp"),
        (F.col("pos_cum") / F.lit(p_total)).alias("tpr"),
        (F.col("neg_cum") / F.lit(n_total)).alias("fpr"))


def best_threshold(df: DataFrame, score: str, label: str) -> float | None:
    """The score from which on predicting class 1 gives the highest balanced accuracy,
    the highest such score on a tie; None without rows."""
    points = roc_points(df, score, label).select("threshold", *[F.col(c).cast("decimal(19,0)").alias(c) for c in ("tp", "fp")])
    totals = points.agg(F.max("tp").alias("p"), F.max("fp").alias("n")).first()
    # Balanced accuracy grows with tp / p - fp / n; whole numbers keep ties exact.
    best = points.orderBy(F.desc(F.col("tp") * F.lit(totals.n) - F.col("fp") * F.lit(totals.p)), F.desc("threshold"))
    found = best.select("threshold").first()
    return found and found.threshold


def model_metrics(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Per group of scored rows (``label``, ``prediction``, ``probability``): confusion
    counts, error, and the ROC areas of the prediction and of the probability."""
    found = exact_auc(scored, "probability", "label", groups, prediction="prediction")
    return found.select(*groups, "rows", "tp", "fp", "fn", "tn", error_col().alias("error"),
                        auc_hard_col().alias("auc_hard"), F.col("auc").alias("auc_score"))


def binned_auc(df: DataFrame, score: str, label: str, bins: int = 1000,
               relative_error: float = 0.0005) -> DataFrame:
    """ROC area with scores replaced by at most ``bins`` quantile bins.

    Bin edges come from one approximate-quantile pass (a mergeable sketch per
    task); rows are then bucketed by binary search on the executors and the
    exact rank statistic runs over at most ``bins`` values. Pairs inside one
    bin count as ties, which bounds the error by about half the largest
    bin's share of pairs.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    qd = QuantileDiscretizer(numBuckets=bins, inputCol=score, outputCol="_bin",
                             relativeError=relative_error, handleInvalid="keep")
    binned = qd.fit(df).transform(df)
    res = exact_auc(binned, "_bin", label)
    return res.select("rows", "positives", F.col("auc").alias("auc_approx"))


def dense_index(values: DataFrame, value_col: str) -> DataFrame:
    """Give each distinct non-NULL value a dense 0-based index, with the
    number of rows holding it. The distinct values are range-partitioned;
    each block numbers its own values and adds the sizes of earlier blocks."""
    distinct = (values.where(F.col(value_col).isNotNull())
                .groupBy(value_col).agg(F.count(F.lit(1)).alias("ids"))
                .withColumn("_one", F.lit(1)))
    cum = running_totals(distinct, F.col(value_col).asc(), ["_one"])
    return cum.select(F.col(value_col).alias("value"),
                      (F.col("_one_cum") - 1).cast("long").alias("index"), "ids")


def first_n_by_file(rows: DataFrame, n: int, file_col: str = "file_name",
                    line_col: str = "line_no", block_lines: int = 100_000) -> DataFrame:
    """The first ``n`` rows in (file, line) order, numbered from 1 as ``n``.

    Each file is cut into blocks of ``block_lines`` line numbers. Rows are
    counted per block (a partial aggregate); running totals over the blocks
    give each block's offset and show which blocks hold the first ``n`` rows.
    Only those blocks' rows are then numbered, with a window per block, so one
    large file spreads over many tasks like many small ones."""
    blocks = rows.withColumn("_block", F.floor(F.col(line_col) / block_lines))
    counts = blocks.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(counts, F.struct(file_col, "_block").asc(), ["_n"])
    offset = F.col("_n_cum") - F.col("_n")
    needed = cum.where(offset < n).select(file_col, "_block", offset.alias("_off"))
    w = Window.partitionBy(file_col, "_block").orderBy(line_col)
    numbered = blocks.join(needed, [file_col, "_block"]).withColumn(
        "n", (F.col("_off") + F.row_number().over(w)).cast("long"))
    return numbered.where(F.col("n") <= n).drop("_off", "_block")
