"""Hard negatives of anchor vectors, found with summaries of vector segments.

A hard negative of an anchor and one of its positives is a row of another label
that is nearly as like the anchor as the positive is. Likeness is the inner
product of the vectors after their components were made whole numbers.

Each vector is stored with the mean and the deviation (the length of what is
left without the mean) of its segments, for a few levels of ever shorter
segments. Over a segment of n components the inner product is n times the
product of the means, plus or minus at most the product of the deviations. The
sums of these bounds over all segments leave out most pairs; the rest goes to
the next level, and what the last level leaves is scored in full.

Anchors are taken in groups of bounded size. A group goes to every task, which
compares it with its own blocks of rows and keeps only the best few per anchor.
The first pass over the rows finds the positives, the second the negatives.

Defined results: rows without label or vector, or with a component that is
missing or not finite, take no part; a shorter vector counts as filled up with
zeros; ties go to the smaller id; an anchor without positives or negatives has
no rows; scores are exact up to 2^53; other columns of the input are ignored,
whatever their names; an empty table gives an empty table. Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.session import fresh_path, written

SCALE = 256
#: Number of segments of a vector at each level.
LEVELS = (1, 4, 16)
BEST = 5
#: A negative scores at least this share of the positive's score, as a fraction.
LEAST_SHARE = (80, 100)
#: Components of all anchors that go to the tasks at once (8 bytes each).
GROUP_COMPONENTS = 4_000_000
#: Rows that a task compares with the anchors at once.
BLOCK_ROWS = 2048
TOP_SCHEMA = "anchor long, slot int, id long, score long"


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each level the weighted means, then the deviations, of the segments of
    each row. The inner product of two rows' means plus or minus that of their
    deviations bounds the inner product of the vectors."""
    out = []
    for parts in LEVELS:
        edges = np.linspace(0, vectors.shape[1], min(parts, vectors.shape[1]) + 1).astype(int)[:-1]
        sizes = np.diff(np.append(edges, vectors.shape[1]))
        mean = np.add.reduceat(vectors, edges, axis=1) / sizes
        rest = vectors - np.repeat(mean, sizes, axis=1)
        out.append(np.hstack([mean * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest * rest, edges, axis=1))]))
    return out


@dataclass
class Vectors:
    """Rows with their summaries, one array per level."""
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    levels: list[np.ndarray]

    def take(self, at: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[at], self.labels[at], self.values[at], [x[at] for x in self.levels])


def vectors_of(data: pa.RecordBatch | pa.Table) -> Vectors:
    """Rows of the stored table, whose lists all have one length."""
    if isinstance(data, pa.Table):
        data = data.combine_chunks()

    def matrix(name: str) -> np.ndarray:
        lists = data.column(name)
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return lists.flatten().to_numpy().reshape(data.num_rows, -1) if data.num_rows else np.empty((0, 1))

    every, cuts = matrix("summary"), np.cumsum([2 * min(n, matrix("vector").shape[1]) for n in LEVELS])[:-1]
    return Vectors(data.column("id").to_numpy(), data.column("label").to_numpy(), matrix("vector"),
                   np.split(every, cuts, axis=1) if data.num_rows else [every] * len(LEVELS))


def stored_vectors(df: DataFrame, row_id: str, vector: str, label: str) -> DataFrame:
    """The rows that take part, as ``id``, ``label``, ``vector`` of whole numbers and
    ``summary`` of the segments, written to the shared folder."""
    rows = df.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                     F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", missing))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.floor(SCALE * batch.column(2).flatten().to_numpy().reshape(batch.num_rows, width))
                arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                          for x in (values, np.hstack(summaries(values)))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays],
                                                 names=["id", "label", "vector", "summary"])

    return written(rows.mapInArrow(summed, "id long, label long, vector array<double>, summary array<double>"), "vectors")


def pairs(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor and row numbers, and scores, of all pairs that score from ``low`` to
    ``high``, given per anchor. Each level looks only at what the one before left."""
    a, r = np.arange(len(anchors.ids)), np.arange(len(rows.ids))
    for x, y in zip(anchors.levels, rows.levels):
        if not len(a) or not len(r):
            break
        half = x.shape[1] // 2
        middle = x[a, :half] @ y[r, :half].T
        spread = x[a, half:] @ y[r, half:].T
        slack = 0.5 + 1e-9 * (np.abs(middle) + spread)
        may = (middle + spread + slack >= low[a, None]) & (middle - spread - slack <= high[a, None])
        a, r = a[may.any(axis=1)], r[may.any(axis=0)]
    score = anchors.values[a] @ rows.values[r].T
    i, j = np.nonzero((score >= low[a, None]) & (score <= high[a, None]))
    return a[i], r[j], score[i, j]


class Best:
    """The best few rows for each of a number of places."""

    def __init__(self, places: int):
        self.place, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.worst = np.full(places, -np.inf)  # the score that a further row must reach

    def add(self, place: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.worst[place]
        place, ids, scores = (np.append(x, y[good]) for x, y in
                              ((self.place, place), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, place))
        place = place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        kept = order[rank < BEST]
        self.place, self.ids, self.scores = place[rank < BEST], ids[kept], scores[kept]
        full = rank[rank < BEST] == BEST - 1
        self.worst[self.place[full]] = self.scores[full]


def compared(rows: DataFrame, anchors: Vectors, limits: np.ndarray | None) -> DataFrame:
    """For every anchor its best rows of the same label (slot 0) or, with the scores
    of its positives as ``limits`` (anchors, positives; NaN: none), for each positive
    (slot) its best rows of other labels within the limits."""
    given = rows.sparkSession.sparkContext.broadcast((anchors, limits))
    least, whole = LEAST_SHARE

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, limits = given.value
        slots = 1 if limits is None else limits.shape[1]
        best = Best(len(anchors.ids) * slots)
        groups = [np.flatnonzero(anchors.labels == x) for x in np.unique(anchors.labels)]
        for batch in batches:
            block = vectors_of(batch)
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                some = block.take(slice(at, at + BLOCK_ROWS))
                if limits is None:
                    for group in groups:
                        same = some.take(some.labels == anchors.labels[group[0]])
                        a, r, score = pairs(anchors.take(group), same, best.worst[group], np.full(len(group), np.inf))
                        other = anchors.ids[group[a]] != same.ids[r]
                        best.add(group[a[other]], same.ids[r[other]], score[other])
                    continue
                floor = np.fmax(least * limits / whole, best.worst.reshape(-1, slots))
                low = np.where(np.isnan(limits), np.inf, floor).min(axis=1)
                high = np.where(np.isnan(limits), -np.inf, limits).max(axis=1)
                a, r, score = pairs(anchors, some, low, high)
                other = anchors.labels[a] != some.labels[r]
                a, r, score = a[other], r[other], score[other]
                for slot in range(slots):
                    top = limits[a, slot]
                    fits = (least * top <= whole * score) & (score <= top)
                    best.add(a[fits] * slots + slot, some.ids[r[fits]], score[fits])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[best.place // slots]), pa.array((best.place % slots).astype(np.int32)),
             pa.array(best.ids), pa.array(best.scores.astype(np.int64))], names=["anchor", "slot", "id", "score"])

    found = rows.mapInArrow(compare, TOP_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= BEST)


def hard_negatives(df: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For each row where ``is_anchor`` holds (an expression over ``id``) and each of
    its best positives, up to ``BEST`` hard negatives: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id`` and both scores."""
    rows = stored_vectors(df, row_id, vector, label)
    anchors = rows.where(is_anchor)
    n, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups = max(1, -(-n * (width or 1) // GROUP_COMPONENTS))
    out = fresh_path(df.sparkSession, "hard-negatives")
    for k in range(groups):
        # Bounded by GROUP_COMPONENTS, up to the evenness of the hash.
        group = vectors_of(anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == k).toArrow())
        positives = written(compared(rows, group, None), "positives")
        limits = np.full((len(group.ids), BEST), np.nan)
        order = np.argsort(group.ids)
        top = positives.select("anchor", "rank", "score").toArrow()  # at most BEST rows for each anchor
        at = order[np.searchsorted(group.ids[order], top.column("anchor").to_numpy())]
        limits[at, top.column("rank").to_numpy() - 1] = top.column("score").to_numpy()
        negatives = compared(rows, group, limits)
        pos = positives.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score"))
        negatives.join(pos, ["anchor", "slot"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{out}/group={k}")
    return df.sparkSession.read.parquet(out).drop("group")
