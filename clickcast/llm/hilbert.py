"""Shards of a corpus along a Hilbert curve over several metadata dimensions.

Each dimension is cut at its quantiles into the cells of a grid; a row's place
on the Hilbert curve through that grid orders the table, and equal runs of the
order become the shards. Neighbours on the curve are neighbours in every
dimension, so a shard covers a small range of each of them and readers can skip
most files by the minimum and maximum of any column.

The curve's order is first found for the ids alone. It gives the first row of
each shard, and with these few rows every task knows the shard of its full rows:
they are shuffled once and written once, in order, one folder for each shard.

Defined results: a null dimension counts as the smallest value (a text as empty), NaN
as the largest;
ties on the curve are ordered by id, and rows that share an id too may be split
between two shards in any order; shard sizes differ by at most one row; an empty
table gives an empty table. All columns are kept, but for the caller's own
``shard``, ``slot`` and ``curve_...``, which are replaced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.operators.ranking import running_totals
from clickcast.session import fresh_path, written

SHARDS = 8
BITS = 5
ROW_BITS = 33  # of monotonically_increasing_id, for the row within its partition
PLACE, COPY, NUMBER, PART, OFFSET = "curve_place", "curve_copy", "curve_number", "curve_part", "curve_offset"


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell coordinates (rows, dimensions).

    Undoes the reflections and rotations of the nested cubes from the largest to
    the smallest, then reads the bits of all coordinates in turn."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            inside = x[i] >> level & 1 == 1
            swap = (x[0] ^ x[i]) & low
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swap)
            x[i] = np.where(inside, x[i], x[i] ^ swap)
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | x[i] >> level & 1
    return out


def text_borders(values: DataFrame, name: str, cells: int) -> list[str]:
    """The texts at the ``cells - 1`` inner quantiles of a column, found from its
    distinct values and their counts."""
    counts = values.groupBy(name).agg(F.count("*").alias("rows"))
    total = values.count()
    ends = running_totals(counts, F.col(name).asc(), ["rows"])
    reached = ends.select(name, F.expr(f"(rows_cum - rows) * {cells} div {max(total, 1)}").alias("low"),
                          F.expr(f"rows_cum * {cells} div {max(total, 1)}").alias("high"))
    found = sorted(map(tuple, reached.where("high > low").collect()), key=lambda r: r[1])
    return [value for value, low, high in found for _ in range(low, min(high, cells - 1))]


def with_place(df: DataFrame, dimensions: list[Column], bits: int = BITS) -> DataFrame:
    """``df`` with its place on the curve over the ``dimensions``, texts or numbers.

    A value's cell is its rank among all rows, so a dimension of few values spreads
    over the whole grid like any other."""
    names = [f"dimension_{k}" for k in range(len(dimensions))]
    text = [t == "string" for _, t in df.select(*dimensions).dtypes]
    filled = [F.coalesce(d, F.lit("")) if t else F.coalesce(d.cast("double"), F.lit(-np.inf))
              for d, t in zip(dimensions, text)]
    metric = df.select(*[d.alias(n) for d, n in zip(filled, names)])
    cells = 1 << bits
    numbers = [n for n, t in zip(names, text) if not t]
    borders = dict(zip(numbers, metric.approxQuantile(numbers, [k / cells for k in range(1, cells)], 0.002)))
    borders |= {n: text_borders(metric, n, cells) for n, t in zip(names, text) if t}
    cuts = [np.array(borders[n], object if t else float) for n, t in zip(names, text)]

    @F.pandas_udf("long")
    def place(*values: pd.Series) -> pd.Series:
        found = [np.searchsorted(c, v.to_numpy(c.dtype), side="left") for c, v in zip(cuts, values)]
        return pd.Series(curve_index(np.stack(found, axis=1), bits))

    return df.withColumn(PLACE, place(*filled))


def in_order(placed: DataFrame, row_id: str) -> DataFrame:
    """Rows sorted along the curve over range partitions; ``COPY`` numbers those with one id."""
    same = Window.partitionBy(PLACE, row_id).orderBy(PLACE)
    return placed.repartitionByRange(PLACE, row_id).withColumn(COPY, F.row_number().over(same))


def with_rank(numbered: DataFrame, rank: str, groups: list[str]) -> DataFrame:
    """``numbered`` with the ``rank`` of each row, from 0 in each of the ``groups``.

    ``NUMBER`` counts the rows of each task that wrote them; the sizes of these runs,
    one row for each task and group, turn it into a rank."""
    runs = numbered.withColumn(PART, F.shiftright(NUMBER, ROW_BITS))
    earlier = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = runs.groupBy(*groups, PART).agg(F.min(NUMBER).alias("first"), F.count("*").alias("rows"))
    offsets = sizes.select(*groups, PART, (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias(OFFSET))
    return runs.join(F.broadcast(offsets), [*groups, PART]).withColumn(rank, F.col(NUMBER) + F.col(OFFSET)) \
        .drop(PART, OFFSET, NUMBER)


def first_rows(placed: DataFrame, row_id: str, shards: int) -> list[tuple]:
    """Place, id and copy of the first row of each shard but the first."""
    keys = in_order(placed.select(PLACE, row_id), row_id).withColumn(NUMBER, F.monotonically_increasing_id())
    keys = written(keys, "curve-order")
    total = keys.count()
    starts = [-(-k * total // shards) for k in range(1, shards)]
    ranked = with_rank(keys, "rank_on_curve", []).where(F.col("rank_on_curve").isin(starts))
    found = {r[-1]: tuple(r[:-1]) for r in ranked.select(PLACE, row_id, COPY, "rank_on_curve").collect()}
    return [found[at] for at in starts if at in found]


def write_shards(df: DataFrame, dimensions: list[Column], row_id: str, path: str, shards: int = SHARDS,
                 bits: int = BITS) -> DataFrame:
    """Write the full rows of ``df`` to ``path``, a folder for each shard, and return
    them with their ``shard`` and ``slot``, the place in it."""
    placed = with_place(df.drop("shard", "slot", COPY, NUMBER), dimensions, bits)
    kind = placed.schema[row_id].dataType
    here = F.struct(PLACE, row_id, COPY)
    shard = F.lit(0)
    for place, first, copy in first_rows(placed, row_id, shards):
        border = F.struct(F.lit(place).cast("long").alias(PLACE), F.lit(first).cast(kind).alias(row_id), F.lit(copy).alias(COPY))
        shard += (here >= border).cast("int")
    rows = in_order(placed, row_id).withColumn("shard", shard).withColumn(NUMBER, F.monotonically_increasing_id())
    rows = rows.sortWithinPartitions("shard", NUMBER).drop(PLACE, COPY)
    rows.write.partitionBy("shard").parquet(path)
    stored = df.sparkSession.read.schema(rows.schema).parquet(path)
    return with_rank(stored, "slot", ["shard"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written in shards by size, language and source: the shard and slot of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    stored = write_shards(docs, [size, F.col("lang"), F.col("source")], "doc_id", fresh_path(spark, "shards"))
    return stored.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
