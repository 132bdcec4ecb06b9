"""Keyed upsert into a day-partitioned Parquet table.

A key's day never changes (it is the day of the impression), so a batch can
only touch the day partitions it contains. The merge reads just those
partitions (partition pruning), replaces rows whose key is in the batch,
writes the merged days to a staging folder, and then swaps exactly those
day partitions into the table with dynamic partition overwrite. Days the
batch does not touch are neither read nor rewritten. Merging the same batch
again produces the same table.

The staging folder is named by the caller, one per batch. If a run stops
after the staging write, the rerun finds the staged days complete and only
repeats the swap, so days whose old files were already replaced are not
merged again from a half-swapped table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.session import committed


def create(df: DataFrame, path: str, partition_col: str = "day") -> None:
    """Write ``df`` as a table partitioned by ``partition_col``.

    Each day's rows are brought together first, so the number of files follows
    the size of the days, not the number of tasks. Adaptive execution splits a
    day that is too large for one task and joins small ones."""
    _by_day(df, partition_col).write.partitionBy(partition_col).parquet(path)


def _by_day(df: DataFrame, partition_col: str) -> DataFrame:
    return df.hint("rebalance", F.col(partition_col))


def upsert(spark: SparkSession, path: str, batch: DataFrame, key_cols: list[str],
           staging: str, partition_col: str = "day") -> None:
    """Upsert ``batch`` into the table at ``path``: a key present in both
    takes the batch's row; other rows are kept."""
    current = spark.read.parquet(path)
    columns = current.columns
    if not committed(spark, staging):
        days = [r[0] for r in batch.select(partition_col).distinct().collect()]
        if not days:
            return
        current = current.where(F.col(partition_col).isin(days))
        kept = current.join(batch.select(*key_cols, partition_col), [*key_cols, partition_col],
                            "left_anti")
        create(kept.unionByName(batch.select(*columns)), staging, partition_col)
    staged = _by_day(spark.read.parquet(staging).select(*columns), partition_col)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition_col).parquet(path)
