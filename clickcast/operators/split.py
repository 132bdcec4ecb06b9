"""Repeatable train / validation / test assignment.

Each row draws its split from a hash of its own key and a seed, so the
assignment is the same whatever the partitioning, file grouping or run, and
adding or removing other rows never moves a row. It is a narrow projection:
no shuffle, no sampling pass, no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.columns import unit_hash

SPLITS = ("train", "validation", "test")
DEFAULT_WEIGHTS = (8.0, 1.0, 1.0)
DEFAULT_SEED = 42


def split_col(key_cols: list[str], weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED,
              names=SPLITS) -> Column:
    total = float(sum(weights))
    u = unit_hash(*key_cols, seed=seed)
    out = F.lit(names[-1])
    edge = 0.0
    bounds = []
    for w in weights[:-1]:
        edge += w / total
        bounds.append(edge)
    expr = None
    for name, b in zip(names[:-1], bounds):
        expr = F.when(u < F.lit(b), F.lit(name)) if expr is None else expr.when(u < F.lit(b), F.lit(name))
    return expr.otherwise(out) if expr is not None else out


def assign_splits(df: DataFrame, key_cols: list[str], weights=DEFAULT_WEIGHTS,
                  seed: int = DEFAULT_SEED, column: str = "split") -> DataFrame:
    """Add a ``split`` column drawn independently per row with probabilities
    proportional to ``weights`` (not stratified)."""
    return df.withColumn(column, split_col(key_cols, weights, seed))
