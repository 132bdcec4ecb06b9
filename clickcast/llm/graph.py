"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.session import work_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """The nodes of the links (``src``, ``dst``) with ``component``, the
    smallest node connected to each.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are hung on the smallest node of its neighbourhood.
    Each step keeps the components and at most as many links as before, and the
    number of steps grows with the logarithm of the longest path."""
    links = cut(links.select("src", "dst"))  # a step reads them more than once
    links = cut(star(links, larger=False))
    before, now = None, signature(links)
    while now != before:
        links = cut(star(star(links, larger=True), larger=False))
        before, now = now, signature(links)
    leaves = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return leaves.union(roots)


def signature(links: DataFrame) -> tuple:
    """Size and combined hash of a set of links, to see whether it changed."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def star(links: DataFrame, larger: bool) -> DataFrame:
    """One step: links (node, smallest neighbour) for all neighbours on one side."""
    both = links.select("src", "dst").union(links.select("dst", "src"))
    around = both if larger else both.where("src > dst")
    least = around.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    hung = around.join(least, "src")
    side = hung.where("dst > src") if larger else hung
    out = side.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    if not larger:
        out = out.union(least.select("src", F.col("low").alias("dst")))
    return out.where("src <> dst").distinct()
