"""Session settings and the shared work folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "clickcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: adaptive query
    execution (partition coalescing and skew-join splitting), no UI, and
    timestamps without a zone."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A local-mode session without one gets a fresh
    folder of its own; a cluster session without one is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickcast-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and keep it cached.

    Used before iterative work (gradient steps, tuning trials) that runs many
    jobs over the same rows: each job then plans against a short lineage
    instead of re-analysing the whole ingest plan, and a lost executor's
    blocks are re-read from the checkpoint instead of being recomputed from
    the raw files."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def committed(spark: SparkSession, folder: str) -> bool:
    """Has a Spark write to ``folder`` committed (its ``_SUCCESS`` marker)?"""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    """Is there a file or folder at ``path``, in whatever store it names?"""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder, read back.

    Later jobs survive a lost executor, and Spark knows the table's size when
    it chooses between a broadcast and a shuffled join."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of queries that are over. It does so when the
    objects of those queries are collected on the driver, which can otherwise take half an hour."""
    spark.sparkContext._jvm.System.gc()


@contextmanager
def passing_table(df: DataFrame, name: str, by: str | None = None) -> Iterator[DataFrame]:
    """``df`` as a table in the shared work folder that is only needed inside the
    ``with`` block; what this function wrote is removed after it. With ``by``, each
    value of that column has a folder of its own."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    if by:
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    else:
        df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        release_shuffles(spark)
