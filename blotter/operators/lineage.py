"""Reliable materialisation points for long or reused plans."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be configured: reliable checkpoints must go to storage
    that all executors and the driver share, which only the deployment can
    name. A local-mode session without one (a single machine, as in tests) gets
    a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path below the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/blotter-{label}-{uuid.uuid4().hex}"


def materialize_with(df: DataFrame, *stats) -> tuple[DataFrame, object]:
    """:func:`materialize`, also returning one row of aggregate ``stats`` over the rows.

    The statistics are computed from the cached rows before the checkpoint is
    written, so an iterative job gets its convergence check without reading
    the checkpoint back.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = cached.agg(*stats).first()
        return cached.checkpoint(eager=True), row
    finally:
        cached.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint: cuts the lineage and pins the rows so that reused
    or re-executed branches see exactly the same data, even after executor loss.

    The rows are cached while the checkpoint is written, so the plan runs once
    (an uncached checkpoint computes it twice: once to count, once to write).
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query run inside when it ends, not when its driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table below the shared checkpoint folder, for results that are read again.

    Unlike a checkpoint it tells the planner its size, so that joins broadcast it only when it is small, and it
    leaves no shuffle files behind: jobs of many steps then hold the disk of one step at a time.
    """
    path = scratch_path(df.sparkSession, label)
    with _shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
