"""Session-level helpers: size-checked broadcasts and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows, that a join broadcasts after checking its size.  A
# dimension of this size is a few megabytes; anything larger is shuffled.
BROADCAST_ROW_LIMIT = 200_000

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TASK_BYTES = "spark.sql.files.maxPartitionBytes"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows, reading no more than limit + 1."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if a bounded count proves it small.

    The count reads at most ``limit + 1`` rows.  A larger side is returned
    unchanged, so the join falls back to a shuffle join, which adaptive query
    execution can still split when one key is skewed.
    """
    if row_count_at_most(df, limit):
        return F.broadcast(df)
    return df


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below it, so
    every executor of a cluster sees the same files.  Only a local-mode
    session, whose executors share the driver's disk, may run without one: it
    gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="railstats-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Results stored inside give back the disk of their shuffles as soon as they are complete.

    Otherwise shuffle files stay until the JVM happens to collect their plans.
    """
    with _setting(spark, _FREE_SHUFFLES, "true", "false"):
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables are read in tasks of 8 MB at most, so that the rows of a task can be sorted in memory.

    Stop and leg tables grow more than twenty times when they are unpacked.  With tasks of
    Spark's usual size, a long history is written to disk again at each sort, shuffle and count.
    A streaming query keeps the setting under which it was started.
    """
    with _setting(spark, _TASK_BYTES, "8m", "128m"):
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one intermediate feeds several branches of a plan (the leg
    table feeds both the label aggregate and the labelled output), so the
    expensive part runs once and a lost executor re-reads the checkpoint
    instead of recomputing all history.
    """
    work_dir(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        # a plan keeps the setting under which it was made
        return df.select("*").checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/railstats/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from compressed files, for tables as large as the input."""
    path = new_run_dir(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
