"""Shared working folders for stores, checkpoints and staged results.

Everything the jobs write when the caller names no location goes under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or, failing that, the folder given to
    ``SparkContext.setCheckpointDir``); fails when the session names neither."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/martlet-checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/martlet/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for rows that one run needs on its way; it goes when the run is over."""
    path = new_run_dir(spark, job)
    try:
        yield path
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has written the folder ``path`` to its end."""
    return exists(spark, f"{path}/_SUCCESS")
