"""Session-level helpers: where a job may write its intermediate files.

Jobs that must materialise data (checkpoints, staging tables, stream sinks,
saved models) write under the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder is shared storage that every executor can reach, so
a lost executor never takes written state with it.  A session without the
setting uses its own table storage, ``spark.sql.warehouse.dir``, which
executors have to reach as well.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder in ``spark.checkpoint.dir``, else the session's table storage."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/quarry/{purpose}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The storage that ``path`` lies in, and the path as its own type."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    storage, location = file_system(spark, path)
    return storage.exists(location)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Give a finished file or folder its final name, so that nobody finds a half-written one there."""
    storage, location = file_system(spark, path)
    _, source = file_system(spark, staged)
    storage.mkdirs(location.getParent())
    if storage.exists(location) or not storage.rename(source, location):
        raise FileExistsError(f"could not publish {staged} as {path}")
