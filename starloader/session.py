"""Session helpers: shared scratch locations and timestamp literals."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and checkpoints below it, so every executor
    can read them back after a failure. A folder set with ``setCheckpointDir`` counts too.
    With neither, a session on a ``local`` master gets a private temporary folder; any other
    master raises, because its executors could not see each other's files.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None)
    if base and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    if not base:
        if sc.getCheckpointDir() is None:
            if re.fullmatch(r"local(\[[^\]]*\])?", sc.master) is None:
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloader-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder, for one run of one job."""
    path = f"{shared_dir(spark)}/starloader/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ntz(value: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd[ HH:mm:ss]`` text, independent of time zone."""
    return F.lit(value).cast("timestamp_ntz")


def ts_text(value) -> str:
    """Render a Python datetime (as collected from a TIMESTAMP_NTZ column) as literal text."""
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str, copies: list[str] | None = None):
    """Write ``df`` to a fresh Parquet folder in shared storage and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of recomputing the
    plan) and pins results that must not change if recomputed, such as sampled range
    partitions. It is cheaper to plan than ``Dataset.checkpoint`` on wide join outputs.
    The folder's path is added to ``copies``, for a caller that removes it when it is done.
    """
    folder = new_work_dir(df.sparkSession, name)
    if copies is not None:
        copies.append(folder)
    path = f"{folder}/data"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
