"""Source extracts stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def batch_times(df: DataFrame, col: str = "extract_ts") -> list[datetime]:
    """The distinct batch times in ascending order (one value per extract, a short list)."""
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()
    return [r[0] for r in rows]


def in_batch(df: DataFrame, ts: datetime, col: str = "extract_ts") -> DataFrame:
    """Rows of one batch; the equality is pushed into the Parquet scan."""
    return df.where(F.col(col) == F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
