"""Parallel reads of whole tables from an operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
    partitions: int, properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole database table in ``partitions`` parallel range queries on ``partition_column``.

    Bounds only split the key range; rows outside them still land in the first or last
    partition, so the read is whole. Take them from ``SELECT min(k), max(k)`` of the table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "partitionColumn", partition_column).option("lowerBound", lower).option("upperBound", upper).option(
        "numPartitions", partitions).option("fetchsize", 10_000)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
