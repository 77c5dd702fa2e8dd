"""A table of the latest row for each id, kept up to date by writing only what arrives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.operators.dedupe import keep_latest
from starloader.session import remove_folder
from starloader.sources.parts import PartLog


class LatestRows:
    """One row for each ``key`` (a whole number): the one with the greatest ``order`` columns of all that were added.

    The table is split into blocks of ``block_size`` ids. ``add`` writes the new rows beside the old ones, whatever these are.
    Reading merges them. When a block consists of more than ``fan_in`` writes, ``add`` also merges these into one.
    So a row is rewritten about once for ``fan_in`` batches that touch its block, and other blocks never.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, order: list[str],
                 block_size: int = 1 << 22, fan_in: int = 4):
        self.spark, self.root, self.schema = spark, root, schema
        self.key, self.order, self.block_size, self.fan_in = key, order, block_size, fan_in
        self.log = PartLog(spark, f"{root}/log")
        self.written: set[str] = set()  # by this object

    def _write(self, rows: DataFrame, whole: bool) -> None:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows = rows.withColumn("block", F.floor(F.col(self.key) / self.block_size))
        # Sorted by id, so that searches can skip what lies between the ids that they are for.
        rows.hint("rebalance", "block").sortWithinPartitions("block", self.key).write.partitionBy("block").parquet(path)
        blocks = self.spark.read.schema(f"{self.schema}, block long").parquet(path).select("block").distinct().collect()
        paths = {str(row.block): f"{path}/block={row.block}" for row in blocks}
        self.log.add(paths, whole)
        self.written.update(paths.values())

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def add(self, rows: DataFrame) -> None:
        """Take in rows with the table's columns. Those without an id are ignored, and repeated ones do no harm."""
        self._write(keep_latest(rows.where(F.col(self.key).isNotNull()), [self.key], self.order), whole=False)
        crowded = [paths for paths in self.log.live().values() if len(paths) > self.fan_in]
        if crowded:
            self._write(keep_latest(self._read([p for paths in crowded for p in paths]), [self.key], self.order), whole=True)

    def clean(self) -> None:
        """Remove what this object wrote and has merged since. DataFrames made by earlier calls of ``rows`` may fail afterwards."""
        live = {path for paths in self.log.live().values() for path in paths}
        for path in self.written - live:
            remove_folder(self.spark, path)
        self.written &= live

    def rows(self, ids: DataFrame | None = None) -> DataFrame:
        """The latest rows, or those of the blocks that the key column of ``ids`` touches."""
        live = self.log.live()
        if ids is not None:
            touched = ids.select(F.floor(F.col(self.key) / self.block_size).alias("block")).distinct().collect()
            live = {str(r.block): live.get(str(r.block), []) for r in touched}
        return keep_latest(self._read([p for paths in live.values() for p in paths]), [self.key], self.order)
