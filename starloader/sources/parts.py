"""Tables kept in parts, with a log that says which files each part now consists of.

Files are written first and count once the log names them. The log gets one small file for each change,
which appears in one step, so a reader sees all of a change or nothing, and a job that stops before it
leaves the table as it was. There may be one writer at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG = "change long, part string, path string, whole boolean"


class PartLog:
    """The log at a path of shared storage. Each entry adds files to a part or, if ``whole``, stands for all of it from then on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).json(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], LOG)

    def live(self) -> dict[str, list[str]]:
        """The paths that each part consists of, oldest first."""
        last_whole = F.max(F.when(F.col("whole"), F.col("change"))).over(Window.partitionBy("part"))
        rows = self._entries().withColumn("since", last_whole).where("since IS NULL OR change >= since")
        found: dict[str, list[str]] = {}
        for row in rows.orderBy("change", "path").collect():
            found.setdefault(row.part, []).append(row.path)
        return found

    def add(self, paths: dict[str, str], whole: bool) -> None:
        """Make one change: a path for each part that it concerns."""
        change = self._entries().select(F.coalesce(F.max("change"), F.lit(0)) + 1).first()[0]
        rows = [(change, part, path, whole) for part, path in paths.items()]
        if rows:
            self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").json(self.path)
