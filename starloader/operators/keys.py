"""Surrogate keys that behave like a database sequence, without a single-task window.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id()`` leaves
gaps that depend on partitioning. ``assign_sequence`` instead range-partitions the rows on
the ordering columns and writes each row with its range number to shared storage (range
bounds are sampled, so they must be pinned before counting), counts rows per range,
turns the counts into offsets (one row per range, so a tiny broadcast), and numbers rows
within each range. The result equals ``start + row_number() OVER (ORDER BY ...)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.session import materialize


def assign_sequence(
    df: DataFrame, order: list[str], name: str, start: int = 0, partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... in ascending ``order`` (which must be a total order)."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()), "sequence",
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    seq = (F.lit(int(start)) + F.col("_offset") + F.row_number().over(within)).cast("bigint")
    out = ranged.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, seq.alias(name))


def assign_keys(
    df: DataFrame, key: str, name: str, start: Column | int = 0, buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1 ... ``start`` + n: distinct, dense, in no promised order.

    Rows are spread over hash buckets of ``key`` (a pure function of the data, so a
    recomputed task draws the same keys); each bucket is numbered on its own and offset
    by the sizes of the buckets before it. Nothing is sampled or materialized, so this
    stays inside the query plan. ``key`` must be unique in ``df``.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    start_col = F.lit(start) if isinstance(start, int) else start
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(key)
    seq = (start_col + F.col("_offset") + F.row_number().over(within)).cast("bigint")
    out = tagged.join(F.broadcast(offsets), "_bucket")
    return out.select(*df.columns, seq.alias(name))


def max_key(df: DataFrame, key: str) -> Column:
    """The maximum of a key column (0 for an empty table), as a scalar subquery column."""
    return df.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


class KeyLeases:
    """Hands out ranges of keys, none of them twice, even if a job stops before it has used its range.

    Each range leaves an empty file at ``path`` in shared storage, named for its last key. Such a file appears in one
    step, and no table has to be searched for its greatest key. A sequence may have one user at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.files = self.folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.child = lambda last: spark._jvm.org.apache.hadoop.fs.Path(self.folder, str(last))

    def take(self, count: int, used: Callable[[], int]) -> int:
        """Reserve ``count`` keys and return the one before them. ``used`` finds the last key in use before the first range."""
        taken = self.files.listStatus(self.folder) if self.files.exists(self.folder) else []
        last = max((int(f.getPath().getName()) for f in taken), default=None)
        last = used() if last is None else last
        if count and not self.files.createNewFile(self.child(last + count)):
            raise RuntimeError(f"another job takes keys at {self.folder}")
        return last


def number_stored(table: DataFrame, name: str, last: int) -> DataFrame:
    """Add ``name`` = ``last`` + 1 ... ``last`` + n to the rows of ``table``, which must read stored files as they are.

    A row's number is its place in its file plus the rows of the files before it. So it never changes, and no row is
    shuffled or written for it.
    """
    placed = table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + last + 1).alias("_first"))
    return placed.join(F.broadcast(offsets), "_file").select(*table.columns, (F.col("_first") + F.col("_row")).alias(name))


def reuse_or_mint(rows: DataFrame, known: DataFrame, nk: str, known_key: str, name: str, new_key: str) -> DataFrame:
    """Key ``rows``: reuse ``known``'s key for a known ``nk``, else take the unused key in the row's own column ``new_key``.

    ``known`` must hold at most one row per ``nk`` (e.g. the current dimension versions, or a fact table).
    """
    k = known.select(F.col(nk).alias("_nk"), F.col(known_key).alias("_key"))
    return rows.join(k, rows[nk] == k["_nk"], "left").withColumn(name, F.coalesce("_key", new_key)).drop("_nk", "_key", new_key)
