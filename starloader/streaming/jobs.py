"""Structured Streaming jobs over deliveries of rental and payment rows.

Deliveries arrive as Parquet files in a feed folder. Each job is a file stream with a
checkpoint in shared storage; ``run_available`` processes whatever has arrived (one
``availableNow`` run) and stops, so a job can be stopped and restarted between any two
deliveries and resumes from its checkpoint. Sinks are written with ``foreachBatch`` in a
way that is idempotent per micro-batch, so a batch replayed after a failure writes nothing
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.operators.dedupe import keep_latest
from starloader.session import new_work_dir, ntz, ts_text
from starloader.sources.tables import batch_times, in_batch

RENTAL_SCHEMA = (
    "rental_id BIGINT, extract_ts TIMESTAMP_NTZ, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, "
    "customer_id BIGINT, return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ"
)
PAYMENT_SCHEMA = (
    "payment_id BIGINT, extract_ts TIMESTAMP_NTZ, customer_id BIGINT, staff_id BIGINT, rental_id BIGINT, "
    "amount DECIMAL(5,2), payment_date TIMESTAMP_NTZ, last_update TIMESTAMP_NTZ"
)


class StreamJob:
    """A file-stream job: feed folder, checkpoint and sink folders in shared storage."""

    def __init__(self, spark: SparkSession, name: str, schema: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_work_dir(spark, f"stream-{name}")
        self.feed = f"{self.root}/feed"
        self.checkpoint = f"{self.root}/checkpoint"
        self.sink = f"{self.root}/sink"
        self.schema = schema
        self.name = name

    def source(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.feed)

    def deliver(self, rows: DataFrame) -> None:
        """Land one delivery of rows in the feed folder."""
        rows.write.mode("append").parquet(self.feed)

    def run_available(self, build: Callable[[DataFrame], object]) -> None:
        """Process every delivery that has arrived, then stop (the checkpoint keeps the progress)."""
        writer = build(self.source())
        query = writer.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def replay(job: StreamJob, table: DataFrame, build: Callable[[DataFrame], object]) -> None:
    """Deliver a table's extracts one by one, in ascending extract time, one micro-batch each."""
    for ts in batch_times(table):
        job.deliver(in_batch(table, ts))
        job.run_available(build)


def revenue_by_store_day_stream(job: StreamJob, staff: DataFrame):
    """Daily revenue per store, each payment_id counted once however often it is delivered.

    Deduplication state holds one entry per payment id (use the RocksDB state store at
    scale); the aggregate is small (stores × days) and rewritten whole on every batch.
    """
    stores = F.broadcast(staff.select("staff_id", "store_id"))
    sink = job.sink

    def build(stream: DataFrame):
        once = stream.dropDuplicates(["payment_id"])
        totals = once.join(stores, "staff_id", "left").groupBy(
            "store_id", F.to_date("payment_date").alias("day")).agg(
            F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("revenue"))

        def write(batch: DataFrame, _batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(sink)

        return totals.writeStream.outputMode("complete").foreachBatch(write)

    return build


def rental_dedupe_append_stream(job: StreamJob):
    """Append each rental once, from the first micro-batch that holds it.

    Within a batch the row with the greatest last_update is taken; ids already in the sink
    are skipped, which also makes a replayed batch a no-op.
    """
    spark, sink = job.spark, job.sink

    def build(stream: DataFrame):
        def write(batch: DataFrame, _batch_id: int) -> None:
            rows = keep_latest(batch.where(F.col("rental_id").isNotNull()), ["rental_id"], ["last_update"])
            try:
                seen = spark.read.schema(RENTAL_SCHEMA).parquet(sink).select("rental_id")
                rows = rows.join(seen, "rental_id", "left_anti")
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
            rows.write.mode("append").parquet(sink)

        return stream.writeStream.foreachBatch(write)

    return build


def open_rentals_stream(job: StreamJob):
    """Per rental, the delivered row with the greatest last_update, kept as streaming state.

    The running aggregate is written per batch as the changed rentals; ``open_rentals``
    reads the latest row per rental back and counts the open ones per store.
    """
    sink = job.sink

    def build(stream: DataFrame):
        latest = stream.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
            F.max(F.struct("last_update", F.col("return_date").isNull().alias("open"), "inventory_id")).alias("row"))

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.select("rental_id", "row.*", F.lit(batch_id).alias("batch_id")).write.mode("overwrite").parquet(
                f"{sink}/batch_id={batch_id}")

        return latest.writeStream.outputMode("update").foreachBatch(write)

    return build


def open_rentals(spark: SparkSession, sink: str, inventory: DataFrame) -> DataFrame:
    """Open rentals per store from the per-rental updates written by ``open_rentals_stream``."""
    updates = spark.read.parquet(sink)
    current = updates.groupBy("rental_id").agg(F.max_by(F.struct("open", "inventory_id"), "batch_id").alias("s"))
    copies = inventory.select("inventory_id", "store_id")
    rows = current.where("s.open").select(F.col("s.inventory_id").alias("inventory_id")).join(copies, "inventory_id", "left")
    return rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("open_rentals"))


def late_row_counts_stream(job: StreamJob, delay_days: int = 30):
    """Per micro-batch: rows, and rows whose event time is behind the watermark of earlier batches.

    The watermark is the greatest rental_date seen before the batch minus ``delay_days``;
    it is carried between batches in a one-row table per batch in shared storage.
    """
    spark, sink = job.spark, job.sink
    marks = f"{job.root}/marks"

    def build(stream: DataFrame):
        def write(batch: DataFrame, batch_id: int) -> None:
            try:
                prev = spark.read.parquet(marks).where(F.col("batch_id") < batch_id).select(
                    F.max("max_event")).first()[0]
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
                prev = None
            watermark = F.lit(None).cast("timestamp_ntz") if prev is None else F.timestamp_add(
                "DAY", F.lit(-delay_days), ntz(ts_text(prev)))
            stats = batch.agg(
                F.min("extract_ts").alias("extract_ts"), F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col("rental_date") < watermark).alias("late_rows"),
                F.max("rental_date").alias("max_event"),
            ).withColumn("batch_id", F.lit(batch_id))
            stats.write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")
            stats.select("extract_ts", "row_count", "late_rows").write.mode("overwrite").parquet(
                f"{sink}/batch={batch_id}")

        return stream.writeStream.foreachBatch(write)

    return build
