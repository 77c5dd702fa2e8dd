"""Streaming jobs driven by the extract deliveries, one micro-batch per extract.

Each job replays a table's extracts into a feed folder in ascending extract time and
processes every delivery as it lands; the result is read from the job's sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloader.plans.extracts import inventory_unique
from starloader.sources.tables import read_table
from starloader.streaming.jobs import (
    PAYMENT_SCHEMA,
    RENTAL_SCHEMA,
    StreamJob,
    late_row_counts_stream,
    open_rentals,
    open_rentals_stream,
    rental_dedupe_append_stream,
    replay,
    revenue_by_store_day_stream,
)


def stream_revenue_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per store from payment deliveries, each payment counted once."""
    job = StreamJob(spark, "revenue", PAYMENT_SCHEMA)
    replay(job, read_table(spark, folder, "payment"), revenue_by_store_day_stream(job, read_table(spark, folder, "staff")))
    return spark.read.parquet(job.sink)


def stream_rental_dedupe_append(spark: SparkSession, folder: str) -> DataFrame:
    """Rental deliveries appended once per rental_id, from the first batch holding it."""
    job = StreamJob(spark, "rental-append", RENTAL_SCHEMA)
    replay(job, read_table(spark, folder, "rental"), rental_dedupe_append_stream(job))
    return spark.read.schema(RENTAL_SCHEMA).parquet(job.sink)


def stream_open_rentals_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of rentals still out per store from the stream of rental deliveries."""
    job = StreamJob(spark, "open-rentals", RENTAL_SCHEMA)
    replay(job, read_table(spark, folder, "rental"), open_rentals_stream(job))
    return open_rentals(spark, job.sink, inventory_unique(spark, folder, "store_id"))


def stream_late_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per micro-batch, and rows behind a 30-day event-time watermark of earlier batches."""
    job = StreamJob(spark, "late-rows", RENTAL_SCHEMA)
    replay(job, read_table(spark, folder, "rental"), late_row_counts_stream(job))
    return spark.read.parquet(job.sink).select("extract_ts", "row_count", "late_rows")
