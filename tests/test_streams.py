"""Streaming jobs: restarts and replayed batches write nothing twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloader.plans import history
from starloader.sources.tables import batch_times, in_batch, read_table
from starloader.streaming.jobs import RENTAL_SCHEMA, StreamJob, rental_dedupe_append_stream, replay


def test_rental_append_survives_a_restart_with_a_new_job_object(spark, tiny):
    rental = read_table(spark, tiny, "rental")
    times = batch_times(rental)
    job = StreamJob(spark, "restart-test", RENTAL_SCHEMA)
    for ts in times[:3]:
        job.deliver(in_batch(rental, ts))
        job.run_available(rental_dedupe_append_stream(job))
    # A new job object on the same folders resumes from the checkpoint.
    again = StreamJob(spark, "restart-test", RENTAL_SCHEMA, root=job.root)
    again.run_available(rental_dedupe_append_stream(again))
    for ts in times[3:]:
        again.deliver(in_batch(rental, ts))
        again.run_available(rental_dedupe_append_stream(again))
    out = spark.read.schema(RENTAL_SCHEMA).parquet(again.sink)
    assert out.count() == out.select("rental_id").distinct().count()
    assert out.count() == rental.where(F.col("rental_id").isNotNull()).select("rental_id").distinct().count()


def test_replayed_micro_batch_is_a_no_op(spark, tiny):
    rental = read_table(spark, tiny, "rental")
    job = StreamJob(spark, "replay-test", RENTAL_SCHEMA)
    replay(job, rental, rental_dedupe_append_stream(job))
    before = spark.read.schema(RENTAL_SCHEMA).parquet(job.sink).count()
    # Deliver the last extract again: every id is already in the sink.
    job.deliver(in_batch(rental, batch_times(rental)[-1]))
    job.run_available(rental_dedupe_append_stream(job))
    assert spark.read.schema(RENTAL_SCHEMA).parquet(job.sink).count() == before


def test_incremental_mark_resumes_from_the_stored_mark(spark, tiny):
    from starloader.session import new_work_dir

    marks = f"{new_work_dir(spark, 'marks-test')}/m"
    first = history.incremental_since_mark(spark, tiny, marks=marks).count()
    second = history.incremental_since_mark(spark, tiny, cutoff=None, marks=marks).count()
    assert first > 0 and second == 0
    everything = history.incremental_since_mark(spark, tiny, cutoff=None, marks=f"{marks}-none").count()
    assert everything == read_table(spark, tiny, "rental").count()


def test_upsert_with_small_blocks_gives_the_same_table(spark, tiny):
    a = history.upsert_latest_rentals(spark, tiny, block_size=50)
    b = history.upsert_latest_rentals(spark, tiny)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
