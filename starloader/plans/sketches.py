"""Approximate answers with bounded memory: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.plans.extracts import inventory_unique, payments_distinct, rentals_latest
from starloader.sources.tables import read_table

QUANTILE_ACCURACY = 10_000


def approx_distinct_renters_per_film(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct renters per film (relative standard deviation ``rsd``)."""
    copies = inventory_unique(spark, folder, "film_id").select("inventory_id", "film_id")
    rows = rentals_latest(spark, folder, "customer_id", "inventory_id").join(copies, "inventory_id")
    # A film's rentals meet in one task, so a task holds the sketches of its own films only, and none is shuffled. The number
    # of tasks is given, as Spark would merge tasks by the size of their rows, which are far smaller than the sketches.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select("film_id", "customer_id").repartition(tasks, "film_id")
    return rows.groupBy("film_id").agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("renters_estimate"))


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile payment per store from a quantile sketch.

    ``percentile_approx`` returns values present in the data with a rank error of at most
    n / ``QUANTILE_ACCURACY``.
    """
    staff = F.broadcast(read_table(spark, folder, "staff").select("staff_id", "store_id"))
    rows = payments_distinct(spark, folder, "staff_id", "amount").join(staff, "staff_id", "left")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
    return per.select("store_id", "payments", *[
        F.col("_q")[i].cast("decimal(5,2)").alias(name) for i, name in enumerate(("q50", "q90", "q99"))])


def approx_heavy_hitter_customers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Customers behind at least ``share`` of all payments.

    A frequent-items pass (bounded memory, no false negatives above half the share) names
    at most 2 / ``share`` candidates; only those are then counted.
    """
    payments = payments_distinct(spark, folder, "customer_id").select("customer_id")
    candidates = payments.stat.freqItems(["customer_id"], share / 2).select(
        F.explode("customer_id_freqItems").alias("customer_id"))
    total = payments.select(F.count(F.lit(1))).scalar()
    counts = payments.join(F.broadcast(candidates), "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("est_payments"))
    return counts.where(F.col("est_payments") >= F.lit(share) * total)
