"""Graph jobs: households of customers sharing addresses, and film ranking by rental sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.operators.graph import bipartite_components, weighted_pagerank
from starloader.operators.ordering import previous_in_group
from starloader.plans.extracts import inventory_unique, rentals_latest
from starloader.sources.tables import read_table


def household_components(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped into households linked, directly or through others, by shared addresses."""
    links = read_table(spark, folder, "patron").select("customer_id", "address_id")
    comp = bipartite_components(links, "customer_id", "address_id")
    customers = read_table(spark, folder, "patron").where(F.col("customer_id").isNotNull()).select(
        "customer_id").distinct()
    labelled = customers.join(comp, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("household_id"))
    sizes = labelled.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return labelled.join(sizes, "household_id").select("customer_id", "household_id", "household_size")


def film_co_rental_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of films over the weighted graph of which film a customer rents next."""
    copies = inventory_unique(spark, folder, "film_id").select("inventory_id", "film_id")
    rentals = rentals_latest(spark, folder, "customer_id", "rental_date", "inventory_id").join(copies, "inventory_id").select(
        "rental_id", "customer_id", "rental_date", "film_id")
    seq = previous_in_group(rentals, "customer_id", ["rental_date", "rental_id"], ["film_id"], F.to_date("rental_date"))
    edges = seq.where(F.col("prev_film_id").isNotNull() & (F.col("prev_film_id") != F.col("film_id"))).groupBy(
        F.col("prev_film_id").alias("src"), F.col("film_id").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    nodes = rentals.select(F.col("film_id").alias("node")).distinct()
    ranks = weighted_pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("film_id"), F.col("rank").alias("pagerank"))
