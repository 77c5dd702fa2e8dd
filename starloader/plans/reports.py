"""Reports over the source extracts: revenue, rentals, customers, films and inventory.

Each job takes a Spark session and the folder holding the extract tables, and returns a
DataFrame; nothing is collected. Rentals count once per rental_id (the row with the
greatest last_update) and payments once per payment_id, whatever the re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.dates import age_years, date_from_key, date_key, month_start
from starloader.operators.dedupe import keep_latest
from starloader.operators.ordering import previous_in_group
from starloader.operators.quantiles import exact_quantiles
from starloader.plans.extracts import (
    customers_latest,
    films_latest,
    inventory_unique,
    payments_distinct,
    rentals_latest,
)
from starloader.session import ntz
from starloader.sources.tables import read_table

# The span of rental activity the reports cover, and the end of the data.
SPAN_START = "2023-01-01"
SPAN_END = "2024-12-31"
DATA_END = "2025-01-01 00:00:00"
SPAN_DAYS = 731


def _seconds(start, end):
    return F.timestamp_diff("SECOND", start, end)


def _top_with_ties(df: DataFrame, value: str, k: int, rank_name: str) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly greater ``value``) is at most ``k``.

    The k-th largest value is found with a distributed top-k (each partition keeps k
    rows), so only rows at or above it are ranked; ties at the boundary are all kept.
    """
    cutoff = df.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    candidates = df.where(F.col(value) >= cutoff)
    ranked = candidates.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(value).desc())))
    return ranked.where(F.col(rank_name) <= k)


def store_daily_rolling_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per store and day, with a trailing seven-day total; every store and day present."""
    rentals = rentals_latest(spark, folder, "inventory_id", "rental_date").select("inventory_id", "rental_date")
    copies = inventory_unique(spark, folder, "store_id").select("inventory_id", "store_id")
    daily = rentals.join(copies, "inventory_id").groupBy(
        "store_id", F.to_date("rental_date").alias("day")).agg(F.count(F.lit(1)).alias("rentals"))
    calendar = read_table(spark, folder, "store").select(
        "store_id",
        F.explode(F.sequence(F.to_date(F.lit(SPAN_START)), F.to_date(F.lit(SPAN_END)))).alias("day"),
    )
    full = calendar.join(daily, ["store_id", "day"], "left").fillna(0, ["rentals"])
    week = Window.partitionBy("store_id").orderBy("day").rowsBetween(-6, 0)
    return full.select(
        "store_id", "day", F.col("rentals").cast("bigint").alias("rentals"),
        F.sum("rentals").over(week).cast("bigint").alias("rentals_7d"),
    )


def customer_churn_flags(spark: SparkSession, folder: str, as_of: str = DATA_END, days: int = 90) -> DataFrame:
    """Customers with no rental in the last ``days`` days before ``as_of``."""
    end = ntz(as_of)
    start = F.timestamp_add("DAY", F.lit(-days), end)
    customers = read_table(spark, folder, "patron").select("customer_id").distinct()
    per = rentals_latest(spark, folder, "customer_id", "rental_date").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.max("rental_date").alias("last_rental"),
        F.count_if((F.col("rental_date") >= start) & (F.col("rental_date") < end)).alias("_recent"),
    )
    out = customers.join(per, "customer_id", "left")
    return out.select(
        "customer_id", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"), "last_rental",
        (F.coalesce("_recent", F.lit(0)) == 0).alias("churned"),
    )


def customer_rental_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental with its customer's previous rental and the seconds since it.

    A window over one customer would put a hot customer in one task, so the previous
    rental is found per customer and day, then carried across days.
    """
    rentals = rentals_latest(spark, folder, "customer_id", "rental_date").select("rental_id", "customer_id", "rental_date")
    prev = previous_in_group(
        rentals, "customer_id", ["rental_date", "rental_id"], ["rental_id", "rental_date"],
        F.to_date("rental_date"),
    )
    return prev.select(
        "rental_id", "customer_id", "prev_rental_id",
        _seconds(F.col("prev_rental_date"), F.col("rental_date")).cast("bigint").alias("gap_seconds"),
    )


def store_rental_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental with the previous rental at the same store and the seconds since it.

    The store comes from the rented copy. A store holds far more rentals than a customer,
    so the window runs per store and hour, and each hour's first rental takes the last
    rental of the store's previous busy hour.
    """
    rentals = rentals_latest(spark, folder, "inventory_id", "rental_date").select(
        "rental_id", "inventory_id", "rental_date")
    copies = inventory_unique(spark, folder, "store_id").select("inventory_id", "store_id")
    at_store = rentals.join(copies, "inventory_id").select("rental_id", "store_id", "rental_date")
    prev = previous_in_group(
        at_store, "store_id", ["rental_date", "rental_id"], ["rental_id", "rental_date"],
        F.date_trunc("hour", "rental_date"),
    )
    return prev.select(
        "rental_id", "store_id", "prev_rental_id",
        _seconds(F.col("prev_rental_date"), F.col("rental_date")).cast("bigint").alias("gap_seconds"),
    )


def staff_monthly_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, takings and refunds per staff member and month."""
    staff = F.broadcast(read_table(spark, folder, "staff").select("staff_id", "first_name", "last_name"))
    per = payments_distinct(spark, folder, "staff_id", "payment_date", "amount").groupBy(
        "staff_id", month_start(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(15,2)").alias("takings"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )
    return per.join(staff, "staff_id", "left").select(
        "staff_id", "month", "first_name", "last_name", "payments", "takings", "refunds")


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per join-month cohort and activity month, with cohort sizes."""
    customers = customers_latest(spark, folder, "create_date").select(
        "customer_id", month_start(F.col("create_date")).alias("cohort_month"))
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = rentals_latest(spark, folder, "customer_id", "rental_date").select(
        "customer_id", month_start(F.col("rental_date")).alias("activity_month")).distinct()
    per = active.join(customers, "customer_id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", "active_customers", "cohort_size")


def shared_email_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses held by two or more customers, ignoring case and surrounding white space."""
    norm = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    emails = customers_latest(spark, folder, "email").select("customer_id", norm.alias("email_norm")).where(
        F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
    per = emails.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return per.where(F.col("customers") > 1)


def payment_amount_outliers(spark: SparkSession, folder: str, sigmas: float = 3.0) -> DataFrame:
    """Refunds, and payments more than ``sigmas`` population standard deviations above the mean."""
    payments = payments_distinct(spark, folder, "customer_id", "amount")
    mean = payments.select(F.avg(F.col("amount").cast("double"))).scalar()
    sd = payments.select(F.stddev_pop(F.col("amount").cast("double"))).scalar()
    reason = F.when(F.col("amount") < 0, F.lit("negative")).when(
        F.col("amount").cast("double") > mean + F.lit(sigmas) * sd, F.lit("high"))
    return payments.select("payment_id", "customer_id", "amount", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def clean_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The latest film catalogue with NULL descriptions dropped and other gaps filled."""
    films = read_table(spark, folder, "film")
    latest = films.where(F.col("extract_ts") == films.select(F.max("extract_ts")).scalar())
    rows = keep_latest(latest, ["film_id"], ["last_update"]).drop("extract_ts")
    return fill_missing(rows.na.drop(subset=["description"]), {
        "rating": F.lit("NR"), "special_features": F.lit(""), "length": F.lit(0).cast("bigint"),
        "original_language_id": F.col("language_id"),
    })


def fill_missing(df: DataFrame, fills: dict) -> DataFrame:
    """Replace NULLs column by column with a constant or another column's value."""
    return df.select(*[
        F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c) for c in df.columns
    ])


def payment_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """INT yyyyMMdd date keys of payment dates, and the dates parsed back from them."""
    keys = payments_distinct(spark, folder, "payment_date").select("payment_id", date_key(F.col("payment_date")).alias("date_key"))
    return keys.select("payment_id", "date_key", date_from_key(F.col("date_key")).alias("payment_day"))


def customer_tenure_years(spark: SparkSession, folder: str, as_of: str = DATA_END) -> DataFrame:
    """Whole years of membership since create_date, as of ``as_of``."""
    return customers_latest(spark, folder, "create_date").select(
        "customer_id", "create_date", age_years(F.col("create_date"), ntz(as_of)).alias("tenure_years"))


def top_films_by_rentals(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rented films, ties at the boundary kept."""
    copies = inventory_unique(spark, folder, "film_id").select("inventory_id", "film_id")
    counts = rentals_latest(spark, folder, "inventory_id").join(copies, "inventory_id").groupBy("film_id").agg(
        F.count(F.lit(1)).alias("rentals"))
    top = _top_with_ties(counts, "rentals", k, "film_rank")
    titles = films_latest(spark, folder, "title").select("film_id", "title")
    return top.join(titles, "film_id", "left").select(
        "film_id", "title", "rentals", F.col("film_rank").cast("int").alias("film_rank"))


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the greatest net payments, ties kept."""
    per = payments_distinct(spark, folder, "customer_id", "amount").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("revenue"))
    top = _top_with_ties(per, "revenue", k, "customer_rank")
    return top.select("customer_id", "payments", "revenue", F.col("customer_rank").cast("int").alias("customer_rank"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: payments, revenue, rentals paid for, first and last payment."""
    return payments_distinct(spark, folder, "customer_id", "amount", "rental_id", "payment_date").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(15,2)").alias("revenue"),
        F.count_distinct("rental_id").alias("rentals_paid"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def late_returns(spark: SparkSession, folder: str, as_of: str = DATA_END) -> DataFrame:
    """Rentals returned after their due date, or still out past it at ``as_of``."""
    end = ntz(as_of)
    copies = inventory_unique(spark, folder, "film_id").select("inventory_id", "film_id")
    films = films_latest(spark, folder, "rental_duration").select("film_id", "rental_duration")
    rows = rentals_latest(spark, folder, "customer_id", "inventory_id", "rental_date", "return_date").join(copies, "inventory_id").join(films, "film_id").where(
        F.col("rental_duration").isNotNull())
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    rows = rows.withColumn("due_date", due)
    late = (F.col("return_date") > F.col("due_date")) | (F.col("return_date").isNull() & (F.col("due_date") < end))
    until = F.coalesce(F.col("return_date"), end)
    return rows.where(late).select(
        "rental_id", "customer_id", "film_id", "due_date", "return_date",
        F.floor(_seconds(F.col("due_date"), until) / 86400).cast("int").alias("days_late"),
        F.col("return_date").isNotNull().alias("returned"),
    )


def rental_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th percentile and maximum rental hours per film rating."""
    copies = inventory_unique(spark, folder, "film_id").select("inventory_id", "film_id")
    films = films_latest(spark, folder, "rating").select("film_id", "rating")
    rows = rentals_latest(spark, folder, "inventory_id", "rental_date", "return_date").where(F.col("return_date").isNotNull())
    rows = rows.join(copies, "inventory_id", "left").join(films, "film_id", "left").select(
        "rating", (_seconds(F.col("rental_date"), F.col("return_date")) / 3600.0).alias("hours"))
    q = exact_quantiles(rows, "rating", "hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    top = rows.groupBy("rating").agg(F.max("hours").alias("max_hours")).withColumnRenamed("rating", "_r")
    out = q.join(top, q["rating"].eqNullSafe(top["_r"]))
    return out.select("rating", F.col("n").alias("returned_rentals"), "p50_hours", "p90_hours", "max_hours")


def payment_rental_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Which rentals were paid and how much, and which payments name unknown rentals."""
    rentals = read_table(spark, folder, "rental").where(F.col("rental_id").isNotNull()).select(
        "rental_id").distinct().withColumn("_known", F.lit(True))
    paid = payments_distinct(spark, folder, "rental_id", "amount").where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount"))
    both = rentals.join(paid, "rental_id", "full_outer")
    status = F.when(F.col("_known").isNull(), F.lit("payment_without_rental")).when(
        F.col("payments").isNull(), F.lit("unpaid")).otherwise(F.lit("paid"))
    return both.select(
        "rental_id", status.alias("status"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid_amount", F.lit(0)).cast("decimal(15,2)").alias("paid_amount"),
    )


def inventory_utilization(spark: SparkSession, folder: str, span_days: int = SPAN_DAYS) -> DataFrame:
    """Rentals per inventory copy and the share of the span it spent rented out."""
    per = rentals_latest(spark, folder, "inventory_id", "rental_date", "return_date").groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum(F.when(F.col("return_date").isNotNull(),
                     _seconds(F.col("rental_date"), F.col("return_date")) / 86400.0)).alias("days_out"),
    )
    copies = inventory_unique(spark, folder, "film_id", "store_id").select("inventory_id", "film_id", "store_id")
    out = copies.join(per, "inventory_id", "left")
    days = F.coalesce("days_out", F.lit(0.0)).cast("double")
    return out.select(
        "inventory_id", "film_id", "store_id", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        days.alias("days_out"), (days / F.lit(float(span_days))).alias("utilization"),
    )


def revenue_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, payments and paying customers per store (of the staff member) and month."""
    staff = F.broadcast(read_table(spark, folder, "staff").select("staff_id", "store_id"))
    rows = payments_distinct(spark, folder, "staff_id", "customer_id", "payment_date", "amount").join(
        staff, "staff_id", "left")
    return rows.groupBy("store_id", month_start(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(15,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def payment_films(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct payment carried through its rental and inventory copy to a film id."""
    rentals = rentals_latest(spark, folder, "inventory_id").select("rental_id", "inventory_id")
    copies = inventory_unique(spark, folder, "film_id").select("inventory_id", "film_id")
    return payments_distinct(spark, folder, "rental_id", "payment_date", "amount").join(rentals, "rental_id", "left").join(copies, "inventory_id", "left")


def revenue_by_rating_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per film rating and month, through each payment's rental and inventory copy."""
    films = films_latest(spark, folder, "rating").select("film_id", "rating")
    rows = payment_films(spark, folder).join(films, "film_id", "left")
    return rows.groupBy("rating", month_start(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("revenue"))


def payment_film_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment's rental, inventory copy and film, NULL wherever a hop misses."""
    known = read_table(spark, folder, "film").select("film_id").distinct().withColumn("_found", F.lit(True))
    rows = payment_films(spark, folder).join(known, "film_id", "left")
    return rows.select(
        "payment_id", "rental_id", "inventory_id", "film_id",
        F.coalesce("_found", F.lit(False)).alias("film_found"))


def rental_film_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental resolved to its film through the inventory copy it was rented from."""
    copies = inventory_unique(spark, folder, "film_id").select("inventory_id", "film_id")
    films = films_latest(spark, folder, "title", "rating").select("film_id", "title", "rating", F.lit(True).alias("_found"))
    rows = rentals_latest(spark, folder, "inventory_id").select("rental_id", "inventory_id").join(
        copies, "inventory_id", "left").join(films, "film_id", "left")
    return rows.select(
        "rental_id", "inventory_id", "film_id", "title", "rating",
        F.coalesce("_found", F.lit(False)).alias("found"))


def film_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how long every copy of a film in a store was out at once, up to the latest extract.

    A rental that was never returned ends with the next one of its copy. Each rental adds the time that
    earlier ones of the copy leave uncovered, so a running total of a film's changes counts its copies out.
    """
    now = read_table(spark, folder, "rental").select(F.max("extract_ts")).scalar()
    rentals = rentals_latest(spark, folder, "inventory_id", "rental_date", "return_date").where(F.col("rental_date") < now)
    started = F.timestamp_diff("MICROSECOND", ntz(SPAN_START), F.col("rental_date"))
    copy, forever = Window.partitionBy("inventory_id"), ntz("9999-12-31")
    following = F.min("rental_date").over(copy.orderBy(F.col("_started").desc()).rangeBetween(Window.unboundedPreceding, -1))
    ended = F.coalesce("return_date", following, forever)
    spans = rentals.withColumn("_started", started).withColumn("_end", F.when(ended > now, forever).otherwise(ended))
    covered = F.max("_end").over(copy.orderBy("rental_date", "_end").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_start", F.greatest("rental_date", covered)).where(F.col("_start") < F.col("_end"))

    copies = inventory_unique(spark, folder, "film_id", "store_id").select("inventory_id", "film_id", "store_id")
    shelf = ["film_id", "store_id"]
    changes = spans.join(copies, "inventory_id").select(*shelf, F.inline(F.array(
        F.struct(F.col("_start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("_end").alias("at"), F.lit(-1).alias("change")))))
    in_order = Window.partitionBy(*shelf).orderBy("at")
    levels = changes.groupBy(*shelf, "at").agg(F.sum("change").alias("change")).where("change <> 0").select(
        *shelf, "at", F.sum("change").over(in_order).alias("out"), F.lead("at").over(in_order).alias("until"))
    owned = copies.groupBy(*shelf).agg(F.count(F.lit(1)).alias("copies"))
    empty = levels.join(owned, shelf).where(F.col("out") == F.col("copies")).groupBy(*shelf).agg(
        F.count(F.lit(1)).alias("stockouts"),
        F.sum(F.timestamp_diff("MICROSECOND", F.col("at"), F.least("until", now))).alias("_time"),
        F.max(F.when(F.col("until") == forever, F.col("at"))).alias("out_since"))
    return owned.join(empty, shelf, "left").select(
        *shelf, "copies", F.coalesce("stockouts", F.lit(0)).cast("bigint").alias("stockouts"),
        (F.coalesce("_time", F.lit(0)) / F.lit(86_400_000_000.0)).alias("days_out"), "out_since")
