"""Jobs over the history of extracts: changes between snapshots, keys, arrivals and upserts."""

from __future__ import annotations

from datetime import datetime
from hashlib import md5

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.compare import changed_null_safe
from starloader.model import CUSTOMER_ATTRS, DIM_CUSTOMER, DIM_FILM, FILM_ATTRS, RAW_TYPES
from starloader.operators.dedupe import exact_duplicates, keep_latest, key_violations
from starloader.operators.keys import assign_sequence
from starloader.operators.latest_rows import LatestRows
from starloader.operators.scd2 import scd2_history
from starloader.plans.extracts import inventory_unique, rentals_latest, snapshot_rows
from starloader.session import materialize, new_work_dir, ntz, shared_dir, ts_text
from starloader.sources.tables import batch_times, in_batch, read_table


def _times_array(times: list[datetime]) -> Column:
    """The batch times (a short, sorted list) as an array literal."""
    return F.array(*[ntz(t.strftime("%Y-%m-%d %H:%M:%S.%f")) for t in times])


def _with_batch_index(df: DataFrame, times: list[datetime], col: str = "extract_ts") -> DataFrame:
    """Add ``_idx``, the 1-based position of ``col`` among the batch times."""
    return df.withColumn("_idx", F.array_position(_times_array(times), F.col(col)).cast("int"))


def customer_history(spark: SparkSession, folder: str, with_keys: bool = True) -> DataFrame:
    """The type-2 customer dimension built in one pass over all customer extracts."""
    snaps = snapshot_rows(read_table(spark, folder, "patron"), "customer_id")
    return scd2_history(snaps, DIM_CUSTOMER, with_keys=with_keys)


def film_history(spark: SparkSession, folder: str, with_keys: bool = True) -> DataFrame:
    """The type-2 film dimension built in one pass over all film extracts (prices widened)."""
    snaps = snapshot_rows(read_table(spark, folder, "film"), "film_id")
    snaps = snaps.withColumn("rental_rate", F.col("rental_rate").cast("decimal(5,2)")).withColumn(
        "replacement_cost", F.col("replacement_cost").cast("decimal(6,2)"))
    return scd2_history(snaps, DIM_FILM, with_keys=with_keys)


def film_price_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per day of each film in each period of unchanged rental rate.

    A film has at most one period for each extract. Rentals are counted per film and extract interval
    first, so a film that everyone rents is combined before it meets its periods.
    """
    by_start = Window.partitionBy("film_id").orderBy("start_date")
    versions = film_history(spark, folder, with_keys=False).select("film_id", "start_date", "end_date", "rental_rate")
    changed = F.lag("start_date").over(by_start).isNull() | ~F.col("rental_rate").eqNullSafe(F.lag("rental_rate").over(by_start))
    runs = versions.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(by_start))
    periods = runs.groupBy("film_id", "_run").agg(
        F.min("start_date").alias("period_start"), F.max_by("end_date", "start_date").alias("period_end"),
        F.first("rental_rate").alias("rental_rate"))
    previous = F.lag("rental_rate").over(Window.partitionBy("film_id").orderBy("_run"))
    periods = periods.withColumn("rate_change", (F.col("rental_rate") - previous).cast("decimal(6,2)"))

    # Periods start and end at extract times only.
    times = _times_array(batch_times(read_table(spark, folder, "film")))
    rentals = rentals_latest(spark, folder, "inventory_id", "rental_date")
    copies = inventory_unique(spark, folder, "film_id").select("inventory_id", F.col("film_id").alias("_film"))
    since = F.array_max(F.filter(times, lambda t: t <= F.col("rental_date")))
    counts = rentals.join(copies, "inventory_id").groupBy("_film", since.alias("_since")).agg(F.count(F.lit(1)).alias("_n"))
    within = (F.col("film_id") == F.col("_film")) & (F.col("_since") >= F.col("period_start")) & (
        F.col("period_end").isNull() | (F.col("_since") < F.col("period_end")))
    rented = periods.join(counts, within, "left").groupBy(
        "film_id", "period_start", "period_end", "rental_rate", "rate_change").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rentals"))
    end = F.coalesce("period_end", read_table(spark, folder, "rental").select(F.max("extract_ts")).scalar())
    days = F.timestamp_diff("MICROSECOND", F.col("period_start"), end) / F.lit(86_400_000_000)
    return rented.withColumn("rentals_per_day", F.when(days > 0, F.col("rentals") / days))


def film_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a film's rental rate against the latest earlier extract holding it."""
    snaps = snapshot_rows(read_table(spark, folder, "film"), "film_id").select("film_id", "extract_ts", "rental_rate")
    prev = F.lag("rental_rate").over(Window.partitionBy("film_id").orderBy("extract_ts"))
    rows = snaps.withColumn("old_rate", prev)
    return rows.where(F.col("old_rate").isNotNull() & ~F.col("old_rate").eqNullSafe(F.col("rental_rate"))).select(
        "film_id", "extract_ts", "old_rate", F.col("rental_rate").alias("new_rate"))


def customer_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers have 1, 2, ... versions in the customer dimension."""
    per = customer_history(spark, folder, with_keys=False).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"))
    return per.groupBy("versions").agg(F.count(F.lit(1)).alias("customers"))


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of every customer after all extracts are loaded."""
    dim = customer_history(spark, folder)
    return dim.where("is_current").select(*DIM_CUSTOMER.columns[:-2])


def rental_as_of_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental bound to the customer version valid at its rental time."""
    versions = customer_history(spark, folder, with_keys=False).select(
        F.col("customer_id").alias("_cid"), F.col("start_date").alias("version_start_date"), "end_date", "store_id")
    rentals = rentals_latest(spark, folder, "customer_id", "rental_date").select("rental_id", "customer_id", "rental_date")
    valid = (
        (rentals["customer_id"] == versions["_cid"])
        & (versions["version_start_date"] <= rentals["rental_date"])
        & (versions["end_date"].isNull() | (rentals["rental_date"] < versions["end_date"]))
    )
    return rentals.join(versions, valid, "left").select("rental_id", "customer_id", "version_start_date", "store_id")


def snapshot_diff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: customers new, returned, changed, unchanged and deleted against the previous one."""
    patron = read_table(spark, folder, "patron")
    times = batch_times(patron)
    snaps = _with_batch_index(snapshot_rows(patron, "customer_id"), times)
    w = Window.partitionBy("customer_id").orderBy("_idx")
    rows = snaps.select(
        "customer_id", "_idx", *CUSTOMER_ATTRS,
        F.lag(F.struct("_idx", *CUSTOMER_ATTRS)).over(w).alias("p"),
        F.lead("_idx").over(w).alias("_next"),
    )
    differs = F.lit(False)
    for c in CUSTOMER_ATTRS:
        differs = differs | ~F.col(c).eqNullSafe(F.col("p").getField(c))
    prev_idx = F.col("p").getField("_idx")
    arrivals = rows.groupBy("_idx").agg(
        F.count_if(F.col("p").isNull()).alias("new_customers"),
        F.count_if(prev_idx < F.col("_idx") - 1).alias("returned"),
        F.count_if((prev_idx == F.col("_idx") - 1) & differs).alias("changed"),
        F.count_if((prev_idx == F.col("_idx") - 1) & ~differs).alias("unchanged"),
    )
    deletions = rows.where(F.col("_next").isNull() | (F.col("_next") > F.col("_idx") + 1)).groupBy(
        (F.col("_idx") + 1).alias("_idx")).agg(F.count(F.lit(1)).alias("deleted"))
    extracts = spark.range(2, len(times) + 1).select(F.col("id").cast("int").alias("_idx"))
    out = extracts.join(arrivals, "_idx", "left").join(deletions, "_idx", "left")
    return out.select(
        F.element_at(_times_array(times), F.col("_idx")).alias("extract_ts"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("new_customers", "returned", "changed", "unchanged", "deleted")],
    )


def customer_change_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's kept row per extract (``cur``) next to its row in the extract just before (``prev``)."""
    patron = read_table(spark, folder, "patron")
    times = batch_times(patron)
    snaps = _with_batch_index(snapshot_rows(patron, "customer_id"), times).select(
        "customer_id", "extract_ts", "_idx", *CUSTOMER_ATTRS).alias("cur")
    prev = snaps.select(
        F.col("customer_id").alias("_pid"), (F.col("_idx") + 1).alias("_pidx"),
        F.col("extract_ts").alias("prev_extract_ts"), *CUSTOMER_ATTRS).alias("prev")
    return snaps.join(prev, (F.col("cur.customer_id") == F.col("prev._pid")) & (F.col("cur._idx") == F.col("prev._pidx")))


def customer_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose attributes changed since the immediately previous extract, strict and NULL-safe."""
    pairs = customer_change_pairs(spark, folder)
    strict = F.lit(False)
    for c in CUSTOMER_ATTRS:
        a, b = F.col(f"cur.{c}"), F.col(f"prev.{c}")
        strict = strict | (a.isNotNull() & b.isNotNull() & (a != b))
    return pairs.select(
        F.col("cur.customer_id").alias("customer_id"), F.col("cur.extract_ts").alias("extract_ts"),
        "prev_extract_ts", strict.alias("changed_strict"),
        changed_null_safe("cur", "prev", CUSTOMER_ATTRS).alias("changed_null_safe"),
    )


def customer_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract and tracked attribute: customers whose value changed (NULL-safe) since the previous extract.

    It explains where the customer dimension's new versions come from. Only customers
    present in both the extract and the one immediately before it are compared.
    """
    flags = customer_change_pairs(spark, folder)
    per = flags.groupBy("extract_ts").agg(*[
        F.count_if(~F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}"))).alias(c) for c in CUSTOMER_ATTRS
    ])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("changed"))
                                  for c in CUSTOMER_ATTRS]))
    return per.select("extract_ts", stacked.alias("_s")).select(
        "extract_ts", "_s.attribute", F.col("_s.changed").cast("bigint").alias("changed_customers"))


def surrogate_key_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence keys 1..N for customers, in order of first extract and then customer_id."""
    first = read_table(spark, folder, "patron").where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.min("extract_ts").alias("first_extract_ts"))
    keyed = assign_sequence(first, ["first_extract_ts", "customer_id"], "customer_key")
    return keyed.select("customer_id", "customer_key", "first_extract_ts")


def dedupe_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer: the latest delivered version, repeats and stale copies dropped."""
    return keep_latest(read_table(spark, folder, "patron"), ["customer_id"], ["extract_ts", "last_update"])


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows delivered more than once with every column equal, with their copy counts."""
    return exact_duplicates(read_table(spark, folder, "rental"))


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated values of each source table's declared key, per extract."""
    parts = []
    for table, key in (("patron", "customer_id"), ("film", "film_id"), ("rental", "rental_id"), ("payment", "payment_id")):
        v = key_violations(read_table(spark, folder, table), key, ["extract_ts"])
        parts.append(v.select(F.lit(table).alias("table_name"), "extract_ts", F.col(key).alias("key_value"),
                              "occurrences", "distinct_rows"))
    inv = key_violations(read_table(spark, folder, "inventory"), "inventory_id", [])
    parts.append(inv.select(F.lit("inventory").alias("table_name"), F.lit(None).cast("timestamp_ntz").alias("extract_ts"),
                            F.col("inventory_id").alias("key_value"), "occurrences", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: ids that first arrived in it, and how many of them came later than due."""
    parts = []
    for table, nk, event in (("rental", "rental_id", "rental_date"), ("payment", "payment_id", "payment_date")):
        src = read_table(spark, folder, table)
        times = batch_times(src)
        arr = _times_array(times)
        per = src.where(F.col(nk).isNotNull()).groupBy(nk).agg(
            F.min("extract_ts").alias("first_extract"), F.min(event).alias("_event"))
        due = F.element_at(F.filter(arr, lambda t: t > F.col("_event")), 1)
        counted = per.withColumn("_due", due).groupBy(F.col("first_extract").alias("extract_ts")).agg(
            F.count(F.lit(1)).alias("arrived"),
            F.count_if(F.col("_due").isNotNull() & (F.col("first_extract") > F.col("_due"))).alias("late"),
        )
        all_times = spark.range(1).select(F.explode(arr).alias("extract_ts"))
        full = all_times.join(counted, "extract_ts", "left")
        parts.append(full.select(
            F.lit(table).alias("table_name"), "extract_ts",
            F.coalesce("arrived", F.lit(0)).cast("bigint").alias("arrived"),
            F.coalesce("late", F.lit(0)).cast("bigint").alias("late")))
    return parts[0].unionByName(parts[1])


def changed_since(df: DataFrame, col: str, mark) -> DataFrame:
    """Rows whose ``col`` is strictly greater than the high-water ``mark`` (pushed into the scan); all rows if it is None."""
    return df if mark is None else df.where(F.col(col) > ntz(ts_text(mark)))


def incremental_since_mark(spark: SparkSession, folder: str, cutoff: str | None = "2024-07-01 02:00:00",
                           marks: str | None = None) -> DataFrame:
    """Rental rows changed since a high-water mark of last_update; records the next mark.

    With ``cutoff``, the mark is the greatest last_update of rows extracted at or before it.
    Without (``cutoff=None``), it is the latest one recorded, so a run goes on where the one before
    stopped. If there is no such mark, all rows are read. The next mark, the greatest last_update of
    all rows, is added to ``marks``, by default a fixed place for ``folder`` in shared storage.
    """
    rental = read_table(spark, folder, "rental")
    marks = marks or f"{shared_dir(spark)}/starloader/marks/{md5(folder.encode()).hexdigest()}/rental_last_update"
    if cutoff is not None:
        mark = rental.where(F.col("extract_ts") <= ntz(cutoff)).agg(F.max("last_update")).first()[0]
    else:
        try:
            mark = spark.read.parquet(marks).agg(F.max_by("mark", "recorded_at")).first()[0]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            mark = None
    rows = materialize(changed_since(rental, "last_update", mark), "incremental")
    next_mark = rental.select(F.max("last_update").alias("mark"), F.current_timestamp().alias("recorded_at"))
    next_mark.write.mode("append").parquet(marks)
    return rows.select("rental_id", "extract_ts", "rental_date", "inventory_id", "customer_id", "return_date",
                       "staff_id", "last_update")


def upsert_latest_rentals(spark: SparkSession, folder: str, location: str | None = None,
                          block_size: int = 1 << 22, fan_in: int = 4) -> DataFrame:
    """A rental table with no history, upserted batch by batch so late returns arrive.

    Each batch writes its own rows only; ``LatestRows`` says how they meet the others. With a
    ``location`` the table stays there, and a later run goes on with it.
    """
    rental = read_table(spark, folder, "rental").withColumnRenamed("extract_ts", "batch")
    columns = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]
    schema = ", ".join(f"{c} {RAW_TYPES['rental'][c]}" for c in columns)
    latest = LatestRows(spark, location or new_work_dir(spark, "rentals-upsert"), f"{schema}, batch timestamp_ntz",
                        "rental_id", ["last_update", "batch"], block_size, fan_in)
    for ts in batch_times(rental, "batch"):
        latest.add(in_batch(rental, ts, "batch").select(*columns, "batch"))
    latest.clean()
    return latest.rows().select(*columns)


def open_rentals_at_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals still out per store as known at each extract, from rows delivered by then."""
    rental = read_table(spark, folder, "rental").where(F.col("rental_id").isNotNull())
    times = batch_times(rental)
    arr = _times_array(times)
    per_batch = rental.groupBy("rental_id", "extract_ts").agg(
        F.max(F.struct("last_update", F.col("return_date").isNull().alias("open"), "inventory_id")).alias("_row"))
    w = Window.partitionBy("rental_id").orderBy("extract_ts")
    states = per_batch.select(
        "rental_id", "extract_ts",
        F.max("_row").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_state"),
        F.lead("extract_ts").over(w).alias("_next"),
    )
    valid = F.filter(arr, lambda t: (t >= F.col("extract_ts")) & (F.col("_next").isNull() | (t < F.col("_next"))))
    spread = states.where(F.col("_state").getField("open")).select(
        F.explode(valid).alias("at"), F.col("_state").getField("inventory_id").alias("inventory_id"))
    copies = inventory_unique(spark, folder, "store_id").select("inventory_id", "store_id")
    return spread.join(copies, "inventory_id", "left").groupBy(F.col("at").alias("extract_ts"), "store_id").agg(
        F.count(F.lit(1)).alias("open_rentals"))


def not_in(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Rows of ``left`` where ``col NOT IN (right.col)`` is true under SQL's three-valued logic.

    Spark plans ``NOT IN`` as a null-aware anti join that broadcasts the whole right side.
    Here the same answer comes from a scalar "right holds a NULL" check and a shuffled
    ``left_anti`` join, so the right side may be as large as the fact table: a NULL on the
    right blocks every row, and a NULL on the left is never kept.
    """
    blocked = right.select(F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0)) == 1).scalar()
    keys = right.select(col).where(F.col(col).isNotNull())
    return left.where(F.col(col).isNotNull() & ~blocked).join(keys, col, "left_anti")


def payment_not_in_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """Last-batch payment ids not delivered before, under SQL ``NOT IN`` (a NULL blocks everything)."""
    payment = read_table(spark, folder, "payment")
    last = payment.select(F.max("extract_ts")).scalar()
    left = payment.where(F.col("extract_ts") == last).select("payment_id").distinct()
    right = payment.where(F.col("extract_ts") < last).select("payment_id")
    return not_in(left, right, "payment_id")


def rental_single_film_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Every rental of the last batch paired with each version of one film from the film batch.

    The chosen film is the smallest film_id of the last film batch. Its versions number at
    most one per load, so they are broadcast to the rentals.
    """
    films = read_table(spark, folder, "film")
    rentals = read_table(spark, folder, "rental")
    last_film_batch = films.where(F.col("extract_ts") == films.select(F.max("extract_ts")).scalar())
    chosen = last_film_batch.select(F.min("film_id")).scalar()
    versions = film_history(spark, folder, with_keys=False).where(F.col("film_id") == chosen).select(
        "film_id", F.col("start_date").alias("film_start_date"))
    last = rentals.where(F.col("extract_ts") == rentals.select(F.max("extract_ts")).scalar())
    batch = keep_latest(last.where(F.col("rental_id").isNotNull()), ["rental_id"], ["last_update"]).select("rental_id")
    return batch.withColumn("film_id", chosen).join(F.broadcast(versions), "film_id").select(
        "rental_id", "film_id", "film_start_date")


__all__ = [
    "CUSTOMER_ATTRS", "FILM_ATTRS", "check_keys", "current_customers", "customer_change_flags",
    "customer_attribute_changes", "customer_history", "customer_version_counts", "dedupe_latest_customers", "exact_duplicate_rows",
    "film_history", "film_rate_history", "incremental_since_mark", "late_arriving_rows",
    "open_rentals_at_extract", "payment_not_in_blocked", "rental_as_of_customer_version",
    "rental_single_film_literal", "snapshot_diff_counts", "surrogate_key_sequence", "upsert_latest_rentals",
]
