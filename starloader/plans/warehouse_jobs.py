"""Warehouse jobs over a folder of source extracts: full loads, partial replays and checks."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.dates import month_start
from starloader.model import (
    DIM_CUSTOMER,
    DIM_FILM,
    FACT_PAYMENT_COLUMNS,
    FACT_RENTAL_COLUMNS,
    SOURCE_FILES,
    DimensionSpec,
)
from starloader.operators.dedupe import row_mark
from starloader.plans.warehouse import (
    ALL_TABLES,
    WAREHOUSE_TABLES,
    Warehouse,
    load_all,
    load_batch,
    source_batches,
)
from starloader.session import materialize, ts_text
from starloader.sources.tables import in_batch, read_table


def read_sources(spark: SparkSession, folder: str, tables: tuple[str, ...] = ALL_TABLES) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, SOURCE_FILES[t]) for t in tables}


def build_warehouse(spark: SparkSession, folder: str, tables: tuple[str, ...] = ALL_TABLES,
                    upto_last: bool = True) -> tuple[Warehouse, dict[str, DataFrame], list]:
    """Load every batch (or every batch but the last) of ``tables`` into a new warehouse."""
    sources = read_sources(spark, folder, tables)
    inventory = read_table(spark, folder, "inventory") if "rental" in tables else None
    times = source_batches(sources, tables)
    wh = Warehouse(spark).create()
    load_all(wh, sources, inventory, tables, times if upto_last else times[:-1])
    return wh, sources, times


def _stage_last(spark: SparkSession, folder: str, tables: tuple[str, ...], table: str) -> DataFrame:
    wh, sources, times = build_warehouse(spark, folder, tables, upto_last=False)
    last = times[-1]
    batch = {t: in_batch(sources[t], last).drop("extract_ts") for t in tables}
    inventory = read_table(spark, folder, "inventory") if "rental" in tables else None
    load_batch(wh, batch, ts_text(last), inventory, tables, stage_only=True)
    return wh.read("stage", f"{table}_stage")


def dim_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 customer dimension after loading every customer extract in order."""
    wh, _, _ = build_warehouse(spark, folder, ("customer",))
    return wh.read("dwh", "dim_customer")


def dim_film_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 film dimension after loading every film extract in order."""
    wh, _, _ = build_warehouse(spark, folder, ("film",))
    return wh.read("dwh", "dim_film")


def stage_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The latest customer extract keyed against the dimension built from earlier extracts."""
    return _stage_last(spark, folder, ("customer",), "customer")


def stage_film(spark: SparkSession, folder: str) -> DataFrame:
    """The latest film extract keyed against the dimension built from earlier extracts."""
    return _stage_last(spark, folder, ("film",), "film")


def stage_rental(spark: SparkSession, folder: str) -> DataFrame:
    """The latest rental batch keyed against the rental fact loaded from earlier batches."""
    return _stage_last(spark, folder, ("customer", "film", "rental"), "rental")


def stage_payment(spark: SparkSession, folder: str) -> DataFrame:
    """The latest payment batch keyed against the payment fact loaded from earlier batches."""
    return _stage_last(spark, folder, ALL_TABLES, "payment")


def fact_rental_append(spark: SparkSession, folder: str) -> DataFrame:
    """The rental fact after every batch has been appended."""
    wh, _, _ = build_warehouse(spark, folder, ("customer", "film", "rental"))
    return wh.read("dwh", "fact_rental").select(*FACT_RENTAL_COLUMNS)


def fact_payment_append(spark: SparkSession, folder: str) -> DataFrame:
    """The payment fact after every batch has been appended."""
    wh, _, _ = build_warehouse(spark, folder, ALL_TABLES)
    return wh.read("dwh", "fact_payment").select(*FACT_PAYMENT_COLUMNS)


def warehouse_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract end to end; report row and current-row counts per warehouse table."""
    wh, _, _ = build_warehouse(spark, folder, ALL_TABLES)
    return wh.counts()


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and payments that never reached their fact (their customer had no current row)."""
    wh, sources, _ = build_warehouse(spark, folder, ALL_TABLES)
    parts = []
    for table, nk, fact in (("rental", "rental_id", "fact_rental"), ("payment", "payment_id", "fact_payment")):
        src = sources[table].where(F.col(nk).isNotNull())
        per_id = src.groupBy(nk).agg(
            F.max(F.struct("last_update", "extract_ts", "customer_id")).getField("customer_id").alias("customer_id"),
            F.max("extract_ts").alias("last_extract_ts"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        missing = per_id.join(wh.read("dwh", fact).select(nk), nk, "left_anti")
        parts.append(missing.select(
            F.lit(table).alias("fact"), F.col(nk).alias("id"), "customer_id", "last_extract_ts", "deliveries",
        ))
    return parts[0].unionByName(parts[1])


def star_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue over the finished star by customer store, film rating and month."""
    wh, _, _ = build_warehouse(spark, folder, ALL_TABLES)
    return revenue_by_store_rating_month(
        wh.read("dwh", "fact_payment"), wh.read("dwh", "dim_customer"), wh.read("dwh", "dim_film"))


def revenue_by_store_rating_month(fact_payment: DataFrame, dim_customer: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Join a payment fact to its dimensions by surrogate key and total it per store, rating and month."""
    cust = dim_customer.select("customer_sk", "store_id")
    film = dim_film.select("film_sk", "rating")
    rows = fact_payment.join(cust, "customer_sk", "left").join(film, "film_sk", "left")
    return rows.groupBy("store_id", "rating", month_start(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(16,2)").alias("revenue"),
    )


def fact_key_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact key column: rows, NULL keys, and non-NULL keys matching no dimension row."""
    wh, _, _ = build_warehouse(spark, folder, ALL_TABLES)
    dims = {"customer_sk": wh.read("dwh", "dim_customer"), "film_sk": wh.read("dwh", "dim_film")}
    parts = []
    for fact in ("fact_rental", "fact_payment"):
        facts = wh.read("dwh", fact)
        for key in ("customer_sk", "film_sk"):
            keys = dims[key].select(F.col(key).alias("_k")).distinct()
            flagged = facts.select(key).join(keys, facts[key] == keys["_k"], "left")
            parts.append(flagged.agg(
                F.lit(fact).alias("fact"), F.lit(key).alias("key_column"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & F.col("_k").isNull()).alias("unresolved"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_checks(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Violation counts of the type-2 history rules for one dimension.

    Versions per member are bounded by the number of loads, so listing a member's later
    version starts next to each version stays small whatever the table size.
    """
    nk, sk = spec.nk, spec.sk
    dup = dim.groupBy(sk).count().where("count > 1").agg(F.count(F.lit(1)).alias("v"))
    per_member = dim.groupBy(nk).agg(F.count_if(F.col("is_current")).alias("cur"))
    no_cur = per_member.agg(F.count_if(F.col("cur") == 0).alias("v"))
    many = per_member.agg(F.count_if(F.col("cur") > 1).alias("v"))
    open_closed = dim.agg(F.count_if(
        (F.col("is_current") & F.col("end_date").isNotNull()) | (~F.col("is_current") & F.col("end_date").isNull())
    ).alias("v"))
    w = Window.partitionBy(nk).orderBy("start_date", sk).rowsBetween(1, Window.unboundedFollowing)
    later = dim.select(nk, "end_date", F.collect_list("start_date").over(w).alias("_later"))
    hits = F.size(F.filter("_later", lambda s: F.col("end_date").isNull() | (s < F.col("end_date"))))
    overlap = later.agg(F.coalesce(F.sum(hits), F.lit(0)).cast("bigint").alias("v"))
    starts = dim.select(F.col(nk).alias("_m"), F.col("start_date").alias("_s"))
    closed = dim.where(F.col("end_date").isNotNull())
    gap = closed.join(starts, (closed[nk] == starts["_m"]) & (closed["end_date"] == starts["_s"]), "left_anti").agg(
        F.count(F.lit(1)).alias("v"))
    checks = [("duplicate_sk", dup), ("no_current", no_cur), ("many_current", many),
              ("open_closed", open_closed), ("overlap", overlap), ("gap", gap)]
    out = None
    for name, df in checks:
        part = df.select(F.lit(spec.name).alias("dimension"), F.lit(name).alias("check_name"),
                         F.col("v").cast("bigint").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check both dimensions of a full load for unique keys, one open version, no overlap or gap."""
    wh, _, _ = build_warehouse(spark, folder, ("customer", "film"))
    return integrity_checks(wh.read("dwh", "dim_customer"), DIM_CUSTOMER).unionByName(
        integrity_checks(wh.read("dwh", "dim_film"), DIM_FILM))


def row_marks(rows: DataFrame) -> DataFrame:
    return rows.select(row_mark(rows.columns).alias("mark")).select("mark.*")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows two tables of ``row_marks`` have, and how many only the later or only the earlier one has; copies count."""
    both = before.withColumn("later", F.lit(0)).unionByName(after.withColumn("later", F.lit(1)))
    rows = both.groupBy("a", "b").agg(F.count_if(F.col("later") == 0).alias("old"), F.count_if(F.col("later") == 1).alias("new"))
    more = F.col("new") - F.col("old")
    counts = {"rows_before": F.col("old"), "rows_after": F.col("new"), "rows_added": F.greatest(more, F.lit(0)),
              "rows_removed": F.greatest(-more, F.lit(0))}
    return rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in counts.items()])


def warehouse_rerun_noop(spark: SparkSession, folder: str, rerun_ts: str = "2025-01-02 02:00:00") -> DataFrame:
    """Load everything, then load the last extract again later; count rows added and removed."""
    wh, sources, times = build_warehouse(spark, folder, ALL_TABLES)
    before = {t: materialize(row_marks(wh.read("dwh", t)), f"{t}-before") for t in WAREHOUSE_TABLES}
    batch = {t: in_batch(sources[t], times[-1]).drop("extract_ts") for t in ALL_TABLES}
    load_batch(wh, batch, rerun_ts, read_table(spark, folder, "inventory"))
    return reduce(DataFrame.unionByName, [
        row_changes(before[t], row_marks(wh.read("dwh", t))).select(F.lit(t).alias("table_name"), "*") for t in WAREHOUSE_TABLES])


class StopLoad(RuntimeError):
    """A load was made to stop."""


class StopAfter:
    """Stops a load after the ``nth`` write of ``table``, as if the process had ended there.

    Writes under way in other threads are cancelled, and none starts until ``resume``.
    """

    def __init__(self, spark: SparkSession, table: str, nth: int):
        self.context, self.tag = spark.sparkContext, f"load-{uuid.uuid4().hex}"
        self.table, self.left = table, nth
        self.stopped, self.lock = False, threading.Lock()

    @contextmanager
    def __call__(self, table: str) -> Iterator[None]:
        if self.stopped:
            raise StopLoad(f"{table} not written")
        self.context.addJobTag(self.tag)
        try:
            yield
        finally:
            self.context.removeJobTag(self.tag)
        if table == self.table:
            with self.lock:
                self.left -= 1
                self.stopped = self.left == 0
            if self.stopped:
                self.context.cancelJobsWithTag(self.tag)
                raise StopLoad(f"stopped after {table}")

    def resume(self) -> None:
        self.stopped = False


def load_with_restart(spark: SparkSession, folder: str, table: str, nth: int) -> Warehouse:
    """Load every batch, stop after the ``nth`` write of ``table``, restart that batch.

    The restart reruns the interrupted batch from its start with the same run_ts and then
    finishes the remaining batches. Raises if ``table`` is written less often than that.
    """
    sources = read_sources(spark, folder)
    inventory = read_table(spark, folder, "inventory")
    stop = StopAfter(spark, table, nth)
    wh = Warehouse(spark, around_write=stop).create()
    for ts in source_batches(sources, ALL_TABLES):
        batch = {t: in_batch(sources[t], ts).drop("extract_ts") for t in ALL_TABLES}
        try:
            load_batch(wh, batch, ts_text(ts), inventory)
        except Exception:
            if not stop.stopped:
                raise
            stop.resume()
            load_batch(wh, batch, ts_text(ts), inventory)
    if stop.left > 0:
        raise ValueError(f"{table} was written fewer than {nth} times")
    return wh


def warehouse_restart_resume(spark: SparkSession, folder: str, table: str = "fact_rental", nth: int = 3) -> DataFrame:
    """Counts of a load that stopped after one table write and restarted from that batch."""
    return load_with_restart(spark, folder, table, nth).counts()
