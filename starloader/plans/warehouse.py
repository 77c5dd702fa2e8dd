"""The warehouse load: raw → stage → two type-2 dimensions → two insert-only facts.

Tables live in three catalog databases (raw, stage, dwh) whose data sit below one root
folder in shared storage. A replaced table is written to a fresh folder and the table is
pointed at it with ``ALTER TABLE … SET LOCATION``, so a job can read a table's previous
state while writing its next one. When a batch has loaded, the replaced versions and the
intermediate copies are removed. Facts are appended by column name, so a column left out takes
its default.

Every write goes through ``Warehouse.replace`` or ``Warehouse.append``; a batch can be
rerun from its start after a failure at any write and reaches the same state, because
dimensions only change when attributes differ and facts only take unseen natural keys.

Writes that do not depend on each other (the four raw tables, the four stage tables, the
two dimensions) are submitted as concurrent Spark jobs from a small driver thread pool,
so small tables do not leave the cluster idle between jobs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.model import (
    DIM_CUSTOMER,
    DIM_FILM,
    FACT_PAYMENT_COLUMNS,
    FACT_RENTAL_COLUMNS,
    RAW_COLUMNS,
    STAGES,
    WAREHOUSE_DDL,
    DimensionSpec,
    StageSpec,
    raw_ddl,
    stage_ddl,
)
from starloader.operators.dedupe import keep_latest
from starloader.operators.facts import lookup, orphaned, unseen
from starloader.operators.keys import KeyLeases, number_stored, reuse_or_mint
from starloader.operators.scd2 import check_run_ts, current, scd2_merge
from starloader.session import new_work_dir, remove_folder, ts_text
from starloader.sources.tables import batch_times, in_batch

Result = TypeVar("Result")
ALL_TABLES = ("customer", "film", "rental", "payment")
# Facts are partitioned by blocks of their natural key (ids rise with time), so a batch's
# lookups read only the blocks it touches.
FACT_KEYS = {"fact_rental": "rental_id", "fact_payment": "payment_id"}
BLOCK_SIZE = 1 << 22
MOST_RANGES = 64  # a longer list of key ranges would cost more than it saves
SURROGATE_KEYS = {"dim_customer": "customer_sk", "dim_film": "film_sk", "fact_rental": "rental_sk", "fact_payment": "payment_sk"}
WAREHOUSE_TABLES = ("dim_customer", "dim_film", "fact_rental", "fact_payment")
ORPHAN_DDL = "fact STRING, id BIGINT, customer_id BIGINT, run_ts TIMESTAMP_NTZ"


def together(*steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps as concurrent Spark jobs and return their results; wait for all, then raise the first error."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]


class Warehouse:
    """Catalog tables of one warehouse, rooted at a folder in shared storage.

    Every table write of a load runs inside ``around_write(table)``, a context manager.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None,
                 around_write: Callable[[str], AbstractContextManager] = nullcontext, block_size: int = BLOCK_SIZE):
        self.spark = spark
        self.block_size = block_size
        self.root = root or new_work_dir(spark, "warehouse")
        self.name = name or f"wh_{uuid.uuid4().hex[:10]}"
        self.around_write = around_write
        self.ddl: dict[str, str] = {}
        self.live: dict[str, str] = {}  # the folder of each table's contents, where this object wrote them
        self.unused: list[str] = []  # folders this object made that no table needs

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.name}_{layer}.{table}"

    def _fresh_location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}"

    def create(self) -> Warehouse:
        """Create the three layers and all tables if absent (existing data is kept)."""
        tables = {("raw", t): raw_ddl(t) for t in ALL_TABLES}
        tables.update({("stage", f"{t}_stage"): stage_ddl(t) for t in ALL_TABLES})
        tables.update({("stage", f"{t}_orphans"): ORPHAN_DDL for t in ("rental", "payment")})
        tables.update({("dwh", t): WAREHOUSE_DDL[t] + (", nk_block BIGINT" if t in FACT_KEYS else "")
                       for t in WAREHOUSE_TABLES})
        for layer in ("raw", "stage", "dwh"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name}_{layer} LOCATION '{self.root}/{layer}'")
        def make(layer: str, table: str, ddl: str) -> None:
            name = self.table_name(layer, table)
            if not self.spark.catalog.tableExists(name):
                location = self._fresh_location(layer, table)
                self.spark.createDataFrame([], ddl).write.parquet(location)
                parts = " PARTITIONED BY (nk_block)" if table in FACT_KEYS else ""
                columns = ddl.replace("load_datetime TIMESTAMP_NTZ", "load_datetime TIMESTAMP_NTZ DEFAULT localtimestamp()")
                self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{location}'")
                self.live[name] = location

        for (layer, table), ddl in tables.items():
            self.ddl[self.table_name(layer, table)] = ddl
        together(*[lambda a=layer, b=table, c=ddl: make(a, b, c) for (layer, table), ddl in tables.items()])
        return self

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    def _fields(self, name: str) -> list[tuple[str, str]]:
        parts = [f.strip().split(" ", 1) for f in re.split(r",(?![^()]*\))", self.ddl[name])]
        return [(p[0], p[1]) for p in parts]

    def _columns(self, name: str) -> list[str]:
        return [c for c, _ in self._fields(name)]

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` in the table's column order and types; columns it lacks become typed NULLs."""
        have = set(df.columns)
        return df.select(*[
            (F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in self._fields(name)])

    def replace(self, layer: str, table: str, df: DataFrame) -> None:
        """Write ``df`` as the table's new contents. The old contents stay readable until ``clean``."""
        name = self.table_name(layer, table)
        location = self._fresh_location(layer, table)
        with self.around_write(table):
            self.unused.append(location)
            self.conform(name, df).write.parquet(location)
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.unused.remove(location)
            if name in self.live:
                self.unused.append(self.live[name])
            self.live[name] = location
            self.spark.catalog.refreshTable(name)

    def clean(self) -> None:
        """Remove replaced table versions, unfinished writes and intermediate copies.

        Only folders that this object made are removed. DataFrames that still read an earlier
        version of a table fail afterwards.
        """
        while self.unused:
            remove_folder(self.spark, self.unused.pop())

    def keys_for(self, table: str) -> Callable[[DataFrame], int]:
        """A function that reserves a new surrogate key of ``table`` for each row it gets, and returns the key before them.

        Keys that a stopped load reserved stay unused. Only the first load ever looks for the greatest key in the table.
        """
        greatest = F.coalesce(F.max(SURROGATE_KEYS[table]), F.lit(0))
        leases = KeyLeases(self.spark, f"{self.root}/keys/{table}")
        return lambda rows: leases.take(rows.count(), lambda: self.read("dwh", table).select(greatest).first()[0])

    def block(self, nk) -> Column:
        """The partition block of a fact's natural key."""
        return F.floor(F.col(nk) / F.lit(self.block_size)).cast("bigint")

    def facts_for(self, table: str, rows: DataFrame, nk: str) -> DataFrame:
        """The fact rows that ``rows[nk]`` may occur in; every one with such a key is kept.

        Only the key blocks that occur are read, and of each only the files and row groups with keys between the
        least and the greatest one wanted, which the scan can tell as facts are stored in order of their keys.
        """
        key = F.col(FACT_KEYS[table])
        wanted = rows.where(F.col(nk).isNotNull()).groupBy(self.block(nk).alias("block")).agg(
            F.min(nk).alias("least"), F.max(nk).alias("most")).collect()
        fact = self.read("dwh", table).where(F.col("nk_block").isin([r.block for r in wanted]))
        if 0 < len(wanted) <= MOST_RANGES:
            fact = fact.where(reduce(Column.__or__, [key.between(r.least, r.most) for r in wanted]))
        return fact

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Add ``df`` to the table; columns that it lacks take their defaults."""
        name = self.table_name(layer, table)
        if table in FACT_KEYS:
            # Rows of a block meet in a few tasks of bounded size, so a batch adds few files to each block.
            df = df.withColumn("nk_block", self.block(FACT_KEYS[table])).hint("rebalance", "nk_block").sortWithinPartitions(
                "nk_block", FACT_KEYS[table])
        fields = [(c, t) for c, t in self._fields(name) if c in df.columns]
        names = ", ".join(c for c, _ in fields)
        rows = df.select(*[F.col(c).cast(t).alias(c) for c, t in fields])
        with self.around_write(table):
            self.spark.sql(f"INSERT INTO {name} ({names}) SELECT {names} FROM {{rows}}", rows=rows)
            self.spark.catalog.refreshTable(name)

    def correct(self, table: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of the fact's rows with the same natural keys, rewriting only the blocks of these keys.

        The new blocks are first written in full to a staging folder inside the table's, while the old ones are read.
        """
        key, name = FACT_KEYS[table], self.table_name("dwh", table)
        rows = self.conform(name, rows.withColumn("nk_block", self.block(key)))
        touched = [r.nk_block for r in rows.select("nk_block").distinct().collect()]
        if not touched:
            return
        others = self.read("dwh", table).where(F.col("nk_block").isin(touched)).join(rows.select(key), key, "left_anti")
        blocks = self.conform(name, others).unionByName(rows)
        location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
        with self.around_write(table):
            # Written by path, as an insert into the table would replace the other blocks too.
            blocks.hint("rebalance", "nk_block").sortWithinPartitions("nk_block", key).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("nk_block").parquet(location)
            self.spark.catalog.refreshTable(name)

    def counts(self) -> DataFrame:
        """row_count and current_rows (is_current for dimensions) of the four warehouse tables."""
        parts = []
        for t in WAREHOUSE_TABLES:
            df = self.read("dwh", t)
            cur = F.col("is_current") if t.startswith("dim_") else F.lit(True)
            parts.append(df.agg(
                F.lit(t).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(cur).alias("current_rows"),
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def stage_rows(raw: DataFrame, spec: StageSpec, known: DataFrame, known_key: str, last: int) -> DataFrame:
    """Key one stored raw batch: one row per natural key, NULL keys rejected, keys reused or minted after ``last``.

    The kept row has the greatest last_update, then the greatest other columns (NULL
    lowest). The stage never fills last_update.
    """
    numbered = number_stored(raw, "_new_key", last).where(F.col(spec.nk).isNotNull())
    rows = keep_latest(numbered, [spec.nk], ["last_update"])
    typed = rows.select(*[
        F.lit(None).cast("timestamp_ntz").alias(c) if c == "last_update"
        else (F.col(c).cast(spec.widen[c]).alias(c) if c in spec.widen else F.col(c))
        for c in spec.columns
    ], "_new_key")
    keyed = reuse_or_mint(typed, known, spec.nk, known_key, spec.stage_sk, "_new_key")
    return keyed.select(*spec.stage_columns)


def _check_inputs(batch: dict[str, DataFrame], tables: tuple[str, ...], inventory: DataFrame | None) -> None:
    for t in tables:
        df = batch.get(t)
        if df is None:
            raise ValueError(f"missing input table {t}")
        missing = [c for c in RAW_COLUMNS[t] if c not in df.columns]
        if missing:
            raise ValueError(f"input table {t} lacks columns {missing}")
    if "rental" in tables and inventory is None:
        raise ValueError("missing input table inventory")


def stage_dimension(wh: Warehouse, spec: DimensionSpec) -> None:
    dim = wh.read("dwh", spec.name)
    raw = wh.read("raw", spec.stage.table)
    staged = stage_rows(raw, spec.stage, current(dim), spec.sk, wh.keys_for(spec.name)(raw))
    wh.replace("stage", f"{spec.stage.table}_stage", staged)


def stage_fact(wh: Warehouse, table: str, fact: str, fact_key: str) -> int:
    """Key a raw batch of facts; returns the last key given out before. Rows that the fact lacks have later ones."""
    spec = STAGES[table]
    raw = wh.read("raw", table)
    last = wh.keys_for(fact)(raw)
    known = wh.facts_for(fact, raw, spec.nk)
    staged = stage_rows(raw, spec, known, fact_key, last)
    wh.replace("stage", f"{table}_stage", staged)
    return last


def load_dimension(wh: Warehouse, spec: DimensionSpec, run_ts: str) -> None:
    dim = wh.read("dwh", spec.name)
    staged = wh.read("stage", f"{spec.stage.table}_stage")
    numbered = number_stored(staged, "_new_key", wh.keys_for(spec.name)(staged))
    wh.replace("dwh", spec.name, scd2_merge(dim, numbered, spec, run_ts, "_new_key"))


def load_fact_rental(wh: Warehouse, inventory: DataFrame, run_ts: str, last: int) -> None:
    """Append unseen rentals (staged with keys after ``last``) with the current customer and film keys; set orphans aside."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    todo = unseen(wh.read("stage", "rental_stage"), "stage_rental_sk", last)
    customers = current(wh.read("dwh", "dim_customer"))
    rows = lookup(todo, customers, "customer_id", "customer_sk", how="inner")
    orphans = orphaned(todo, customers, "customer_id")
    copies = keep_latest(inventory.select("inventory_id", "film_id", "last_update"), ["inventory_id"], ["last_update"])
    copies = lookup(copies, current(wh.read("dwh", "dim_film")), "film_id", "film_sk")  # there are far fewer copies than rentals
    rows = lookup(rows, copies, "inventory_id", "film_sk")
    out = rows.select(
        F.col("stage_rental_sk").alias("rental_sk"), "rental_id", "customer_sk", "film_sk",
        "inventory_id", "staff_id", "rental_date", "return_date", ts.alias("load_datetime"),
    )
    together(
        lambda: wh.replace("stage", "rental_orphans", orphans.select(
            F.lit("rental").alias("fact"), F.col("rental_id").alias("id"), "customer_id", ts.alias("run_ts"))),
        lambda: wh.append("dwh", "fact_rental", out.select(*FACT_RENTAL_COLUMNS)),
    )


def load_fact_payment(wh: Warehouse, run_ts: str, last: int) -> None:
    """Append unseen payments (staged with keys after ``last``): customer key from the payment, film key from its loaded rental."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    todo = unseen(wh.read("stage", "payment_stage"), "stage_payment_sk", last)
    customers = current(wh.read("dwh", "dim_customer"))
    rows = lookup(todo, customers, "customer_id", "customer_sk", how="inner")
    orphans = orphaned(todo, customers, "customer_id")
    rows = lookup(rows, wh.facts_for("fact_rental", todo, "rental_id"), "rental_id", "film_sk")
    out = rows.select(
        F.col("stage_payment_sk").alias("payment_sk"), "payment_id", "customer_sk", "film_sk",
        "rental_id", "staff_id", "amount", "payment_date", ts.alias("load_datetime"),
    )
    together(
        lambda: wh.replace("stage", "payment_orphans", orphans.select(
            F.lit("payment").alias("fact"), F.col("payment_id").alias("id"), "customer_id", ts.alias("run_ts"))),
        lambda: wh.append("dwh", "fact_payment", out.select(*FACT_PAYMENT_COLUMNS)),
    )


def load_batch(
    wh: Warehouse, batch: dict[str, DataFrame], run_ts: str, inventory: DataFrame | None = None,
    tables: tuple[str, ...] = ALL_TABLES, stage_only: bool = False,
) -> None:
    """Load one batch of source rows (RAW columns) at ``run_ts`` through every layer.

    Inputs are checked first, and a ``run_ts`` earlier than a dimension's latest version
    start is refused, so a bad call stops before any table is touched. With
    ``stage_only`` the batch stops after the stage tables are written.
    """
    _check_inputs(batch, tables, inventory)
    dims = [spec for spec in (DIM_CUSTOMER, DIM_FILM) if spec.stage.table in tables]
    together(*[lambda spec=spec: check_run_ts(wh.read("dwh", spec.name), run_ts) for spec in dims])
    together(*[lambda t=t: wh.replace("raw", t, batch[t].select(*RAW_COLUMNS[t])) for t in tables])
    facts = [t for t in ("rental", "payment") if t in tables]
    staged = together(*[lambda t=t: stage_fact(wh, t, f"fact_{t}", f"{t}_sk") for t in facts],
                      *[lambda spec=spec: stage_dimension(wh, spec) for spec in dims])
    last = dict(zip(facts, staged))
    if stage_only:
        wh.clean()
        return
    together(*[lambda spec=spec: load_dimension(wh, spec, run_ts) for spec in dims])
    if "rental" in tables:
        load_fact_rental(wh, inventory, run_ts, last["rental"])
    if "payment" in tables:
        load_fact_payment(wh, run_ts, last["payment"])
    wh.clean()


def source_batches(sources: dict[str, DataFrame], tables: tuple[str, ...]) -> list[datetime]:
    """Every extract time found in any of the loaded source tables, ascending."""
    times: set[datetime] = set()
    for t in tables:
        times.update(batch_times(sources[t]))
    return sorted(times)


def load_all(
    wh: Warehouse, sources: dict[str, DataFrame], inventory: DataFrame | None,
    tables: tuple[str, ...] = ALL_TABLES, times: list[datetime] | None = None,
) -> Warehouse:
    """Load every batch in ascending extract time, each at run_ts = its extract time."""
    for ts in times if times is not None else source_batches(sources, tables):
        batch = {t: in_batch(sources[t], ts).drop("extract_ts") for t in tables}
        load_batch(wh, batch, ts_text(ts), inventory, tables)
    return wh
