"""Upkeep of a warehouse that already holds data: the next extract, repairs, erasure and an audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.functions.compare import changed_null_safe
from starloader.functions.dates import load_date
from starloader.model import CUSTOMER_PERSONAL, DIM_CUSTOMER, DIM_FILM, STAGES, DimensionSpec
from starloader.operators.dedupe import keep_latest
from starloader.operators.facts import lookup
from starloader.operators.keys import assign_keys, max_key
from starloader.operators.scd2 import current, scd2_history
from starloader.plans.warehouse import ALL_TABLES, WAREHOUSE_TABLES, Warehouse, load_all, load_batch, together
from starloader.plans.warehouse_jobs import build_warehouse, read_sources
from starloader.session import materialize, ntz, ts_text
from starloader.sources.tables import batch_times, in_batch, read_table

FACTS = {"fact_rental": "rental", "fact_payment": "payment"}
# The source columns that each fact must agree with.
AUDITED = {
    "fact_rental": ["customer_id", "inventory_id", "staff_id", "rental_date", "return_date"],
    "fact_payment": ["customer_id", "rental_id", "staff_id", "amount", "payment_date"],
}


def load_extract(wh: Warehouse, batch: dict[str, DataFrame], run_ts: str, inventory: DataFrame) -> DataFrame:
    """Load one extract into an existing warehouse and report what changed, a row for each table.

    Every distinct natural key of the extract is counted once: as added, as an orphan (a rental or
    payment that its fact still lacks, for want of its customer), or as unchanged.
    """
    before = {r.table_name: r.row_count for r in wh.counts().collect()}
    load_batch(wh, batch, run_ts, inventory)
    after = {r.table_name: r.row_count for r in wh.counts().collect()}
    rows = []
    for table in WAREHOUSE_TABLES:
        source = FACTS.get(table, table.removeprefix("dim_"))
        nk = STAGES[source].nk
        keys = wh.read("raw", source).select(nk).where(F.col(nk).isNotNull()).distinct()
        added, closed, orphans = after[table] - before[table], 0, 0
        if table in FACTS:
            orphans = keys.join(wh.facts_for(table, keys, nk).select(nk), nk, "left_anti").count()
        else:
            closed = wh.read("dwh", table).where(F.col("end_date") == ntz(run_ts)).count()
        rows.append((table, before[table], after[table], added, closed, keys.count() - added - orphans, orphans))
    report = wh.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, added long, "
                                            "closed long, unchanged long, orphans long")
    return report.select("table_name", load_date(ntz(run_ts)).alias("load_date"), *report.columns[1:])


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the newest extract into the warehouse of all earlier ones; report what changed."""
    stored, sources, times = build_warehouse(spark, folder, upto_last=False)
    wh = Warehouse(spark, stored.root, stored.name).create()
    batch = {t: in_batch(sources[t], times[-1]).drop("extract_ts") for t in ALL_TABLES}
    return load_extract(wh, batch, ts_text(times[-1]), read_table(spark, folder, "inventory"))


def newest_extract(source: DataFrame) -> DataFrame:
    """The rows of the greatest ``extract_ts``."""
    return source.where(F.col("extract_ts") == source.select(F.max("extract_ts")).scalar())


def erase_deleted(wh: Warehouse, present: DataFrame) -> DataFrame:
    """Erase the personal data of all customers not in ``present`` from every version in the dimension.

    Keys, dates and the other attributes stay, so facts and their revenue still resolve. Stored
    copies of earlier versions of the dimension are removed. Returns the dimension with ``erased``.
    """
    ids = present.select(F.col("customer_id").alias("_id")).distinct()

    def marked() -> DataFrame:
        dim = wh.read("dwh", "dim_customer")
        return dim.join(ids, dim.customer_id == ids["_id"], "left").withColumn("erased", F.col("_id").isNull()).drop("_id")

    wh.replace("dwh", "dim_customer", marked().withColumns({
        c: F.when(~F.col("erased"), F.col(c)) for c in CUSTOMER_PERSONAL}))
    wh.clean()
    return marked()


def customer_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after erasing the personal data of customers deleted at the source."""
    wh, sources, _ = build_warehouse(spark, folder, ("customer",))
    return erase_deleted(wh, newest_extract(sources["customer"]))


def work_in_extract(wh: Warehouse, spec: DimensionSpec, source: DataFrame, missed: str) -> None:
    """Work the extract of time ``missed`` into a dimension that already holds later ones.

    Only members whose missed row differs from the version of that time are worked out anew, from
    all their extracts. A version keeps its key if it starts where it did, or if its start moves
    back to the missed extract; others get new keys. A second call changes nothing.
    """
    nk, sk, at = spec.nk, spec.sk, ntz(missed)
    dim = wh.read("dwh", spec.name)
    snapshots = source.where(F.col(nk).isNotNull())
    rows = keep_latest(snapshots.where(F.col("extract_ts") == at), [nk], ["last_update"])
    then = dim.where((F.col("start_date") <= at) & (F.col("end_date").isNull() | (F.col("end_date") > at)))
    s, d = rows.alias("s"), then.alias("d")
    moved = materialize(s.join(d, F.col(f"s.{nk}") == F.col(f"d.{nk}"), "left").where(
        F.col(f"d.{nk}").isNull() | changed_null_safe("s", "d", spec.attrs)).select(f"s.{nk}"), "moved", wh.unused)

    theirs = keep_latest(snapshots.join(moved, nk, "left_semi"), [nk, "extract_ts"], ["last_update"])
    versions = scd2_history(theirs, spec, with_keys=False)
    old = dim.join(moved, nk, "left_semi").select(nk, "start_date", F.col(sk).alias("_key"))
    same = versions.join(old, [nk, "start_date"], "left")
    # An old start that is gone belongs to the one version that now starts at the missed extract.
    gone = old.join(versions.select(nk, "start_date"), [nk, "start_date"], "left_anti").select(
        nk, F.col("_key").alias("_moved"), at.alias("start_date"))
    keyed = materialize(same.join(gone, [nk, "start_date"], "left").withColumn(
        sk, F.coalesce("_key", "_moved")).drop("_key", "_moved"), "versions", wh.unused)
    fresh = keyed.where(F.col(sk).isNull()).drop(sk).withColumn("_version", F.struct(nk, "start_date"))
    minted = assign_keys(fresh, "_version", sk, start=wh.keys_for(spec.name)(fresh))
    wh.replace("dwh", spec.name, reduce(DataFrame.unionByName, [
        part.select(*spec.columns) for part in (dim.join(moved, nk, "left_anti"), keyed.where(F.col(sk).isNotNull()), minted)]))


def dim_customer_missed_extract(spark: SparkSession, folder: str, missed: str = "2024-01-01 02:00:00") -> DataFrame:
    """The customer dimension after a missed extract was worked into it behind later ones."""
    sources = read_sources(spark, folder, ("customer",))
    wh = Warehouse(spark).create()
    times = [t for t in batch_times(sources["customer"]) if t.strftime("%Y-%m-%d %H:%M:%S") != missed]
    load_all(wh, sources, None, ("customer",), sorted(times))
    last = max_key(wh.read("dwh", "dim_customer"), "customer_sk")
    known = spark.range(1).select(last.alias("last")).first().last
    work_in_extract(wh, DIM_CUSTOMER, sources["customer"], missed)
    wh.clean()
    return wh.read("dwh", "dim_customer").withColumn("known_before", F.col("customer_sk") <= known)


def backfill_orphans(wh: Warehouse, sources: dict[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """Append every rental and payment that its fact lacks, under placeholder customers where needed.

    A customer without a current version (also the NULL customer) gets one placeholder version with
    no attributes. The facts' ``load_datetime`` is the time of insertion. A second call appends
    nothing. Returns the appended facts.
    """
    todo = {}
    for fact, source in FACTS.items():
        nk = STAGES[source].nk
        # Only ids are compared with the fact; whole rows are then read for the few that it lacks.
        ids = sources[source].select(nk).where(F.col(nk).isNotNull()).join(wh.read("dwh", fact).select(nk), nk, "left_anti").distinct()
        rows = sources[source].join(materialize(ids, f"{source}-ids", wh.unused), nk, "left_semi")
        todo[fact] = materialize(keep_latest(rows, [nk], ["last_update", "extract_ts"]), f"{source}-absent", wh.unused)

    dim = wh.read("dwh", "dim_customer")
    wanted = reduce(DataFrame.unionByName, [rows.select("customer_id") for rows in todo.values()]).distinct().alias("w")
    known = current(dim).select("customer_id").alias("k")
    strangers = wanted.join(known, F.col("w.customer_id").eqNullSafe(F.col("k.customer_id")), "left_anti")
    placeholders = materialize(assign_keys(strangers, "customer_id", "customer_sk", start=wh.keys_for("dim_customer")(strangers)),
                               "placeholders", wh.unused)
    # Not the time of insertion, which would make the next extracts look older than the dimension.
    start = F.coalesce(dim.select(F.max("start_date")).scalar(), F.localtimestamp())
    wh.replace("dwh", "dim_customer", dim.unionByName(placeholders.withColumns(
        {"start_date": start, "is_current": F.lit(True)}), allowMissingColumns=True))

    customers = current(wh.read("dwh", "dim_customer")).select(F.col("customer_id").alias("_id"), "customer_sk")
    copies = keep_latest(inventory.select("inventory_id", "film_id", "last_update"), ["inventory_id"], ["last_update"])
    films = current(wh.read("dwh", "dim_film"))
    appended = []
    for fact, source in FACTS.items():
        nk, sk = STAGES[source].nk, f"{source}_sk"
        rows = todo[fact].join(customers, F.col("customer_id").eqNullSafe(F.col("_id")))
        if fact == "fact_rental":
            rows = lookup(rows, copies, "inventory_id", "film_id", alias="_film_id")
            rows = lookup(rows, films, "_film_id", "film_sk", table_key="film_id")
        else:
            rows = lookup(rows, wh.read("dwh", "fact_rental"), "rental_id", "film_sk")
        keyed = assign_keys(rows, nk, sk, start=wh.keys_for(fact)(rows))
        wh.append("dwh", fact, keyed.drop("extract_ts", "last_update", "_id"))
        amount = F.col("amount") if fact == "fact_payment" else F.lit(None)
        appended.append(wh.read("dwh", fact).join(todo[fact].select(nk, "customer_id"), nk).select(
            F.lit(source).alias("fact"), F.col(nk).alias("id"), "customer_id", "customer_sk", "film_sk",
            amount.cast("decimal(6,2)").alias("amount"), "load_datetime"))
    out = appended[0].unionByName(appended[1])
    out = out.join(placeholders.select("customer_sk", F.lit(True).alias("_new")), "customer_sk", "left")
    out = materialize(lookup(out, wh.read("dwh", "dim_film"), "film_sk", "film_id").select(
        "fact", "id", "customer_id", F.col("_new").isNotNull().alias("placeholder"), "film_id", "amount", "load_datetime"),
        "backfilled")
    wh.clean()
    return out


def fact_orphan_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and payments that never reached their fact, appended under placeholder customers."""
    wh, sources, _ = build_warehouse(spark, folder)
    return backfill_orphans(wh, sources, read_table(spark, folder, "inventory"))


def side_by_side(source: DataFrame, held: DataFrame, nk: str, columns: list[str], how: str) -> DataFrame:
    """Source rows as ``s`` joined by ``nk`` with the warehouse's as ``h``; the source's ``columns`` take the warehouse's types."""
    s = source.select(nk, *[F.col(c).cast(held.schema[c].dataType).alias(c) for c in columns]).alias("s")
    return s.join(held.alias("h"), F.col(f"s.{nk}") == F.col(f"h.{nk}"), how)


def differing(columns: list[str]) -> Column:
    """The names of the ``columns`` in which ``s`` and ``h`` differ, joined by commas (NULL equals only NULL)."""
    return F.concat_ws(",", *[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}")), F.lit(c)) for c in columns])


def compare_rows(source: DataFrame, held: DataFrame, table: str, nk: str, columns: list[str]) -> DataFrame:
    """Keys that only one side holds or whose ``columns`` differ (NULL equals only NULL)."""
    missing, extra = F.col(f"h.{nk}").isNull(), F.col(f"s.{nk}").isNull()
    both = side_by_side(source, held.select(nk, *columns), nk, columns, "full_outer")
    # Names are put together only for the few rows that disagree.
    return both.where(missing | extra | changed_null_safe("s", "h", columns)).select(
        F.lit(table).alias("table_name"), F.coalesce(f"s.{nk}", f"h.{nk}").alias("id"),
        F.when(missing, "missing").when(extra, "extra").otherwise("stale").alias("finding"),
        F.when(~missing & ~extra, differing(columns)).alias("differing"))


def audit_dimension(wh: Warehouse, spec: DimensionSpec, source: DataFrame) -> DataFrame:
    """The members whose current version disagrees with the newest extract."""
    rows = newest_extract(source).drop("extract_ts").where(F.col(spec.nk).isNotNull())
    return compare_rows(keep_latest(rows, [spec.nk], ["last_update"]), current(wh.read("dwh", spec.name)), spec.name, spec.nk, spec.attrs)


def fact_sides(wh: Warehouse, fact: str, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest source row of each natural key, and the fact's rows with the ``customer_id`` of their key."""
    nk = STAGES[FACTS[fact]].nk
    latest = keep_latest(source.where(F.col(nk).isNotNull()), [nk], ["last_update", "extract_ts"])
    return latest, lookup(wh.read("dwh", fact), wh.read("dwh", "dim_customer"), "customer_sk", "customer_id")


def audit(wh: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Every customer, film, rental and payment that the warehouse lacks, has too many or holds out of date."""
    parts = [audit_dimension(wh, spec, sources[spec.stage.table]) for spec in (DIM_CUSTOMER, DIM_FILM)]
    parts += [compare_rows(*fact_sides(wh, fact, sources[source]), fact, STAGES[source].nk, AUDITED[fact]) for fact, source in FACTS.items()]
    return reduce(DataFrame.unionByName, parts)


def warehouse_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where the loaded warehouse and its source disagree."""
    wh, sources, _ = build_warehouse(spark, folder)
    return audit(wh, sources)


def stale_facts(wh: Warehouse, fact: str, source: DataFrame) -> DataFrame:
    """The fact's rows that are out of date: the source's values, the names of those ``differing``, and the fact's own keys and load time."""
    nk, columns = STAGES[FACTS[fact]].nk, AUDITED[fact]
    both = side_by_side(*fact_sides(wh, fact, source), nk, columns, "inner").where(changed_null_safe("s", "h", columns))
    own = [f"{FACTS[fact]}_sk", "customer_sk", "film_sk", "load_datetime"]
    return both.select("s.*", *[f"h.{c}" for c in own], differing(columns).alias("differing"))


def repair_fact(wh: Warehouse, fact: str, stale: DataFrame, inventory: DataFrame) -> DataFrame:
    """Give the fact's ``stale`` rows, as ``stale_facts`` finds them, the source's values; returns the corrected rows.

    Their own key and load time stay. The customer or film key is looked up anew only if what it depends on
    has changed. Rows whose new customer has no current version are left as they are.
    """
    rows = lookup(stale, current(wh.read("dwh", "dim_customer")), "customer_id", "customer_sk", alias="_customer_sk")
    if fact == "fact_rental":
        film_from = "inventory_id"
        copies = keep_latest(inventory.select("inventory_id", "film_id", "last_update"), ["inventory_id"], ["last_update"])
        rows = lookup(rows, copies, "inventory_id", "film_id", alias="_film_id")
        rows = lookup(rows, current(wh.read("dwh", "dim_film")), "_film_id", "film_sk", alias="_film_sk", table_key="film_id")
    else:
        film_from = "rental_id"
        rows = lookup(rows, wh.facts_for("fact_rental", stale, "rental_id"), "rental_id", "film_sk", alias="_film_sk")

    def differs(column: str) -> Column:
        return F.array_contains(F.split("differing", ","), column)

    corrected = materialize(rows.where(~differs("customer_id") | F.col("_customer_sk").isNotNull()).withColumns({
        "customer_sk": F.when(differs("customer_id"), F.col("_customer_sk")).otherwise(F.col("customer_sk")),
        "film_sk": F.when(differs(film_from), F.col("_film_sk")).otherwise(F.col("film_sk"))}), f"{fact}-corrected", wh.unused)
    wh.correct(fact, corrected)
    return corrected


def close_deleted(wh: Warehouse, spec: DimensionSpec, extra: DataFrame, end: Column) -> None:
    """Close the current version of the members whose ``id`` is in ``extra``."""
    if extra.isEmpty():
        return
    dim = wh.read("dwh", spec.name)
    gone = extra.select(F.col("id").alias("_id"))
    marked = dim.join(gone, dim[spec.nk] == gone["_id"], "left").withColumn("_closes", F.col("_id").isNotNull() & F.col("is_current"))
    wh.replace("dwh", spec.name, marked.withColumns({
        "end_date": F.when(F.col("_closes"), end).otherwise(F.col("end_date")), "is_current": F.col("is_current") & ~F.col("_closes")}))


def repair(wh: Warehouse, sources: dict[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """Correct stored facts that are out of date against their source, and close versions of deleted members.

    Returns a row for each changed row, with its values after the repair. A second call changes nothing.
    """
    # Each comparison reads its tables once, and what it finds carries all that the repair needs of them.
    *stale, gone_customers, gone_films = together(
        *[lambda f=fact, t=source: materialize(stale_facts(wh, f, sources[t]), f"{f}-stale", wh.unused) for fact, source in FACTS.items()],
        *[lambda d=spec: materialize(audit_dimension(wh, d, sources[d.stage.table]).where("finding = 'extra'"), f"{d.name}-extra", wh.unused)
          for spec in (DIM_CUSTOMER, DIM_FILM)])
    shape = ("table_name string, id long, differing string, customer_id long, film_id long, return_date timestamp_ntz, "
             "amount decimal(6,2), end_date timestamp_ntz")
    changed = [wh.spark.createDataFrame([], shape)]
    for (fact, source), found in zip(FACTS.items(), stale):
        rows = repair_fact(wh, fact, found, inventory).drop("customer_id", "film_id")
        rows = lookup(rows, wh.read("dwh", "dim_customer"), "customer_sk", "customer_id")
        rows = lookup(rows, wh.read("dwh", "dim_film"), "film_sk", "film_id")
        value = "return_date" if fact == "fact_rental" else "amount"
        changed.append(rows.select(F.lit(fact).alias("table_name"), F.col(STAGES[source].nk).alias("id"), "differing", "customer_id",
                                   "film_id", F.col(value).cast(changed[0].schema[value].dataType).alias(value)))
    report = materialize(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changed), "corrected", wh.unused)
    for spec, extra in ((DIM_CUSTOMER, gone_customers), (DIM_FILM, gone_films)):
        end = sources[spec.stage.table].select(F.max("extract_ts")).scalar()
        close_deleted(wh, spec, extra, end)
        report = report.unionByName(extra.select("table_name", "id", end.alias("end_date")), allowMissingColumns=True)
    report = materialize(report, "repaired")
    wh.clean()
    return report


def warehouse_source_repair(spark: SparkSession, folder: str) -> DataFrame:
    """What a repair of the loaded warehouse against its source changed."""
    wh, sources, _ = build_warehouse(spark, folder)
    return repair(wh, sources, read_table(spark, folder, "inventory"))
