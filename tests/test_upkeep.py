"""Upkeep jobs on the small tables: what they promise, and that a second run changes nothing."""

from __future__ import annotations

import glob

import pandas as pd

from starloader.model import CUSTOMER_PERSONAL, DIM_CUSTOMER
from starloader.plans import upkeep, warehouse_jobs
from starloader.sources.tables import read_table

from conftest import duck
from frames import assert_same_rows


def test_working_in_an_extract_twice_changes_nothing(spark):
    # Made-up customers: one changed and changed back, one changed early, one seen early, one unchanged.
    seen = {1: "aba", 2: "abb", 3: " cc", 4: "ddd", 5: "ef ", 6: " g "}
    rows = [(k, name, f"2024-01-0{day}") for k, names in seen.items() for day, name in enumerate(names, 1) if name != " "]
    source = spark.createDataFrame(rows, "customer_id long, first_name string, day string").selectExpr(
        "customer_id", "1L store_id", "first_name", "'x' last_name", "string(null) email", "1L address_id", "true active",
        "timestamp_ntz'2020-01-01' create_date", "timestamp_ntz'2020-01-01' last_update", "cast(day as timestamp_ntz) extract_ts")
    wh = upkeep.Warehouse(spark).create()
    upkeep.load_all(wh, {"customer": source.where("day(extract_ts) != 2")}, None, ("customer",))
    key = {(r.customer_id, r.start_date.day): r.customer_sk for r in wh.read("dwh", "dim_customer").collect()}
    assert sorted(key) == [(1, 1), (2, 1), (2, 3), (3, 3), (4, 1), (5, 1)]
    results = []
    for _ in range(2):
        upkeep.work_in_extract(wh, DIM_CUSTOMER, source, "2024-01-02")
        results.append({(r.customer_id, r.start_date.day): (r.customer_sk, r.first_name, r.end_date and r.end_date.day)
                        for r in wh.read("dwh", "dim_customer").collect()})
    assert results[0] == results[1]
    new = results[0]
    assert {k: v[1:] for k, v in new.items()} == {
        (1, 1): ("a", 2), (1, 2): ("b", 3), (1, 3): ("a", None), (2, 1): ("a", 2), (2, 2): ("b", None), (3, 2): ("c", None),
        (4, 1): ("d", None), (5, 1): ("e", 2), (5, 2): ("f", None), (6, 2): ("g", None)}
    assert [new[k][0] for k in [(1, 1), (2, 1), (2, 2), (3, 2), (4, 1), (5, 1)]] == [key[k] for k in sorted(key)]
    assert min(new[k][0] for k in [(1, 2), (1, 3), (5, 2), (6, 2)]) > max(key.values())


def test_erasure_leaves_no_stored_copy(spark, tiny):
    wh, sources, _ = warehouse_jobs.build_warehouse(spark, tiny, ("customer",))
    before = wh.read("dwh", "dim_customer").toPandas()
    present = upkeep.newest_extract(sources["customer"])
    got = upkeep.erase_deleted(wh, present).toPandas()
    ids = {r.customer_id for r in present.collect()}
    assert (got.erased == ~got.customer_id.isin(ids)).all() and 0 < got.erased.sum() < len(got)
    assert got.loc[got.erased, CUSTOMER_PERSONAL].isna().all(axis=None)
    kept = [c for c in before.columns if c not in CUSTOMER_PERSONAL]
    assert_same_rows(got[kept], before[kept])
    assert_same_rows(got.loc[~got.erased, list(before.columns)], before[before.customer_id.isin(ids)])
    for path in glob.glob(f"{wh.root}/**/*.parquet", recursive=True):
        rows = pd.read_parquet(path)
        if "first_name" in rows:
            assert rows.loc[~rows.customer_id.isin(ids), "first_name"].isna().all()


def test_incremental_load_backfill_and_audit(spark, tiny):
    stored, sources, times = warehouse_jobs.build_warehouse(spark, tiny, upto_last=False)
    wh = upkeep.Warehouse(spark, stored.root, stored.name).create()
    batch = {t: upkeep.in_batch(sources[t], times[-1]).drop("extract_ts") for t in upkeep.ALL_TABLES}
    inventory = read_table(spark, tiny, "inventory")
    for r in upkeep.load_extract(wh, batch, upkeep.ts_text(times[-1]), inventory).collect():
        source = upkeep.FACTS.get(r.table_name, r.table_name.removeprefix("dim_"))
        nk = upkeep.STAGES[source].nk
        assert r.rows_after == r.rows_before + r.added == wh.read("dwh", r.table_name).count()
        assert r.added + r.unchanged + r.orphans == batch[source].where(f"{nk} IS NOT NULL").select(nk).distinct().count()
        assert r.load_date == times[-1].replace(hour=0, minute=0, second=0, microsecond=0) and r.unchanged >= 0

    missing = {(r.table_name, r.id) for r in upkeep.audit(wh, sources).where("finding = 'missing'").collect()}
    out = upkeep.backfill_orphans(wh, sources, inventory).collect()
    assert {(f"fact_{r.fact}", r.id) for r in out} == {m for m in missing if m[0].startswith("fact")} and out
    assert len(out) == len({(r.fact, r.id) for r in out}) and all(r.load_datetime for r in out)
    for fact, source in upkeep.FACTS.items():
        nk = upkeep.STAGES[source].nk
        held = [r[0] for r in wh.read("dwh", fact).select(nk).collect()]
        assert len(held) == len(set(held)) == sources[source].where(f"{nk} IS NOT NULL").select(nk).distinct().count()
    assert upkeep.backfill_orphans(wh, sources, inventory).count() == 0
    assert not [r for r in upkeep.audit(wh, sources).where("finding = 'missing'").collect() if r.table_name.startswith("fact")]


def test_repair_brings_facts_and_members_up_to_date(spark, tiny):
    sources, inventory = warehouse_jobs.read_sources(spark, tiny), read_table(spark, tiny, "inventory")
    wh = upkeep.load_all(upkeep.Warehouse(spark, block_size=50).create(), sources, inventory)
    keys = {"fact_rental": ["rental_sk", "rental_id", "load_datetime"], "fact_payment": ["payment_sk", "payment_id", "load_datetime"]}
    before = {t: wh.read("dwh", t).select(*c).toPandas() for t, c in keys.items()}
    found = upkeep.audit(wh, sources).where("finding <> 'missing'").toPandas()
    got = upkeep.repair(wh, sources, inventory).toPandas()
    left = upkeep.audit(wh, sources).where("finding <> 'missing'").toPandas()
    assert {"stale", "extra"} == set(found.finding) and not (left.finding == "extra").any()
    names = lambda rows: set(zip(rows.table_name, rows.id))
    assert names(got) == names(found) - names(left) and len(got) == len(names(got))
    # What is left has a new customer without a current version.
    current = {r.customer_id for r in wh.read("dwh", "dim_customer").where("is_current").collect()}
    for row in left.itertuples():
        assert "customer_id" in row.differing and row.table_name.startswith("fact")
    for table, columns in keys.items():
        assert_same_rows(wh.read("dwh", table).select(*columns).toPandas(), before[table])

    late = got[(got.table_name == "fact_rental") & (got.differing == "return_date")]
    latest = duck(tiny).sql("SELECT rental_id AS id, arg_max(return_date, (last_update, extract_ts)) AS source FROM rental GROUP BY 1").df()
    assert len(late) and (late.merge(latest, on="id").eval("return_date == source")).all()
    closed = got[got.end_date.notna()]
    assert len(closed) and not set(closed[closed.table_name == "dim_customer"].id) & current
    assert upkeep.repair(wh, sources, inventory).count() == 0


def test_correcting_a_fact_writes_only_its_blocks_and_no_copy(spark):
    wh = upkeep.Warehouse(spark, block_size=10).create()
    ids = spark.range(1, 26).selectExpr("id AS rental_id", "id + 100 AS rental_sk", "id % 3 AS customer_sk", "1L AS staff_id")
    wh.append("dwh", "fact_rental", ids)
    files = lambda: {r[0]: r[1] for r in wh.read("dwh", "fact_rental").selectExpr("nk_block", "_metadata.file_path").distinct().collect()}
    before, unused = files(), list(wh.unused)
    wh.correct("fact_rental", ids.where("rental_id IN (3, 12)").selectExpr("rental_id", "rental_sk", "customer_sk", "7L AS staff_id"))
    got = {tuple(r) for r in wh.read("dwh", "fact_rental").select("rental_id", "rental_sk", "customer_sk", "staff_id").collect()}
    assert got == {(i, i + 100, i % 3, 7 if i in (3, 12) else 1) for i in range(1, 26)}
    after = files()
    assert {block for block in before if before[block] != after[block]} == {0, 1} and wh.unused == unused
