"""The batch-by-batch warehouse load on the small tables, checked against independent replays."""

from __future__ import annotations

import pandas as pd
import pytest

from starloader.model import DIM_CUSTOMER, DIM_FILM
from starloader.plans import history, warehouse_jobs

from conftest import duck
from frames import assert_same_rows


@pytest.fixture(scope="module")
def loaded(spark, tiny):
    wh, _, times = warehouse_jobs.build_warehouse(spark, tiny)
    tables = {t: wh.read("dwh", t).toPandas() for t in ("dim_customer", "dim_film", "fact_rental", "fact_payment")}
    return wh, tables, times


def test_film_dimension_matches_one_pass_history(spark, loaded, tiny):
    _, t, _ = loaded
    exp = history.film_history(spark, tiny, with_keys=False).toPandas()
    assert_same_rows(t["dim_film"].drop(columns="film_sk"), exp)


def test_dimension_history_rules_hold(spark, loaded):
    wh, _, _ = loaded
    checks = warehouse_jobs.integrity_checks(wh.read("dwh", "dim_customer"), DIM_CUSTOMER).unionByName(
        warehouse_jobs.integrity_checks(wh.read("dwh", "dim_film"), DIM_FILM))
    assert {r.violations for r in checks.collect()} == {0}


def _replay_facts(tiny):
    """Brute-force replay of the fact rules in pandas: which ids load, and in which batch."""
    con = duck(tiny)
    patron = con.sql("SELECT customer_id, extract_ts FROM patron").df()
    rental = con.sql("SELECT * FROM rental").df()
    payment = con.sql("SELECT * FROM payment").df()
    times = sorted(set(patron.extract_ts) | set(rental.extract_ts) | set(payment.extract_ts)
                   | set(con.sql("SELECT extract_ts FROM film").df().extract_ts))
    loaded = {"rental": {}, "payment": {}}
    for ts in times:
        known = set(patron[patron.extract_ts <= ts].customer_id)
        for name, src, nk in (("rental", rental, "rental_id"), ("payment", payment, "payment_id")):
            batch = src[(src.extract_ts == ts) & src[nk].notna()]
            batch = batch.sort_values("last_update").groupby(nk).tail(1)
            for row in batch.itertuples():
                key = getattr(row, nk)
                if key not in loaded[name] and row.customer_id in known:
                    loaded[name][key] = (ts, row)
    return loaded


def test_facts_match_brute_force_replay(loaded, tiny):
    _, t, _ = loaded
    exp = _replay_facts(tiny)
    for name, nk in (("rental", "rental_id"), ("payment", "payment_id")):
        fact = t[f"fact_{name}"]
        assert fact[nk].is_unique and fact[f"{name}_sk"].is_unique
        assert set(fact[nk]) == set(exp[name])
        got_ts = dict(zip(fact[nk], fact.load_datetime))
        assert all(got_ts[k] == ts for k, (ts, _) in exp[name].items())


def test_fact_keys_resolve_to_versions_current_at_load(loaded):
    _, t, _ = loaded
    dim = t["dim_customer"]
    for name in ("rental", "payment"):
        f = t[f"fact_{name}"].merge(dim, on="customer_sk", how="left")
        assert f.customer_id.notna().all()
        assert ((f.start_date <= f.load_datetime) & (f.end_date.isna() | (f.end_date > f.load_datetime))).all()
    films = t["fact_payment"].merge(t["fact_rental"][["rental_id", "film_sk"]], on="rental_id", how="left",
                                    suffixes=("", "_r"))
    same = (films.film_sk == films.film_sk_r) | (films.film_sk.isna() & films.film_sk_r.isna())
    late_rentals = films[~same]
    # A payment can only differ from its rental's film key if the rental loaded in a later batch.
    assert late_rentals.film_sk.isna().all()


def test_rerun_changes_nothing(spark, tiny):
    out = warehouse_jobs.warehouse_rerun_noop(spark, tiny).collect()
    assert all(r.rows_added == 0 and r.rows_removed == 0 and r.rows_before == r.rows_after for r in out)


def test_row_changes_count_copies_and_nulls_in_one_pass(spark):
    tables = [spark.createDataFrame(rows, "a int, b string") for rows in (
        [(1, "x"), (1, "x"), (2, None), (None, "2"), (3, "y")], [(1, "x"), (2, None), (None, "2"), (None, "3"), (None, "3"), (3, "z")])]
    changes = warehouse_jobs.row_changes(*map(warehouse_jobs.row_marks, tables))
    assert tuple(changes.first()) == (5, 6, 3, 2)
    assert changes._jdf.queryExecution().sparkPlan().toString().count("Union") == 1


@pytest.mark.parametrize("table, nth", [
    ("fact_rental", 2), ("dim_customer", 2), ("rental_stage", 2), ("fact_payment", 3), ("film", 1)])
def test_restart_after_any_write_reaches_the_same_tables(spark, tiny, loaded, table, nth):
    _, t, _ = loaded
    wh = warehouse_jobs.load_with_restart(spark, tiny, table, nth)
    for name in t:
        got = wh.read("dwh", name).toPandas()
        keys = [c for c in got.columns if c.endswith("_sk")]
        assert_same_rows(got.drop(columns=keys), t[name].drop(columns=keys))
        assert got[keys[0]].is_unique


def test_run_refuses_missing_input(spark, tiny):
    from starloader.plans.warehouse import Warehouse, load_batch
    wh = Warehouse(spark).create()
    patron = spark.read.parquet(f"{tiny}/patron.parquet").drop("extract_ts")
    with pytest.raises(ValueError):
        load_batch(wh, {"customer": patron}, "2024-01-01 00:00:00", None, ("customer", "rental"))
    assert wh.read("raw", "customer").count() == 0


def test_star_report_totals_the_payment_fact(loaded, spark):
    wh, t, _ = loaded
    rep = warehouse_jobs.revenue_by_store_rating_month(
        wh.read("dwh", "fact_payment"), wh.read("dwh", "dim_customer"), wh.read("dwh", "dim_film")).toPandas()
    assert rep.payments.sum() == len(t["fact_payment"])
    assert float(rep.revenue.astype(float).sum()) == pytest.approx(float(t["fact_payment"].amount.astype(float).sum()))
    assert pd.api.types.is_integer_dtype(rep.payments)


def test_small_key_blocks_prune_lookups_without_changing_facts(spark, tiny, loaded):
    from starloader.plans.warehouse import Warehouse, load_all
    from starloader.sources.tables import read_table

    _, t, _ = loaded
    wh = Warehouse(spark, block_size=50).create()
    load_all(wh, warehouse_jobs.read_sources(spark, tiny), read_table(spark, tiny, "inventory"))
    for name in ("fact_rental", "fact_payment"):
        got = wh.read("dwh", name).toPandas()
        assert got.nk_block.nunique() > 5
        assert_same_rows(got.drop(columns="nk_block"), t[name].drop(columns="nk_block"))


def test_loads_never_search_the_tables_for_their_greatest_key(spark, tiny, loaded):
    wh, t, _ = loaded
    one = spark.range(1)
    for table, key in (("dim_customer", "customer_sk"), ("fact_payment", "payment_sk")):
        assert wh.keys_for(table)(one) >= t[table][key].max()
    again = type(wh)(spark, wh.root, wh.name)  # another job on the same warehouse
    assert again.keys_for("fact_payment")(one) == wh.keys_for("fact_payment")(one) - 1


def test_a_batch_searches_each_fact_once_for_its_own_rows(spark, tiny, monkeypatch):
    from starloader.plans.warehouse import Warehouse, load_batch
    from starloader.sources.tables import read_table

    searched, search = [], Warehouse.facts_for
    monkeypatch.setattr(Warehouse, "facts_for", lambda wh, fact, rows, nk: searched.append((fact, nk)) or search(wh, fact, rows, nk))
    sources = warehouse_jobs.read_sources(spark, tiny)
    inventory, wh = read_table(spark, tiny, "inventory"), Warehouse(spark).create()

    def load(customers, run_ts):
        load_batch(wh, {t: (df if t != "customer" else df.where(customers)).drop("extract_ts") for t, df in sources.items()}, run_ts, inventory)
        return [wh.read("dwh", f"fact_{t}").select(f"{t}_id", f"{t}_sk", "load_datetime").toPandas() for t in ("rental", "payment")]

    first = load("customer_id % 2 = 0", "2025-01-01 00:00:00")
    assert sorted(searched) == [("fact_payment", "payment_id"), ("fact_rental", "rental_id"), ("fact_rental", "rental_id")]
    second = load("true", "2025-01-02 00:00:00")  # the orphans of the first load come now, the others stay as they are
    for before, after in zip(first, second):
        nk, sk = after.columns[:2]
        assert 0 < len(before) < len(after) and after[nk].is_unique and after[sk].is_unique
        assert_same_rows(after[after.load_datetime == before.load_datetime[0]], before)
