"""Generic operators on small rows built here, including NULLs, repeats and a hot key."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloader.model import DIM_CUSTOMER
from starloader.operators.dedupe import exact_duplicates, keep_latest, key_violations
from starloader.operators.graph import bipartite_components, connected_components, weighted_pagerank
from starloader.operators.keys import KeyLeases, assign_keys, assign_sequence, number_stored
from starloader.operators.ordering import previous_in_group
from starloader.operators.quantiles import exact_quantiles
from starloader.operators.scd2 import check_run_ts, scd2_history, scd2_merge

T0 = dt.datetime(2024, 1, 1, 2)
T1 = dt.datetime(2024, 4, 1, 2)
T2 = dt.datetime(2024, 7, 1, 2)


def test_keep_latest_breaks_ties_by_other_columns_null_lowest(spark):
    rows = [(1, T0, "a"), (1, T1, None), (1, T1, "b"), (2, T0, None), (2, T0, None), (None, T0, "x"), (None, T1, "y")]
    df = spark.createDataFrame(rows, "k bigint, u timestamp_ntz, v string")
    got = sorted(keep_latest(df, ["k"], ["u"]).collect(), key=lambda r: (r.k is not None, r.k))
    assert [(r.k, r.u, r.v) for r in got] == [(None, T1, "y"), (1, T1, "b"), (2, T0, None)]


def test_exact_duplicates_and_key_violations(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "k bigint, v string")
    dups = {(r.k, r.v): r.copies for r in exact_duplicates(df).collect()}
    assert dups == {(1, "a"): 2, (3, None): 2}
    viol = {r.k: (r.occurrences, r.distinct_rows) for r in key_violations(df, "k", []).collect()}
    assert viol == {1: (3, 2), None: (1, 1), 3: (2, 1)}


def test_assign_sequence_equals_global_row_number_at_any_partitioning(spark):
    random.seed(7)
    keys = random.sample(range(10_000), 500)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k bigint, g int")
    expected = {k: i + 101 for i, k in enumerate(sorted(keys, key=lambda k: (k % 3, k)))}
    for parts in (1, 3, 16):
        got = assign_sequence(df.repartition(5), ["g", "k"], "sk", start=100, partitions=parts)
        assert {r.k: r.sk for r in got.collect()} == expected


def test_assign_keys_is_dense_and_distinct(spark):
    df = spark.createDataFrame([(k,) for k in range(0, 3000, 7)], "k bigint")
    got = [r.sk for r in assign_keys(df, "k", "sk", start=50, buckets=6).collect()]
    assert sorted(got) == list(range(51, 51 + df.count()))


def test_previous_in_group_matches_pandas_with_a_hot_key(spark):
    random.seed(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(i, 1 if i % 3 else random.randint(2, 40), base + dt.timedelta(hours=random.randint(0, 24 * 60)))
            for i in range(1, 1500)]
    rows.append((5000, 1, rows[0][2]))  # same time as another row of the hot key: ordered by id
    df = spark.createDataFrame(rows, "id bigint, g bigint, t timestamp_ntz")
    got = previous_in_group(df, "g", ["t", "id"], ["id", "t"], F.to_date("t")).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "t"]).sort_values(["g", "t", "id"])
    pdf["prev_id"] = pdf.groupby("g").id.shift()
    merged = got.merge(pdf[["id", "prev_id"]], on="id")
    assert ((merged.prev_id_x == merged.prev_id_y) | (merged.prev_id_x.isna() & merged.prev_id_y.isna())).all()


def test_exact_quantiles_match_inverted_cdf(spark):
    rng = np.random.default_rng(5)
    rows = [(g, float(v)) for g in ("a", "b", None) for v in rng.integers(0, 50, 301 if g else 7)]
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_quantiles(df, "g", "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in ("a", "b", None):
        vals = np.sort([v for gg, v in rows if gg == g and v is not None])
        n = len(vals)
        pick = [vals[max(int(np.ceil(p * n - 1e-9)), 1) - 1] for p in (0.5, 0.9)]
        assert got[g] == (n, pick[0], pick[1])


def _dim_rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in [
        ("customer_sk", "bigint"), ("customer_id", "bigint"), ("store_id", "bigint"), ("first_name", "string"),
        ("last_name", "string"), ("email", "string"), ("address_id", "bigint"), ("active", "boolean"),
        ("create_date", "timestamp_ntz"), ("start_date", "timestamp_ntz"), ("end_date", "timestamp_ntz"),
        ("is_current", "boolean")]))


def _staged(spark, rows):
    return spark.createDataFrame(rows, "stage_customer_sk bigint, customer_id bigint, store_id bigint, first_name string, "
                                       "last_name string, email string, address_id bigint, active boolean, "
                                       "create_date timestamp_ntz, last_update timestamp_ntz")


C = dt.datetime(2020, 1, 1)


def test_scd2_merge_closes_and_opens_on_any_change_including_null(spark):
    # Made-up customers and emails for the test.
    dim = _dim_rows(spark, [
        (1, 10, 1, "Ann", "Lee", "a@x", 5, True, C, T0, None, True),
        (2, 20, 1, "Bo", "Kim", "b@x", 6, True, C, T0, None, True),
        (3, 30, 2, "Cy", "Ng", "c@x", 7, True, C, T0, None, True),
        (4, 40, 2, "Di", "Oh", "d@x", 8, True, C, T0, None, True),
    ])
    staged = _staged(spark, [
        (1, 10, 1, "Ann", "Lee-X", "a@x", 5, True, C, None),   # last_name changes
        (2, 20, 1, "Bo", "Kim", None, 6, True, C, None),       # email becomes NULL
        (3, 30, None, "Cy", "Ng", "c@x", 7, True, C, None),    # store_id becomes NULL
        (5, 50, 3, "Ed", "Po", "e@x", 9, False, C, None),      # new member; 40 is missing (kept)
    ])
    merged = scd2_merge(dim, staged, DIM_CUSTOMER, "2024-04-01 02:00:00")
    merged = spark.createDataFrame(merged.collect(), merged.schema)
    out = merged.toPandas()
    assert len(out) == 8 and out.customer_sk.is_unique
    cur = out[out.is_current].set_index("customer_id")
    assert set(cur.index) == {10, 20, 30, 40, 50}
    assert cur.loc[10, "last_name"] == "Lee-X" and cur.loc[10, "start_date"] == T1 and cur.loc[10, "customer_sk"] > 5
    assert pd.isna(cur.loc[20, "email"]) and pd.isna(cur.loc[30, "store_id"])
    assert cur.loc[40, "customer_sk"] == 4 and cur.loc[50, "customer_sk"] == 5
    closed = out[~out.is_current]
    assert set(closed.customer_id) == {10, 20, 30} and (closed.end_date == T1).all()
    # Loading the same stage again changes nothing.
    again = scd2_merge(merged, staged.withColumn(
        "stage_customer_sk", F.when(F.col("customer_id") == 50, F.lit(5)).otherwise(F.col("stage_customer_sk"))),
        DIM_CUSTOMER, "2024-07-01 02:00:00").toPandas()
    pd.testing.assert_frame_equal(
        again.sort_values("customer_sk").reset_index(drop=True), out.sort_values("customer_sk").reset_index(drop=True))


def test_scd2_merge_reads_each_input_once_and_keeps_versions_without_a_member(spark):
    # Made-up customers and emails for the test.
    dim = _dim_rows(spark, [
        (1, 10, 1, "Ann", "Lee", "a@x", 5, True, C, T0, T1, False),
        (2, 10, 1, "Ann", "Lim", "a@x", 5, True, C, T1, None, True),
        (3, None, None, None, None, None, None, None, None, T0, None, True),
    ])
    staged = _staged(spark, [(2, 10, 1, "Ann", "Lee", "a@x", 5, True, C, None)]).withColumn("key", F.lit(9).cast("bigint"))
    merged = scd2_merge(dim, staged, DIM_CUSTOMER, "2024-07-01 02:00:00", "key")
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Scan ExistingRDD") == 2
    got = {(r.customer_sk, r.last_name, r.start_date, r.end_date, r.is_current) for r in merged.collect()}
    assert got == {(1, "Lee", T0, T1, False), (2, "Lim", T1, T2, False), (9, "Lee", T2, None, True), (3, None, T0, None, True)}


def test_stored_rows_are_numbered_by_their_place_without_gaps(spark, tmp_path):
    spark.range(1000).repartition(7).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    numbered = number_stored(stored, "key", 50)
    got = {r.id: r.key for r in numbered.collect()}
    assert sorted(got.values()) == list(range(51, 1051))
    assert {r.id: r.key for r in numbered.where("id % 3 = 0").repartition(3).collect()} == {k: v for k, v in got.items() if k % 3 == 0}


def test_scd2_refuses_earlier_run_ts(spark):
    dim = _dim_rows(spark, [(1, 10, 1, "Ann", "Lee", None, 5, True, C, T1, None, True)])
    check_run_ts(dim, "2024-04-01 02:00:00")
    try:
        check_run_ts(dim, "2024-01-01 02:00:00")
    except ValueError:
        return
    raise AssertionError("an earlier run_ts was accepted")


def test_scd2_history_a_b_a_gives_three_versions(spark):
    snaps = spark.createDataFrame([
        (10, T0, 1, "A", "L", None, 5, True, C), (10, T1, 1, "B", "L", None, 5, True, C),
        (10, T2, 1, "A", "L", None, 5, True, C), (20, T0, 1, "Z", "L", None, 5, True, C),
        (20, T2, 1, "Z", "L", None, 5, True, C),
    ], "customer_id bigint, extract_ts timestamp_ntz, store_id bigint, first_name string, last_name string, "
       "email string, address_id bigint, active boolean, create_date timestamp_ntz")
    out = scd2_history(snaps, DIM_CUSTOMER).toPandas().sort_values(["customer_id", "start_date"])
    assert list(out.customer_id) == [10, 10, 10, 20]
    assert list(out.customer_sk) == [1, 3, 4, 2]
    assert list(out.is_current) == [False, False, True, True]
    assert out.end_date.iloc[0] == T1 and out.end_date.iloc[1] == T2


def test_bipartite_components(spark):
    links = spark.createDataFrame([(1, 100), (2, 100), (2, 200), (3, 200), (4, 300), (5, 400), (5, 400), (6, None)],
                                  "c bigint, a bigint")
    got = {r.c: r.component for r in bipartite_components(links, "c", "a").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_weighted_pagerank_matches_power_iteration(spark):
    nodes = spark.createDataFrame([(n,) for n in range(5)], "node bigint")
    edges_list = [(0, 1, 2.0), (1, 2, 1.0), (2, 0, 1.0), (2, 1, 3.0), (3, 2, 1.0)]
    edges = spark.createDataFrame(edges_list, "src bigint, dst bigint, weight double")
    got = {r.node: r.rank for r in weighted_pagerank(nodes, edges).collect()}
    w = np.zeros((5, 5))
    for s, d, x in edges_list:
        w[s, d] = x
    out = w.sum(1)
    p = np.full(5, 0.2)
    for _ in range(500):
        flow = (p[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        p = 0.15 / 5 + 0.85 * (flow + p[out == 0].sum() / 5)
    assert np.allclose([got[i] for i in range(5)], p, atol=1e-10) and abs(sum(got.values()) - 1) < 1e-9


def test_not_in_follows_three_valued_logic(spark):
    from starloader.plans.history import not_in

    left = spark.createDataFrame([(1,), (2,), (None,), (3,)], "k bigint")
    right = spark.createDataFrame([(2,), (5,)], "k bigint")
    assert sorted(r.k for r in not_in(left, right, "k").collect()) == [1, 3]
    with_null = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert not_in(left, with_null, "k").count() == 0
    sql = spark.sql("SELECT k FROM {l} WHERE k NOT IN (SELECT k FROM {r})", l=left, r=right)
    assert sorted(r.k for r in sql.collect()) == [1, 3]


def test_connected_components_of_a_long_chain_and_loops(spark):
    links = [(i, i + 1) for i in range(300)] + [(900, 905), (905, 901), (700, 700), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900, 905: 900, 700: 700}


def test_pagerank_raises_when_it_does_not_converge(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        weighted_pagerank(nodes, edges, max_rounds=1)


def test_key_ranges_are_given_out_once(spark, tmp_path):
    leases = KeyLeases(spark, f"{tmp_path}/keys")
    assert leases.take(0, lambda: 7) == 7 and leases.take(3, lambda: 7) == 7
    assert KeyLeases(spark, f"{tmp_path}/keys").take(95, lambda: 0) == 10  # the range before counts, used or not
    assert leases.take(1, lambda: 0) == 105 and leases.take(0, lambda: 0) == 106
