"""Tables kept in parts: what a batch writes and reads, and what a stopped job leaves."""

from __future__ import annotations

import glob
import random

import pytest
from starloader.operators.latest_rows import LatestRows
from starloader.plans.warehouse import Warehouse
from starloader.session import new_work_dir
from starloader.sources.parts import PartLog

SCHEMA = "id long, version long, text string"


def table(spark, root: str, fan_in: int = 2) -> LatestRows:
    return LatestRows(spark, root, SCHEMA, "id", ["version"], block_size=10, fan_in=fan_in)


def test_latest_rows_equal_a_dictionary(spark):
    rng, root, expected = random.Random(3), new_work_dir(spark, "latest"), {}
    for _ in range(6):
        batch = [(rng.choice([None, *range(-15, 40)]), rng.randrange(100), rng.choice("ab")) for _ in range(30)]
        latest = table(spark, root)  # a new object goes on where the last one stopped
        latest.add(spark.createDataFrame(batch + batch[:3], SCHEMA))
        for row in batch:
            if row[0] is not None:
                expected[row[0]] = max(expected.get(row[0], row), row)
        assert max(map(len, latest.log.live().values())) <= 2
    latest.clean()
    assert sorted(tuple(r) for r in latest.rows().collect()) == sorted(expected.values())


def test_a_batch_writes_its_own_rows_and_reads_its_own_blocks(spark):
    latest = table(spark, new_work_dir(spark, "latest"), fan_in=9)
    latest.add(spark.createDataFrame([(i, 0, "old") for i in range(100)], SCHEMA))
    before = set(latest.written)
    batch = spark.createDataFrame([(3, 1, "new"), (205, 1, "new")], SCHEMA)
    latest.add(batch)
    new = latest.written - before
    assert sorted(path.rsplit("=")[-1] for path in new) == ["0", "20"] and spark.read.parquet(*new).count() == 2
    assert {r.id for r in latest.rows(batch).collect()} == {*range(10), 205}
    assert latest.rows(batch.limit(0)).count() == 0
    latest.add(batch.limit(0))
    assert latest.rows().count() == 101


def test_a_write_that_stops_before_the_log_changes_nothing(spark, monkeypatch):
    latest = table(spark, new_work_dir(spark, "latest"))
    latest.add(spark.createDataFrame([(1, 1, "kept")], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(PartLog, "add", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            latest.add(spark.createDataFrame([(1, 2, "lost"), (2, 2, "lost")], SCHEMA))
    assert [tuple(r) for r in latest.rows().collect()] == [(1, 1, "kept")]


def test_fact_lookups_read_only_the_blocks_that_ids_touch(spark):
    wh = Warehouse(spark, block_size=100).create()
    wh.append("dwh", "fact_rental", spark.range(1000).selectExpr("id AS rental_id", "id AS rental_sk"))
    ids = spark.createDataFrame([(5,), (8,), (970,), (None,), (5000,)], "rental_id long")
    found = wh.facts_for("fact_rental", ids, "rental_id")
    assert {r.rental_id for r in found.collect()} == {5, 6, 7, 8, 970}
    files = {name.split("nk_block=")[1].split("/")[0] for name in found.inputFiles()}
    assert files == {"0", "9"}
    assert wh.facts_for("fact_rental", ids.limit(0), "rental_id").count() == 0
