"""Column expressions: strict conversions, change predicates and dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloader.functions.compare import changed_null_safe, changed_strict
from starloader.functions.dates import age_years, date_from_key, date_key


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_change_predicates_treat_null_differently(spark):
    rows = [(1, "a", 1, "a"), (2, "a", 2, "b"), (3, None, 3, "b"), (4, None, 4, None)]
    df = spark.createDataFrame(rows, "k1 int, x string, k2 int, y string")
    left = df.select("k1", F.col("x").alias("v")).alias("l")
    right = df.select("k2", F.col("y").alias("v")).alias("r")
    out = left.join(right, F.col("l.k1") == F.col("r.k2")).select(
        "l.k1", changed_strict("l", "r", ["v"]).alias("s"), changed_null_safe("l", "r", ["v"]).alias("n")).orderBy("k1")
    assert [(r.s, r.n) for r in out.collect()] == [(False, False), (True, True), (False, True), (False, False)]


def test_age_years_counts_leap_day_on_28_february(spark):
    df = spark.createDataFrame([(dt.datetime(2000, 2, 29, 23, 0),), (dt.datetime(2000, 3, 1),), (dt.datetime(2024, 1, 1, 9),)],
                               "born timestamp_ntz")
    as_of = F.lit("2025-02-28").cast("timestamp_ntz")
    assert [r[0] for r in df.select(age_years(F.col("born"), as_of)).collect()] == [25, 24, 1]


def test_date_key_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 15, 23, 59, 59),), (dt.datetime(1999, 12, 31),)], "t timestamp_ntz")
    out = df.select(date_key(F.col("t")).alias("k")).select("k", date_from_key(F.col("k")).alias("d")).collect()
    assert [(r.k, r.d) for r in out] == [(20240315, dt.date(2024, 3, 15)), (19991231, dt.date(1999, 12, 31))]


def test_load_date_is_midnight(spark):
    from starloader.functions.dates import load_date

    df = spark.createDataFrame([(dt.datetime(2024, 2, 1, 12, 30),)], "t timestamp_ntz")
    assert df.select(load_date(F.col("t"))).first()[0] == dt.datetime(2024, 2, 1)
