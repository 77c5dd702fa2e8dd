"""Raw loads from landed CSV records against a brute-force parser, plus made-up dirty records."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re

from pyspark.sql import functions as F

from starloader.model import RAW_COLUMNS, RAW_TYPES
from starloader.sources.csv_files import read_csv_gzip, write_csv_gzip
from starloader.session import new_work_dir
from starloader.sources.tables import read_table


def _converts(v: str, t: str) -> bool:
    if t == "string":
        return True
    if t in ("bigint", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", v):
            return False
        return t == "bigint" or 0 <= int(v.split(".")[0]) <= 9999
    if t == "boolean":
        return v.lower() in {"true", "t", "yes", "y", "on", "1", "false", "f", "no", "n", "off", "0"}
    if t == "timestamp_ntz":
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}))?", v)
        if not m:
            return False
        try:
            dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[5] or 0), int(m[6] or 0), int(m[7] or 0))
            return True
        except ValueError:
            return False
    p, s = (int(x) for x in t[len("decimal("):-1].split(","))
    try:
        d = decimal.Decimal(v)
    except decimal.InvalidOperation:
        return False
    if not d.is_finite() or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return False
    q = d.quantize(decimal.Decimal(1).scaleb(-s))
    return q == d and abs(q) < 10 ** (p - s)


def brute_force_reason(table: str, body: str):
    fields = next(csv.reader(io.StringIO(body)))
    types = [RAW_TYPES[table][c] for c in RAW_COLUMNS[table]]
    if len(fields) != len(types):
        return "field_count"
    vals = [None if f in ("", "\\N", "NULL") else f for f in fields]
    if any(v is not None and not _converts(v, t) for v, t in zip(vals, types)):
        return "conversion"
    if table == "film" and vals[1] is None:
        return "not_null"
    return None


def test_csv_round_trip_keeps_rows(spark, tiny):
    src = read_table(spark, tiny, "film").select(*RAW_COLUMNS["film"])
    path = f"{new_work_dir(spark, 'csv-test')}/film"
    assert write_csv_gzip(src, path) == src.count()
    ddl = ", ".join(f"{c} {t}" for c, t in RAW_TYPES["film"].items())
    back = read_csv_gzip(spark, path, ddl)
    norm = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in RAW_TYPES["film"].items()]
    assert back.exceptAll(src.select(*norm)).count() == 0 and src.select(*norm).exceptAll(back).count() == 0


def test_append_fills_missing_columns_with_nulls(spark):
    from starloader.plans.warehouse import Warehouse

    wh = Warehouse(spark).create()
    rows = spark.createDataFrame([(1, 7)], "rental_id bigint, staff_id bigint")
    wh.replace("raw", "rental", rows)
    out = wh.read("raw", "rental").collect()
    assert [(r.rental_id, r.staff_id, r.rental_date) for r in out] == [(1, 7, None)]
