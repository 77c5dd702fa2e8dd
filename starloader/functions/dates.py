"""Date keys, month buckets and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column) -> Column:
    """First day of the timestamp's month, as DATE."""
    return F.trunc(F.to_date(c), "month")


def date_key(c: Column) -> Column:
    """INT ``yyyyMMdd`` key of a timestamp's calendar date, such as 20240315."""
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: Column) -> Column:
    """DATE parsed from an INT ``yyyyMMdd`` key; NULL when the key is no valid date."""
    return F.try_to_date(F.lpad(c.cast("string"), 8, "0"), "yyyyMMdd")


def age_years(born: Column, as_of: Column) -> Column:
    """Whole years from ``born``'s calendar date to ``as_of``: anniversaries passed on or before it.

    A 29 February anniversary falls on 28 February in common years, which is what
    ``add_months`` does.
    """
    b = F.to_date(born)
    a = F.to_date(as_of)
    years = F.year(a) - F.year(b)
    anniversary = F.add_months(b, years * 12)
    return F.when(anniversary > a, years - 1).otherwise(years).cast("int")


def load_date(run_ts: Column) -> Column:
    """Midnight of the load day, as TIMESTAMP_NTZ (a date stamp in a timestamp column)."""
    return F.to_date(run_ts).cast("timestamp_ntz")
