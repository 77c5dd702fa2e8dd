"""Change predicates between two aligned rows (e.g. a staged row and a dimension row)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def changed_strict(left: str, right: str, cols: list[str]) -> Column:
    """True when some column is non-NULL on both sides and differs.

    This is SQL's plain ``l.c <> r.c OR ...``: a change to or from NULL is not seen, and
    the result is NULL rather than false when every comparison involves a NULL; it is
    coalesced to false so callers get a two-valued flag.
    """
    terms = [F.col(f"{left}.{c}") != F.col(f"{right}.{c}") for c in cols]
    return F.coalesce(reduce(lambda a, b: a | b, terms), F.lit(False))


def changed_null_safe(left: str, right: str, cols: list[str]) -> Column:
    """True when some column differs, a NULL equal only to a NULL (``IS DISTINCT FROM``)."""
    terms = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a | b, terms)
