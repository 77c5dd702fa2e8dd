"""The previous row within a group, safe when one group holds a large share of all rows.

A window partitioned by the group key alone puts a hot key (one customer holding a tenth
of all rentals) into a single task. ``previous_in_group`` partitions the window by the
group and a time bucket instead, then carries each bucket's last row forward to the next
bucket's first row through a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(
    df: DataFrame, group: str, order: list[str], carry: list[str], bucket: Column, prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of ``group``.

    Rows are ordered by ``order`` (a total order within a group). ``bucket`` must not
    decrease along that order, e.g. the calendar date of the first ordering column.
    The first row of a group gets NULLs.
    """
    fields = list(dict.fromkeys(order + carry))
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    row_struct = F.struct(*[F.col(c) for c in fields])
    b = b.withColumn("_prev", F.lag(row_struct).over(within))

    # Last row of every (group, bucket), then the previous bucket's last row per bucket.
    tails = b.groupBy(group, "_bucket").agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_tail"))
    across = Window.partitionBy(group).orderBy("_bucket")
    carried = tails.select(
        F.col(group).alias("_g"), F.col("_bucket").alias("_b"),
        F.lag("_tail").over(across).alias("_prev_tail"),
    )
    joined = b.join(carried, (b[group] == carried["_g"]) & (b["_bucket"] == carried["_b"]), "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_tail"))
    return joined.select(
        *df.columns, *[prev.getField(c).alias(prefix + c) for c in carry],
    )
