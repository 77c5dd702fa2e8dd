"""Type-2 slowly changing dimensions on Parquet, without MERGE.

``scd2_merge`` computes a dimension's next state from its previous state and one staged
batch: a full outer join of the staged rows with the current versions, in which a changed
member's row becomes two. The whole dimension is rewritten, in one pass.

``scd2_history`` builds the same dimension from all snapshots in one pass (a window over
each member's snapshots), for backfills and for reports over the full history. Both number
new versions above every key already used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloader.functions.compare import changed_null_safe
from starloader.model import DimensionSpec
from starloader.operators.keys import assign_keys, assign_sequence, max_key


def current(dim: DataFrame) -> DataFrame:
    """The open version of each member."""
    return dim.where(F.col("is_current"))


def check_run_ts(dim: DataFrame, run_ts: str) -> None:
    """Refuse a load time earlier than the latest version start already in the dimension."""
    latest = dim.agg(F.max("start_date").alias("m")).first()["m"]
    if latest is not None and datetime.fromisoformat(run_ts) < latest:
        raise ValueError(f"run_ts {run_ts} is earlier than the latest start_date {latest}")


def scd2_merge(dim: DataFrame, staged: DataFrame, spec: DimensionSpec, run_ts: str, new_key: str | None = None) -> DataFrame:
    """Next state of ``dim`` after loading ``staged`` (one row per natural key) at ``run_ts``.

    - new member: opens a version with the staged surrogate key;
    - changed member (any tracked attribute differs, NULL equal to NULL): the current
      version closes at ``run_ts`` and a successor opens with a fresh key;
    - unchanged or absent member: nothing changes.

    The column ``new_key`` of ``staged`` holds an unused key for each row; without it, fresh keys follow the greatest in use.
    """
    nk, sk, attrs = spec.nk, spec.sk, spec.attrs
    ts = F.lit(run_ts).cast("timestamp_ntz")
    if new_key is None:
        new_key = "_fresh"
        used = staged.select(F.col(spec.stage.stage_sk).alias(sk)).unionByName(dim.select(sk))
        staged = assign_keys(staged, nk, new_key, start=max_key(used, sk))
    s = staged.select(F.col(spec.stage.stage_sk).alias(sk), F.col(new_key).alias("_fresh"), nk, *attrs).alias("s")
    d = dim.alias("d")

    # Closed versions match no staged row, so they pass through the join as they are.
    joined = s.join(d, (F.col(f"s.{nk}") == F.col(f"d.{nk}")) & F.col("d.is_current"), "full_outer")
    has_s, has_d = F.col(f"s.{sk}").isNotNull(), F.col(f"d.{sk}").isNotNull()
    changed = has_s & has_d & changed_null_safe("s", "d", attrs)
    old, new = F.lit(False), F.lit(True)
    rows = joined.select(
        changed.alias("_changed"),
        F.explode(F.when(changed, F.array(old, new)).when(has_d, F.array(old)).otherwise(F.array(new))).alias("_opens"),
        *[F.col(f"s.{c}").alias(f"s_{c}") for c in [sk, "_fresh", nk, *attrs]],
        *[F.col(f"d.{c}").alias(f"d_{c}") for c in spec.columns],
    )
    opened = {
        sk: F.when(F.col("_changed"), F.col("s__fresh")).otherwise(F.col(f"s_{sk}")),
        **{c: F.col(f"s_{c}") for c in [nk, *attrs]},
        "start_date": ts, "end_date": F.lit(None), "is_current": F.lit(True),
    }
    kept = {c: F.col(f"d_{c}") for c in spec.columns} | {
        "end_date": F.when(F.col("_changed"), ts).otherwise(F.col("d_end_date")),
        "is_current": F.col("d_is_current") & ~F.col("_changed"),
    }
    return rows.select(*[F.when(F.col("_opens"), opened[c]).otherwise(kept[c]).alias(c) for c in spec.columns])


def scd2_history(
    snapshots: DataFrame, spec: DimensionSpec, batch: str = "extract_ts", with_keys: bool = True,
) -> DataFrame:
    """All versions from snapshots holding one row per (natural key, ``batch``).

    A version starts at a member's first snapshot and wherever its tracked attributes
    differ (NULL-safe) from its previous snapshot; it ends where the next version starts.
    A member missing from a snapshot keeps its open version. Keys number versions by
    start, first versions before successors, then by natural key; ``with_keys=False``
    leaves the key column out and skips the numbering.
    """
    nk, sk, attrs = spec.nk, spec.sk, spec.attrs
    w = Window.partitionBy(nk).orderBy(batch)
    prev = F.lag(F.struct(*attrs)).over(w)
    rows = snapshots.select(nk, batch, *attrs).withColumn("_prev", prev)
    differs = F.lit(False)
    for c in attrs:
        differs = differs | ~F.col(c).eqNullSafe(F.col("_prev").getField(c))
    starts = rows.where(F.col("_prev").isNull() | differs).withColumn(
        "_successor", F.col("_prev").isNotNull().cast("int"),
    )
    versions = starts.withColumn("end_date", F.lead(batch).over(w)).select(
        nk, *attrs, F.col(batch).alias("start_date"), "end_date",
        F.col("end_date").isNull().alias("is_current"), "_successor",
    )
    if not with_keys:
        return versions.select(*spec.columns[1:])
    keyed = assign_sequence(versions, ["start_date", "_successor", nk], sk)
    return keyed.select(*spec.columns)
