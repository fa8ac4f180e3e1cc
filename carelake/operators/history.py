"""Type-2 patient history (slowly changing dimension) as DataFrame transforms.

History rows carry ``row_hash`` (SHA-256 of the tracked columns), ``effective_from``,
``effective_to`` (NULL while open; intervals are ``[from, to)``) and ``is_current``. Changes are
detected by NULL-safe comparison of the tracked columns themselves, not by the hash, because the
hash skips NULL parts and would hide a value moving between columns.

There is no table-format merge here: an apply returns the complete new history, which the caller
writes as a new table version (see :mod:`carelake.sources.lake`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parse import tracked_hash, utc_timestamp
from carelake.operators.sequence import fill_forward, month_bucket

TRACKED = ["city", "state", "zip"]


def _differs(cols: Sequence[str], lprefix: str, rprefix: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{lprefix}{c}").eqNullSafe(F.col(f"{rprefix}{c}"))
    return cond


def scd2_initial(updates: DataFrame, at, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Open one current version per row of ``updates`` at ``at``."""
    return updates.select(
        *updates.columns,
        tracked_hash(*tracked).alias("row_hash"),
        utc_timestamp(at).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(True).alias("is_current"))


def scd2_current(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current"))


def scd2_changes(history: DataFrame, updates: DataFrame, key: str = "patient_id",
                 tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Keys present in both whose tracked columns differ from the current version (NULL-safe):
    key, then ``old_<c>`` and ``new_<c>`` for each tracked column."""
    cur = scd2_current(history).select(key, *[F.col(c).alias(f"old_{c}") for c in tracked])
    new = updates.select(key, *[F.col(c).alias(f"new_{c}") for c in tracked])
    joined = cur.join(new, key)
    cols = [key] + [x for c in tracked for x in (f"old_{c}", f"new_{c}")]
    return joined.filter(_differs(tracked, "old_", "new_")).select(*cols)


def scd2_apply(history: DataFrame, updates: DataFrame, at, key: str = "patient_id",
               tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Apply one batch: close changed current versions at ``at`` and open their successors; open
    new keys; leave everything else (including untracked-only changes) untouched.

    Closed versions pass through without a join; only current versions meet the updates.
    """
    at_c = utc_timestamp(at)
    cols = updates.columns
    closed = history.filter(~F.col("is_current"))
    cur = scd2_current(history)
    upd = updates.select(*[F.col(c).alias(f"_u_{c}") for c in cols])
    joined = cur.join(upd, cur[key] == upd[f"_u_{key}"], "full_outer")
    has_cur = F.col(key).isNotNull()
    has_upd = F.col(f"_u_{key}").isNotNull()
    changed = has_cur & has_upd & _differs(tracked, "", "_u_")

    kept_current = joined.filter(has_cur).select(
        *[F.col(c) for c in cols], "row_hash", "effective_from",
        F.when(changed, at_c).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(changed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))
    opened = joined.filter(has_upd & (~has_cur | changed)).select(
        *[F.col(f"_u_{c}").alias(c) for c in cols])
    opened = scd2_initial(opened, at_c, tracked)
    return closed.unionByName(kept_current).unionByName(opened)


def scd2_apply_batches(history: DataFrame | None, batches: DataFrame, batch_col: str,
                       key: str = "patient_id", tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Apply many dated batches at once, equal to applying them one by one in date order.

    ``batches`` holds the update rows of every batch with its date in ``batch_col`` (at most one
    row per key and batch). A key opens a version in a batch when its tracked columns differ
    NULL-safely from its previous appearance (the current version) or when it first appears.
    One window per key over its batch appearances replaces one merge per batch; a key has at most
    one row per batch, so the window's groups are bounded by the number of batches.
    """
    cols = [c for c in batches.columns if c != batch_col]
    at = F.col(batch_col).cast("timestamp")
    upd = batches.select(*cols, at.alias("_at"), F.lit(1).alias("_src"))
    if history is not None:
        closed = history.filter(~F.col("is_current"))
        cur = scd2_current(history)
        seq = cur.select(*cols, F.col("effective_from").alias("_at"), F.lit(0).alias("_src"))
        seq = seq.unionByName(upd)
    else:
        closed = None
        cur = None
        seq = upd
    w = Window.partitionBy(key).orderBy("_src", "_at")
    seq = seq.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in tracked],
                     F.lag("_src").over(w).alias("_p_src"))
    opens = seq.filter((F.col("_src") == 1) & (F.col("_p_src").isNull()
                                                 | _differs(tracked, "", "_p_")))
    wo = Window.partitionBy(key).orderBy("_at")
    versions = opens.select(
        *cols, tracked_hash(*tracked).alias("row_hash"), F.col("_at").alias("effective_from"),
        F.lead("_at").over(wo).alias("effective_to"))
    versions = versions.withColumn("is_current", F.col("effective_to").isNull())
    if cur is None:
        return versions
    first_open = opens.groupBy(key).agg(F.min("_at").alias("_close_at"))
    cur_out = cur.join(first_open, key, "left").select(
        *cols, "row_hash", "effective_from",
        F.coalesce(F.col("_close_at"), F.col("effective_to")).alias("effective_to"),
        F.col("_close_at").isNull().alias("is_current"))
    return closed.unionByName(cur_out).unionByName(versions)


def address_at(encounters: DataFrame, history: DataFrame, key: str = "patient_id",
               cols: Sequence[str] = TRACKED) -> DataFrame:
    """As-of join: the history version valid when each encounter started.

    The version starts and the encounter starts of a patient are merged into one time-ordered
    sequence; the latest version start at or before each encounter is carried forward (bucketed
    by month, so no task holds a whole hot patient). An encounter before a patient's first version
    takes that first version. Versions are then attached by an equi-join on (patient, start).
    """
    ver_starts = history.select(key, F.col("effective_from").alias("_t"),
                                F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("encounter_id"))
    enc = encounters.select(key, F.col("start_ts").alias("_t"), F.lit(1).alias("_kind"),
                            "encounter_id")
    seq = ver_starts.unionByName(enc)
    value = F.when(F.col("_kind") == 0, F.col("_t"))
    filled = fill_forward(seq, [key], ["_t", "_kind", "encounter_id"], month_bucket("_t"), value,
                          "_version_from")
    firsts = history.groupBy(key).agg(F.min("effective_from").alias("_first_from"))
    matched = (filled.filter(F.col("_kind") == 1)
               .join(firsts, key, "left")
               .select("encounter_id", key, F.col("_t").alias("start_ts"),
                       F.coalesce("_version_from", "_first_from").alias("version_from")))
    versions = history.select(key, F.col("effective_from").alias("version_from"), *cols)
    out = matched.join(versions, [key, "version_from"], "left")
    return out.select("encounter_id", key, "start_ts", *cols, "version_from")
