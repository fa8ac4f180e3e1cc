"""Ordered per-key sequences that stay parallel when one key is huge.

Readmission flags, readmission episodes and as-of address lookups all walk one patient's rows in
time order. A window partitioned by patient alone would put every row of a hot key into one task.
These helpers partition by (key, time bucket) instead, so a key's rows spread over many tasks, and
link neighbouring buckets through a small table with one row per non-empty (key, bucket). That
table has at most as many rows per key as there are buckets in the data's time range.

Keys must not be NULL. The link join uses plain equality on (key, bucket), the same columns the
window already partitioned the rows by, so the large side is not shuffled again; only the small
link table moves. The input is scanned twice (rows and bucket edges), so an expensive input
should be materialized first (see :func:`carelake.session.materialize`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_seq_bucket"


def month_bucket(ts: str | Column) -> Column:
    """Default bucket: the calendar month of a timestamp, as an integer ``yyyy * 12 + month``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 12 + F.month(c)


def _link(staged: DataFrame, links: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Left-join the per-bucket link column ``out`` onto the rows by (key, bucket)."""
    return staged.join(links.select(*keys, BUCKET, out), [*keys, BUCKET], "left")


def with_neighbor(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column,
                  carry: Sequence[str], direction: str = "next", prefix: str | None = None
                  ) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: the value on the following (``next``) or
    preceding (``prev``) row of the same key in ``order_cols`` order (NULL at the sequence end).

    ``bucket`` must not decrease along ``order_cols`` (for example the month of the first order
    column). Ties in ``order_cols`` should be broken by a unique column.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    prefix = prefix if prefix is not None else f"{direction}_"
    part = [*keys, BUCKET]
    staged = df.withColumn(BUCKET, bucket)
    pack = F.struct(*[F.col(c).alias(c) for c in carry])
    w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_cols])
    step = F.lead if direction == "next" else F.lag
    staged = staged.withColumn("_nb", step(pack).over(w))

    # Edge row of every bucket: its first row (seen from the previous bucket) or its last.
    edge = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], pack.alias("_v"))
    pick = F.min(edge) if direction == "next" else F.max(edge)
    edges = staged.groupBy(*part).agg(pick.alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    links = edges.select(*part, step(F.col("_edge._v")).over(wb).alias("_cross"))

    out = _link(staged, links, keys, "_cross")
    nb = F.when(F.col("_nb").isNull(), F.col("_cross")).otherwise(F.col("_nb"))
    out = out.withColumn("_nb", nb)
    out = out.select(*df.columns, *[F.col(f"_nb.{c}").alias(f"{prefix}{c}") for c in carry])
    return out


def fill_forward(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column,
                 value: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row of the same key, in
    ``order_cols`` order (NULL when there is none yet)."""
    part = [*keys, BUCKET]
    staged = df.withColumn(BUCKET, bucket).withColumn("_val", value)
    w = (Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_cols])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumn("_ff", F.last("_val", ignorenulls=True).over(w))

    edge = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                    F.col("_val").alias("_v"))
    edges = staged.groupBy(*part).agg(F.max(F.when(F.col("_val").isNotNull(), edge)).alias("_edge"))
    wb = (Window.partitionBy(*keys).orderBy(BUCKET)
          .rowsBetween(Window.unboundedPreceding, -1))
    links = edges.select(*part, F.last(F.col("_edge._v"), ignorenulls=True).over(wb).alias("_carry"))

    res = _link(staged, links, keys, "_carry")
    return res.select(*df.columns, F.coalesce(F.col("_ff"), F.col("_carry")).alias(out))


def fill_backward(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column,
                  value: Column, out: str) -> DataFrame:
    """Add ``out``: the first non-NULL ``value`` at or after each row of the same key, in
    ``order_cols`` order (NULL when none follows)."""
    part = [*keys, BUCKET]
    staged = df.withColumn(BUCKET, bucket).withColumn("_val", value)
    w = (Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_cols])
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staged = staged.withColumn("_fb", F.first("_val", ignorenulls=True).over(w))

    edge = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                    F.col("_val").alias("_v"))
    edges = staged.groupBy(*part).agg(F.min(F.when(F.col("_val").isNotNull(), edge)).alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(1, Window.unboundedFollowing)
    links = edges.select(*part, F.first(F.col("_edge._v"), ignorenulls=True).over(wb).alias("_carry"))

    res = _link(staged, links, keys, "_carry")
    return res.select(*df.columns, F.coalesce(F.col("_fb"), F.col("_carry")).alias(out))
