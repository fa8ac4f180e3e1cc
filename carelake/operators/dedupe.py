"""Newest version per key.

Raw batches repeat rows: corrected versions land later, whole batches are loaded twice, and a file
can even carry two different rows for one key. The newest version is the one with the greatest
load time, then the greatest batch date, then the greatest remaining columns in landed order (NULL
lowest), so the choice never depends on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_FIRST = ["_ingest_ts", "ingest_date"]


def newest_first(df: DataFrame, first: Sequence[str] = ORDER_FIRST) -> list[Column]:
    """Descending order: ``first`` columns, then every other column in frame order, NULL lowest."""
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).desc_nulls_last() for c in [*first, *rest]]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
                   ) -> DataFrame:
    """Keep the first row per key under ``order_by`` (default :func:`newest_first`).

    NULL keys form one group. Written as ``row_number() = 1`` so that Catalyst plans a
    WindowGroupLimit on both sides of the shuffle: each map task already keeps only its newest
    row per key, so a key repeated across many batches does not flood one reducer.
    """
    order = list(order_by) if order_by is not None else newest_first(df)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
