"""Rows and claim cost that joins between tables lose to missing or unknown keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.parse import money, round_half_up


@dataclass
class Link:
    """``column`` of a table refers to ``key`` of the rows of ``target``."""

    column: str
    to_table: str
    target: DataFrame
    key: str


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def unmatched_references(tables: dict[str, tuple[DataFrame, str | None, list[Link]]]) -> DataFrame:
    """One row per link: rows, rows with a NULL key, rows and keys that the target lacks, and lost cost.

    ``tables`` names each table with its rows, its cost column if it has one, and its links. A table is read
    once for all its links: every row gives one reference per link, and references are added up per link and
    key before they meet the keys of the targets. A key that many rows share so is one row by then.
    """
    references = known = links = None
    for table, (rows, cost, own) in tables.items():
        amount = money(cost) if cost else F.lit(None).cast("decimal(38,6)")
        each = F.explode(F.array(*[F.struct(F.lit(f"{table}.{x.column}").alias("link"), _text(x.column).alias("key"))
                                   for x in own]))
        counted = (rows.select(each.alias("x"), amount.alias("cost")).groupBy("x.link", "x.key")
                   .agg(F.count(F.lit(1)).alias("rows"), F.sum("cost").alias("cost")))
        references = counted if references is None else references.unionByName(counted)
        for x in own:
            name = F.lit(f"{table}.{x.column}").alias("link")
            keys = x.target.select(name, _text(x.key).alias("key")).filter(F.col("key").isNotNull()).distinct()
            known = keys if known is None else known.unionByName(keys)
    spark = references.sparkSession
    links = spark.createDataFrame([(f"{t}.{x.column}", t, x.column, x.to_table) for t, (_, _, own) in tables.items()
                                   for x in own], "link string, from_table string, from_column string, to_table string")
    missing, lost = F.col("key").isNull(), F.col("found").isNull()
    joined = references.join(known.withColumn("found", F.lit(True)), ["link", "key"], "left")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    sums = joined.groupBy("link").agg(
        total(F.col("rows")).alias("rows"), total(F.when(missing, F.col("rows"))).alias("null_rows"),
        total(F.when(lost & ~missing, F.col("rows"))).alias("unmatched_rows"),
        F.count(F.when(lost & ~missing, 1)).alias("unmatched_keys"),
        round_half_up(F.sum(F.when(lost, F.col("cost"))), 2).alias("lost_cost"))
    counts = ["rows", "null_rows", "unmatched_rows", "unmatched_keys"]
    return links.join(sums, "link", "left").select(
        "from_table", "from_column", "to_table", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "lost_cost")
