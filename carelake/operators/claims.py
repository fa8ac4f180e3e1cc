"""How claims develop batch by batch, and how they concentrate on few patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parse import money, parse_double, parse_instant, round_half_up, safe_ratio, year_month
from carelake.operators.dedupe import latest_per_key
from carelake.session import materialize


def claims_development(raw: DataFrame) -> DataFrame:
    """Encounters and claim cost of each start month as they were known at each batch date.

    An encounter counts at a batch date with its newest version landed until then, or not at all when that
    version lacks patient or start. A version that becomes the newest is therefore a change at its batch:
    it adds its own values and takes back those of the version before. Running sums over the changes, few
    once added up per month and batch, give every known state. ``completeness`` compares with the last batch.
    """
    # Patient and start decide whether a version counts; a version that doesn't has no month.
    month = F.when(F.col("PATIENT").isNotNull(), year_month(parse_instant("START")))
    versions = latest_per_key(raw.filter(F.col("Id").isNotNull()), ["Id", "ingest_date"]).select(
        "Id", "ingest_date", F.struct("_ingest_ts", "ingest_date", month.alias("month"),
                                      money(parse_double("TOTAL_CLAIM_COST")).alias("cost")).alias("version"))
    so_far = Window.partitionBy("Id").orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = versions.withColumn("newest", F.max("version").over(so_far))
    newest = newest.withColumn("before", F.lag("newest").over(Window.partitionBy("Id").orderBy("ingest_date")))
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("newest").alias("of")),
                   F.struct(F.lit(-1).alias("sign"), F.col("before").alias("of")))
    changes = (newest.filter(F.col("newest.ingest_date") == F.col("ingest_date"))
               .select("ingest_date", F.explode(both).alias("x"))
               .select("ingest_date", "x.sign", "x.of.month", "x.of.cost").filter(F.col("month").isNotNull())
               .groupBy("ingest_date", "month").agg(
                   F.sum("sign").alias("encounters"), F.sum(F.col("sign") * F.col("cost")).alias("cost"),
                   F.sum(F.when(F.col("cost").isNotNull(), F.col("sign"))).alias("priced")))

    # One row per batch date, numbered in order; months carry on from one change to the next.
    batches = raw.select("ingest_date").distinct().select(
        "ingest_date", F.row_number().over(Window.orderBy("ingest_date")).alias("batch"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("batches"))
    in_order = Window.partitionBy("month").orderBy("batch")
    known = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.join(batches, "ingest_date").select(
        "month", "batch", F.coalesce(F.lead("batch").over(in_order) - 1, "batches").alias("until"),
        *[F.coalesce(F.sum(c).over(known), F.lit(0)).alias(c) for c in ("encounters", "cost", "priced")],
        F.sum("encounters").over(Window.partitionBy("month")).alias("at_last"))
    each = states.filter(F.col("encounters") > 0).withColumn("batch", F.explode(F.sequence("batch", "until")))
    return each.join(batches.select("batch", F.col("ingest_date").alias("known_at")), "batch").select(
        "known_at", "month", F.col("encounters").cast("bigint").alias("encounters"),
        F.when(F.col("priced") > 0, round_half_up("cost", 2)).alias("total_cost"),
        safe_ratio("encounters", "at_last").alias("completeness"))


def cost_concentration(encounters: DataFrame, percents: Sequence[int] = (1, 5, 10, 50, 100)) -> DataFrame:
    """Share of each year's claim cost that falls on its costliest patients, per percentage of patients.

    Patients rank by cost, then id. Ranks are exact without a sorted year in one task: costs are dealt out by
    range, each range counts its patients, and a patient's rank is the number of patients in the ranges
    before plus its place in its own. Bands are rounded up to whole patients.
    """
    claims = encounters.filter(F.col("total_claim_cost").isNotNull())
    patients = claims.groupBy(F.year("start_ts").alias("year"), "patient_id").agg(
        F.round(F.sum(money("total_claim_cost")), 2).alias("cost"))
    order = [F.col("cost").desc(), F.col("patient_id")]
    # The range that a patient lands in is part of the checkpoint, so it can't change on a repeated read.
    ranges = materialize(patients.repartitionByRange("year", *order).withColumn("range", F.spark_partition_id()))
    ahead = Window.partitionBy("year").orderBy("range")
    counts = ranges.groupBy("year", "range").agg(F.count(F.lit(1)).alias("own")).select(
        "year", "range", (F.sum("own").over(ahead) - F.col("own")).alias("before"),
        F.sum("own").over(Window.partitionBy("year")).alias("patients"))
    ranked = ranges.join(counts, ["year", "range"]).withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("year", "range").orderBy(*order)))

    def inside(percent: int):
        return (F.col("rank") - 1) * 100 < F.col("patients") * percent

    bands = ranked.groupBy("year").agg(F.sum("cost").alias("all_cost"), *[x for p in percents for x in (
        F.count(F.when(inside(p), 1)).alias(f"patients_{p}"), F.sum(F.when(inside(p), F.col("cost"))).alias(f"cost_{p}"),
        F.min(F.when(inside(p), F.col("cost"))).alias(f"lowest_{p}"))])
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("top_percent"), F.col(f"patients_{p}").alias("patients"),
                                        F.col(f"cost_{p}").alias("cost"), F.col(f"lowest_{p}").alias("lowest"))
                               for p in percents]))
    return bands.select("year", "all_cost", rows.alias("x")).select(
        "year", "x.top_percent", "x.patients", round_half_up("x.cost", 2).alias("total_cost"),
        round_half_up("x.lowest", 2).alias("lowest_cost"), safe_ratio("x.cost", "all_cost").alias("cost_share"))
