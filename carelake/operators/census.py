"""Inpatients present per organization and day, as a sweep over the days on which something changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.readmission import INPATIENT

COUNTS = ["stays", "patients", "admissions", "discharges"]


def _change(day: Column, **by: int) -> Column:
    return F.struct(day.alias("date"), *[F.lit(by.get(c, 0)).alias(c) for c in COUNTS])


def inpatient_daily_census(encounters: DataFrame) -> DataFrame:
    """Stays and distinct patients present, admissions and discharges per organization and day.

    A stay is present on every date from its start to its stop, both included; open and reversed stays
    take no part. A stay adds one on its first day and takes one off after its last. A patient's
    overlapping stays are first cut into stretches that don't overlap, so that each day counts the patient
    once. Running sums over these changes give the census of a day on which something changes; the days up to
    the next change repeat it. The work so grows with stays and with days shown, not with their product.
    """
    start, stop = F.to_date("start_ts"), F.to_date("stop_ts")
    stays = (encounters.filter((F.col("encounter_class") == F.lit(INPATIENT)) & (F.col("stop_ts") >= F.col("start_ts")))
             .select("organization_id", "patient_id", start.alias("first"), stop.alias("last")))
    # One row per patient and first day: of stays that begin together, the longest covers the others.
    days = stays.groupBy("organization_id", "patient_id", "first").agg(F.max("last").alias("last"))
    before = (Window.partitionBy("organization_id", "patient_id").orderBy("first")
              .rowsBetween(Window.unboundedPreceding, -1))
    begin = F.greatest("first", F.date_add(F.max("last").over(before), 1))
    pieces = days.select("organization_id", begin.alias("first"), "last").filter(F.col("first") <= F.col("last"))

    def changes(rows: DataFrame, *found: Column) -> DataFrame:
        return rows.select("organization_id", F.explode(F.array(*found)).alias("x")).select("organization_id", "x.*")

    after = F.date_add("last", 1)
    own = changes(stays, _change(F.col("first"), stays=1, admissions=1), _change(F.col("last"), discharges=1),
                  _change(after, stays=-1))
    own = own.unionByName(changes(pieces, _change(F.col("first"), patients=1), _change(after, patients=-1)))
    daily = own.groupBy("organization_id", "date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    # From here on there is at most one row per organization and day.
    order = Window.partitionBy("organization_id").orderBy("date")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shown = (daily.withColumns({"stays": F.sum("stays").over(so_far), "patients": F.sum("patients").over(so_far),
                                "until": F.date_sub(F.lead("date").over(order), 1)})
             .filter(F.col("stays") > 0))
    each = shown.withColumn("day", F.explode(F.sequence("date", "until")))
    changed = F.col("day") == F.col("date")
    return each.select("organization_id", F.col("day").alias("date"), "stays", "patients",
                       *[F.when(changed, F.col(c)).otherwise(0).cast("bigint").alias(c)
                         for c in ("admissions", "discharges")])
