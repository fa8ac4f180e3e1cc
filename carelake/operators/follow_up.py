"""Whether an inpatient discharge is followed by an outpatient visit within some days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parse import ratio_half_up, year_month
from carelake.operators.readmission import INPATIENT
from carelake.operators.sequence import fill_backward, month_bucket
from carelake.session import materialize

VISITS = ["ambulatory", "outpatient", "wellness"]


def follow_up_after_discharge(encounters: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Discharges, and those followed by a visit, per provider and discharge month.

    A visit of the same patient, at any provider, follows when it starts at or after the stop and at
    most ``days`` calendar days later. Only the first visit after a discharge matters, so discharges
    and visits are put in one order of time and each discharge looks at the next visit; no pairs of
    the two are made. Open stays are no discharges. Columns are ``followed_<n>d`` and ``rate_<n>d``.
    """
    stay = F.col("encounter_class") == F.lit(INPATIENT)
    visit = F.col("encounter_class").isin(VISITS)
    # A visit that starts at the very moment of a stop comes after it.
    events = materialize(encounters.filter((stay & F.col("stop_ts").isNotNull()) | visit).select(
        "patient_id", F.when(stay, F.col("provider_id")).alias("provider_id"), visit.alias("is_visit"),
        F.when(visit, F.col("start_ts")).otherwise(F.col("stop_ts")).alias("at")))
    found = fill_backward(events, ["patient_id"], ["at", "is_visit"], month_bucket("at"),
                          F.when(F.col("is_visit"), F.col("at")), "next_visit")
    gap = F.datediff(F.to_date("next_visit"), F.to_date("at"))
    counts = (found.filter(~F.col("is_visit")).groupBy("provider_id", year_month("at").alias("discharge_month"))
              .agg(F.count(F.lit(1)).alias("discharges"),
                   *[F.count(F.when(gap <= n, 1)).alias(f"followed_{n}d") for n in days]))
    return counts.select("*", *[ratio_half_up(f"followed_{n}d", "discharges", 4).alias(f"rate_{n}d") for n in days])
