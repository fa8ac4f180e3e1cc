"""Stored summaries of the encounter fact that answer the dashboard measures for any slice.

:func:`summarize` reads the fact once and keeps one row per combination of the dimensions: counts and
sums, which add up exactly, and a sketch of the patients, which can be merged. :func:`slices` answers
any choice of dimensions from those rows alone, so its cost depends on the number of combinations and
not on the number of encounters.

A theta sketch keeps the smallest hashes of the patients it saw. Up to ``2 ** PATIENT_BITS`` patients it
holds them all and the count is exact; beyond, its standard error is 0.8 percent. One sketch takes 256 KB
at most, however many patients it stands for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.aggregates import EMERGENCY
from carelake.operators.measures import CLASS, from_totals
from carelake.operators.readmission import INPATIENT

DIMENSIONS = ["year", "payer_name", CLASS, "age_group"]
PATIENT_BITS = 14
SUMS = ["_n", "total_claim_cost", "_coverage", "readmissions_30d", "_inp", "_los_sum", "_los_n", "_er"]
BY_CLASS = ["_inp", "_los_sum", "_los_n", "_er"]  # measures that choose their class themselves


def summarize(star: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """One row of mergeable totals per combination of ``dimensions`` that has an encounter."""
    inpatient, emergency = F.col(CLASS) == INPATIENT, F.col(CLASS) == EMERGENCY
    days = F.when(inpatient, F.col("length_of_stay_days"))
    return star.groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
        F.sum("payer_coverage").alias("_coverage"),
        F.sum("readmitted_30d").cast("bigint").alias("readmissions_30d"),
        F.count_if(inpatient).alias("_inp"), F.sum(days).alias("_los_sum"), F.count(days).alias("_los_n"),
        F.count_if(emergency).alias("_er"),
        F.theta_sketch_agg("patient_id", PATIENT_BITS).alias("_sketch"))


def subsets(dimensions: Sequence[str] = DIMENSIONS) -> list[list[str]]:
    """Every choice of dimensions, the empty one included."""
    found: list[list[str]] = [[]]
    for name in dimensions:
        found += [[*chosen, name] for chosen in found]
    return found


def slices(summary: DataFrame, choices: Sequence[Sequence[str]] | None = None,
           dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The twelve measures per value combination of each choice of dimensions (default: all choices).

    ``slice_by`` names a row's dimensions, joined by commas; the others are NULL in it. NULL is a value of
    its own. Rows of ``summary`` may be filtered before, which restricts every measure; inpatient
    discharges, mean stay and emergency encounters replace only the class of their row. No summary rows
    give no rows.
    """
    wanted = [[d for d in dimensions if d in chosen] for chosen in (subsets(dimensions) if choices is None else choices)]
    outside = F.grouping_id(*dimensions)
    totals = summary.groupingSets([[F.col(d) for d in chosen] for chosen in wanted],
                                  *[F.col(d) for d in dimensions]).agg(
        outside.alias("_outside"), *[F.sum(c).alias(c) for c in SUMS],
        F.theta_sketch_estimate(F.theta_union_agg("_sketch", PATIENT_BITS)).cast("double").alias("_patients"))
    width = len(dimensions)
    names = [F.when(F.col("_outside").bitwiseAND(1 << (width - 1 - i)) == 0, F.lit(d))
             for i, d in enumerate(dimensions)]
    cell = Window.partitionBy("_outside", *[d for d in dimensions if d != CLASS])
    totals = totals.withColumns({"slice_by": F.concat_ws(",", *names),
                                 **{c: F.sum(c).over(cell) for c in BY_CLASS}})
    return from_totals(totals.filter(F.col("_n") > 0), ["slice_by", *dimensions])
