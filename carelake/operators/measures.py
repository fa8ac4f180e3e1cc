"""Dashboard measures with BI filter-context semantics, year-on-year cost and the latest summary.

A measure is evaluated per cell: the rows selected by the grouping keys (``by``) and the caller's
class filter. Three measures fix the encounter class themselves (inpatient discharges, mean
inpatient stay, emergency encounters); a fixed class *replaces* any class filter or class slice,
so they are computed over the cell without its class restriction. All of it is one grouped
aggregation with conditional sums; when the class is itself a grouping key, the class-fixed
measures are summed back over the other keys with a window on the (small) aggregated result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parse import nonzero, safe_ratio
from carelake.operators.aggregates import EMERGENCY
from carelake.operators.readmission import INPATIENT
from carelake.operators.star import CALENDAR_END, CALENDAR_START, dim_date

MEASURES = ["total_encounters", "unique_patients", "visits_per_patient", "total_claim_cost",
            "avg_cost_per_encounter", "payer_coverage_pct", "inpatient_discharges",
            "readmissions_30d", "readmission_rate_30d", "avg_los_days", "er_encounters",
            "er_share_pct"]
CLASS = "encounter_class"


def measures(star: DataFrame, by: Sequence[str] = (), class_filter: Sequence[str] | None = None,
             names: Sequence[str] | None = None) -> DataFrame:
    """The dashboard measures (all twelve, or ``names``) per ``by`` group under an optional class
    filter.

    Returns one row per group in which at least one measure is non-NULL; without groups and filter, always
    one row. Counts of nothing are
    NULL (a blank), sums of nothing are NULL, and any division by NULL or zero gives NULL.
    """
    wanted = list(names) if names else MEASURES
    unknown = set(wanted) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    by = list(by)
    cls = F.col(CLASS)
    in_cell = cls.isin(list(class_filter)) if class_filter else F.lit(True)
    inpatient = cls == F.lit(INPATIENT)
    emergency = cls == F.lit(EMERGENCY)
    los = F.col("length_of_stay_days")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    agg = star.groupBy(*by).agg(
        count_if(in_cell).alias("_n"),
        F.count_distinct(F.when(in_cell, F.col("patient_id"))).alias("_patients"),
        F.sum(F.when(in_cell, F.col("total_claim_cost"))).alias("total_claim_cost"),
        F.sum(F.when(in_cell, F.col("payer_coverage"))).alias("_coverage"),
        F.sum(F.when(in_cell, F.col("readmitted_30d"))).cast("bigint").alias("readmissions_30d"),
        count_if(inpatient).alias("_inp"),
        F.sum(F.when(inpatient, los)).alias("_los_sum"),
        F.count(F.when(inpatient, los)).alias("_los_n"),
        count_if(emergency).alias("_er"),
    )
    if CLASS in by:
        # The fixed-class measures ignore the cell's own class: re-total them over the other keys.
        others = [k for k in by if k != CLASS]
        w = Window.partitionBy(*others)
        agg = agg.withColumns({c: F.sum(c).over(w) for c in ["_inp", "_los_sum", "_los_n", "_er"]})

    out = from_totals(agg, by)
    if not by and not class_filter:
        return out.select(*wanted)
    any_value = F.lit(False)
    for m in wanted:
        any_value = any_value | F.col(m).isNotNull()
    return out.filter(any_value).select(*by, *wanted)


def from_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """The twelve measures of rows that hold each cell's counts and sums."""
    out = totals.select(
        *by,
        nonzero("_n").alias("total_encounters"),
        nonzero("_patients").alias("unique_patients"),
        "total_claim_cost",
        "_coverage",
        "readmissions_30d",
        nonzero("_inp").alias("inpatient_discharges"),
        safe_ratio("_los_sum", "_los_n").alias("avg_los_days"),
        nonzero("_er").alias("er_encounters"),
    )
    return out.select(
        *by,
        "total_encounters", "unique_patients",
        safe_ratio("total_encounters", "unique_patients").alias("visits_per_patient"),
        "total_claim_cost",
        safe_ratio("total_claim_cost", "total_encounters").alias("avg_cost_per_encounter"),
        safe_ratio("_coverage", "total_claim_cost").alias("payer_coverage_pct"),
        "inpatient_discharges", "readmissions_30d",
        safe_ratio("readmissions_30d", "inpatient_discharges").alias("readmission_rate_30d"),
        "avg_los_days", "er_encounters",
        safe_ratio("er_encounters", "total_encounters").alias("er_share_pct"),
    )


# Calendar periods as consecutive integers: (period index, periods per year, output columns).
_GRAINS = {
    "year": (lambda y, q, m: y, 1, ["year"]),
    "quarter": (lambda y, q, m: y * 4 + q - 1, 4, ["year", "quarter"]),
    "month": (lambda y, q, m: y * 12 + m - 1, 12, ["year", "month"]),
}


def _change(cur: str, prior: str) -> F.Column:
    return F.try_divide(F.coalesce(F.col(cur), F.lit(0.0)) - F.col(prior),
                        F.nullif(F.col(prior), F.lit(0.0)))


def cost_yoy(fact: DataFrame, grain: str = "year", start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Total claim per calendar period against the same period a year earlier.

    Costs are aggregated per period first (one row per period, bounded by the calendar); the
    prior period is found by an equi-join on the shifted period key, so a period without cost
    still yields its row when the year before had cost (change -1), and one without a prior has
    change NULL. Only facts starting inside the calendar count. At day grain the prior day is the
    same date a year earlier, 29 February looking back to 28 February.
    """
    day = F.to_date("start_ts")
    inside = fact.filter(day.between(F.lit(start), F.lit(end)))
    if grain == "day":
        return _cost_yoy_daily(inside, start, end)
    if grain not in _GRAINS:
        raise ValueError("grain must be 'year', 'quarter', 'month' or 'day'")
    index, per_year, keys = _GRAINS[grain]
    cur = (inside.groupBy(index(F.year(day), F.quarter(day), F.month(day)).cast("int").alias("_p"))
           .agg(F.sum("total_claim_cost").alias("total_claim_cost")))
    prior = cur.select((F.col("_p") + per_year).alias("_p"),
                       F.col("total_claim_cost").alias("prior_year_cost"))
    both = cur.join(prior, "_p", "full_outer")
    q0, q1 = (start.month - 1) // 3 + 1, (end.month - 1) // 3 + 1
    both = both.filter(F.col("_p").between(index(start.year, q0, start.month),
                                           index(end.year, q1, end.month)))
    p = F.col("_p")
    parts = {"year": F.floor(p / per_year).cast("int"),
             "quarter": (p % 4 + 1).cast("int"), "month": (p % 12 + 1).cast("int")}
    res = both.select(*[parts[k].alias(k) for k in keys], "total_claim_cost", "prior_year_cost",
                      _change("total_claim_cost", "prior_year_cost").alias("cost_yoy_pct"))
    return res.filter(F.col("total_claim_cost").isNotNull() | F.col("prior_year_cost").isNotNull())


def _cost_yoy_daily(inside: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Day grain: every calendar day joined to its own and its year-earlier cost."""
    daily = inside.groupBy(F.to_date("start_ts").alias("date")).agg(
        F.sum("total_claim_cost").alias("total_claim_cost"))
    cal = dim_date(inside.sparkSession, start, end).select("date")
    cur = daily
    prior = cur.select(F.col("date").alias("_prior_date"),
                       F.col("total_claim_cost").alias("prior_year_cost"))
    both = (cal.join(cur, "date", "left")
            .withColumn("_prior_date", F.add_months("date", -12))
            .join(prior, "_prior_date", "left"))
    res = both.select("date", "total_claim_cost", "prior_year_cost",
                      _change("total_claim_cost", "prior_year_cost").alias("cost_yoy_pct"))
    return res.filter(F.col("total_claim_cost").isNotNull() | F.col("prior_year_cost").isNotNull())


def latest_summary(log: DataFrame) -> DataFrame:
    """Text of the newest summary: greatest time, then greatest text (NULL lowest). No row when
    the log is empty. One partially aggregated ``max`` of a struct: order-independent."""
    best = log.agg(F.max(F.struct("generated_at", "summary")).alias("_b"))
    return best.filter(F.col("_b").isNotNull()).select(
        F.col("_b.generated_at").alias("generated_at"), F.col("_b.summary").alias("summary"))
