"""Gold star schema: calendar and patient dimensions, the encounter fact and the star join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parse import date_key
from carelake.operators.readmission import with_readmission_flag

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
AS_OF = dt.date(2025, 6, 30)

def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return (end - start).days + 1


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
             ) -> DataFrame:
    """One row per day: ``yyyyMMdd`` key, year, quarter, month, month name, short weekday.

    Generated from ``spark.range`` so no day list passes through the driver.
    """
    days = calendar_days(start, end)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("date"))
            .select(date_key("date").alias("date_key"), "date",
                    F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                    F.month("date").alias("month"),
                    F.date_format("date", "MMMM").alias("month_name"),
                    F.date_format("date", "E").alias("weekday")))


def age_years(birth: str, end) -> F.Column:
    """Whole years from ``birth`` to ``end``; a 29 February birthday completes on 28 February in
    common years (month-end rule of ``months_between``). NULL when birth is NULL."""
    return F.floor(F.months_between(end, F.col(birth), roundOff=False) / 12).cast("bigint")


def age_band(age: str) -> F.Column:
    a = F.col(age)
    return (F.when(a < 18, "0-17").when(a < 40, "18-39").when(a < 65, "40-64").otherwise("65+"))


def dim_patient(current: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Patient dimension from current history versions: age to death or ``as_of``, band, flags."""
    end = F.coalesce(F.col("death_date"), F.lit(as_of))
    return (current.withColumn("age", age_years("birth_date", end))
            .select("patient_id", "gender", "race", "ethnicity", "city", "state", "age",
                    age_band("age").alias("age_group"), "income",
                    F.col("death_date").isNotNull().alias("is_deceased")))


def length_of_stay_days(start: str = "start_ts", stop: str = "stop_ts") -> F.Column:
    """Elapsed seconds / 86400, rounded half up to 2 places exactly; NULL for open stays."""
    secs = (F.unix_seconds(F.col(stop)) - F.unix_seconds(F.col(start))).cast("decimal(20,0)")
    return F.round(secs / F.lit(86400), 2).cast("double")


FACT_COLUMNS = ["encounter_id", "patient_id", "provider_id", "payer_id", "organization_id",
                "encounter_class", "start_ts", "stop_ts", "start_date_key", "length_of_stay_days",
                "base_cost", "total_claim_cost", "payer_coverage", "patient_out_of_pocket",
                "reason_desc", "readmitted_30d"]


def fact_encounters(encounters: DataFrame, days: int = 30, flags: bool = True,
                    inpatient_only: bool = False) -> DataFrame:
    """One row per clean encounter with readmission flag, date key, stay length and
    out-of-pocket cost (claim minus coverage, possibly negative).

    With ``flags=False`` the readmission flag (a per-patient sequence, the one costly step) is
    left out, for reports that never read it. Columns that ``encounters`` lacks are left out too, so
    a report can select what it needs first. ``inpatient_only`` says that all rows are inpatient.
    """
    flagged = with_readmission_flag(encounters, days, inpatient_only=inpatient_only) if flags else encounters
    derived = {
        "start_date_key": date_key("start_ts"),
        "length_of_stay_days": length_of_stay_days(),
        "patient_out_of_pocket": F.col("total_claim_cost") - F.col("payer_coverage"),
    }
    if not {"total_claim_cost", "payer_coverage"} <= set(flagged.columns):
        del derived["patient_out_of_pocket"]
    return flagged.withColumns(derived).select(
        *[c for c in FACT_COLUMNS if c in flagged.columns or c in derived])


def star_join(fact: DataFrame, patients: DataFrame | None = None,
              providers: DataFrame | None = None, payers: DataFrame | None = None,
              calendar: DataFrame | None = None) -> DataFrame:
    """Join the fact many-to-one to the dimensions given, keeping every fact row.

    Only the dimensions a request needs should be passed. The calendar has one row per
    day and is broadcast; for the others Spark chooses by their size.
    """
    out = fact
    if patients is not None:
        out = out.join(patients, "patient_id", "left")
    if providers is not None:
        out = out.join(providers, "provider_id", "left")
    if payers is not None:
        out = out.join(payers, "payer_id", "left")
    if calendar is not None:
        cal = calendar.withColumnRenamed("date_key", "start_date_key")
        out = out.join(F.broadcast(cal), "start_date_key", "left")
    return out
