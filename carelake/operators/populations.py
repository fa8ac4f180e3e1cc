"""Comparisons that account for who the patients are: expected readmissions and conditions that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parse import safe_ratio


def provider_readmission_adjusted(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Each provider's readmissions beside those expected from its patients' age band and gender.

    ``stays`` are inpatient rows of the fact. A provider is expected to have the readmission rate that all
    providers together have among patients of the same band and gender; unknown ones form groups of their own.
    The stays are read once and reduced to a row per provider, band and gender; all else works on those.
    """
    cells = (stays.join(patients.select("patient_id", "age_group", "gender"), "patient_id", "left")
             .groupBy("provider_id", "age_group", "gender")
             .agg(F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30d").cast("bigint").alias("readmitted")))
    # At most a row per age band and gender.
    strata = cells.groupBy("age_group", "gender").agg(
        safe_ratio(F.sum("readmitted"), F.sum("stays")).alias("rate"))
    overall = cells.agg(safe_ratio(F.sum("readmitted"), F.sum("stays"))).scalar()
    c, s = cells.alias("c"), strata.alias("s")
    same = F.col("c.age_group").eqNullSafe(F.col("s.age_group")) & F.col("c.gender").eqNullSafe(F.col("s.gender"))
    return c.join(s, same).groupBy("provider_id").agg(
        F.sum("stays").alias("discharges"), F.sum("readmitted").alias("readmissions"),
        F.sum(F.col("stays") * F.col("rate")).alias("expected_readmissions")).select(
        "*", safe_ratio("readmissions", "expected_readmissions").alias("observed_to_expected")).select(
        "*", (F.col("observed_to_expected") * overall).alias("adjusted_rate"))


def comorbidity_pairs(conditions: DataFrame) -> DataFrame:
    """Pairs of conditions that patients have together, with their lift over chance.

    Patients with the same set of conditions are counted as one set first, so pairs are formed once per
    distinct set and not once per patient.
    """
    sets = (conditions.filter(F.col("patient_id").isNotNull() & F.col("snomed_code").isNotNull())
            .groupBy("patient_id").agg(F.array_sort(F.collect_set("snomed_code")).alias("codes"))
            .groupBy("codes").agg(F.count(F.lit(1)).alias("patients")))
    code = F.posexplode("codes").alias("place", "code_a")
    each = sets.select("patients", "codes", code)
    others = F.slice(F.col("codes"), F.col("place") + 2, F.size("codes"))
    both = (each.select("patients", "code_a", F.explode(others).alias("code_b"))
            .groupBy("code_a", "code_b").agg(F.sum("patients").alias("patients_both")))
    having = each.groupBy("code_a").agg(F.sum("patients").alias("patients_a"))  # a row per code
    chance = F.col("patients_a").cast("double") * F.col("patients_b")
    return (both.join(having, "code_a")
            .join(having.select(F.col("code_a").alias("code_b"), F.col("patients_a").alias("patients_b")), "code_b")
            .select("code_a", "code_b", "patients_both", "patients_a", "patients_b",
                    (F.col("patients_both") * sets.agg(F.sum("patients")).scalar() / chance).alias("lift")))
