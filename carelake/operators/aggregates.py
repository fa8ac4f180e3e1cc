"""Gold aggregates and the reports built on them.

Every aggregate is a single ``groupBy().agg()`` so Spark combines map-side before the shuffle;
a hot group (one provider, payer or class) is pre-reduced in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parse import (money_avg, money_sum, ratio_half_up, safe_ratio,
                                      year_month)
from carelake.operators.readmission import INPATIENT

EMERGENCY = "emergency"


def readmission_by_provider_month(fact: DataFrame) -> DataFrame:
    """Inpatient discharges, readmissions and their rate (4 places) per provider and discharge
    month; open stays form a NULL month."""
    return (fact.filter(F.col("encounter_class") == F.lit(INPATIENT))
            .groupBy("provider_id", year_month("stop_ts").alias("discharge_month"))
            .agg(F.count(F.lit(1)).alias("inpatient_discharges"),
                 F.sum("readmitted_30d").cast("bigint").alias("readmissions"))
            .withColumn("readmission_rate",
                        ratio_half_up("readmissions", "inpatient_discharges", 4)))


def cost_by_condition(conditions: DataFrame, fact: DataFrame) -> DataFrame:
    """Patients, encounters, total and mean claim per condition description.

    Each condition is charged its encounter's whole claim, so totals do not add up across
    conditions, and two codes sharing a description on one encounter count it twice.
    """
    joined = conditions.select("patient_id", "encounter_id", "condition_desc").join(
        fact.select("encounter_id", "total_claim_cost"), "encounter_id")
    return (joined.groupBy("condition_desc")
            .agg(F.count_distinct("patient_id").alias("patients"),
                 F.count_distinct("encounter_id").alias("encounters"),
                 money_sum("total_claim_cost").alias("total_cost"),
                 money_avg("total_claim_cost").alias("avg_cost_per_encounter")))


def utilization_monthly(fact: DataFrame) -> DataFrame:
    """Encounters, distinct patients, total claim and mean stay per start month and class."""
    return (fact.groupBy(year_month("start_ts").alias("month"), "encounter_class")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.count_distinct("patient_id").alias("patients"),
                 money_sum("total_claim_cost").alias("total_cost"),
                 money_avg("length_of_stay_days").alias("avg_los_days")))


def overall_readmission_rate(agg: DataFrame) -> DataFrame:
    """Pooled rate over all providers and months (4 places); 0.0 when there are no discharges."""
    totals = agg.agg(F.coalesce(F.sum("inpatient_discharges"), F.lit(0)).cast("bigint")
                     .alias("inpatient_discharges"),
                     F.coalesce(F.sum("readmissions"), F.lit(0)).cast("bigint")
                     .alias("readmissions"))
    return totals.withColumn("rate", F.coalesce(
        ratio_half_up("readmissions", "inpatient_discharges", 4), F.lit(0.0)))


def cost_by_payer(fact: DataFrame, payers: DataFrame) -> DataFrame:
    """Encounters and unrounded total claim per payer name, costliest first; unknown payers are
    dropped and namesakes merge."""
    joined = fact.select("payer_id", "total_claim_cost").join(payers, "payer_id")
    return (joined.groupBy("payer_name")
            .agg(F.count(F.lit(1)).alias("encounters"), F.sum("total_claim_cost").alias("total_cost"))
            .orderBy(F.col("total_cost").desc_nulls_last(), F.col("payer_name").asc_nulls_first()))


def top_payer(fact: DataFrame, payers: DataFrame) -> DataFrame:
    return cost_by_payer(fact, payers).limit(1)


def provider_readmission_ranking(agg: DataFrame, providers: DataFrame, min_discharges: int = 20
                                 ) -> DataFrame:
    """Pooled unrounded readmission rate per provider name with at least ``min_discharges``."""
    joined = agg.join(providers.select("provider_id", "provider_name"),
                      "provider_id")
    pooled = (joined.groupBy("provider_name")
              .agg(F.sum("inpatient_discharges").cast("bigint").alias("discharges"),
                   F.sum("readmissions").alias("_readmissions"))
              .filter(F.col("discharges") >= min_discharges))
    return (pooled.select("provider_name", "discharges",
                          safe_ratio("_readmissions", "discharges").alias("readmission_rate"))
            .orderBy(F.col("readmission_rate").desc_nulls_last(),
                     F.col("provider_name").asc_nulls_first()))


def top_readmission_providers(agg: DataFrame, providers: DataFrame, n: int = 10,
                              min_discharges: int = 20) -> DataFrame:
    return provider_readmission_ranking(agg, providers, min_discharges).limit(n)


def recent_utilization(monthly: DataFrame, n: int = 24) -> DataFrame:
    """The latest ``n`` rows (not months) of monthly utilization, newest month first."""
    return monthly.orderBy(F.col("month").desc_nulls_last(),
                           F.col("encounter_class").asc_nulls_first()).limit(n)


def top_conditions(by_condition: DataFrame, n: int = 10) -> DataFrame:
    return by_condition.orderBy(F.col("total_cost").desc_nulls_last(),
                                F.col("condition_desc").asc_nulls_first()).limit(n)


def los_by_age_group(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Mean unrounded inpatient stay per age band; stays without a patient match are dropped."""
    inp = fact.filter(F.col("encounter_class") == F.lit(INPATIENT)).select(
        "patient_id", "length_of_stay_days")
    joined = inp.join(patients.select("patient_id", "age_group"), "patient_id")
    return joined.groupBy("age_group").agg(F.count(F.lit(1)).alias("stays"),
                                           F.avg("length_of_stay_days").alias("avg_los_days"))


def er_by_year(fact: DataFrame) -> DataFrame:
    """Emergency encounters per UTC start year."""
    return (fact.filter(F.col("encounter_class") == F.lit(EMERGENCY))
            .groupBy(F.year("start_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("er_encounters")))


def cost_by_provider_specialty(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Encounters, claim cost and pooled readmission rate per provider specialty; unknown
    providers and missing specialties fall in the NULL group."""
    joined = fact.select("provider_id", "encounter_class", "total_claim_cost", "readmitted_30d").join(
        providers.select("provider_id", "specialty"), "provider_id", "left")
    inp = F.col("encounter_class") == F.lit(INPATIENT)
    agg = joined.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("encounters"),
        money_sum("total_claim_cost").alias("total_cost"),
        F.sum(F.when(inp, 1).otherwise(0)).cast("bigint").alias("inpatient_discharges"),
        F.sum("readmitted_30d").alias("_readmissions"))
    return agg.select("specialty", "encounters", "total_cost", "inpatient_discharges",
                      ratio_half_up("_readmissions", F.nullif(F.col("inpatient_discharges"),
                                                              F.lit(0)), 4)
                      .alias("readmission_rate"))


def out_of_pocket_by_payer_year(fact: DataFrame, payers: DataFrame) -> DataFrame:
    """Claim, coverage and patient out-of-pocket sums per payer name and start year."""
    joined = fact.select("payer_id", "start_ts", "total_claim_cost", "payer_coverage",
                         "patient_out_of_pocket").join(payers, "payer_id", "left")
    return (joined.groupBy("payer_name", F.year("start_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("encounters"),
                 money_sum("total_claim_cost").alias("claim_cost"),
                 money_sum("payer_coverage").alias("coverage"),
                 money_sum("patient_out_of_pocket").alias("out_of_pocket"),
                 money_avg("patient_out_of_pocket").alias("avg_out_of_pocket")))


def procedure_cost_by_encounter(procedures: DataFrame) -> DataFrame:
    """Procedure count, distinct codes and exact cost per encounter (NULL is a group)."""
    return procedures.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.count_distinct("procedure_code").alias("distinct_codes"),
        money_sum("base_cost").alias("procedure_cost"))


def procedure_cost_by_code(procedures: DataFrame) -> DataFrame:
    """Volume and cost per procedure code (NULL is a group)."""
    return procedures.groupBy("procedure_code").agg(
        F.max("procedure_desc").alias("procedure_desc"),
        F.count(F.lit(1)).alias("procedures"),
        F.count_distinct("encounter_id").alias("encounters"),
        money_sum("base_cost").alias("total_cost"),
        money_avg("base_cost").alias("avg_cost"))


def los_quantiles_by_class(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stay per class (mergeable quantile sketch; rank
    error at most ``stays / accuracy``)."""
    stays = fact.filter(F.col("length_of_stay_days").isNotNull())
    return stays.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("length_of_stay_days", 0.5, accuracy).alias("p50_los_days"),
        F.percentile_approx("length_of_stay_days", 0.9, accuracy).alias("p90_los_days"))


def claim_quantiles_by_payer(fact: DataFrame, payers: DataFrame, accuracy: int = 10000
                             ) -> DataFrame:
    """Approximate median and 95th percentile of claims per payer name (NULL for unknown)."""
    claims = fact.filter(F.col("total_claim_cost").isNotNull()).select("payer_id", "total_claim_cost")
    joined = claims.join(payers, "payer_id", "left")
    return joined.groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile_approx("total_claim_cost", 0.5, accuracy).alias("p50_claim"),
        F.percentile_approx("total_claim_cost", 0.95, accuracy).alias("p95_claim"))


def approx_patients_by_month_class(fact: DataFrame, log_entries: int = 13) -> DataFrame:
    """Estimated distinct patients per start month and class, for dashboards at scale.

    One theta sketch per group: it holds up to ``2 ** log_entries`` patients and is exact until then,
    so small groups need no pass of their own. The estimate never exceeds the rows.
    """
    found = fact.groupBy(year_month("start_ts").alias("month"), "encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", log_entries)).alias("_estimate"))
    estimate = F.least(F.coalesce("_estimate", F.lit(0)), "encounters").cast("double")
    return found.select("month", "encounter_class", "encounters", estimate.alias("patients_estimate"))


def readmission_by_age_group(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Inpatient discharges, readmissions and pooled rate (4 places) per patient age band and
    discharge year; stays without a patient match fall in the NULL band, open stays in the NULL
    year."""
    inp = fact.filter(F.col("encounter_class") == F.lit(INPATIENT)).select(
        "patient_id", "stop_ts", "readmitted_30d")
    joined = inp.join(patients.select("patient_id", "age_group"), "patient_id", "left")
    return (joined.groupBy("age_group", F.year("stop_ts").alias("discharge_year"))
            .agg(F.count(F.lit(1)).alias("inpatient_discharges"),
                 F.sum("readmitted_30d").cast("bigint").alias("readmissions"))
            .withColumn("readmission_rate",
                        ratio_half_up("readmissions", "inpatient_discharges", 4)))


def provider_los_outliers(fact: DataFrame, providers: DataFrame, min_stays: int = 20,
                          threshold: float = 2.0, accuracy: int = 10000) -> DataFrame:
    """Providers whose mean inpatient stay lies far above their specialty's.

    Each provider with at least ``min_stays`` inpatient stays of known length gets its mean stay;
    within its specialty (NULL for unknown providers or specialties) the median of those means
    and their median absolute deviation give a robust z-score, ``(mean - median) / (1.4826 *
    MAD)``. The provider means are aggregated map-side first; the medians are then windows over
    that one-row-per-provider table, whose specialty groups are bounded by the provider count.
    Providers with z above ``threshold`` are returned; no provider stands out where the deviation is 0.
    """
    stays = fact.filter((F.col("encounter_class") == F.lit(INPATIENT))
                        & F.col("length_of_stay_days").isNotNull())
    per = (stays.groupBy("provider_id")
           .agg(F.count(F.lit(1)).alias("stays"),
                F.avg("length_of_stay_days").alias("avg_los_days"))
           .filter(F.col("stays") >= min_stays))
    per = per.join(providers.select("provider_id", "provider_name", "specialty"),
                   "provider_id", "left")
    # One row per provider: the specialty medians are windows over this small table.
    w = Window.partitionBy("specialty")
    per = per.withColumn("specialty_median_los",
                         F.percentile_approx("avg_los_days", 0.5, accuracy).over(w))
    per = per.withColumn("_mad", F.percentile_approx(
        F.abs(F.col("avg_los_days") - F.col("specialty_median_los")), 0.5, accuracy).over(w))
    z = F.try_divide(F.col("avg_los_days") - F.col("specialty_median_los"),
                     F.nullif(F.col("_mad") * F.lit(1.4826), F.lit(0.0)))
    return (per.withColumn("robust_z", z).filter(F.col("robust_z") > threshold)
            .select("provider_id", "provider_name", "specialty", "stays", "avg_los_days",
                    "specialty_median_los", "robust_z"))
