"""Raw (bronze) rows to typed silver tables, plus data-quality reporting on raw encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parse import (name_hash, parse_date, parse_double, parse_instant,
                                      title_words)
from carelake.operators.dedupe import ORDER_FIRST, latest_per_key

# Direct identifiers that never leave the raw layer.
DIRECT_IDENTIFIERS = ["SSN", "DRIVERS", "PASSPORT", "FIRST", "LAST", "PREFIX", "ADDRESS"]

ENCOUNTER_COLUMNS = ["encounter_id", "patient_id", "provider_id", "payer_id", "organization_id",
                     "start_ts", "stop_ts", "encounter_class", "encounter_code", "encounter_desc",
                     "base_cost", "total_claim_cost", "payer_coverage", "reason_code",
                     "reason_desc", "dq_negative_cost", "dq_stop_before_start"]


def pseudonymize(df: DataFrame, hash_cols: list[str], drop_cols: list[str],
                 out: str = "name_hash", salt: str | None = None) -> DataFrame:
    """Replace identifying columns: add ``out``, the SHA-256 of ``hash_cols`` joined by a space
    (NULL parts skipped, optionally salted), and drop ``drop_cols`` and the hashed columns.

    The hash is stable, so records still link across batches; this is pseudonymization, not
    anonymization.
    """
    hashed = df.withColumn(out, name_hash(*hash_cols, salt=salt))
    return hashed.drop(*{*drop_cols, *hash_cols})


def clean_patients(raw: DataFrame, salt: str | None = None, per_batch: bool = False) -> DataFrame:
    """Newest version of each patient, typed and pseudonymized.

    Names become a SHA-256 ``name_hash``; SSN, licence, passport, prefix, names and street address
    are dropped. Gender and state are upper-cased, city title-cased per space-separated word.
    With ``per_batch`` the newest version is taken per (patient, batch) and ``ingest_date`` is
    kept, giving the update rows of every batch for history.
    """
    keys = ["Id", "ingest_date"] if per_batch else ["Id"]
    latest = latest_per_key(raw.filter(F.col("Id").isNotNull()), keys)
    latest = pseudonymize(latest, ["FIRST", "LAST"], DIRECT_IDENTIFIERS, salt=salt)
    extra = ["ingest_date"] if per_batch else []
    return latest.select(
        F.col("Id").alias("patient_id"),
        parse_date("BIRTHDATE").alias("birth_date"),
        parse_date("DEATHDATE").alias("death_date"),
        "name_hash",
        F.upper("GENDER").alias("gender"),
        F.col("RACE").alias("race"),
        F.col("ETHNICITY").alias("ethnicity"),
        F.col("MARITAL").alias("marital"),
        title_words("CITY").alias("city"),
        F.upper("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.col("ZIP").alias("zip"),
        parse_double("INCOME").alias("income"),
        parse_double("HEALTHCARE_EXPENSES").alias("healthcare_expenses"),
        parse_double("HEALTHCARE_COVERAGE").alias("healthcare_coverage"),
        *extra,
    )


def type_encounters(latest: DataFrame) -> DataFrame:
    """Rename and type raw encounter columns (no dedupe, no filtering)."""
    return latest.select(
        F.col("Id").alias("encounter_id"),
        F.col("PATIENT").alias("patient_id"),
        F.col("PROVIDER").alias("provider_id"),
        F.col("PAYER").alias("payer_id"),
        F.col("ORGANIZATION").alias("organization_id"),
        parse_instant("START").alias("start_ts"),
        parse_instant("STOP").alias("stop_ts"),
        F.lower("ENCOUNTERCLASS").alias("encounter_class"),
        F.col("CODE").alias("encounter_code"),
        F.col("DESCRIPTION").alias("encounter_desc"),
        parse_double("BASE_ENCOUNTER_COST").alias("base_cost"),
        parse_double("TOTAL_CLAIM_COST").alias("total_claim_cost"),
        parse_double("PAYER_COVERAGE").alias("payer_coverage"),
        F.col("REASONCODE").alias("reason_code"),
        F.col("REASONDESCRIPTION").alias("reason_desc"),
    )


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def flag_quality(df: DataFrame) -> DataFrame:
    """Flag negative claims and stops before starts; NULL when an operand is NULL. Rows stay."""
    return df.withColumns({
        "dq_negative_cost": F.col("total_claim_cost") < 0,
        "dq_stop_before_start": F.col("stop_ts") < F.col("start_ts"),
    })


def clean_encounters(raw: DataFrame) -> DataFrame:
    """Newest version of each encounter, typed; dropped when id, patient or start is missing.

    The newest version decides: an invalid newest row hides a valid older one.
    """
    latest = latest_per_key(raw.filter(F.col("Id").isNotNull()), ["Id"])
    typed = type_encounters(latest)
    kept = require_not_null(typed, ["encounter_id", "patient_id", "start_ts"])
    return flag_quality(kept).select(*ENCOUNTER_COLUMNS)


def encounter_rejects(raw: DataFrame) -> DataFrame:
    """Encounters that cleaning removes, with the reason and the batch of the deciding row.

    One row per encounter id whose newest version lacks a patient (``missing_patient``) or a
    parseable start (``bad_start``); rows without an id are counted in one ``missing_id`` row.
    """
    keyed = raw.filter(F.col("Id").isNotNull())
    latest = latest_per_key(keyed, ["Id"])
    reason = (F.when(F.col("PATIENT").isNull(), F.lit("missing_patient"))
              .when(parse_instant("START").isNull(), F.lit("bad_start")))
    rejects = (latest.select(F.col("Id").alias("encounter_id"), "ingest_date", "_source_file",
                             reason.alias("reason"))
               .filter(F.col("reason").isNotNull())
               .withColumn("count", F.lit(1).cast("bigint")))
    missing = (raw.filter(F.col("Id").isNull()).groupBy()
               .agg(F.count(F.lit(1)).alias("count"))
               .filter(F.col("count") > 0)
               .select(F.lit(None).cast("string").alias("encounter_id"),
                       F.lit(None).cast("date").alias("ingest_date"),
                       F.lit(None).cast("string").alias("_source_file"),
                       F.lit("missing_id").alias("reason"), F.col("count")))
    return rejects.unionByName(missing)


def clean_conditions(raw: DataFrame) -> DataFrame:
    """One typed row per (patient, encounter, code), NULLs forming their own group; newest wins."""
    latest = latest_per_key(raw, ["PATIENT", "ENCOUNTER", "CODE"])
    return latest.select(
        F.col("PATIENT").alias("patient_id"),
        F.col("ENCOUNTER").alias("encounter_id"),
        F.col("CODE").alias("snomed_code"),
        F.col("DESCRIPTION").alias("condition_desc"),
        parse_date("START").alias("start_date"),
        parse_date("STOP").alias("stop_date"),
    )


def clean_providers(raw: DataFrame) -> DataFrame:
    """Newest version of each provider, renamed, values exactly as landed."""
    latest = latest_per_key(raw.filter(F.col("Id").isNotNull()), ["Id"])
    return latest.select(
        F.col("Id").alias("provider_id"),
        F.col("ORGANIZATION").alias("organization_id"),
        F.col("NAME").alias("provider_name"),
        F.col("SPECIALITY").alias("specialty"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
    )


def clean_payers(raw: DataFrame) -> DataFrame:
    """Newest name of each payer, exactly as landed; namesakes stay separate payers."""
    latest = latest_per_key(raw.filter(F.col("Id").isNotNull()), ["Id"])
    return latest.select(F.col("Id").alias("payer_id"), F.col("NAME").alias("payer_name"))


def type_procedures(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return raw.select(
        *(keep or []),
        F.col("PATIENT").alias("patient_id"),
        F.col("ENCOUNTER").alias("encounter_id"),
        F.col("CODE").alias("procedure_code"),
        F.col("DESCRIPTION").alias("procedure_desc"),
        parse_double("BASE_COST").alias("base_cost"),
    )


def clean_procedures(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed procedure rows with no dedupe: identical rows are genuine repeats and stay.

    ``keep`` names landed columns to carry along.
    """
    return type_procedures(raw, keep)


def procedures_latest_batch(raw: DataFrame) -> DataFrame:
    """Procedures of each encounter's latest load only, so snapshot reloads do not multiply them.

    The latest load per encounter is found by a partially aggregated ``max`` (cheap even when one
    encounter value, such as NULL, is very common) and kept with a NULL-safe semi join.
    """
    load = F.struct(*[F.col(c) for c in ORDER_FIRST])
    latest = raw.groupBy("ENCOUNTER").agg(F.max(load).alias("_load"))
    latest = latest.select(F.col("ENCOUNTER").alias("_enc"),
                           *[F.col(f"_load.{c}").alias(f"_l{c}") for c in ORDER_FIRST])
    cond = [raw["ENCOUNTER"].eqNullSafe(latest["_enc"])]
    cond += [raw[c] == latest[f"_l{c}"] for c in ORDER_FIRST]
    kept = raw.join(latest, cond, "left_semi")
    return type_procedures(kept)


def quality_summary(encounters: DataFrame) -> DataFrame:
    """One row: clean encounter count and how many carry each quality flag."""
    return encounters.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("dq_negative_cost"), 1).otherwise(0)).cast("bigint")
        .alias("negative_cost_rows"),
        F.sum(F.when(F.col("dq_stop_before_start"), 1).otherwise(0)).cast("bigint")
        .alias("stop_before_start_rows"),
    )


def quality_by_batch(raw: DataFrame) -> DataFrame:
    """Quality counts of landed encounter rows per batch, before any dedupe."""
    start = parse_instant("START")
    stop = parse_instant("STOP")
    cost = parse_double("TOTAL_CLAIM_COST")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return raw.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("Id").isNull() | F.col("PATIENT").isNull()).alias("missing_key_rows"),
        count_if(start.isNull()).alias("bad_start_rows"),
        count_if(cost < 0).alias("negative_cost_rows"),
        count_if(start.isNotNull() & stop.isNotNull() & (stop < start)).alias("stop_before_start_rows"),
        count_if(start.isNotNull() & F.col("STOP").isNull()).alias("open_stay_rows"),
    )


