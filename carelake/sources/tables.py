"""Landed source tables: names, column order and readers.

A landed table holds the raw extract columns as nullable strings, in the order they landed, plus
three lineage columns: ``ingest_date`` (the batch folder date), ``_ingest_ts`` (load time; a batch
loaded again has a later value) and ``_source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source column names in landed order, as the healthcare extracts deliver them.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "patients": ["Id", "BIRTHDATE", "DEATHDATE", "SSN", "DRIVERS", "PASSPORT", "PREFIX", "FIRST",
                 "LAST", "MARITAL", "RACE", "ETHNICITY", "GENDER", "ADDRESS", "CITY", "STATE",
                 "COUNTY", "ZIP", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME"],
    "encounters": ["Id", "START", "STOP", "PATIENT", "ORGANIZATION", "PROVIDER", "PAYER",
                   "ENCOUNTERCLASS", "CODE", "DESCRIPTION", "BASE_ENCOUNTER_COST",
                   "TOTAL_CLAIM_COST", "PAYER_COVERAGE", "REASONCODE", "REASONDESCRIPTION"],
    "conditions": ["START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"],
    "procedures": ["START", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION", "BASE_COST"],
    "providers": ["Id", "ORGANIZATION", "NAME", "GENDER", "SPECIALITY", "ADDRESS", "CITY", "STATE",
                  "ZIP"],
    "payers": ["Id", "NAME"],
}
SOURCE_TABLES = list(SOURCE_COLUMNS)
LINEAGE = ["ingest_date", "_ingest_ts", "_source_file"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one landed (or auxiliary) table stored as Parquet under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def source_columns(df: DataFrame) -> list[str]:
    """The raw extract columns of a landed frame, in landed order."""
    return [c for c in df.columns if c not in LINEAGE and not c.startswith("_")]
