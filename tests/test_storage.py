"""Landing round trip of awkward values, versioned tables, and a two-batch refresh with resume."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.plans import refresh as rf
from carelake.session import new_work_dir
from carelake.sources.lake import Lake, cluster_by_date
from tests.rows import encounter, landed


def test_lake_tables_are_packed_tightly(spark):
    lake = Lake(spark, new_work_dir(spark, "t-packed"))
    lake.append_bronze(landed(spark, "encounters", [encounter("e", "p", "2020-01-01", None)]), "encounters")
    lake.replace_table(spark.range(3), "silver", "ids")
    for table in (lake.read_bronze("encounters"), lake.read_table("silver", "ids")):
        assert table.count() and all(name.endswith(".zstd.parquet") for name in table.inputFiles())


def test_only_rows_scattered_over_dates_are_moved_before_a_write(spark):
    def days(number):
        return spark.range(0, 4000, 1, 20).select("id", F.date_add(F.lit(dt.date(2020, 1, 1)), number).alias("ingest_date"))

    ordered, scattered = days((F.col("id") / 200).cast("int")), days((F.col("id") % 20).cast("int"))
    assert cluster_by_date(ordered) is ordered
    lake = Lake(spark, new_work_dir(spark, "t-dates"))
    for name, df in (("ordered", ordered), ("scattered", scattered)):
        lake.append_bronze(df, name)
        assert lake.read_bronze(name).count() == 4000 and len(lake.read_bronze(name).inputFiles()) <= 40


def test_half_written_version_is_never_read(spark):
    lake = Lake(spark, new_work_dir(spark, "t-versions"))
    lake.replace_table(spark.range(3), "gold", "t")
    lake.replace_table(spark.range(5), "gold", "t")
    # A failed writer left a folder without a commit marker.
    broken = lake.path("gold", "t") + "/v=3"
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(broken)
    assert not os.path.exists(broken.replace("file:", "") + "/_SUCCESS")
    assert lake.read_table("gold", "t").count() == 5
    lake.replace_table(spark.range(9), "gold", "t")
    assert lake.read_table("gold", "t").count() == 9 and lake.versions("gold", "t")[-1][0] == 4


def _two_batches(spark):
    b1, b2 = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    t1, t2 = dt.datetime(2020, 1, 1, 2), dt.datetime(2020, 2, 1, 2)
    tables = {
        "patients": landed(spark, "patients", [
            {"Id": "p1", "CITY": "a", "BIRTHDATE": "1980-01-01", "ingest_date": b1, "_ingest_ts": t1},
            {"Id": "p1", "CITY": "b", "BIRTHDATE": "1980-01-01", "ingest_date": b2, "_ingest_ts": t2},
            {"Id": "p2", "CITY": "c", "ingest_date": b2, "_ingest_ts": t2}]),
        "encounters": landed(spark, "encounters", [
            {**encounter("e1", "p1", "2020-01-05T00:00:00Z", "2020-01-06T00:00:00Z"),
             "ingest_date": b1, "_ingest_ts": t1},
            {**encounter("e2", "p1", "2020-01-20T00:00:00Z", "2020-01-21T00:00:00Z"),
             "ingest_date": b2, "_ingest_ts": t2}]),
        "conditions": landed(spark, "conditions", [
            {"PATIENT": "p1", "ENCOUNTER": "e1", "CODE": "c", "DESCRIPTION": "Flu",
             "ingest_date": b1, "_ingest_ts": t1}]),
        "procedures": landed(spark, "procedures", [
            {"PATIENT": "p1", "ENCOUNTER": "e1", "CODE": "x", "BASE_COST": "5",
             "ingest_date": b1, "_ingest_ts": t1}]),
        "providers": landed(spark, "providers", [
            {"Id": "prov-1", "NAME": "Dr One", "ingest_date": b1, "_ingest_ts": t1}]),
        "payers": landed(spark, "payers", [
            {"Id": "pay-1", "NAME": "Plan", "ingest_date": b1, "_ingest_ts": t1}]),
    }
    return tables


def _sizes(df):
    return {(r.layer, r.table_name): r.rows for r in df.collect()}


@pytest.mark.parametrize("stop", ["bronze", "history", "silver", "gold-fact", "gold"])
def test_refresh_resumes_after_any_stage(spark, stop):
    tables = _two_batches(spark)
    straight = _sizes(rf.refresh(spark, tables, new_work_dir(spark, "t-straight")))
    root = new_work_dir(spark, "t-resume")
    with pytest.raises(rf.RefreshHalted):
        rf.refresh(spark, tables, root, halt_after=stop)
    resumed = _sizes(rf.refresh(spark, tables, root))
    assert resumed == straight
    assert straight[("silver", "patients")] == 3 and straight[("gold", "fact_encounters")] == 2
    lake = Lake(spark, root)
    assert lake.read_bronze("encounters").count() == 2
    # Replaying the latest batch changes nothing.
    assert _sizes(rf.refresh(spark, tables, root)) == straight
    fact = {r.encounter_id: r.readmitted_30d for r in lake.read_table("gold", "fact_encounters").collect()}
    assert fact == {"e1": 1, "e2": 0}


def test_fact_is_laid_out_by_patient_for_lookups(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = [(f"p{i * 37 % 100:02}", f"e{i:03}") for i in range(300)]
    lake.replace_table(spark.createDataFrame(rows, "patient_id string, encounter_id string"), "gold", "fact_encounters")
    rf.order_for_lookups(lake)
    stored = lake.read_table("gold", "fact_encounters").select("*", "_metadata.file_name").collect()
    stored.sort(key=lambda r: r.file_name)  # files are numbered in order of patients, and so are the rows in each
    assert [(r.patient_id, r.encounter_id) for r in stored] == sorted(rows)
