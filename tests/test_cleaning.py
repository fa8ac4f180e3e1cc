"""Cleaning, dedupe and data-quality rules on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

from carelake.operators import cleaning as cl
from carelake.operators.dedupe import latest_per_key
from tests.rows import landed


def test_patient_typing_hash_and_case(spark):
    # Made-up patient rows for the test, including invalid dates and missing names.
    raw = landed(spark, "patients", [
        {"Id": "p1", "BIRTHDATE": "1984-13-40", "DEATHDATE": "2020-02-29", "FIRST": "Ana",
         "LAST": "Ruiz", "GENDER": "f", "CITY": "o'fallon winston-salem ", "STATE": "ma",
         "ZIP": "2134", "INCOME": "n/a", "SSN": "999-00-0000"},
        {"Id": "p2", "BIRTHDATE": "2000-02-29", "FIRST": None, "LAST": None, "GENDER": None,
         "CITY": "ÉCOLE town", "INCOME": "52000"},
        {"Id": None, "FIRST": "ghost"},
    ])
    out = {r.patient_id: r for r in cl.clean_patients(raw).collect()}
    assert set(out) == {"p1", "p2"}
    p1, p2 = out["p1"], out["p2"]
    assert p1.birth_date is None and p1.death_date == dt.date(2020, 2, 29)
    assert p1.name_hash == hashlib.sha256(b"Ana Ruiz").hexdigest()
    assert p2.name_hash == hashlib.sha256(b"").hexdigest()
    assert p1.gender == "F" and p2.gender is None and p1.state == "MA"
    assert p1.city == "O'fallon Winston-salem "
    assert p2.city == "École Town"
    assert p1.zip == "2134" and p1.income is None and p2.income == 52000.0
    out_cols = {c.upper() for c in cl.clean_patients(raw).columns}
    assert not out_cols & set(cl.DIRECT_IDENTIFIERS)


def test_newest_version_wins_and_ties_break_on_columns(spark):
    early = dt.datetime(2020, 1, 1)
    late = dt.datetime(2021, 1, 1)
    raw = landed(spark, "payers", [
        {"Id": "a", "NAME": "Old", "_ingest_ts": early, "ingest_date": dt.date(2020, 1, 1)},
        {"Id": "a", "NAME": "New", "_ingest_ts": late, "ingest_date": dt.date(2020, 2, 1)},
        # Same load time: the later batch date wins.
        {"Id": "b", "NAME": "B1", "_ingest_ts": early, "ingest_date": dt.date(2020, 1, 1)},
        {"Id": "b", "NAME": "B2", "_ingest_ts": early, "ingest_date": dt.date(2020, 3, 1)},
        # Full tie on lineage: the greatest remaining column wins, NULL lowest.
        {"Id": "c", "NAME": None, "_ingest_ts": early},
        {"Id": "c", "NAME": "Zed ", "_ingest_ts": early},
        {"Id": "c", "NAME": "Alpha", "_ingest_ts": early},
    ])
    got = {r.payer_id: r.payer_name for r in cl.clean_payers(raw).collect()}
    assert got == {"a": "New", "b": "B2", "c": "Zed "}


def test_dedupe_ignores_input_order(spark):
    rnd = random.Random(7)
    rows = [{"Id": f"k{rnd.randint(0, 20)}", "NAME": rnd.choice([None, "x", "y", "z"]),
             "_ingest_ts": dt.datetime(2020, 1, rnd.randint(1, 3)),
             "ingest_date": dt.date(2020, rnd.randint(1, 3), 1)} for _ in range(300)]
    a = cl.clean_payers(landed(spark, "payers", rows)).collect()
    rnd.shuffle(rows)
    b = cl.clean_payers(landed(spark, "payers", rows).repartition(7)).collect()
    assert sorted(a) == sorted(b)


def test_latest_per_key_keeps_null_key_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 3), ("a", 2)], "k string, v int")
    from pyspark.sql import functions as F

    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert got == {None: 3, "a": 2}


def test_encounter_cleaning_drops_invalid_newest_version(spark):
    early = dt.datetime(2020, 1, 1)
    late = dt.datetime(2020, 6, 1)
    raw = landed(spark, "encounters", [
        {"Id": "e1", "PATIENT": "p", "START": "2019-02-03T10:00:00Z", "_ingest_ts": early},
        {"Id": "e1", "PATIENT": "p", "START": "bad", "_ingest_ts": late},
        {"Id": "e2", "PATIENT": "p", "START": "2019-02-30T10:00:00Z"},
        {"Id": "e3", "PATIENT": None, "START": "2019-02-03T10:00:00Z"},
        {"Id": "e4", "PATIENT": "p", "START": "2019-03-01T00:00:00Z",
         "STOP": "2019-02-28T23:00:00Z", "ENCOUNTERCLASS": "Inpatient ",
         "TOTAL_CLAIM_COST": "-5", "BASE_ENCOUNTER_COST": "$88.00", "PAYER_COVERAGE": "1,204.10"},
        {"Id": "e5", "PATIENT": "p", "START": "03/04/2019 10:22"},
        {"Id": "e6", "PATIENT": "p", "START": "2019-03-01T00:00:00Z", "TOTAL_CLAIM_COST": "N/A"},
        {"Id": None, "PATIENT": "p", "START": "2019-03-01T00:00:00Z"},
        {"Id": None, "PATIENT": "q", "START": "2019-03-01T00:00:00Z"},
    ])
    clean = {r.encounter_id: r for r in cl.clean_encounters(raw).collect()}
    assert set(clean) == {"e4", "e6"}
    e4 = clean["e4"]
    assert e4.encounter_class == "inpatient " and e4.dq_negative_cost and e4.dq_stop_before_start
    assert e4.base_cost is None and e4.payer_coverage is None
    assert clean["e6"].dq_negative_cost is None and clean["e6"].dq_stop_before_start is None

    rejects = {r.encounter_id: r for r in cl.encounter_rejects(raw).collect()}
    assert {k: v.reason for k, v in rejects.items()} == {
        "e1": "bad_start", "e2": "bad_start", "e3": "missing_patient", "e5": "bad_start",
        None: "missing_id"}
    assert rejects[None]["count"] == 2 and rejects["e1"]["count"] == 1
    assert rejects["e1"]._source_file.endswith("encounters.csv")

    summary = cl.quality_summary(cl.clean_encounters(raw)).first()
    assert (summary.rows, summary.negative_cost_rows, summary.stop_before_start_rows) == (2, 1, 1)


def test_quality_summary_of_nothing(spark):
    empty = cl.clean_encounters(landed(spark, "encounters", []))
    r = cl.quality_summary(empty).first()
    assert r.rows == 0 and r.negative_cost_rows is None and r.stop_before_start_rows is None


def test_quality_by_batch_counts_every_landed_row(spark):
    raw = landed(spark, "encounters", [
        {"Id": "e1", "PATIENT": "p", "START": "2019-02-03T10:00:00Z", "STOP": None},
        {"Id": "e1", "PATIENT": "p", "START": "2019-02-03T10:00:00Z", "STOP": None},
        {"Id": None, "PATIENT": "p", "START": "", "TOTAL_CLAIM_COST": "-1"},
        {"Id": "e2", "PATIENT": None, "START": "2019-02-03T10:00:00Z",
         "STOP": "2019-02-03T09:00:00Z"},
    ])
    r = cl.quality_by_batch(raw).first()
    assert (r.rows, r.missing_key_rows, r.bad_start_rows, r.negative_cost_rows,
            r.stop_before_start_rows, r.open_stay_rows) == (4, 2, 1, 1, 1, 2)


def test_conditions_keep_newest_per_triple_with_null_groups(spark):
    early = dt.datetime(2020, 1, 1)
    late = dt.datetime(2020, 6, 1)
    raw = landed(spark, "conditions", [
        {"PATIENT": "p", "ENCOUNTER": "e", "CODE": "c", "START": "2019-01-01", "STOP": None,
         "DESCRIPTION": "Flu ", "_ingest_ts": early},
        {"PATIENT": "p", "ENCOUNTER": "e", "CODE": "c", "START": "2019-01-01",
         "STOP": "2019-01-09", "DESCRIPTION": "Flu ", "_ingest_ts": late},
        {"PATIENT": None, "ENCOUNTER": "e", "CODE": "c", "START": "bad"},
        {"PATIENT": None, "ENCOUNTER": "e", "CODE": "c", "START": "2019-01-02"},
    ])
    got = sorted(cl.clean_conditions(raw).collect(), key=lambda r: str(r.patient_id))
    assert len(got) == 2
    # Same load: the greater START text ("bad" > "2019-01-02") decides, so the date is NULL.
    assert got[0].patient_id is None and got[0].start_date is None
    assert got[1].stop_date == dt.date(2019, 1, 9) and got[1].condition_desc == "Flu "


def test_procedures_latest_batch_keeps_whole_latest_load(spark):
    b1 = dt.date(2020, 1, 1)
    b2 = dt.date(2020, 2, 1)
    t1 = dt.datetime(2020, 1, 1)
    t2 = dt.datetime(2020, 2, 1)
    same = {"PATIENT": "p", "CODE": "x", "BASE_COST": "10"}
    raw = landed(spark, "procedures", [
        {**same, "ENCOUNTER": "e1", "ingest_date": b1, "_ingest_ts": t1},
        {**same, "ENCOUNTER": "e1", "ingest_date": b2, "_ingest_ts": t2},
        {**same, "ENCOUNTER": "e1", "ingest_date": b2, "_ingest_ts": t2},
        {**same, "ENCOUNTER": "e2", "ingest_date": b1, "_ingest_ts": t1},
        {**same, "ENCOUNTER": None, "ingest_date": b1, "_ingest_ts": t1},
        {**same, "ENCOUNTER": None, "ingest_date": b2, "_ingest_ts": t1},
    ])
    got = [(r.encounter_id) for r in cl.procedures_latest_batch(raw).collect()]
    assert sorted(got, key=str) == sorted(["e1", "e1", "e2", None], key=str)
    assert cl.clean_procedures(raw).count() == 6
