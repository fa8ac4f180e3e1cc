"""End-to-end jobs over the landed test tables: laws, round trips and stream/batch equality."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from carelake.plans import jobs
from tests.frames import diff, rows_of_spark


def _rows(df):
    return rows_of_spark(df, df.columns)


def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    cols = a.columns
    report = diff(rows_of_spark(a, cols), rows_of_spark(b, cols))
    assert not report, report


def _landed_counts(source):
    con = duckdb.connect()
    out = {}
    for t in ["patients", "encounters", "conditions", "procedures", "providers", "payers"]:
        path = os.path.join(source, f"{t}.parquet")
        for d, n in con.execute(f"SELECT ingest_date, count(*) FROM '{path}' GROUP BY 1").fetchall():
            out[(t, d)] = n
    return out


def test_history_laws(spark, sf001):
    h = jobs.patient_history_all_batches(spark, sf001).collect()
    by = {}
    for r in h:
        by.setdefault(r.patient_id, []).append(r)
    for versions in by.values():
        assert sum(v.is_current for v in versions) == 1
        versions.sort(key=lambda v: v.effective_from)
        for a, b in zip(versions, versions[1:]):
            assert a.effective_to == b.effective_from
        assert versions[-1].effective_to is None
    assert jobs.current_patients(spark, sf001).count() == len(by)


def test_rejects_account_for_every_id(spark, sf001):
    clean = jobs.clean_encounters(spark, sf001).count()
    rejected = jobs.encounter_rejects(spark, sf001).filter(F.col("encounter_id").isNotNull()).count()
    raw = jobs._raw(spark, sf001, "encounters")
    ids = raw.filter(F.col("Id").isNotNull()).select("Id").distinct().count()
    assert clean + rejected == ids


def test_aggregate_laws(spark, sf001):
    fact = jobs.fact_encounters(spark, sf001).cache()
    inpatient = fact.filter(F.col("encounter_class") == "inpatient").count()
    assert fact.count() == jobs.clean_encounters(spark, sf001).count()
    rm = jobs.readmission_by_provider_month(spark, sf001)
    assert rm.agg(F.sum("inpatient_discharges")).first()[0] == inpatient
    um = jobs.utilization_monthly(spark, sf001)
    assert um.agg(F.sum("encounters")).first()[0] == fact.count()
    ep = jobs.readmission_episodes(spark, sf001)
    assert ep.agg(F.sum("stays")).first()[0] == inpatient


def test_approximations_stay_in_bounds(spark, sf001):
    exact = {(r.month, r.encounter_class): r.patients for r in
             jobs.utilization_monthly(spark, sf001).collect()}
    for r in jobs.approx_patients_by_month_class(spark, sf001).collect():
        n = exact[(r.month, r.encounter_class)]
        assert r.patients_estimate <= r.encounters
        if n <= 100:
            assert r.patients_estimate == n
        else:
            assert abs(r.patients_estimate - n) <= 0.05 * n
    fact = jobs.fact_encounters(spark, sf001)
    stays = {}
    for r in fact.filter(F.col("length_of_stay_days").isNotNull()).select(
            "encounter_class", "length_of_stay_days").collect():
        stays.setdefault(r.encounter_class, []).append(r.length_of_stay_days)
    for r in jobs.los_quantiles_by_class(spark, sf001).collect():
        values = sorted(stays[r.encounter_class])
        n = len(values)
        assert r.stays == n and r.p50_los_days <= r.p90_los_days
        for q, v in ((0.5, r.p50_los_days), (0.9, r.p90_los_days)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= tol for k in ranks)


def test_claim_quantiles_rank_bounds(spark, sf001):
    payers = {r.payer_id: r.payer_name for r in jobs.clean_payers(spark, sf001).collect()}
    claims = {}
    for r in jobs.fact_encounters(spark, sf001).filter(F.col("total_claim_cost").isNotNull()) \
            .select("payer_id", "total_claim_cost").collect():
        claims.setdefault(payers.get(r.payer_id), []).append(r.total_claim_cost)
    got = jobs.claim_quantiles_by_payer(spark, sf001).collect()
    assert {r.payer_name for r in got} == set(claims)
    for r in got:
        values = sorted(claims[r.payer_name])
        n = len(values)
        assert r.claims == n and r.p50_claim <= r.p95_claim
        for q, v in ((0.5, r.p50_claim), (0.95, r.p95_claim)):
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(values) if x == v)


def test_landing_round_trip(spark, sf0001):
    counts = {(r.table_name, r.ingest_date): r.rows for r in
              jobs.land_source_tables(spark, sf0001).collect()}
    assert counts == _landed_counts(sf0001)
    back = jobs.read_landing_batch(spark, sf0001).drop("ingest_date", "_source_file")
    given = jobs._raw(spark, sf0001, "encounters").drop("ingest_date", "_ingest_ts", "_source_file")
    _same(back, given)


def test_bronze_counts_match_landed_rows(spark, sf0001):
    counts = {(r.table_name, r.ingest_date): r.rows for r in
              jobs.landing_to_bronze(spark, sf0001).collect()}
    assert counts == _landed_counts(sf0001)


def test_refresh_sizes_resume_and_replay(spark, sf0001):
    full = {(r.layer, r.table_name): r.rows for r in jobs.full_refresh(spark, sf0001).collect()}
    restarted = {(r.layer, r.table_name): r.rows for r in
                 jobs.refresh_restart(spark, sf0001).collect()}
    assert full == restarted
    assert full[("silver", "patients")] == jobs.patient_history_all_batches(spark, sf0001).count()
    silver = {r.table_name: r.rows for r in jobs.bronze_to_silver(spark, sf0001).collect()}
    gold = {r.table_name: r.rows for r in jobs.silver_to_gold(spark, sf0001).collect()}
    for t, n in silver.items():
        if t != "patients":
            assert full[("silver", t)] == n, t
    for t, n in gold.items():
        assert full[("gold", t)] == n, t
    assert gold["dim_date"] == 7670 and silver["_dq_summary"] == 1


def test_query_gold_caps_rows(spark, sf0001):
    out = jobs.query_gold(spark, sf0001).collect()
    assert len(out) == jobs._raw(spark, sf0001, "sql_requests").count()
    ran = [r for r in out if r.status == "ok"]
    assert ran, "no accepted statement ran"
    for r in ran:
        assert r.row_count <= r.applied_limit <= 200
        if r.row_cap is not None:
            assert r.applied_limit == r.row_cap
    assert all(r.status is None for r in out if r.verdict == "rejected")
