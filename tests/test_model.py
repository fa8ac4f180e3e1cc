"""Readmission flags, episodes, the fact, ages, measures and year-on-year on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carelake.operators import aggregates as agg
from carelake.operators import cleaning as cl
from carelake.operators import measures as ms
from carelake.operators import readmission as rd
from carelake.operators import star
from carelake.operators.sequence import fill_forward, month_bucket, with_neighbor
from tests.rows import encounter, landed


def _fact(spark, rows):
    return star.fact_encounters(cl.clean_encounters(landed(spark, "encounters", rows)))


def _flags(spark, rows):
    return {r.encounter_id: r.readmitted_30d for r in
            rd.flag_readmissions(cl.clean_encounters(landed(spark, "encounters", rows))).collect()}


def test_gap_of_30_and_31_calendar_days(spark):
    got = _flags(spark, [
        encounter("a1", "p1", "2020-01-01T00:00:00Z", "2020-01-01T00:01:00Z"),
        encounter("a2", "p1", "2020-01-31T23:59:00Z", "2020-02-02T00:00:00Z"),
        encounter("b1", "p2", "2020-01-01T00:00:00Z", "2020-01-01T23:59:00Z"),
        encounter("b2", "p2", "2020-02-01T00:01:00Z", "2020-02-02T00:00:00Z"),
    ])
    assert got == {"a1": 1, "a2": 0, "b1": 0, "b2": 0}


def test_same_day_overlap_nested_stays_and_other_classes(spark):
    got = _flags(spark, [
        encounter("s1", "p1", "2020-01-01T01:00:00Z", "2020-01-01T20:00:00Z"),
        encounter("s0", "p1", "2019-12-31T10:00:00Z", "2020-01-01T20:00:00Z"),
        encounter("n1", "p2", "2020-01-01T00:00:00Z", "2020-01-10T00:00:00Z"),
        encounter("n2", "p2", "2020-01-05T00:00:00Z", "2020-01-06T00:00:00Z"),
        encounter("n3", "p2", "2020-01-20T00:00:00Z", "2020-01-21T00:00:00Z"),
        encounter("e1", "p3", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z"),
        encounter("e2", "p3", "2020-01-05T00:00:00Z", "2020-01-05T03:00:00Z", cls="emergency"),
        encounter("e3", "p3", "2020-03-01T00:00:00Z", "2020-03-02T00:00:00Z"),
        encounter("o1", "p4", "2020-01-01T00:00:00Z", None),
        encounter("o2", "p4", "2020-01-03T00:00:00Z", "2020-01-04T00:00:00Z"),
    ])
    assert got["s0"] == 1 and got["s1"] == 0
    assert (got["n1"], got["n2"], got["n3"]) == (0, 1, 0)
    assert (got["e1"], got["e2"], got["e3"]) == (0, 0, 0)
    assert (got["o1"], got["o2"]) == (0, 0)


def test_fact_stay_length_key_and_out_of_pocket(spark):
    fact = {r.encounter_id: r for r in _fact(spark, [
        encounter("x", "p", "2019-06-30T22:00:00Z", "2019-07-01T01:00:00Z", cost="10",
                  PAYER_COVERAGE="12.5"),
        encounter("y", "p", "2008-01-01T00:00:00Z", None, cls="wellness", cost=None),
        encounter("z", "p", "2019-06-30T22:00:00Z", "2019-06-30T21:00:00Z", cls="wellness"),
    ]).collect()}
    assert fact["x"].length_of_stay_days == 0.13 and fact["x"].start_date_key == 20190630
    assert fact["x"].patient_out_of_pocket == -2.5
    assert fact["y"].length_of_stay_days is None and fact["y"].start_date_key == 20080101
    assert fact["y"].patient_out_of_pocket is None
    assert fact["z"].length_of_stay_days == -0.04


@pytest.mark.parametrize("birth,end,age", [
    ("2000-06-15", "2018-06-14", 17), ("2000-06-15", "2018-06-15", 18),
    ("2000-02-29", "2001-02-28", 1), ("2000-02-29", "2004-02-28", 3),
    ("2020-06-15", "2018-06-15", -2), ("2000-03-31", "2001-02-28", 0)])
def test_age_in_whole_years(spark, birth, end, age):
    df = spark.createDataFrame([(dt.date.fromisoformat(birth), dt.date.fromisoformat(end))],
                               "b date, e date")
    assert df.select(star.age_years("b", F.col("e")).alias("a")).first().a == age


def test_dim_patient_bands_and_unknown_age(spark):
    cur = spark.createDataFrame(
        [("p1", dt.date(2008, 1, 1), None), ("p2", None, None), ("p3", dt.date(1950, 1, 1),
                                                                  dt.date(1989, 12, 31))],
        "patient_id string, birth_date date, death_date date")
    for c in ["gender", "race", "ethnicity", "city", "state"]:
        cur = cur.withColumn(c, F.lit(None).cast("string"))
    cur = cur.withColumn("income", F.lit(None).cast("double"))
    got = {r.patient_id: r for r in star.dim_patient(cur, dt.date(2025, 6, 30)).collect()}
    assert (got["p1"].age, got["p1"].age_group) == (17, "0-17")
    assert (got["p2"].age, got["p2"].age_group) == (None, "65+")
    assert (got["p3"].age, got["p3"].age_group, got["p3"].is_deceased) == (39, "18-39", True)


def test_cost_year_on_year_with_missing_year(spark):
    fact = _fact(spark, [
        encounter("a", "p", "2018-03-01T00:00:00Z", None, cls="wellness", cost="100"),
        encounter("b", "p", "2019-03-01T00:00:00Z", None, cls="wellness", cost="150"),
        encounter("c", "p", "2021-03-01T00:00:00Z", None, cls="wellness", cost="90"),
        encounter("d", "p", "2009-12-31T00:00:00Z", None, cls="wellness", cost="999"),
    ])
    got = {r.year: (r.total_claim_cost, r.prior_year_cost, r.cost_yoy_pct)
           for r in ms.cost_yoy(fact, "year").collect()}
    assert got == {2018: (100.0, None, None), 2019: (150.0, 100.0, 0.5),
                   2020: (None, 150.0, -1.0), 2021: (90.0, None, None),
                   2022: (None, 90.0, -1.0)}
    months = {(r.year, r.month): r.cost_yoy_pct for r in ms.cost_yoy(fact, "month").collect()}
    assert months[(2019, 3)] == 0.5 and months[(2020, 3)] == -1.0 and (2010, 12) not in months


def test_measures_replace_class_filter(spark):
    rows = [encounter(f"i{k}", f"p{k}", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z")
            for k in range(2)]
    rows += [encounter(f"e{k}", "q", f"2020-01-0{k + 1}T00:00:00Z", "2020-01-09T00:00:00Z",
                       cls="emergency", cost="100" if k else None) for k in range(4)]
    fact = _fact(spark, rows)
    by_class = {r.encounter_class: r for r in ms.measures(fact, by=["encounter_class"]).collect()}
    assert by_class["inpatient"].inpatient_discharges == 2
    assert by_class["emergency"].inpatient_discharges == 2
    assert by_class["inpatient"].er_share_pct == 2.0 and by_class["emergency"].er_share_pct == 1.0
    assert by_class["emergency"].readmission_rate_30d == 0.0
    assert by_class["emergency"].avg_cost_per_encounter == 75.0
    overall = ms.measures(fact).first()
    assert overall.total_encounters == 6 and overall.unique_patients == 3
    assert overall.avg_los_days == 1.0
    emergency_only = ms.measures(fact, class_filter=["emergency"]).first()
    assert emergency_only.total_encounters == 4 and emergency_only.inpatient_discharges == 2


def test_no_discharges(spark):
    fact = _fact(spark, [encounter("w", "p", "2020-01-01T00:00:00Z", None, cls="wellness")])
    agg_rm = agg.readmission_by_provider_month(fact)
    r = agg.overall_readmission_rate(agg_rm).first()
    assert (r.inpatient_discharges, r.readmissions, r.rate) == (0, 0, 0.0)
    m = ms.measures(fact).first()
    assert m.inpatient_discharges is None and m.readmission_rate_30d is None


def test_readmission_rate_rounds_half_up(spark):
    rows = []
    for k in range(32):
        rows.append(encounter(f"s{k}", f"p{k}", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z"))
    rows.append(encounter("t0", "p0", "2020-01-10T00:00:00Z", "2020-03-02T00:00:00Z"))
    got = agg.readmission_by_provider_month(_fact(spark, rows)).collect()
    jan = [r for r in got if r.discharge_month == "2020-01"][0]
    assert (jan.inpatient_discharges, jan.readmissions, jan.readmission_rate) == (32, 1, 0.0313)


def test_provider_threshold(spark):
    rows = [encounter(f"a{k}", f"pa{k}", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z",
                      provider="A") for k in range(19)]
    rows += [encounter(f"b{k}", f"pb{k}", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z",
                       provider="B") for k in range(20)]
    providers = spark.createDataFrame([("A", "Dr A"), ("B", "Dr B")],
                                      "provider_id string, provider_name string")
    ranked = agg.provider_readmission_ranking(agg.readmission_by_provider_month(_fact(spark, rows)),
                                              providers).collect()
    assert [(r.provider_name, r.discharges) for r in ranked] == [("Dr B", 20)]


def _random_stays(n_patients=4, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2019, 1, 1)
    for k in range(n):
        start = base + dt.timedelta(hours=rnd.randint(0, 24 * 500))
        stop = None if rnd.random() < 0.05 else start + dt.timedelta(hours=rnd.randint(-5, 400))
        rows.append(encounter(f"e{k:04d}", f"p{rnd.randint(0, n_patients - 1)}",
                              start.strftime("%Y-%m-%dT%H:%M:%SZ"),
                              stop.strftime("%Y-%m-%dT%H:%M:%SZ") if stop else None,
                              cls=rnd.choice(["inpatient", "inpatient", "emergency"]),
                              cost=str(rnd.randint(1, 500))))
    return rows


def _brute_flags(rows):
    by_patient = {}
    for r in rows:
        if r["ENCOUNTERCLASS"] == "inpatient":
            by_patient.setdefault(r["PATIENT"], []).append(r)
    flags = {r["Id"]: 0 for r in rows}
    for stays in by_patient.values():
        stays.sort(key=lambda r: (r["START"], r["Id"]))
        for a, b in zip(stays, stays[1:]):
            if a["STOP"] is None:
                continue
            gap = (dt.date.fromisoformat(b["START"][:10]) - dt.date.fromisoformat(a["STOP"][:10])).days
            flags[a["Id"]] = 1 if 0 <= gap <= 30 else 0
    return flags


def test_flags_on_hot_patients_match_brute_force(spark):
    rows = _random_stays()
    assert _flags(spark, rows) == _brute_flags(rows)


def test_episodes_match_brute_force(spark):
    rows = _random_stays(seed=11)
    flags = _brute_flags(rows)
    fact = _fact(spark, rows)
    got = {r.first_encounter_id: (r.patient_id, r.stays) for r in rd.readmission_episodes(fact).collect()}
    want = {}
    by_patient = {}
    for r in rows:
        if r["ENCOUNTERCLASS"] == "inpatient":
            by_patient.setdefault(r["PATIENT"], []).append(r)
    for p, stays in by_patient.items():
        stays.sort(key=lambda r: (r["START"], r["Id"]))
        head = None
        for i, s in enumerate(stays):
            if i == 0 or flags[stays[i - 1]["Id"]] != 1:
                head = s["Id"]
                want[head] = (p, 0)
            want[head] = (p, want[head][1] + 1)
    assert got == want
    assert sum(v[1] for v in got.values()) == sum(len(v) for v in by_patient.values())


def test_neighbor_and_fill_across_sparse_buckets(spark):
    rnd = random.Random(5)
    data = [("k", dt.datetime(2015, 1, 1) + dt.timedelta(days=rnd.randint(0, 3000)), f"id{i:03d}",
             i if rnd.random() < 0.2 else None) for i in range(200)]
    df = spark.createDataFrame(data, "k string, t timestamp, id string, v int")
    nxt = {r.id: r.next_id for r in
           with_neighbor(df, ["k"], ["t", "id"], month_bucket("t"), ["id"], "next").collect()}
    prv = {r.id: r.prev_id for r in
           with_neighbor(df, ["k"], ["t", "id"], month_bucket("t"), ["id"], "prev").collect()}
    fil = {r.id: r.f for r in
           fill_forward(df, ["k"], ["t", "id"], month_bucket("t"), F.col("v"), "f").collect()}
    ordered = sorted(data, key=lambda r: (r[1], r[2]))
    last = None
    for i, r in enumerate(ordered):
        assert nxt[r[2]] == (ordered[i + 1][2] if i + 1 < len(ordered) else None)
        assert prv[r[2]] == (ordered[i - 1][2] if i > 0 else None)
        last = r[3] if r[3] is not None else last
        assert fil[r[2]] == last


def test_provider_los_outliers_robust_z(spark):
    import statistics

    rows = []
    means = {"A": 2.0, "B": 2.2, "C": 1.8, "D": 9.0, "E": 2.1}
    for prov, m in means.items():
        for k in range(20):
            start = dt.datetime(2020, 1, 1) + dt.timedelta(days=3 * k)
            stop = start + dt.timedelta(days=m)
            rows.append(encounter(f"{prov}{k}", f"p{prov}{k}", start.strftime("%Y-%m-%dT%H:%M:%SZ"),
                                  stop.strftime("%Y-%m-%dT%H:%M:%SZ"), provider=prov))
    rows.append(encounter("few1", "q", "2020-01-01T00:00:00Z", "2020-01-30T00:00:00Z", provider="F"))
    providers = spark.createDataFrame([(p, f"Dr {p}", "cardio") for p in "ABCDEF"],
                                      "provider_id string, provider_name string, specialty string")
    got = {r.provider_id: r for r in agg.provider_los_outliers(_fact(spark, rows), providers).collect()}
    assert set(got) == {"D"}
    med = statistics.median(means.values())
    mad = statistics.median(abs(v - med) for v in means.values())
    assert got["D"].specialty_median_los == pytest.approx(med)
    assert got["D"].robust_z == pytest.approx((means["D"] - med) / (1.4826 * mad))


def test_cost_year_on_year_by_quarter_and_day(spark):
    fact = _fact(spark, [
        encounter("a", "p", "2019-02-28T10:00:00Z", None, cls="wellness", cost="5"),
        encounter("b", "p", "2020-02-29T10:00:00Z", None, cls="wellness", cost="10"),
        encounter("c", "p", "2019-01-10T10:00:00Z", None, cls="wellness", cost="95"),
        encounter("d", "p", "2020-03-10T10:00:00Z", None, cls="wellness", cost="140"),
    ])
    quarters = {(r.year, r.quarter): (r.total_claim_cost, r.prior_year_cost, r.cost_yoy_pct)
                for r in ms.cost_yoy(fact, "quarter").collect()}
    assert quarters == {(2019, 1): (100.0, None, None), (2020, 1): (150.0, 100.0, 0.5),
                        (2021, 1): (None, 150.0, -1.0)}
    days = {r.date: (r.total_claim_cost, r.prior_year_cost, r.cost_yoy_pct)
            for r in ms.cost_yoy(fact, "day").collect()}
    assert days[dt.date(2020, 2, 29)] == (10.0, 5.0, 1.0)
    assert days[dt.date(2020, 2, 28)] == (None, 5.0, -1.0)
    assert days[dt.date(2019, 2, 28)] == (5.0, None, None)
    assert dt.date(2021, 2, 28) not in days and dt.date(2021, 3, 10) in days
