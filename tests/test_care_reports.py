"""Follow-up, census, claims development, cost concentration and lost references on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carelake.operators import census, claims, follow_up, references
from carelake.operators import cleaning as cl
from tests.rows import encounter, landed


def _clean(spark, rows):
    return cl.clean_encounters(landed(spark, "encounters", rows))


def test_follow_up_counts_a_visit_from_the_stop_on(spark):
    got = {r.provider_id: r for r in follow_up.follow_up_after_discharge(_clean(spark, [
        encounter("a", "p1", "2020-01-01T00:00:00Z", "2020-01-05T10:00:00Z", provider="at-stop"),
        encounter("a1", "p1", "2020-01-05T10:00:00Z", None, cls="wellness"),
        encounter("b", "p2", "2020-01-01T00:00:00Z", "2020-01-31T23:00:00Z", provider="day-7"),
        encounter("b1", "p2", "2020-02-07T23:30:00Z", None, cls="outpatient"),
        encounter("c", "p3", "2020-01-01T00:00:00Z", "2020-01-31T10:00:00Z", provider="day-31"),
        encounter("c1", "p3", "2020-03-02T00:00:00Z", None, cls="ambulatory"),
        encounter("d", "p4", "2020-01-01T00:00:00Z", "2020-01-05T10:00:00Z", provider="before"),
        encounter("d1", "p4", "2020-01-05T09:59:59Z", "2020-01-09T10:00:00Z", cls="ambulatory"),
        encounter("d2", "p4", "2020-01-06T09:59:59Z", None, cls="emergency"),
        encounter("e", "p5", "2020-01-01T00:00:00Z", None, provider="open")])).collect()}
    assert {k: (r.discharges, r.followed_7d, r.followed_30d) for k, r in got.items()} == {
        "at-stop": (1, 1, 1), "day-7": (1, 1, 1), "day-31": (1, 0, 0), "before": (1, 0, 0)}
    assert got["at-stop"].discharge_month == "2020-01" and got["day-31"].rate_30d == 0.0


def test_follow_up_equals_all_pairs_for_a_busy_patient(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        start = dt.datetime(2019, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 900))
        stop = start + dt.timedelta(hours=rng.randint(0, 200))
        rows.append(encounter(f"e{i}", rng.choice(["p1", "p1", "p1", "p2"]), f"{start:%Y-%m-%dT%H:%M:%SZ}", f"{stop:%Y-%m-%dT%H:%M:%SZ}",
                              cls=rng.choice(["inpatient", "inpatient", "wellness"])))
    clean = _clean(spark, rows)
    got = follow_up.follow_up_after_discharge(clean).groupBy().sum("discharges", "followed_7d", "followed_30d").first()
    all_rows = clean.collect()
    want = [0, 0, 0]
    for s in (r for r in all_rows if r.encounter_class == "inpatient"):
        gaps = [(v.start_ts.date() - s.stop_ts.date()).days for v in all_rows if v.patient_id == s.patient_id
                and v.encounter_class == "wellness" and v.start_ts >= s.stop_ts]
        want = [want[0] + 1, want[1] + any(g <= 7 for g in gaps), want[2] + any(g <= 30 for g in gaps)]
    assert list(got) == want


def test_census_counts_patients_once_and_both_ends_of_a_stay(spark):
    got = {(r.organization_id, str(r.date)): (r.stays, r.patients, r.admissions, r.discharges)
           for r in census.inpatient_daily_census(_clean(spark, [
               encounter("a", "p1", "2020-01-01T23:00:00Z", "2020-01-03T00:00:00Z", ORGANIZATION="o"),
               encounter("b", "p1", "2020-01-02T01:00:00Z", "2020-01-05T01:00:00Z", ORGANIZATION="o"),
               encounter("c", "p1", "2020-01-02T02:00:00Z", "2020-01-02T03:00:00Z", ORGANIZATION="o"),
               encounter("d", "p2", "2020-01-05T02:00:00Z", "2020-01-05T03:00:00Z", ORGANIZATION="o"),
               encounter("e", "p2", "2035-01-05T02:00:00Z", "2035-01-05T02:00:00Z"),
               encounter("open", "p2", "2020-01-05T02:00:00Z", None, ORGANIZATION="o"),
               encounter("back", "p2", "2020-01-05T02:00:00Z", "2020-01-01T02:00:00Z", ORGANIZATION="o")])).collect()}
    assert got == {("o", "2020-01-01"): (1, 1, 1, 0), ("o", "2020-01-02"): (3, 1, 2, 1), ("o", "2020-01-03"): (2, 1, 0, 1),
                   ("o", "2020-01-04"): (1, 1, 0, 0), ("o", "2020-01-05"): (2, 2, 1, 2), (None, "2035-01-05"): (1, 1, 1, 1)}


def test_claims_are_corrected_moved_and_withdrawn_by_later_batches(spark):
    days = [dt.date(2020, m, 1) for m in (2, 3, 4, 5)]

    def row(batch, *args, loaded=None, **more):
        when = dt.datetime.combine(loaded or days[batch], dt.time(2))
        return encounter(*args, **more) | {"ingest_date": days[batch], "_ingest_ts": when}
    got = {(r.known_at.month, r.month): (r.encounters, r.total_cost, r.completeness) for r in claims.claims_development(
        landed(spark, "encounters", [
            row(0, "a", "p", "2020-01-05T00:00:00Z", None, cost="10"), row(0, "b", "p", "2020-01-06T00:00:00Z", None, cost=None),
            row(1, "a", "p", "2020-01-05T00:00:00Z", None, cost="12.5"),  # corrected
            row(1, "c", "p", "2020-02-05T00:00:00Z", None, cost="1"),
            row(2, "b", "p", "bad", None),  # its newest version is invalid
            row(2, "a", "p", "2019-12-31T00:00:00Z", None, cost="7", loaded=dt.date(2020, 1, 1)),  # older than it seems
            row(3, "c", "p", "2020-01-09T00:00:00Z", None, cost="2")])).collect()}  # another month
    assert got == {(2, "2020-01"): (2, 10.0, 1.0), (3, "2020-01"): (2, 12.5, 1.0), (3, "2020-02"): (1, 1.0, None),
                   (4, "2020-01"): (1, 12.5, 0.5), (4, "2020-02"): (1, 1.0, None), (5, "2020-01"): (2, 14.5, 1.0)}


def test_cost_bands_round_up_to_whole_patients(spark):
    rows = [encounter(f"e{i}", f"p{i:03}", "2020-01-01T00:00:00Z", None, cost=str(i // 2)) for i in range(201)]
    rows += [encounter("n", "p-", "2021-01-01T00:00:00Z", None, cost="0"), encounter("x", "p", "2021-01-01T00:00:00Z", None, cost=None)]
    got = {(r.year, r.top_percent): (r.patients, r.total_cost, r.lowest_cost, r.cost_share)
           for r in claims.cost_concentration(_clean(spark, rows)).collect()}
    assert got[2020, 1] == (3, 100.0 + 99 + 99, 99.0, pytest.approx(298 / 10000))
    assert got[2020, 100][:3] == (201, 10000.0, 0.0) and got[2020, 100][3] == 1.0
    assert len(got) == 10 and got[2021, 1] == (1, 0.0, 0.0, None)


def test_lost_references(spark):
    facts = spark.createDataFrame([("a", 1.0), ("a", None), ("x", 2.0), ("x", 3.0), (None, 4.0), ("A", None)], "k string, cost double")
    targets = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    link = references.Link("k", "targets", targets, "id")
    got = references.unmatched_references({"facts": (facts, "cost", [link]), "others": (facts.limit(0), None, [link])})
    assert sorted(tuple(r) for r in got.collect()) == [
        ("facts", "k", "targets", 6, 1, 3, 2, 9.0), ("others", "k", "targets", 0, 0, 0, 0, None)]


def test_reports_of_no_encounters(spark):
    empty = landed(spark, "encounters", [])
    clean = cl.clean_encounters(empty)
    for found in (follow_up.follow_up_after_discharge(clean), census.inpatient_daily_census(clean),
                  claims.claims_development(empty), claims.cost_concentration(clean)):
        assert found.collect() == []


def test_measures_of_no_encounters_are_one_blank_row(spark):
    from carelake.operators import measures, star

    rows = measures.measures(star.fact_encounters(cl.clean_encounters(landed(spark, "encounters", [])))).collect()
    assert len(rows) == 1 and set(rows[0]) == {None}
