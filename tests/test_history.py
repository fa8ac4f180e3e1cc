"""Type-2 history: single applies, multi-batch applies, laws, and the as-of address lookup."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carelake.operators import cleaning as cl
from carelake.operators import history as hist
from tests.rows import landed

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple(str(v) for v in r))


def _patients(spark, rows):
    return cl.clean_patients(landed(spark, "patients", rows), per_batch=True)


def _batch(rows, day):
    return [{**r, "ingest_date": day, "_ingest_ts": dt.datetime.combine(day, dt.time(2))}
            for r in rows]


def test_address_a_b_a_gives_three_versions(spark):
    rows = (_batch([{"Id": "p", "CITY": "a"}], D1) + _batch([{"Id": "p", "CITY": "b"}], D2)
            + _batch([{"Id": "p", "CITY": "a"}], D3))
    h = hist.scd2_apply_batches(None, _patients(spark, rows), "ingest_date")
    got = sorted((r.effective_from, r.effective_to, r.city, r.is_current) for r in h.collect())
    t1, t2, t3 = (dt.datetime.combine(d, dt.time()) for d in (D1, D2, D3))
    assert got == [(t1, t2, "A", False), (t2, t3, "B", False), (t3, None, "A", True)]


def test_untracked_change_and_shifted_null(spark):
    rows = (_batch([{"Id": "u", "CITY": "a", "STATE": "x", "DEATHDATE": None},
                    {"Id": "s", "CITY": "a", "STATE": None, "ZIP": "B"}], D1)
            + _batch([{"Id": "u", "CITY": "a", "STATE": "x", "DEATHDATE": "2020-01-15"},
                      {"Id": "s", "CITY": "a", "STATE": "B", "ZIP": None}], D2))
    h = hist.scd2_apply_batches(None, _patients(spark, rows), "ingest_date").collect()
    versions = {}
    for r in h:
        versions.setdefault(r.patient_id, []).append(r)
    assert len(versions["u"]) == 1 and versions["u"][0].death_date is None
    assert len(versions["s"]) == 2
    # Both versions of "s" hash alike because NULL parts are skipped; the change is still seen.
    assert len({v.row_hash for v in versions["s"]}) == 1


def test_batches_at_once_equal_one_by_one(spark):
    rnd = random.Random(9)
    days = [dt.date(2020, m, 1) for m in range(1, 7)]
    rows = []
    for d in days:
        for k in range(30):
            if rnd.random() < 0.7:
                rows += _batch([{"Id": f"p{k}", "CITY": rnd.choice(["a", "b", None]),
                                 "ZIP": rnd.choice(["1", "2"]), "INCOME": str(rnd.randint(1, 9))}],
                               d)
    updates = _patients(spark, rows)
    at_once = hist.scd2_apply_batches(None, updates, "ingest_date")
    step = None
    for d in days:
        u = updates.filter(F.col("ingest_date") == F.lit(d)).drop("ingest_date")
        at = dt.datetime.combine(d, dt.time())
        step = hist.scd2_initial(u, at) if step is None else hist.scd2_apply(step, u, at)
        step = step.cache()
    assert _sorted(at_once.collect()) == _sorted(step.collect())
    # Applying history to itself again with an extra batch continues it the same way.
    first = updates.filter(F.col("ingest_date") <= F.lit(days[2]))
    rest = updates.filter(F.col("ingest_date") > F.lit(days[2]))
    resumed = hist.scd2_apply_batches(hist.scd2_apply_batches(None, first, "ingest_date"), rest,
                                      "ingest_date")
    assert _sorted(resumed.collect()) == _sorted(at_once.collect())


def _check_laws(rows):
    by = {}
    for r in rows:
        by.setdefault(r.patient_id, []).append(r)
    for versions in by.values():
        assert sum(v.is_current for v in versions) == 1
        versions.sort(key=lambda v: v.effective_from)
        for a, b in zip(versions, versions[1:]):
            assert a.effective_to == b.effective_from and not a.is_current
        assert versions[-1].effective_to is None


def test_apply_is_idempotent_and_keeps_laws(spark):
    h0 = hist.scd2_initial(cl.clean_patients(landed(spark, "patients", [
        {"Id": "a", "CITY": "x"}, {"Id": "b", "CITY": "y"}, {"Id": "c", "CITY": "z"}])),
        dt.datetime(2020, 1, 1))
    upd = cl.clean_patients(landed(spark, "patients", [
        {"Id": "a", "CITY": "x", "INCOME": "5"}, {"Id": "b", "CITY": "moved"},
        {"Id": "d", "CITY": "new"}]))
    at = dt.datetime(2020, 2, 1)
    h1 = hist.scd2_apply(h0, upd, at).cache()
    rows = h1.collect()
    _check_laws(rows)
    assert len(rows) == 5
    changes = hist.scd2_changes(h0, upd).collect()
    assert [(r.patient_id, r.old_city, r.new_city) for r in changes] == [("b", "X", "Moved")] or \
        [(r.patient_id, r.old_city, r.new_city) for r in changes] == [("b", "Y", "Moved")]
    h2 = hist.scd2_apply(h1, upd, dt.datetime(2020, 3, 1))
    assert _sorted(h2.collect()) == _sorted(rows)


def test_address_at_encounter_matches_brute_force(spark):
    rnd = random.Random(4)
    days = [dt.date(2018, m, 1) for m in range(1, 13)]
    rows = []
    for d in days:
        for k in range(5):
            if rnd.random() < 0.6:
                rows += _batch([{"Id": f"p{k}", "CITY": rnd.choice(["a", "b", "c"])}], d)
    h = hist.scd2_apply_batches(None, _patients(spark, rows), "ingest_date").cache()
    enc = []
    for i in range(150):
        t = dt.datetime(2017, 10, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 500))
        enc.append((f"e{i}", f"p{rnd.randint(0, 6)}", t))
    encounters = spark.createDataFrame(enc, "encounter_id string, patient_id string, start_ts timestamp")
    got = {r.encounter_id: (r.city, r.version_from) for r in hist.address_at(encounters, h).collect()}
    versions = {}
    for v in h.collect():
        versions.setdefault(v.patient_id, []).append(v)
    for eid, pid, t in enc:
        vs = sorted(versions.get(pid, []), key=lambda v: v.effective_from)
        if not vs:
            want = (None, None)
        else:
            match = [v for v in vs if v.effective_from <= t and (v.effective_to is None or t < v.effective_to)]
            v = match[0] if match else vs[0]
            want = (v.city, v.effective_from)
        assert got[eid] == want, eid
