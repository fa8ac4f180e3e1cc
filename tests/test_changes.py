"""Refreshing only changed rows and groups gives the tables of a full refresh."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame

from carelake.plans import changes, refresh
from carelake.session import new_work_dir
from carelake.sources.lake import Lake
from tests.rows import encounter, landed

DAYS = [dt.date(2020, 3, 1), dt.date(2020, 4, 1)]


def _batch(spark, number: int) -> dict[str, DataFrame]:
    """The second batch brings a late stay, corrections, repeats, moves and an encounter made invalid."""
    day = DAYS[number]

    def rows(table, first, second):
        return landed(spark, table, [first, second][number], day, dt.datetime.combine(day, dt.time(2)))
    stay = encounter("s2", "p1", "2020-02-20T00:00:00Z", "2020-02-21T00:00:00Z", provider="d1")
    return {
        "patients": rows("patients", [{"Id": "p1", "CITY": "here", "BIRTHDATE": "1950-01-01"}, {"Id": "p2", "CITY": "there"}],
                         [{"Id": "p1", "CITY": "away", "BIRTHDATE": "1950-01-01"}, {"Id": "p2", "CITY": "there"}, {"Id": "p3"}]),
        "encounters": rows("encounters", [
            encounter("s1", "p1", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z", provider="d1"), stay,
            encounter("v1", "p2", "2020-01-05T00:00:00Z", None, cls="wellness", cost="5"),
            encounter("v2", "p2", "2020-01-06T00:00:00Z", None, cls="outpatient", provider=None),
            encounter("x", "p9", "2020-01-06T00:00:00Z", "2020-01-09T00:00:00Z", provider=None)], [
            encounter("s3", "p1", "2020-01-20T00:00:00Z", "2020-01-25T00:00:00Z", provider="d2"), stay,
            encounter("v1", "p2", "2020-02-05T00:00:00Z", None, cls="wellness", cost="6"),
            encounter("v2", "p2", "bad", None, cls="outpatient")]),
        "conditions": rows("conditions", [
            {"PATIENT": "p1", "ENCOUNTER": "s1", "CODE": "1", "DESCRIPTION": "one"},
            {"PATIENT": "p2", "ENCOUNTER": "v1", "CODE": "2", "DESCRIPTION": "two"},
            {"PATIENT": "p2", "ENCOUNTER": "v2", "CODE": None, "DESCRIPTION": None}],
            [{"PATIENT": "p1", "ENCOUNTER": "s1", "CODE": "1", "DESCRIPTION": "other"}]),
        "procedures": rows("procedures", [{"ENCOUNTER": "s1", "CODE": "c"}] * 2, [{"ENCOUNTER": "s1", "CODE": "c"}]),
        "providers": rows("providers", [{"Id": "d1", "NAME": "a"}], [{"Id": "d1", "NAME": "b"}, {"Id": "d2", "NAME": "c"}]),
        "payers": rows("payers", [{"Id": "pay-1", "NAME": "a"}], [{"Id": "pay-1", "NAME": "a"}])}


def _rows(df: DataFrame) -> Counter:
    return Counter(tuple(r[c] for c in sorted(df.columns)) for r in df.collect())


def test_changed_groups_equal_a_full_refresh(spark):
    batches = [_batch(spark, 0), _batch(spark, 1)]
    lake, whole = Lake(spark, new_work_dir(spark, "changes")), Lake(spark, new_work_dir(spark, "whole"))
    changes.load_batch(lake, batches[0], "one")
    found = changes.load_batch(lake, batches[1], "two")
    refresh.refresh(spark, {t: reduce(DataFrame.unionByName, [b[t] for b in batches]) for t in batches[0]}, whole.root)

    for name in changes.KEYS:
        assert _rows(changes.ChangingTable(lake, name).read()) == _rows(whole.read_table(*name.split("/"))), name
    procedures = spark.read.parquet(lake.path("silver", "procedures")).drop("ingest_date")
    assert _rows(procedures) == _rows(whole.read_table("silver", "procedures"))
    assert _rows(lake.read_table("silver", "_dq_summary")) == _rows(whole.read_table("silver", "_dq_summary"))

    report = {r.table_name: tuple(r)[1:] for r in changes.change_report(spark, lake, found).collect()}
    # s3 is new, v2 is gone, v1 has moved, and the late s3 makes s1 a stay with a readmission.
    assert report["fact_encounters"] == (1, 1, 2, 5)
    assert report["dim_patient"] == (1, 0, 1, 3) and report["dim_provider"] == (1, 0, 1, 2)
    assert report["dim_payer"] == (0, 0, 0, 1)

    again = changes.change_report(spark, lake, changes.load_batch(lake, batches[1], "two-again")).collect()
    assert {tuple(r)[1:4] for r in again} == {(0, 0, 0)}
