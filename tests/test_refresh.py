"""Refresh with batches that land late or again, parsing of odd values, and published databases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.functions import parse
from carelake.operators import cleaning as cl
from carelake.plans import refresh as rf
from carelake.session import new_work_dir
from carelake.sources.lake import Lake
from carelake.sources.tables import SOURCE_TABLES, read_source
from tests.rows import encounter, landed


def _tables(lake):
    names = [("silver", t) for t in rf.SILVER_TABLES] + [("gold", t) for t in rf.GOLD_TABLES]
    return {n: sorted(map(str, lake.read_table(*n).collect())) for n in names}


def test_late_and_corrected_batches_give_the_tables_of_a_fresh_refresh(spark, sf0001):
    landed = {t: read_source(spark, sf0001, t).filter(F.year("ingest_date").isin(2019, 2020))
              for t in SOURCE_TABLES}
    late, wrong = dt.date(2019, 6, 1), dt.date(2020, 2, 1)
    first = {t: df.filter((F.col("ingest_date") != late)
                          & ((F.col("ingest_date") != wrong) | (F.lit(t) != "encounters")))
             for t, df in landed.items()}
    again = first["procedures"].filter(F.col("ingest_date") == wrong)
    first["procedures"] = first["procedures"].unionByName(again)
    root, fresh = new_work_dir(spark, "t-late"), new_work_dir(spark, "t-fresh")
    rf.refresh(spark, first, root)
    rf.refresh(spark, landed, root)
    rf.refresh(spark, landed, fresh)
    got, want = _tables(Lake(spark, root)), _tables(Lake(spark, fresh))
    assert [n for n in want if got[n] != want[n]] == []
    versions = Lake(spark, root).versions("gold", "fact_encounters")
    rf.refresh(spark, landed, root)
    assert Lake(spark, root).versions("gold", "fact_encounters") == versions


def test_a_stopped_refresh_keeps_the_tables_it_has_finished(spark):
    rows = {"encounters": [encounter("e1", "p1", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z")],
            "patients": [{"Id": "p1", "BIRTHDATE": "1950-01-01"}]}
    tables = {t: landed(spark, t, rows.get(t, [{}])) for t in SOURCE_TABLES}
    lake = Lake(spark, new_work_dir(spark, "t-stopped"))
    with pytest.raises(rf.RefreshHalted):
        rf.refresh(spark, tables, lake.root, halt_after="gold-fact")
    rf.refresh(spark, tables, lake.root)
    assert {t: len(lake.versions("gold", t)) for t in rf.GOLD_TABLES} == dict.fromkeys(rf.GOLD_TABLES, 1)
    assert lake.read_table("gold", "agg_utilization_monthly").first().encounters == 1


def test_dates_and_instants_need_their_full_pattern(spark):
    row = spark.createDataFrame([("2019", "10:22:00", "2019-02-03Tjunk", "2019-02-03T10:22:00Z")],
                                "a string, b string, c string, d string")
    got = row.select(parse.parse_date("a"), parse.parse_instant("b"), parse.parse_date("c"),
                     parse.parse_instant("d").cast("string")).first()
    assert list(got) == [None, None, None, "2019-02-03 10:22:00"]


def test_large_amounts_are_summed(spark):
    assert spark.createDataFrame([(1e14,), (5.0,)], "x double").agg(parse.money_sum("x")).first()[0] == 1e14 + 5


def test_naive_times_are_utc(spark):
    at = spark.range(1).select(parse.utc_timestamp(dt.datetime(2025, 6, 30)).cast("string")).first()[0]
    assert at == "2025-06-30 00:00:00"


@pytest.mark.parametrize("columns", [["a"], ["a", "b"], ["a", "b", "c"]])
def test_salt_changes_the_hash_of_any_number_of_columns(spark, columns):
    row = spark.createDataFrame([("x", "y", "z")], "a string, b string, c string")
    plain, salted = (cl.pseudonymize(row, columns, [], salt=s).first().name_hash for s in (None, "s"))
    assert plain != salted


def test_publishing_leaves_another_lakes_database_alone(spark):
    one, two = (Lake(spark, new_work_dir(spark, "t-publish")) for _ in range(2))
    one.replace_table(spark.range(3), "gold", "dim_payer")
    name = f"published_{one.root.rsplit('-', 1)[-1]}"
    rf.publish_gold(one, name)
    with pytest.raises(ValueError, match="another lake"):
        rf.publish_gold(two, name)
    assert spark.table(f"{name}.dim_payer").count() == 3


def test_gold_is_published_under_its_name_and_other_lakes_keep_theirs(spark, sf0001):
    from carelake.plans import jobs

    first = {r.view_name: (r.rows, r.column_names) for r in jobs.publish_gold_views(spark, sf0001).collect()}
    assert len(first) == 9 and first["dim_date"] == (7670, "date_key,date,year,quarter,month,month_name,weekday")
    location = spark.sql("DESCRIBE EXTENDED gold.dim_patient").filter("col_name = 'Location'").first().data_type
    assert {r.view_name: (r.rows, r.column_names) for r in jobs.publish_gold_views(spark, sf0001).collect()} == first
    assert spark.sql("DESCRIBE EXTENDED gold.dim_patient").filter("col_name = 'Location'").first().data_type == location
    assert spark.table("gold.dim_patient").count() == first["dim_patient"][0]


def test_built_gold_tables_answer_to_their_names(spark, sf0001):
    from carelake.plans import jobs

    sizes = {r.table_name: r.rows for r in jobs.silver_to_gold(spark, sf0001).collect()}
    assert sizes == {name: spark.sql(f"SELECT * FROM {name}").count() for name in sizes}
