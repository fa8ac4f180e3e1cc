"""Measures from stored summaries: exact sums, merged patient counts and filters."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import summaries


def _star(spark, rows, patients):
    n = F.col("id")
    return spark.range(rows).select(
        (n % patients).cast("string").alias("patient_id"), (2020 + n % 2).cast("int").alias("year"),
        F.when(n % 5 > 0, F.concat(F.lit("payer "), n % 3)).alias("payer_name"),
        F.when(n % 4 == 0, "inpatient").when(n % 4 == 1, "emergency").when(n % 4 == 2, "wellness").alias("encounter_class"),
        F.lit("65+").alias("age_group"), F.lit(10.0).alias("total_claim_cost"), F.lit(4.0).alias("payer_coverage"),
        F.when(n % 4 == 0, 2.0).alias("length_of_stay_days"), (n % 8 == 0).cast("int").alias("readmitted_30d"))


def test_every_slice_adds_up_to_the_fact(spark):
    star = _star(spark, 1_000, 100)
    got = summaries.slices(summaries.summarize(star))
    totals = dict(map(tuple, got.groupBy("slice_by").agg(F.sum("total_encounters")).collect()))
    assert len(totals) == 16 and set(totals.values()) == {1_000}
    whole = got.filter(F.col("slice_by") == "").first()
    assert (whole.unique_patients, whole.inpatient_discharges, whole.readmissions_30d) == (100.0, 250, 125)
    by_class = {r.encounter_class: r for r in got.filter(F.col("slice_by") == "encounter_class").collect()}
    assert set(by_class) == {"inpatient", "emergency", "wellness", None}
    assert {r.inpatient_discharges for r in by_class.values()} == {250}  # keeps its own class
    assert by_class["wellness"].readmission_rate_30d == 0 and by_class[None].avg_los_days == 2.0
    assert summaries.slices(summaries.summarize(star.limit(0))).count() == 0


def test_many_patients_are_estimated_closely_and_rows_can_be_filtered(spark):
    summary = summaries.summarize(_star(spark, 300_000, 100_000))
    whole = summaries.slices(summary, [[]]).first()
    assert abs(whole.unique_patients / 100_000 - 1) < 0.05
    some = summaries.slices(summary.filter(F.col("year") == 2021), [["payer_name"]])
    assert some.agg(F.sum("total_encounters")).first()[0] == 150_000
