"""The readmission risk model learns a real signal and scores every inpatient stay."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carelake.operators import risk_model


def _stays(spark, n=3000, seed=21):
    """Invented stays for the test: long, costly stays of older patients are readmitted more."""
    rnd = random.Random(seed)
    fact, pats = [], []
    for i in range(n):
        los = rnd.uniform(0.5, 20)
        age = rnd.randint(18, 95)
        score = 0.25 * los + 0.06 * (age - 55) - 3 + rnd.gauss(0, 0.7)
        label = 1 if score > 0 else 0
        start = dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 700))
        cost = None if rnd.random() < 0.05 else 500 + 300 * los
        fact.append((f"e{i}", f"p{i}", "inpatient", start, los, cost, 100.0, 0.5 * (cost or 0),
                     label))
        born = (start - dt.timedelta(days=365.25 * age + 100)).date()
        pats.append((f"p{i}", born, rnd.choice(["M", "F", None]), 50000.0))
    f = spark.createDataFrame(fact, "encounter_id string, patient_id string, encounter_class string, "
                                    "start_ts timestamp, length_of_stay_days double, "
                                    "total_claim_cost double, base_cost double, "
                                    "payer_coverage double, readmitted_30d int")
    # An emergency visit that must not be scored.
    f = f.unionByName(spark.createDataFrame(
        [("x", "p0", "emergency", dt.datetime(2020, 1, 1), 0.1, 10.0, 1.0, 1.0, 0)], f.schema))
    p = spark.createDataFrame(pats, "patient_id string, birth_date date, gender string, income double")
    return f.withColumn("stop_ts", F.col("start_ts")), p


def test_held_out_auc_beats_chance(spark):
    fact, patients = _stays(spark)
    feats = risk_model.stay_features(fact, patients).cache()
    model = risk_model.fit_risk_model(feats)
    assert risk_model.holdout_auc(model, feats) > 0.85
    scored = risk_model.score_stays(model, feats)
    assert scored.count() == 3000
    bad = scored.filter((F.col("readmission_probability") < 0) | (F.col("readmission_probability") > 1)
                        | F.col("readmission_probability").isNull()).count()
    assert bad == 0
    splits = {r.split: r["count"] for r in scored.groupBy("split").count().collect()}
    assert 0.1 < splits["holdout"] / 3000 < 0.3
    metrics = {r.split: r for r in risk_model.score_metrics(model, feats).collect()}
    assert metrics["holdout"].auc == pytest.approx(risk_model.holdout_auc(model, feats), abs=1e-6)
    assert metrics["train"].stays + metrics["holdout"].stays == 3000
    assert abs(metrics["train"].mean_probability - metrics["train"].observed_rate) < 0.05
