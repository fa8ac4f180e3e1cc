"""30-day readmission risk: a distributed logistic regression over inpatient stays.

Features come from the encounter fact and the patient dimension: stay length, claim, base cost and
coverage, the share of the claim the payer covers, age, income, gender and deceased flag, and the
start month. Missing numbers are imputed with the training medians. Stays whose encounter-id hash
falls in the held-out fold are never used for fitting, so the reported metrics are out of sample.
Training and scoring are Spark ML stages, distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.readmission import INPATIENT

NUMERIC = ["length_of_stay_days", "total_claim_cost", "base_cost", "payer_coverage",
           "coverage_share", "age", "income", "start_month"]
CATEGORICAL = ["gender"]
HOLDOUT_FOLDS = 5


def stay_features(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Inpatient stays with features known at discharge, the label and a deterministic train/held-out split."""
    inp = fact.filter(F.col("encounter_class") == F.lit(INPATIENT))
    dims = patients.select("patient_id", "birth_date", "income", "gender")
    joined = inp.join(dims, "patient_id", "left")
    fold = F.pmod(F.xxhash64("patient_id"), F.lit(HOLDOUT_FOLDS))  # a patient is in one split only
    age = F.floor(F.months_between(F.coalesce("stop_ts", "start_ts"), "birth_date") / 12)
    return joined.select(
        "encounter_id", "patient_id",
        F.col("readmitted_30d").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in
          ["length_of_stay_days", "total_claim_cost", "base_cost", "payer_coverage", "income"]],
        age.cast("double").alias("age"),
        F.try_divide(F.col("payer_coverage"), F.col("total_claim_cost")).alias("coverage_share"),
        F.month("start_ts").cast("double").alias("start_month"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
        F.when(fold == 0, F.lit("holdout")).otherwise(F.lit("train")).alias("split"))


def risk_pipeline(reg: float = 0.01) -> Pipeline:
    imputed = [f"{c}_i" for c in NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                      outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, *[f"{c}_oh" for c in CATEGORICAL]],
                        outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])


def fit_risk_model(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    return risk_pipeline(reg).fit(features.filter(F.col("split") == "train"))


def score_stays(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every stay with its readmission probability (held-out stays were not fitted)."""
    scored = model.transform(features)
    return scored.select("encounter_id", "patient_id", "split", F.col("label").cast("int")
                         .alias("readmitted_30d"),
                         vector_to_array("probability")[1].alias("readmission_probability"))


def score_metrics(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Quality of the model per split: stays, observed and mean predicted readmission rate
    (calibration-in-the-large) and the ROC AUC from Spark ML's distributed evaluator.

    Counts and means are one grouped aggregate; the evaluator runs once per split (two splits),
    so only its two numbers reach the driver.
    """
    scored = model.transform(features).withColumn(
        "_p", vector_to_array("probability")[1])
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    aucs = []
    for split in ("train", "holdout"):
        part = scored.filter(F.col("split") == split)
        labels = part.agg(F.countDistinct("label")).first()[0]
        aucs.append((split, ev.evaluate(part) if labels == 2 else None))
    spark = features.sparkSession
    auc = spark.createDataFrame(aucs, "split string, auc double")
    sums = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("label").cast("bigint").alias("readmissions"),
        F.avg("label").alias("observed_rate"), F.avg("_p").alias("mean_probability"))
    return sums.join(F.broadcast(auc), "split", "left").select(
        "split", "stays", "readmissions", "observed_rate", "mean_probability", "auc")


def holdout_auc(model: PipelineModel, features: DataFrame) -> float:
    test = model.transform(features.filter(F.col("split") == "holdout"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    return ev.evaluate(test)
