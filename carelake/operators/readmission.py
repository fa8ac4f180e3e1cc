"""30-day readmission flags and readmission episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parse import money_sum
from carelake.operators.sequence import fill_forward, month_bucket, with_neighbor

INPATIENT = "inpatient"
STAY_ORDER = ["start_ts", "encounter_id"]


def with_readmission_flag(encounters: DataFrame, days: int = 30, column: str = "readmitted_30d",
                          inpatient_only: bool = False) -> DataFrame:
    """Add ``readmitted_30d`` (int) to every encounter.

    An inpatient stay is flagged 1 when the patient's next inpatient stay (ordered by start, then
    encounter id) starts 0 to ``days`` calendar days after this stay's discharge date. Only the
    next stay is tested; open stays, last stays and non-inpatient encounters get 0.

    Only inpatient stays are sequenced; the other encounters pass by. ``encounters`` is read for
    both, so a caller whose frame is costly to compute checkpoints it first, or passes inpatient
    stays alone with ``inpatient_only``.
    """
    is_stay = F.col("encounter_class").eqNullSafe(F.lit(INPATIENT))
    stays = encounters if inpatient_only else encounters.filter(is_stay)
    seq = with_neighbor(stays, ["patient_id"], STAY_ORDER, month_bucket("start_ts"), ["start_ts"],
                        "next", prefix="_next_")
    gap = F.datediff(F.to_date("_next_start_ts"), F.to_date("stop_ts"))
    flag = F.when(gap.between(0, days), 1).otherwise(0).cast("int")
    flagged = seq.select(*encounters.columns, flag.alias(column))
    if inpatient_only:
        return flagged
    return flagged.unionByName(encounters.filter(~is_stay).withColumn(column, F.lit(0)))


def flag_readmissions(encounters: DataFrame, days: int = 30) -> DataFrame:
    """``(encounter_id, readmitted_30d)`` for every clean encounter."""
    return with_readmission_flag(encounters, days).select("encounter_id", "readmitted_30d")


def readmission_episodes(fact: DataFrame) -> DataFrame:
    """Chain each patient's inpatient stays into episodes linked by 30-day readmissions.

    A stay whose predecessor was flagged continues that predecessor's episode; any other stay
    starts one. One row per episode with its first encounter, size, span and rounded total cost.
    """
    inp = fact.filter(F.col("encounter_class") == F.lit(INPATIENT)).select(
        "patient_id", "encounter_id", "start_ts", "stop_ts", "total_claim_cost", "readmitted_30d")
    bucket = month_bucket("start_ts")
    prev = with_neighbor(inp, ["patient_id"], STAY_ORDER, bucket, ["readmitted_30d"], "prev",
                         prefix="_prev_")
    starts = F.coalesce(F.col("_prev_readmitted_30d"), F.lit(0)) != 1
    head = F.when(starts, F.col("encounter_id"))
    tagged = fill_forward(prev, ["patient_id"], STAY_ORDER, bucket, head, "_episode")
    last_stay = F.struct("start_ts", "encounter_id", "stop_ts")
    return (tagged.groupBy("patient_id", F.col("_episode").alias("first_encounter_id"))
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.min("start_ts").alias("first_start"),
                 F.max(last_stay).getField("stop_ts").alias("last_stop"),
                 money_sum("total_claim_cost").alias("total_cost"))
            .select("patient_id", "first_encounter_id", "stays", "first_start", "last_stop",
                    "total_cost"))
