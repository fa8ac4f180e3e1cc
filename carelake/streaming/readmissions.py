"""Readmission flags kept current while encounter rows stream in.

Two streams, run one after the other:

1. Newest versions. A streaming aggregation keeps each encounter's newest landed version and the
   months in which any version of it was an inpatient stay of some patient. Whenever an encounter changes,
   all those months hear of it, so a stay that moves, is corrected or becomes invalid leaves its old place.
2. Next admissions. Keyed state holds the stays of one patient that touch one month: from the month of
   admission to 30 days after discharge. For each it reports the next admission in that month, again only
   when that changes. Splitting by month spreads a patient id that holds very many stays over many tasks.

:func:`current_flags` takes the earliest next admission over a stay's months, which gives what
:func:`carelake.operators.readmission.flag_readmissions` gives over all rows landed so far, in whatever order
they came. Corrections may come years late, so no stay is ever forgotten; its state is a few short
values. Each micro-batch writes a folder of its own, and a replay writes the same folder again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from carelake.functions.parse import parse_instant
from carelake.operators.dedupe import ORDER_FIRST
from carelake.operators.readmission import INPATIENT
from carelake.operators.sequence import month_bucket
from carelake.sources.lake import exists

DAYS = 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

VERSIONS = ("encounter_id string, seen long, patient_id string, encounter_class string, start_ts timestamp, "
            "stop_ts timestamp, batch int")
NOTICES = ("patient_id string, month int, encounter_id string, seen long, stays boolean, admitted_here boolean, "
           "start long, batch int")
NEXT = "patient_id string, month int, encounter_id string, seen long, next_start long"


def _last_month(start: F.Column, stop: F.Column) -> F.Column:
    """Last month in which a next admission can count; an open stay has only its first."""
    return F.greatest(month_bucket(start), month_bucket(F.date_add(F.to_date(stop), DAYS)))


def newest_versions(rows: DataFrame) -> DataFrame:
    """Per encounter: its newest landed row, how many rows it has had, and all months it ever touched."""
    start, stop = parse_instant("START"), parse_instant("STOP")
    is_stay = F.col("PATIENT").isNotNull() & start.isNotNull() & (F.lower("ENCOUNTERCLASS") == INPATIENT)
    place = F.struct(F.col("PATIENT").alias("patient"), month_bucket(start).alias("first"),
                     _last_month(start, stop).alias("last"))
    order = [*ORDER_FIRST, *[c for c in rows.columns if c not in ORDER_FIRST]]
    return rows.filter(F.col("Id").isNotNull()).groupBy("Id").agg(
        F.max(F.struct(*order)).alias("newest"), F.count(F.lit(1)).alias("seen"),
        F.collect_set(F.when(is_stay, place)).alias("places"))


def notices(changed: DataFrame) -> DataFrame:
    """One row per patient and month that a changed encounter touches or once touched."""
    place = F.explode("places").alias("place")
    month = F.explode(F.sequence("place.first", "place.last")).alias("month")
    first = month_bucket("start_ts")
    here = (F.col("patient_id").eqNullSafe(F.col("patient")) & (F.col("encounter_class") == INPATIENT)
            & F.col("month").between(first, _last_month(F.col("start_ts"), F.col("stop_ts"))))
    return (changed.select("*", place).select("*", F.col("place.patient").alias("patient"), month)
            .select(F.col("patient").alias("patient_id"), F.col("month").cast("int").alias("month"), "encounter_id",
                    "seen", F.coalesce(here, F.lit(False)).alias("stays"),
                    F.coalesce(F.col("month") == first, F.lit(False)).alias("admitted_here"),
                    F.coalesce(F.unix_micros("start_ts"), F.lit(0)).alias("start"))
            .distinct())


class NextAdmissions(StatefulProcessor):
    """State of one patient and month: each stay with the next admission last reported for it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getListState(
            "stays", "encounter_id string, seen long, start long, admitted_here boolean, next_start long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = {s[0]: tuple(s) for s in self.held.get()} if self.held.exists() else {}
        news = {}
        for frame in rows:
            for r in frame.itertuples(index=False):
                if r.encounter_id not in news or r.seen > news[r.encounter_id].seen:
                    news[r.encounter_id] = r
        for name, r in news.items():
            held.pop(name, None)
            if r.stays:
                held[name] = (name, int(r.seen), int(r.start), bool(r.admitted_here), None)
        admissions = sorted((s[2], s[0]) for s in held.values() if s[3])
        changed = []
        for name, seen, start, here, before in list(held.values()):
            place = bisect_right(admissions, (start, name))
            after = admissions[place][0] if place < len(admissions) else None
            if after != before:
                held[name] = (name, seen, start, here, after)
                changed.append((*key, name, seen, after))
        if held:
            self.held.put(list(held.values()))
        else:
            self.held.clear()
        if changed:
            out = pd.DataFrame(changed, columns=["patient_id", "month", "encounter_id", "seen", "next_start"])
            yield out.astype({"month": "int32", "next_start": "Int64"})

    def close(self) -> None:
        pass


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], mode: str, progress: str) -> None:
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", progress)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_readmission_flags(rows: DataFrame, root: str) -> None:
    """Take in all encounter rows that have landed since the last run, then stop.

    ``root`` holds the written changes and the progress of both streams; only one run may use it at a time.
    """
    spark = rows.sparkSession

    def write_versions(changed: DataFrame, number: int) -> None:
        folder = f"{root}/versions/batch={number}"
        changed.select(
            F.col("Id").alias("encounter_id"), "seen", F.col("newest.PATIENT").alias("patient_id"),
            F.lower("newest.ENCOUNTERCLASS").alias("encounter_class"),
            parse_instant("newest.START").alias("start_ts"), parse_instant("newest.STOP").alias("stop_ts"),
            "places").write.mode("overwrite").parquet(folder)
        notices(spark.read.parquet(folder)).write.mode("overwrite").parquet(f"{root}/notices/batch={number}")

    def write_next(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/next/batch={number}")

    _run(newest_versions(rows), write_versions, "update", f"{root}/progress/versions")
    if not exists(spark, f"{root}/notices"):
        return
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        told = spark.readStream.schema(NOTICES).parquet(f"{root}/notices")
        _run(told.groupBy("patient_id", "month").transformWithStateInPandas(
            NextAdmissions(), NEXT, "Update", "None"), write_next, "update", f"{root}/progress/next")
    finally:
        spark.conf.set(STATE_STORE, before)


def current_flags(spark: SparkSession, root: str) -> DataFrame:
    """``(encounter_id, readmitted_30d)`` of every clean encounter among the rows taken in so far."""
    def read(name: str, schema: str) -> DataFrame:
        path = f"{root}/{name}"
        return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)

    newest = (read("versions", VERSIONS).groupBy("encounter_id")
              .agg(F.max(F.struct("seen", "patient_id", "start_ts", "stop_ts")).alias("v"))
              .select("encounter_id", "v.*").filter(F.col("patient_id").isNotNull() & F.col("start_ts").isNotNull()))
    following = (read("next", f"{NEXT}, batch int").groupBy("encounter_id", "seen", "month")
                 .agg(F.max_by("next_start", "batch").alias("next_start"))
                 .groupBy("encounter_id", "seen").agg(F.timestamp_micros(F.min("next_start")).alias("next_start")))
    gap = F.datediff(F.to_date("next_start"), F.to_date("stop_ts"))
    return newest.join(following, ["encounter_id", "seen"], "left").select(
        "encounter_id", F.when(gap.between(0, DAYS), 1).otherwise(0).alias("readmitted_30d"))
