"""Refresh of the lake: landed batches to bronze, silver (with patient history) and gold.

Stages run in order and a stage starts only when the previous one succeeded (an exception stops
the run). Progress is journalled so a stopped run resumes at its first unfinished stage:

* bronze: a batch date is loaded when it is new or landed again (its rows or load time differ from
  those last loaded), and replaces its own partition;
* history: the patient history version names, in its folder tag, the set of loads applied to it.
  Batches later than all of those are added; after a late or corrected batch, history is made anew
  from all batches, each at its own date;
* silver snapshots and gold tables are rebuilt from all bronze rows whenever that set of loads has
  changed, and published as new versions, which readers see only once fully written. Each version
  names that set too, so a run that stopped between two tables goes on with the next one.

Batches that are pending together are processed together: all are loaded into bronze in one
write, their patient updates are applied to history in one windowed pass (equal to one merge per
batch in date order), and silver and gold are rebuilt once from all rows, which gives the same
tables as rebuilding after every batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import aggregates as agg
from carelake.operators import cleaning as cl
from carelake.operators import history as hist
from carelake.operators import star
from carelake.sources.lake import Lake, exists
from carelake.sources.tables import SOURCE_TABLES

SILVER_TABLES = ["patients", "encounters", "conditions", "providers", "payers", "procedures",
                 "_dq_summary"]
GOLD_TABLES = ["dim_date", "dim_patient", "dim_provider", "dim_payer", "fact_encounters",
               "agg_readmission_30d", "agg_cost_by_condition", "agg_utilization_monthly"]
DEFAULT_AT = dt.datetime(2025, 6, 30)


class RefreshHalted(RuntimeError):
    """Raised when a refresh is asked to stop after a stage (to rehearse recovery)."""


def _count(lake: Lake, layer: str, name: str) -> int:
    return lake.read_table(layer, name).count()


def write_tables(lake: Lake, layer: str, tables: dict[str, DataFrame], tag: str | None = None) -> dict[str, int]:
    """Write independent tables side by side; rows per table.

    A table whose current version has the given ``tag`` was finished by a run that stopped later, and stays.
    """
    def write(name: str) -> int:
        if tag and lake.current_tag(layer, name) == tag:
            return _count(lake, layer, name)
        return lake.replace_table(tables[name], layer, name, tag)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(tables, pool.map(write, tables), strict=True))


def build_silver(lake: Lake, at: dt.datetime = DEFAULT_AT, history: bool = True, tag: str | None = None
                 ) -> dict[str, int]:
    """Clean every bronze table into silver snapshots and the quality summary.

    With ``history`` the patient history is started (or, when it exists, updated) from the
    newest version of every patient at ``at``. Direct identifiers are dropped in cleaning, before
    anything reaches silver.
    """
    b = {t: lake.read_bronze(t) for t in SOURCE_TABLES}
    rows = {}
    if history:
        clean = cl.clean_patients(b["patients"])
        if lake.has_table("silver", "patients"):
            new_hist = hist.scd2_apply(lake.read_table("silver", "patients"), clean, at)
        else:
            new_hist = hist.scd2_initial(clean, at)
        rows["patients"] = lake.replace_table(new_hist, "silver", "patients")
    else:
        rows["patients"] = _count(lake, "silver", "patients")
    rows |= write_tables(lake, "silver", {
        "encounters": cl.clean_encounters(b["encounters"]),
        "conditions": cl.clean_conditions(b["conditions"]),
        "providers": cl.clean_providers(b["providers"]),
        "payers": cl.clean_payers(b["payers"]),
        "procedures": cl.clean_procedures(b["procedures"])}, tag)
    # The summary reads the encounters just written rather than recomputing them.
    rows["_dq_summary"] = lake.replace_table(
        cl.quality_summary(lake.read_table("silver", "encounters")), "silver", "_dq_summary")
    return {t: rows[t] for t in SILVER_TABLES}


def build_gold(lake: Lake, as_of: dt.date = star.AS_OF, cal_start: dt.date = star.CALENDAR_START,
               cal_end: dt.date = star.CALENDAR_END, silver: dict[str, DataFrame] | None = None,
               halt_after: str | None = None, tag: str | None = None) -> dict[str, int]:
    """Build the star schema and its aggregates from silver.

    ``silver`` may supply the silver frames directly instead of the stored silver tables. The
    fact is written once and read back for the three aggregates, so the readmission window runs
    once per refresh.
    """
    spark = lake.spark
    s = silver or {t: lake.read_table("silver", t) for t in
                   ["patients", "encounters", "conditions", "providers", "payers"]}
    rows = write_tables(lake, "gold", {
        "fact_encounters": star.fact_encounters(s["encounters"]),
        "dim_date": star.dim_date(spark, cal_start, cal_end),
        "dim_patient": star.dim_patient(hist.scd2_current(s["patients"]), as_of),
        "dim_provider": s["providers"],
        "dim_payer": s["payers"]}, tag)
    _halt("gold-fact", halt_after)
    fact = lake.read_table("gold", "fact_encounters")
    rows |= write_tables(lake, "gold", {
        "agg_readmission_30d": agg.readmission_by_provider_month(fact),
        "agg_cost_by_condition": agg.cost_by_condition(s["conditions"], fact),
        "agg_utilization_monthly": agg.utilization_monthly(fact)}, tag)
    return {t: rows[t] for t in GOLD_TABLES}


# Small pages and row groups: a statement that names patients, or wants a few rows, reads little else.
LOOKUP_OPTIONS = {"parquet.page.row.count.limit": "2000", "parquet.block.size": str(8 << 20),
                  "parquet.enable.dictionary#patient_id": "false"}


def order_for_lookups(lake: Lake) -> None:
    """Write the fact anew in order of patients, so that many statements can each read a small part of it."""
    keys = ["patient_id", "encounter_id"]  # the second splits a patient with very many encounters
    fact = lake.read_table("gold", "fact_encounters")
    lake.replace_table(fact.repartitionByRange(*keys).sortWithinPartitions(*keys), "gold", "fact_encounters",
                       options=LOOKUP_OPTIONS)


PUBLISHED = [*GOLD_TABLES, "exec_summary"]


def publish_gold(lake: Lake, database: str = "gold") -> None:
    """Expose the gold tables and the summary log to SQL as ``<database>.<table>``.

    A database belongs to the lake that made it. One that another lake made isn't touched: the call
    fails, and the caller picks another name. Entries point at the current committed versions.
    """
    spark = lake.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{lake.root}/_catalog/{database}' "
              f"WITH DBPROPERTIES ('lake' = '{lake.root}')")
    owner = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {database}").collect()}
    if f"(lake,{lake.root})" not in owner.get("Properties", ""):
        raise ValueError(f"database {database} serves another lake; publish under another name")
    for t in PUBLISHED:
        log = lake.path("gold", t)
        path = lake.current_path("gold", t) if t in GOLD_TABLES else log if exists(spark, log) else None
        if path is None:
            continue
        spark.sql(f"DROP TABLE IF EXISTS {database}.{t}")
        spark.sql(f"CREATE TABLE {database}.{t} USING parquet LOCATION '{path}'")


def free_database(lake: Lake, name: str = "gold") -> str:
    """``name`` if no database has it or this lake made that one, otherwise a name of the lake's own."""
    spark = lake.spark
    if not spark.catalog.databaseExists(name):
        return name
    about = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {name}").collect()}
    mine = f"(lake,{lake.root})" in about.get("Properties", "")
    return name if mine else f"{name}_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"


def expose_gold(lake: Lake) -> None:
    """The gold tables to SQL in this session, under their table names."""
    for name in GOLD_TABLES:
        lake.read_table("gold", name).createOrReplaceTempView(name)


def batch_dates(landed: dict[str, DataFrame]) -> list[dt.date]:
    """Distinct batch dates over the landed tables (a handful per year; safe to collect)."""
    dates = None
    for df in landed.values():
        d = df.select("ingest_date").distinct()
        dates = d if dates is None else dates.union(d)
    rows = dates.distinct().orderBy("ingest_date").collect()
    return [r.ingest_date for r in rows if r.ingest_date is not None]


def batch_states(landed: dict[str, DataFrame]) -> dict[dt.date, str]:
    """What tells a landed batch from an earlier landing of its date: rows and newest load time of
    each table. One short text per batch date, from two columns of each table."""
    found = None
    for name, df in landed.items():
        own = df.groupBy("ingest_date").agg(F.concat_ws(
            ":", F.lit(name), F.count(F.lit(1)), F.unix_micros(F.max("_ingest_ts"))).alias("state"))
        found = own if found is None else found.union(own)
    rows = (found.filter(F.col("ingest_date").isNotNull()).groupBy("ingest_date")
            .agg(F.concat_ws(",", F.sort_array(F.collect_list("state"))).alias("state")).collect())
    return {r.ingest_date: r.state for r in sorted(rows)}


def _halt(stage: str, halt_after: str | None) -> None:
    if halt_after == stage:
        raise RefreshHalted(f"stopped after {stage}")


def refresh(spark: SparkSession, landed: dict[str, DataFrame], lake_root: str,
            as_of: dt.date = star.AS_OF, halt_after: str | None = None,
            dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Bring the lake up to date with every landed batch, resuming after any interruption.

    ``landed`` maps each source table to its landed rows with lineage (``ingest_date``,
    ``_ingest_ts``, ``_source_file``). Returns ``(layer, table_name, rows)`` of every silver and
    gold table. ``halt_after`` stops the run after the named stage (``bronze``, ``history``,
    ``silver``, ``gold``), or half-way through gold after the fact is written (``gold-fact``).
    """
    lake = Lake(spark, lake_root)
    states = batch_states(landed)
    if dates is not None:  # named dates are loaded again whatever their state
        states = {d: f"{states.get(d, '')}@{uuid.uuid4().hex[:8]}" for d in dates}
    if not states:
        raise ValueError("no landed batches")
    items = {d: f"{d} {state}" for d, state in states.items()}
    known = lake.done_items("bronze-")
    pending = [d for d in items if items[d] not in known]
    if pending:
        for t in SOURCE_TABLES:
            lake.load_bronze(landed[t].filter(F.col("ingest_date").isin(pending)), t, pending)
        for d in pending:
            lake.mark_done(f"bronze-{d}", [items[d]])
    _halt("bronze", halt_after)

    loads = lake.done_items("bronze-")
    now = hashlib.sha256("\n".join(sorted(loads)).encode()).hexdigest()[:16]
    lake.mark_done(f"loads-{now}", sorted(loads))
    before = lake.current_tag("silver", "patients")
    if before != now:
        applied = lake.done_items(f"loads-{before}") if before else set()
        new = {x[:10] for x in loads - applied}
        onward = bool(applied) and applied <= loads and min(new) > max(x[:10] for x in applied)
        bronze_p = lake.read_bronze("patients")
        if onward:
            bronze_p = bronze_p.filter(F.col("ingest_date").cast("string").isin(sorted(new)))
        history = hist.scd2_apply_batches(lake.read_table("silver", "patients") if onward else None,
                                          cl.clean_patients(bronze_p, per_batch=True), "ingest_date")
        lake.replace_table(history, "silver", "patients", tag=now)
    _halt("history", halt_after)

    if not lake.is_done(f"silver-{now}"):
        build_silver(lake, history=False, tag=now)
        lake.mark_done(f"silver-{now}")
    _halt("silver", halt_after)

    if not lake.is_done(f"gold-{now}"):
        build_gold(lake, as_of, halt_after=halt_after, tag=f"{now}-{as_of}")
        lake.mark_done(f"gold-{now}")
    _halt("gold", halt_after)
    return table_sizes(lake)


def table_sizes(lake: Lake) -> DataFrame:
    """``(layer, table_name, rows)`` for every current silver and gold table."""
    rows = [("silver", t, _count(lake, "silver", t)) for t in SILVER_TABLES]
    rows += [("gold", t, _count(lake, "gold", t)) for t in GOLD_TABLES]
    return lake.spark.createDataFrame(rows, "layer string, table_name string, rows bigint")
