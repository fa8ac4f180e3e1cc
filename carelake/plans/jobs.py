"""Runnable jobs: each takes a Spark session and the folder of landed tables and returns a result.

The landed tables are Parquet files named after the source (``patients.parquet`` ...), holding
raw string columns plus lineage. Jobs that write (landing, bronze, silver, gold, streams) use a
new folder under the session's shared checkpoint root, so runs never clash.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import aggregates as agg
from carelake.operators import census, claims, follow_up, references
from carelake.operators import cleaning as cl
from carelake.operators import history as hist
from carelake.operators import measures as ms
from carelake.operators import populations
from carelake.operators import readmission as rd
from carelake.operators import star, summaries
from carelake.plans import changes
from carelake.plans import refresh as rf
from carelake.session import materialize, new_work_dir, prepare
from carelake.sources import landing
from carelake.sources.lake import Lake
from carelake.sources.tables import SOURCE_TABLES, read_source

CUT = dt.date(2020, 1, 1)
HISTORY_AT = dt.datetime(2025, 6, 30)


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_source(spark, source_dir, name)


# ---------------------------------------------------------------- silver building blocks
def clean_patients(spark, source_dir):
    """Newest landed version of each patient, typed and pseudonymized."""
    return cl.clean_patients(_raw(spark, source_dir, "patients"))


def clean_encounters(spark, source_dir):
    """Newest landed version of each encounter, typed and flagged; incomplete ones dropped."""
    return cl.clean_encounters(_raw(spark, source_dir, "encounters"))


def encounter_rejects(spark, source_dir):
    """Encounters that cleaning removes, with the reason and their landed batch and file."""
    return cl.encounter_rejects(_raw(spark, source_dir, "encounters"))


def clean_conditions(spark, source_dir):
    """One typed condition row per (patient, encounter, code), newest version."""
    return cl.clean_conditions(_raw(spark, source_dir, "conditions"))


def clean_providers(spark, source_dir):
    """Newest landed version of each provider (the provider dimension)."""
    return cl.clean_providers(_raw(spark, source_dir, "providers"))


def clean_payers(spark, source_dir):
    """Newest landed name of each payer (the payer dimension)."""
    return cl.clean_payers(_raw(spark, source_dir, "payers"))


def clean_procedures(spark, source_dir):
    """Every landed procedure row, typed (a multiset)."""
    return cl.clean_procedures(_raw(spark, source_dir, "procedures"))


def procedures_latest_batch(spark, source_dir):
    """Procedures from each encounter's latest landed batch only."""
    return cl.procedures_latest_batch(_raw(spark, source_dir, "procedures"))


def quality_summary(spark, source_dir):
    """One-row data-quality summary of clean encounters."""
    return cl.quality_summary(clean_encounters(spark, source_dir))


def quality_by_batch(spark, source_dir):
    """Data-quality counts of landed encounter rows per batch."""
    return cl.quality_by_batch(_raw(spark, source_dir, "encounters"))


# ---------------------------------------------------------------- history
def scd2_initial(spark, source_dir, at: dt.datetime = HISTORY_AT):
    """One open, current history version per clean patient at ``at``."""
    return hist.scd2_initial(clean_patients(spark, source_dir), at)


def _split_patients(spark, source_dir, cut: dt.date = CUT):
    raw = _raw(spark, source_dir, "patients")
    before = cl.clean_patients(raw.filter(F.col("ingest_date") < F.lit(cut)))
    after = cl.clean_patients(raw.filter(F.col("ingest_date") >= F.lit(cut)))
    began = raw.filter(F.col("ingest_date") < F.lit(cut)).agg(F.max("ingest_date")).first()[0]
    return hist.scd2_initial(before, began or cut), after


def patient_address_changes(spark, source_dir, cut: dt.date = CUT):
    """Patients whose tracked address in the batches from ``cut`` differs from history before it."""
    history, updates = _split_patients(spark, source_dir, cut)
    return hist.scd2_changes(history, updates)


def scd2_apply_batch(spark, source_dir, cut: dt.date = CUT):
    """History before ``cut`` with the patient updates from ``cut`` applied at ``cut``.

    The history before is one version of the stored table and the result the next.
    """
    history, updates = _split_patients(spark, source_dir, cut)
    lake = Lake(spark, new_work_dir(spark, "history"))
    lake.replace_table(history, "silver", "patients")
    lake.replace_table(hist.scd2_apply(lake.read_table("silver", "patients"), updates, cut), "silver",
                       "patients")
    return lake.read_table("silver", "patients")


def patient_history_all_batches(spark, source_dir):
    """Full type-2 history: every batch applied in date order at its own batch date."""
    raw = _raw(spark, source_dir, "patients")
    updates = cl.clean_patients(raw, per_batch=True)
    return hist.scd2_apply_batches(None, updates, "ingest_date")


def current_patients(spark, source_dir):
    """Current version of every patient from the full history."""
    h = patient_history_all_batches(spark, source_dir)
    return hist.scd2_current(h).drop("effective_to", "is_current")


def patient_address_at_encounter(spark, source_dir):
    """Each clean encounter with the patient's address version valid at its start."""
    h = materialize(patient_history_all_batches(spark, source_dir))
    starts = clean_encounters(spark, source_dir).select("encounter_id", "patient_id", "start_ts")
    return hist.address_at(materialize(starts), h)


# ---------------------------------------------------------------- gold model
def flag_readmissions(spark, source_dir):
    """30-day readmission flag of every clean encounter."""
    return rd.flag_readmissions(materialize(clean_encounters(spark, source_dir).select(*SEQUENCED)))


SEQUENCED = ["encounter_id", "patient_id", "encounter_class", "start_ts", "stop_ts"]


def fact_encounters(spark, source_dir, *columns: str):
    """The encounter fact table.

    Clean encounters are checkpointed first: the readmission sequence reads them more than once, and
    the newest-version dedupe behind them should run once. ``columns`` names what a report needs
    besides the ids, class and times, so that only that is checkpointed; by default, everything.
    """
    clean = clean_encounters(spark, source_dir)
    return star.fact_encounters(materialize(clean.select(*SEQUENCED, *columns) if columns else clean))


def _inpatient_fact(spark, source_dir, *columns: str):
    """Inpatient stays of the fact with their readmission flag and ``columns``."""
    stays = clean_encounters(spark, source_dir).filter(F.col("encounter_class") == rd.INPATIENT)
    return star.fact_encounters(materialize(stays.select(*SEQUENCED, *columns)), inpatient_only=True)


def _fact_unflagged(spark, source_dir):
    """The fact without the readmission flag, for reports that do not use it."""
    return star.fact_encounters(clean_encounters(spark, source_dir), flags=False)


def dim_patient(spark, source_dir, as_of: dt.date = star.AS_OF):
    """Patient dimension from current history versions."""
    return star.dim_patient(current_patients(spark, source_dir), as_of)


def dim_date(spark, source_dir):
    """The 2010-2030 calendar dimension."""
    prepare(spark)
    return star.dim_date(spark)


def encounters_star(spark, source_dir):
    """The fact joined many-to-one with patient, provider, payer and calendar dimensions."""
    fact = fact_encounters(spark, source_dir, "provider_id", "payer_id", "total_claim_cost")
    out = star.star_join(
        fact,
        patients=dim_patient(spark, source_dir).select("patient_id", "age_group", "gender"),
        providers=clean_providers(spark, source_dir).select("provider_id", "provider_name",
                                                             "specialty"),
        payers=clean_payers(spark, source_dir),
        calendar=star.dim_date(spark).select("date_key", "year", "quarter", "month"))
    return out.select("encounter_id", "encounter_class", "total_claim_cost", "readmitted_30d",
                      "age_group", "gender", "provider_name", "specialty", "payer_name", "year",
                      "quarter", "month")


def readmission_by_provider_month(spark, source_dir):
    """Inpatient discharges, readmissions and rate per provider and discharge month."""
    return agg.readmission_by_provider_month(_inpatient_fact(spark, source_dir, "provider_id"))


def raw_provider_readmission(spark, source_dir):
    """Raw encounter rows straight to each provider's monthly readmission rate, as one plan:
    dedupe, typing, completeness filter, readmission sequence and aggregate."""
    raw = _raw(spark, source_dir, "encounters")
    stays = cl.clean_encounters(raw).filter(F.col("encounter_class") == rd.INPATIENT)
    return agg.readmission_by_provider_month(star.fact_encounters(stays, inpatient_only=True))


def cost_by_condition(spark, source_dir):
    """Patients, encounters and claim cost per condition description."""
    return agg.cost_by_condition(clean_conditions(spark, source_dir),
                                 _fact_unflagged(spark, source_dir))


def utilization_monthly(spark, source_dir):
    """Encounters, patients, claim cost and stay per start month and class."""
    return agg.utilization_monthly(_fact_unflagged(spark, source_dir))


def overall_readmission_rate(spark, source_dir):
    """Readmission rate pooled over all providers and months."""
    return agg.overall_readmission_rate(readmission_by_provider_month(spark, source_dir))


def readmission_episodes(spark, source_dir):
    """Inpatient stays chained into episodes by 30-day readmissions."""
    return rd.readmission_episodes(
        materialize(_inpatient_fact(spark, source_dir, "total_claim_cost")))


# ---------------------------------------------------------------- reports
def cost_by_payer(spark, source_dir):
    """Encounters and total claim per payer name, costliest first."""
    return agg.cost_by_payer(_fact_unflagged(spark, source_dir), clean_payers(spark, source_dir))


def top_payer(spark, source_dir):
    """The payer name with the highest total claim."""
    return agg.top_payer(_fact_unflagged(spark, source_dir), clean_payers(spark, source_dir))


def provider_readmission_ranking(spark, source_dir):
    """Pooled readmission rate per provider name with at least 20 discharges."""
    return agg.provider_readmission_ranking(readmission_by_provider_month(spark, source_dir),
                                            clean_providers(spark, source_dir))


def top_readmission_providers(spark, source_dir):
    """The ten provider names with the highest pooled readmission rate."""
    return agg.top_readmission_providers(readmission_by_provider_month(spark, source_dir),
                                         clean_providers(spark, source_dir))


def recent_utilization(spark, source_dir):
    """The latest 24 rows of monthly utilization by class."""
    return agg.recent_utilization(utilization_monthly(spark, source_dir))


def top_conditions(spark, source_dir):
    """The ten costliest conditions."""
    return agg.top_conditions(cost_by_condition(spark, source_dir))


def los_by_age_group(spark, source_dir):
    """Mean inpatient stay per patient age band."""
    return agg.los_by_age_group(_fact_unflagged(spark, source_dir), dim_patient(spark, source_dir))


def er_by_year(spark, source_dir):
    """Emergency encounters per start year."""
    return agg.er_by_year(_fact_unflagged(spark, source_dir))


def cost_by_provider_specialty(spark, source_dir):
    """Encounters, claim cost and readmission rate per provider specialty."""
    return agg.cost_by_provider_specialty(fact_encounters(spark, source_dir, "provider_id",
                                                          "total_claim_cost"),
                                          clean_providers(spark, source_dir))


def out_of_pocket_by_payer_year(spark, source_dir):
    """Out-of-pocket cost and coverage per payer name and start year."""
    return agg.out_of_pocket_by_payer_year(_fact_unflagged(spark, source_dir),
                                           clean_payers(spark, source_dir))


def procedure_cost_by_encounter(spark, source_dir):
    """Procedure count and cost per encounter over latest-batch procedures."""
    return agg.procedure_cost_by_encounter(procedures_latest_batch(spark, source_dir))


def procedure_cost_by_code(spark, source_dir):
    """Volume and cost per procedure code over latest-batch procedures."""
    return agg.procedure_cost_by_code(procedures_latest_batch(spark, source_dir))


def los_quantiles_by_class(spark, source_dir):
    """Approximate median and 90th percentile stay per class."""
    return agg.los_quantiles_by_class(_fact_unflagged(spark, source_dir))


def claim_quantiles_by_payer(spark, source_dir):
    """Approximate median and 95th percentile claim per payer name."""
    return agg.claim_quantiles_by_payer(_fact_unflagged(spark, source_dir),
                                        clean_payers(spark, source_dir))


def approx_patients_by_month_class(spark, source_dir):
    """Estimated distinct patients per start month and class."""
    return agg.approx_patients_by_month_class(_fact_unflagged(spark, source_dir))


def readmission_by_age_group(spark, source_dir):
    """Pooled 30-day readmission rate per patient age band and discharge year."""
    return agg.readmission_by_age_group(_inpatient_fact(spark, source_dir),
                                        dim_patient(spark, source_dir))


def provider_los_outliers(spark, source_dir):
    """Providers whose mean inpatient stay is far above their specialty's (robust z-score)."""
    return agg.provider_los_outliers(_fact_unflagged(spark, source_dir),
                                     clean_providers(spark, source_dir))


def follow_up_after_discharge(spark, source_dir):
    """Inpatient discharges with an outpatient visit within 7 and 30 days, per provider and month."""
    return follow_up.follow_up_after_discharge(clean_encounters(spark, source_dir))


def inpatient_daily_census(spark, source_dir):
    """Inpatients present, admitted and discharged per organization and day."""
    return census.inpatient_daily_census(clean_encounters(spark, source_dir))


def claims_development(spark, source_dir):
    """Encounters and claim cost per start month as known at each batch date."""
    return claims.claims_development(_raw(spark, source_dir, "encounters"))


def cost_concentration(spark, source_dir):
    """Share of each year's claim cost that falls on its costliest patients."""
    return claims.cost_concentration(clean_encounters(spark, source_dir))


def unmatched_references(spark, source_dir):
    """Rows and claim cost that joins between the tables lose to missing or unknown keys."""
    # The fact is read for its own links and as the target of two others.
    fact = materialize(_fact_unflagged(spark, source_dir).select(
        "encounter_id", "patient_id", "provider_id", "payer_id", "start_date_key", "total_claim_cost"))
    link = references.Link
    return references.unmatched_references({
        "fact_encounters": (fact, "total_claim_cost", [
            # Every patient, provider and payer id that landed has a row in its dimension.
            link("patient_id", "dim_patient", _raw(spark, source_dir, "patients"), "Id"),
            link("provider_id", "dim_provider", _raw(spark, source_dir, "providers"), "Id"),
            link("payer_id", "dim_payer", _raw(spark, source_dir, "payers"), "Id"),
            link("start_date_key", "dim_date", star.dim_date(spark), "date_key")]),
        "conditions": (clean_conditions(spark, source_dir), None,
                       [link("encounter_id", "fact_encounters", fact, "encounter_id")]),
        "procedures": (clean_procedures(spark, source_dir), None,
                       [link("encounter_id", "fact_encounters", fact, "encounter_id")])})


def provider_readmission_adjusted(spark, source_dir):
    """Each provider's readmissions against those expected from its patients' age and gender."""
    return populations.provider_readmission_adjusted(_inpatient_fact(spark, source_dir, "provider_id"),
                                                     dim_patient(spark, source_dir))


def comorbidity_pairs(spark, source_dir):
    """Conditions that patients have together, with their lift over chance."""
    return populations.comorbidity_pairs(clean_conditions(spark, source_dir))


# ---------------------------------------------------------------- measures
MEASURED = ["total_claim_cost", "payer_coverage"]


def measures_overall(spark, source_dir):
    """The twelve dashboard measures over the whole fact."""
    return ms.measures(fact_encounters(spark, source_dir, *MEASURED))


def measures_by_class(spark, source_dir):
    """Dashboard measures sliced by encounter class."""
    return ms.measures(fact_encounters(spark, source_dir, *MEASURED), by=["encounter_class"])


def _measure_star(spark, source_dir, patients: bool = False, payers: bool = False,
                  calendar: bool = False) -> DataFrame:
    fact = fact_encounters(spark, source_dir, *MEASURED, *["payer_id"] * payers)
    return star.star_join(
        fact,
        patients=(dim_patient(spark, source_dir).select("patient_id", "age_group")
                  if patients else None),
        payers=clean_payers(spark, source_dir) if payers else None,
        calendar=(star.dim_date(spark).select("date_key", "year") if calendar else None))


def measures_by_payer_year(spark, source_dir):
    """Dashboard measures per payer name and calendar start year."""
    s = _measure_star(spark, source_dir, payers=True, calendar=True)
    return ms.measures(s, by=["payer_name", "year"])


def measures_by_age_group_emergency(spark, source_dir):
    """Dashboard measures per age band under an emergency-only class filter."""
    s = _measure_star(spark, source_dir, patients=True)
    return ms.measures(s, by=["age_group"], class_filter=["emergency"])


def measures_from_summaries(spark, source_dir):
    """Dashboard measures for every choice of year, payer, class and age band, from summaries of the fact
    that are stored once."""
    lake = Lake(spark, new_work_dir(spark, "summaries"))
    s = _measure_star(spark, source_dir, patients=True, payers=True, calendar=True)
    lake.replace_table(summaries.summarize(s), "gold", "measure_summary")
    return summaries.slices(lake.read_table("gold", "measure_summary"))


def cost_yoy_by_year(spark, source_dir):
    """Total claim per calendar year against the year before."""
    return ms.cost_yoy(_fact_unflagged(spark, source_dir), "year")


def cost_yoy_by_month(spark, source_dir):
    """Total claim per calendar month against the same month a year before."""
    return ms.cost_yoy(_fact_unflagged(spark, source_dir), "month")


def latest_summary(spark, source_dir):
    """Text of the newest generated executive summary."""
    return ms.latest_summary(_raw(spark, source_dir, "summary_log"))


# ---------------------------------------------------------------- storage and refresh
def landed_tables(spark, source_dir) -> dict[str, DataFrame]:
    return {t: _raw(spark, source_dir, t) for t in SOURCE_TABLES}


def _landed_counts(spark, root: str, tables) -> DataFrame:
    out = None
    for t in tables:
        counts = (landing.read_landing(spark, root, t).groupBy("ingest_date")
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(t).alias("table_name"), "ingest_date", "rows"))
        out = counts if out is None else out.unionByName(counts)
    return out


def land_source_tables(spark, source_dir):
    """Land the six source tables as headed CSV in dated folders; report rows read back."""
    root = new_work_dir(spark, "landing")
    for t, df in landed_tables(spark, source_dir).items():
        landing.land_batches(df, root, t)
    return _landed_counts(spark, root, SOURCE_TABLES)


def read_landing_batch(spark, source_dir, run_date: str | None = None):
    """Land encounters as CSV, then read one date (or all) back as strings with lineage."""
    root = new_work_dir(spark, "landing")
    landing.land_batches(_raw(spark, source_dir, "encounters"), root, "encounters")
    return landing.read_landing(spark, root, "encounters", run_date)


def landing_to_bronze(spark, source_dir, run_date: str | None = None):
    """Land the six tables as CSV, load one date (or all) into bronze; rows per table and date."""
    root = new_work_dir(spark, "lake")
    lake = Lake(spark, root)
    for t, df in landed_tables(spark, source_dir).items():
        landing.land_batches(df, f"{root}/landing", t)
    for t in SOURCE_TABLES:
        rows = landing.read_landing(spark, f"{root}/landing", t, run_date)
        lake.append_bronze(landing.add_lineage(rows, run_date), t, clustered=True)
    return bronze_counts(lake)


def bronze_counts(lake: Lake) -> DataFrame:
    out = None
    for t in SOURCE_TABLES:
        counts = (lake.read_bronze(t).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(t).alias("table_name"), "ingest_date", "rows"))
        out = counts if out is None else out.unionByName(counts)
    return out


def _lake_with_bronze(spark, source_dir) -> Lake:
    lake = Lake(spark, new_work_dir(spark, "lake"))
    for t, df in landed_tables(spark, source_dir).items():
        lake.append_bronze(df, t)
    return lake


def _sizes(spark, sizes: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(sizes.items()), "table_name string, rows bigint")


def bronze_to_silver(spark, source_dir):
    """Load bronze, then one silver refresh over all bronze rows; rows written per table."""
    lake = _lake_with_bronze(spark, source_dir)
    return _sizes(spark, rf.build_silver(lake, HISTORY_AT))


def silver_to_gold(spark, source_dir):
    """Bronze and silver as above, then the gold star schema, exposed to SQL in the session under its table
    names; rows written per gold table."""
    lake = _lake_with_bronze(spark, source_dir)
    rf.build_silver(lake, HISTORY_AT)
    sizes = rf.build_gold(lake)
    rf.expose_gold(lake)
    return _sizes(spark, sizes)


def full_refresh(spark, source_dir):
    """Every landed batch in date order through bronze, history, silver and gold."""
    root = new_work_dir(spark, "lake")
    return rf.refresh(spark, landed_tables(spark, source_dir), root)


def refresh_changed_groups(spark, source_dir):
    """Load the newest batch into a lake that holds all earlier ones, rewriting only what it affects;
    rows added, removed and changed per gold table."""
    landed = landed_tables(spark, source_dir)
    lake = Lake(spark, new_work_dir(spark, "changes"))
    newest = F.lit(rf.batch_dates(landed)[-1])
    earlier = {t: df.filter(F.col("ingest_date") < newest) for t, df in landed.items()}
    changes.load_batch(lake, earlier, "earlier")
    batch = {t: df.filter(F.col("ingest_date") == newest) for t, df in landed.items()}
    return changes.change_report(spark, lake, changes.load_batch(lake, batch, "newest"))


def refresh_restart(spark, source_dir):
    """A refresh stopped after bronze, after history, after silver and half-way through gold,
    each time started again, then run to completion."""
    root = new_work_dir(spark, "lake")
    landed = landed_tables(spark, source_dir)
    for stage in ("bronze", "history", "silver", "gold-fact"):
        try:
            rf.refresh(spark, landed, root, halt_after=stage)
        except rf.RefreshHalted:
            pass
    return rf.refresh(spark, landed, root)


# ---------------------------------------------------------------- summaries and ad-hoc SQL
def screen_sql(spark, source_dir):
    """Screen every generated SQL statement: cleaned text, verdict, reason and row cap."""
    from carelake.operators import screening

    req = _raw(spark, source_dir, "sql_requests")
    return screening.screen_sql(req).select("request_id", "cleaned_sql", "verdict", "reason",
                                            "row_cap")


def screen_verdicts_monthly(spark, source_dir):
    """Screened statements per month, verdict and reason."""
    from carelake.operators import screening

    return screening.verdicts_monthly(screening.screen_sql(_raw(spark, source_dir, "sql_requests")))


def kpi_digest(spark, source_dir):
    """Recent utilization, costliest conditions and overall readmission rate as one JSON payload."""
    from carelake.operators import insights

    fact = materialize(fact_encounters(spark, source_dir, "provider_id", "total_claim_cost"))
    monthly = agg.recent_utilization(agg.utilization_monthly(fact))
    top = agg.top_conditions(agg.cost_by_condition(clean_conditions(spark, source_dir), fact))
    overall = agg.overall_readmission_rate(agg.readmission_by_provider_month(fact))
    return insights.kpi_digest(monthly, top, overall)


def summarize_rows(spark, source_dir, complete=None, model: str = "key-sentence"):
    """One-line headlines of the logged executive summaries, written by a text model."""
    from carelake.operators import insights

    log = _raw(spark, source_dir, "summary_log").filter(F.col("summary").isNotNull())
    return insights.summarize_rows(log, "summary", complete or insights.key_sentence, model)


def exec_summary_job(spark, source_dir, complete=None, model: str = "kpi-writer", at=None,
                     lake: Lake | None = None):
    """Digest the gold KPIs, have a text model summarize them and append it to the summary log.

    The log is the one of ``lake``, by default a new one. A failed model call fails the job and
    leaves the log as it is.
    """
    from carelake.operators import insights

    lake = lake or Lake(spark, new_work_dir(spark, "summary"))
    rows = insights.executive_summary(kpi_digest(spark, source_dir),
                                      complete or insights.kpi_writer, model, at)
    # Written once, then read back: a retried task must not produce a second, different text.
    return spark.read.parquet(lake.append_table(rows, "gold", "exec_summary"))


def exec_summary_append(spark, source_dir, complete=None, model: str = "stub"):
    """The logged summaries after two further monthly runs of the summary job."""
    lake = Lake(spark, new_work_dir(spark, "summary"))
    lake.append_table(_raw(spark, source_dir, "summary_log"), "gold", "exec_summary")
    for month in (7, 8):
        log = exec_summary_job(spark, source_dir, complete, model, dt.datetime(2025, month, 1, 6), lake)
    return log.select("generated_at", "model", "summary")


def _published_gold(spark, source_dir, shared: bool = False) -> tuple[Lake, str]:
    """Gold tables straight from the landed tables, published in a database of their own and laid out
    for many small statements or, if ``shared``, as ``gold`` unless that serves another lake."""
    lake = Lake(spark, new_work_dir(spark, "gold"))
    silver = {"patients": hist.scd2_initial(clean_patients(spark, source_dir), HISTORY_AT),
              "encounters": materialize(clean_encounters(spark, source_dir)),
              "conditions": clean_conditions(spark, source_dir),
              "providers": clean_providers(spark, source_dir),
              "payers": clean_payers(spark, source_dir)}
    rf.build_gold(lake, silver=silver)
    if not shared:
        rf.order_for_lookups(lake)
    lake.append_table(_raw(spark, source_dir, "summary_log"), "gold", "exec_summary")
    database = rf.free_database(lake) if shared else f"gold_{lake.root.rsplit('-', 1)[-1]}"
    rf.publish_gold(lake, database)
    return lake, database


def publish_gold_views(spark, source_dir):
    """Publish the nine gold tables to SQL under ``gold`` and list each one's rows and columns.

    A ``gold`` that serves another lake stays as it is; the tables then go to a database of their own.
    """
    _, database = _published_gold(spark, source_dir, shared=True)
    found = None
    for name in rf.PUBLISHED:
        table = spark.table(f"{database}.{name}")
        row = table.agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("rows"),
                        F.lit(",".join(table.columns)).alias("column_names"))
        found = row if found is None else found.unionByName(row)
    return found


def query_gold(spark, source_dir):
    """Run every accepted generated statement on freshly built gold tables, capped at 200 rows."""
    from carelake.operators import insights

    lake, database = _published_gold(spark, source_dir)
    return insights.query_gold(_raw(spark, source_dir, "sql_requests"), database, lake.path("answers", "q"))


def replay_generated_sql(spark, source_dir):
    """Which accepted generated statements work on the gold tables, and how many rows each returns."""
    ran = query_gold(spark, source_dir).filter(F.col("verdict") == "accepted")
    return ran.select("request_id", "status", F.col("row_count").cast("bigint").alias("result_rows"),
                      "error")


def ask_gold_question(spark, source_dir, generate=None, narrate=None):
    """Answer each logged question: generated SQL (the logged statement unless a model is given),
    screened, run on gold with caps, and narrated from its result rows."""
    from carelake.operators import insights

    lake, database = _published_gold(spark, source_dir)
    req = _raw(spark, source_dir, "sql_requests")
    if generate is not None:
        gen = insights.summarize_rows(req, "question", generate, "generator", keep=["request_id"])
        req = req.drop("generated_sql").join(
            gen.select("request_id", F.col("summary").alias("generated_sql")), "request_id")
    answers = insights.query_gold(req, database, lake.path("answers", "q")).join(
        req.select("request_id", "question"), "request_id")
    tell = narrate or insights.narrate

    def answer(batches):
        for pdf in batches:
            pdf["answer"] = [tell(q, c, r) for q, c, r in
                             zip(pdf["question"], pdf["columns"], pdf["rows_json"])]
            yield pdf[["request_id", "question", "cleaned_sql", "verdict", "reason", "status",
                       "row_count", "answer"]]

    schema = ("request_id string, question string, cleaned_sql string, verdict string, "
              "reason string, status string, row_count int, answer string")
    return answers.mapInPandas(answer, schema)


def readmission_risk_metrics(spark, source_dir):
    """Training and held-out quality of the readmission risk model: AUC and calibration."""
    from carelake.operators import risk_model

    feats = materialize(risk_model.stay_features(
        _inpatient_fact(spark, source_dir, "total_claim_cost", "base_cost", "payer_coverage"),
        current_patients(spark, source_dir)))
    return risk_model.score_metrics(risk_model.fit_risk_model(feats), feats)


def readmission_risk_model(spark, source_dir):
    """Fit a readmission-risk model on training stays and score every inpatient stay."""
    from carelake.operators import risk_model

    feats = materialize(risk_model.stay_features(
        _inpatient_fact(spark, source_dir, "total_claim_cost", "base_cost", "payer_coverage"),
        current_patients(spark, source_dir)))
    model = risk_model.fit_risk_model(feats)
    return risk_model.score_stays(model, feats)
