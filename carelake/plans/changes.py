"""Refresh of only those rows and groups that a new batch affects.

Each table is kept as a base and changes to it. A change holds, for keys whose row differs after a batch,
the row before and the row after (NULL where there is none); all other rows stay unwritten. Readers take the
newest row of each key. What a table's change touches decides which rows and groups of the next table are
computed anew: changed encounters lead to their patients' readmission flags, those to the aggregate groups
they were in before and are in now.

A change is named after its load, and a load that stopped part-way finds the changes it has already written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import aggregates as agg
from carelake.operators import cleaning as cl
from carelake.operators import history as hist
from carelake.operators import star
from carelake.operators.dedupe import latest_per_key
from carelake.sources.lake import CODEC, Lake, cluster_by_date, exists, list_names
from carelake.sources.tables import SOURCE_TABLES

KEYS = {"silver/encounters": ["encounter_id"], "silver/conditions": ["patient_id", "encounter_id", "snomed_code"],
        "silver/patients": ["patient_id", "effective_from"], "gold/dim_patient": ["patient_id"],
        "gold/dim_provider": ["provider_id"], "gold/dim_payer": ["payer_id"], "gold/fact_encounters": ["encounter_id"],
        "gold/agg_readmission_30d": ["provider_id", "discharge_month"],
        "gold/agg_cost_by_condition": ["condition_desc"], "gold/agg_utilization_monthly": ["month", "encounter_class"]}


def among(rows: DataFrame, keys: DataFrame, on: dict[str, str] | Sequence[str]) -> DataFrame:
    """Rows whose columns ``on`` occur together in ``keys``, NULL being equal to NULL."""
    pairs = on if isinstance(on, dict) else {c: c for c in on}
    wanted = keys.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(pairs.values())]).distinct()
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(pairs)])
    return rows.join(wanted, same, "left_semi")


class ChangingTable:
    """A keyed table as a base and changes, each a folder that is written once."""

    def __init__(self, lake: Lake, name: str):
        self.spark, self.keys, self.path = lake.spark, KEYS[name], f"{lake.root}/{name}"

    def _folders(self) -> list[str]:
        """Complete changes in the order in which they were made; the first is the base."""
        names = [n for n in list_names(self.spark, self.path) if exists(self.spark, f"{self.path}/{n}/_SUCCESS")]
        return sorted(names, key=lambda n: int(n.split(".")[0]))

    def read(self) -> DataFrame:
        changes = [self.spark.read.parquet(f"{self.path}/{n}").select(*self.keys, "after", F.lit(i).alias("_n"))
                   for i, n in enumerate(self._folders())]
        if len(changes) == 1:
            return changes[0].select("after.*")
        newest = latest_per_key(reduce(DataFrame.unionByName, changes), self.keys, [F.col("_n").desc()])
        return newest.filter(F.col("after").isNotNull()).select("after.*")

    def change(self, load: str, fresh: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Make ``fresh`` the rows of the ``touched`` keys (of all, without), and return what differed."""
        known = self._folders()
        done = [n for n in known if n.split(".", 1)[1] == load]
        path = f"{self.path}/{done[0] if done else f'{len(list_names(self.spark, self.path))}.{load}'}"
        if not done:
            whole = F.struct(*fresh.columns)
            rows = fresh.select(*self.keys, F.lit(None).cast(fresh.select(whole.alias("x")).schema["x"].dataType)
                                .alias("before"), whole.alias("after"))
            if known:
                old = self.read() if touched is None else among(self.read(), touched, self.keys)
                rows = rows.unionByName(old.select(*self.keys, F.struct(*fresh.columns).alias("before"),
                                                   F.lit(None).alias("after")))
                rows = rows.groupBy(*self.keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
                rows = rows.filter(~F.col("before").eqNullSafe(F.col("after")))
            rows.write.parquet(path, compression=CODEC)
        return self.spark.read.parquet(path)


def versions(change: DataFrame) -> DataFrame:
    """The rows of a change as they were and as they are."""
    return change.select(F.explode(F.array("before", "after")).alias("x")).filter("x is not null").select("x.*")


def load_batch(lake: Lake, landed: dict[str, DataFrame], load: str, as_of: dt.date = star.AS_OF) -> dict[str, DataFrame]:
    """Load landed rows into bronze and bring every table up to date; what changed, per gold table.

    The batches must not be older than those loaded before. The first load fills the tables.
    """
    first = lake.is_done(f"first-{load}") or not lake.has_bronze("encounters")
    if first:
        lake.mark_done(f"first-{load}")
    if not lake.is_done(f"bronze-{load}"):
        for t in SOURCE_TABLES:
            lake.append_bronze(landed[t], t)
        lake.mark_done(f"bronze-{load}")
    bronze = {t: lake.read_bronze(t) for t in SOURCE_TABLES}
    table = {name: ChangingTable(lake, name) for name in KEYS}

    def cleaned(name: str, source: str, clean, raw_keys: list[str]) -> DataFrame:
        """Keys of the batch, with their newest version over all of bronze."""
        if first:
            return table[name].change(load, clean(bronze[source]))
        batch = landed[source].select(*raw_keys)
        named = batch.select(*[F.col(r).alias(k) for r, k in zip(raw_keys, KEYS[name], strict=True)])
        return table[name].change(load, clean(among(bronze[source], batch, raw_keys)), named)

    def derived(name: str, rows: DataFrame, touched: DataFrame) -> DataFrame:
        return table[name].change(load, rows, None if first else touched)

    found = {"dim_provider": cleaned("gold/dim_provider", "providers", cl.clean_providers, ["Id"]),
             "dim_payer": cleaned("gold/dim_payer", "payers", cl.clean_payers, ["Id"])}
    conditions = cleaned("silver/conditions", "conditions", cl.clean_conditions, ["PATIENT", "ENCOUNTER", "CODE"])
    encounters = cleaned("silver/encounters", "encounters", cl.clean_encounters, ["Id"])

    # Patient history: the batch is applied to the versions of its own patients.
    updates = cl.clean_patients(landed["patients"], per_batch=True)
    past = None if first else among(table["silver/patients"].read(), updates, ["patient_id"])
    history = derived("silver/patients", hist.scd2_apply_batches(past, updates, "ingest_date"),
                      updates if first else past)
    patients = versions(history).select("patient_id")
    current = hist.scd2_current(table["silver/patients"].read())
    found["dim_patient"] = derived("gold/dim_patient", star.dim_patient(
        current if first else among(current, patients, ["patient_id"]), as_of), patients)

    # Procedures have no key; each batch has a partition of its own. The quality summary is one row.
    (cluster_by_date(cl.clean_procedures(landed["procedures"], keep=["ingest_date"])).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(lake.path("silver", "procedures")))
    lake.replace_table(cl.quality_summary(table["silver/encounters"].read()), "silver", "_dq_summary")

    # A changed stay can change the flag of the same patient's stay before it.
    clean = table["silver/encounters"].read()
    affected = versions(encounters).select("patient_id", "encounter_id")
    stays = clean if first else among(clean, affected, ["patient_id"])
    fact_change = derived("gold/fact_encounters", star.fact_encounters(stays),
                          affected.select("encounter_id").union(stays.select("encounter_id")))
    found["fact_encounters"] = fact_change
    fact, moved = table["gold/fact_encounters"].read(), versions(fact_change)

    def grouped(name: str, report, groups: dict[str, Column]) -> DataFrame:
        """Groups that changed fact rows were in before or are in now."""
        touched = moved.select(*[c.alias(k) for k, c in groups.items()])
        own = fact.withColumns({f"_g_{k}": c for k, c in groups.items()})
        rows = fact if first else among(own, touched, {f"_g_{k}": k for k in groups}).select(*fact.columns)
        return derived(f"gold/{name}", report(rows), touched)

    found["agg_readmission_30d"] = grouped("agg_readmission_30d", agg.readmission_by_provider_month, {
        "provider_id": F.col("provider_id"), "discharge_month": agg.year_month("stop_ts")})
    found["agg_utilization_monthly"] = grouped("agg_utilization_monthly", agg.utilization_monthly, {
        "month": agg.year_month("start_ts"), "encounter_class": F.col("encounter_class")})
    all_conditions = table["silver/conditions"].read()
    named = versions(conditions).select("condition_desc")
    named = named.union(among(all_conditions, moved, ["encounter_id"]).select("condition_desc"))
    found["agg_cost_by_condition"] = derived("gold/agg_cost_by_condition", agg.cost_by_condition(
        all_conditions if first else among(all_conditions, named, ["condition_desc"]), fact), named)
    return found


def change_report(spark: SparkSession, lake: Lake, found: dict[str, DataFrame]) -> DataFrame:
    """Rows added, removed, changed and held now, per gold table."""
    def count(c: Column) -> Column:
        return F.count(F.when(c, 1))
    before, after = F.col("before").isNotNull(), F.col("after").isNotNull()
    parts = []
    for name, change in found.items():
        rows = ChangingTable(lake, f"gold/{name}").read().agg(F.count(F.lit(1)).alias("rows"))
        parts.append(change.agg(count(after & ~before).alias("rows_added"), count(before & ~after).alias("rows_removed"),
                                count(before & after).alias("rows_changed"))
                     .select(F.lit(name).alias("table_name"), "*").join(rows))
    return reduce(DataFrame.unionByName, parts)
