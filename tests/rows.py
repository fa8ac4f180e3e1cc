"""Building small landed frames for tests: every source column is a nullable string."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from carelake.sources.tables import SOURCE_COLUMNS

BATCH = dt.date(2020, 1, 1)
LOADED = dt.datetime(2020, 1, 1, 2, 0, 0)


def landed(spark, table: str, rows: list[dict], batch: dt.date = BATCH,
           loaded: dt.datetime = LOADED):
    """A landed frame of ``table``: given values, other source columns NULL, lineage filled in.

    A row may override ``ingest_date``, ``_ingest_ts`` and ``_source_file``.
    """
    cols = SOURCE_COLUMNS[table]
    schema = T.StructType([*[T.StructField(c, T.StringType()) for c in cols],
                           T.StructField("ingest_date", T.DateType()),
                           T.StructField("_ingest_ts", T.TimestampType()),
                           T.StructField("_source_file", T.StringType())])
    data = []
    for r in rows:
        d = r.get("ingest_date", batch)
        data.append(tuple(r.get(c) for c in cols) + (
            d, r.get("_ingest_ts", loaded),
            r.get("_source_file", f"/landing/{table}/ingest_date={d}/{table}.csv")))
    return spark.createDataFrame(data, schema)


def encounter(eid: str, patient: str, start: str, stop: str | None, cls: str = "inpatient",
              cost: str | None = "100", **extra) -> dict:
    row = {"Id": eid, "PATIENT": patient, "START": start, "STOP": stop, "ENCOUNTERCLASS": cls,
           "TOTAL_CLAIM_COST": cost, "PROVIDER": extra.pop("provider", "prov-1"),
           "PAYER": extra.pop("payer", "pay-1")}
    row.update(extra)
    return row
