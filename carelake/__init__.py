"""carelake: a Spark-native healthcare utilization lake.

Raw extracts land as dated batches with lineage; they are cleaned and pseudonymized into typed
silver tables with type-2 patient history, modelled into a gold star schema with 30-day
readmission, length-of-stay and cost metrics, and served through filter-aware measures, ranked
reports, KPI digests and screened ad-hoc SQL. Every operator is a ``DataFrame -> DataFrame``
transform; I/O lives in :mod:`carelake.sources` and the end-to-end jobs in :mod:`carelake.plans`.
"""

__version__ = "0.1.0"
