"""Reference SQL (DuckDB dialect) for the queries whose result can be stated exactly.

Each constant computes one query directly from the landed tables, registered as views under
their own names (``patients``, ``encounters`` ...). They are written independently of the Spark
code, as a second statement of each query's meaning, and the tests compare the two.

Money is summed as DECIMAL so that rounding half up is exact; ratios of counts are rounded with
integer arithmetic for the same reason.
"""

from __future__ import annotations


def _newest(table: str, columns: list[str], keys: str, where: str = "TRUE") -> str:
    """Newest version per key: load time, batch date, then the other columns, NULL lowest."""
    rest = ", ".join(f'"{c}" DESC NULLS LAST' for c in [*columns, "_source_file"])
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY _ingest_ts DESC, ingest_date DESC, {rest}) AS rn FROM {table} "
            f"WHERE {where}) WHERE rn = 1)")


PATIENT_SRC = ["Id", "BIRTHDATE", "DEATHDATE", "SSN", "DRIVERS", "PASSPORT", "PREFIX", "FIRST",
               "LAST", "MARITAL", "RACE", "ETHNICITY", "GENDER", "ADDRESS", "CITY", "STATE",
               "COUNTY", "ZIP", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME"]
ENCOUNTER_SRC = ["Id", "START", "STOP", "PATIENT", "ORGANIZATION", "PROVIDER", "PAYER",
                 "ENCOUNTERCLASS", "CODE", "DESCRIPTION", "BASE_ENCOUNTER_COST",
                 "TOTAL_CLAIM_COST", "PAYER_COVERAGE", "REASONCODE", "REASONDESCRIPTION"]
CONDITION_SRC = ["START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"]
PROVIDER_SRC = ["Id", "ORGANIZATION", "NAME", "GENDER", "SPECIALITY", "ADDRESS", "CITY", "STATE",
                "ZIP"]

# City title case: first letter of each space-separated word upper, the rest lower.
_TITLE_CITY = ("CASE WHEN CITY IS NULL THEN NULL ELSE array_to_string(list_transform("
               "string_split(lower(CITY), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END")

CLEAN_PATIENTS = f"""
SELECT Id AS patient_id,
       try_cast(BIRTHDATE AS DATE) AS birth_date,
       try_cast(DEATHDATE AS DATE) AS death_date,
       sha256(concat_ws(' ', FIRST, LAST)) AS name_hash,
       upper(GENDER) AS gender, RACE AS race, ETHNICITY AS ethnicity, MARITAL AS marital,
       {_TITLE_CITY} AS city, upper(STATE) AS state, COUNTY AS county, ZIP AS zip,
       try_cast(INCOME AS DOUBLE) AS income,
       try_cast(HEALTHCARE_EXPENSES AS DOUBLE) AS healthcare_expenses,
       try_cast(HEALTHCARE_COVERAGE AS DOUBLE) AS healthcare_coverage
FROM {_newest("patients", PATIENT_SRC, "Id", "Id IS NOT NULL")}
"""

_TYPED_ENCOUNTERS = f"""
SELECT Id AS encounter_id, PATIENT AS patient_id, PROVIDER AS provider_id, PAYER AS payer_id,
       ORGANIZATION AS organization_id,
       timezone('UTC', try_cast(START AS TIMESTAMPTZ)) AS start_ts,
       timezone('UTC', try_cast(STOP AS TIMESTAMPTZ)) AS stop_ts,
       lower(ENCOUNTERCLASS) AS encounter_class, CODE AS encounter_code,
       DESCRIPTION AS encounter_desc,
       try_cast(BASE_ENCOUNTER_COST AS DOUBLE) AS base_cost,
       try_cast(TOTAL_CLAIM_COST AS DOUBLE) AS total_claim_cost,
       try_cast(PAYER_COVERAGE AS DOUBLE) AS payer_coverage,
       REASONCODE AS reason_code, REASONDESCRIPTION AS reason_desc
FROM {_newest("encounters", ENCOUNTER_SRC, "Id", "Id IS NOT NULL")}
"""

CLEAN_ENCOUNTERS = f"""
SELECT *, total_claim_cost < 0 AS dq_negative_cost, stop_ts < start_ts AS dq_stop_before_start
FROM ({_TYPED_ENCOUNTERS})
WHERE encounter_id IS NOT NULL AND patient_id IS NOT NULL AND start_ts IS NOT NULL
"""

CLEAN_CONDITIONS = f"""
SELECT PATIENT AS patient_id, ENCOUNTER AS encounter_id, CODE AS snomed_code,
       DESCRIPTION AS condition_desc, try_cast(START AS DATE) AS start_date,
       try_cast(STOP AS DATE) AS stop_date
FROM {_newest("conditions", CONDITION_SRC, "PATIENT, ENCOUNTER, CODE")}
"""

CLEAN_PROVIDERS = f"""
SELECT Id AS provider_id, ORGANIZATION AS organization_id, NAME AS provider_name,
       SPECIALITY AS specialty, CITY AS city, STATE AS state
FROM {_newest("providers", PROVIDER_SRC, "Id", "Id IS NOT NULL")}
"""

CLEAN_PAYERS = f"""
SELECT Id AS payer_id, NAME AS payer_name
FROM {_newest("payers", ["Id", "NAME"], "Id", "Id IS NOT NULL")}
"""

CLEAN_PROCEDURES = """
SELECT PATIENT AS patient_id, ENCOUNTER AS encounter_id, CODE AS procedure_code,
       DESCRIPTION AS procedure_desc, try_cast(BASE_COST AS DOUBLE) AS base_cost
FROM procedures
"""

PROCEDURES_LATEST_BATCH = """
SELECT PATIENT AS patient_id, ENCOUNTER AS encounter_id, CODE AS procedure_code,
       DESCRIPTION AS procedure_desc, try_cast(BASE_COST AS DOUBLE) AS base_cost
FROM (SELECT *, max(_ingest_ts) OVER (PARTITION BY ENCOUNTER) AS top_ts FROM procedures) p
WHERE _ingest_ts = top_ts
  AND ingest_date = (SELECT max(q.ingest_date) FROM procedures q
                     WHERE q.ENCOUNTER IS NOT DISTINCT FROM p.ENCOUNTER AND q._ingest_ts = p.top_ts)
"""

QUALITY_SUMMARY = f"""
SELECT count(*) AS rows,
       sum(CASE WHEN dq_negative_cost THEN 1 ELSE 0 END)::BIGINT AS negative_cost_rows,
       sum(CASE WHEN dq_stop_before_start THEN 1 ELSE 0 END)::BIGINT AS stop_before_start_rows
FROM ({CLEAN_ENCOUNTERS})
"""

QUALITY_BY_BATCH = """
SELECT ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE Id IS NULL OR PATIENT IS NULL) AS missing_key_rows,
       count(*) FILTER (WHERE try_cast(START AS TIMESTAMPTZ) IS NULL) AS bad_start_rows,
       count(*) FILTER (WHERE try_cast(TOTAL_CLAIM_COST AS DOUBLE) < 0) AS negative_cost_rows,
       count(*) FILTER (WHERE try_cast(STOP AS TIMESTAMPTZ) < try_cast(START AS TIMESTAMPTZ))
           AS stop_before_start_rows,
       count(*) FILTER (WHERE try_cast(START AS TIMESTAMPTZ) IS NOT NULL AND STOP IS NULL)
           AS open_stay_rows
FROM encounters GROUP BY ingest_date
"""

FLAG_READMISSIONS = f"""
WITH ce AS ({CLEAN_ENCOUNTERS}),
nxt AS (
  SELECT encounter_id, stop_ts,
         lead(start_ts) OVER (PARTITION BY patient_id ORDER BY start_ts, encounter_id) AS next_start
  FROM ce WHERE encounter_class = 'inpatient')
SELECT ce.encounter_id,
       CASE WHEN date_diff('day', CAST(nxt.stop_ts AS DATE), CAST(nxt.next_start AS DATE))
                 BETWEEN 0 AND 30 THEN 1 ELSE 0 END::INTEGER AS readmitted_30d
FROM ce LEFT JOIN nxt USING (encounter_id)
"""

FACT_ENCOUNTERS = f"""
WITH ce AS ({CLEAN_ENCOUNTERS}), fl AS ({FLAG_READMISSIONS})
SELECT encounter_id, patient_id, provider_id, payer_id, organization_id, encounter_class,
       start_ts, stop_ts, CAST(strftime(start_ts, '%Y%m%d') AS INTEGER) AS start_date_key,
       CAST(round(CAST(epoch(stop_ts) - epoch(start_ts) AS DECIMAL(20, 0)) / 86400, 2) AS DOUBLE)
           AS length_of_stay_days,
       base_cost, total_claim_cost, payer_coverage,
       total_claim_cost - payer_coverage AS patient_out_of_pocket, reason_desc, readmitted_30d
FROM ce JOIN fl USING (encounter_id)
"""

_FACT = f"fact AS ({FACT_ENCOUNTERS})"


def _avg2(x: str) -> str:
    """Mean of the non-NULL values of ``x`` rounded half up to 2 places, in exact integers."""
    s = f"sum(CAST(CAST({x} AS DECIMAL(20, 6)) * 1000000 AS HUGEINT))"
    n = f"count({x})"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n} * 10000) "
            f"// (2 * {n} * 10000)) AS DOUBLE) / 100 END")


def _rate(num: str, den: str, places: int = 4) -> str:
    """num / den rounded half up with integer arithmetic (both non-negative counts)."""
    scale = 10 ** places
    return (f"CASE WHEN {den} > 0 THEN CAST(((2 * {num} * {scale} + {den}) // (2 * {den})) AS DOUBLE)"
            f" / {scale} END")


READMISSION_BY_PROVIDER_MONTH = f"""
WITH {_FACT}
SELECT provider_id, strftime(stop_ts, '%Y-%m') AS discharge_month,
       count(*) AS inpatient_discharges, sum(readmitted_30d)::BIGINT AS readmissions,
       {_rate("sum(readmitted_30d)", "count(*)")} AS readmission_rate
FROM fact WHERE encounter_class = 'inpatient'
GROUP BY ALL
"""

UTILIZATION_MONTHLY = f"""
WITH {_FACT}
SELECT strftime(start_ts, '%Y-%m') AS month, encounter_class, count(*) AS encounters,
       count(DISTINCT patient_id) AS patients,
       CAST(round(sum(CAST(total_claim_cost AS DECIMAL(20, 6))), 2) AS DOUBLE) AS total_cost,
       {_avg2("length_of_stay_days")} AS avg_los_days
FROM fact GROUP BY ALL
"""

COST_BY_CONDITION = f"""
WITH {_FACT}, cond AS ({CLEAN_CONDITIONS})
SELECT cond.condition_desc, count(DISTINCT cond.patient_id) AS patients,
       count(DISTINCT cond.encounter_id) AS encounters,
       CAST(round(sum(CAST(fact.total_claim_cost AS DECIMAL(20, 6))), 2) AS DOUBLE) AS total_cost,
       {_avg2("fact.total_claim_cost")} AS avg_cost_per_encounter
FROM cond JOIN fact ON fact.encounter_id = cond.encounter_id
GROUP BY cond.condition_desc
"""

OVERALL_READMISSION_RATE = f"""
WITH agg AS ({READMISSION_BY_PROVIDER_MONTH}),
t AS (SELECT coalesce(sum(inpatient_discharges), 0)::BIGINT AS inpatient_discharges,
             coalesce(sum(readmissions), 0)::BIGINT AS readmissions FROM agg)
SELECT inpatient_discharges, readmissions,
       coalesce({_rate("readmissions", "inpatient_discharges")}, 0.0) AS rate
FROM t
"""

COST_BY_PAYER = f"""
WITH {_FACT}, pay AS ({CLEAN_PAYERS})
SELECT pay.payer_name, count(*) AS encounters, sum(fact.total_claim_cost) AS total_cost
FROM fact JOIN pay ON pay.payer_id = fact.payer_id
GROUP BY pay.payer_name
ORDER BY total_cost DESC NULLS LAST, payer_name
"""

PROVIDER_READMISSION_RANKING = f"""
WITH agg AS ({READMISSION_BY_PROVIDER_MONTH}), prov AS ({CLEAN_PROVIDERS})
SELECT prov.provider_name, sum(agg.inpatient_discharges)::BIGINT AS discharges,
       sum(agg.readmissions) * 1.0 / nullif(sum(agg.inpatient_discharges), 0) AS readmission_rate
FROM agg JOIN prov ON prov.provider_id = agg.provider_id
GROUP BY prov.provider_name HAVING sum(agg.inpatient_discharges) >= 20
ORDER BY readmission_rate DESC NULLS LAST, provider_name
"""

ER_BY_YEAR = f"""
WITH {_FACT}
SELECT CAST(year(start_ts) AS INTEGER) AS year, count(*) AS er_encounters
FROM fact WHERE encounter_class = 'emergency' GROUP BY ALL
"""

MEASURES_OVERALL = f"""
WITH {_FACT}
SELECT nullif(count(*), 0) AS total_encounters,
       nullif(count(DISTINCT patient_id), 0) AS unique_patients,
       nullif(count(*), 0) * 1.0 / nullif(count(DISTINCT patient_id), 0) AS visits_per_patient,
       sum(total_claim_cost) AS total_claim_cost,
       sum(total_claim_cost) / nullif(count(*), 0) AS avg_cost_per_encounter,
       sum(payer_coverage) / nullif(sum(total_claim_cost), 0) AS payer_coverage_pct,
       nullif(count(*) FILTER (WHERE encounter_class = 'inpatient'), 0) AS inpatient_discharges,
       sum(readmitted_30d)::BIGINT AS readmissions_30d,
       sum(readmitted_30d) * 1.0
           / nullif(count(*) FILTER (WHERE encounter_class = 'inpatient'), 0) AS readmission_rate_30d,
       avg(length_of_stay_days) FILTER (WHERE encounter_class = 'inpatient') AS avg_los_days,
       nullif(count(*) FILTER (WHERE encounter_class = 'emergency'), 0) AS er_encounters,
       count(*) FILTER (WHERE encounter_class = 'emergency') * 1.0 / nullif(count(*), 0)
           AS er_share_pct
FROM fact
"""

MEASURES_BY_CLASS = f"""
WITH {_FACT},
g AS (SELECT nullif(count(*) FILTER (WHERE encounter_class = 'inpatient'), 0) AS inp,
             avg(length_of_stay_days) FILTER (WHERE encounter_class = 'inpatient') AS los,
             nullif(count(*) FILTER (WHERE encounter_class = 'emergency'), 0) AS er FROM fact),
c AS (SELECT encounter_class, count(*) AS n, count(DISTINCT patient_id) AS pts,
             sum(total_claim_cost) AS cost, sum(payer_coverage) AS cov,
             sum(readmitted_30d)::BIGINT AS readm
      FROM fact GROUP BY encounter_class)
SELECT c.encounter_class, nullif(c.n, 0) AS total_encounters,
       nullif(c.pts, 0) AS unique_patients, c.n * 1.0 / nullif(c.pts, 0) AS visits_per_patient,
       c.cost AS total_claim_cost, c.cost / nullif(c.n, 0) AS avg_cost_per_encounter,
       c.cov / nullif(c.cost, 0) AS payer_coverage_pct, g.inp AS inpatient_discharges,
       c.readm AS readmissions_30d, c.readm * 1.0 / nullif(g.inp, 0) AS readmission_rate_30d,
       g.los AS avg_los_days, g.er AS er_encounters, g.er * 1.0 / nullif(c.n, 0) AS er_share_pct
FROM c, g
"""

COST_YOY_BY_YEAR = f"""
WITH {_FACT},
y AS (SELECT year(start_ts) AS year, sum(total_claim_cost) AS cost FROM fact
      WHERE CAST(start_ts AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2030-12-31' GROUP BY 1),
years AS (SELECT range AS year FROM range(2010, 2031))
SELECT CAST(years.year AS INTEGER) AS year, cur.cost AS total_claim_cost,
       prev.cost AS prior_year_cost,
       (coalesce(cur.cost, 0) - prev.cost) / nullif(prev.cost, 0) AS cost_yoy_pct
FROM years LEFT JOIN y cur ON cur.year = years.year
LEFT JOIN y prev ON prev.year = years.year - 1
WHERE cur.cost IS NOT NULL OR prev.cost IS NOT NULL
"""

LATEST_SUMMARY = """
SELECT generated_at, summary FROM summary_log
WHERE generated_at = (SELECT max(generated_at) FROM summary_log)
ORDER BY summary DESC NULLS LAST LIMIT 1
"""


ENCOUNTER_REJECTS = f"""
SELECT Id AS encounter_id, ingest_date, _source_file,
       CASE WHEN PATIENT IS NULL THEN 'missing_patient' ELSE 'bad_start' END AS reason,
       CAST(1 AS BIGINT) AS count
FROM {_newest("encounters", ENCOUNTER_SRC, "Id", "Id IS NOT NULL")}
WHERE PATIENT IS NULL OR try_cast(START AS TIMESTAMPTZ) IS NULL
UNION ALL
SELECT NULL, NULL, NULL, 'missing_id', count(*) FROM encounters WHERE Id IS NULL HAVING count(*) > 0
"""

_MONEY2 = "CAST(round(sum(CAST({x} AS DECIMAL(20, 6))), 2) AS DOUBLE)"

PROCEDURE_COST_BY_ENCOUNTER = f"""
SELECT encounter_id, count(*) AS procedures, count(DISTINCT procedure_code) AS distinct_codes,
       {_MONEY2.format(x="base_cost")} AS procedure_cost
FROM ({PROCEDURES_LATEST_BATCH}) GROUP BY encounter_id
"""

PROCEDURE_COST_BY_CODE = f"""
SELECT procedure_code, max(procedure_desc) AS procedure_desc, count(*) AS procedures,
       count(DISTINCT encounter_id) AS encounters,
       {_MONEY2.format(x="base_cost")} AS total_cost, {_avg2("base_cost")} AS avg_cost
FROM ({PROCEDURES_LATEST_BATCH}) GROUP BY procedure_code
"""

COST_BY_PROVIDER_SPECIALTY = f"""
WITH {_FACT}, prov AS ({CLEAN_PROVIDERS})
SELECT prov.specialty, count(*) AS encounters,
       {_MONEY2.format(x="fact.total_claim_cost")} AS total_cost,
       count(*) FILTER (WHERE fact.encounter_class = 'inpatient') AS inpatient_discharges,
       {_rate("sum(fact.readmitted_30d)", "count(*) FILTER (WHERE fact.encounter_class = 'inpatient')")}
           AS readmission_rate
FROM fact LEFT JOIN prov ON prov.provider_id = fact.provider_id
GROUP BY prov.specialty
"""

OUT_OF_POCKET_BY_PAYER_YEAR = f"""
WITH {_FACT}, pay AS ({CLEAN_PAYERS})
SELECT pay.payer_name, CAST(year(fact.start_ts) AS INTEGER) AS year, count(*) AS encounters,
       {_MONEY2.format(x="fact.total_claim_cost")} AS claim_cost,
       {_MONEY2.format(x="fact.payer_coverage")} AS coverage,
       {_MONEY2.format(x="fact.patient_out_of_pocket")} AS out_of_pocket,
       {_avg2("fact.patient_out_of_pocket")} AS avg_out_of_pocket
FROM fact LEFT JOIN pay ON pay.payer_id = fact.payer_id
GROUP BY ALL
"""

COST_YOY_BY_MONTH = f"""
WITH {_FACT},
m AS (SELECT year(start_ts) * 12 + month(start_ts) - 1 AS p, sum(total_claim_cost) AS cost
      FROM fact WHERE CAST(start_ts AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
      GROUP BY 1),
periods AS (SELECT range AS p FROM range(2010 * 12, 2031 * 12))
SELECT CAST(periods.p // 12 AS INTEGER) AS year, CAST(periods.p % 12 + 1 AS INTEGER) AS month,
       cur.cost AS total_claim_cost, prev.cost AS prior_year_cost,
       (coalesce(cur.cost, 0) - prev.cost) / nullif(prev.cost, 0) AS cost_yoy_pct
FROM periods LEFT JOIN m cur ON cur.p = periods.p
LEFT JOIN m prev ON prev.p = periods.p - 12
WHERE cur.cost IS NOT NULL OR prev.cost IS NOT NULL
"""

TOP_CONDITIONS = f"""
SELECT * FROM ({COST_BY_CONDITION}) ORDER BY total_cost DESC NULLS LAST, condition_desc LIMIT 10
"""

TOP_PAYER = f"SELECT * FROM ({COST_BY_PAYER}) LIMIT 1"

TOP_READMISSION_PROVIDERS = f"SELECT * FROM ({PROVIDER_READMISSION_RANKING}) LIMIT 10"

RECENT_UTILIZATION = f"""
SELECT * FROM ({UTILIZATION_MONTHLY})
ORDER BY month DESC NULLS LAST, encounter_class ASC NULLS FIRST LIMIT 24
"""

_PATIENT_COLS = """Id AS patient_id,
       try_cast(BIRTHDATE AS DATE) AS birth_date,
       try_cast(DEATHDATE AS DATE) AS death_date,
       sha256(concat_ws(' ', FIRST, LAST)) AS name_hash,
       upper(GENDER) AS gender, RACE AS race, ETHNICITY AS ethnicity, MARITAL AS marital,
       {city} AS city, upper(STATE) AS state, COUNTY AS county, ZIP AS zip,
       try_cast(INCOME AS DOUBLE) AS income,
       try_cast(HEALTHCARE_EXPENSES AS DOUBLE) AS healthcare_expenses,
       try_cast(HEALTHCARE_COVERAGE AS DOUBLE) AS healthcare_coverage""".format(city=_TITLE_CITY)

SCD2_INITIAL = f"""
SELECT *, sha256(concat_ws('||', city, state, zip)) AS row_hash,
       TIMESTAMP '2025-06-30 00:00:00' AS effective_from,
       CAST(NULL AS TIMESTAMP) AS effective_to, TRUE AS is_current
FROM ({CLEAN_PATIENTS})
"""

# Every batch's newest patient rows; a version opens where the tracked address differs from the
# patient's previous batch appearance (or at the first one) and lasts until the next opening.
PATIENT_HISTORY_ALL_BATCHES = f"""
WITH pb AS (SELECT {_PATIENT_COLS}, ingest_date
            FROM {_newest("patients", PATIENT_SRC, "Id, ingest_date", "Id IS NOT NULL")}),
seq AS (SELECT *, lag(city) OVER w AS pc, lag(state) OVER w AS ps, lag(zip) OVER w AS pz,
               row_number() OVER w AS n
        FROM pb WINDOW w AS (PARTITION BY patient_id ORDER BY ingest_date)),
opens AS (SELECT * FROM seq
          WHERE n = 1 OR city IS DISTINCT FROM pc OR state IS DISTINCT FROM ps
             OR zip IS DISTINCT FROM pz)
SELECT patient_id, birth_date, death_date, name_hash, gender, race, ethnicity, marital, city,
       state, county, zip, income, healthcare_expenses, healthcare_coverage,
       sha256(concat_ws('||', city, state, zip)) AS row_hash,
       CAST(ingest_date AS TIMESTAMP) AS effective_from,
       CAST(lead(ingest_date) OVER (PARTITION BY patient_id ORDER BY ingest_date) AS TIMESTAMP)
           AS effective_to,
       lead(ingest_date) OVER (PARTITION BY patient_id ORDER BY ingest_date) IS NULL AS is_current
FROM opens
"""

CURRENT_PATIENTS = f"""
SELECT * EXCLUDE (effective_to, is_current) FROM ({PATIENT_HISTORY_ALL_BATCHES}) WHERE is_current
"""

DIM_PATIENT = f"""
WITH cur AS ({CURRENT_PATIENTS}),
aged AS (SELECT *, date_sub('year', birth_date, coalesce(death_date, DATE '2025-06-30')) AS age
         FROM cur)
SELECT patient_id, gender, race, ethnicity, city, state, CAST(age AS BIGINT) AS age,
       CASE WHEN age < 18 THEN '0-17' WHEN age < 40 THEN '18-39' WHEN age < 65 THEN '40-64'
            ELSE '65+' END AS age_group,
       income, death_date IS NOT NULL AS is_deceased
FROM aged
"""

LOS_BY_AGE_GROUP = f"""
WITH {_FACT}, dp AS ({DIM_PATIENT})
SELECT dp.age_group, count(*) AS stays, avg(fact.length_of_stay_days) AS avg_los_days
FROM fact JOIN dp ON dp.patient_id = fact.patient_id
WHERE fact.encounter_class = 'inpatient'
GROUP BY dp.age_group
"""

ENCOUNTERS_STAR = f"""
WITH {_FACT}, dp AS ({DIM_PATIENT}), prov AS ({CLEAN_PROVIDERS}), pay AS ({CLEAN_PAYERS})
SELECT fact.encounter_id, fact.encounter_class, fact.total_claim_cost, fact.readmitted_30d,
       dp.age_group, dp.gender, prov.provider_name, prov.specialty, pay.payer_name,
       CASE WHEN d BETWEEN DATE '2010-01-01' AND DATE '2030-12-31' THEN CAST(year(d) AS INTEGER) END AS year,
       CASE WHEN d BETWEEN DATE '2010-01-01' AND DATE '2030-12-31' THEN CAST(quarter(d) AS INTEGER) END AS quarter,
       CASE WHEN d BETWEEN DATE '2010-01-01' AND DATE '2030-12-31' THEN CAST(month(d) AS INTEGER) END AS month
FROM (SELECT *, CAST(start_ts AS DATE) AS d FROM fact) fact
LEFT JOIN dp ON dp.patient_id = fact.patient_id
LEFT JOIN prov ON prov.provider_id = fact.provider_id
LEFT JOIN pay ON pay.payer_id = fact.payer_id
"""


def _measures(cell: str) -> str:
    """The twelve measures over one group; ``cell`` selects the rows the caller filtered to."""
    inp = "encounter_class = 'inpatient'"
    er = "encounter_class = 'emergency'"
    return f"""nullif(count(*) FILTER (WHERE {cell}), 0) AS total_encounters,
       nullif(count(DISTINCT patient_id) FILTER (WHERE {cell}), 0) AS unique_patients,
       count(*) FILTER (WHERE {cell}) * 1.0
           / nullif(count(DISTINCT patient_id) FILTER (WHERE {cell}), 0) AS visits_per_patient,
       sum(total_claim_cost) FILTER (WHERE {cell}) AS total_claim_cost,
       sum(total_claim_cost) FILTER (WHERE {cell})
           / nullif(count(*) FILTER (WHERE {cell}), 0) AS avg_cost_per_encounter,
       sum(payer_coverage) FILTER (WHERE {cell})
           / nullif(sum(total_claim_cost) FILTER (WHERE {cell}), 0) AS payer_coverage_pct,
       nullif(count(*) FILTER (WHERE {inp}), 0) AS inpatient_discharges,
       CAST(sum(readmitted_30d) FILTER (WHERE {cell}) AS BIGINT) AS readmissions_30d,
       sum(readmitted_30d) FILTER (WHERE {cell}) * 1.0
           / nullif(count(*) FILTER (WHERE {inp}), 0) AS readmission_rate_30d,
       avg(length_of_stay_days) FILTER (WHERE {inp}) AS avg_los_days,
       nullif(count(*) FILTER (WHERE {er}), 0) AS er_encounters,
       nullif(count(*) FILTER (WHERE {er}), 0) * 1.0
           / nullif(count(*) FILTER (WHERE {cell}), 0) AS er_share_pct"""


MEASURES_BY_PAYER_YEAR = f"""
WITH {_FACT}, pay AS ({CLEAN_PAYERS}),
s AS (SELECT fact.*, pay.payer_name,
             CASE WHEN CAST(start_ts AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
                  THEN CAST(year(start_ts) AS INTEGER) END AS year
      FROM fact LEFT JOIN pay ON pay.payer_id = fact.payer_id)
SELECT payer_name, year, {_measures("TRUE")}
FROM s GROUP BY payer_name, year
"""

PROVIDER_READMISSION_ADJUSTED = f"""
WITH {_FACT}, dp AS ({DIM_PATIENT}),
s AS (SELECT fact.provider_id, fact.readmitted_30d AS r, dp.age_group, dp.gender
      FROM fact LEFT JOIN dp ON dp.patient_id = fact.patient_id WHERE encounter_class = 'inpatient'),
e AS (SELECT *, avg(r) OVER (PARTITION BY age_group, gender) AS expected, avg(r) OVER () AS overall FROM s)
SELECT provider_id, count(*) AS discharges, CAST(sum(r) AS BIGINT) AS readmissions,
       sum(expected) AS expected_readmissions, sum(r) / nullif(sum(expected), 0) AS observed_to_expected,
       sum(r) / nullif(sum(expected), 0) * any_value(overall) AS adjusted_rate
FROM e GROUP BY provider_id
"""

COMORBIDITY_PAIRS = f"""
WITH c AS (SELECT DISTINCT patient_id, snomed_code FROM ({CLEAN_CONDITIONS})
           WHERE patient_id IS NOT NULL AND snomed_code IS NOT NULL),
n AS (SELECT snomed_code, count(*) AS patients FROM c GROUP BY snomed_code),
p AS (SELECT a.snomed_code AS code_a, b.snomed_code AS code_b, count(*) AS patients_both
      FROM c a JOIN c b ON a.patient_id = b.patient_id AND a.snomed_code < b.snomed_code GROUP BY ALL)
SELECT p.*, x.patients AS patients_a, y.patients AS patients_b,
       patients_both * (SELECT count(DISTINCT patient_id) FROM c) / (x.patients * y.patients) AS lift
FROM p JOIN n x ON x.snomed_code = code_a JOIN n y ON y.snomed_code = code_b
"""

_SLICED = ["year", "payer_name", "encounter_class", "age_group"]


def _slice(chosen: list[str]) -> str:
    """The measures per value combination of the chosen dimensions; those that name a class themselves are
    taken from the same combination without its class."""
    keys = ", ".join(c if c in chosen else f"CAST(NULL AS {'INTEGER' if c == 'year' else 'VARCHAR'}) AS {c}" for c in _SLICED)
    others = [c for c in chosen if c != "encounter_class"]
    own = "inpatient_discharges, avg_los_days, er_encounters, readmission_rate_30d, er_share_pct"
    same = " AND ".join(["TRUE", *[f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in others]])
    group = f"GROUP BY {', '.join(chosen)}" if chosen else "HAVING count(*) > 0"
    wide = f"GROUP BY {', '.join(others)}" if others else ""
    return f"""SELECT '{','.join(chosen)}' AS slice_by, a.* EXCLUDE ({own}), b.inpatient_discharges,
       a.readmissions_30d * 1.0 / b.inpatient_discharges AS readmission_rate_30d, b.avg_los_days,
       b.er_encounters, b.er_encounters * 1.0 / a.total_encounters AS er_share_pct
FROM (SELECT {keys}, {_measures("TRUE")} FROM s {group}) a
JOIN (SELECT {', '.join([*others, _measures("TRUE")])} FROM s {wide}) b ON {same}"""


MEASURES_FROM_SUMMARIES = f"""
WITH {_FACT}, pay AS ({CLEAN_PAYERS}), dp AS ({DIM_PATIENT}),
s AS (SELECT fact.*, pay.payer_name, dp.age_group,
             CASE WHEN CAST(start_ts AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
                  THEN CAST(year(start_ts) AS INTEGER) END AS year
      FROM fact LEFT JOIN pay ON pay.payer_id = fact.payer_id
      LEFT JOIN dp ON dp.patient_id = fact.patient_id)
""" + "\nUNION ALL BY NAME\n".join(
    _slice([c for i, c in enumerate(_SLICED) if number >> i & 1]) for number in range(16))

MEASURES_BY_AGE_GROUP_EMERGENCY = f"""
WITH {_FACT}, dp AS ({DIM_PATIENT}),
s AS (SELECT fact.*, dp.age_group FROM fact LEFT JOIN dp ON dp.patient_id = fact.patient_id),
m AS (SELECT age_group, {_measures("encounter_class = 'emergency'")} FROM s GROUP BY age_group)
SELECT * FROM m
WHERE COALESCE(total_encounters, unique_patients, inpatient_discharges, readmissions_30d,
               er_encounters) IS NOT NULL
   OR COALESCE(visits_per_patient, total_claim_cost, avg_cost_per_encounter, payer_coverage_pct,
               readmission_rate_30d, avg_los_days, er_share_pct) IS NOT NULL
"""

READMISSION_BY_AGE_GROUP = f"""
WITH {_FACT}, dp AS ({DIM_PATIENT})
SELECT dp.age_group, CAST(year(fact.stop_ts) AS INTEGER) AS discharge_year,
       count(*) AS inpatient_discharges, CAST(sum(fact.readmitted_30d) AS BIGINT) AS readmissions,
       {_rate("sum(fact.readmitted_30d)", "count(*)")} AS readmission_rate
FROM fact LEFT JOIN dp ON dp.patient_id = fact.patient_id
WHERE fact.encounter_class = 'inpatient'
GROUP BY ALL
"""

FOLLOW_UP_AFTER_DISCHARGE = f"""
WITH {_FACT},
stays AS (SELECT *, row_number() OVER () AS stay FROM fact WHERE encounter_class = 'inpatient' AND stop_ts IS NOT NULL),
gaps AS (SELECT s.stay, min(CAST(v.start_ts AS DATE) - CAST(s.stop_ts AS DATE)) AS gap
         FROM stays s JOIN fact v ON v.patient_id = s.patient_id AND v.start_ts >= s.stop_ts
              AND v.encounter_class IN ('ambulatory', 'outpatient', 'wellness') GROUP BY s.stay)
SELECT provider_id, strftime(stop_ts, '%Y-%m') AS discharge_month, count(*) AS discharges,
       count(*) FILTER (WHERE gap <= 7) AS followed_7d, count(*) FILTER (WHERE gap <= 30) AS followed_30d,
       {_rate("count(*) FILTER (WHERE gap <= 7)", "count(*)")} AS rate_7d,
       {_rate("count(*) FILTER (WHERE gap <= 30)", "count(*)")} AS rate_30d
FROM stays LEFT JOIN gaps USING (stay) GROUP BY ALL
"""

INPATIENT_DAILY_CENSUS = f"""
SELECT organization_id, date, count(*) AS stays, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (WHERE date = CAST(start_ts AS DATE)) AS admissions,
       count(*) FILTER (WHERE date = CAST(stop_ts AS DATE)) AS discharges
FROM (SELECT *, CAST(unnest(generate_series(CAST(start_ts AS DATE), CAST(stop_ts AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
      FROM ({CLEAN_ENCOUNTERS}) WHERE encounter_class = 'inpatient' AND stop_ts >= start_ts)
GROUP BY organization_id, date
"""

# Every batch date sees all rows landed until then; the newest version of each encounter is picked anew.
CLAIMS_DEVELOPMENT = f"""
WITH dates AS (SELECT DISTINCT ingest_date AS known_at FROM encounters),
rows AS (SELECT Id, PATIENT, START, TOTAL_CLAIM_COST, ingest_date,
                row_number() OVER (ORDER BY _ingest_ts, ingest_date, {", ".join(f'"{c}" NULLS FIRST' for c in ENCOUNTER_SRC)}) AS n
         FROM encounters WHERE Id IS NOT NULL),
known AS (SELECT known_at, arg_max(struct_pack(p := PATIENT, s := START, c := TOTAL_CLAIM_COST), n) AS v
          FROM dates JOIN rows ON ingest_date <= known_at GROUP BY known_at, Id),
months AS (SELECT known_at, strftime(timezone('UTC', try_cast(v.s AS TIMESTAMPTZ)), '%Y-%m') AS month, count(*) AS encounters,
                  CAST(round(sum(CAST(try_cast(v.c AS DOUBLE) AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_cost
           FROM known WHERE v.p IS NOT NULL AND try_cast(v.s AS TIMESTAMPTZ) IS NOT NULL GROUP BY ALL)
SELECT m.*, m.encounters / l.encounters AS completeness
FROM months m LEFT JOIN months l ON l.month = m.month AND l.known_at = (SELECT max(known_at) FROM dates)
"""

COST_CONCENTRATION = f"""
WITH patients AS (
    SELECT CAST(year(start_ts) AS INTEGER) AS year, patient_id,
           round(sum(CAST(total_claim_cost AS DECIMAL(38, 6))), 2) AS cost
    FROM ({CLEAN_ENCOUNTERS}) WHERE total_claim_cost IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY cost DESC, patient_id) AS rank,
                  count(*) OVER (PARTITION BY year) AS n, sum(cost) OVER (PARTITION BY year) AS whole FROM patients)
SELECT year, CAST(p AS INTEGER) AS top_percent, count(*) AS patients, CAST(sum(cost) AS DOUBLE) AS total_cost,
       CAST(min(cost) AS DOUBLE) AS lowest_cost, CAST(sum(cost) AS DOUBLE) / nullif(CAST(any_value(whole) AS DOUBLE), 0) AS cost_share
FROM ranked JOIN (SELECT unnest([1, 5, 10, 50, 100]) AS p) ON rank <= (n * p + 99) // 100 GROUP BY year, p
"""


def _link(table: str, column: str, target: str, keys: str, cost: str = "NULL") -> str:
    lost = f"{column} IS NULL OR {column} NOT IN (SELECT k FROM ({keys}) WHERE k IS NOT NULL)"
    return f"""SELECT '{table}' AS from_table, '{column}' AS from_column, '{target}' AS to_table, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {column} IS NOT NULL AND ({lost})) AS unmatched_rows,
       count(DISTINCT {column}) FILTER (WHERE {lost}) AS unmatched_keys,
       CAST(round(sum(CAST({cost} AS DECIMAL(38, 6))) FILTER (WHERE {lost}), 2) AS DOUBLE) AS lost_cost FROM {table}"""


UNMATCHED_REFERENCES = f"""
WITH {_FACT},
fact_encounters AS (SELECT * REPLACE (CAST(start_date_key AS VARCHAR) AS start_date_key) FROM fact),
pat AS (SELECT DISTINCT Id AS k FROM patients), prov AS (SELECT DISTINCT Id AS k FROM providers),
pay AS (SELECT DISTINCT Id AS k FROM payers), enc AS (SELECT encounter_id AS k FROM fact),
days AS (SELECT strftime(unnest(generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY)), '%Y%m%d') AS k),
cond AS ({CLEAN_CONDITIONS}), proc AS ({CLEAN_PROCEDURES})
{_link("fact_encounters", "patient_id", "dim_patient", "FROM pat", "total_claim_cost")} UNION ALL
{_link("fact_encounters", "provider_id", "dim_provider", "FROM prov", "total_claim_cost")} UNION ALL
{_link("fact_encounters", "payer_id", "dim_payer", "FROM pay", "total_claim_cost")} UNION ALL
{_link("fact_encounters", "start_date_key", "dim_date", "FROM days", "total_claim_cost")} UNION ALL
SELECT * REPLACE ('conditions' AS from_table) FROM ({_link("cond", "encounter_id", "fact_encounters", "FROM enc")}) UNION ALL
SELECT * REPLACE ('procedures' AS from_table) FROM ({_link("proc", "encounter_id", "fact_encounters", "FROM enc")})
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "clean_patients": CLEAN_PATIENTS,
    "clean_encounters": CLEAN_ENCOUNTERS,
    "clean_conditions": CLEAN_CONDITIONS,
    "clean_providers": CLEAN_PROVIDERS,
    "clean_payers": CLEAN_PAYERS,
    "clean_procedures": CLEAN_PROCEDURES,
    "procedures_latest_batch": PROCEDURES_LATEST_BATCH,
    "quality_summary": QUALITY_SUMMARY,
    "quality_by_batch": QUALITY_BY_BATCH,
    "flag_readmissions": FLAG_READMISSIONS,
    "fact_encounters": FACT_ENCOUNTERS,
    "readmission_by_provider_month": READMISSION_BY_PROVIDER_MONTH,
    "raw_provider_readmission": READMISSION_BY_PROVIDER_MONTH,
    "utilization_monthly": UTILIZATION_MONTHLY,
    "cost_by_condition": COST_BY_CONDITION,
    "overall_readmission_rate": OVERALL_READMISSION_RATE,
    "cost_by_payer": COST_BY_PAYER,
    "provider_readmission_ranking": PROVIDER_READMISSION_RANKING,
    "er_by_year": ER_BY_YEAR,
    "measures_overall": MEASURES_OVERALL,
    "measures_by_class": MEASURES_BY_CLASS,
    "cost_yoy_by_year": COST_YOY_BY_YEAR,
    "latest_summary": LATEST_SUMMARY,
    "encounter_rejects": ENCOUNTER_REJECTS,
    "procedure_cost_by_encounter": PROCEDURE_COST_BY_ENCOUNTER,
    "procedure_cost_by_code": PROCEDURE_COST_BY_CODE,
    "cost_by_provider_specialty": COST_BY_PROVIDER_SPECIALTY,
    "out_of_pocket_by_payer_year": OUT_OF_POCKET_BY_PAYER_YEAR,
    "cost_yoy_by_month": COST_YOY_BY_MONTH,
    "top_conditions": TOP_CONDITIONS,
    "top_payer": TOP_PAYER,
    "top_readmission_providers": TOP_READMISSION_PROVIDERS,
    "recent_utilization": RECENT_UTILIZATION,
    "scd2_initial": SCD2_INITIAL,
    "patient_history_all_batches": PATIENT_HISTORY_ALL_BATCHES,
    "current_patients": CURRENT_PATIENTS,
    "dim_patient": DIM_PATIENT,
    "los_by_age_group": LOS_BY_AGE_GROUP,
    "encounters_star": ENCOUNTERS_STAR,
    "measures_by_payer_year": MEASURES_BY_PAYER_YEAR,
    "measures_by_age_group_emergency": MEASURES_BY_AGE_GROUP_EMERGENCY,
    "readmission_by_age_group": READMISSION_BY_AGE_GROUP,
    "follow_up_after_discharge": FOLLOW_UP_AFTER_DISCHARGE,
    "inpatient_daily_census": INPATIENT_DAILY_CENSUS,
    "claims_development": CLAIMS_DEVELOPMENT,
    "cost_concentration": COST_CONCENTRATION,
    "unmatched_references": UNMATCHED_REFERENCES,
    "provider_readmission_adjusted": PROVIDER_READMISSION_ADJUSTED,
    "comorbidity_pairs": COMORBIDITY_PAIRS,
    "measures_from_summaries": MEASURES_FROM_SUMMARIES,
}
