"""Registry, quality and voice-request jobs over the stored tables under ``base``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions import rules
from wardwatch.operators import alerts, intents, quality, registry
from wardwatch.operators.prepare import with_errors
from wardwatch.operators.stays import ward_stays as stays_of
from wardwatch.sources.sinks import write_next_snapshot
from wardwatch.sources.tables import Tables, tenant_scan as scan_tenant


def enrich_patient(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry.enrich_patient(t.risk_scores, t.patients)


def orphan_records(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry.orphan_records({"risk_scores": t.risk_scores, "vital_logs": t.vital_logs}, t.patients)


def patients_per_tenant(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry.patients_per_tenant(t.accounts, t.patients)


def patient_roster(spark: SparkSession, base: str) -> DataFrame:
    return registry.patient_roster(Tables(spark, base).patients)


def latest_reading(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry.latest_reading(t.risk_scores, t.vital_logs)


def patient_history(spark: SparkSession, base: str, patient_uid: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return registry.patient_history(t.patients, t.risk_scores, t.vital_logs, patient_uid)


def tenant_scan(spark: SparkSession, base: str, tenant: int | None = None) -> DataFrame:
    return scan_tenant(Tables(spark, base).risk_scores, tenant)


def integrity_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    names = ("accounts", "patients", "risk_scores", "vital_logs", "assessments", "acknowledgements",
             "transcripts", "outbreak_alerts")
    return quality.integrity_report({n: getattr(t, n) for n in names}, t.patients)


def classify_intent(spark: SparkSession, base: str) -> DataFrame:
    return intents.classify_intent(Tables(spark, base).transcripts)


def answer_lookups(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    risks = t.risk_scores
    urgent = alerts.tiered_alerts(risks, t.staff_roster).where(F.col("alert_priority") <= 2)
    opened = alerts.open_alerts(urgent, t.acknowledgements, risks, t.patients)
    return intents.answer_lookups(t.transcripts, t.patients, risks, opened)


# SQL (DuckDB dialect) stating what each registry job computes, over tables registered as views under their names.

UTC_DAY = "(DATE '1970-01-01' + CAST(epoch_us({}) // 86400000000 AS INTEGER))"

ENRICH_PATIENT_SQL = """
SELECT r.id, r.patient_id, r.user_id, p.user_id AS owner_id, p.patient_uid, p.ward, r.sepsis_risk,
       r.heart_failure_risk, r.kidney_failure_risk, r.pneumonia_risk, r.ts
FROM risk_scores r JOIN patients p ON p.id = r.patient_id
"""

ORPHAN_RECORDS_SQL = """
SELECT 'risk_scores' AS table_name, id AS row_id, patient_id, user_id FROM risk_scores
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)
UNION ALL
SELECT 'vital_logs', id, patient_id, user_id FROM vital_logs
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)
"""

PURGE_COHORT_SQL = """
SELECT * FROM risk_scores
WHERE patient_id IN (SELECT id FROM patients WHERE ward IS DISTINCT FROM 'Maternity')
"""

PATIENTS_PER_TENANT_SQL = """
SELECT a.id AS user_id, a.name, count(p.id) AS patient_count
FROM accounts a LEFT JOIN patients p ON p.user_id = a.id GROUP BY a.id, a.name
"""

PATIENT_ROSTER_SQL = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC)
                     AS INTEGER) AS rank,
       id AS patient_id, patient_uid, name, ward, created_at
FROM patients WHERE user_id IS NOT NULL
"""

LATEST_READING_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, patient_id ORDER BY ts DESC, id DESC) AS rk
           FROM risk_scores WHERE user_id IS NOT NULL)
SELECT r.user_id, r.patient_id, r.id AS reading_id, r.ts, r.sepsis_risk, r.heart_failure_risk,
       r.kidney_failure_risk, r.pneumonia_risk, v.hr, v.o2sat, v.temp, v.sbp, v.map, v.dbp, v.resp, v.wbc,
       v.lactate
FROM r LEFT JOIN vital_logs v ON v.id = r.id WHERE rk = 1
"""

PATIENT_HISTORY_SQL = """
SELECT p.user_id, p.patient_uid,
       CAST(row_number() OVER (PARTITION BY p.id ORDER BY r.ts, r.id) AS INTEGER) AS seq,
       r.id AS reading_id, r.ts, r.sepsis_risk, r.heart_failure_risk, r.kidney_failure_risk, r.pneumonia_risk,
       v.hr, v.o2sat, v.temp, v.sbp, v.map, v.dbp, v.resp, v.wbc, v.lactate
FROM patients p JOIN risk_scores r ON r.patient_id = p.id AND r.user_id = p.user_id
LEFT JOIN vital_logs v ON v.id = r.id
WHERE p.user_id IS NOT NULL
"""

FEED_LEVEL_CASE = ("CASE WHEN risk_score >= 85 THEN 'Critical' WHEN risk_score >= 70 THEN 'High' "
                   "WHEN risk_score >= 50 THEN 'Warning' ELSE 'Stable' END")

UNPIVOT_RISKS_SQL = """
SELECT id AS reading_id, 'Sepsis' AS disease_type, patient_id, user_id, sepsis_risk AS risk_score, ts FROM risk_scores
UNION ALL SELECT id, 'Heart Failure', patient_id, user_id, heart_failure_risk, ts FROM risk_scores
UNION ALL SELECT id, 'Kidney Failure', patient_id, user_id, kidney_failure_risk, ts FROM risk_scores
UNION ALL SELECT id, 'Pneumonia', patient_id, user_id, pneumonia_risk, ts FROM risk_scores
"""

LONG_PREDICTIONS_SQL = f"""
SELECT u.reading_id, u.disease_type, u.patient_id, p.patient_uid, u.user_id, u.risk_score,
       {FEED_LEVEL_CASE} AS alert_level, u.ts
FROM ({UNPIVOT_RISKS_SQL}) u JOIN patients p ON p.id = u.patient_id
WHERE u.risk_score IS NOT NULL
"""

ACTIVE_MONITORING_SQL = f"""
WITH l AS (SELECT u.*, p.ward FROM ({LONG_PREDICTIONS_SQL}) u JOIN patients p ON p.id = u.patient_id),
m AS (SELECT user_id, patient_id, max(ts) AS ts FROM risk_scores
      WHERE coalesce(sepsis_risk, heart_failure_risk, kidney_failure_risk, pneumonia_risk) IS NOT NULL
      GROUP BY user_id, patient_id)
SELECT l.reading_id, l.disease_type, l.user_id, l.patient_id, l.patient_uid, l.ward, l.risk_score, l.alert_level,
       l.ts
FROM l JOIN m ON m.user_id IS NOT DISTINCT FROM l.user_id AND m.patient_id = l.patient_id AND m.ts = l.ts
"""

LIVE_FEED_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, reading_id DESC, disease_type) AS rk
           FROM ({LONG_PREDICTIONS_SQL}) l)
SELECT user_id, CAST(rk AS INTEGER) AS rank, reading_id, disease_type, patient_uid, round(risk_score, 1) AS risk,
       alert_level AS level, strftime(ts AT TIME ZONE 'UTC', '%I:%M %p') AS time_label
FROM r WHERE rk <= 20
"""

TENANT_SCAN_SQL = "SELECT * FROM risk_scores"

RISK_LEVEL_SQL = f"""
SELECT reading_id, disease_type, risk_score,
       CASE WHEN risk_score IS NULL THEN NULL WHEN risk_score <= 30 THEN 'LOW' WHEN risk_score <= 60 THEN 'MODERATE'
            WHEN risk_score <= 80 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level
FROM ({UNPIVOT_RISKS_SQL}) u
"""

FEED_LEVEL_SQL = f"""
SELECT reading_id, disease_type, risk_score, {FEED_LEVEL_CASE} AS feed_level
FROM ({UNPIVOT_RISKS_SQL}) u WHERE risk_score IS NOT NULL
"""

TREATMENT_PLAN_SQL = """
WITH r AS (SELECT id AS reading_id, patient_id, user_id, round(sepsis_risk, 2) AS risk_score, ts
           FROM risk_scores WHERE sepsis_risk IS NOT NULL),
b AS (SELECT *, CASE WHEN risk_score <= 30 THEN 'LOW' WHEN risk_score <= 60 THEN 'MODERATE'
                     WHEN risk_score <= 80 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level FROM r)
SELECT reading_id, patient_id, user_id, risk_score, risk_level,
       CASE risk_level WHEN 'LOW' THEN 'Green' WHEN 'MODERATE' THEN 'Yellow' WHEN 'HIGH' THEN 'Orange'
                       ELSE 'Red' END AS color_indicator,
       CASE risk_level
         WHEN 'LOW' THEN ['Continue routine monitoring.', 'Check vital signs every 4 hours.']
         WHEN 'MODERATE' THEN ['Increase monitoring frequency.', 'Perform infection screening.',
                               'Check white blood cell count.']
         WHEN 'HIGH' THEN ['Start IV antibiotics.', 'Monitor lactate levels.', 'Administer fluid resuscitation.',
                           'Notify attending physician.']
         ELSE ['Immediate ICU intervention.', 'Broad-spectrum IV antibiotics.', 'Aggressive fluid therapy.',
               'Continuous vital monitoring.'] END AS recommendations,
       ts
FROM b
"""

INTEGRITY_REPORT_SQL = """
SELECT 'accounts' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS null_tenant_rows,
       CAST(NULL AS BIGINT) AS orphan_rows FROM accounts
UNION ALL SELECT 'patients', count(*), count(*) FILTER (WHERE user_id IS NULL), NULL FROM patients
UNION ALL SELECT 'risk_scores', count(*), count(*) FILTER (WHERE user_id IS NULL),
       count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients
                                                                             WHERE id IS NOT NULL))
       FROM risk_scores
UNION ALL SELECT 'vital_logs', count(*), count(*) FILTER (WHERE user_id IS NULL),
       count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients
                                                                             WHERE id IS NOT NULL))
       FROM vital_logs
UNION ALL SELECT 'assessments', count(*), count(*) FILTER (WHERE user_id IS NULL), NULL FROM assessments
UNION ALL SELECT 'acknowledgements', count(*), count(*) FILTER (WHERE user_id IS NULL), NULL FROM acknowledgements
UNION ALL SELECT 'transcripts', count(*), count(*) FILTER (WHERE user_id IS NULL), NULL FROM transcripts
UNION ALL SELECT 'outbreak_alerts', count(*), count(*) FILTER (WHERE user_id IS NULL), NULL FROM outbreak_alerts
"""
