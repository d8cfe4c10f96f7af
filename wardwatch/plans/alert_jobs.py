"""Alert jobs over the stored tables under a folder ``base``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.config import DEFAULT_AS_OF
from wardwatch.operators import alarm_study, alerts
from wardwatch.operators.reshape import unpivot_risks
from wardwatch.plans.logs import job_folder, log_smart_alerts, log_tiered_alerts, record_escalations
from wardwatch.sources.tables import Tables


def tiered_alerts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All tiered alerts; those not logged yet are appended to ``tiered_alerts`` under ``out_dir``."""
    t = Tables(spark, base)
    out_dir = job_folder(spark, out_dir, "tiered-alerts")
    found = alerts.tiered_alerts(t.risk_scores, t.staff_roster).checkpoint()
    log_tiered_alerts(found, os.path.join(out_dir, "tiered_alerts"))
    return found


def smart_alerts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All smart alerts; new ones are appended to ``smart_alerts`` and their messages to ``outbox`` under ``out_dir``."""
    t = Tables(spark, base)
    out_dir = job_folder(spark, out_dir, "smart-alerts")
    found = alerts.smart_alerts(t.risk_scores).checkpoint()
    log_smart_alerts(found, alerts.notification_outbox(found, t.patients), os.path.join(out_dir, "smart_alerts"),
                     os.path.join(out_dir, "outbox"))
    return found


def risk_trend(spark: SparkSession, base: str) -> DataFrame:
    return alerts.risk_trend(Tables(spark, base).risk_scores)


def rapid_increase(spark: SparkSession, base: str) -> DataFrame:
    return alerts.rapid_increase(Tables(spark, base).risk_scores)


def alert_tier(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return alerts.alert_tier(unpivot_risks(t.risk_scores), t.staff_roster)


def route_staff(spark: SparkSession, base: str) -> DataFrame:
    return alerts.route_staff(Tables(spark, base).staff_roster)


def acknowledge_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    risks = t.risk_scores
    return alerts.acknowledge_alerts(alerts.tiered_alerts(risks, t.staff_roster), t.acknowledgements, risks)


def alert_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Which open alerts each tenant should handle first."""
    t = Tables(spark, base)
    risks = t.risk_scores
    tiered = alerts.tiered_alerts(risks, t.staff_roster)
    return alerts.alert_worklist(tiered, t.acknowledgements, risks, t.patients)


def escalate_alerts(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Which smart alerts waited too long; each is recorded once in ``escalations`` under ``out_dir``."""
    t = Tables(spark, base)
    risks = t.risk_scores
    out_dir = job_folder(spark, out_dir, "escalations")
    found = alerts.escalate_alerts(alerts.smart_alerts(risks), t.patients, t.acknowledgements, risks,
                                   as_of).checkpoint()
    record_escalations(found, os.path.join(out_dir, "escalations"))
    return found


def recent_smart_alerts(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    t = Tables(spark, base)
    return alerts.recent_smart_alerts(alerts.smart_alerts(t.risk_scores), t.patients, k)


def alert_analytics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return alerts.alert_analytics(alerts.tiered_alerts(t.risk_scores, t.staff_roster), t.accounts)


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    risks = t.risk_scores
    # Only rapidly escalating alerts count, and an alert's acknowledgement depends on nothing else.
    escalating = alerts.tiered_alerts(risks, t.staff_roster).where(F.col("trend_status").startswith(
        "Rapidly Escalating"))
    acked = alerts.acknowledge_alerts(escalating, t.acknowledgements, risks)
    return alerts.dashboard_kpis(t.vital_logs, acked, escalating, t.accounts)


def notification_outbox(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return alerts.notification_outbox(alerts.smart_alerts(t.risk_scores), t.patients)


def alert_response_times(spark: SparkSession, base: str) -> DataFrame:
    """How quickly each tenant's tiered alerts are acknowledged, per alert level."""
    t = Tables(spark, base)
    risks = t.risk_scores
    tiered = alerts.tiered_alerts(risks, t.staff_roster)
    return alerts.alert_response_times(tiered, alerts.acknowledge_alerts(tiered, t.acknowledgements, risks))


def risk_episodes(spark: SparkSession, base: str) -> DataFrame:
    """How long patients stay critical: runs of consecutive case readings per patient and disease."""
    return alerts.risk_episodes(Tables(spark, base).risk_scores)


def staff_workload(spark: SparkSession, base: str) -> DataFrame:
    """Tiered alerts per assigned staff member and day, and those still open at the day's end."""
    t = Tables(spark, base)
    tiered = alerts.tiered_alerts(t.risk_scores, t.staff_roster)
    return alerts.staff_workload(alerts.closing_acks(tiered, alerts.counting_acks(t.acknowledgements, t.risk_scores)))


def alarm_settings_study(spark: SparkSession, base: str) -> DataFrame:
    """What other sepsis thresholds and smoothing spans would have meant for each tenant's alarms."""
    t = Tables(spark, base)
    return alarm_study.alarm_settings_study(t.risk_scores, t.accounts)


def warning_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """How many hours before a patient turned critical each tenant was warned, per disease."""
    t = Tables(spark, base)
    return alarm_study.warning_lead_time(t.risk_scores, t.accounts)


# SQL (DuckDB dialect) stating what each alert job computes, over tables registered as views under their names.

LONG_RISKS_SQL = """
SELECT id AS reading_id, user_id, patient_id, ts, 'Sepsis' AS disease_type, sepsis_risk AS risk_score
FROM risk_scores
UNION ALL SELECT id, user_id, patient_id, ts, 'Heart Failure', heart_failure_risk FROM risk_scores
UNION ALL SELECT id, user_id, patient_id, ts, 'Kidney Failure', kidney_failure_risk FROM risk_scores
UNION ALL SELECT id, user_id, patient_id, ts, 'Pneumonia', pneumonia_risk FROM risk_scores
"""

HISTORY_SQL = f"""
SELECT *, lag(risk_score) OVER (PARTITION BY user_id, patient_id, disease_type ORDER BY ts, reading_id)
          AS previous_risk
FROM ({LONG_RISKS_SQL}) l
WHERE user_id IS NOT NULL AND risk_score IS NOT NULL
"""

STAFF_SQL = """
SELECT r.role, coalesce(s.staff_name, r.fallback) AS staff_name
FROM (VALUES ('icu_team', 'ICU Team'), ('doctor_on_call', 'Doctor'), ('nurse_station', 'Nurse Station'))
     r(role, fallback)
LEFT JOIN (SELECT role, min(staff_name) AS staff_name FROM staff_roster GROUP BY role) s ON s.role = r.role
"""

RISK_TREND_SQL = f"""
WITH h AS (SELECT *, risk_score - previous_risk AS delta FROM ({HISTORY_SQL}) x)
SELECT reading_id, disease_type, user_id, patient_id, ts, risk_score, previous_risk, delta,
       CASE WHEN delta > 10 THEN 'Rapidly Escalating' WHEN delta > 3 THEN 'Increasing'
            WHEN delta < -3 THEN 'Decreasing' ELSE 'Stable' END AS trend_status,
       CASE WHEN delta > 10 THEN least(100.0, risk_score + 2 * delta)
            WHEN delta > 3 THEN least(100.0, risk_score + delta)
            WHEN delta < -3 THEN greatest(0.0, risk_score + delta)
            ELSE risk_score END AS predicted_risk
FROM h
"""

RAPID_INCREASE_SQL = f"""
SELECT reading_id, disease_type, user_id, patient_id, ts, risk_score, coalesce(previous_risk, 0.0) AS previous_risk,
       coalesce(risk_score - previous_risk >= 15, false) AS is_rapid
FROM ({HISTORY_SQL}) h
"""

TIERED_ALERTS_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN risk_score >= 95 THEN 1 WHEN risk_score >= 85 THEN 2 WHEN risk_score >= 70 THEN 3 ELSE 4 END
            AS p
  FROM ({RISK_TREND_SQL}) x),
c AS (
  SELECT *, p = 4 AND predicted_risk >= 85 AS predictive FROM t)
SELECT reading_id, disease_type, user_id, patient_id, risk_score,
       CASE WHEN predictive THEN 'Predictive Warning' WHEN p = 1 THEN 'ICU Emergency' WHEN p = 2 THEN 'Critical'
            ELSE 'Warning' END AS alert_level,
       CAST(CASE WHEN predictive THEN 3 ELSE p END AS INTEGER) AS alert_priority,
       CASE WHEN predictive THEN 'Rapidly Escalating (Predicted Critical)' ELSE trend_status END AS trend_status,
       predicted_risk,
       s.staff_name AS assigned_staff, ts
FROM c JOIN ({STAFF_SQL}) s
  ON s.role = CASE WHEN p = 1 THEN 'icu_team' WHEN p = 2 OR predictive THEN 'doctor_on_call' ELSE 'nurse_station' END
WHERE p < 4 OR predictive
"""

SMART_LEVELS_SQL = f"""
SELECT *, CASE WHEN previous_risk IS NOT NULL AND risk_score - previous_risk >= 15 THEN 'Early Warning'
               WHEN risk_score > 90 THEN 'Critical Emergency' WHEN risk_score > 80 THEN 'High Risk'
               WHEN risk_score > 60 THEN 'Warning' END AS alert_level
FROM ({HISTORY_SQL}) h
"""

SMART_ALERTS_SQL = f"""
SELECT reading_id, disease_type, user_id, patient_id, risk_score, previous_risk, alert_level,
       CASE alert_level WHEN 'Critical Emergency' THEN ['Dashboard', 'Email', 'SMS']
                        WHEN 'Warning' THEN ['Dashboard'] ELSE ['Dashboard', 'Email'] END AS channels,
       disease_type || ' at ' || printf('%.1f%%', risk_score)
       || CASE WHEN alert_level = 'Early Warning'
               THEN printf(', up %.1f points from %.1f%%', risk_score - previous_risk, previous_risk) ELSE '' END
       || ' [' || alert_level || ']' AS alert_message, ts
FROM ({SMART_LEVELS_SQL}) s WHERE alert_level IS NOT NULL
"""

COUNTING_ACKS_SQL = """
SELECT a.id AS ack_id, a.user_id, r.patient_id, a.staff_name, a.ts
FROM acknowledgements a JOIN risk_scores r ON r.id = a.alert_ref AND r.user_id = a.user_id
WHERE a.staff_name IS NOT NULL AND r.patient_id IS NOT NULL
"""

ACKNOWLEDGE_ALERTS_SQL = f"""
WITH t AS ({TIERED_ALERTS_SQL}),
k AS ({COUNTING_ACKS_SQL}),
m AS (
  SELECT t.reading_id, t.disease_type, min((k.ts, k.ack_id)) AS first_ack
  FROM t JOIN k ON k.user_id = t.user_id AND k.patient_id = t.patient_id AND k.ts >= t.ts
  GROUP BY t.reading_id, t.disease_type)
SELECT t.reading_id, t.disease_type, t.user_id, t.patient_id, t.ts, k.staff_name AS acknowledged_by,
       k.ts AS acknowledged_at, k.ack_id
FROM t LEFT JOIN m ON m.reading_id = t.reading_id AND m.disease_type = t.disease_type
LEFT JOIN k ON k.ack_id = m.first_ack[2]
"""

ALERT_WORKLIST_SQL = f"""
WITH a AS ({ACKNOWLEDGE_ALERTS_SQL}),
t AS ({TIERED_ALERTS_SQL}),
o AS (
  SELECT t.*, p.patient_uid FROM t
  JOIN a ON a.reading_id = t.reading_id AND a.disease_type = t.disease_type AND a.ack_id IS NULL
  JOIN patients p ON p.id = t.patient_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY alert_priority, ts DESC, reading_id DESC,
                                          disease_type) AS INTEGER) AS rank,
       reading_id, disease_type, patient_id, patient_uid, risk_score, alert_level, alert_priority, trend_status,
       assigned_staff, ts
FROM o
"""

ESCALATE_ALERTS_SQL = f"""
WITH s AS (SELECT * FROM ({SMART_ALERTS_SQL}) x
           WHERE ts <= TIMESTAMPTZ '2026-03-29 00:00:00+00' AND patient_id IN (SELECT id FROM patients)),
k AS ({COUNTING_ACKS_SQL})
SELECT reading_id, disease_type, user_id, patient_id, alert_level, ts,
       ts + INTERVAL 120 SECOND <= TIMESTAMPTZ '2026-03-29 00:00:00+00'
       AND NOT EXISTS (SELECT 1 FROM k WHERE k.user_id = s.user_id AND k.patient_id = s.patient_id
                       AND k.ts >= s.ts AND k.ts <= s.ts + INTERVAL 120 SECOND) AS escalated
FROM s
"""

RECENT_SMART_ALERTS_SQL = f"""
WITH s AS (SELECT x.*, p.patient_uid FROM ({SMART_ALERTS_SQL}) x JOIN patients p ON p.id = x.patient_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, reading_id DESC, disease_type) AS rk
      FROM s)
SELECT user_id, CAST(rk AS INTEGER) AS rank, reading_id, disease_type, patient_uid, risk_score, alert_level, ts
FROM r WHERE rk <= 50
"""

ALERT_ANALYTICS_SQL = f"""
WITH t AS ({TIERED_ALERTS_SQL})
SELECT a.id AS user_id, count(t.reading_id) AS total_alerts,
       count(t.reading_id) FILTER (WHERE t.alert_priority <= 2) AS high_priority,
       count(t.reading_id) FILTER (WHERE t.alert_priority = 1) AS emergencies
FROM accounts a LEFT JOIN t ON t.user_id = a.id
GROUP BY a.id
"""

DASHBOARD_KPIS_SQL = f"""
WITH a AS ({ACKNOWLEDGE_ALERTS_SQL}),
t AS ({TIERED_ALERTS_SQL}),
e AS (SELECT t.user_id, count(*) AS n FROM t JOIN a USING (reading_id, disease_type)
      WHERE a.acknowledged_by IS NULL AND t.trend_status LIKE 'Rapidly Escalating%' GROUP BY t.user_id),
m AS (SELECT user_id, count(DISTINCT patient_id) AS n FROM vital_logs GROUP BY user_id)
SELECT acc.id AS user_id, coalesce(m.n, 0) AS patients_monitored, coalesce(e.n, 0) AS open_escalating
FROM accounts acc LEFT JOIN m ON m.user_id = acc.id LEFT JOIN e ON e.user_id = acc.id
"""

ALERT_TIER_SQL = f"""
WITH l AS (SELECT * FROM ({LONG_RISKS_SQL}) x WHERE risk_score IS NOT NULL),
t AS (SELECT reading_id, disease_type, risk_score,
             CASE WHEN risk_score >= 95 THEN 'ICU Emergency' WHEN risk_score >= 85 THEN 'Critical'
                  WHEN risk_score >= 70 THEN 'Warning' ELSE 'Monitor' END AS alert_level,
             CAST(CASE WHEN risk_score >= 95 THEN 1 WHEN risk_score >= 85 THEN 2 WHEN risk_score >= 70 THEN 3
                       ELSE 4 END AS INTEGER) AS alert_priority,
             CASE WHEN risk_score >= 95 THEN 'icu_team' WHEN risk_score >= 85 THEN 'doctor_on_call'
                  WHEN risk_score >= 70 THEN 'nurse_station' END AS role
      FROM l)
SELECT t.*, s.staff_name AS assigned_staff FROM t LEFT JOIN ({STAFF_SQL}) s ON s.role = t.role
"""

ROUTE_STAFF_SQL = STAFF_SQL

NOTIFICATION_OUTBOX_SQL = f"""
WITH s AS (SELECT x.*, p.patient_uid FROM ({SMART_ALERTS_SQL}) x JOIN patients p ON p.id = x.patient_id),
c AS (SELECT s.*, unnest(list_filter(channels, lambda c: c <> 'Dashboard')) AS channel FROM s)
SELECT sha256(concat_ws('|', CAST(reading_id AS VARCHAR), disease_type, channel)) AS message_id,
       reading_id, disease_type, channel, user_id, patient_uid, alert_level,
       printf('%.1f%%', risk_score) AS risk_label,
       concat_ws(' | ', alert_level, disease_type, patient_uid) AS subject,
       concat_ws(chr(10), 'Patient: ' || patient_uid, 'Disease: ' || disease_type,
                 'Risk: ' || printf('%.1f%%', risk_score), 'Level: ' || alert_level) AS body,
       'Pending' AS delivery_status
FROM c
"""

ALERT_RESPONSE_TIMES_SQL = f"""
WITH t AS ({TIERED_ALERTS_SQL}),
a AS ({ACKNOWLEDGE_ALERTS_SQL}),
j AS (SELECT t.user_id, t.alert_level, a.acknowledged_at,
             (epoch_us(a.acknowledged_at) - epoch_us(a.ts)) / 60000000.0 AS m
      FROM t JOIN a USING (reading_id, disease_type))
SELECT user_id, alert_level, count(*) AS alerts, count(acknowledged_at) AS acknowledged,
       quantile_cont(m, 0.5) AS median_minutes, max(m) AS max_minutes
FROM j GROUP BY user_id, alert_level
"""

RISK_EPISODES_SQL = f"""
WITH h AS ({HISTORY_SQL}),
f AS (SELECT *, sum(CASE WHEN risk_score > 80 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_id, patient_id, disease_type ORDER BY ts, reading_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM h)
SELECT user_id, patient_id, disease_type, arg_min(reading_id, (ts, reading_id)) AS start_reading_id,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(risk_score) AS peak_risk
FROM f WHERE risk_score > 80 GROUP BY user_id, patient_id, disease_type, run
"""

STAFF_WORKLOAD_SQL = f"""
SELECT t.user_id, t.assigned_staff, CAST(t.ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts,
       count(*) FILTER (a.acknowledged_at IS NULL
                        OR a.acknowledged_at >= date_trunc('day', t.ts) + INTERVAL 1 DAY) AS open_at_day_end
FROM ({TIERED_ALERTS_SQL}) t JOIN ({ACKNOWLEDGE_ALERTS_SQL}) a USING (reading_id, disease_type) GROUP BY ALL
"""

ALARM_SETTINGS_STUDY_SQL = """
WITH h AS (SELECT id, user_id, patient_id, ts, sepsis_risk FROM risk_scores
           WHERE user_id IS NOT NULL AND sepsis_risk IS NOT NULL),
m AS (SELECT h.*, 0 AS w, sepsis_risk AS s FROM h UNION ALL
      SELECT h.*, w, (SELECT avg(o.sepsis_risk) FROM h o WHERE o.user_id = h.user_id AND o.patient_id = h.patient_id
                      AND o.ts > h.ts - to_hours(w) AND o.ts <= h.ts)
      FROM h, (VALUES (2), (4), (6)) x(w)),
b AS (SELECT *, s > t + 0.000001 AS high,
             lag(s > t + 0.000001) OVER (PARTITION BY user_id, patient_id, w, t ORDER BY ts, id) AS before
      FROM m, (SELECT unnest(range(30, 100, 10)) AS t) y),
p AS (SELECT user_id, patient_id, w, t, count(*) FILTER (high AND NOT coalesce(before, FALSE)) AS n,
             bool_or(sepsis_risk > 80) AS is_case
      FROM b GROUP BY ALL),
c AS (SELECT user_id, w, t, sum(n) AS alarms, count(*) FILTER (n > 0) AS alarmed, count(*) FILTER (is_case AND n = 0) AS missed
      FROM p GROUP BY ALL)
SELECT a.id AS user_id, CAST(x.w AS INTEGER) AS window_hours, CAST(y.t AS INTEGER) AS threshold,
       coalesce(alarms, 0) AS alarms, coalesce(alarmed, 0) AS alarmed_patients, coalesce(missed, 0) AS missed_patients
FROM accounts a CROSS JOIN (VALUES (0), (2), (4), (6)) x(w) CROSS JOIN (SELECT unnest(range(30, 100, 10)) AS t) y
LEFT JOIN c ON c.user_id = a.id AND c.w = x.w AND c.t = y.t
"""

WARNING_LEAD_TIME_SQL = f"""
WITH s AS (SELECT h.user_id, h.patient_id, h.disease_type, h.ts, h.reading_id,
                  CASE WHEN a.alert_priority <= 2 THEN 2 WHEN a.alert_priority = 3 THEN 1 ELSE 0 END AS state
           FROM ({HISTORY_SQL}) h LEFT JOIN ({TIERED_ALERTS_SQL}) a USING (reading_id, disease_type)),
b AS (SELECT *, lag(state) OVER w AS before FROM s
      WINDOW w AS (PARTITION BY user_id, patient_id, disease_type ORDER BY ts, reading_id)),
r AS (SELECT *, max(CASE WHEN state = 1 AND before IS DISTINCT FROM 1 THEN ts END) OVER w AS since FROM b
      WINDOW w AS (PARTITION BY user_id, patient_id, disease_type ORDER BY ts, reading_id)),
c AS (SELECT user_id, disease_type, count(*) FILTER (state = 2 AND before < 2) AS onsets,
             count(*) FILTER (state = 2 AND before = 1) AS warned, count(*) FILTER (state = 0 AND before = 1) AS wrong,
             median(date_diff('microsecond', since, ts) / 3600000000.0) FILTER (state = 2 AND before = 1) AS lead
      FROM r GROUP BY ALL)
SELECT a.id AS user_id, d.name AS disease_type, coalesce(onsets, 0) AS onsets, coalesce(warned, 0) AS warned_onsets,
       coalesce(wrong, 0) AS false_alarms, CAST(lead AS DOUBLE) AS median_lead_hours
FROM accounts a CROSS JOIN (VALUES ('Sepsis'), ('Heart Failure'), ('Kidney Failure'), ('Pneumonia')) d(name)
LEFT JOIN c ON c.user_id = a.id AND c.disease_type = d.name
"""
