"""Capacity and outbreak surveillance jobs over the stored tables under ``base``."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.config import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_TODAY
from wardwatch.functions.times import to_date_value
from wardwatch.operators import surveillance as S
from wardwatch.plans.logs import job_folder, log_forecasts, log_outbreaks
from wardwatch.sources.tables import Tables


def critical_cases(spark: SparkSession, base: str, start: str = "2026-03-28 00:00:00",
                   end: str = DEFAULT_AS_OF, diseases=None) -> DataFrame:
    return S.critical_cases(Tables(spark, base).risk_scores, start, end, diseases)


def critical_census(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return S.critical_census(t.risk_scores, t.patients, t.accounts, as_of)


def icu_capacity_forecast(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                          scenario: str = "Normal", out_dir: str | None = None) -> DataFrame:
    """Each tenant's forecast; one not logged yet is appended to ``forecasts`` under ``out_dir``."""
    t = Tables(spark, base)
    out_dir = job_folder(spark, out_dir, "forecasts")
    census = S.critical_census(t.risk_scores, t.patients, t.accounts, as_of)
    found = S.icu_forecast(census, scenario).checkpoint()
    log_forecasts(found, os.path.join(out_dir, "forecasts"), as_of)
    return found


def icu_forecast_backtest(spark: SparkSession, base: str, first_day: str = DEFAULT_FIRST_DAY,
                          last_day: str = DEFAULT_TODAY) -> DataFrame:
    """How well the bed forecast of each past day fits what came: error in beds, per tenant and day."""
    t = Tables(spark, base)
    return S.icu_forecast_backtest(t.risk_scores, t.patients, t.accounts, first_day, last_day)


def icu_demand_trend(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return S.icu_demand_trend(t.risk_scores, t.patients, t.accounts, as_of)


def daily_cases(spark: SparkSession, base: str, today: str = DEFAULT_TODAY) -> DataFrame:
    t = Tables(spark, base)
    return S.daily_cases(t.risk_scores, t.patients, t.accounts, today)


def ward_risk(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return S.ward_risk(t.risk_scores, t.patients, t.accounts, as_of)


def worst_ward(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ward_days = S._long_cases(S.owned_readings(t.risk_scores.where(S.any_case()), t.patients)).groupBy(
        "user_id", "disease_type", "day", "ward"
    ).agg(F.count(F.lit(1)).alias("cases"))
    return S.worst_ward(ward_days)


def _detect(t: Tables, first_day, last_day) -> DataFrame:
    lo = to_date_value(first_day) - dt.timedelta(days=1)
    ward_days = S.ward_day_cases(t.risk_scores, t.patients, lo, last_day)
    return S.outbreak_detection(ward_days, first_day, last_day)


def outbreak_detection(spark: SparkSession, base: str, first_day: str = DEFAULT_FIRST_DAY,
                       last_day: str = DEFAULT_TODAY) -> DataFrame:
    return _detect(Tables(spark, base), first_day, last_day)


def dedupe_outbreaks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.dedupe_outbreaks(_detect(t, DEFAULT_FIRST_DAY, DEFAULT_TODAY), t.outbreak_alerts)


def recent_outbreaks(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return S.recent_outbreaks(Tables(spark, base).outbreak_alerts, k)


def epidemic_report(spark: SparkSession, base: str, today: str = DEFAULT_TODAY,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    daily = S.daily_cases(t.risk_scores, t.patients, t.accounts, today)
    wards = S.ward_risk(t.risk_scores, t.patients, t.accounts, as_of)
    recent = S.recent_outbreaks(t.outbreak_alerts)
    return S.epidemic_report(daily, wards, recent, t.accounts)


def epidemic_surveillance(spark: SparkSession, base: str, today: str = DEFAULT_TODAY,
                          out_dir: str | None = None) -> DataFrame:
    """Today's outbreak spikes per tenant and disease that the given alerts lack for that ward and day.

    Under ``out_dir``, spikes are appended to ``outbreaks`` and notices to ``outbox``, once each.
    """
    t = Tables(spark, base)
    out_dir = job_folder(spark, out_dir, "outbreaks")
    found = S.dedupe_outbreaks(_detect(t, today, today), t.outbreak_alerts)
    found = found.select(
        "user_id", "disease_type", F.col("day").alias("alert_date"), F.col("today_cases").cast("int"),
        F.col("yesterday_cases").cast("int"), "target_ward", "notification_status",
    ).checkpoint()
    log_outbreaks(found, os.path.join(out_dir, "outbreaks"), os.path.join(out_dir, "outbox"))
    return found


# SQL (DuckDB dialect) stating what each surveillance job computes with its default parameters.

_DAY = "(DATE '1970-01-01' + CAST(epoch_us(r.ts) // 86400000000 AS INTEGER))"
_AS_OF = "TIMESTAMPTZ '2026-03-29 00:00:00+00'"
_ANY_CASE = ("(coalesce(r.sepsis_risk > 80, false) OR coalesce(r.heart_failure_risk > 80, false) "
             "OR coalesce(r.kidney_failure_risk > 80, false) OR coalesce(r.pneumonia_risk > 80, false))")

OWNED_SQL = """
SELECT r.id, r.patient_id, p.user_id AS owner, p.ward, r.sepsis_risk, r.heart_failure_risk,
       r.kidney_failure_risk, r.pneumonia_risk, r.ts
FROM risk_scores r JOIN patients p ON p.id = r.patient_id WHERE p.user_id IS NOT NULL
"""

CRITICAL_CASES_SQL = f"""
SELECT * FROM risk_scores r
WHERE r.ts >= TIMESTAMPTZ '2026-03-28 00:00:00+00' AND r.ts <= {_AS_OF} AND {_ANY_CASE}
"""

CRITICAL_CENSUS_SQL = f"""
WITH c AS (SELECT owner, count(DISTINCT patient_id) AS n FROM ({OWNED_SQL}) r
           WHERE r.ts >= {_AS_OF} - INTERVAL 24 HOUR AND r.ts <= {_AS_OF} AND {_ANY_CASE} GROUP BY owner)
SELECT a.id AS user_id, coalesce(c.n, 0) AS critical_patients FROM accounts a LEFT JOIN c ON c.owner = a.id
"""

ICU_CAPACITY_FORECAST_SQL = f"""
WITH n AS ({CRITICAL_CENSUS_SQL}),
b AS (SELECT user_id, CAST(critical_patients AS INTEGER) AS expected_patients,
             CAST(floor(CAST(critical_patients AS DOUBLE) * 0.7) AS INTEGER) AS beds FROM n),
v AS (SELECT *, CAST(floor(beds * 0.5) AS INTEGER) AS vents FROM b)
SELECT user_id, 'Normal' AS scenario, expected_patients, beds AS icu_beds_required, vents AS ventilators_required,
       CAST(floor(beds / 2.5) + 1 AS INTEGER) AS staff_required,
       CASE WHEN beds > 12 OR vents > 8 THEN 'Resource Shortage Risk' WHEN beds >= 9 THEN 'Moderate Demand'
            ELSE 'Sufficient' END AS resource_status
FROM v
"""

ICU_DEMAND_TREND_SQL = f"""
WITH o AS (SELECT * FROM ({OWNED_SQL}) r WHERE {_ANY_CASE}),
c AS (SELECT owner,
             count(DISTINCT patient_id) FILTER (WHERE ts >= {_AS_OF} - INTERVAL 24 HOUR AND ts <= {_AS_OF}) AS d1,
             count(DISTINCT patient_id) FILTER (WHERE ts >= {_AS_OF} - INTERVAL 48 HOUR
                                                AND ts <= {_AS_OF} - INTERVAL 24 HOUR) AS d2,
             count(DISTINCT patient_id) FILTER (WHERE ts >= {_AS_OF} - INTERVAL 72 HOUR
                                                AND ts <= {_AS_OF} - INTERVAL 48 HOUR) AS d3
      FROM o GROUP BY owner),
t AS (SELECT a.id AS user_id, coalesce(d1, 0) AS d1, coalesce(d2, 0) AS d2, coalesce(d3, 0) AS d3
      FROM accounts a LEFT JOIN c ON c.owner = a.id)
SELECT *, CASE WHEN d1 > d2 AND d2 >= d3 THEN 'Increasing' WHEN d1 < d2 AND d2 <= d3 THEN 'Decreasing'
               ELSE 'Stable' END AS trend
FROM t
"""

CASE_ROWS_SQL = f"""
SELECT r.owner AS user_id, r.ward, {_DAY} AS day, d.disease_type
FROM ({OWNED_SQL}) r,
     (VALUES ('Sepsis'), ('Heart Failure'), ('Kidney Failure'), ('Pneumonia')) d(disease_type)
WHERE CASE d.disease_type WHEN 'Sepsis' THEN r.sepsis_risk WHEN 'Heart Failure' THEN r.heart_failure_risk
           WHEN 'Kidney Failure' THEN r.kidney_failure_risk ELSE r.pneumonia_risk END > 80
"""

DAILY_CASES_SQL = f"""
WITH c AS (SELECT user_id, disease_type, day, count(*) AS n FROM ({CASE_ROWS_SQL}) x
           GROUP BY user_id, disease_type, day),
g AS (SELECT a.id AS user_id, d.disease_type, DATE '2026-03-28' - CAST(k AS INTEGER) AS day
      FROM accounts a,
           (VALUES ('Sepsis'), ('Heart Failure'), ('Kidney Failure'), ('Pneumonia')) d(disease_type),
           range(0, 7) t(k))
SELECT g.user_id, g.disease_type, g.day, coalesce(c.n, 0) AS cases
FROM g LEFT JOIN c USING (user_id, disease_type, day)
"""

WARD_RISK_SQL = f"""
WITH c AS (SELECT owner AS user_id, ward, count(*) AS cases FROM ({OWNED_SQL}) r
           WHERE r.ts >= {_AS_OF} - INTERVAL 168 HOUR AND r.ts <= {_AS_OF}
             AND (coalesce(r.sepsis_risk > 80, false) OR coalesce(r.pneumonia_risk > 80, false))
           GROUP BY owner, ward),
d AS (SELECT a.id AS user_id, w.ward, 0 AS cases FROM accounts a,
      (VALUES ('Ward A'), ('Ward B'), ('ICU'), ('General Ward')) w(ward)
      WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = a.id AND c.ward = w.ward)),
u AS (SELECT * FROM c UNION ALL SELECT * FROM d)
SELECT user_id, ward, cases,
       CASE WHEN cases >= 10 THEN 'High' WHEN cases >= 4 THEN 'Moderate' ELSE 'Low' END AS risk_level
FROM u
"""

WARD_DAYS_SQL = f"""
SELECT user_id, disease_type, day, ward, count(*) AS cases FROM ({CASE_ROWS_SQL}) x
GROUP BY user_id, disease_type, day, ward
"""

WORST_WARD_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, disease_type, day
                                        ORDER BY ward IS NULL, cases DESC, ward) AS rk
           FROM ({WARD_DAYS_SQL}) w)
SELECT user_id, disease_type, day, coalesce(ward, 'Unknown Location') AS target_ward, cases AS ward_cases
FROM r WHERE rk = 1
"""

OUTBREAK_DETECTION_SQL = f"""
WITH c AS (SELECT user_id, disease_type, day, sum(cases) AS n FROM ({WARD_DAYS_SQL}) w
           GROUP BY user_id, disease_type, day),
s AS (SELECT t.user_id, t.disease_type, t.day, t.n AS today_cases, coalesce(y.n, 0) AS yesterday_cases
      FROM c t LEFT JOIN c y ON y.user_id = t.user_id AND y.disease_type = t.disease_type
                             AND y.day = t.day - INTERVAL 1 DAY
      WHERE t.day BETWEEN DATE '2026-03-02' AND DATE '2026-03-28')
SELECT s.user_id, s.disease_type, s.day, CAST(s.today_cases AS BIGINT) AS today_cases,
       CAST(s.yesterday_cases AS BIGINT) AS yesterday_cases, w.target_ward
FROM s JOIN ({WORST_WARD_SQL}) w USING (user_id, disease_type, day)
WHERE s.today_cases > 2 * greatest(s.yesterday_cases, 1) AND s.today_cases >= 3
"""

DEDUPE_OUTBREAKS_SQL = f"""
SELECT o.*, 'Pending' AS notification_status FROM ({OUTBREAK_DETECTION_SQL}) o
WHERE NOT EXISTS (
  SELECT 1 FROM outbreak_alerts a
  WHERE a.user_id = o.user_id AND a.disease_type = o.disease_type AND a.target_ward = o.target_ward
    AND (DATE '1970-01-01' + CAST(epoch_us(a.ts) // 86400000000 AS INTEGER)) = o.day)
"""

RECENT_OUTBREAKS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id DESC) AS rk
           FROM outbreak_alerts WHERE user_id IS NOT NULL)
SELECT user_id, CAST(rk AS INTEGER) AS rank, id, disease_type, today_cases, yesterday_cases, target_ward,
       notification_status, ts
FROM r WHERE rk <= 5
"""

EPIDEMIC_SURVEILLANCE_SQL = f"""
SELECT user_id, disease_type, day AS alert_date, CAST(today_cases AS INTEGER) AS today_cases,
       CAST(yesterday_cases AS INTEGER) AS yesterday_cases, target_ward, notification_status
FROM ({DEDUPE_OUTBREAKS_SQL}) d WHERE day = DATE '2026-03-28'
"""


def ward_census(spark: SparkSession, base: str) -> DataFrame:
    """Patients, critical patients and readings per tenant, current ward and day."""
    t = Tables(spark, base)
    return S.ward_census(t.risk_scores, t.patients)


WARD_CENSUS_SQL = f"""
SELECT owner AS user_id, ward, {_DAY} AS day, count(DISTINCT patient_id) AS patients,
       count(DISTINCT CASE WHEN {_ANY_CASE} THEN patient_id END) AS critical_patients, count(*) AS readings
FROM ({OWNED_SQL}) r GROUP BY ALL
"""

ICU_FORECAST_BACKTEST_SQL = f"""
WITH d AS (SELECT a.id AS user_id, CAST(g.day AS DATE) AS day, CAST(g.day AS TIMESTAMPTZ) AS t
           FROM (SELECT DISTINCT id FROM accounts) a,
                generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-28', INTERVAL 1 DAY) g(day)),
r AS (SELECT * FROM ({OWNED_SQL}) r WHERE {_ANY_CASE}),
n AS (SELECT d.user_id, d.day,
             count(DISTINCT CASE WHEN r.ts <= d.t THEN patient_id END) AS expected,
             count(DISTINCT CASE WHEN r.ts > d.t THEN patient_id END) AS actual
      FROM d LEFT JOIN r ON r.owner = d.user_id AND r.ts >= d.t - INTERVAL 24 HOUR AND r.ts <= d.t + INTERVAL 24 HOUR
      GROUP BY ALL),
b AS (SELECT *, CAST(floor(CAST(expected AS DOUBLE) * 0.7::DOUBLE) AS INTEGER) AS forecast_beds,
             CAST(floor(CAST(actual AS DOUBLE) * 0.7::DOUBLE) AS INTEGER) AS actual_beds FROM n)
SELECT user_id, day, forecast_beds, actual AS actual_patients, actual_beds, forecast_beds - actual_beds AS error,
       forecast_beds < actual_beds AS short
FROM b
"""
