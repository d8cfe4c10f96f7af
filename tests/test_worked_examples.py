"""Results worked out by hand on a few rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardwatch.config import RISK_COLUMNS, VITALS
from wardwatch.operators.registry import patient_history

PATIENTS = "id long, patient_uid string, ward string, user_id long"
RISKS = "id long, patient_id long, user_id long, ts timestamp, " + ", ".join(f"{c} double" for c in RISK_COLUMNS)


def _risks(spark, rows):
    """Made-up readings: id, patient, day of March and the risk of all diseases."""
    rows = [(i, p, 1, f"2026-03-{day:02d} 08:00:00", *[risk] * len(RISK_COLUMNS)) for i, p, day, risk in rows]
    return spark.createDataFrame(rows, RISKS.replace("ts timestamp", "ts string")).withColumn("ts", F.col("ts").cast("timestamp"))


def test_history_numbers_each_patient(spark):
    patients = spark.createDataFrame([(1, "NB-1", "ICU", 1), (2, "NB-1", "ICU", 1)], PATIENTS)
    risks = _risks(spark, [(10, 1, 1, 5.0), (11, 2, 2, 5.0), (12, 1, 3, 5.0)])
    vitals = spark.createDataFrame([], "id long, " + ", ".join(f"{v} double" for v in VITALS))
    assert {r.reading_id: r.seq for r in patient_history(patients, risks, vitals).collect()} == {10: 1, 11: 1, 12: 2}
