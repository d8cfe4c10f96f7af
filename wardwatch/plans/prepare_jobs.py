"""Request parsing and validation jobs over ``assessments`` under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import prepare
from wardwatch.plans.logs import job_folder, write_validation
from wardwatch.sources.tables import Tables


def parse_assessments(spark: SparkSession, base: str) -> DataFrame:
    return prepare.parse_assessments(Tables(spark, base).assessments)


def validate_vitals(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every request's vital errors; requests go to ``valid`` or, with their errors, ``quarantined`` under ``out_dir``.

    Only vitals matter here: a request without a patient uid may be valid, and is held back when patients are assessed.
    """
    out_dir = job_folder(spark, out_dir, "validation")
    checked = prepare.check_requests(Tables(spark, base).assessments)
    checked = checked.withColumn("errors", F.array_remove("errors", prepare.UID_MISSING)).checkpoint()
    write_validation(checked.where(F.size("errors") == 0).drop("errors"), checked.where(F.size("errors") > 0), out_dir)
    return checked.select("id", "user_id", "errors", (F.size("errors") == 0).alias("valid"))


def validate_uid(spark: SparkSession, base: str) -> DataFrame:
    return prepare.validate_uid(Tables(spark, base).assessments)


# SQL (DuckDB dialect) stating what the uid check computes. White space as Python's str.strip() sees it.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]"

VALIDATE_UID_SQL = f"""
WITH d AS (SELECT DISTINCT ON (id) id, patient_uid FROM assessments),
u AS (SELECT id, regexp_replace(patient_uid, '^{_WS}+|{_WS}+$', '', 'g') AS uid FROM d)
SELECT id, uid, coalesce(uid <> '', false) AS present, coalesce(regexp_full_match(uid, '[A-Za-z0-9-]+'), false) AS plain
FROM u
"""
