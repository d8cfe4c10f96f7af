"""Explicit schemas of the stored tables and readers that apply them.

Tables are Parquet folders or files named after the table. Reading with an
explicit schema avoids inference and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, TS, I = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_VITAL_FIELDS = tuple((v, D) for v in ("hr", "o2sat", "temp", "sbp", "map", "dbp", "resp", "wbc", "lactate"))
_VITAL_TEXT_FIELDS = tuple((v, S) for v in ("hr", "o2sat", "temp", "sbp", "map", "dbp", "resp", "wbc", "lactate"))

SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(("id", L), ("name", S), ("role", S), ("created_at", TS)),
    "patients": _schema(
        ("id", L), ("patient_uid", S), ("name", S), ("age_hours", I), ("weight_grams", I),
        ("ward", S), ("user_id", L), ("created_at", TS),
    ),
    "risk_scores": _schema(
        ("id", L), ("patient_id", L), ("user_id", L), ("sepsis_risk", D), ("heart_failure_risk", D),
        ("kidney_failure_risk", D), ("pneumonia_risk", D), ("ts", TS),
    ),
    "vital_logs": _schema(
        ("id", L), ("patient_id", L), ("user_id", L), *_VITAL_FIELDS,
        ("prediction_score", D), ("prediction_label", S), ("ts", TS),
    ),
    "assessments": _schema(
        ("id", L), ("user_id", L), ("patient_uid", S), ("ward", S), ("ts", TS), ("received_at", TS),
        *_VITAL_TEXT_FIELDS,
    ),
    "training_vitals": _schema(("row_no", L), ("source_file", S), *_VITAL_FIELDS, ("sepsis_label", I)),
    "acknowledgements": _schema(
        ("id", L), ("alert_ref", L), ("disease_type", S), ("user_id", L), ("staff_name", S), ("ts", TS),
    ),
    "transcripts": _schema(("id", L), ("user_id", L), ("text", S), ("ts", TS)),
    "outbreak_alerts": _schema(
        ("id", L), ("user_id", L), ("disease_type", S), ("today_cases", I), ("yesterday_cases", I),
        ("target_ward", S), ("notification_status", S), ("ts", TS),
    ),
    "staff_roster": _schema(("role", S), ("staff_name", S)),
}


def table_path(base: str, name: str) -> str:
    """Location of a table under a folder: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(candidate):
        return candidate
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the stored tables under one folder, ``tables.risk_scores`` and so on."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def tenant_scan(df: DataFrame, tenant: int | None = None, tenant_col: str = "user_id") -> DataFrame:
    """Rows of one tenant, or every row (null tenants included) when ``tenant`` is None.

    Only None means all tenants; 0 is an ordinary tenant id. The filter is a
    plain comparison, so Parquet pushes it into the scan.
    """
    if tenant is None:
        return df
    return df.where(F.col(tenant_col) == F.lit(int(tenant)).cast("bigint"))
