"""Data-quality report over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORPHAN_CHECKED = ("risk_scores", "vital_logs")
COUNTS = ("row_count", "null_tenant_rows", "orphan_rows")


def integrity_report(tables: dict[str, DataFrame], patients: DataFrame) -> DataFrame:
    """Row count, rows without a tenant and rows whose patient is missing, one row per table.

    Each table is read once. Readings are counted per patient before they meet the registry, so a patient with very many
    of them is one row there.
    """
    ids = patients.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id"), F.lit(True).alias("known")).distinct()
    parts = []
    for name, df in tables.items():
        no_tenant = F.count_if(F.col("user_id").isNull()) if "user_id" in df.columns else F.lit(None).cast("bigint")
        if name in ORPHAN_CHECKED:
            per_patient = df.groupBy("patient_id").agg(F.count("*").alias("n"), no_tenant.alias("no_tenant")).join(ids, "patient_id", "left")
            orphan = F.when(F.col("patient_id").isNotNull() & F.col("known").isNull(), F.col("n"))
            counts = [F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("n"), F.col("no_tenant"), orphan)]
            row = per_patient.agg(*(c.alias(n) for c, n in zip(counts, COUNTS, strict=True)))
        else:
            row = df.agg(*(c.alias(n) for c, n in zip((F.count("*"), no_tenant, F.lit(None).cast("bigint")), COUNTS, strict=True)))
        parts.append(row.select(F.lit(name).alias("table_name"), *COUNTS))
    return reduce(DataFrame.unionByName, parts)
