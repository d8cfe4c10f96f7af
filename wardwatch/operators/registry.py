"""Patient registry operators: enrichment, orphans, purges, upserts and per-patient views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.config import DEFAULT_WARD, RISK_COLUMNS, VITALS
from wardwatch.functions import rules
from wardwatch.functions.times import clock_label, utc_date
from wardwatch.operators.sequence import bucketed_row_number, top_k
from wardwatch.session import shared_root


def _registered(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("id").isNotNull())


def enrich_patient(risks: DataFrame, patients: DataFrame) -> DataFrame:
    """Readings of registered patients with uid, current ward and owner tenant (``owner_id``)."""
    p = _registered(patients).select(
        F.col("id").alias("patient_id"), "patient_uid", "ward", F.col("user_id").alias("owner_id")
    )
    return risks.join(p, "patient_id", "inner").select(
        "id", "patient_id", "user_id", "owner_id", "patient_uid", "ward",
        "sepsis_risk", "heart_failure_risk", "kidney_failure_risk", "pneumonia_risk", "ts",
    )


def orphan_records(tables: dict[str, DataFrame], patients: DataFrame) -> DataFrame:
    """Rows of each child table whose non-null ``patient_id`` matches no registered patient."""
    ids = _registered(patients).select(F.col("id").alias("patient_id"))
    parts = [
        df.where(F.col("patient_id").isNotNull())
        .join(ids, "patient_id", "left_anti")
        .select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "patient_id", "user_id")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purge_cohort(patients: DataFrame, risks: DataFrame, ward: str = "Maternity") -> tuple[DataFrame, DataFrame]:
    """Remove patients whose ward equals ``ward``, then every reading left without a patient.

    Returns the new registry and the remaining readings; readings that were
    orphans before are removed too.
    """
    kept = patients.where(~F.coalesce(F.col("ward") == F.lit(ward), F.lit(False)))
    ids = _registered(kept).select(F.col("id").alias("patient_id"))
    return kept, risks.join(ids, "patient_id", "left_semi")


def patients_per_tenant(accounts: DataFrame, patients: DataFrame) -> DataFrame:
    """Registered patients per account, zeros included."""
    counts = patients.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("patient_count")
    )
    return accounts.select(F.col("id").alias("user_id"), "name").join(counts, "user_id", "left").select(
        "user_id", "name", F.coalesce("patient_count", F.lit(0)).cast("bigint").alias("patient_count")
    )


def patient_roster(patients: DataFrame) -> DataFrame:
    """Each tenant's patients numbered by registration time, newest first, null times last."""
    owned = patients.where(F.col("user_id").isNotNull())
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    far = F.lit(1 << 40)
    bucket = F.coalesce(-F.unix_date(utc_date("created_at")).cast("bigint"), far)
    ranked = bucketed_row_number(owned, ["user_id"], order, [bucket])
    return ranked.select(
        "user_id", "rank", F.col("id").alias("patient_id"), "patient_uid", "name", "ward", "created_at"
    )


def latest_reading(risks: DataFrame, vitals: DataFrame) -> DataFrame:
    """The latest reading by ``(ts, id)`` of each (tenant, patient), with its vitals when stored.

    ``max_by`` is a partial aggregate, so each map task sends one row per
    patient before the shuffle.
    """
    latest = (
        risks.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "patient_id")
        .agg(F.max_by(F.struct("id", "ts", "sepsis_risk", "heart_failure_risk", "kidney_failure_risk",
                               "pneumonia_risk"), F.struct("ts", "id")).alias("r"))
        .select("user_id", "patient_id", "r.*")
    )
    v = vitals.select("id", *VITALS)
    return latest.join(v, "id", "left").select(
        "user_id", "patient_id", F.col("id").alias("reading_id"), "ts",
        "sepsis_risk", "heart_failure_risk", "kidney_failure_risk", "pneumonia_risk", *VITALS,
    )


def patient_history(
    patients: DataFrame, risks: DataFrame, vitals: DataFrame, patient_uid: str | None = None
) -> DataFrame:
    """Each owned patient's readings of its own tenant, numbered oldest first, with vitals if stored."""
    p = patients.where(F.col("user_id").isNotNull() & F.col("id").isNotNull())
    if patient_uid is not None:
        p = p.where(F.col("patient_uid") == F.lit(patient_uid))
    p = p.select(F.col("id").alias("patient_id"), "user_id", "patient_uid")
    r = risks.where(F.col("user_id").isNotNull()).join(p, ["patient_id", "user_id"], "inner")
    order = [F.col("ts").asc(), F.col("id").asc()]
    seq = bucketed_row_number(r, ["patient_id"], order, [F.unix_date(utc_date("ts"))], out="seq")
    v = vitals.select("id", *VITALS)
    return seq.join(v, "id", "left").select(
        "user_id", "patient_uid", "seq", F.col("id").alias("reading_id"), "ts",
        "sepsis_risk", "heart_failure_risk", "kidney_failure_risk", "pneumonia_risk", *VITALS,
    )


def live_feed(long_preds: DataFrame, k: int = 20) -> DataFrame:
    """Each tenant's latest ``k`` per-disease predictions with a rounded risk and a 12-hour clock label."""
    order = [F.col("ts").desc(), F.col("reading_id").desc(), F.col("disease_type").asc()]
    top = top_k(long_preds, ["user_id"], order, k)
    return top.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "reading_id", "disease_type", "patient_uid",
        F.round("risk_score", 1).alias("risk"), rules.feed_level("risk_score").alias("level"),
        clock_label("ts").alias("time_label"),
    )


def upsert_patients(patients: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge valid requests into the registry.

    ``requests`` has ``id, user_id, patient_uid`` (trimmed), ``ward`` and
    ``received_at`` of every valid request; copies do no harm. They are read
    once: what they say of each key is checkpointed. Known (uid, tenant) keys take
    the ward of their last request by ``(received_at, id)``; unseen keys are
    registered with a stable id above every existing id, derived from the
    key's rank among new keys so a rerun gives the same ids.
    """
    req = requests.select(
        "user_id", "patient_uid", F.coalesce("ward", F.lit(DEFAULT_WARD)).alias("ward"), "received_at", "id"
    )
    per_key = req.groupBy("patient_uid", "user_id").agg(
        F.max_by("ward", F.struct("received_at", "id")).alias("new_ward"),
        F.min("received_at").alias("first_received"),
    )
    shared_root(requests.sparkSession)
    per_key = per_key.checkpoint()
    existing = patients.join(
        per_key.select("patient_uid", "user_id", "new_ward"),
        [patients.patient_uid == per_key.patient_uid, patients.user_id == per_key.user_id], "left",
    ).select(
        patients.id, patients.patient_uid, patients["name"], patients.age_hours, patients.weight_grams,
        F.coalesce(per_key.new_ward, patients.ward).alias("ward"), patients.user_id, patients.created_at,
    )
    fresh = per_key.join(
        patients.where(F.col("user_id").isNotNull()).select("patient_uid", "user_id"),
        ["patient_uid", "user_id"], "left_anti",
    )
    top = patients.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    # Uids share prefixes and tenants differ in size; a hash deals new patients evenly over 4096 buckets.
    numbered = bucketed_row_number(
        fresh.withColumn("_all", F.lit(0)).withColumn("_h", F.xxhash64("user_id", "patient_uid")), ["_all"],
        [F.col("_h").asc(), F.col("user_id").asc(), F.col("patient_uid").asc()],
        [F.shiftright("_h", 52)], out="_n",
    )
    new_rows = numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_n")).cast("bigint").alias("id"), "patient_uid",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("age_hours"),
        F.lit(None).cast("int").alias("weight_grams"), F.col("new_ward").alias("ward"), "user_id",
        F.col("first_received").alias("created_at"),
    )
    return existing.unionByName(new_rows)
