"""Trend-aware tiered alerts, smart alerts, acknowledgement, escalation and alert reports.

A disease's history is the readings of one (tenant, patient) with a non-null
risk for that disease, ordered by ``(ts, id)``. The previous reading is the
one just before, whatever the time gap. Alert rules are Column expressions,
so the same rules run in batch and in streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.config import DISEASE_NAMES, DISEASES, ESCALATION_SECONDS, RISK_COLUMNS, ROLE_FALLBACKS
from wardwatch.functions import rules
from wardwatch.functions.times import ts_lit, utc_date
from wardwatch.operators.sequence import bucketed_row_number, forward_fill, running_sum, top_k

HISTORY_KEYS = ("user_id", "patient_id", "disease_type")


def disease_history(risks: DataFrame) -> DataFrame:
    """Long rows of readings with a tenant and a non-null risk, with ``previous_risk``.

    The previous risk of a disease is the nearest earlier non-null value of
    its column in the same (tenant, patient), so the window runs once over
    wide readings, bucketed by UTC day, and the rows are unpivoted after it.
    """
    wide = risks.where(F.col("user_id").isNotNull() & F.col("patient_id").isNotNull())
    prev = forward_fill(
        wide.select("id", "user_id", "patient_id", "ts", *[F.col(c).alias(f"_prev_{c}") for c in RISK_COLUMNS],
                    *RISK_COLUMNS),
        [f"_prev_{c}" for c in RISK_COLUMNS], order=("ts", "id"), partition_by=("user_id", "patient_id"),
        bucket=utc_date("ts"), nan_as_missing=False, exclusive=True,
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("disease_type"), F.col(col).alias("risk_score"),
                 F.col(f"_prev_{col}").alias("previous_risk"))
        for name, col in DISEASES
    ])).alias("_d")
    return prev.select(F.col("id").alias("reading_id"), "user_id", "patient_id", "ts", stacked).select(
        "reading_id", "_d.disease_type", "user_id", "patient_id", "ts", "_d.risk_score", "_d.previous_risk"
    ).where(F.col("risk_score").isNotNull())


def with_trend(history: DataFrame) -> DataFrame:
    """Add ``delta``, ``trend_status`` and ``predicted_risk`` to history rows."""
    delta = F.col("risk_score") - F.col("previous_risk")
    return (
        history.withColumn("delta", delta)
        .withColumn("trend_status", rules.trend_status("delta"))
        .withColumn("predicted_risk", rules.predicted_risk("risk_score", "delta"))
    )


def risk_trend(risks: DataFrame) -> DataFrame:
    """Each reading's change from the previous one, its trend class and extrapolated next risk."""
    return with_trend(disease_history(risks)).select(
        "reading_id", "disease_type", "user_id", "patient_id", "ts", "risk_score",
        "previous_risk", "delta", "trend_status", "predicted_risk",
    )


def rapid_increase(risks: DataFrame) -> DataFrame:
    """Readings whose risk rose by at least 15 points since the previous reading (unrounded)."""
    h = disease_history(risks)
    return h.select(
        "reading_id", "disease_type", "user_id", "patient_id", "ts", "risk_score",
        F.coalesce("previous_risk", F.lit(0.0)).alias("previous_risk"),
        F.coalesce((F.col("risk_score") - F.col("previous_risk")) >= 15, F.lit(False)).alias("is_rapid"),
    )


def route_staff(roster: DataFrame) -> DataFrame:
    """One row per alert role with the roster's staff name, or the role's fallback name.

    The result has exactly one row per alert role, so it is safe to broadcast.
    """
    spark = roster.sparkSession
    roles = spark.createDataFrame(list(ROLE_FALLBACKS.items()), "role string, fallback string")
    named = roster.where(F.col("role").isin(*ROLE_FALLBACKS)).groupBy("role").agg(F.min("staff_name").alias("name"))
    return roles.join(named, "role", "left").select("role", F.coalesce("name", "fallback").alias("staff_name"))


def alert_tier(long_risks: DataFrame, roster: DataFrame) -> DataFrame:
    """Alert level, priority, role and staff name of each non-null disease risk."""
    r = long_risks.where(F.col("risk_score").isNotNull())
    tiered = r.select(
        "reading_id", "disease_type", "risk_score",
        rules.alert_level("risk_score").alias("alert_level"),
        rules.alert_priority("risk_score").alias("alert_priority"),
        rules.alert_role("risk_score").alias("role"),
    )
    staff = F.broadcast(route_staff(roster))
    return tiered.join(staff, "role", "left").select(
        "reading_id", "disease_type", "risk_score", "alert_level", "alert_priority", "role",
        F.col("staff_name").alias("assigned_staff"),
    )


def is_predictive() -> Column:
    """Whether a reading with a trend is calm itself but heads for a critical risk."""
    return (rules.alert_priority("risk_score") == 4) & (F.col("predicted_risk") >= 85)


def tiered_from_history(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Tiered alerts from history rows that already carry ``previous_risk``."""
    t = with_trend(history)
    base_priority, predictive = rules.alert_priority("risk_score"), is_predictive()
    t = t.select(
        "reading_id", "disease_type", "user_id", "patient_id", "risk_score", "ts", "predicted_risk",
        F.when(predictive, "Predictive Warning").otherwise(rules.alert_level("risk_score")).alias("alert_level"),
        F.when(predictive, F.lit(3)).otherwise(base_priority).cast("int").alias("alert_priority"),
        F.when(predictive, "Rapidly Escalating (Predicted Critical)").otherwise(F.col("trend_status")).alias(
            "trend_status"
        ),
        F.when(predictive, "doctor_on_call").otherwise(rules.alert_role("risk_score")).alias("role"),
    ).where(F.col("alert_priority") < 4)
    staff = F.broadcast(route_staff(roster))
    return t.join(staff, "role", "left").select(
        "reading_id", "disease_type", "user_id", "patient_id", "risk_score", "alert_level", "alert_priority",
        "trend_status", "predicted_risk", F.col("staff_name").alias("assigned_staff"), "ts",
    )


def tiered_alerts(risks: DataFrame, roster: DataFrame) -> DataFrame:
    """Tiered alerts: level from the current risk, predictive warnings from the trend; priority < 4 only."""
    return tiered_from_history(disease_history(risks), roster)


def alert_message(level: Column, disease: Column, risk: Column, previous: Column) -> Column:
    """Disease, risk and level in one line; a rise also names where it started."""
    now = F.format_string("%s at %.1f%%", disease, risk)
    rise = F.format_string(", up %.1f points from %.1f%%", risk - previous, previous)
    return F.concat(now, F.when(level == "Early Warning", rise).otherwise(F.lit("")), F.lit(" ["), level, F.lit("]"))


def smart_from_history(history: DataFrame) -> DataFrame:
    level = rules.smart_level("risk_score", "previous_risk")
    return (
        history.withColumn("alert_level", level)
        .where(F.col("alert_level").isNotNull())
        .select(
            "reading_id", "disease_type", "user_id", "patient_id", "risk_score", "previous_risk", "alert_level",
            rules.smart_channels("alert_level").alias("channels"),
            alert_message(F.col("alert_level"), F.col("disease_type"), F.col("risk_score"),
                          F.col("previous_risk")).alias("alert_message"),
            "ts",
        )
    )


def smart_alerts(risks: DataFrame) -> DataFrame:
    """Smart alerts with channels: a rise of 15 points first, then the 90 / 80 / 60 thresholds."""
    return smart_from_history(disease_history(risks))


def counting_acks(acks: DataFrame, risks: DataFrame) -> DataFrame:
    """Acknowledgements that count, resolved to the tenant and patient of the acknowledged reading.

    An acknowledgement counts when it names a staff member and its reading
    belongs to the acting tenant; others change nothing.
    """
    readings = risks.select(F.col("id").alias("alert_ref"), F.col("user_id"), "patient_id")
    return (
        acks.where(F.col("staff_name").isNotNull() & F.col("user_id").isNotNull())
        .select(F.col("id").alias("ack_id"), "alert_ref", "user_id", "staff_name", "ts")
        .join(readings, ["alert_ref", "user_id"], "inner")
        .where(F.col("patient_id").isNotNull())
        .select("ack_id", "user_id", "patient_id", "staff_name", "ts")
    )


def closing_acks(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """For each alert, the first counting acknowledgement of its tenant and patient at or after it.

    Alerts and acknowledgements are merged into one sequence per (tenant,
    patient) and the nearest following acknowledgement is carried backwards
    in time, an as-of join that never pairs every alert with every
    acknowledgement.
    """
    keys = ["user_id", "patient_id"]
    a = alerts.select(
        *keys, "ts", F.col("reading_id").alias("_seq_id"), F.lit(0).alias("_kind"),
        F.lit(None).cast("struct<ts:timestamp,ack_id:bigint,staff_name:string>").alias("_ack"),
        F.struct(*[F.col(c) for c in alerts.columns]).alias("_alert"),
    )
    k = acks.select(
        *keys, "ts", F.col("ack_id").alias("_seq_id"), F.lit(1).alias("_kind"),
        F.struct("ts", "ack_id", "staff_name").alias("_ack"),
        F.lit(None).cast(a.schema["_alert"].dataType).alias("_alert"),
    )
    merged = a.unionByName(k).select(
        "*",
        (-F.unix_micros("ts")).alias("_o1"), (-F.col("_kind")).alias("_o2"), (-F.col("_seq_id")).alias("_o3"),
    )
    filled = forward_fill(
        merged, ["_ack"], order=["_o1", "_o2", "_o3"], partition_by=keys,
        bucket=-F.unix_date(utc_date("ts")), nan_as_missing=False,
    )
    return filled.where(F.col("_kind") == 0).select("_alert.*", F.col("_ack.staff_name").alias("acknowledged_by"),
                                                     F.col("_ack.ts").alias("acknowledged_at"),
                                                     F.col("_ack.ack_id").alias("ack_id"))


def acknowledge_alerts(tiered: DataFrame, acks: DataFrame, risks: DataFrame) -> DataFrame:
    """Each tiered alert with who closed it and when (nulls while open)."""
    closed = closing_acks(
        tiered.select("reading_id", "disease_type", "user_id", "patient_id", "ts"), counting_acks(acks, risks)
    )
    return closed.select(
        "reading_id", "disease_type", "user_id", "patient_id", "ts", "acknowledged_by", "acknowledged_at", "ack_id"
    )


def open_alerts(tiered: DataFrame, acks: DataFrame, risks: DataFrame, patients: DataFrame) -> DataFrame:
    """Tiered alerts of registered patients that no counting acknowledgement has closed, with the uid.

    Whether an alert is open depends only on its own patient's
    acknowledgements, so callers may filter ``tiered`` first.
    """
    closed = closing_acks(tiered, counting_acks(acks, risks)).where(F.col("ack_id").isNull())
    registered = patients.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id"), "patient_uid")
    return closed.join(registered, "patient_id", "inner")


def alert_worklist(tiered: DataFrame, acks: DataFrame, risks: DataFrame, patients: DataFrame) -> DataFrame:
    """Open tiered alerts of registered patients, ranked per tenant by priority, then newest first."""
    opened = open_alerts(tiered, acks, risks, patients)
    order = [
        F.col("alert_priority").asc(), F.col("ts").desc(), F.col("reading_id").desc(), F.col("disease_type").asc()
    ]
    ranked = bucketed_row_number(
        opened, ["user_id"], order, [F.col("alert_priority"), -F.unix_date(utc_date("ts"))]
    )
    return ranked.select(
        "user_id", "rank", "reading_id", "disease_type", "patient_id", "patient_uid", "risk_score", "alert_level",
        "alert_priority", "trend_status", "assigned_staff", "ts",
    )


def escalate_alerts(
    smart: DataFrame, patients: DataFrame, acks: DataFrame, risks: DataFrame, as_of
) -> DataFrame:
    """Smart alerts of registered patients up to ``as_of``, flagged when 120 s passed with no acknowledgement.

    An acknowledgement only prevents escalation when it arrives within
    120 seconds of the alert (both ends inclusive).
    """
    asof = ts_lit(as_of)
    registered = patients.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id")).distinct()
    alerts = smart.where(F.col("ts") <= asof).join(registered, "patient_id", "left_semi")
    first = closing_acks(
        alerts.select("reading_id", "disease_type", "user_id", "patient_id", "alert_level", "ts"),
        counting_acks(acks, risks),
    )
    deadline = F.col("ts") + F.expr(f"INTERVAL {ESCALATION_SECONDS} SECONDS")
    answered = F.col("acknowledged_at").isNotNull() & (F.col("acknowledged_at") <= deadline)
    return first.select(
        "reading_id", "disease_type", "user_id", "patient_id", "alert_level", "ts",
        ((deadline <= asof) & ~answered).alias("escalated"),
    )


def recent_smart_alerts(smart: DataFrame, patients: DataFrame, k: int = 50) -> DataFrame:
    """Each tenant's latest ``k`` smart alerts of registered patients, with the patient's uid."""
    registered = patients.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id"), "patient_uid")
    joined = smart.join(registered, "patient_id", "inner")
    order = [F.col("ts").desc(), F.col("reading_id").desc(), F.col("disease_type").asc()]
    return top_k(joined, ["user_id"], order, k).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "reading_id", "disease_type", "patient_uid",
        "risk_score", "alert_level", "ts",
    )


def alert_analytics(tiered: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per tenant: all tiered alerts, those of priority 1-2, and emergencies (priority 1); zeros included."""
    counts = tiered.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("alert_priority") <= 2).alias("high_priority"),
        F.count_if(F.col("alert_priority") == 1).alias("emergencies"),
    )
    return accounts.select(F.col("id").alias("user_id")).join(counts, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                     ("total_alerts", "high_priority", "emergencies")]
    )


def dashboard_kpis(vitals: DataFrame, acknowledged: DataFrame, tiered: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per tenant: distinct patients with vitals, and open alerts whose trend is rapidly escalating."""
    monitored = vitals.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("patient_id").alias("patients_monitored")
    )
    escalating = (
        tiered.where(F.col("trend_status").startswith("Rapidly Escalating"))
        .select("reading_id", "disease_type", "user_id")
        .join(acknowledged.where(F.col("acknowledged_by").isNull()).select("reading_id", "disease_type"),
              ["reading_id", "disease_type"], "left_semi")
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("open_escalating"))
    )
    return (
        accounts.select(F.col("id").alias("user_id"))
        .join(monitored, "user_id", "left")
        .join(escalating, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("patients_monitored", F.lit(0)).cast("bigint").alias("patients_monitored"),
            F.coalesce("open_escalating", F.lit(0)).cast("bigint").alias("open_escalating"),
        )
    )


def notification_outbox(smart: DataFrame, patients: DataFrame) -> DataFrame:
    """One pending message per smart alert and non-dashboard channel; ids are stable across runs."""
    registered = patients.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id"), "patient_uid")
    rows = smart.join(registered, "patient_id", "inner").select(
        "*", F.explode(F.filter("channels", lambda c: c != "Dashboard")).alias("channel")
    )
    label = F.format_string("%.1f%%", F.col("risk_score"))
    return rows.select(
        F.sha2(F.concat_ws("|", F.col("reading_id").cast("string"), "disease_type", "channel"), 256).alias(
            "message_id"
        ),
        "reading_id", "disease_type", "channel", "user_id", "patient_uid", "alert_level",
        label.alias("risk_label"),
        F.concat_ws(" | ", "alert_level", "disease_type", "patient_uid").alias("subject"),
        F.concat_ws("\n", F.concat(F.lit("Patient: "), "patient_uid"), F.concat(F.lit("Disease: "), "disease_type"),
                    F.concat(F.lit("Risk: "), label), F.concat(F.lit("Level: "), "alert_level")).alias("body"),
        F.lit("Pending").alias("delivery_status"),
    )


def alert_response_times(tiered: DataFrame, acknowledged: DataFrame) -> DataFrame:
    """Per tenant and alert level: alerts, acknowledged alerts, and median and longest minutes to acknowledgement.

    The median is Spark's exact ``percentile``; response minutes take few
    distinct values per level, so its value-count buffer stays small.
    """
    joined = tiered.select("reading_id", "disease_type", "user_id", "alert_level").join(
        acknowledged.select("reading_id", "disease_type", "ts", "acknowledged_at"), ["reading_id", "disease_type"]
    )
    minutes = (F.unix_micros("acknowledged_at") - F.unix_micros("ts")) / F.lit(60_000_000.0)
    return joined.groupBy("user_id", "alert_level").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("acknowledged_at").alias("acknowledged"),
        F.percentile(minutes, 0.5).alias("median_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


def risk_episodes(risks: DataFrame) -> DataFrame:
    """Maximal runs of consecutive case readings (risk above 80) per tenant, patient and disease.

    Each case reading's run is identified by the number of non-case readings
    before it in the disease's history, a running count computed per day
    bucket, so a long history never sits in one task. One row per run with
    its first reading, start and end time, length and peak risk.
    """
    h = disease_history(risks).withColumn("_calm", (~rules.is_case("risk_score")).cast("int"))
    runs = running_sum(h, HISTORY_KEYS, ("ts", "reading_id"), "_calm", bucket=utc_date("ts"), out="_run")
    cases = runs.where(rules.is_case("risk_score"))
    return cases.groupBy("user_id", "patient_id", "disease_type", "_run").agg(
        F.min_by("reading_id", F.struct("ts", "reading_id")).alias("start_reading_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.max("risk_score").alias("peak_risk"),
    ).drop("_run")


def staff_workload(acknowledged: DataFrame) -> DataFrame:
    """Per tenant, assigned staff member and UTC day: the tiered alerts, and those still open when the day ended.

    ``acknowledged`` has one row per alert, as ``acknowledge_alerts`` gives it, with ``assigned_staff``. An alert counts
    for the person it was routed to, whoever acknowledged it, and only on its own day.
    """
    midnight = F.timestamp_micros((F.unix_date("day").cast("bigint") + 1) * 86_400_000_000)
    return acknowledged.withColumn("day", utc_date("ts")).groupBy("user_id", "assigned_staff", "day").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("acknowledged_at").isNull() | (F.col("acknowledged_at") >= midnight)).alias("open_at_day_end"),
    )


def compare_alert_logs(old: DataFrame, new: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and disease: the alerts of two versions of the tiered alert log, and how they differ.

    Alerts are the same when reading and disease agree. ``gained`` are only in the new log, ``lost`` only in the old one,
    and ``level_changed`` in both with different levels. Accounts and diseases without alerts have zeros.
    """
    level, none = F.col("alert_level"), F.lit(None).cast("string")
    keys = ("user_id", "reading_id", "disease_type")
    both = old.select(*keys, level.alias("before"), none.alias("after")).unionByName(
        new.select(*keys, none.alias("before"), level.alias("after")))
    alerts = both.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    counts = alerts.groupBy("user_id", "disease_type").agg(
        F.count("before").alias("old_alerts"),
        F.count("after").alias("new_alerts"),
        F.count_if(F.col("before").isNull()).alias("gained"),
        F.count_if(F.col("after").isNull()).alias("lost"),
        F.count_if(F.col("before") != F.col("after")).alias("level_changed"),
    )
    every = accounts.select(F.col("id").alias("user_id"), F.explode(F.array(*map(F.lit, DISEASE_NAMES))).alias("disease_type"))
    return every.join(counts, ["user_id", "disease_type"], "left").na.fill(0, counts.columns[2:])
