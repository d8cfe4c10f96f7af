"""Voice-request handling: intent classification and patient lookups over transcript tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.parsing import strip_ws

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WS_RUN = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]+"


def ascii_lower(col):
    return F.translate(col, _ASCII_UPPER, _ASCII_LOWER)


def classify_intent(transcripts: DataFrame) -> DataFrame:
    """Intent of each transcript, first match wins, and the spoken uid fragment for history requests.

    Matching is by substring of the lower-cased text, so "explain prediction"
    is a prediction request. The fragment is the first white-space-separated
    token holding a digit of any script, or '' when there is none.
    """
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    intent = (
        F.when(
            text.contains("show patient") | text.contains("patient history") | text.rlike(r"(?U)patient [\w-]+ risk"),
            "show_history",
        )
        .when(text.contains("predict") | text.contains("evaluate"), "predict_risk")
        .when(text.contains("explain") | text.contains("why") | text.contains("importance"), "explain_prediction")
        .when(text.contains("latest") | text.contains("alerts") | text.contains("dashboard"), "latest_alerts")
        .otherwise("unknown")
    )
    tokens = F.filter(F.split(strip_ws(text), _WS_RUN), lambda t: t.rlike(r"\p{Nd}"))
    fragment = F.coalesce(F.get(tokens, 0), F.lit(""))
    return transcripts.select(
        "id", "user_id", intent.alias("intent"),
        F.when(intent == "show_history", fragment).otherwise(F.lit(None).cast("string")).alias("uid_fragment"),
    )


def uid_substring_index(patients: DataFrame, max_len: DataFrame) -> DataFrame:
    """Every ASCII-lower-cased substring of each owned patient's uid, up to the longest fragment asked for.

    One row per (tenant, substring) with the lowest patient id holding it, so
    a fragment lookup is an exact equi-join instead of a scan of all pairs.
    ``max_len`` is a one-row frame with ``max_len``.
    """
    p = patients.where(F.col("user_id").isNotNull() & F.col("patient_uid").isNotNull() & F.col("id").isNotNull())
    p = p.select("id", "user_id", ascii_lower(F.col("patient_uid")).alias("u")).crossJoin(F.broadcast(max_len))
    n = F.length("u")
    starts = p.select("id", "user_id", "u", "max_len", F.explode(F.sequence(F.lit(1), n)).alias("s")).where(n > 0)
    subs = starts.select(
        "id", "user_id", "u", "s",
        F.explode(F.sequence(F.col("s"), F.least(F.length("u"), F.col("s") + F.col("max_len") - 1))).alias("e"),
    )
    return subs.select("user_id", F.expr("substring(u, s, e - s + 1)").alias("fragment"), "id").groupBy(
        "user_id", "fragment"
    ).agg(F.min("id").alias("patient_id"))


def answer_lookups(
    transcripts: DataFrame, patients: DataFrame, risks: DataFrame, open_alerts: DataFrame
) -> DataFrame:
    """Classify each transcript and answer it from the tables.

    History requests find the lowest-id patient of the tenant whose uid
    contains the fragment (ASCII case ignored) and report its latest sepsis
    and heart-failure risks; alert requests count the tenant's patients with
    an open alert of priority 1 or 2 (``open_alerts`` holds the open alerts of registered patients).
    """
    intents = classify_intent(transcripts)
    asks = intents.where((F.col("intent") == "show_history") & (F.col("uid_fragment") != ""))
    max_len = asks.agg(F.coalesce(F.max(F.length("uid_fragment")), F.lit(0)).alias("max_len"))
    index = uid_substring_index(patients, max_len)
    found = asks.select("id", "user_id", ascii_lower(F.col("uid_fragment")).alias("fragment")).join(
        index, ["user_id", "fragment"], "inner"
    ).select("id", "patient_id")
    latest = (
        risks.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "patient_id")
        .agg(F.max_by(F.struct("sepsis_risk", "heart_failure_risk"), F.struct("ts", "id")).alias("r"))
        .select("user_id", "patient_id", F.col("r.sepsis_risk").alias("sepsis_risk"),
                F.col("r.heart_failure_risk").alias("heart_failure_risk"), F.lit(True).alias("_has"))
    )
    critical = (
        open_alerts.where(F.col("alert_priority") <= 2)
        .groupBy("user_id")
        .agg(F.count_distinct("patient_id").alias("open_critical_patients"))
    )
    j = (
        intents.join(found, "id", "left")
        .join(latest, ["user_id", "patient_id"], "left")
        .join(critical, "user_id", "left")
    )
    is_hist = F.col("intent") == "show_history"
    outcome = (
        F.when(is_hist & (F.col("uid_fragment") == ""), "no_id")
        .when(is_hist & F.col("patient_id").isNull(), "not_found")
        .when(is_hist & F.col("_has").isNull(), "no_predictions")
        .when(is_hist, "found")
        .otherwise("answered")
    )
    j = j.withColumn("outcome", outcome)
    open_crit = F.when(F.col("intent") == "latest_alerts", F.coalesce("open_critical_patients", F.lit(0)))
    reply = (
        F.when(F.col("outcome") == "no_id", F.lit("Please say the patient identifier."))
        .when(F.col("outcome") == "not_found", F.concat(F.lit("No patient matches "), F.col("uid_fragment"),
                                                          F.lit(".")))
        .when(F.col("outcome") == "no_predictions", F.lit("The patient has no stored predictions yet."))
        .when(F.col("outcome") == "found", F.format_string(
            "Latest sepsis risk is %.1f percent and heart failure risk is %.1f percent.",
            F.col("sepsis_risk"), F.col("heart_failure_risk")))
        .when(F.col("intent") == "latest_alerts", F.format_string(
            "%d patients have open critical alerts.", open_crit))
        .when(F.col("intent") == "predict_risk", F.lit("New scores need the nine vitals; please submit an assessment."))
        .when(F.col("intent") == "explain_prediction",
              F.lit("Predictions weigh heart rate, oxygen, temperature, pressure, respiration, white cells and lactate."))
        .otherwise(F.lit("Sorry, I did not understand the request."))
    )
    return j.select(
        "id", "user_id", "intent", "uid_fragment", "outcome",
        F.when(is_hist & F.col("outcome").isin("found", "no_predictions"), F.col("patient_id")).alias("patient_id"),
        F.when(F.col("outcome") == "found", F.col("sepsis_risk")).alias("sepsis_risk"),
        F.when(F.col("outcome") == "found", F.col("heart_failure_risk")).alias("heart_failure_risk"),
        open_crit.cast("bigint").alias("open_critical_patients"),
        reply.alias("reply"),
    )
