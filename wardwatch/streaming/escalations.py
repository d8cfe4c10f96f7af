"""Streaming escalation of smart alerts that get no acknowledgement within two minutes.

Input is the reading stream and the acknowledgement stream, merged into one
query. Each micro-batch stores its readings and acknowledgements, recomputes
the smart alerts of the patients it touched from their stored, time-ordered
readings (so a reading that arrives late still takes its place in the
history), records the current alert list, advances an event-time clock, and
escalates every alert whose deadline (ts + 120 s) has passed the clock with no
counting acknowledgement in [ts, ts + 120 s]. The clock is the newest time that
both streams have reached, so an acknowledgement may trail its alert.
Escalations are appended keyed by (reading, disease), so none repeats, also
after a restart; ``current_escalations`` leaves out those that a still later
acknowledgement or reading made void. When the input is quiet, ``escalate_due`` with a later clock
plays the role of a heartbeat.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.config import ESCALATION_SECONDS, RISK_COLUMNS
from wardwatch.functions.times import utc_date
from wardwatch.operators.alerts import closing_acks, counting_acks, smart_alerts
from wardwatch.sources.sinks import append_new, path_exists
from wardwatch.session import fresh_dir
from wardwatch.sources.tables import Tables
from wardwatch.streaming.common import run_available, stream_table

ALERT_COLS = ("reading_id", "disease_type", "user_id", "patient_id", "alert_level", "ts")
READING_COLS = ("id", "patient_id", "user_id", *RISK_COLUMNS, "ts")


def _days(df: DataFrame, days) -> DataFrame:
    return df if days is None else df.where(F.col("day").isin(list(days)))


def current_alerts(spark: SparkSession, out_dir: str, days=None) -> DataFrame:
    """The latest recorded version of each smart alert, withdrawn ones removed (only ``days`` when given)."""
    versions = _days(spark.read.parquet(os.path.join(out_dir, "alerts")), days)
    w = Window.partitionBy("reading_id", "disease_type").orderBy(F.col("batch_id").desc())
    latest = versions.withColumn("_r", F.row_number().over(w)).where((F.col("_r") == 1) & ~F.col("withdrawn"))
    return latest.select(*ALERT_COLS)


def _unanswered(spark: SparkSession, out_dir: str, alerts: DataFrame, days=None) -> DataFrame:
    """Alerts that no stored acknowledgement answers before their deadline."""
    acks_path = os.path.join(out_dir, "acks")
    if not path_exists(spark, acks_path):
        return alerts
    # An acknowledgement within 120 s of an alert falls on the alert's day or the next one.
    ack_days = None if days is None else sorted(set(days) | {d + dt.timedelta(days=1) for d in days})
    acks = counting_acks(_days(spark.read.parquet(acks_path), ack_days).drop("day"),
                         spark.read.parquet(os.path.join(out_dir, "readings")))
    answered = F.col("acknowledged_at") <= F.col("ts") + F.expr(f"INTERVAL {ESCALATION_SECONDS} SECONDS")
    return closing_acks(alerts, acks).where(~F.coalesce(answered, F.lit(False))).select(*ALERT_COLS)


def current_escalations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Recorded escalations whose alert still stands and is still unanswered, given all input stored so far."""
    path = os.path.join(out_dir, "escalations")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "reading_id long, disease_type string, user_id long, patient_id long, "
                                         "alert_level string, ts timestamp, escalate_at timestamp")
    recorded = spark.read.parquet(path).select("reading_id", "disease_type")
    alerts = current_alerts(spark, out_dir).join(recorded, ["reading_id", "disease_type"], "left_semi")
    return _unanswered(spark, out_dir, alerts).select(
        *ALERT_COLS, (F.col("ts") + F.expr(f"INTERVAL {ESCALATION_SECONDS} SECONDS")).alias("escalate_at")
    )


def escalate_due(spark: SparkSession, out_dir: str, patients: DataFrame, clock, days=None) -> int:
    """Escalate every current alert whose deadline is at or before ``clock`` (a Column, or None for all).

    With ``days`` only alerts of those UTC days are checked; the stored
    tables are partitioned by day, so only those partitions are read.
    """
    if not path_exists(spark, os.path.join(out_dir, "alerts")):
        return 0
    alerts = current_alerts(spark, out_dir, days)
    done = os.path.join(out_dir, "escalations")
    if path_exists(spark, done):
        alerts = alerts.join(_days(spark.read.parquet(done), days).select("reading_id", "disease_type"),
                             ["reading_id", "disease_type"], "left_anti")
    deadline = F.col("ts") + F.expr(f"INTERVAL {ESCALATION_SECONDS} SECONDS")
    if clock is not None:
        alerts = alerts.where(deadline <= clock)
    registered = patients.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id")).distinct()
    alerts = alerts.join(registered, "patient_id", "left_semi")
    due = _unanswered(spark, out_dir, alerts, days)
    due = due.withColumn("escalate_at", deadline).withColumn("day", utc_date("ts"))
    stored = None if days is None else F.col("day").isin(list(days))
    return append_new(due, done, ["reading_id", "disease_type"], ["day"], stored_filter=stored).count()


def _record_alerts(spark: SparkSession, out_dir: str, touched: DataFrame, batch_id: int) -> list:
    """Recompute the smart alerts of the touched patients, record what changed, and return the changed days."""
    readings = spark.read.parquet(os.path.join(out_dir, "readings")).join(
        touched, ["user_id", "patient_id"], "left_semi"
    )
    fresh = smart_alerts(readings).select(*ALERT_COLS)
    alerts_path = os.path.join(out_dir, "alerts")
    if path_exists(spark, alerts_path):
        known = current_alerts(spark, out_dir).join(touched, ["user_id", "patient_id"], "left_semi")
        changed = fresh.join(known, list(ALERT_COLS), "left_anti").withColumn("withdrawn", F.lit(False))
        gone = known.join(fresh.select("reading_id", "disease_type"), ["reading_id", "disease_type"],
                          "left_anti").withColumn("withdrawn", F.lit(True))
        entries = changed.unionByName(gone)
    else:
        entries = fresh.withColumn("withdrawn", F.lit(False))
    entries = entries.withColumn("day", utc_date("ts")).withColumn("batch_id", F.lit(batch_id)).checkpoint()
    (entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(alerts_path))
    # The days a batch changes span its readings' dates, a short list.
    return [r.day for r in entries.select("day").distinct().collect()]


def _clock(spark: SparkSession, path: str, batch_id: int) -> dt.datetime | None:
    """The newest time that both streams had reached after a batch; None while one of them has brought nothing."""
    if not path_exists(spark, path):
        return None
    seen = spark.read.parquet(path).where(F.col("batch_id") <= batch_id).groupBy("kind").agg(F.max("newest").alias("t"))
    times = [r.t for r in seen.collect() if r.t is not None]
    return min(times) if len(times) == 2 else None


def start_escalation_stream(readings: DataFrame, acks: DataFrame, patients: DataFrame, out_dir: str,
                            checkpoint: str):
    """Merge the reading and acknowledgement streams and escalate in each micro-batch."""
    spark = readings.sparkSession
    r = readings.select(
        F.lit("reading").alias("kind"), *READING_COLS,
        F.lit(None).cast("long").alias("alert_ref"), F.lit(None).cast("string").alias("disease_type"),
        F.lit(None).cast("string").alias("staff_name"),
    )
    k = acks.select(
        F.lit("ack").alias("kind"), "id", F.lit(None).cast("long").alias("patient_id"), "user_id",
        *[F.lit(None).cast("double").alias(c) for c in RISK_COLUMNS], "ts", "alert_ref", "disease_type",
        "staff_name",
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_readings = batch.where(F.col("kind") == "reading").select(*READING_COLS)
        append_new(new_readings, os.path.join(out_dir, "readings"), ["id"])
        new_acks = batch.where(F.col("kind") == "ack").select("id", "alert_ref", "disease_type", "user_id",
                                                               "staff_name", "ts")
        append_new(new_acks.withColumn("day", utc_date("ts")), os.path.join(out_dir, "acks"), ["id"], ["day"])
        touched = new_readings.where(F.col("user_id").isNotNull()).select("user_id", "patient_id").distinct()
        changed_days = _record_alerts(spark, out_dir, touched, batch_id) if not touched.isEmpty() else []
        clock_path = os.path.join(out_dir, "clock")
        newest = batch.groupBy("kind").agg(F.max("ts").alias("newest")).withColumn("batch_id", F.lit(batch_id))
        (newest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(clock_path))
        prev, latest = _clock(spark, clock_path, batch_id - 1), _clock(spark, clock_path, batch_id)
        if latest is not None:
            if prev is None:
                days = None
            else:
                # Deadlines that passed since the last clock belong to alerts of these days.
                first = (prev - dt.timedelta(seconds=ESCALATION_SECONDS)).date()
                span = [first + dt.timedelta(days=i) for i in range((latest.date() - first).days + 1)]
                days = sorted(set(span) | set(changed_days))
            escalate_due(spark, out_dir, patients, F.lit(latest), days)
        batch.unpersist()

    return (
        r.unionByName(k).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def stream_escalations(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the escalation stream to the end of the input, then escalate every complete window."""
    out_dir = out_dir or fresh_dir(spark, "stream-escalations")
    t = Tables(spark, base)
    q = start_escalation_stream(stream_table(spark, base, "risk_scores"),
                                stream_table(spark, base, "acknowledgements"), t.patients, out_dir,
                                os.path.join(out_dir, "_checkpoint"))
    run_available(q)
    # All input is processed: no acknowledgement can still arrive, so every open window is complete.
    escalate_due(spark, out_dir, t.patients, None)
    return current_escalations(spark, out_dir)
