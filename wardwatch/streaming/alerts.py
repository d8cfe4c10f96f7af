"""Streaming tiered and smart alerts with the previous risk per patient and disease as state.

``lag`` is not available on streams, so the previous risk comes from a state
function that keeps, for each (tenant, patient) and disease, the latest
on-time reading. Readings arrive in id order within a micro-batch. A reading
older, in ``(ts, id)`` order, than one of its key that arrived before it is
late: it gets no previous risk and no alerts and leaves the state alone. The
alert rules are the batch Column rules.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from wardwatch.config import DISEASES, RISK_COLUMNS
from wardwatch.functions import rules
from wardwatch.operators.alerts import route_staff
from wardwatch.session import fresh_dir
from wardwatch.sources.tables import Tables
from wardwatch.streaming.common import run_available, stream_table

# Patients share one state per bucket, as handing a state over costs far more than a patient's few new readings.
# Stored checkpoints depend on the number of buckets.
BUCKETS = 1024
# Per patient and disease (its place in ``DISEASES``): the latest on-time reading and its risk.
LATEST = np.dtype([("user_id", "i8"), ("patient_id", "i8"), ("disease", "i8"), ("us", "i8"), ("id", "i8"), ("risk", "f8")])
STEP_SCHEMA = (
    "reading_id long, disease_type string, user_id long, patient_id long, ts timestamp, risk_score double, "
    "late boolean, previous_risk double"
)


def _advance(key, batches, state):
    """Previous risk of each new reading of one bucket of patients, per disease.

    Rows are taken in arrival (id) order. A reading is late for a disease when
    an earlier-arrived reading of its (tenant, patient) with that disease's
    risk is later in ``(ts, id)``; otherwise its previous risk is that of the
    latest on-time reading before it.
    """
    rows = pd.concat(list(batches), ignore_index=True).sort_values("id", kind="stable")
    micros = rows["ts"].to_numpy().astype("datetime64[us]").astype("int64")
    arrivals = list(zip(rows["user_id"].tolist(), rows["patient_id"].tolist(), micros.tolist(), rows["id"].tolist()))
    saved = np.frombuffer(state.get[0], LATEST).tolist() if state.exists else []
    latest = {tuple(row[:3]): row[3:] for row in saved}
    outs = []
    for i, (name, col) in enumerate(DISEASES):
        at, lates, before = [], [], []
        for k, ((user, patient, us, reading), risk) in enumerate(zip(arrivals, rows[col].astype("float64").tolist())):
            if risk != risk:
                continue
            last = latest.get((user, patient, i))
            late = last is not None and us < last[0]
            at.append(k)
            lates.append(late)
            before.append(None if late or last is None else last[2])
            if not late:
                latest[user, patient, i] = us, reading, risk
        if at:
            sub = rows.iloc[at]
            outs.append(pd.DataFrame({
                "reading_id": sub["id"].values, "disease_type": name, "user_id": sub["user_id"].values,
                "patient_id": sub["patient_id"].values, "ts": sub["ts"].values, "risk_score": sub[col].values,
                "late": lates, "previous_risk": np.array(before, "float64"),
            }))
    state.update((np.array([(*patient, *last) for patient, last in latest.items()], LATEST).tobytes(),))
    if outs:
        yield pd.concat(outs, ignore_index=True)


def previous_risk_stream(readings: DataFrame) -> DataFrame:
    """Per reading and disease: ``late`` and ``previous_risk`` from the state of its (tenant, patient)."""
    wide = readings.where(F.col("user_id").isNotNull() & F.col("patient_id").isNotNull()).select(
        "id", "user_id", "patient_id", "ts", *RISK_COLUMNS, F.pmod(F.xxhash64("user_id", "patient_id"), F.lit(BUCKETS)).alias("bucket")
    )
    return wide.groupBy("bucket").applyInPandasWithState(
        _advance, STEP_SCHEMA, "latest binary", "append", GroupStateTimeout.NoTimeout
    )


def alert_columns(steps: DataFrame, staff: DataFrame) -> DataFrame:
    """Tier and smart alert columns from ``risk_score`` and ``previous_risk``; null when no alert or late."""
    delta = F.col("risk_score") - F.col("previous_risk")
    trend = rules.trend_status(delta)
    predicted = rules.predicted_risk("risk_score", delta)
    base_priority = rules.alert_priority("risk_score")
    predictive = (base_priority == 4) & (predicted >= 85)
    priority = F.when(predictive, F.lit(3)).otherwise(base_priority)
    raised = ~F.col("late") & (priority < 4)
    level = F.when(predictive, "Predictive Warning").otherwise(rules.alert_level("risk_score"))
    smart = F.when(~F.col("late"), rules.smart_level("risk_score", "previous_risk"))
    return steps.select(
        "reading_id", "disease_type", "user_id", "patient_id", "ts", "risk_score", "late", "previous_risk",
        F.when(raised, level).alias("tier_level"),
        F.when(raised, priority).cast("int").alias("tier_priority"),
        F.when(raised, F.when(predictive, "Rapidly Escalating (Predicted Critical)").otherwise(trend)).alias(
            "trend_status"
        ),
        F.when(raised, predicted).alias("predicted_risk"),
        smart.alias("smart_level"),
        rules.smart_channels(smart).alias("channels"),
    )


def start_alert_stream(readings: DataFrame, roster: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True):
    """Start the alert stream writing Parquet to ``sink``; the checkpoint makes restarts exactly-once."""
    out = alert_columns(previous_risk_stream(readings), route_staff(roster))
    writer = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def stream_alerts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the alert stream over ``risk_scores`` to the end of the available input and read the result."""
    out_dir = out_dir or fresh_dir(spark, "stream-alerts")
    sink, ckpt = os.path.join(out_dir, "alerts"), os.path.join(out_dir, "_checkpoint")
    readings = stream_table(spark, base, "risk_scores")
    roster = Tables(spark, base).staff_roster
    run_available(start_alert_stream(readings, roster, sink, ckpt))
    return spark.read.parquet(sink)
