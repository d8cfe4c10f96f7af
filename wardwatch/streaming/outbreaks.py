"""Streaming outbreak detection with day counts merged into a persistent table.

Each micro-batch aggregates its case readings by tenant, disease, UTC day
and current ward and stores them as that batch's count deltas (keyed by the
batch id, so a replayed batch replaces its own deltas). It then re-checks
the days the batch touched, and the day after each, against the merged
counts and logs the outcome per (tenant, day, disease). A later batch may
replace an entry (a new leading ward) or retract it (yesterday grew); the
current log is the latest entry of each key. No reading is dropped for
lateness: a reading counts on its own UTC day whenever it arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.config import DEFAULT_FIRST_DAY, DEFAULT_TODAY
from wardwatch.functions.times import to_date_value
from wardwatch.operators import surveillance as S
from wardwatch.sources.sinks import path_exists
from wardwatch.session import fresh_dir
from wardwatch.sources.tables import Tables
from wardwatch.streaming.common import run_available, stream_table

LOG_KEYS = ("user_id", "alert_date", "disease_type")


def _merged_counts(spark: SparkSession, out_dir: str, days: list) -> DataFrame:
    """Merged case counts of the given days; the day partitions are pruned at the scan."""
    return (
        spark.read.parquet(os.path.join(out_dir, "day_counts"))
        .where(F.col("day").isin(days))
        .groupBy("user_id", "disease_type", "day", "ward")
        .agg(F.sum("cases").alias("cases"))
    )


def current_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest entry of each (tenant, day, disease), retracted ones removed."""
    log = spark.read.parquet(os.path.join(out_dir, "outbreak_log"))
    w = Window.partitionBy(*LOG_KEYS).orderBy(F.col("batch_id").desc())
    latest = log.withColumn("_r", F.row_number().over(w)).where((F.col("_r") == 1) & ~F.col("retracted"))
    return latest.select(*LOG_KEYS, "today_cases", "yesterday_cases", "target_ward", "notification_status")


def start_outbreak_stream(readings: DataFrame, patients: DataFrame, logged: DataFrame, out_dir: str,
                          checkpoint: str, first_day=None, last_day=None):
    """Start the stream; only days in [first_day, last_day] (when given) are checked for spikes."""
    spark = readings.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        deltas = S._long_cases(S.owned_readings(batch.where(S.any_case()), patients)).groupBy(
            "user_id", "disease_type", "day", "ward"
        ).agg(F.count(F.lit(1)).alias("cases")).withColumn("batch_id", F.lit(batch_id)).persist()
        # Partitioned by day, then batch: a replayed batch overwrites only its own deltas, and later
        # batches read only the days they touch.
        (deltas.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(os.path.join(out_dir, "day_counts")))
        touched = deltas.select("user_id", "disease_type", "day").union(
            deltas.select("user_id", "disease_type", F.date_add("day", 1).alias("day"))
        ).distinct()
        if first_day is not None:
            touched = touched.where(F.col("day") >= F.lit(to_date_value(first_day)))
        if last_day is not None:
            touched = touched.where(F.col("day") <= F.lit(to_date_value(last_day)))
        if touched.isEmpty():
            deltas.unpersist()
            return
        needed = touched.union(touched.select("user_id", "disease_type", F.date_sub("day", 1).alias("day"))).distinct()
        # The days a batch touches span its readings' dates, a short list.
        days = sorted({r.day for r in needed.select("day").distinct().collect()})
        relevant = _merged_counts(spark, out_dir, days).join(needed, ["user_id", "disease_type", "day"], "left_semi")
        spikes = S.outbreak_detection(relevant, days[0], days[-1]).join(
            touched, ["user_id", "disease_type", "day"], "left_semi"
        )
        fresh = S.dedupe_outbreaks(spikes, logged)
        entries = touched.join(fresh, ["user_id", "disease_type", "day"], "left").select(
            "user_id", F.col("day").alias("alert_date"), "disease_type",
            F.col("today_cases").cast("int"), F.col("yesterday_cases").cast("int"), "target_ward",
            F.lit("Pending").alias("notification_status"),
            F.col("target_ward").isNull().alias("retracted"), F.lit(batch_id).alias("batch_id"),
        )
        log_path = os.path.join(out_dir, "outbreak_log")
        if path_exists(spark, log_path):
            # Only log a change: a retraction of a live entry, or a new or different live entry.
            live = current_log(spark, out_dir).select(*LOG_KEYS, F.col("target_ward").alias("_w"),
                                                      F.col("today_cases").alias("_t"),
                                                      F.col("yesterday_cases").alias("_y"))
            entries = entries.join(live, list(LOG_KEYS), "left").where(
                (F.col("retracted") & F.col("_w").isNotNull())
                | (~F.col("retracted") & (F.col("_w").isNull() | (F.col("_w") != F.col("target_ward"))
                                          | (F.col("_t") != F.col("today_cases"))
                                          | (F.col("_y") != F.col("yesterday_cases"))))
            ).drop("_w", "_t", "_y")
        else:
            entries = entries.where(~F.col("retracted"))
        (entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_path))
        deltas.unpersist()

    return readings.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


def stream_outbreaks(spark: SparkSession, base: str, out_dir: str | None = None,
                     first_day=DEFAULT_FIRST_DAY, last_day=DEFAULT_TODAY) -> DataFrame:
    """Run the outbreak stream over ``risk_scores`` to the end of the input and read the current log."""
    out_dir = out_dir or fresh_dir(spark, "stream-outbreaks")
    t = Tables(spark, base)
    q = start_outbreak_stream(stream_table(spark, base, "risk_scores"), t.patients, t.outbreak_alerts, out_dir,
                              os.path.join(out_dir, "_checkpoint"), first_day, last_day)
    run_available(q)
    if not path_exists(spark, os.path.join(out_dir, "outbreak_log")):
        return spark.createDataFrame([], "user_id long, alert_date date, disease_type string, today_cases int, "
                                         "yesterday_cases int, target_ward string, notification_status string")
    return current_log(spark, out_dir)
