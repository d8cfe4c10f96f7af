"""Where each patient was and when, rebuilt from assessment requests."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.parsing import strip_ws
from wardwatch.functions.times import utc_date
from wardwatch.operators.prepare import split_requests
from wardwatch.operators.sequence import forward_fill, running_sum

PATIENT = ["user_id", "patient_uid"]


def ward_stays(requests: DataFrame, default_ward: str = "General Ward") -> DataFrame:
    """One row per stay: a patient's consecutive valid requests from the same ward, in ``(ts, id)`` order.

    A patient is a trimmed uid of a tenant. Ward names differ in more than outer white space and the case of A-Z; a missing
    one is ``default_ward``. ``seq`` numbers a patient's stays, ``to_ts`` is the start of the next one and null for the last.
    Histories are walked day by day, so a patient with very many requests does not sit in one task.
    """
    valid, _ = split_requests(requests)
    ward = F.translate(strip_ws(F.coalesce("ward", F.lit(default_ward))), string.ascii_uppercase, string.ascii_lowercase)
    rows = valid.select("user_id", strip_ws(F.col("patient_uid")).alias("patient_uid"), "id", "ts", ward.alias("ward"))
    day, order = utc_date("ts"), ["ts", "id"]
    rows = forward_fill(rows.withColumn("before", F.col("ward")), ["before"], order, PATIENT, day, nan_as_missing=False, exclusive=True)
    rows = rows.withColumn("moved", (~F.col("ward").eqNullSafe(F.col("before"))).cast("int"))
    rows = running_sum(rows, PATIENT, order, "moved", day, out="seq")
    stays = rows.groupBy(*PATIENT, "seq").agg(F.min("ward").alias("ward"), F.min("ts").alias("from_ts"), F.count("*").alias("requests"))
    # Each stay also tells the one before it when that ended.
    ends = stays.where("seq > 1").select(*PATIENT, (F.col("seq") - 1).alias("seq"), F.col("from_ts").alias("to_ts"))
    both = stays.unionByName(ends, allowMissingColumns=True).groupBy(*PATIENT, "seq")
    merged = both.agg(*(F.max(c).alias(c) for c in ("ward", "from_ts", "to_ts", "requests")))
    return merged.select(*PATIENT, F.col("seq").cast("int").alias("seq"), "ward", "from_ts", "to_ts", "requests")
