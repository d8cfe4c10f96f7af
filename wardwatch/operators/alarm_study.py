"""How alarms would have behaved: other thresholds and smoothing, and how early warnings came.

A patient's readings are cut into UTC days, so that a long history spreads over
several tasks; what a day needs from the days before it is brought along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.config import DISEASES
from wardwatch.functions import rules
from wardwatch.functions.times import utc_date
from wardwatch.operators.alerts import HISTORY_KEYS, disease_history, is_predictive, with_trend
from wardwatch.operators.sequence import bucketed_row_number, forward_fill

WINDOW_HOURS = (0, 2, 4, 6)
THRESHOLDS = tuple(range(30, 100, 10))
#: A mean this little above a threshold may be a rounding error.
TOLERANCE = 0.000001
_HOUR = 3_600_000_000


def smoothed_risks(history: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Add ``smoothed``: for each time span, the mean risk of the patient's readings in the span up to a reading.

    A span includes all readings of the reading's own time and none at its far end; a span of 0 hours stands for the
    reading's own risk. Readings near the end of a day are also copied to the next day, whose first spans reach back to them.
    """
    if max(hours) > 24:
        raise ValueError("spans reach back at most one day")
    day = utc_date("ts")
    left = F.unix_micros("ts") - (F.unix_date(day).cast("bigint") + 1) * 24 * _HOUR  # time to midnight, negative
    copies = F.when(left > -max(hours) * _HOUR, F.array(F.struct(day.alias("_day"), F.lit(True).alias("_own")), F.struct(
        F.date_add(day, 1).alias("_day"), F.lit(False).alias("_own")
    ))).otherwise(F.array(F.struct(day.alias("_day"), F.lit(True).alias("_own"))))
    spread = history.select("*", F.inline(copies)).withColumn("_at", F.unix_micros("ts"))
    w = Window.partitionBy("user_id", "patient_id", "_day").orderBy("_at")
    means = [F.avg("sepsis_risk").over(w.rangeBetween(1 - h * _HOUR, 0)) if h else F.col("sepsis_risk") for h in hours]
    return spread.withColumn("smoothed", F.array(*means)).where("_own").drop("_day", "_own", "_at")


def alarm_settings_study(
    risks: DataFrame, accounts: DataFrame, hours: Sequence[int] = WINDOW_HOURS, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Sepsis alarms that each smoothing span and threshold would have raised, per tenant, and the patients they miss.

    An alarm is a smoothed risk above the threshold whose previous reading was not above it. A patient is missed who had a
    case without any alarm. All settings are judged in one pass: a reading carries one bit for each.
    """
    settings = [(h, t) for h in hours for t in thresholds]
    if len(settings) > 62:
        raise ValueError("at most 62 settings fit one pass")
    history = risks.where("user_id IS NOT NULL AND sepsis_risk IS NOT NULL").select("id", "user_id", "patient_id", "ts", "sepsis_risk")
    value = lambda h: F.col("smoothed")[hours.index(h)]
    bits = [F.when(value(h) > t + TOLERANCE, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, (h, t) in enumerate(settings)]
    high = smoothed_risks(history, hours).withColumn("high", sum(bits[1:], bits[0])).drop("smoothed").withColumn("before", F.col("high"))
    seen = forward_fill(high, ["before"], ("ts", "id"), ("user_id", "patient_id"), utc_date("ts"), nan_as_missing=False, exclusive=True)
    raised = F.col("high").bitwiseAND(F.bitwise_not(F.coalesce("before", F.lit(0))))
    patients = seen.withColumn("raised", raised).groupBy("user_id", "patient_id").agg(
        F.bool_or(rules.is_case("sepsis_risk")).alias("case"),
        F.array(*[F.sum(F.getbit("raised", F.lit(i)).cast("bigint")) for i in range(len(settings))]).alias("alarms"),
    )
    counts = patients.select("user_id", "case", F.posexplode("alarms").alias("setting", "alarms")).groupBy("user_id", "setting").agg(
        F.sum("alarms").alias("alarms"), F.count_if(F.col("alarms") > 0).alias("alarmed_patients"),
        F.count_if(F.col("case") & (F.col("alarms") == 0)).alias("missed_patients"),
    )
    names = F.array(*[F.struct(F.lit(i).alias("setting"), F.lit(h).alias("window_hours"), F.lit(t).alias("threshold")) for i, (h, t) in enumerate(settings)])
    every = accounts.select(F.col("id").alias("user_id"), F.inline(names))
    return every.join(counts, ["user_id", "setting"], "left").select("user_id", "window_hours", "threshold", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("alarms", "alarmed_patients", "missed_patients")
    ])


def warning_lead_time(risks: DataFrame, accounts: DataFrame) -> DataFrame:
    """How early warnings came before patients turned critical, and how many were missed or false.

    Each reading is critical, a warning or calm by its tiered alert. An onset is a critical reading after one that is not;
    it was warned of if the reading before is a warning, and then the lead runs from the first of these warnings in a row.
    A run of warnings that ends in a calm reading was a false alarm. Runs may span days. The median is exact: leads are
    ranked in blocks of an hour, so no task holds all of a tenant's.
    """
    priority = rules.alert_priority("risk_score")
    calm, warning, critical = range(3)
    state = F.when(priority <= 2, critical).when((priority == 3) | F.coalesce(is_predictive(), F.lit(False)), warning).otherwise(calm)
    # Histories have no null keys. Once the schema says so too, and with states as numbers, far less is moved per reading.
    keys = [F.coalesce(c, F.lit("" if c == "disease_type" else 0)).alias(c) for c in HISTORY_KEYS]
    history = with_trend(disease_history(risks)).select("reading_id", *keys, "ts", state.cast("tinyint").alias("state")).withColumn("before", F.col("state"))
    fill = lambda df, c: forward_fill(df, [c], ("ts", "reading_id"), HISTORY_KEYS, utc_date("ts"), nan_as_missing=False, exclusive=True)
    history = fill(history, "before")
    first = (F.col("state") == warning) & ~F.col("before").eqNullSafe(F.lit(warning))
    history = fill(history.withColumn("since", F.when(first, F.col("ts"))), "since")
    onset = (F.col("state") == critical) & (F.col("before") != critical)
    warned = onset & (F.col("before") == warning)
    lead = (F.unix_micros("ts") - F.unix_micros("since")) / F.lit(float(_HOUR))
    events = history.where(F.col("before").isNotNull()).select(
        "reading_id", "user_id", "disease_type", onset.alias("onset"), F.when(warned, lead).alias("lead"),
        ((F.col("state") == calm) & (F.col("before") == warning)).alias("false_alarm"),
    ).where("onset OR false_alarm")
    by = ["user_id", "disease_type"]
    counts = events.groupBy(*by).agg(
        F.count_if("onset").alias("onsets"), F.count("lead").alias("warned_onsets"), F.count_if("false_alarm").alias("false_alarms")
    )
    leads = events.where("lead IS NOT NULL").select("reading_id", *by, "lead")
    ranked = bucketed_row_number(leads, by, [F.col("lead"), F.col("reading_id")], [F.floor("lead")])
    middle = ranked.join(counts, by).where((2 * F.col("rank") >= F.col("warned_onsets")) & (2 * F.col("rank") <= F.col("warned_onsets") + 2))
    medians = middle.groupBy(*by).agg(F.avg("lead").alias("median_lead_hours"))
    every = accounts.select(F.col("id").alias("user_id"), F.explode(F.array(*[F.lit(name) for name, _ in DISEASES])).alias("disease_type"))
    return every.join(counts, by, "left").join(medians, by, "left").select(
        *by, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("onsets", "warned_onsets", "false_alarms")], "median_lead_hours"
    )
