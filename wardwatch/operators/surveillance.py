"""ICU capacity and outbreak surveillance.

Readings are attributed to the owner tenant of their patient
(``patients.user_id``); readings of unregistered or unowned patients are
dropped. Every job aggregates the fact table once, by tenant, day, disease
and ward, and applies windows only to that small result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.config import DEFAULT_WARDS, DISEASES, UNKNOWN_WARD
from wardwatch.functions import rules
from wardwatch.functions.times import to_date_value, ts_lit, utc_date
from wardwatch.operators.sequence import top_k


def owned_readings(risks: DataFrame, patients: DataFrame) -> DataFrame:
    """Readings with ``owner`` (the patient's tenant) and the patient's current ``ward``."""
    p = patients.where(F.col("id").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("id").alias("patient_id"), F.col("user_id").alias("owner"), "ward"
    )
    return risks.drop("user_id").join(p, "patient_id", "inner")


def any_case(diseases: Sequence[str] | None = None):
    cols = [c for name, c in DISEASES if diseases is None or name in diseases]
    expr = F.lit(False)
    for c in cols:
        expr = expr | rules.is_case(c)
    return expr


def critical_cases(risks: DataFrame, start, end, diseases: Sequence[str] | None = None) -> DataFrame:
    """Readings with start <= ts <= end that are a case in at least one chosen disease."""
    return risks.where((F.col("ts") >= ts_lit(start)) & (F.col("ts") <= ts_lit(end)) & any_case(diseases))


def _tenants(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def critical_census(risks: DataFrame, patients: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Distinct patients per tenant with a case in any disease in [as_of - 24 h, as_of]."""
    asof = ts_lit(as_of)
    start = asof - F.expr("INTERVAL 24 HOURS")
    # Filter on the fact table before the join so the time range reaches the scan.
    recent = risks.where((F.col("ts") >= start) & (F.col("ts") <= asof) & any_case())
    counts = owned_readings(recent, patients).groupBy("owner").agg(
        F.count_distinct("patient_id").alias("critical_patients")
    )
    return _tenants(accounts).join(counts.withColumnRenamed("owner", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("critical_patients", F.lit(0)).cast("bigint").alias("critical_patients")
    )


SCENARIOS = ("Normal", "Severe Outbreak")


def icu_beds(patients):
    """Beds for so many expected patients: ``0.7 * n`` in binary floating point, truncated."""
    return F.floor(patients.cast("double") * F.lit(0.7)).cast("int")


def icu_forecast(census: DataFrame, scenario: str = "Normal") -> DataFrame:
    """Beds, ventilators and staff from the critical census under a scenario.

    Severe Outbreak doubles the census, or assumes 10 patients when there are
    none.
    """
    if scenario not in SCENARIOS:
        raise ValueError(f"unknown scenario {scenario!r}")
    n = F.col("critical_patients")
    expected = n if scenario == "Normal" else F.when(n == 0, F.lit(10)).otherwise(2 * n)
    out = census.select("user_id", F.lit(scenario).alias("scenario"), expected.cast("int").alias("expected_patients"))
    out = out.withColumn("icu_beds_required", icu_beds(F.col("expected_patients")))
    out = out.withColumn("ventilators_required", F.floor(F.col("icu_beds_required") * F.lit(0.5)).cast("int"))
    out = out.withColumn("staff_required", (F.floor(F.col("icu_beds_required") / F.lit(2.5)) + 1).cast("int"))
    status = (
        F.when((F.col("icu_beds_required") > 12) | (F.col("ventilators_required") > 8), "Resource Shortage Risk")
        .when(F.col("icu_beds_required") >= 9, "Moderate Demand")
        .otherwise("Sufficient")
    )
    return out.withColumn("resource_status", status)


def forecast_ids(forecast: DataFrame, as_of) -> DataFrame:
    """Forecast log rows with an id derived from tenant, scenario and as_of, and the as_of time."""
    return forecast.select(
        F.sha2(F.concat_ws("|", F.col("user_id").cast("string"), "scenario", F.lit(str(as_of))), 256).alias(
            "prediction_id"
        ),
        "*",
        ts_lit(as_of).alias("ts"),
    )


def icu_forecast_backtest(risks: DataFrame, patients: DataFrame, accounts: DataFrame, first_day, last_day) -> DataFrame:
    """The beds forecast at each day's start beside those that the next 24 hours called for.

    A forecast counts the patients critical in the 24 hours up to midnight, as
    ``critical_census`` does; a reading exactly at midnight belongs to the
    forecast and not to the hours after it. Every case reading names the few
    days whose spans it lies in, so one scan serves all days, and patients are
    told apart per tenant and day before they are counted.
    """
    first, last = to_date_value(first_day), to_date_value(last_day)
    midnight = lambda day: dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    day = dt.timedelta(days=1)
    cases = risks.where((F.col("ts") >= ts_lit(midnight(first) - day)) & (F.col("ts") <= ts_lit(midnight(last) + day)) & any_case())
    today = utc_date("ts")
    at_midnight = F.unix_micros("ts") % F.lit(86_400_000_000) == 0
    span = lambda day, before: F.struct(day.alias("day"), F.lit(before).alias("before"))
    spans = F.when(at_midnight, F.array(span(today, True), span(F.date_add(today, 1), True), span(F.date_sub(today, 1), False))).otherwise(
        F.array(span(F.date_add(today, 1), True), span(today, False))
    )
    counts = (
        owned_readings(cases, patients).select("owner", "patient_id", F.inline(spans))
        .groupBy("owner", "patient_id", "day").agg(F.bool_or("before").alias("before"), F.bool_or(~F.col("before")).alias("after"))
        .groupBy(F.col("owner").alias("user_id"), "day").agg(F.count_if("before").alias("expected"), F.count_if("after").alias("actual"))
    )
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    out = _tenants(accounts).select("user_id", days).join(counts, ["user_id", "day"], "left").select(
        "user_id", "day", icu_beds(count("expected")).alias("forecast_beds"), count("actual").alias("actual_patients"),
        icu_beds(count("actual")).alias("actual_beds"),
    )
    error = F.col("forecast_beds") - F.col("actual_beds")
    return out.withColumn("error", error).withColumn("short", error < 0)


def icu_demand_trend(risks: DataFrame, patients: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Critical patients in the last three 24 h spans (inclusive bounds) and the demand trend.

    One pass with three conditional distinct counts; a reading on a span
    boundary counts in both spans.
    """
    asof = ts_lit(as_of)
    b1, b2, b3 = (asof - F.expr(f"INTERVAL {h} HOURS") for h in (24, 48, 72))
    recent = risks.where((F.col("ts") >= b3) & (F.col("ts") <= asof) & any_case())
    ts = F.col("ts")
    counts = owned_readings(recent, patients).groupBy("owner").agg(
        F.count_distinct(F.when(ts >= b1, F.col("patient_id"))).alias("d1"),
        F.count_distinct(F.when((ts >= b2) & (ts <= b1), F.col("patient_id"))).alias("d2"),
        F.count_distinct(F.when(ts <= b2, F.col("patient_id"))).alias("d3"),
    )
    out = _tenants(accounts).join(counts.withColumnRenamed("owner", "user_id"), "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("d1", "d2", "d3")]
    )
    d1, d2, d3 = F.col("d1"), F.col("d2"), F.col("d3")
    trend = F.when((d1 > d2) & (d2 >= d3), "Increasing").when((d1 < d2) & (d2 <= d3), "Decreasing").otherwise(
        "Stable"
    )
    return out.withColumn("trend", trend)


def _long_cases(owned: DataFrame) -> DataFrame:
    """One row per owned reading and disease that is a case, with its UTC day."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("disease_type"), rules.is_case(col).alias("c")) for name, col in DISEASES])
    ).alias("_d")
    return (
        owned.select("owner", "ward", utc_date("ts").alias("day"), stacked)
        .where(F.col("_d.c"))
        .select(F.col("owner").alias("user_id"), "ward", "day", F.col("_d.disease_type").alias("disease_type"))
    )


def ward_day_cases(risks: DataFrame, patients: DataFrame, first_day, last_day) -> DataFrame:
    """Case readings per tenant, disease, UTC day and current ward between two days (inclusive)."""
    lo, hi = to_date_value(first_day), to_date_value(last_day)
    start = dt.datetime(lo.year, lo.month, lo.day, tzinfo=dt.timezone.utc)
    end = dt.datetime(hi.year, hi.month, hi.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    window = risks.where((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end)) & any_case())
    return (
        _long_cases(owned_readings(window, patients))
        .groupBy("user_id", "disease_type", "day", "ward")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def daily_cases(risks: DataFrame, patients: DataFrame, accounts: DataFrame, today) -> DataFrame:
    """Case readings per tenant, disease and UTC day over the seven days ending ``today``, zero-filled."""
    day0 = to_date_value(today)
    first = day0 - dt.timedelta(days=6)
    counts = ward_day_cases(risks, patients, first, day0).groupBy("user_id", "disease_type", "day").agg(
        F.sum("cases").alias("cases")
    )
    spark = risks.sparkSession
    spine = spark.createDataFrame(
        [(name, first + dt.timedelta(days=i)) for name, _ in DISEASES for i in range(7)], "disease_type string, day date"
    )
    grid = _tenants(accounts).crossJoin(F.broadcast(spine))
    return grid.join(counts, ["user_id", "disease_type", "day"], "left").select(
        "user_id", "disease_type", "day", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases")
    )


def ward_risk(risks: DataFrame, patients: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Sepsis-or-pneumonia case readings per tenant and current ward in the last 168 h, default wards padded."""
    asof = ts_lit(as_of)
    start = asof - F.expr("INTERVAL 168 HOURS")
    recent = risks.where(
        (F.col("ts") >= start) & (F.col("ts") <= asof) & any_case(("Sepsis", "Pneumonia"))
    )
    counts = (
        owned_readings(recent, patients)
        .groupBy(F.col("owner").alias("user_id"), "ward")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    spark = risks.sparkSession
    defaults = _tenants(accounts).crossJoin(
        F.broadcast(spark.createDataFrame([(w,) for w in DEFAULT_WARDS], "ward string"))
    )
    padded = defaults.join(counts, ["user_id", "ward"], "left_anti").select("user_id", "ward", F.lit(0).alias("cases"))
    out = counts.unionByName(padded.withColumn("cases", F.col("cases").cast("bigint")))
    return out.select("user_id", "ward", F.col("cases").cast("bigint"), rules.ward_band("cases").alias("risk_level"))


def worst_ward(ward_days: DataFrame) -> DataFrame:
    """Per tenant, disease and day, the non-null ward with the most cases (ties: smaller name).

    When every case has a null ward the answer is ``Unknown Location`` with
    the null-ward count.
    """
    w = Window.partitionBy("user_id", "disease_type", "day").orderBy(
        F.col("ward").isNull().asc(), F.col("cases").desc(), F.col("ward").asc()
    )
    top = ward_days.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return top.select(
        "user_id", "disease_type", "day",
        F.coalesce("ward", F.lit(UNKNOWN_WARD)).alias("target_ward"),
        F.col("cases").cast("bigint").alias("ward_cases"),
    )


def outbreak_detection(ward_days: DataFrame, first_day, last_day) -> DataFrame:
    """Every (tenant, disease, day) whose cases more than doubled: c(d) > 2*max(c(d-1), 1) and c(d) >= 3."""
    lo, hi = to_date_value(first_day), to_date_value(last_day)
    daily = ward_days.groupBy("user_id", "disease_type", "day").agg(F.sum("cases").alias("today_cases"))
    prev = daily.select(
        "user_id", "disease_type", F.date_add("day", 1).alias("day"), F.col("today_cases").alias("yesterday_cases")
    )
    joined = daily.where((F.col("day") >= F.lit(lo)) & (F.col("day") <= F.lit(hi))).join(
        prev, ["user_id", "disease_type", "day"], "left"
    )
    y = F.coalesce("yesterday_cases", F.lit(0))
    spikes = joined.where((F.col("today_cases") > 2 * F.greatest(y, F.lit(1))) & (F.col("today_cases") >= 3))
    spikes = spikes.select(
        "user_id", "disease_type", "day", F.col("today_cases").cast("bigint"), y.cast("bigint").alias("yesterday_cases")
    )
    return spikes.join(worst_ward(ward_days), ["user_id", "disease_type", "day"], "left").select(
        "user_id", "disease_type", "day", "today_cases", "yesterday_cases", "target_ward"
    )


def dedupe_outbreaks(outbreaks: DataFrame, logged: DataFrame) -> DataFrame:
    """Outbreaks not yet logged for the same tenant, UTC day, disease and ward; status Pending."""
    seen = logged.where(F.col("user_id").isNotNull()).select(
        "user_id", "disease_type", utc_date("ts").alias("day"), "target_ward"
    )
    return outbreaks.join(seen, ["user_id", "disease_type", "day", "target_ward"], "left_anti").withColumn(
        "notification_status", F.lit("Pending")
    )


def recent_outbreaks(logged: DataFrame, k: int = 5) -> DataFrame:
    """Each tenant's ``k`` most recent logged outbreak alerts."""
    order = [F.col("ts").desc(), F.col("id").desc()]
    return top_k(logged.where(F.col("user_id").isNotNull()), ["user_id"], order, k).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "id", "disease_type", "today_cases", "yesterday_cases",
        "target_ward", "notification_status", "ts",
    )


def epidemic_report(daily: DataFrame, wards: DataFrame, recent: DataFrame, accounts: DataFrame) -> DataFrame:
    """One record per tenant: seven-day series, ward risks and recent outbreak alerts as sorted arrays.

    Each list is bounded (seven days, a handful of wards, five alerts), so
    collecting them per tenant is safe.
    """
    names = {name: col.replace("_risk", "") for name, col in DISEASES}
    series = (
        daily.groupBy("user_id", "day")
        .pivot("disease_type", list(names))
        .agg(F.first("cases"))
        .select("user_id", F.struct("day", *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(c)
                                              for n, c in names.items()]).alias("s"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("s")).alias("series"))
    )
    ward_list = wards.groupBy("user_id").agg(
        F.collect_list(F.struct((-F.col("cases")).alias("k1"), F.col("ward").isNull().alias("k2"),
                                F.col("ward").alias("k3"), "ward", "cases", "risk_level")).alias("w")
    ).select("user_id", F.transform(F.array_sort("w"), lambda x: F.struct(
        x["ward"].alias("ward"), x["cases"].alias("cases"), x["risk_level"].alias("risk_level"))).alias("wards"))
    recent_list = recent.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ts", "disease_type", "target_ward", "today_cases",
                                             "yesterday_cases"))).alias("r")
    ).select("user_id", F.transform("r", lambda x: x.dropFields("rank")).alias("recent"))
    empty_recent = F.array().cast(
        "array<struct<ts:timestamp,disease_type:string,target_ward:string,today_cases:int,yesterday_cases:int>>"
    )
    return (
        _tenants(accounts)
        .join(series, "user_id", "left")
        .join(ward_list, "user_id", "left")
        .join(recent_list, "user_id", "left")
        .select("user_id", "series", "wards", F.coalesce("recent", empty_recent).alias("recent"))
    )


def ward_census(risks: DataFrame, patients: DataFrame) -> DataFrame:
    """Per tenant, current ward and UTC day: patients with readings, patients with a case, and readings.

    Bed planning by ward; readings are attributed like every surveillance job.
    """
    owned = owned_readings(risks, patients)
    return owned.groupBy(F.col("owner").alias("user_id"), "ward", utc_date("ts").alias("day")).agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct(F.when(any_case(), F.col("patient_id"))).alias("critical_patients"),
        F.count(F.lit(1)).alias("readings"),
    )
