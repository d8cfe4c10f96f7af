"""Boundary cases of the rule bands, on both sides of every cut point."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardwatch.functions import rules
from wardwatch.operators.surveillance import icu_forecast


def _one(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_risk_level_bounds(spark):
    got = _one(spark, [30.0, 30.04, 60.0, 80.0, 80.01, None], rules.risk_level)
    assert got == ["LOW", "MODERATE", "MODERATE", "HIGH", "CRITICAL", None]


def test_feed_level_bounds(spark):
    assert _one(spark, [49.9, 50.0, 70.0, 85.0], rules.feed_level) == ["Stable", "Warning", "High", "Critical"]


def test_alert_priority_bounds(spark):
    assert _one(spark, [69.9, 70.0, 85.0, 95.0], rules.alert_priority) == [4, 3, 2, 1]


def test_ward_band(spark):
    assert _one(spark, [3, 4, 9, 10], rules.ward_band, "bigint") == ["Low", "Moderate", "Moderate", "High"]


def test_trend_examples(spark):
    df = spark.createDataFrame([(53.0, 50.0), (60.0, 50.0), (61.0, 50.0), (46.0, 50.0), (65.0, None)],
                               "r double, p double")
    d = F.col("r") - F.col("p")
    got = [(x[0], x[1]) for x in df.select(rules.trend_status(d), rules.predicted_risk("r", d)).collect()]
    assert got == [("Stable", 53.0), ("Increasing", 70.0), ("Rapidly Escalating", 83.0), ("Decreasing", 42.0),
                   ("Stable", 65.0)]


def test_rapid_rise_uses_unrounded_difference(spark):
    df = spark.createDataFrame([(65.0, 50.0), (16.4, 1.4)], "r double, p double")
    got = [x[0] for x in df.select(rules.smart_level("r", "p")).collect()]
    assert got == ["Early Warning", None]


def test_smart_thresholds(spark):
    df = spark.createDataFrame([(60.0, None), (80.0, None), (90.0, None), (90.1, None), (95.0, 70.0)],
                               "r double, p double")
    got = [x[0] for x in df.select(rules.smart_level("r", "p")).collect()]
    assert got == [None, "Warning", "High Risk", "Critical Emergency", "Early Warning"]


def test_icu_forecast_boundaries(spark):
    census = spark.createDataFrame([(i, n) for i, n in enumerate([0, 12, 13, 18, 19, 90])],
                                   "user_id bigint, critical_patients bigint")
    rows = {r.user_id: r for r in icu_forecast(census, "Normal").collect()}
    assert [rows[i].icu_beds_required for i in range(6)] == [0, 8, 9, 12, 13, 62]
    assert rows[1].resource_status == "Sufficient" and rows[2].resource_status == "Moderate Demand"
    assert rows[4].resource_status == "Resource Shortage Risk"
    severe = icu_forecast(census, "Severe Outbreak").where("user_id = 0").first()
    assert (severe.expected_patients, severe.icu_beds_required, severe.ventilators_required,
            severe.staff_required) == (10, 7, 3, 3)
