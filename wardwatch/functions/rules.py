"""Rule bands as Column expressions.

The bands differ in cut points and in which side of a cut point is inclusive,
so each one has its own function; none of them should be merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.config import CASE_THRESHOLD, TREATMENT_PROTOCOLS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def risk_level(risk: Column | str) -> Column:
    """LOW up to 30, MODERATE up to 60, HIGH up to 80, CRITICAL above; null stays null."""
    r = _c(risk)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r <= 30, "LOW")
        .when(r <= 60, "MODERATE")
        .when(r <= 80, "HIGH")
        .otherwise("CRITICAL")
    )


def feed_level(risk: Column | str) -> Column:
    """Live-feed label: Critical from 85, High from 70, Warning from 50, else Stable."""
    r = _c(risk)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r >= 85, "Critical")
        .when(r >= 70, "High")
        .when(r >= 50, "Warning")
        .otherwise("Stable")
    )


def alert_level(risk: Column | str) -> Column:
    r = _c(risk)
    return F.when(r >= 95, "ICU Emergency").when(r >= 85, "Critical").when(r >= 70, "Warning").otherwise("Monitor")


def alert_priority(risk: Column | str) -> Column:
    r = _c(risk)
    return F.when(r >= 95, 1).when(r >= 85, 2).when(r >= 70, 3).otherwise(4).cast("int")


def alert_role(risk: Column | str) -> Column:
    r = _c(risk)
    return (
        F.when(r >= 95, "icu_team")
        .when(r >= 85, "doctor_on_call")
        .when(r >= 70, "nurse_station")
        .otherwise(F.lit(None).cast("string"))
    )


def is_case(risk: Column | str) -> Column:
    """A case is a risk strictly above 80; null is no case."""
    return F.coalesce(_c(risk) > CASE_THRESHOLD, F.lit(False))


def trend_status(delta: Column | str) -> Column:
    d = _c(delta)
    return (
        F.when(d.isNull(), "Stable")
        .when(d > 10, "Rapidly Escalating")
        .when(d > 3, "Increasing")
        .when(d < -3, "Decreasing")
        .otherwise("Stable")
    )


def predicted_risk(risk: Column | str, delta: Column | str) -> Column:
    """Extrapolated next risk: twice the change when escalating fast, clamped to 0..100."""
    r, d = _c(risk), _c(delta)
    return (
        F.when(d.isNull(), r)
        .when(d > 10, F.least(F.lit(100.0), r + 2 * d))
        .when(d > 3, F.least(F.lit(100.0), r + d))
        .when(d < -3, F.greatest(F.lit(0.0), r + d))
        .otherwise(r)
    ).cast("double")


def smart_level(risk: Column | str, previous: Column | str) -> Column:
    """Smart-alert level: a rise of 15 points or more outranks the fixed thresholds."""
    r, p = _c(risk), _c(previous)
    return (
        F.when(p.isNotNull() & ((r - p) >= 15), "Early Warning")
        .when(r > 90, "Critical Emergency")
        .when(r > 80, "High Risk")
        .when(r > 60, "Warning")
        .otherwise(F.lit(None).cast("string"))
    )


def smart_channels(level: Column | str) -> Column:
    lv = _c(level)
    return (
        F.when(lv == "Critical Emergency", F.array(F.lit("Dashboard"), F.lit("Email"), F.lit("SMS")))
        .when(lv.isin("Early Warning", "High Risk"), F.array(F.lit("Dashboard"), F.lit("Email")))
        .when(lv == "Warning", F.array(F.lit("Dashboard")))
        .otherwise(F.lit(None).cast("array<string>"))
    )


def treatment_color(level: Column | str) -> Column:
    lv = _c(level)
    expr = F.lit(None).cast("string")
    for band, (color, _) in TREATMENT_PROTOCOLS.items():
        expr = F.when(lv == band, F.lit(color)).otherwise(expr)
    return expr


def treatment_actions(level: Column | str) -> Column:
    lv = _c(level)
    expr = F.lit(None).cast("array<string>")
    for band, (_, actions) in TREATMENT_PROTOCOLS.items():
        expr = F.when(lv == band, F.array(*[F.lit(a) for a in actions])).otherwise(expr)
    return expr


def ward_band(cases: Column | str) -> Column:
    c = _c(cases)
    return F.when(c >= 10, "High").when(c >= 4, "Moderate").otherwise("Low")
