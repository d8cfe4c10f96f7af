"""Results do not depend on how the input is partitioned, nor on other tenants' rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardwatch.operators import alerts, registry, surveillance
from wardwatch.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioning_does_not_change_results(spark, sf001):
    t = Tables(spark, sf001)
    risks, shuffled = t.risk_scores, t.risk_scores.repartition(13, "ts")
    roster = t.staff_roster
    assert _same(alerts.tiered_alerts(risks, roster), alerts.tiered_alerts(shuffled, roster))
    acks = t.acknowledgements
    assert _same(
        alerts.alert_worklist(alerts.tiered_alerts(risks, roster), acks, risks, t.patients),
        alerts.alert_worklist(alerts.tiered_alerts(shuffled, roster), acks.repartition(3), shuffled, t.patients),
    )
    assert _same(registry.patient_roster(t.patients), registry.patient_roster(t.patients.repartition(7)))


def test_other_tenants_do_not_change_a_tenant(spark, sf001):
    t = Tables(spark, sf001)
    tenant = t.accounts.agg(F.min("id")).first()[0]
    own = t.risk_scores.where(F.col("user_id") == tenant)
    roster = t.staff_roster
    alone = alerts.tiered_alerts(own, roster)
    together = alerts.tiered_alerts(t.risk_scores, roster).where(F.col("user_id") == tenant)
    assert _same(alone, together)
    wards_alone = surveillance.ward_risk(t.risk_scores, t.patients.where(F.col("user_id") == tenant),
                                         t.accounts.where(F.col("id") == tenant), "2026-03-29 00:00:00")
    wards_all = surveillance.ward_risk(t.risk_scores, t.patients, t.accounts, "2026-03-29 00:00:00").where(
        F.col("user_id") == tenant)
    assert _same(wards_alone, wards_all)
