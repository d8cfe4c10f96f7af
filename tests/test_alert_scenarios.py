"""Alert, acknowledgement, escalation and surveillance scenarios on small built tables."""

from __future__ import annotations

import datetime as dt

from wardwatch.operators import alerts, surveillance

T0 = dt.datetime(2026, 3, 10, 8, 0, 0, tzinfo=dt.timezone.utc)
RISK_SCHEMA = ("id bigint, patient_id bigint, user_id bigint, sepsis_risk double, heart_failure_risk double, "
               "kidney_failure_risk double, pneumonia_risk double, ts timestamp")
ACK_SCHEMA = "id bigint, alert_ref bigint, disease_type string, user_id bigint, staff_name string, ts timestamp"


def _risks(spark, rows):
    return spark.createDataFrame(rows, RISK_SCHEMA)


def _roster(spark):
    return spark.createDataFrame([("nurse_station", "Nurse Ada"), ("doctor_on_call", "Dr. Bo")],
                                 "role string, staff_name string")


def _at(minutes=0, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def test_predictive_warning_and_no_repeat_suppression(spark):
    rows = [
        (1, 10, 1, 55.0, None, None, None, _at(0)), (2, 10, 1, 65.0, None, None, None, _at(10)),
        (3, 11, 1, 45.0, None, None, None, _at(0)), (4, 11, 1, 65.0, None, None, None, _at(10)),
        (5, 12, 1, 65.0, None, None, None, _at(0)),
        (6, 13, 1, 96.0, None, None, None, _at(0)), (7, 13, 1, 96.0, None, None, None, _at(5)),
    ]
    out = {r.reading_id: r for r in alerts.tiered_alerts(_risks(spark, rows), _roster(spark)).collect()}
    assert set(out) == {4, 6, 7}
    assert out[4].alert_level == "Predictive Warning" and out[4].alert_priority == 3
    assert out[4].assigned_staff == "Dr. Bo"
    assert out[4].trend_status == "Rapidly Escalating (Predicted Critical)"
    assert out[6].assigned_staff == "ICU Team"


def test_history_skips_null_tenant_and_null_risk(spark):
    rows = [(1, 10, 1, 50.0, None, None, None, _at(0)), (2, 10, None, 99.0, None, None, None, _at(1)),
            (3, 10, 1, None, None, None, None, _at(2)), (4, 10, 1, 65.0, None, None, None, _at(3))]
    out = {r.reading_id: r.previous_risk for r in alerts.rapid_increase(_risks(spark, rows)).collect()}
    assert out == {1: 0.0, 4: 50.0}


def test_acknowledgement_closes_all_earlier_open_alerts(spark):
    rows = [(i, 10, 1, 90.0, None, None, None, _at(i)) for i in range(1, 4)] + \
           [(9, 10, 1, 90.0, None, None, None, _at(30))]
    risks = _risks(spark, rows)
    # Made-up acknowledgements: one counting, one by another tenant, one without a name.
    acks = spark.createDataFrame([(100, 2, "Sepsis", 1, "Nurse Ada ", _at(5)),
                                  (101, 1, "Sepsis", 2, "Intruder", _at(4)),
                                  (102, 3, "Sepsis", 1, None, _at(4))], ACK_SCHEMA)
    tiered = alerts.tiered_alerts(risks, _roster(spark))
    got = {r.reading_id: (r.acknowledged_by, r.ack_id) for r in alerts.acknowledge_alerts(tiered, acks, risks).collect()}
    assert got == {1: ("Nurse Ada ", 100), 2: ("Nurse Ada ", 100), 3: ("Nurse Ada ", 100), 9: (None, None)}


def test_escalation_after_exactly_120_seconds(spark):
    rows = [(1, 10, 1, 95.0, None, None, None, _at(0, 0)), (2, 11, 1, 95.0, None, None, None, _at(0, 1))]
    risks = _risks(spark, rows)
    patients = spark.createDataFrame([(10, "NB-10", 1), (11, "NB-11", 1)], "id bigint, patient_uid string, user_id bigint")
    acks = spark.createDataFrame([], ACK_SCHEMA)
    as_of = _at(2, 0)
    out = {r.reading_id: r.escalated for r in
           alerts.escalate_alerts(alerts.smart_alerts(risks), patients, acks, risks, as_of).collect()}
    assert out == {1: True, 2: False}


def _outbreak_tables(spark):
    """Made-up cases: pneumonia in Maternity doubles from four to nine in a day, and five sepsis cases are new."""
    today = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    groups = [("Maternity", 4, -15, (0.0, 88.0)), ("Maternity", 9, 7, (0.0, 88.0)), ("Step-Down 3", 5, 9, (83.0, 0.0))]
    cases = [(ward, hours, risk) for ward, n, hours, risk in groups for _ in range(n)]
    patients = [(i, f"NB-{i}", ward, 1) for i, (ward, _, _) in enumerate(cases, 1)]
    risks = [(1000 + i, i, 1, sepsis, 20.0, 20.0, pneumonia, today + dt.timedelta(hours=hours))
             for i, (_, hours, (sepsis, pneumonia)) in enumerate(cases, 1)]
    return (_risks(spark, risks),
            spark.createDataFrame(patients, "id bigint, patient_uid string, ward string, user_id bigint"),
            spark.createDataFrame([(1,)], "id bigint"), today)


def test_outbreak_fixture(spark):
    risks, patients, accounts, today = _outbreak_tables(spark)
    as_of = today + dt.timedelta(hours=15)
    day = today.date()
    ward_days = surveillance.ward_day_cases(risks, patients, day - dt.timedelta(days=7), day)
    found = {(r.disease_type, r.target_ward, r.today_cases, r.yesterday_cases)
             for r in surveillance.outbreak_detection(ward_days, day, day).collect()}
    assert found == {("Pneumonia", "Maternity", 9, 4), ("Sepsis", "Step-Down 3", 5, 0)}
    wards = {r.ward: (r.cases, r.risk_level) for r in surveillance.ward_risk(risks, patients, accounts, as_of).collect()}
    assert wards == {"Maternity": (13, "High"), "Step-Down 3": (5, "Moderate"),
                     **dict.fromkeys(("Ward A", "Ward B", "General Ward", "ICU"), (0, "Low"))}
    census = surveillance.critical_census(risks, patients, accounts, as_of)
    normal = surveillance.icu_forecast(census, "Normal").first()
    assert (normal.expected_patients, normal.icu_beds_required, normal.ventilators_required, normal.staff_required,
            normal.resource_status) == (14, 9, 4, 4, "Moderate Demand")
    severe = surveillance.icu_forecast(census, "Severe Outbreak").first()
    assert (severe.expected_patients, severe.icu_beds_required, severe.ventilators_required,
            severe.staff_required, severe.resource_status) == (28, 19, 9, 8, "Resource Shortage Risk")
    trend = surveillance.icu_demand_trend(risks, patients, accounts, as_of).first()
    assert (trend.d1, trend.d2, trend.d3, trend.trend) == (14, 4, 0, "Increasing")


def test_dedupe_twice_logs_nothing(spark):
    risks, patients, _, today = _outbreak_tables(spark)
    day = today.date()
    ward_days = surveillance.ward_day_cases(risks, patients, day - dt.timedelta(days=1), day)
    spikes = surveillance.outbreak_detection(ward_days, day, day)
    empty_log = spark.createDataFrame([], "id bigint, user_id bigint, disease_type string, target_ward string, "
                                          "ts timestamp")
    first = surveillance.dedupe_outbreaks(spikes, empty_log)
    assert first.count() == 2
    log = first.selectExpr("1 AS id", "user_id", "disease_type", "target_ward",
                           "CAST(day AS TIMESTAMP) + INTERVAL 15 HOURS AS ts")
    assert surveillance.dedupe_outbreaks(spikes, log).count() == 0
