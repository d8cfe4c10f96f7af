"""Text exports read back exactly, stays follow requests, and alert logs are compared alert by alert."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

from wardwatch.config import VITALS
from wardwatch.models.training import replace_risks
from wardwatch.operators.alerts import compare_alert_logs
from wardwatch.operators.care_logs import flat_care_logs
from wardwatch.operators.stays import ward_stays
from wardwatch.sources.sinks import write_next_csv

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_lists_survive_text_files(spark):
    # Items made up to hold what text files treat specially.
    items = [['Give "A", then B', "back\\slash\\", " outer ", "line\nbreak"], [], None, ["", ","], ["é; 5 mg"]]
    plans = spark.createDataFrame(
        [(i, None if i else 1, 2, 0.1 + i, 'a "b", c', x, START + dt.timedelta(microseconds=i)) for i, x in enumerate(items)],
        "reading_id long, patient_id long, user_id long, risk_score double, risk_level string, recommendations array<string>, ts timestamp")
    smart = spark.createDataFrame([], "reading_id long, disease_type string, patient_id long, user_id long, risk_score double, alert_level string, channels array<string>, ts timestamp")
    rows = flat_care_logs(plans, smart)
    folder = os.path.join(tempfile.mkdtemp(prefix="care-test-"), "treatment")
    for _ in range(2):  # a second export holds the same rows, not twice as many
        back = {r.reading_id: r for r in write_next_csv(rows, folder).collect()}
        assert back == {r.reading_id: r for r in rows.collect()} and len(back) == len(items)
    assert [back[i]["items"] and json.loads(back[i]["items"]) for i in range(len(items))] == items
    assert back[3]["items"] == '["", ","]'


def _requests(rows):
    vitals = dict(zip(VITALS, ["80", "97", "37", "120", "85", "80", "18", "10", "1.5"], strict=True))
    return [(i, tenant, uid, ward, START + dt.timedelta(hours=h), START, *({**vitals, "hr": hr}.values())) for i, tenant, uid, ward, h, hr in rows]


def test_stays_equal_a_walk_through_each_history(spark):
    rng = random.Random(3)
    wards = ["ICU ", "icu", "General Ward", None, "", "Ward É", "ward É", "ward é"]
    rows = [(i, rng.choice([1, 2]), rng.choice(["p1", " p1", "P1", "p2"]), rng.choice(wards), rng.randrange(0, 90, 3), "80") for i in range(300)]
    odd = [(300, 1, None, "ICU", 1, "80"), (301, 1, " ", "ICU", 1, "80"), (302, 1, "p1", "Elsewhere", 1, "abc")]  # none of these counts
    schema = "id long, user_id long, patient_uid string, ward string, ts timestamp, received_at timestamp, " + ", ".join(f"{v} string" for v in VITALS)
    table = spark.createDataFrame(_requests(rows + odd + rows[:50]), schema)

    want, last = [], {}
    for i, tenant, uid, ward, hours, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        name = "".join(c.lower() if c.isascii() else c for c in ("General Ward" if ward is None else ward).strip())
        stay, at = last.get((tenant, uid.strip())), START + dt.timedelta(hours=hours)
        if stay is None or stay[3] != name:
            if stay:
                stay[5] = at
            stay = last[tenant, uid.strip()] = [tenant, uid.strip(), stay[2] + 1 if stay else 1, name, at, None, 0]
            want.append(stay)
        stay[6] += 1
    got = [[x.replace(tzinfo=dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r] for r in ward_stays(table).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert ward_stays(table.limit(0)).count() == 0


def test_alert_logs_compared(spark):
    schema = "user_id long, reading_id long, disease_type string, alert_level string"
    old = spark.createDataFrame([(1, 1, "Sepsis", "Warning"), (1, 2, "Sepsis", "Warning"), (1, 3, "Sepsis", "Critical")], schema)
    new = spark.createDataFrame([(1, 2, "Sepsis", "Critical"), (1, 3, "Sepsis", "Critical"), (1, 4, "Sepsis", "Warning"), (1, 5, "Sepsis", "Warning"), (1, 1, "Pneumonia", "Warning")], schema)
    found = {(r.user_id, r.disease_type): tuple(r)[2:] for r in compare_alert_logs(old, new, spark.createDataFrame([(1,), (2,)], "id long")).collect()}
    assert len(found) == 8 and found.pop((1, "Sepsis")) == (3, 4, 2, 1, 1) and found.pop((1, "Pneumonia")) == (0, 1, 1, 0, 0)
    assert set(found.values()) == {(0, 0, 0, 0, 0)}


def test_new_risks_replace_those_of_scored_readings(spark):
    risks = spark.createDataFrame([(1, 7, 1.0, 2.0, 3.0, 4.0), (2, 7, 1.0, None, 3.0, 4.0)],
                                  "id long, user_id long, sepsis_risk double, heart_failure_risk double, kidney_failure_risk double, pneumonia_risk double")
    scores = spark.createDataFrame([(1, "Sepsis", 9.0), (1, "Heart Failure", 8.0), (1, "Kidney Failure", 7.0), (1, "Pneumonia", 6.0), (5, "Sepsis", 1.0)],
                                   "id long, disease_type string, risk double")
    assert sorted(map(tuple, replace_risks(risks, scores).collect())) == [(1, 7, 9.0, 8.0, 7.0, 6.0), (2, 7, 1.0, None, 3.0, 4.0)]
