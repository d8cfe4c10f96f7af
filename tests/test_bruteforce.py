"""Jobs without a SQL statement, checked against plain-Python versions on collected test rows."""

from __future__ import annotations

import math
import re
import unicodedata

from wardwatch.config import VALID_RANGES, VITALS
from wardwatch.operators import intents, prepare
from wardwatch.plans import alert_jobs, registry_jobs, surveillance_jobs
from wardwatch.sources.tables import Tables


def py_number(text):
    """('missing' | 'not_numeric' | 'number', value) the way the validation rules define them."""
    if text is None:
        return "missing", None
    t = "".join(str(unicodedata.decimal(c)) if unicodedata.decimal(c, None) is not None else c for c in text.strip())
    if t == "" or re.fullmatch(r"[+-]?nan", t, re.I):
        return "missing", None
    if re.fullmatch(r"[+-]?(inf|infinity)", t, re.I):
        return "number", float(t)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return "number", float(t)
    return "not_numeric", None


def test_validation_matches_python(spark, sf001):
    rows = Tables(spark, sf001).assessments.collect()
    expected = {}
    for r in rows:
        errs = []
        for v, (lo, hi) in VALID_RANGES.items():
            kind, value = py_number(r[v])
            if kind != "number":
                errs.append(f"{v}:{kind}")
            elif value < lo or value > hi:
                errs.append(f"{v}:out_of_range")
        expected[r.id] = errs
    got = {r.id: list(r.errors) for r in prepare.validate_vitals(Tables(spark, sf001).assessments).collect()}
    assert got == expected


def test_parse_matches_python(spark, sf001):
    rows = Tables(spark, sf001).assessments.collect()
    got = prepare.parse_assessments(Tables(spark, sf001).assessments).collect()
    assert len(got) == len(rows)
    by_id = {}
    for r in got:
        by_id.setdefault(r.id, []).append(r)
    for r in rows:
        p = by_id[r.id][0]
        assert p.patient_uid == (r.patient_uid.strip() if r.patient_uid is not None else None)
        assert p.ward == (r.ward if r.ward is not None else "General Ward")
        for v in VITALS:
            kind, value = py_number(r[v])
            assert p[v] == (value if kind == "number" else None) or (value is not None and math.isinf(value))


def py_intent(text):
    t = (text or "").lower()
    if "show patient" in t or "patient history" in t or re.search(r"patient [\w-]+ risk", t):
        tokens = [w for w in t.split() if any(unicodedata.decimal(c, None) is not None for c in w)]
        return "show_history", tokens[0] if tokens else ""
    if "predict" in t or "evaluate" in t:
        return "predict_risk", None
    if "explain" in t or "why" in t or "importance" in t:
        return "explain_prediction", None
    if "latest" in t or "alerts" in t or "dashboard" in t:
        return "latest_alerts", None
    return "unknown", None


def test_intent_examples(spark):
    # Made-up voice requests for the test.
    texts = ["show patient pt-7 now", "patient history", "explain prediction", "why", "Patient NB-1 risk please",
             None, "dashboard", "show patient ١٢٣ please"]
    df = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "id bigint, user_id bigint, text string")
    got = {r.id: (r.intent, r.uid_fragment) for r in intents.classify_intent(df).collect()}
    assert got == {i: py_intent(t) for i, t in enumerate(texts)}
    assert got[0] == ("show_history", "pt-7") and got[1] == ("show_history", "")
    assert got[2] == ("predict_risk", None) and got[3] == ("explain_prediction", None)


def test_intents_match_python(spark, sf001):
    rows = Tables(spark, sf001).transcripts.collect()
    got = {r.id: (r.intent, r.uid_fragment) for r in registry_jobs.classify_intent(spark, sf001).collect()}
    assert got == {r.id: py_intent(r.text) for r in rows}


def test_lookups_match_python(spark, sf001):
    t = Tables(spark, sf001)
    patients = [p for p in t.patients.collect() if p.user_id is not None and p.patient_uid is not None]
    risks = [r for r in t.risk_scores.collect() if r.user_id is not None]
    latest = {}
    for r in risks:
        k = (r.user_id, r.patient_id)
        if k not in latest or (r.ts, r.id) > (latest[k].ts, latest[k].id):
            latest[k] = r
    worklist = alert_jobs.alert_worklist(spark, sf001).where("alert_priority <= 2").collect()
    crit = {}
    for w in worklist:
        crit.setdefault(w.user_id, set()).add(w.patient_id)

    def low(s):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)

    got = {r.id: r for r in registry_jobs.answer_lookups(spark, sf001).collect()}
    for tr in t.transcripts.collect():
        intent, frag = py_intent(tr.text)
        g = got[tr.id]
        assert (g.intent, g.uid_fragment) == (intent, frag)
        if intent == "show_history":
            if frag == "":
                assert g.outcome == "no_id"
                continue
            hits = [p.id for p in patients if p.user_id == tr.user_id and low(frag) in low(p.patient_uid)]
            if not hits:
                assert g.outcome == "not_found"
                continue
            pid = min(hits)
            assert g.patient_id == pid
            r = latest.get((tr.user_id, pid))
            assert g.outcome == ("found" if r else "no_predictions")
            if r:
                assert (g.sepsis_risk, g.heart_failure_risk) == (r.sepsis_risk, r.heart_failure_risk)
        elif intent == "latest_alerts":
            assert g.outcome == "answered" and g.open_critical_patients == len(crit.get(tr.user_id, ()))
        else:
            assert g.outcome == "answered"


def test_epidemic_report_agrees_with_parts(spark, sf001):
    report = {r.user_id: r for r in surveillance_jobs.epidemic_report(spark, sf001).collect()}
    daily = surveillance_jobs.daily_cases(spark, sf001).collect()
    for d in daily:
        day = [s for s in report[d.user_id].series if s.day == d.day][0]
        name = {"Sepsis": "sepsis", "Heart Failure": "heart_failure", "Kidney Failure": "kidney_failure",
                "Pneumonia": "pneumonia"}[d.disease_type]
        assert day[name] == d.cases
    wards = surveillance_jobs.ward_risk(spark, sf001).collect()
    for u, r in report.items():
        mine = sorted([(w.ward, w.cases, w.risk_level) for w in wards if w.user_id == u],
                      key=lambda x: (-x[1], x[0] is None, x[0] or ""))
        assert [(w.ward, w.cases, w.risk_level) for w in r.wards] == mine
        assert len(r.series) == 7 and len(r.recent) <= 5


def test_score_diseases_laws(spark, sf0001):
    from wardwatch.plans import model_jobs

    out = model_jobs.score_diseases(spark, sf0001)
    n = Tables(spark, sf0001).vital_logs.count()
    assert out.count() == 4 * n
    assert out.groupBy("id").count().where("count <> 4").count() == 0
    assert out.where("risk < 0 OR risk > 100").count() == 0
    bad = out.where(
        "(risk_level = 'LOW' AND risk > 30.05) OR (risk_level = 'CRITICAL' AND risk < 79.95) OR "
        "(risk_level = 'MODERATE' AND (risk < 29.95 OR risk > 60.05)) OR "
        "(risk_level = 'HIGH' AND (risk < 59.95 OR risk > 80.05))")
    assert bad.count() == 0
