"""Model jobs: labels, split, scaling, the three classifiers, soft vote, training, scoring, bundles.

Each job reads ``training_vitals`` (or ``vital_logs``) under ``base``. The
ensemble for a training file is fitted once per process and saved in the
model store under the shared folder; later jobs load it instead of
retraining.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.config import VITALS
from wardwatch.models import labels as L
from wardwatch.models import training as T
from wardwatch.models.ensemble import Ensemble, EnsembleParams, fit_classifier
from wardwatch.models.explain import explain_scores as explain_with
from wardwatch.models.metrics import classification_metrics as metrics_of
from wardwatch.models.scaling import fit_scaler, scale_columns
from wardwatch.models.split import stratified_split as split_rows
from wardwatch.operators.alerts import compare_alert_logs, tiered_alerts
from wardwatch.operators.drift import vitals_drift as drift_of
from wardwatch.operators.prepare import forward_fill as ffill, impute_vitals as impute
from wardwatch.operators.reshape import align_features as align_features_frame
from wardwatch.plans.assess import assess, write_assessment
from wardwatch.plans.logs import job_folder, write_scored_file
from wardwatch.session import fresh_dir
from wardwatch.sources.sinks import write_next_snapshot
from wardwatch.sources.tables import Tables, table_path

PARAMS = EnsembleParams()


def _training(spark: SparkSession, base: str) -> tuple[DataFrame, str]:
    return Tables(spark, base).training_vitals, table_path(base, "training_vitals")


def sepsis_labels(spark: SparkSession, base: str) -> DataFrame:
    return L.sepsis_labels(Tables(spark, base).training_vitals)


def disease_labels(spark: SparkSession, base: str) -> DataFrame:
    return L.disease_labels(Tables(spark, base).training_vitals)


def stratified_split(spark: SparkSession, base: str, seed: int = 42, target: str = "sepsis_label") -> DataFrame:
    return split_rows(Tables(spark, base).training_vitals, target, seed=seed).select("row_no", "part")


def impute_vitals(spark: SparkSession, base: str) -> DataFrame:
    return impute(Tables(spark, base).training_vitals.select("row_no", *VITALS))


def forward_fill(spark: SparkSession, base: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    tv = Tables(spark, base).training_vitals.select("row_no", "source_file", *VITALS)
    return ffill(tv, VITALS, ("row_no",), partition_by)


def align_features(spark: SparkSession, base: str, fill: float | None = None) -> DataFrame:
    return align_features_frame(Tables(spark, base).training_vitals, fill=fill, leading=("row_no",))


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    imputed = impute(Tables(spark, base).training_vitals.select("row_no", *VITALS))
    return scale_columns(imputed, fit_scaler(imputed))


def _sepsis(spark: SparkSession, base: str) -> Ensemble:
    tv, src = _training(spark, base)
    return T.sepsis_model(spark, tv, src, PARAMS)


def explain_scores(spark: SparkSession, base: str) -> DataFrame:
    """How much each vital raises or lowers the sepsis risk of every stored reading."""
    return explain_with(_sepsis(spark, base), Tables(spark, base).vital_logs)


def vitals_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each day's stored vitals have drifted from the training data."""
    t = Tables(spark, base)
    return drift_of(t.vital_logs, t.training_vitals)


def _test_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """The three classifiers' and the ensemble's probabilities on the held-out test rows."""
    tv, _ = _training(spark, base)
    ens = _sepsis(spark, base)
    imputed = T.impute_training(tv)
    test = split_rows(imputed, "sepsis_label", seed=PARAMS.seed).where(F.col("part") == "test")
    return ens.probabilities(test)


def _member_probabilities(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """One classifier's probabilities on the test rows: from the saved ensemble if there is one, else trained without the others."""
    tv, src = _training(spark, base)
    if T.default_store(spark, src, PARAMS).exists(spark, "sepsis"):
        return _test_probabilities(spark, base).select("row_no", F.col(f"p_{kind}").alias("probability"))
    T.require_label(tv, "sepsis_label")
    return fit_classifier(kind, T.impute_training(tv), "sepsis_label", params=PARAMS).select("row_no", "probability")


def logistic_model(spark: SparkSession, base: str) -> DataFrame:
    return _member_probabilities(spark, base, "logistic")


def forest_model(spark: SparkSession, base: str) -> DataFrame:
    return _member_probabilities(spark, base, "forest")


def boosted_model(spark: SparkSession, base: str) -> DataFrame:
    return _member_probabilities(spark, base, "boosted")


def soft_vote(spark: SparkSession, base: str) -> DataFrame:
    return _test_probabilities(spark, base).select(
        "row_no", "p_logistic", "p_forest", "p_boosted", "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Rule labels scored against the recorded sepsis outcome, as a stand-in prediction."""
    tv = Tables(spark, base).training_vitals
    pred = L.sepsis_labels(tv).select("row_no", F.col("label").alias("prediction"))
    return metrics_of(tv.select("row_no", "sepsis_label").join(pred, "row_no"), "sepsis_label", "prediction")


def _metric_row(name: str, ens: Ensemble) -> tuple:
    m = ens.metrics
    return (name, int(m["n_train"]), int(m["n_test"]), m["accuracy"], m["precision"], m["recall"], m["f1"])


def train_sepsis_model(spark: SparkSession, base: str) -> DataFrame:
    """Train (or load) the sepsis ensemble and report its hold-out quality; the report is also saved as JSON."""
    ens = _sepsis(spark, base)
    tv, src = _training(spark, base)
    report = spark.createDataFrame(
        [_metric_row("Sepsis Ensemble", ens)],
        "model string, n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double",
    )
    report.coalesce(1).write.mode("overwrite").json(T.default_store(spark, src, PARAMS).path("sepsis_metrics"))
    return spark.createDataFrame(
        [_metric_row("Sepsis Ensemble", ens)],
        "model string, n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double",
    )


def train_disease_models(spark: SparkSession, base: str) -> DataFrame:
    tv, src = _training(spark, base)
    models = T.disease_models(spark, tv, src, PARAMS)
    counts = T.labelled_diseases(tv).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(lbl).cast("bigint")).alias(lbl) for _, lbl in T.DISEASE_LABELS]
    ).first()
    rows = []
    for disease, lbl in T.DISEASE_LABELS:
        m = models[disease].metrics
        n = int(counts["n"])
        rows.append((disease, n, int(counts[lbl] or 0), math.ceil(n * 0.2 - 1e-9),
                     m["accuracy"], m["precision"], m["recall"], m["f1"]))
    report = spark.createDataFrame(
        rows, "disease string, n_rows bigint, n_positive bigint, n_test bigint, accuracy double, "
              "precision double, recall double, f1 double",
    )
    write_metrics_report(report, T.default_store(spark, src, PARAMS).path("disease_metrics"))
    return report


def write_metrics_report(report: DataFrame, path: str) -> None:
    """Write the per-disease quality report as one JSON file."""
    report.select("disease", "accuracy", "precision", "recall", "f1").coalesce(1).write.mode("overwrite").json(path)


def metrics_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the per-disease report as JSON and read it back."""
    report = train_disease_models(spark, base)
    path = fresh_dir(spark, "metrics-report")
    write_metrics_report(report, path)
    return spark.read.schema("disease string, accuracy double, precision double, recall double, f1 double").json(path)


def score_vitals_file(spark: SparkSession, base: str) -> DataFrame:
    """Score every row of the vitals file, write it partitioned by source file, and read it back."""
    tv, _ = _training(spark, base)
    scored = T.score_file(_sepsis(spark, base), tv)
    path = fresh_dir(spark, "scored-file")
    write_scored_file(scored, path)
    return spark.read.parquet(path).select(*scored.columns)


def score_diseases(spark: SparkSession, base: str) -> DataFrame:
    tv, src = _training(spark, base)
    models = T.disease_models(spark, tv, src, PARAMS)
    return T.score_stored_vitals(Tables(spark, base).vital_logs, models)


def rescore_impact(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """How many tiered alerts each account would gain and lose if all stored vitals were scored anew.

    The risk log with the new scores is written as a new snapshot under ``out_dir``; the stored log stays as it is.
    """
    t = Tables(spark, base)
    out_dir = job_folder(spark, out_dir, "rescored")
    new = write_next_snapshot(T.replace_risks(t.risk_scores, score_diseases(spark, base)), os.path.join(out_dir, "risk_scores"))
    old_alerts, new_alerts = (tiered_alerts(risks, t.staff_roster) for risks in (t.risk_scores, new))
    return compare_alert_logs(old_alerts, new_alerts, t.accounts)


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Score with the trained bundle, save it, load it in a new session and score again."""
    tv, _ = _training(spark, base)
    ens = _sepsis(spark, base)
    before = T.score_file(ens, tv).select("row_no", F.col("probability_pct").alias("probability_before"))
    path = fresh_dir(spark, "bundle")
    ens.save(path)
    other = spark.newSession()
    loaded = Ensemble.load(path, other)
    if loaded.metrics != ens.metrics:
        raise AssertionError("loaded metrics differ from saved metrics")
    after = T.score_file(loaded, tv).select("row_no", F.col("probability_pct").alias("probability_after"))
    return before.join(after, "row_no", "inner")


def assess_patients(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Scored assessments of every distinct valid request.

    Under ``out_dir`` go the quarantined requests, the updated registry, the four logs and both kinds of alert.
    """
    out_dir = job_folder(spark, out_dir, "assessments")
    t = Tables(spark, base)
    tv, src = _training(spark, base)
    diseases = T.disease_models(spark, tv, src, PARAMS)
    result = assess(t.assessments, t.patients, diseases["Sepsis"], diseases, t.staff_roster, t.risk_scores)
    write_assessment(result, out_dir)
    return result.scored


# SQL (DuckDB dialect) stating what each deterministic model-preparation job computes.

def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _pts(weight: float, cond: str) -> str:
    return f"(CASE WHEN coalesce({cond}, false) THEN {weight} ELSE 0.0 END)"


_SEPSIS_SCORE = " + ".join([
    _pts(2.0, f"{_clean('hr')} > 90"), _pts(1.5, f"{_clean('temp')} > 37.5"), _pts(2.0, f"{_clean('o2sat')} < 95"),
    _pts(1.5, f"{_clean('resp')} > 20"), _pts(3.0, f"{_clean('lactate')} > 2"), _pts(1.0, f"{_clean('wbc')} > 12"),
])
_HEART_SCORE = " + ".join([_pts(2.0, f"{_clean('hr')} > 100"), _pts(1.5, f"{_clean('map')} > 90"),
                           _pts(2.0, f"{_clean('o2sat')} < 92")])
_KIDNEY_SCORE = " + ".join([_pts(1.5, f"{_clean('map')} > 85"), _pts(2.0, f"{_clean('dbp')} > 90"),
                            _pts(3.0, f"{_clean('lactate')} > 2.5")])
_PNEUMONIA_SCORE = " + ".join([_pts(2.0, f"{_clean('temp')} > 38"), _pts(2.0, f"{_clean('resp')} > 22"),
                               _pts(2.0, f"{_clean('o2sat')} < 94"), _pts(1.5, f"{_clean('wbc')} > 11")])

SEPSIS_LABELS_SQL = f"""
WITH s AS (SELECT row_no, {_SEPSIS_SCORE} AS score FROM training_vitals)
SELECT row_no, score, CAST(score > (SELECT quantile_cont(score, 0.5) FROM s) AS INTEGER) AS label FROM s
"""

DISEASE_LABELS_SQL = f"""
WITH s AS (SELECT row_no, {_HEART_SCORE} AS heart_score, {_KIDNEY_SCORE} AS kidney_score,
                  {_PNEUMONIA_SCORE} AS pneumonia_score FROM training_vitals),
q AS (SELECT quantile_cont(heart_score, 0.70) AS h, quantile_cont(kidney_score, 0.80) AS k,
             quantile_cont(pneumonia_score, 0.75) AS p FROM s)
SELECT row_no, heart_score, CAST(heart_score > q.h AS INTEGER) AS heart_label,
       kidney_score, CAST(kidney_score > q.k AS INTEGER) AS kidney_label,
       pneumonia_score, CAST(pneumonia_score > q.p AS INTEGER) AS pneumonia_label
FROM s, q
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH l AS ({SEPSIS_LABELS_SQL}),
c AS (SELECT count(*) FILTER (WHERE t.sepsis_label = 1 AND l.label = 1) AS tp,
             count(*) FILTER (WHERE t.sepsis_label <> 1 AND l.label = 1) AS fp,
             count(*) FILTER (WHERE t.sepsis_label <> 1 AND l.label <> 1) AS tn,
             count(*) FILTER (WHERE t.sepsis_label = 1 AND l.label <> 1) AS fn
      FROM training_vitals t JOIN l USING (row_no))
SELECT tp, fp, tn, fn, round(100.0 * (tp + tn) / (tp + fp + tn + fn), 1) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE round(100.0 * tp / (tp + fp), 1) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE round(100.0 * tp / (tp + fn), 1) END AS recall,
       CASE WHEN tp + fp + fn = 0 THEN 0.0 ELSE round(200.0 * tp / (2 * tp + fp + fn), 1) END AS f1
FROM c
"""

_VITAL_NAMES = ("hr", "o2sat", "temp", "sbp", "map", "dbp", "resp", "wbc", "lactate")

FORWARD_FILL_SQL = "SELECT row_no, source_file, " + ", ".join(
    f"last_value({_clean(v)} IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    f" AS {v}" for v in _VITAL_NAMES
) + " FROM training_vitals"

IMPUTE_VITALS_SQL = f"""
WITH f AS ({FORWARD_FILL_SQL}),
m AS (SELECT {", ".join(f"avg({v}) AS m_{v}" for v in _VITAL_NAMES)} FROM f)
SELECT row_no, {", ".join(f"coalesce({v}, m_{v}, 0.0) AS {v}" for v in _VITAL_NAMES)} FROM f, m
"""

STANDARD_SCALE_SQL = f"""
WITH i AS ({IMPUTE_VITALS_SQL}),
s AS (SELECT {", ".join(f"avg({v}) AS m_{v}, stddev_pop({v}) AS s_{v}" for v in _VITAL_NAMES)} FROM i)
SELECT row_no, {", ".join(
    f"({v} - m_{v}) / CASE WHEN s_{v} = 0 OR s_{v} IS NULL THEN 1.0 ELSE s_{v} END AS {v}" for v in _VITAL_NAMES)}
FROM i, s
"""

ALIGN_FEATURES_SQL = "SELECT row_no, " + ", ".join(_VITAL_NAMES) + ", source_file, sepsis_label FROM training_vitals"

_LONG_VITALS = "UNPIVOT (SELECT {keys}, {values} FROM {table}) ON hr, o2sat, temp, sbp, map, dbp, resp, wbc, lactate INTO NAME vital VALUE value"
_VALUES = ", ".join(f"coalesce(CASE WHEN NOT isnan({v}) THEN {v} END, -1e300) AS {v}" for v in VITALS)

VITALS_DRIFT_SQL = f"""
WITH t AS (SELECT vital, value FROM ({_LONG_VITALS.format(keys="row_no", values=_VALUES, table="training_vitals")}) u WHERE value > -1e300),
v AS (SELECT day, vital, nullif(value, -1e300) AS value
      FROM ({_LONG_VITALS.format(keys="id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day", values=_VALUES, table="vital_logs")}) u),
r AS (SELECT vital, value, row_number() OVER (PARTITION BY vital ORDER BY value) AS upto, count(*) OVER (PARTITION BY vital) AS total FROM t),
c AS (SELECT vital, k, min(value) AS cut FROM r, (SELECT unnest(range(1, 10)) AS k) x WHERE upto * 10 >= total * k GROUP BY ALL),
q AS (SELECT vital, bin, count(*) / sum(count(*)) OVER (PARTITION BY vital) AS share
      FROM (SELECT vital, (SELECT count(*) FROM c WHERE c.vital = t.vital AND cut < value) AS bin FROM t) x GROUP BY vital, bin),
p AS (SELECT vital, day, bin, count(*) / sum(count(*)) OVER (PARTITION BY vital, day) AS share
      FROM (SELECT vital, day, (SELECT count(*) FROM c WHERE c.vital = v.vital AND cut < value) AS bin
            FROM v WHERE value IS NOT NULL) x GROUP BY vital, day, bin),
d AS (SELECT vital, day, count(value) AS n, count(*) - count(value) AS missing FROM v GROUP BY ALL),
s AS (SELECT d.*, greatest(coalesce(p.share, 0), 0.0001) AS p, greatest(coalesce(q.share, 0), 0.0001) AS q
      FROM d CROSS JOIN (SELECT unnest(range(0, 10)) AS bin) b LEFT JOIN p USING (vital, day, bin) LEFT JOIN q USING (vital, bin))
SELECT vital, day, n, missing, CASE WHEN n > 0 THEN sum((p - q) * ln(p / q)) END AS psi FROM s GROUP BY vital, day, n, missing
"""
