"""Training and scoring jobs for the sepsis model and the per-disease models."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.config import DISEASES, VITALS
from wardwatch.functions.rules import risk_level
from wardwatch.functions.times import utc_date
from wardwatch.models.ensemble import Ensemble, EnsembleParams, fit_ensembles
from wardwatch.models.labels import disease_labels
from wardwatch.operators.prepare import impute_vitals
from wardwatch.session import shared_dir

# Disease display name and its label column in the labelled training frame.
DISEASE_LABELS = (
    ("Sepsis", "sepsis_label"),
    ("Heart Failure", "heart_label"),
    ("Kidney Failure", "kidney_label"),
    ("Pneumonia", "pneumonia_label"),
)

_CACHE: dict[str, Ensemble] = {}

# Bumped whenever training changes, so bundles saved by older code are not reused.
MODEL_FORMAT = 3


class ModelStore:
    """Model bundles under one shared folder; a bundle is trained only when none is saved."""

    def __init__(self, root: str):
        self.root = root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, spark: SparkSession, name: str) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name) + "/meta/_SUCCESS")
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def get_or_train(self, spark: SparkSession, names: Sequence[str], trainer: Callable[[list[str]], list[Ensemble]]) -> list[Ensemble]:
        """The named models; ``trainer`` gets the names of all that are not saved yet."""
        new = [n for n in names if self.path(n) not in _CACHE and not self.exists(spark, n)]
        for name, ens in zip(new, trainer(new) if new else []):
            ens.save(self.path(name))
            _CACHE[self.path(name)] = ens
        for key in map(self.path, names):
            if key not in _CACHE:
                _CACHE[key] = Ensemble.load(key, spark)
        return [_CACHE[self.path(n)] for n in names]


def default_store(spark: SparkSession, source: str, params: EnsembleParams) -> ModelStore:
    """The store for models trained on ``source`` with ``params``, under the shared folder.

    Its name covers the path, size and modification time of each file, so a replaced training file gets new models.
    """
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    files = spark.read.format("binaryFile").load(source).agg(F.count("*"), F.sum(file)).first()
    digest = hashlib.sha1(f"{files[0]} {files[1]}|{params}|{MODEL_FORMAT}".encode()).hexdigest()[:16]
    return ModelStore(shared_dir(spark, "wardwatch-models", digest))


def require_label(df: DataFrame, label: str) -> None:
    if label not in df.columns:
        raise ValueError(f"training data has no {label} column; cannot train")


def impute_training(vitals: DataFrame, final_zero: bool = True) -> DataFrame:
    """Forward fill down the whole file in row order, then the filled column means, then 0."""
    return impute_vitals(vitals, VITALS, order=("row_no",), final_zero=final_zero)


def train_sepsis(vitals: DataFrame, params: EnsembleParams = EnsembleParams()) -> Ensemble:
    return train_diseases(vitals, ["Sepsis"], params)[0]


def labelled_diseases(vitals: DataFrame) -> DataFrame:
    """Training rows with all four labels; disease labels come from the raw, unfilled vitals."""
    labels = disease_labels(vitals)
    return vitals.join(labels.select("row_no", "heart_label", "kidney_label", "pneumonia_label"), "row_no")


def train_diseases(vitals: DataFrame, diseases: Sequence[str], params: EnsembleParams = EnsembleParams()) -> list[Ensemble]:
    """One ensemble per disease, all trained at the same time."""
    shared_dir(vitals.sparkSession)
    training = []
    if "Sepsis" in diseases:
        require_label(vitals, "sepsis_label")
    if set(diseases) - {"Sepsis"}:
        labelled = impute_training(labelled_diseases(vitals), final_zero=False).checkpoint()
    for disease in diseases:
        training.append((impute_training(vitals) if disease == "Sepsis" else labelled, dict(DISEASE_LABELS)[disease]))
    return [ens for ens, _ in fit_ensembles(training, VITALS, params)]


def sepsis_model(spark: SparkSession, training: DataFrame, source: str, params: EnsembleParams) -> Ensemble:
    store = default_store(spark, source, params)
    return store.get_or_train(spark, ["sepsis"], lambda _: [train_sepsis(training, params)])[0]


def disease_models(spark: SparkSession, training: DataFrame, source: str, params: EnsembleParams) -> dict[str, Ensemble]:
    """The models of all diseases; those not saved yet are trained together."""
    names = {disease.lower().replace(" ", "_"): disease for disease, _ in DISEASE_LABELS}
    models = default_store(spark, source, params).get_or_train(
        spark, list(names), lambda new: train_diseases(training, [names[n] for n in new], params)
    )
    return dict(zip(names.values(), models))


def score_file(ens: Ensemble, vitals: DataFrame) -> DataFrame:
    """Score every row of a vitals file; inputs pass through unchanged.

    Features are imputed with the file's own forward fill and means, then the
    ensemble gives ``probability_pct`` (2 decimals) and ``prediction``.
    """
    filled = impute_training(vitals.select("row_no", *VITALS)).select(
        "row_no", *[F.col(v).alias(f"_f_{v}") for v in VITALS]
    )
    feats = filled.select("row_no", *[F.col(f"_f_{v}").alias(v) for v in VITALS])
    probs = ens.probabilities(feats).select("row_no", "probability")
    out = vitals.join(probs, "row_no", "left")
    return out.select(
        *vitals.columns,
        F.round(F.col("probability") * 100.0, 2).alias("probability_pct"),
        F.when(F.col("probability") > 0.5, "High Risk").otherwise("Low Risk").alias("prediction"),
    )


def score_stored_vitals(vitals: DataFrame, models: dict[str, Ensemble]) -> DataFrame:
    """Four disease risks per stored vitals row, with band and the model's hold-out accuracy.

    Missing vitals take the patient's last earlier value in ``(ts, id)``
    order, then the table's filled column mean, then 0. The imputed features
    are scored by each disease model in turn.
    """
    base = vitals.select("id", "patient_id", "user_id", "ts", *VITALS)
    imputed = impute_vitals(base, VITALS, order=("ts", "id"), partition_by=("user_id", "patient_id"),
                            bucket=utc_date("ts")).withColumn("row_no", F.col("id"))
    # Score all models in one pass over the imputed rows, then stack the four risks.
    scored = imputed
    names = []
    for i, (disease, ens) in enumerate(models.items()):
        scored = ens.probabilities(scored).withColumnRenamed("probability", f"_p{i}").drop(
            "p_logistic", "p_forest", "p_boosted"
        )
        names.append((disease, f"_p{i}", float(ens.metrics["accuracy"])))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(d).alias("disease_type"), (F.col(c) * 100.0).alias("pct"), F.lit(a).alias("acc"))
        for d, c, a in names
    ])).alias("_s")
    out = scored.select("id", "patient_id", "user_id", stacked)
    return out.select(
        "id", "patient_id", "user_id", F.col("_s.disease_type").alias("disease_type"),
        F.round("_s.pct", 1).alias("risk"), risk_level("_s.pct").alias("risk_level"),
        F.col("_s.acc").alias("model_accuracy"),
    )


def replace_risks(risks: DataFrame, scores: DataFrame) -> DataFrame:
    """The risk log with the four risks of each reading in ``scores`` (as ``score_stored_vitals`` gives them) in place of its own."""
    new = scores.groupBy("id").agg(*(F.max(F.when(F.col("disease_type") == name, F.col("risk"))).alias(f"new_{c}") for name, c in DISEASES))
    rows = risks.join(new.withColumn("scored", F.lit(True)), "id", "left")
    chosen = {c: F.when(F.col("scored"), F.col(f"new_{c}")).otherwise(F.col(c)) for _, c in DISEASES}
    return rows.withColumns(chosen).select(risks.columns)
