"""Queries train what they need, and all of it in one go."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardwatch.config import VITALS
from wardwatch.models import ensemble, training
from wardwatch.plans import model_jobs


@pytest.fixture
def tables(spark, tmp_path):
    """A training file made up for the test: high lactate means sepsis."""
    rows = spark.range(400).select(
        F.col("id").alias("row_no"), F.lit("made-up.psv").alias("source_file"),
        *[(F.col("id") * (k + 3) % 50).cast("double").alias(v) for k, v in enumerate(VITALS)],
    )
    rows.withColumn("sepsis_label", (F.col("lactate") > 25).cast("int")).write.parquet(str(tmp_path / "training_vitals.parquet"))
    return str(tmp_path)


def test_regression_is_trained_without_the_trees(spark, tables, monkeypatch):
    def unwanted(*args, **kwargs):
        raise AssertionError("trees are not part of the regression")

    monkeypatch.setattr(ensemble, "fit_forest", unwanted)
    monkeypatch.setattr(ensemble, "fit_boosted_models", unwanted)
    found = model_jobs.logistic_model(spark, tables).join(spark.read.parquet(f"{tables}/training_vitals.parquet"), "row_no").collect()
    assert len(found) == 80 and sum((r.probability > 0.5) == (r.sepsis_label == 1) for r in found) >= 72


@pytest.mark.parametrize("job", [model_jobs.assess_patients])
def test_assessments_train_all_models_together(spark, tables, monkeypatch, job):
    class Trained(Exception):
        pass

    def train(vitals, diseases, params):
        raise Trained(sorted(diseases))

    monkeypatch.setattr(training, "train_diseases", train)
    with pytest.raises(Trained) as trained:
        job(spark, tables)
    assert trained.value.args[0] == ["Heart Failure", "Kidney Failure", "Pneumonia", "Sepsis"]
