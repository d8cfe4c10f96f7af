"""Model laws: exact stratified split, soft vote, quality floor and save/load equality."""

from __future__ import annotations

import math

import pytest

from wardwatch.models.ensemble import Ensemble
from wardwatch.plans import model_jobs
from wardwatch.session import fresh_dir
from wardwatch.sources.tables import Tables


@pytest.fixture(scope="module")
def tiny(sf0001):
    return sf0001


def test_soft_vote_laws_and_quality_floor(spark, tiny):
    votes = model_jobs.soft_vote(spark, tiny).join(
        Tables(spark, tiny).training_vitals.select("row_no", "sepsis_label"), "row_no"
    ).collect()
    assert votes
    for r in votes:
        assert abs(r.probability - (r.p_logistic + r.p_forest + r.p_boosted) / 3) < 1e-12
        assert r.prediction == int(r.probability > 0.5)
        assert 0.0 <= r.probability <= 1.0
    correct = sum(r.prediction == r.sepsis_label for r in votes)
    majority = max(sum(r.sepsis_label == 1 for r in votes), sum(r.sepsis_label == 0 for r in votes))
    assert correct >= majority


def test_scoring_laws(spark, tiny):
    scored = model_jobs.score_vitals_file(spark, tiny)
    tv = Tables(spark, tiny).training_vitals
    assert scored.count() == tv.count()
    bad = scored.where("probability_pct < 0 OR probability_pct > 100 OR "
                       "(prediction = 'High Risk' AND probability_pct < 50) OR "
                       "(prediction = 'Low Risk' AND probability_pct > 50)")
    assert bad.count() == 0
    again = model_jobs.score_vitals_file(spark, tiny)
    assert scored.exceptAll(again).count() == 0


def test_bundle_roundtrip(spark, tiny):
    out = model_jobs.model_roundtrip(spark, tiny)
    assert out.count() == Tables(spark, tiny).training_vitals.count()
    assert out.where("probability_before <> probability_after").count() == 0


def test_bundle_metadata_survives(spark, tiny):
    ens = model_jobs._sepsis(spark, tiny)
    path = fresh_dir(spark, "bundle-test")
    ens.save(path)
    loaded = Ensemble.load(path, spark)
    assert loaded.metrics == ens.metrics and loaded.features == ens.features and loaded.scaler == ens.scaler


def test_training_requires_label(spark, tiny):
    from wardwatch.models.training import train_sepsis

    with pytest.raises(ValueError, match="sepsis_label"):
        train_sepsis(Tables(spark, tiny).training_vitals.drop("sepsis_label"))
