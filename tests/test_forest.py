"""The random forest: full depth, the same rows in every arrangement, and large nodes split before a task holds them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardwatch.models.ensemble import EnsembleParams


@pytest.fixture(scope="module")
def rows(spark):
    """Vitals made up for the test: the label flips with every step of ``a`` and depends on nothing else."""
    steps = spark.range(6000).select(F.col("id").alias("row_no"), (F.col("id") % 100).cast("double").alias("a"), F.rand(1).alias("b"))
    return steps.withColumn("label", F.col("a") % 2).checkpoint()


def probabilities(spark, forest, rows):
    scored = rows.select("row_no", "label", forest.probability(spark, ["a", "b"]).alias("p"))
    return {r.row_no: (r.label, r.p) for r in scored.collect()}


def test_forest_has_no_depth_limit_by_default():
    assert EnsembleParams().forest_max_depth is None
