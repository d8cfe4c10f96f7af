"""Saved models belong to the training file as it was."""

from __future__ import annotations

from wardwatch.models.ensemble import EnsembleParams
from wardwatch.models.training import default_store


def test_replaced_training_file_gets_a_new_store(spark, tmp_path):
    path = str(tmp_path / "vitals.parquet")
    spark.range(10).write.parquet(path)
    first = default_store(spark, path, EnsembleParams()).root
    assert default_store(spark, path, EnsembleParams()).root == first
    spark.range(20).write.mode("overwrite").parquet(path)
    assert default_store(spark, path, EnsembleParams()).root != first
