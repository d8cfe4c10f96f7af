"""Rule-based labels from vital-sign point scores.

Scores are sums of a few fixed weights, so they take few distinct values and
Spark's exact ``percentile`` (which keeps a value -> count map) stays small
at any row count. An approximate quantile could flip a whole score class,
because the comparison with the cut-off is strict and ties are heavy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pts(weight: float, cond: Column) -> Column:
    """``weight`` when the condition holds; a null or NaN vital adds 0."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(weight)).otherwise(F.lit(0.0))


def _v(name: str) -> Column:
    return F.when(~F.isnan(F.col(name)), F.col(name))


def sepsis_score() -> Column:
    return (
        _pts(2.0, _v("hr") > 90) + _pts(1.5, _v("temp") > 37.5) + _pts(2.0, _v("o2sat") < 95)
        + _pts(1.5, _v("resp") > 20) + _pts(3.0, _v("lactate") > 2) + _pts(1.0, _v("wbc") > 12)
    )


def heart_score() -> Column:
    return _pts(2.0, _v("hr") > 100) + _pts(1.5, _v("map") > 90) + _pts(2.0, _v("o2sat") < 92)


def kidney_score() -> Column:
    return _pts(1.5, _v("map") > 85) + _pts(2.0, _v("dbp") > 90) + _pts(3.0, _v("lactate") > 2.5)


def pneumonia_score() -> Column:
    return (
        _pts(2.0, _v("temp") > 38) + _pts(2.0, _v("resp") > 22) + _pts(2.0, _v("o2sat") < 94)
        + _pts(1.5, _v("wbc") > 11)
    )


# Disease label rules: score expression and the quantile its score must exceed.
DISEASE_RULES = {
    "heart": (heart_score, 0.70),
    "kidney": (kidney_score, 0.80),
    "pneumonia": (pneumonia_score, 0.75),
}


def sepsis_labels(vitals: DataFrame, key: str = "row_no") -> DataFrame:
    """Score and label: 1 when the score is strictly above the median of all scores."""
    scored = vitals.select(key, sepsis_score().alias("score"))
    cut = scored.agg(F.percentile("score", 0.5).alias("_cut"))
    return scored.crossJoin(F.broadcast(cut)).select(
        key, "score", (F.col("score") > F.col("_cut")).cast("int").alias("label")
    )


def disease_labels(vitals: DataFrame, key: str = "row_no") -> DataFrame:
    """Heart, kidney and pneumonia scores, each labelled 1 above its own quantile."""
    scored = vitals.select(key, *[fn().alias(f"{d}_score") for d, (fn, _) in DISEASE_RULES.items()])
    cuts = scored.agg(*[F.percentile(f"{d}_score", q).alias(f"_cut_{d}") for d, (_, q) in DISEASE_RULES.items()])
    out = scored.crossJoin(F.broadcast(cuts))
    cols = [key]
    for d in DISEASE_RULES:
        cols += [F.col(f"{d}_score"), (F.col(f"{d}_score") > F.col(f"_cut_{d}")).cast("int").alias(f"{d}_label")]
    return out.select(*cols)
