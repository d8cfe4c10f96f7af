"""Treatment plans and smart alerts as flat rows, for export to text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_list(items: Column | str) -> Column:
    """A list of texts as a JSON array with one space after each comma; null lists stay null."""
    def quoted(item: Column) -> Column:
        alone = F.to_json(F.array(item))
        return F.substring(alone, F.lit(2), F.length(alone) - 2)

    return F.concat(F.lit("["), F.array_join(F.transform(items, quoted), ", "), F.lit("]"))


def flat_care_logs(plans: DataFrame, smart: DataFrame) -> DataFrame:
    """One row per treatment plan (``log`` is treatment) and smart alert (smart_alert), with its list as text in ``items``.

    Recommendations are free text, so they become a JSON array. Channels are plain names, joined by a comma and a space.
    """
    shared = ("patient_id", "user_id", "risk_score")
    treatments = plans.select(
        F.lit("treatment").alias("log"), "reading_id", F.lit("Sepsis").alias("disease_type"), *shared,
        F.col("risk_level").alias("level"), json_list("recommendations").alias("items"), "ts",
    )
    return treatments.unionByName(smart.select(
        F.lit("smart_alert").alias("log"), "reading_id", "disease_type", *shared,
        F.col("alert_level").alias("level"), F.array_join("channels", ", ").alias("items"), "ts",
    ))
