"""How far stored vitals have drifted from the data that the models were trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.config import VITALS
from wardwatch.functions.times import utc_date
from wardwatch.operators.sequence import running_sum

BINS = 10
#: The least share of a bin, so that an empty one does not make the index infinite.
LEAST_SHARE = 0.0001


def _long(vitals: DataFrame, columns: Sequence[str], *keys: str | Column) -> DataFrame:
    """One row per vital; missing values are null."""
    value = lambda c: F.when(~F.isnan(c), F.col(c))
    return vitals.select(*keys, F.inline(F.array(*[F.struct(F.lit(c).alias("vital"), value(c).alias("value")) for c in columns])))


def _bin_counts() -> list[Column]:
    """Rows in each bin; a value's bin is the number of cut points below it, equal ones each counting."""
    place = sum(((F.col("cuts")[i] < F.col("value")).cast("int") for i in range(1, BINS - 1)), (F.col("cuts")[0] < F.col("value")).cast("int"))
    return [F.count_if(place == i).alias(f"b{i}") for i in range(BINS)]


def reference_bins(training: DataFrame, columns: Sequence[str] = VITALS) -> DataFrame:
    """Per vital: its ``cuts`` between tenths of the training values, and the ``shares`` of these in each bin.

    Cut point k is the smallest value with at least k tenths of all values at or below it. Equal values are counted first
    and the counts added up block by block, so the cut points are exact and no task holds all values of a vital.
    """
    counts = _long(training, columns).where("value IS NOT NULL").groupBy("vital", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("vital").agg(F.sum("n").alias("total"))
    upto = running_sum(counts, ["vital"], ["value"], "n", F.floor("value"), out="upto").join(F.broadcast(totals), "vital")
    cut = lambda k: F.min(F.when(F.col("upto") * BINS >= F.col("total") * k, F.col("value")))
    cuts = upto.groupBy("vital").agg(F.array(*[cut(k) for k in range(1, BINS)]).alias("cuts"))
    binned = _long(training, columns).where("value IS NOT NULL").join(F.broadcast(cuts), "vital").groupBy("vital", "cuts").agg(*_bin_counts())
    total = sum((F.col(f"b{i}") for i in range(1, BINS)), F.col("b0"))
    return binned.select("vital", "cuts", F.array(*[F.col(f"b{i}") / total for i in range(BINS)]).alias("shares"))


def vitals_drift(vitals: DataFrame, training: DataFrame, columns: Sequence[str] = VITALS) -> DataFrame:
    """The population stability index of every vital on every UTC day, with its values present and missing.

    The index compares the shares of ten bins, which hold about a tenth of the training values each; 0 means no drift. It
    is null when either side has no values.
    """
    # One row per vital.
    bins = F.broadcast(reference_bins(training, columns))
    days = _long(vitals, columns, utc_date("ts").alias("day")).join(bins, "vital", "left").groupBy("vital", "day", "shares").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"), *_bin_counts()
    )
    part = lambda share: F.greatest(share, F.lit(LEAST_SHARE))
    pairs = [(part(F.col(f"b{i}") / F.col("n")), part(F.col("shares")[i])) for i in range(BINS)]
    terms = [(p - q) * F.log(p / q) for p, q in pairs]
    index = F.when((F.col("n") > 0) & F.col("shares").isNotNull(), sum(terms[1:], terms[0]))
    return days.select("vital", "day", "n", "missing", index.alias("psi"))
