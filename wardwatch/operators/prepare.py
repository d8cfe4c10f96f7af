"""Input preparation: parsing and validation of requests, forward fill and imputation of vitals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.config import DEFAULT_WARD, VALID_RANGES, VITALS
from wardwatch.functions.parsing import normalize_number_text, number_kind, parse_number, plain_number, strip_ws
from wardwatch.operators import sequence

UID_MISSING = "patient_uid:missing"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; resent requests are exact copies.

    The de-duplication is an aggregate with a map-side partial step, so a
    request resent many times still costs one row per map task.
    """
    return requests.dropDuplicates(["id"])


def parse_assessments(requests: DataFrame) -> DataFrame:
    """Typed rows: trimmed uid, default ward, each vital as a double or null, and ``numeric_ok``."""
    vitals = [parse_number(F.col(v)).alias(v) for v in VITALS]
    out = requests.select(
        "id", "user_id", strip_ws(F.col("patient_uid")).alias("patient_uid"),
        F.coalesce(F.col("ward"), F.lit(DEFAULT_WARD)).alias("ward"), "ts", "received_at", *vitals,
    )
    ok = F.lit(True)
    for v in VITALS:
        ok = ok & F.col(v).isNotNull()
    return out.withColumn("numeric_ok", ok)


def with_normalized_vitals(requests: DataFrame, ranges: dict[str, tuple[float, float]] = VALID_RANGES) -> DataFrame:
    """Add ``_n_<vital>``: each vital's text trimmed and with ASCII digits, computed once per row."""
    return requests.select("*", *[normalize_number_text(F.col(v)).alias(f"_n_{v}") for v in ranges])


def vital_errors(ranges: dict[str, tuple[float, float]] = VALID_RANGES, normalized: bool = False) -> F.Column:
    """Array of ``field:kind`` for every failing vital, in field order.

    With ``normalized`` the frame must carry ``_n_<vital>`` columns from
    ``with_normalized_vitals``, so the text is cleaned once per field.
    """
    checks = []
    for v, (lo, hi) in ranges.items():
        text = F.col(f"_n_{v}") if normalized else F.col(v)
        kind = number_kind(text, normalized)
        value = parse_number(text, normalized)
        err = (
            F.when(plain_number(F.col(v)).between(lo, hi), F.lit(None).cast("string"))
            .when(kind == "missing", F.lit(f"{v}:missing"))
            .when(kind == "not_numeric", F.lit(f"{v}:not_numeric"))
            .when((value < lo) | (value > hi), F.lit(f"{v}:out_of_range"))
        )
        checks.append(err)
    return F.filter(F.array(*checks), lambda e: e.isNotNull())


def validate_vitals(requests: DataFrame) -> DataFrame:
    """Per distinct request: the list of vital errors and whether it is valid."""
    staged = with_normalized_vitals(distinct_requests(requests))
    return staged.select("id", "user_id", vital_errors(normalized=True).alias("errors")).withColumn(
        "valid", F.size("errors") == 0
    )


def validate_uid(requests: DataFrame) -> DataFrame:
    """Per distinct request: the trimmed uid, whether it is present and whether it is plain ASCII."""
    uid = strip_ws(F.col("patient_uid"))
    return distinct_requests(requests).select(
        "id", uid.alias("uid"),
        F.coalesce(uid != "", F.lit(False)).alias("present"),
        F.coalesce(uid.rlike("^[A-Za-z0-9-]+$"), F.lit(False)).alias("plain"),
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with their ``errors``, as ``with_errors`` gives them."""
    return with_errors(distinct_requests(requests))


def with_errors(requests: DataFrame) -> DataFrame:
    """Each request with its ``errors``: a missing uid (``UID_MISSING``) first, then those of the vitals."""
    uid = strip_ws(F.col("patient_uid"))
    errs = vital_errors(normalized=True)
    uid_err = F.when(F.coalesce(uid == "", F.lit(True)), F.array(F.lit(UID_MISSING))).otherwise(
        F.array().cast("array<string>")
    )
    normed = with_normalized_vitals(requests)
    return normed.withColumn("errors", F.concat(uid_err, errs)).drop(*[f"_n_{v}" for v in VALID_RANGES])


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined distinct requests; the quarantined ones carry their ``errors``.

    A request is valid when its trimmed uid is non-empty and every vital is
    present, numeric and in range.
    """
    checked = check_requests(requests)
    valid = checked.where(F.size("errors") == 0).drop("errors")
    quarantined = checked.where(F.size("errors") > 0)
    return valid, quarantined


def forward_fill(
    df: DataFrame, columns: Sequence[str] = VITALS, order: Sequence[str] = ("row_no",),
    partition_by: Sequence[str] = (), bucket=None,
) -> DataFrame:
    """Carry the last non-missing value (null or NaN is missing) forward in ``order``, within partitions."""
    return sequence.forward_fill(df, columns, order, partition_by, bucket=bucket)


def impute_vitals(
    df: DataFrame, columns: Sequence[str] = VITALS, order: Sequence[str] = ("row_no",),
    partition_by: Sequence[str] = (), means: dict[str, float] | DataFrame | None = None,
    final_zero: bool = True, bucket=None,
) -> DataFrame:
    """Forward fill, then the mean of the filled column, then 0 for columns with no value at all.

    ``means`` may be fitted constants (a dict or a one-row frame) so that
    streams and scoring use the training means instead of the batch's own.
    """
    filled = forward_fill(df, columns, order, partition_by, bucket=bucket)
    if means is None:
        means_df = filled.agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])
    elif isinstance(means, dict):
        spark = df.sparkSession
        means_df = spark.createDataFrame([tuple(float(means[c]) if means.get(c) is not None else None
                                                for c in columns)],
                                         ", ".join(f"_mean_{c} double" for c in columns))
    else:
        means_df = means.select(*[F.col(c).alias(f"_mean_{c}") for c in columns])
    # The means are one row, so the cross join is a broadcast of a single row.
    joined = filled.crossJoin(F.broadcast(means_df))
    tail = [F.lit(0.0)] if final_zero else []
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_mean_{c}"), *tail).alias(c) if c in columns else F.col(c)
          for c in filled.columns]
    )
