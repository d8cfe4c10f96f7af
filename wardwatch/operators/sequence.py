"""Ordered-sequence operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(keys).orderBy(order)`` sends every row of a key to
one task, and a window with no keys sends the whole table to one task. The
operators here split each key's sequence into ordered buckets (a day of
readings, a block of file rows), run the window inside each
``(keys, bucket)`` group, and then repair the first rows of every bucket from
a per-bucket summary. The summary has one row per ``(keys, bucket)``, so a
hot key costs as many summary rows as it has buckets, never a single task
holding all of its rows.

The summary is aggregated from the window's output, which is already
partitioned by ``(keys, bucket)``: the input is read and shuffled once, and
only the small summary moves again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B = "_seq_bucket"


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_micros(F.lit(0))
    return F.lit(0).cast(dtype)


def _encode_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Null-free stand-ins for possibly-null keys, so windows and joins use plain equality.

    A nullable key becomes two columns, the value with nulls replaced by a
    default and a null flag; together they keep null apart from the default.
    """
    fields = {f.name: f for f in df.schema.fields}
    cols, names = [], []
    for i, k in enumerate(keys):
        if fields[k].nullable:
            cols += [F.coalesce(F.col(k), _default_for(fields[k].dataType)).alias(f"_kv{i}"),
                     F.col(k).isNull().alias(f"_kn{i}")]
            names += [f"_kv{i}", f"_kn{i}"]
        else:
            names.append(k)
    return (df.select("*", *cols) if cols else df), names


def _drop_encoded(df: DataFrame, names: Sequence[str], keys: Sequence[str]) -> DataFrame:
    return df.drop(*[n for n in names if n not in keys])


def _whole_row(df: DataFrame) -> Column:
    """Every column of ``df`` as one struct.

    Summaries aggregate this struct so that the optimizer keeps the same
    columns in both uses of the windowed frame; the two uses then share one
    shuffle of the input instead of scanning it twice, and the aggregate
    runs on the window's sorted output with no shuffle of its own.
    """
    return F.struct(*[F.col(c) for c in df.columns])


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    bucket: Column | None = None,
    nan_as_missing: bool = True,
    exclusive: bool = False,
) -> DataFrame:
    """Replace each missing value with the nearest earlier non-missing one of the same partition.

    Values with no earlier non-missing value stay null. With no
    ``partition_by`` the whole table is one sequence. With ``exclusive`` every
    row gets the nearest non-missing value strictly before it, its own value
    ignored (the previous non-null value of each column). ``bucket`` must be
    monotone in ``order`` (by default: blocks of 2^15 values of the first order
    column, which suits dense row numbers and keeps all cores busy). Order keys are assumed unique.
    """
    order, columns = list(order), list(columns)
    if bucket is None:
        bucket = F.floor(F.col(order[0]) / F.lit(1 << 15))
    staged = df
    if nan_as_missing:
        staged = staged.select(
            *[
                F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
                if c in columns else F.col(c)
                for c in df.columns
            ]
        )
    staged, kcols = _encode_keys(staged.withColumn(_B, bucket), partition_by)
    spec = Window.partitionBy(*kcols, _B).orderBy(*order)
    upto = spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = spec.rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select(
        *staged.columns,
        *[F.last(F.col(c), ignorenulls=True).over(upto).alias(f"_inc_{c}") for c in columns],
        *([F.last(F.col(c), ignorenulls=True).over(before).alias(f"_exc_{c}") for c in columns] if exclusive else []),
        F.row_number().over(spec).alias("_ff_rn"),
    )
    summary = local.groupBy(*kcols, _B).agg(F.max_by(_whole_row(local), F.col("_ff_rn")).alias("_ff_r")).select(
        *kcols, _B, *[F.col(f"_ff_r._inc_{c}").alias(f"_last_{c}") for c in columns]
    )
    sw = Window.partitionBy(*kcols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *kcols, _B, *[F.last(f"_last_{c}", ignorenulls=True).over(sw).alias(f"_carry_{c}") for c in columns]
    )
    joined = local.join(carry, [*kcols, _B], "left")
    pick = "_exc_" if exclusive else "_inc_"
    return joined.select(
        *[F.coalesce(F.col(f"{pick}{c}"), F.col(f"_carry_{c}")).alias(c) if c in columns else F.col(c)
          for c in df.columns]
    )


def bucketed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    buckets: Sequence[Column],
    out: str = "rank",
) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order``, without one task per key.

    ``buckets`` are non-null expressions whose ascending order agrees with
    ``order`` (for example the priority, then the negated day of a descending
    time). Rows are numbered inside each ``(keys, buckets)`` group and shifted
    by the row count of the key's earlier buckets, taken from a per-bucket
    count table.
    """
    bnames = [f"_rb{i}" for i in range(len(buckets))]
    staged, kcols = _encode_keys(df.select("*", *[b.alias(n) for b, n in zip(buckets, bnames)]), keys)
    w = Window.partitionBy(*kcols, *bnames).orderBy(*order)
    local = staged.withColumn("_rb_rn", F.row_number().over(w))
    counts = local.groupBy(*kcols, *bnames).agg(F.max_by(_whole_row(local), F.col("_rb_rn")).alias("_rb_r")).select(
        *kcols, *bnames, F.col("_rb_r._rb_rn").alias("_rb_n")
    )
    cw = Window.partitionBy(*kcols).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*kcols, *bnames, F.coalesce(F.sum("_rb_n").over(cw), F.lit(0)).alias("_rb_off"))
    joined = local.join(offsets, [*kcols, *bnames], "left")
    res = joined.withColumn(out, (F.col("_rb_rn") + F.col("_rb_off")).cast("int")).drop("_rb_rn", "_rb_off", *bnames)
    return _drop_encoded(res, kcols, keys)


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key in ``order``, numbered in ``out``.

    ``row_number() <= k`` over a window lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most ``k`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column, out: str = "running"
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over each key's rows up to and including this row, in ``order``.

    Sums run inside each ``(keys, bucket)`` group and are shifted by the
    totals of the key's earlier buckets; ``bucket`` must be monotone in
    ``order``.
    """
    staged, kcols = _encode_keys(df.withColumn(_B, bucket), keys)
    spec = Window.partitionBy(*kcols, _B).orderBy(*order)
    local = staged.withColumn("_rs_local", F.sum(value).over(spec.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_rs_rn", F.row_number().over(spec))
    totals = local.groupBy(*kcols, _B).agg(F.max_by(_whole_row(local), F.col("_rs_rn")).alias("_rs_r")).select(
        *kcols, _B, F.col("_rs_r._rs_local").alias("_rs_total")
    )
    cw = Window.partitionBy(*kcols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*kcols, _B, F.coalesce(F.sum("_rs_total").over(cw), F.lit(0)).alias("_rs_off"))
    joined = local.join(offsets, [*kcols, _B], "left")
    res = joined.withColumn(out, F.col("_rs_local") + F.col("_rs_off")).drop("_rs_local", "_rs_rn", "_rs_off", _B)
    return _drop_encoded(res, kcols, keys)
