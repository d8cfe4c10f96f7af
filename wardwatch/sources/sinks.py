"""Writers: idempotent appends, snapshots and partitioned exports.

Nothing here overwrites a folder that is being read: appends add only rows
whose key is not stored yet, and snapshots go to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.times import utc_date

#: A quote inside a text is written twice, as spreadsheets do.
CSV_FORMAT = {
    "header": True, "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether data files lie at ``path``; a partitioned write without rows leaves a folder that has none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().startswith("part-"):
            return True
    return False


def append_new(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (),
               stored_filter=None) -> DataFrame:
    """Append the rows whose key is not stored at ``path`` yet; return the rows that were added.

    Reruns on the same input add nothing. ``stored_filter`` narrows the
    stored rows compared against (for example to the partitions the new rows
    can fall in), so the check need not read the whole table. The new rows are materialised
    before the write so that the anti join never reads a folder while it is
    being appended to.
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        if stored_filter is not None:
            stored = stored.where(stored_filter)
        stored = stored.select(*keys).distinct()
        fresh = df.join(stored, list(keys), "left_anti")
    fresh = fresh.checkpoint()
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return fresh


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a new snapshot folder; fails instead of replacing an existing one."""
    df.write.mode("errorifexists").parquet(path)


def next_version(spark: SparkSession, folder: str) -> str:
    """The path of the version (v1, v2, ...) after those stored under ``folder``."""
    version = 1
    while path_exists(spark, f"{folder}/v{version}"):
        version += 1
    return f"{folder}/v{version}"


def write_next_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version (v1, v2, ...) under ``folder`` and return the stored rows."""
    path = next_version(df.sparkSession, folder)
    write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_next_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV files with headers, as the next version under ``folder``, and return the rows read back.

    Quotes, backslashes, outer spaces and microseconds survive. Texts must not hold line breaks, so that Spark can split
    the files when it reads them.
    """
    path = next_version(df.sparkSession, folder)
    df.write.options(**CSV_FORMAT).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_FORMAT).csv(path)


def export(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path`` in Parquet, CSV or JSON, replacing what was there."""
    if fmt not in ("parquet", "csv", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def with_log_date(df: DataFrame, ts: str = "ts", name: str = "log_date") -> DataFrame:
    return df.withColumn(name, utc_date(ts))
