"""Readers for uploaded vitals files: headed text files and spreadsheet workbooks.

Both keep each row's position in its file and match columns by header name.
Text files are split, so one large file is read by many tasks; a workbook is
read by one task, as its format demands. Values are typed on the JVM side with
the same number parsing as assessment requests, so empty cells, ``nan`` and
junk become null.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.config import VITALS
from wardwatch.functions.parsing import parse_number, strip_ws
from wardwatch.session import fresh_dir
from wardwatch.sources.sinks import write_snapshot

FILE_COLUMNS = (*VITALS, "sepsis_label")
_RAW_SCHEMA = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in FILE_COLUMNS)


def _source_name(uri: Column) -> Column:
    """A file's source name: the value of a ``source_file=...`` folder if there is one, else the file name."""
    decoded = lambda c: F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)
    folder = F.regexp_extract(uri, "/source_file=([^/]*)/[^/]*$", 1)
    return F.when(folder != "", decoded(decoded(folder))).otherwise(decoded(F.substring_index(uri, "/", -1)))


def _cells(line: Column) -> Column:
    """The cells of a line of comma-separated text; quoted ones may hold commas and doubled quotes."""
    cells = F.when(line.contains('"'), F.split(line, ',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)).otherwise(F.split(line, ",", -1))
    return F.transform(cells, lambda c: F.when(
        F.trim(c).rlike('^".*"$'), F.replace(F.regexp_replace(F.trim(c), '^"|"$', ""), F.lit('""'), F.lit('"'))
    ).otherwise(c))


def _typed(raw: DataFrame, key: str) -> DataFrame:
    label = strip_ws(F.col("sepsis_label"))
    return raw.select(
        key, "line_no", *[parse_number(F.col(v)).alias(v) for v in VITALS],
        F.when(label.rlike(r"^[+-]?[0-9]+(\.0*)?$"), label.try_cast("double").cast("int")).alias("sepsis_label"),
    )


def read_vitals_csv(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Rows of every headed CSV file under ``folder``: ``source_file, line_no``, nine vitals, ``sepsis_label``.

    Files may differ in their columns and the order of these. Blank lines do not count. A cell must not span lines.

    Spark splits large files into blocks of lines. Their lines are stored once with block and order, so that later steps
    cannot see other blocks; a line's number is then its place in the block plus the lines of the file's earlier blocks.
    """
    lines = (
        spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(folder)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
        .where(F.length(strip_ws(F.regexp_replace("value", "^\ufeff", ""))) > 0)
        .withColumn("at", F.monotonically_increasing_id())
    )
    stored = fresh_dir(spark, "vitals-lines")
    write_snapshot(lines, stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    in_file = Window.partitionBy("path").orderBy("block")
    blocks = lines.groupBy("path", "block").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.min_by("value", "at").alias("top")
    ).select(
        "path", "block", "first",
        F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.first("top").over(in_file.rowsBetween(Window.unboundedPreceding, 0)).alias("header"),
    )
    names = F.transform(_cells(F.regexp_replace("header", "^\ufeff", "")), lambda c: F.lower(strip_ws(c)))
    blocks = blocks.select("path", "block", "first", "before", names.alias("names")).select(
        "*", *[F.array_position("names", c).cast("int").alias(f"_at_{c}") for c in FILE_COLUMNS]
    ).drop("names")
    # No key of this join has more rows than one block has lines.
    rows = lines.join(blocks, ["path", "block"]).withColumn("line_no", F.col("before") + F.col("at") - F.col("first"))
    rows = rows.where(F.col("line_no") > 0).withColumn("cells", _cells(F.col("value")))
    cell = lambda c: F.when(F.col(f"_at_{c}") > 0, F.get("cells", F.col(f"_at_{c}") - 1)).alias(c)
    return _typed(rows.select(_source_name(F.col("path")).alias("source_file"), "line_no", *map(cell, FILE_COLUMNS)), "source_file")


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(data: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet of an .xlsx workbook, row by row (empty cells as None)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        sheet = ElementTree.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            else:
                text = v.text
            cells[_col_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _workbook_rows(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = first_sheet_rows(bytes(content))
            if not rows:
                continue
            header = [str(h).strip().lower() if h is not None else "" for h in rows[0]]
            body = rows[1:]
            out = pd.DataFrame({"path": os.path.basename(path), "line_no": range(1, len(body) + 1)})
            for c in FILE_COLUMNS:
                if c in header:
                    i = header.index(c)
                    out[c] = [r[i] if i < len(r) else None for r in body]
                else:
                    out[c] = None
            yield out


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``folder``: ``path, row_no``, nine vitals, label."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
        .load(folder).select("path", "content")
    )
    raw = files.mapInPandas(_workbook_rows, _RAW_SCHEMA.replace("source_file", "path"))
    return _typed(raw, "path").withColumnRenamed("line_no", "row_no")
