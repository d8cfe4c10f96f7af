"""File readers and exports on small files the tests write themselves."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from wardwatch.config import VITALS
from wardwatch.sources.vitals_files import read_vitals_csv, read_workbooks


def test_csv_header_by_name_and_odd_cells(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Columns in another order than the features, with empty, nan and junk cells.
    header = "sepsis_label,lactate,wbc,resp,dbp,map,sbp,temp,o2sat,hr"
    lines = [header, "1,2.5,11,20,80,85,120,37.5,97,88", "0,,nan,n/a,80,85,120,37,97,1e2"]
    with open(os.path.join(folder, "upload_a.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r.line_no: r for r in read_vitals_csv(spark, folder).collect()}
    assert rows[1].source_file == "upload_a.csv" and rows[1].hr == 88.0 and rows[1].lactate == 2.5
    assert rows[1].sepsis_label == 1
    assert rows[2].lactate is None and rows[2].wbc is None and rows[2].resp is None and rows[2].hr == 100.0


def _write_uploads(folder: str, n: int) -> dict[tuple[str, int], tuple]:
    """Two uploads with other column orders and cells, and what their rows hold."""
    want = {}
    for name, header in (("a b+c.csv", ["hr", "Note", "sepsis_label", "temp"]), ("late.csv", ["temp", "hr", "sepsis_label"])):
        lines = ["\ufeff" + ",".join(header)] if name == "late.csv" else [",".join(header)]
        for i in range(1, n + 1):
            cells = {"hr": str(i), "Note": f'"x, ""{i}"""', "temp": "" if i % 7 == 0 else f'"{i}.5"', "sepsis_label": str(i % 2)}
            lines += [",".join(cells[h] for h in header)] + [""] * (i % 50 == 0)
            want[name, i] = (float(i), None if i % 7 == 0 else i + 0.5, i % 2, None)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(("\r\n" if name == "late.csv" else "\n").join(lines))
    return want


def test_csv_split_into_blocks_equals_whole_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    want = _write_uploads(folder, 700)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    for size in (before, "1000"):
        spark.conf.set(setting, size)
        try:
            read = read_vitals_csv(spark, folder)
            blocks = spark.read.text(folder).select("_metadata.file_block_start").distinct().count()
            got = {(r.source_file, r.line_no): (r.hr, r.temp, r.sepsis_label, r.lactate) for r in read.collect()}
        finally:
            spark.conf.set(setting, before)
        assert got == want and read.count() == len(want)
        assert (blocks > 10) == (size == "1000")


def test_csv_files_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for name, text in (("empty.csv", ""), ("header.csv", "hr,temp\n"), ("blank.csv", "\n \n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    assert read_vitals_csv(spark, folder).count() == 0


def _xlsx(rows) -> bytes:
    def cell(j, i, v):
        ref = f"{chr(65 + j)}{i}"
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    data = "".join(f'<row r="{i + 1}">' + "".join(cell(j, i + 1, v) for j, v in enumerate(r)) + "</row>"
                   for i, r in enumerate(rows))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="First" sheetId="1" r:id="rId2"/><sheet name="Other" sheetId="2" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{data}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1">'
                   '<c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_first_sheet(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-test-")
    header = [*VITALS, "sepsis_label"]
    rows = [header, [80, 97, 37, 120, 85, 80, 18, 10, 1.5, 0], [90, None, 38, 110, 90, 70, 22, 12, 2.5, 1]]
    with open(os.path.join(folder, "ward_upload.xlsx"), "wb") as f:
        f.write(_xlsx(rows))
    got = {r.row_no: r for r in read_workbooks(spark, folder).collect()}
    assert len(got) == 2 and got[1].path == "ward_upload.xlsx" and got[1].lactate == 1.5
    assert got[2].o2sat is None and got[2].sepsis_label == 1
