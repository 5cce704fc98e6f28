"""Bulk files read from CSV and ZIP archives agree with the landed tables."""

from __future__ import annotations

import csv
import io
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from grantlake.plans import nih_bulk
from grantlake.sources.bulk_files import scan_bulk_csv, scan_zipped_csv
from grantlake.sources.tables import read_table
from tests.frames import assert_same_rows


def _write_archives(rows: list[dict], folder, bad_every: int = 0) -> int:
    """Write one Latin-1 ZIP per batch file, lines in load order; with
    ``bad_every``, every n-th line of each file is written with a missing
    field (made-up corruption for the test).  Returns the bad line count."""
    headers = {name: head.upper() for name, head in nih_bulk.ARCHIVE_HEADERS.items()}
    by_file: dict[str, list[dict]] = {}
    for r in rows:
        by_file.setdefault(r["batch_file"], []).append(r)
    n_bad = 0
    for name, file_rows in by_file.items():
        file_rows.sort(key=lambda r: r["line_no"])
        buf = io.StringIO()
        out = csv.writer(buf, lineterminator="\r\n")
        out.writerow(list(headers.values()))
        for i, r in enumerate(file_rows, 1):
            values = ["" if r[c] is None else str(r[c]) for c in headers]
            if bad_every and i % bad_every == 0:
                values = values[:-1]
                n_bad += 1
            out.writerow(values)
        with zipfile.ZipFile(folder / f"{name}.zip", "w") as z:
            z.writestr(name, buf.getvalue().encode("latin-1", errors="replace"))
    return n_bad


def test_archives_round_trip(spark, sf_small, tmp_path):
    rows = pq.read_table(f"{sf_small}/nih_rows.parquet").to_pylist()
    for r in rows:
        if r["total_cost"] is not None:
            r["total_cost"] = repr(r["total_cost"])
    _write_archives(rows, tmp_path)
    clean, bad = nih_bulk.clean_nih_archives(spark, str(tmp_path / "*.zip"))
    assert bad.count() == 0
    expected = nih_bulk.clean_nih_batches(spark, sf_small)
    # CSV cannot tell '' from null, so the archives read both as null.
    expected = expected.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                                 for c, t in expected.dtypes])
    cols = [c for c in expected.columns if c != "line_no"]
    # Latin-1 cannot hold every character of the table; compare the rest.
    assert_same_rows(clean.select(cols).drop("project_title", "org_name", "org_city").collect(),
                     expected.select(cols).drop("project_title", "org_name", "org_city").collect())


def test_bad_lines_are_skipped_and_listed(spark, sf_small, tmp_path):
    rows = pq.read_table(f"{sf_small}/nih_rows.parquet").to_pylist()
    n_bad = _write_archives(rows, tmp_path, bad_every=97)
    raw, bad = nih_bulk.archive_rows(spark, str(tmp_path / "*.zip"))
    assert bad.count() == n_bad > 0
    assert raw.count() == len(rows) - n_bad
    assert bad.filter(F.col("reason").startswith("expected")).count() == n_bad


def test_csv_export_with_preamble(spark, sf_small, tmp_path):
    gates = read_table(spark, sf_small, "gates_rows")
    cols = gates.columns
    text = gates.select(F.to_csv(F.struct(*[F.col(c).cast("string") for c in cols])).alias("value"))
    header = spark.createDataFrame([(",".join(cols),)], "value string")
    # A made-up preamble line above the header, as some exports carry.
    preamble = spark.createDataFrame([("Committed grants export, generated for the test",)], "value string")
    folder = str(tmp_path / "gates")
    preamble.unionByName(header).unionByName(text).coalesce(1).write.text(folder)
    back = scan_bulk_csv(spark, folder, cols, preamble=["Committed grants export, generated for the test"])
    casted = back.select(*[F.col(c).cast(t) if t != "string" else F.col(c)
                           for c, t in gates.dtypes])
    # CSV cannot tell '' from null.
    expected = gates.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                              for c, t in gates.dtypes])
    assert_same_rows(casted.collect(), expected.collect())


def test_rows_that_begin_like_the_header_stay(spark, tmp_path):
    # Made-up export: the second data row starts with a column's name, the third with the preamble's first word.
    (tmp_path / "export.csv").write_text("Export, made\nId,Name\n1,a\nId,b\nExport,c\n,\n")
    rows = scan_bulk_csv(spark, str(tmp_path / "export.csv"), ["key", "label"], header=["Id", "Name"],
                         preamble=["Export, made"])
    assert sorted((r["key"] or "", r["label"] or "") for r in rows.collect()) == \
        [("", ""), ("1", "a"), ("Export", "c"), ("Id", "b")]


def test_one_fault_costs_one_line(spark, tmp_path):
    # Made-up damage: quotes that never close, a byte outside the encoding, a short line.
    lines = [f'{i},"name, {i}",x{i}' for i in range(5_000)]
    lines[100] = '100,"never closed,x'
    lines[200] = "200,short"
    lines[300] = '300,x,"open at the end'
    lines[400] = '400,"two\r\nlines",x400'
    lines[500] = f'500,"{"long " * 40_000}",x500'
    data = "\r\n".join(["id,name,note", *lines]).encode() + b"\r\n5000,\xff,x\r\n"
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("a.csv", data)
    good, bad = scan_zipped_csv(spark, str(tmp_path / "*.zip"), ["id", "name"], encoding="utf-8")
    names = {int(r["id"]): r["name"] for r in good.collect()}
    assert set(range(5_001)) - set(names) == {100, 200, 300, 5_000}
    assert names[99] == "name, 99" and names[101] == "name, 101" and names[400] == "two\r\nlines"
    assert len(names[500]) == 200_000
    assert sorted(r["line_no"] for r in bad.collect()) == [101, 201, 301, 5_001]


def _xlsx(rows: list[list], sheet: str = "General Report") -> bytes:
    """A minimal workbook: shared strings for text, numbers as values; one
    cell per row is left out to check placement by reference."""
    from xml.sax.saxutils import escape

    def ref(ci: int, ri: int) -> str:
        name = ""
        ci += 1
        while ci:
            ci, rem = divmod(ci - 1, 26)
            name = chr(65 + rem) + name
        return f"{name}{ri}"

    shared: list[str] = []
    index: dict[str, int] = {}
    xml_rows = []
    for ri, row in enumerate(rows, 1):
        cells = []
        for ci, v in enumerate(row):
            if v is None:
                continue
            if isinstance(v, str):
                if v not in index:
                    index[v] = len(shared)
                    shared.append(v)
                cells.append(f'<c r="{ref(ci, ri)}" t="s"><v>{index[v]}</v></c>')
            else:
                cells.append(f'<c r="{ref(ci, ri)}"><v>{v!r}</v></c>')
        xml_rows.append(f'<row r="{ri}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Notes" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="{sheet}" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                               f'<is><t>notes</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
                   + "</sst>")
    return buf.getvalue()


def test_workbook_sheet_round_trip(spark, sf_small, tmp_path):
    import datetime as dt
    from grantlake.sources.bulk_files import excel_serial_date, scan_workbooks

    giving = pq.read_table(f"{sf_small}/giving_rows.parquet").to_pylist()
    wellcome = [r for r in giving if r["dataset"] == "wellcome"]
    header = ["Identifier", "Recipient Org:Name", "Amount Awarded", "Award Date"]
    epoch = dt.date(1899, 12, 30)
    rows = [header] + [[r["identifier"], r["recipient_org_name"], r["amount_awarded"],
                        (r["award_date"] - epoch).days if r["award_date"] else None] for r in wellcome]
    half = len(rows) // 2
    (tmp_path / "a.xlsx").write_bytes(_xlsx(rows[:half]))
    (tmp_path / "b.xlsx").write_bytes(_xlsx([header] + rows[half:]))
    (tmp_path / "broken.xlsx").write_bytes(b"not a workbook")  # made-up damaged file
    got, bad = scan_workbooks(spark, str(tmp_path / "*.xlsx"), "General Report",
                              ["identifier", "recipient org:name", "amount awarded", "award date"])
    assert bad.count() == 1
    typed = got.select("identifier", F.col("`recipient org:name`"), F.col("`amount awarded`").cast("double"),
                       excel_serial_date(F.col("`award date`")))
    expected = [(r["identifier"], r["recipient_org_name"], r["amount_awarded"], r["award_date"]) for r in wellcome]
    assert_same_rows(typed.collect(), expected)
