"""Bulk export files: CSV exports, zipped yearly CSV files and workbooks.

``scan_bulk_csv`` reads plain CSV exports with Spark's CSV source, every
cell as text (postal codes keep their leading zeros), and drops the header and
the preamble lines some exports carry above it.

``scan_zipped_csv`` reads ZIP archives that hold one CSV file each (the
first member is read).  Archives do not split, so each is decoded by one
task inside ``mapInArrow``: the member is read in the archive's text
encoding, cut into records by the standard CSV reader (quoted fields may
span lines) and yielded in bounded Arrow batches.  A record whose field
count differs from the header is a bad line: it is kept aside with its
position and never reaches the good rows.  Reading goes on at the next line
of the file, so a quote that is never closed costs one line.  The decoded rows
are then repartitioned, so later stages do not inherit one task per archive.

``scan_workbooks`` reads one named sheet of XLSX workbooks the same way:
one task per workbook streams the sheet's rows (shared strings resolved,
cells placed by their column reference), the first row is the header.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The decoder runs inside Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per Arrow batch yielded while decoding one archive.
BATCH_ROWS = 10_000

_RECORD = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("bad", T.StringType()),
])


def _is_line(columns: Sequence[str], cells: Sequence[str]) -> Column:
    """The row holds exactly ``cells``; missing and empty cells are equal."""
    padded = [*cells, *[""] * len(columns)][:len(columns)]
    same = [F.coalesce(F.trim(F.col(f"`{c}`")), F.lit("")) == cell.strip() for c, cell in zip(columns, padded)]
    return reduce(and_, same)


def scan_bulk_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                  header: Sequence[str] | None = None, preamble: Sequence[str] = (),
                  encoding: str = "UTF-8") -> DataFrame:
    """Read CSV exports as text columns named ``columns`` (in file order).

    The header line (its cells are ``header``, by default the column names)
    and the lines given whole in ``preamble`` are dropped; a data row that
    only begins like one of them stays.  Multi-line quoted cells are read whole.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema)
               .option("header", "false").option("multiLine", "true").option("escape", '"')
               .option("encoding", encoding).option("mode", "PERMISSIVE")
               .csv(list(paths) if not isinstance(paths, str) else paths))
    for cells in [list(header or columns), *csv.reader(preamble)]:
        df = df.filter(~_is_line(columns, cells))
    return df


class _Lines:
    """Lines of a file, of which those after a record's first can be read again."""

    def __init__(self, source: Iterator[str]):
        self.source, self.ahead, self.taken = source, deque(), []

    def __iter__(self) -> _Lines:
        return self

    def __next__(self) -> str:
        self.taken.append(self.ahead.popleft() if self.ahead else next(self.source))
        return self.taken[-1]

    def keep_first(self) -> None:
        self.ahead.extendleft(reversed(self.taken[1:]))
        del self.taken[1:]


def _records(text: Iterator[str], delimiter: str) -> Iterator[tuple[list[str], str | None]]:
    """(fields, fault) of each record, the header first.

    A record over several lines must be quoted by the rules and as wide as the
    header.  Where it isn't, its first line is read by itself, and the next
    record starts on the line after it.
    """
    lines = _Lines(text)
    reader = csv.reader(lines, delimiter=delimiter, strict=True)
    width = None
    while True:
        lines.taken = []
        try:
            fields = next(reader)
        except StopIteration:
            return
        except csv.Error:
            fields = None
        if fields is None or len(lines.taken) > 1 and len(fields) != (width or len(fields)):
            lines.keep_first()
            fields = next(csv.reader([lines.taken[0].rstrip("\r\n") + "\n"], delimiter=delimiter))
        fault = None
        if width is None:
            width = len(fields)
        elif fields and len(fields) != width:
            fault = f"expected {width} fields, got {len(fields)}"
        if fields and len(lines.taken) == 1 and fields[-1].endswith("\n"):
            fault = "quote never closed"
        if any(_UNDECODED.search(line) for line in lines.taken):
            fields, fault = [_UNDECODED.sub("\ufffd", f) for f in fields], "not in the file's encoding"
        yield fields, fault


# Bytes that the encoding doesn't know are decoded to these characters.
_UNDECODED = re.compile("[\udc80-\udcff]")


def _decode(encoding: str, delimiter: str):
    def run(batches):
        csv.field_size_limit(sys.maxsize)
        rows: list[dict] = []
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                member, header, line_no = None, None, -1

                def row(fields: list[str] | None, fault: str | None) -> dict:
                    return {"path": path, "member": member, "line_no": line_no if member else None, "fields": fields,
                            "header": None if fault else header, "bad": fault}

                try:
                    # The member is decoded as a stream, so memory does not grow with the file.
                    with zipfile.ZipFile(io.BytesIO(content)) as archive:
                        first = archive.namelist()[0]
                        with archive.open(first) as raw:
                            member = first
                            text = io.TextIOWrapper(raw, encoding=encoding, errors="surrogateescape", newline="")
                            for line_no, (fields, fault) in enumerate(_records(text, delimiter)):
                                if header is None:
                                    header = [h.strip() for h in fields]
                                elif fields:
                                    rows.append(row(fields, fault))
                                if len(rows) >= BATCH_ROWS:
                                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_RECORD)
                                    rows = []
                except (zipfile.BadZipFile, IndexError, EOFError, zlib.error) as exc:
                    # The bytes themselves are damaged: nothing after this place can be unpacked.
                    line_no += 1
                    rows.append(row(None, f"unreadable {'from here on' if member else 'archive'}: {type(exc).__name__}"))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_RECORD)
    return run


_ARROW_RECORD = pa.schema([
    ("path", pa.string()), ("member", pa.string()), ("line_no", pa.int64()),
    ("fields", pa.list_(pa.string())), ("header", pa.list_(pa.string())), ("bad", pa.string()),
])


def scan_zipped_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                    encoding: str = "ISO-8859-1", delimiter: str = ",",
                    partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, bad_lines) from the first CSV member of each ZIP archive.

    ``rows`` has text columns ``columns`` (matched to the header without
    regard to case; a column the file lacks is null) plus ``member`` (the
    file name inside the archive) and ``line_no`` (the record's 1-based
    position after the header).  ``bad_lines`` lists (path, member,
    line_no, reason) of records that could not be read.
    """
    files = spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths)
    decoded = files.select("path", "content").mapInArrow(_decode(encoding, delimiter), _RECORD)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    decoded = decoded.repartition(partitions)
    good = decoded.filter(F.col("bad").isNull())
    lowered = F.transform("header", lambda h: F.lower(h))
    picked = [F.get(F.col("fields"), F.array_position(lowered, c.lower()).cast("int") - 1).alias(c)
              for c in columns]
    rows = good.select(*picked, "member", "line_no")
    bad = decoded.filter(F.col("bad").isNotNull()).select("path", "member", "line_no", F.col("bad").alias("reason"))
    return rows, bad


# Spreadsheet workbooks ------------------------------------------------------

_SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_ARROW_SHEET_ROW = pa.schema([("path", pa.string()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string())),
                              ("header", pa.list_(pa.string())), ("bad", pa.string())])
_SHEET_ROW = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("bad", T.StringType()),
])


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _sheet_rows(content: bytes, sheet: str):
    """Yield (row_no, cells) of the named sheet, cells as text in column order."""
    import xml.etree.ElementTree as ET

    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ET.fromstring(book.read("xl/workbook.xml"))
        rel_id = None
        for s in workbook.iter(f"{_SHEET_NS}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{_REL_NS}id")
        if rel_id is None:
            raise KeyError(f"no sheet named {sheet!r}")
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL_NS}Relationship") if r.get("Id") == rel_id)
        member = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{_SHEET_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_SHEET_NS}t")))
        with book.open(member) as stream:
            for _, row in ET.iterparse(stream):
                if row.tag != f"{_SHEET_NS}row":
                    continue
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(row.iter(f"{_SHEET_NS}c")):
                    col = _column_index(c.get("r")) if c.get("r") else pos
                    kind = c.get("t")
                    v = c.find(f"{_SHEET_NS}v")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{_SHEET_NS}t"))
                    elif v is None:
                        text = None
                    elif kind == "s":
                        text = shared[int(v.text)]
                    elif kind == "b":
                        text = "true" if v.text == "1" else "false"
                    else:
                        text = v.text
                    cells[col] = text
                width = max(cells) + 1 if cells else 0
                yield int(row.get("r") or 0), [cells.get(i) for i in range(width)]
                row.clear()


def _decode_workbooks(sheet: str):
    def run(batches):
        rows: list[dict] = []
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    header = None
                    for row_no, cells in _sheet_rows(content, sheet):
                        if header is None:
                            header = [(c or "").strip().lower() for c in cells]
                            continue
                        rows.append({"path": path, "row_no": row_no, "cells": cells, "header": header,
                                     "bad": None})
                        if len(rows) >= BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SHEET_ROW)
                            rows = []
                except (zipfile.BadZipFile, KeyError, StopIteration, ValueError) as exc:
                    rows.append({"path": path, "row_no": None, "cells": None, "header": None,
                                 "bad": f"unreadable workbook: {type(exc).__name__}: {exc}"})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SHEET_ROW)
    return run


def scan_workbooks(spark: SparkSession, paths: str | Sequence[str], sheet: str, columns: Sequence[str],
                   partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, unreadable) from the named sheet of each XLSX workbook.

    The sheet's first row is its header; ``columns`` are matched to it
    without regard to case (a missing one is null).  Cells come back as
    text: numbers as written in the file, booleans as ``true``/``false``,
    dates as the serial day numbers spreadsheets store (see
    ``excel_serial_date``).  ``rows`` also carries ``path`` and ``row_no``.
    A workbook is read by one task; the rows are then repartitioned.
    """
    files = spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths)
    decoded = files.select("path", "content").mapInArrow(_decode_workbooks(sheet), _SHEET_ROW)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    decoded = decoded.repartition(partitions)
    body = decoded.filter(F.col("bad").isNull())
    picked = [F.get(F.col("cells"), F.array_position(F.col("header"), c.lower()).cast("int") - 1).alias(c)
              for c in columns]
    rows = body.select(*picked, "path", "row_no")
    bad = decoded.filter(F.col("bad").isNotNull()).select("path", F.col("bad").alias("reason"))
    return rows, bad


def excel_serial_date(col) -> Column:
    """A spreadsheet serial day number (days since 1899-12-30) as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_add(F.lit("1899-12-30").cast("date"), F.floor(c.try_cast("double")).cast("int"))
