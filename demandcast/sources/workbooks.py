"""Ingest of a folder of spreadsheet workbooks (``.xlsx``).

The workbooks are read whole with Spark's ``binaryFile`` source, so the work
is spread across files: each task parses the first sheet of its own files
with ``zipfile`` and ElementTree and emits one row per sheet row below the
header, with the cells keyed by the header. A sheet holds at most 1,048,576
rows, so one task's share of a file stays bounded however many files the
folder holds.

Cell values come back as text, exactly as stored: numbers as their stored
digits, shared and inline strings as written, booleans as ``TRUE``/``FALSE``.
Cells with a date format become ISO dates or timestamps, and error cells
(``#N/A``…) become null. ``workbook_table`` then casts the cells to a declared
schema, so a workbook export feeds the same ingest code as a Parquet table.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

# Built-in number formats that show a date or time (ECMA-376 Part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

# Day 0 of the 1900 date system as Excel counts it (serial 1 is 1900-01-01,
# shifted by the phantom 1900-02-29, which is why the epoch is 1899-12-30).
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)
# Serials from here on are read as numbers: in the 1904 system they lie beyond the year 9999.
DATE_SERIALS = 2_957_004

ROW_SCHEMA = "file string, row_ordinal bigint, keys array<string>, values array<string>"
CELL_SCHEMA = (
    "file_id bigint, row_no int, col_no int, header string, number double, moment timestamp_ntz, text string, error string"
)
CELL_ARROW = pa.schema(
    {
        "file_id": pa.int64(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "header": pa.string(),
        "number": pa.float64(),
        "moment": pa.timestamp("us"),
        "text": pa.string(),
        "error": pa.string(),
    }
)


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    idx = 0
    for ch in ref:
        if not ch.isalpha():
            break
        idx = idx * 26 + (ord(ch.upper()) - 64)
    return idx - 1


def _is_date_format(code: str) -> bool:
    """True when a custom number format shows a date or time."""
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(token in stripped for token in ("y", "d", "h", "s")) or (
        "m" in stripped and "0" not in stripped
    )


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of the cell styles whose number format is a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {
        int(nf.get("numFmtId")): nf.get("formatCode", "")
        for nf in root.findall("m:numFmts/m:numFmt", NS)
    }
    styles = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            styles.add(i)
    return styles


def _runs(node) -> str:
    """Text of a string item, plain or in formatted runs, without its phonetic guide."""
    return "".join(t.text or "" for t in (*node.findall("m:t", NS), *node.findall("m:r/m:t", NS)))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_runs(si) for si in root.findall("m:si", NS)]


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    """Part name of the workbook's first sheet, following the workbook relationships."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rel_id = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _epoch(zf: zipfile.ZipFile) -> dt.datetime:
    """Day 0 of the workbook's own date system."""
    settings = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", NS)
    return EPOCH_1904 if settings is not None and settings.get("date1904") in ("1", "true") else EXCEL_EPOCH


def _serial_to_text(serial: float, epoch: dt.datetime = EXCEL_EPOCH) -> str:
    """ISO text of a date serial: a date when it has no time of day, else a timestamp to the millisecond."""
    moment = epoch + dt.timedelta(milliseconds=round(serial * 86_400_000))
    if moment.time() == dt.time(0):
        return moment.date().isoformat()
    text = moment.isoformat(sep=" ", timespec="milliseconds")
    return text[:-4] if text.endswith(".000") else text


def _cell_text(cell, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find("m:is", NS)
        return None if node is None else _runs(node)
    value = cell.find("m:v", NS)
    if value is None or value.text is None:
        return None
    text = value.text
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return "TRUE" if text.strip() == "1" else "FALSE"
    if kind == "e":
        return None
    if kind == "n" and int(cell.get("s", "0")) in date_styles:
        return _serial_to_text(float(text), epoch)
    return text


def parse_workbook(content: bytes) -> Iterator[tuple[int, list[str], list[str | None]]]:
    """Rows of the first sheet below its header: ``(row_ordinal, keys, values)``.

    The first non-empty row is the header; blank header cells are named
    ``column_<n>`` by their 1-based position, as are cells right of the last
    header, and repeated headers get a number. ``row_ordinal`` is the row's
    position below the header (1 for the row right under it).
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        date_styles = _date_styles(zf)
        with zf.open(_first_sheet_path(zf)) as sheet:
            yield from _sheet_rows(sheet, shared, date_styles, _epoch(zf))


def _column_names(cells: dict[int, str | None]) -> list[str]:
    """A different name for every column: repeated headers are numbered from the second on."""
    names: list[str] = []
    for i in range(max(cells) + 1):
        name = base = cells.get(i) or f"column_{i + 1}"
        number = 1
        while name in names:
            number += 1
            name = f"{base}_{number}"
        names.append(name)
    return names


def _sheet_rows(sheet, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> Iterator[tuple[int, list[str], list[str | None]]]:
    """Stream a sheet's rows, clearing each parsed row so memory stays flat."""
    header: list[str] | None = None
    header_row = 0
    for _, row in ET.iterparse(sheet):
        if row.tag != f"{{{NS['m']}}}row":
            continue
        cells = {}
        for pos, cell in enumerate(row.findall("m:c", NS)):
            ref = cell.get("r")
            col = _column_index(ref) if ref else pos
            cells[col] = _cell_text(cell, shared, date_styles, epoch)
        number = int(row.get("r", header_row + 1))
        row.clear()
        if header is None:
            if not cells:
                continue
            header = _column_names(cells)
            header_row = number
            continue
        if all(v is None for v in cells.values()):
            continue
        if max(cells) >= len(header):
            header = _column_names({**dict(enumerate(header)), max(cells): None})
        yield number - header_row, header, [cells.get(i) for i in range(len(header))]


def _parse_batches(batches: Iterator[pd.DataFrame], chunk: int = 50_000) -> Iterator[pd.DataFrame]:
    """Parse each file of each batch, yielding at most ``chunk`` rows at a time."""

    def empty():
        return {"file": [], "row_ordinal": [], "keys": [], "values": []}

    for batch in batches:
        out = empty()
        for path, content in zip(batch["path"], batch["content"]):
            for ordinal, keys, values in parse_workbook(bytes(content)):
                out["file"].append(path)
                out["row_ordinal"].append(ordinal)
                out["keys"].append(keys)
                out["values"].append(values)
                if len(out["file"]) >= chunk:
                    yield pd.DataFrame(out)
                    out = empty()
        if out["file"]:
            yield pd.DataFrame(out)


def _value(cell, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> tuple[float | None, dt.datetime | None, str | None]:
    """A cell's value as number, moment or text; the others are None, all three in an empty cell."""
    if cell.get("t", "n") != "n":
        return None, None, _cell_text(cell, shared, date_styles, epoch) or None
    stored = cell.findtext("m:v", namespaces=NS)
    if not stored:
        return None, None, None
    serial = float(stored)
    if int(cell.get("s", "0")) not in date_styles or not 0 <= serial < DATE_SERIALS:
        return serial, None, None
    # The 1900 system counts a 29 February 1900, so days before it lie one later.
    early = dt.timedelta(days=int(epoch == EXCEL_EPOCH and serial < 60))
    return None, epoch + early + dt.timedelta(seconds=round(serial * 86_400)), None


def sheet_cells(content: bytes) -> Iterator[tuple]:
    """``row_no, col_no, header, number, moment, text`` of every non-empty cell of the first sheet.

    Rows and columns count from 1 as in the sheet. Row 1 holds the headers and
    comes along, with ``header`` as its own text. Error cells count as empty.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared, date_styles, epoch = _shared_strings(zf), _date_styles(zf), _epoch(zf)
        headers: dict[int, str] = {}
        row_no = 0
        with zf.open(_first_sheet_path(zf)) as sheet:
            for _, row in ET.iterparse(sheet):
                if row.tag != f"{{{NS['m']}}}row":
                    continue
                row_no = int(row.get("r", row_no + 1))
                col_no = 0
                for cell in row.findall("m:c", NS):
                    col_no = _column_index(cell.get("r")) + 1 if cell.get("r") else col_no + 1
                    value = _value(cell, shared, date_styles, epoch)
                    if value == (None, None, None):
                        continue
                    if row_no == 1:
                        headers[col_no] = _cell_text(cell, shared, date_styles, epoch)
                    yield row_no, col_no, headers.get(col_no), *value
                row.clear()


def _cell_batches(batches: Iterator[pa.RecordBatch], chunk: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The cells of each file, at most ``chunk`` at a time, and one row with ``error`` for a file that can't be read."""

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CELL_ARROW)], schema=CELL_ARROW)

    rows = []
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            try:
                for cell in sheet_cells(content.as_py()):
                    rows.append((file_id.as_py(), *cell, None))
                    if len(rows) >= chunk:
                        yield packed(rows)
                        rows = []
            except Exception as error:  # whatever is wrong with one file is reported, and the others are read
                rows.append((file_id.as_py(), None, None, None, None, None, None, f"{type(error).__name__}: {error}"))
    if rows:
        yield packed(rows)


def parse_cells(files: DataFrame) -> DataFrame:
    """Cells of the workbooks in ``files(file_id, content)``, as ``sheet_cells`` gives them, with ``file_id`` and ``error``.

    A file that can't be read has a row with its ``error``; cells read before the fault may precede it.
    """
    from demandcast.workers import ship_package

    ship_package(files.sparkSession)
    return files.select("file_id", "content").mapInArrow(_cell_batches, CELL_SCHEMA)


def file_ordinals(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """``file, file_ordinal``: 1-based position of each file in path order.

    A distributed sort with ``zipWithIndex``, so the file list is never
    gathered into one task.
    """
    indexed = paths.select("file").orderBy("file").rdd.zipWithIndex().map(lambda t: (t[0][0], t[1] + 1))
    return spark.createDataFrame(indexed, "file string, file_ordinal bigint")


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook under ``folder``: ``file, file_ordinal, row_ordinal, cells``.

    ``cells`` maps each header to the row's value as text (null when empty).
    Files are found recursively and matched by ``pattern``.
    """
    from demandcast.workers import ship_package

    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    contents = files.select("path", "content")
    rows = contents.mapInPandas(_parse_batches, ROW_SCHEMA)
    ordinals = file_ordinals(spark, files.select(F.col("path").alias("file")))
    return rows.join(ordinals, "file").select(
        "file", "file_ordinal", "row_ordinal", F.map_from_arrays("keys", "values").alias("cells")
    )


def workbook_table(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast the header-keyed cells of ``read_workbooks`` rows to ``schema``.

    A header the schema names but the workbook lacks gives nulls, so a
    missing column shows up in the load check rather than as a failed read;
    text that does not parse as the column's type becomes null likewise.
    """
    cols = []
    for field in schema.fields:
        cell = F.col("cells")[field.name]
        if not isinstance(field.dataType, StringType):
            cell = F.trim(cell).try_cast(field.dataType)
        cols.append(cell.alias(field.name))
    return rows.select(*cols)
