"""Workbook parsing on a small hand-built file with odd cells."""

import io
import zipfile

from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from demandcast.sources.workbooks import parse_workbook, read_workbooks, workbook_table

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
P = "http://schemas.openxmlformats.org/package/2006/relationships"

SHEET = f"""<worksheet xmlns="{M}"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>reading</t></is></c><c r="D1" t="s"><v>1</v></c></row>
<row r="2"><c r="A2" s="1"><v>43101.375</v></c><c r="B2"><v>2018.1</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" t="s"><v>2</v></c></row>
<row r="4"><c r="A4" s="2"><v>43102</v></c><c r="B4" t="e"><v>#N/A</v></c><c r="D4" t="inlineStr"><is><t>a &amp; b</t></is></c></row>
<row r="5"></row>
<row r="6"><c r="B6"><v>-0.5</v></c></row>
</sheetData></worksheet>"""

STYLES = f"""<styleSheet xmlns="{M}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>
<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>"""

# Shared strings: two headers and one value, the last one with two runs.
STRINGS = f"""<sst xmlns="{M}"><si><t>when</t></si><si><t>note</t></si><si><r><t>mixed </t></r><r><t>runs</t></r></si></sst>"""


def _workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets><sheet name="data" sheetId="7" r:id="rId3"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="{P}"><Relationship Id="rId3" Type="worksheet" '
                    'Target="worksheets/data.xml"/></Relationships>')
        zf.writestr("xl/worksheets/data.xml", SHEET)
        zf.writestr("xl/styles.xml", STYLES)
        zf.writestr("xl/sharedStrings.xml", STRINGS)
    return buf.getvalue()


def test_parse_workbook_cells():
    rows = list(parse_workbook(_workbook()))
    assert rows[0][1] == ["when", "reading", "column_3", "note"]
    got = [(ordinal, values) for ordinal, _, values in rows]
    assert got == [
        (1, ["2018-01-01 09:00:00", "2018.1", "TRUE", "mixed runs"]),
        (3, ["2018-01-02", None, None, "a & b"]),
        (5, [None, "-0.5", None, None]),
    ]


def test_read_folder_and_cast(spark, tmp_path):
    for name in ("b.xlsx", "a.xlsx"):
        (tmp_path / name).write_bytes(_workbook())
    (tmp_path / "skip.txt").write_text("not a workbook")
    rows = read_workbooks(spark, str(tmp_path))
    got = sorted((r["file"].rsplit("/", 1)[1], r["file_ordinal"], r["row_ordinal"]) for r in rows.collect())
    assert got == [("a.xlsx", 1, 1), ("a.xlsx", 1, 3), ("a.xlsx", 1, 5), ("b.xlsx", 2, 1), ("b.xlsx", 2, 3),
                   ("b.xlsx", 2, 5)]
    schema = StructType([StructField("when", TimestampNTZType()), StructField("reading", DoubleType()),
                         StructField("note", StringType()), StructField("absent", DoubleType())])
    typed = sorted(workbook_table(rows.filter(rows.file_ordinal == 1), schema).collect(),
                   key=lambda r: (r["when"] is None, str(r["when"])))
    assert [r["reading"] for r in typed] == [2018.1, None, -0.5]
    assert str(typed[0]["when"]) == "2018-01-01 09:00:00"
    assert str(typed[1]["when"]) == "2018-01-02 00:00:00"
    assert all(r["absent"] is None for r in typed)


def test_repeated_headers_remarks_and_the_1904_calendar():
    cell = lambda ref, text: f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'
    sheet = f'''<worksheet xmlns="{M}"><sheetData><row r="1">{cell("A1", "day")}{cell("B1", "rain")}{cell("C1", "rain")}</row>
<row r="2"><c r="A2" s="2"><v>1</v></c><c r="B2"><v>3</v></c><c r="C2"><v>4</v></c>{cell("E2", "checked")}</row></sheetData></worksheet>'''
    source, target = zipfile.ZipFile(io.BytesIO(_workbook())), io.BytesIO()
    with zipfile.ZipFile(target, "w") as changed:
        for name in source.namelist():
            text = source.read(name).decode()
            text = sheet if name.endswith("data.xml") else text.replace("<sheets>", '<workbookPr date1904="1"/><sheets>')
            changed.writestr(name, text)
    assert list(parse_workbook(target.getvalue())) == [
        (1, ["day", "rain", "rain_2", "column_4", "column_5"], ["1904-01-02", "3", "4", None, "checked"])
    ]
