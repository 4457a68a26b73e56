"""Jobs on sites' own files, on small files made for the tests."""

import datetime as dt
import io
import zipfile

import pytest

from demandcast.plans import site_files
from demandcast.sources.demand_files import parse_demand_csv
from demandcast.sources.schemas import DEMAND_FILES, POLICY_WINDOWS, WORKBOOKS
from demandcast.sources.workbooks import sheet_cells

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
P = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows, from_1904=False):
    """A workbook of ``rows``: strings are inline text, dates are day serials, None is no cell."""
    first_day = dt.date(1904, 1, 1) if from_1904 else dt.date(1899, 12, 30)

    def cell(row, col, value):
        ref = f'r="{"ABCDEF"[col]}{row}"'
        if isinstance(value, str):
            return f'<c {ref} t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
        if isinstance(value, dt.date):
            return f'<c {ref} s="1"><v>{(value - first_day).days}</v></c>'
        return f"<c {ref}><v>{value}</v></c>"

    body = "".join(
        f'<row r="{r}">' + "".join(cell(r, c, v) for c, v in enumerate(row) if v is not None) + "</row>"
        for r, row in enumerate(rows, 1)
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{M}" xmlns:r="{R}"><workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet name="data" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{P}"><Relationship Id="rId1" Target="worksheets/one.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{M}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/one.xml": f'<worksheet xmlns="{M}"><sheetData>{body}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return out.getvalue()


D = dt.date
WEATHER = [
    ["Date", "Temperature(℃)", "Temperature(℃)", "Precipitation(mm)"],
    [D(2020, 1, 30), 2.0, 50.0, 1.5, "remark "],
    [D(2020, 1, 31), None, 60.0, 2.5],
    ["2020-03-01", 7.0, None, None],
    ["soon", 99.0, None, 99.0],
]
POPULATION = [["population", "Date"], [100, 2020.01], [None, 2020.02], [500, 2020.02], [130, 2020.03]]
DEMAND = (
    '﻿Monat,avg_fee,remark,Current_Demand,price_delta_pct,price_level\r\n2020.01.01,10,"a, b",5,0,100\r\n'
    "2020.02.01,30,,,0,100\r\nlater,1,,1,1,1\r\n2020.3.1,20,,9,1.5,101.5\r\n2020.03.01,77,,77,7,77\r\n"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sites"))
    # The contents of file 3 are made up to be no workbook.
    files = [(1, 7, "weather", workbook(WEATHER, True)), (2, 7, "population", workbook(POPULATION)), (3, 8, "weather", b"PK broken")]
    spark.createDataFrame(files, WORKBOOKS).write.parquet(f"{path}/workbooks.parquet")
    spark.createDataFrame([(7, DEMAND.encode()), (8, b"")], DEMAND_FILES).write.parquet(f"{path}/demand_files.parquet")
    windows = [(1, None, D(2020, 2, 1), D(2020, 2, 28), 0.5, 0.4), (2, 3, D(2020, 3, 1), D(2020, 3, 31), 0.9, 1.0)]
    spark.createDataFrame(windows, POLICY_WINDOWS).write.parquet(f"{path}/policy_windows.parquet")
    return path


def test_cells_are_typed_and_keep_their_place():
    cells = list(sheet_cells(workbook(WEATHER, True)))
    assert (2, 1, "Date", None, dt.datetime(2020, 1, 30), None) in cells
    assert (2, 3, "Temperature(℃)", 50.0, None, None) in cells
    assert (2, 5, None, None, None, "remark ") in cells
    assert (4, 1, "Date", None, None, "2020-03-01") in cells
    assert not [c for c in cells if c[:2] == (3, 2)]


def test_first_days_of_the_1900_calendar():
    rows = workbook([["day"], [D(1900, 1, 1) - dt.timedelta(days=1)], [D(1900, 3, 1)]])
    assert [c[4] for c in sheet_cells(rows)][1:] == [dt.datetime(1900, 1, 1), dt.datetime(1900, 3, 1)]


def test_demand_lines_by_header():
    lines = list(parse_demand_csv(DEMAND.encode()))
    assert lines[0] == (1, "2020.01.01", "5", "10", "0", "100")
    assert [line[0] for line in lines] == [1, 2, 3, 4, 5]
    assert list(parse_demand_csv(b"")) == []
    assert list(parse_demand_csv(b"d,avg_fee\n2020.01.01")) == [(1, "2020.01.01", None, None, None, None)]


def test_unreadable_workbooks_give_no_cells(spark, folder):
    cells = site_files.workbook_cells(spark, folder)
    assert {r.file_id for r in cells.collect()} == {1, 2}
    assert cells.where("row_no = 1").count() == 0


def test_panel_from_files(spark, folder):
    rows = site_files.panel_from_site_files(spark, folder).orderBy("date").collect()
    column = lambda name: [r[name] for r in rows]
    assert column("date") == [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)] and column("site_id") == [7, 7, 7]
    assert column("demand") == [5.0, 9.0, 9.0]
    # February has no readings: no temperature, so the next one is taken, and no rain.
    assert column("temperature") == [2.0, 7.0, 7.0]
    assert column("precipitation") == [4.0, 0.0, 0.0]
    # The first line of February has no population and counts; the gap is filled from March.
    assert column("population") == [100.0, 130.0, 130.0]
    assert column("discount") == [0.0, 0.2, 0.0]
    assert column("price") == pytest.approx([0.5, 1.2, 1.0])
