"""Spreadsheet decoding on a workbook built in the test (made-up rows)."""

from __future__ import annotations

import io
import zipfile

from tillroll.sources.workbook import decode_workbook, scan_workbooks

SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Notes</t></is></c>
<c r="D1" t="s"><v>2</v></c><c r="E1" t="s"><v>3</v></c></row>
<row r="2"><c r="A2"><v>7000001</v></c><c r="B2" t="s"><v>4</v></c><c r="D2" s="1"><v>44397.388194444444</v></c><c r="E2"><v>2.5499999999999998</v></c></row>
<row r="3"></row>
<row r="4"><c r="C4" t="inlineStr"><is><t> note only </t></is></c></row>
</sheetData></worksheet>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>InvoiceNo</t></si><si><t>StockCode</t></si>
<si><t>InvoiceDate</t></si><si><t>UnitPrice</t></si><si><t xml:space="preserve"> 00123 </t></si></sst>"""
BOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>
<sheet name="Export" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><cellXfs count="2">
<xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>"""


def workbook_bytes() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
        z.writestr("xl/sharedStrings.xml", STRINGS)
        z.writestr("xl/styles.xml", STYLES)
    return buf.getvalue()


def test_decode_cells():
    rows = list(decode_workbook(workbook_bytes()))
    assert [r for r, _ in rows] == [2, 4]
    first = rows[0][1]
    assert first["InvoiceNo"] == "7000001" and first["StockCode"] == " 00123 "
    assert first["InvoiceDate"] == "2021-07-20 09:19:00" and first["UnitPrice"] == "2.55"
    assert rows[1][1] == {"InvoiceNo": None, "StockCode": None, "Notes": " note only ", "InvoiceDate": None, "UnitPrice": None}


def test_scan_on_spark(spark):
    files = spark.createDataFrame([("a.xlsx", workbook_bytes()), ("b.xlsx", workbook_bytes())], "path string, content binary")
    out = scan_workbooks(files).collect()
    assert sorted((r.path, r.sheet_row) for r in out) == [("a.xlsx", 2), ("a.xlsx", 4), ("b.xlsx", 2), ("b.xlsx", 4)]
    assert all(r.Quantity is None and r.Country is None for r in out)
