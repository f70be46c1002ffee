"""Decoding spreadsheet (.xlsx) files into raw invoice-line rows on the executors.

Spark has no spreadsheet source, so files are read as binary (one row per file)
and decoded by ``mapInPandas``: each task unzips its own files and streams the
first sheet's XML. A workbook cannot be split, so parallelism is by file.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import RAW_COLUMNS

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
EXCEL_EPOCH = _dt.datetime(1899, 12, 30)

WORKBOOK_ROWS = "path string, sheet_row int, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)


def _tag(name: str) -> str:
    return f"{{{MAIN_NS}}}{name}"


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_tag('sheets')}/{_tag('sheet')}")
    rel_id = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target.removeprefix("./")
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    out = []
    for si in root.iter(_tag("si")):
        out.append("".join(t.text or "" for t in si.iter(_tag("t")) if not _in_phonetic(si, t)))
    return out


def _in_phonetic(si, t) -> bool:
    for rph in si.iter(_tag("rPh")):
        if any(x is t for x in rph.iter(_tag("t"))):
            return True
    return False


_DATE_TOKENS = re.compile(r"[ymdhs]", re.IGNORECASE)


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(_tag("numFmts"))
    if fmts is not None:
        for f in fmts.iter(_tag("numFmt")):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId"))] = bool(_DATE_TOKENS.search(code))
    xfs = root.find(_tag("cellXfs"))
    dates = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.iter(_tag("xf"))):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or custom.get(fid, False):
                dates.add(i)
    return dates


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def number_text(raw: str) -> str:
    """Shortest decimal text of a numeric cell; integral values without a point."""
    value = float(raw)
    if value.is_integer():
        return str(int(value))
    text = repr(value)
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    return text


def serial_text(raw: str) -> str:
    """A date serial (days since 1899-12-30) as yyyy-MM-dd HH:mm:ss, nearest second."""
    seconds = round(float(raw) * 86400)
    return (EXCEL_EPOCH + _dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def decode_workbook(content: bytes) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Yield (sheet_row, {header: text}) for each row after the header of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        date_styles = _date_styles(z)
        header: dict[int, str] | None = None
        with z.open(_first_sheet(z)) as sheet:
            next_row = 1
            rows = None
            for event, elem in ET.iterparse(sheet, events=("start", "end")):
                if event == "start":
                    rows = elem if elem.tag == _tag("sheetData") else rows
                    continue
                if elem.tag != _tag("row"):
                    continue
                row_no = int(elem.get("r", next_row))
                next_row = row_no + 1
                cells: dict[int, str] = {}
                next_col = 0
                for c in elem.iter(_tag("c")):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else next_col
                    next_col = col + 1
                    kind = c.get("t", "n")
                    v = c.find(_tag("v"))
                    if kind == "inlineStr":
                        node = c.find(_tag("is"))
                        if node is None:
                            continue
                        text = "".join(t.text or "" for t in node.iter(_tag("t")))
                    elif v is None or v.text is None:
                        continue
                    elif kind == "s":
                        text = shared[int(v.text)]
                    elif kind in ("str", "e"):
                        text = v.text
                    elif kind == "b":
                        text = "TRUE" if v.text.strip() == "1" else "FALSE"
                    elif int(c.get("s", "0")) in date_styles:
                        text = serial_text(v.text)
                    else:
                        text = number_text(v.text)
                    cells[col] = text
                rows.clear()  # the parser would keep every row that it has read
                if header is None:
                    header = cells
                    continue
                if not cells:
                    continue
                yield row_no, {name: cells.get(col) for col, name in header.items()}


#: Rows that a task decodes before it passes them on.
ROWS_PER_CHUNK = 10_000


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of all files in chunks, so that decoded rows don't add up in memory.

    Spark hands over the bytes of up to `spark.sql.execution.arrow.maxRecordsPerBatch` files at once; lower it for large files.
    """
    rows = (
        [path, row_no, *map(values.get, RAW_COLUMNS)]
        for batch in batches
        for path, content in zip(batch["path"], batch["content"])
        for row_no, values in decode_workbook(bytes(content))
    )
    while chunk := list(islice(rows, ROWS_PER_CHUNK)):
        yield pd.DataFrame(chunk, columns=["path", "sheet_row", *RAW_COLUMNS]).astype({"sheet_row": "int32"})


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Raw invoice-line rows of each file's first sheet (binary-file layout in, rows out)."""
    spread = files.select("path", "content")
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if not files.isStreaming and spread.rdd.getNumPartitions() < parallelism:
        spread = spread.repartition(parallelism, "path")
    return spread.mapInPandas(_decode_files, WORKBOOK_ROWS)


def read_workbook_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List spreadsheet files as binary rows (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(pattern)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Same as ``scan_workbooks`` with the columns typed and ordered for a landing table."""
    return scan_workbooks(files).select("path", F.col("sheet_row").cast("int"), *RAW_COLUMNS)
