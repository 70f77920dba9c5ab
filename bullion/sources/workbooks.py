"""Downloaded spreadsheets landed as raw text rows, one Spark task per batch of files.

Each file's bytes are read inside the task with the standard library's zip
and XML readers: the workbook part names the single sheet, and every sheet
row with at least one value becomes (path, sheet, row_no, cells). Cells are
text exactly as stored (numbers as written, placeholders such as 'n/a' kept),
NULL when empty; nothing is typed and no header is inferred. A file that is
not a readable workbook yields one report row with the reason instead, and
the other files still load.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.functions.dates import period_date

PARSED_SCHEMA = (
    "path string, kind string, sheet string, row_no int, cells array<string>, rows long, error string"
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


class WorkbookError(ValueError):
    """The bytes are not a readable single-sheet workbook."""


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def _text_of(node) -> str:
    """Concatenated text runs of a string item, leaving out phonetic hints."""
    hints = {id(t) for ph in node.iter(f"{_MAIN}rPh") for t in ph.iter(f"{_MAIN}t")}
    return "".join(el.text for el in node.iter(f"{_MAIN}t") if id(el) not in hints and el.text is not None)


def read_sheet_rows(content: bytes) -> tuple[str, list[tuple[int, list[str | None]]]]:
    """(sheet name, [(row number, cells)]) of the workbook's first sheet; raises WorkbookError."""
    import io
    import posixpath
    import zipfile
    import xml.etree.ElementTree as ET

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as exc:
        raise WorkbookError(f"not a zip archive: {exc}") from None
    try:
        names = set(archive.namelist())
        if "xl/workbook.xml" not in names:
            raise WorkbookError("no workbook part (xl/workbook.xml)")
        book = ET.fromstring(archive.read("xl/workbook.xml"))
        sheets = book.findall(f"{_MAIN}sheets/{_MAIN}sheet")
        if not sheets:
            raise WorkbookError("workbook has no sheet")
        first = sheets[0]
        sheet_name = first.get("name")
        target = "xl/worksheets/sheet1.xml"
        rel_id = first.get(f"{_REL}id")
        if rel_id and "xl/_rels/workbook.xml.rels" in names:
            rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.findall(f"{_PKG_REL}Relationship"):
                if rel.get("Id") == rel_id:
                    t = rel.get("Target", "")
                    target = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        if target not in names:
            raise WorkbookError(f"sheet part {target} is missing")
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall(f"{_MAIN}si")]
        sheet = ET.fromstring(archive.read(target))
    except WorkbookError:
        raise
    except (zipfile.BadZipFile, EOFError, OSError, ET.ParseError, KeyError, ValueError) as exc:
        raise WorkbookError(f"unreadable workbook: {type(exc).__name__}: {exc}") from None

    rows: list[tuple[int, list[str | None]]] = []
    previous_row = 0
    for row in sheet.iter(f"{_MAIN}row"):
        row_no = int(row.get("r")) if row.get("r") else previous_row + 1
        previous_row = row_no
        values: dict[int, str | None] = {}
        col = -1
        for cell in row.findall(f"{_MAIN}c"):
            ref = cell.get("r")
            col = _column_index(ref) if ref else col + 1
            kind = cell.get("t")
            if kind == "inlineStr":
                node = cell.find(f"{_MAIN}is")
                value = _text_of(node) if node is not None else None
            else:
                v = cell.find(f"{_MAIN}v")
                value = v.text if v is not None else None
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            values[col] = value
        if values:
            last = max(values)
            rows.append((row_no, [values.get(i) for i in range(last + 1)]))
    return sheet_name, rows


def _parse_batches(batches):
    import pandas as pd

    columns = ["path", "kind", "sheet", "row_no", "cells", "rows", "error"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            out = []
            try:
                sheet, rows = read_sheet_rows(bytes(content))
            except Exception as exc:  # damage can break any step of unpacking or parsing
                reason = str(exc) if isinstance(exc, WorkbookError) else f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame([(path, "file", None, None, None, 0, reason)], columns=columns)
                continue
            for row_no, cells in rows:
                out.append((path, "row", sheet, row_no, cells, None, None))
            out.append((path, "file", sheet, None, None, len(rows), None))
            yield pd.DataFrame(out, columns=columns)


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Parse every file of a (path, content) listing; row records and one file record per path."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("path", "content").mapInPandas(_parse_batches, PARSED_SCHEMA)


def sheet_rows(parsed: DataFrame) -> DataFrame:
    """The landed rows: path, sheet, row_no, cells."""
    return parsed.where(F.col("kind") == "row").select("path", "sheet", "row_no", "cells")


def load_report(parsed: DataFrame) -> DataFrame:
    """Per file: whether it loaded, its sheet, the rows it gave and the reason when it did not."""
    return parsed.where(F.col("kind") == "file").select(
        "path",
        F.col("error").isNull().alias("loaded"),
        "sheet",
        F.col("rows").cast("long").alias("rows"),
        "error",
    )


def label_date(label: Column) -> Column:
    """The first day of the month or quarter that a row's label names: ``2024-05`` or ``Q2'24``; else NULL."""
    quarter = F.concat(F.lit("20"), F.right(label, F.lit(2)), F.lit("-Q"), F.substring(label, 2, 1))
    month = F.when(label.rlike(r"^\d{4}-\d\d\z"), label)
    return period_date(F.coalesce(month, F.when(label.rlike(r"^Q[1-4]'\d\d\z"), quarter)))


def cell_number(text: Column) -> Column:
    """The number that a cell spells, white space around it ignored; NULL for any other text, never NaN."""
    bare = F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")
    return F.when(bare.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), bare.try_cast("double"))


def workbook_values(rows: DataFrame, header_row: int = 4) -> DataFrame:
    """One row for each filled cell below the header and right of the labels, with its series, period and value.

    ``rows`` are those of sheet_rows. Column A holds labels, the header row the names of the series.
    """
    headers = rows.where(F.col("row_no") == header_row).select("path", F.col("cells").alias("headers"))
    cells = rows.where(F.col("row_no") > header_row).join(headers, "path", "left")
    cells = cells.select("path", "row_no", "headers", F.get("cells", F.lit(0)).alias("label"), F.posexplode("cells").alias("at", "text"))
    return cells.where("at > 0 and text is not null").select(
        "path",
        "row_no",
        (F.col("at") + 1).alias("column_no"),
        F.get("headers", "at").alias("series"),
        "label",
        label_date(F.col("label")).alias("period"),
        cell_number(F.col("text")).alias("value"),
    )
