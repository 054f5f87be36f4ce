"""Parser for weekly sales workbooks. Python extracts the cells; Spark maps headers to columns."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.runtime import pickle_module_by_value, ensure_parallelism
from cartlake.sources.feed import REJECT_REASON, Feed, path_matches

pickle_module_by_value(__name__)

WORKBOOK_FILES = "weekly_sales/*.xlsx"
# Maps each output column to its normalized header (lowercase, without underscores).
HEADERS = {
    "product_id": "productid",
    "product_name": "productname",
    "units_sold": "unitssold",
    "revenue": "revenue",
    "returned_units": "returns",
}

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_name": pa.string(),
        "row_number": pa.int32(),
        "headers": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        REJECT_REASON: pa.string(),
    }
)
# Exceptions raised when reading a truncated, encrypted or non-XLSX file.
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_workbooks(files_df: DataFrame) -> Feed:
    """Parse the non-empty rows of every sheet as strings. Formulas are not evaluated."""
    workbooks_df = files_df.where(path_matches(WORKBOOK_FILES)).select(
        "file_path", "file_bytes"
    )
    sheet_rows_df = (
        ensure_parallelism(workbooks_df, "file_path")
        .mapInArrow(_parse_workbook_batches, from_arrow_schema(_SHEET_ROW_SCHEMA))
        .withColumn(
            "headers",
            F.expr("transform(headers, header -> lower(replace(header, '_')))"),
        )
    )
    sales_df = sheet_rows_df.selectExpr(
        "file_path",
        "sheet_name",
        "row_number",
        *[
            f"get(cells, int(array_position(headers, '{header}')) - 1) AS {column}"
            for column, header in HEADERS.items()
        ],
        REJECT_REASON,
    )
    is_subtotal = F.expr("product_id IS NULL AND product_name <=> 'SUBTOTAL'")
    return Feed.of(sales_df.withColumn("is_subtotal", is_subtotal))


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["file_bytes"], strict=True
        ):
            try:
                rows = [
                    {"file_path": path, **row}
                    for row in _workbook_rows(content.as_py())
                ]
            except _WORKBOOK_READ_ERRORS as error:
                rows = [
                    {
                        "file_path": path,
                        REJECT_REASON: f"not a readable workbook: {error}",
                    }
                ]
            yield pa.RecordBatch.from_pylist(rows, _SHEET_ROW_SCHEMA)


def _workbook_rows(content: bytes) -> Iterator[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_part(target: str) -> ElementTree.Element:
        name = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        root = ElementTree.fromstring(archive.read(name))
        # Strip XML namespaces, which vary between XLSX writers.
        for element in root.iter():
            element.tag = element.tag.rpartition("}")[2]
        return root

    relationships = {
        rel.attrib["Id"]: rel.attrib for rel in read_part("_rels/workbook.xml.rels")
    }
    shared_strings = [
        _rich_text(item)
        for rel in relationships.values()
        if rel["Type"].endswith("/sharedStrings")
        for item in read_part(rel["Target"]).findall("si")
    ]
    for sheet in read_part("workbook.xml").iterfind("sheets/sheet"):
        [rel_id] = [
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        ]
        rows = _sheet_rows(read_part(relationships[rel_id]["Target"]), shared_strings)
        header_row_number, header = next(rows, (1, {}))
        for row_number, cells in rows:
            yield {
                "sheet_name": sheet.attrib["name"],
                "row_number": row_number - header_row_number + 1,
                "headers": list(header.values()),
                "cells": [cells.get(column) for column in header],
            }


def _sheet_rows(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, dict]]:
    """Yield ``(row_number, cells)`` for each non-empty row, with cells keyed by column number."""
    row_number = 0
    for row in sheet.iterfind("sheetData/row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in row.findall("c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if value := _cell_text(cell, shared_strings):
                cells[column] = value
        if cells:
            yield row_number, cells


def _column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    inline_string = cell.find("is")
    raw_value = cell.findtext("v")
    if inline_string is not None:
        return _rich_text(inline_string)
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _rich_text(item: ElementTree.Element) -> str:
    return "".join(run.findtext("t", "") for run in [item, *item.findall("r")])
