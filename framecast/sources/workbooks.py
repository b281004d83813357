"""Read cell text from ``.xlsx`` and ``.xlsm`` files in parallel.

A workbook is a non-splittable zip archive, so each one is parsed by a single task. Its rows are
emitted as regular Spark rows, so all downstream processing is distributed.
"""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framecast.domain import SHEET_ROW_KEY_COLS
from framecast.operators.concurrency import ensure_min_partitions

UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"

_ROWS_PER_BATCH = 5_000
_MAX_COLUMNS = 16_384

_SCAN_SCHEMA = (
    "workbook_id bigint, sheet_name string, row_no bigint, cells array<string>, "
    "fault string, detail string"
)
_ARROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "sheet_name": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "fault": pa.string(),
        "detail": pa.string(),
    }
)


def scan_workbooks(files: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Parse each workbook in ``file_bytes`` into rows, from all sheets or only from ``sheet_name``.

    A file that cannot be fully parsed, or lacks the requested sheet, produces a single row with ``fault``
    set. Materialize or cache the result, then split it with ``get_sheet_rows`` and ``get_scan_errors``.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for workbook_id, content in zip(batch["workbook_id"], batch["file_bytes"]):
                yield from _scan_file(workbook_id.as_py(), content.as_py(), sheet_name)

    return ensure_min_partitions(files.select("workbook_id", "file_bytes")).mapInArrow(
        scan_partition, _SCAN_SCHEMA
    )


def get_sheet_rows(scan_results: DataFrame) -> DataFrame:
    """Return the rows of the successfully parsed workbooks."""
    return scan_results.filter(F.col("fault").isNull()).select(
        *SHEET_ROW_KEY_COLS, "cells"
    )


def get_scan_errors(scan_results: DataFrame) -> DataFrame:
    """Return one row per failed workbook, with the error type (``fault``) and message (``detail``)."""
    return scan_results.filter(F.col("fault").isNotNull()).select(
        "workbook_id", "fault", "detail"
    )


def _scan_file(
    workbook_id: int, content: bytes, sheet_name: str | None
) -> list[pa.RecordBatch]:
    def build_error_result(error_type: str, detail: str) -> list[pa.RecordBatch]:
        record = {"workbook_id": workbook_id, "fault": error_type, "detail": detail}
        return [pa.RecordBatch.from_pylist([record], _ARROW_SCHEMA)]

    try:
        workbook = _Workbook(content)
        records = (
            {
                "workbook_id": workbook_id,
                "sheet_name": name,
                "row_no": row_no,
                "cells": cells,
            }
            for name in workbook.sheet_parts
            for row_no, cells in workbook.rows(name)
            if sheet_name in (None, name)
        )
        chunks = batched(records, _ROWS_PER_BATCH)
        batches = [
            pa.RecordBatch.from_pylist(list(chunk), _ARROW_SCHEMA) for chunk in chunks
        ]
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: a corrupt file can raise zip, decompression, XML or lookup errors.
        return build_error_result(UNREADABLE, f"{type(error).__name__}: {error}")
    if sheet_name is not None and sheet_name not in workbook.sheet_parts:
        return build_error_result(MISSING_SHEET, f"no sheet named {sheet_name!r}")
    return batches


class _Workbook:
    """A reader for the stored cell values of an Office Open XML workbook; formats and formulas are ignored."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        (main_part,) = self._related("", "officeDocument").values()
        worksheets = self._related(main_part, "worksheet")
        chart_sheets = self._related(main_part, "chartsheet")
        self.sheet_parts = {}
        for sheet in self._elements(main_part, "sheet"):
            (rel_id,) = [
                value for name, value in sheet.attrib.items() if name.endswith("}id")
            ]
            if rel_id not in chart_sheets:
                self.sheet_parts[sheet.attrib["name"]] = worksheets[rel_id]
        self._strings = {
            index: _extract_text(item)
            for part in self._related(main_part, "sharedStrings").values()
            for index, item in enumerate(self._elements(part, "si"))
        }

    def rows(self, sheet_name: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield each non-empty row's number and values, from column A to its last non-empty cell."""
        row_no = 0
        for row in self._elements(self.sheet_parts[sheet_name], "row"):
            row_no = int(row.get("r", row_no + 1))
            cell_values, column_no = {}, 0
            for cell in _find_children(row, "c"):
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if text := self._cell_text(cell):
                    cell_values[column_no] = text
            if cell_values:
                yield row_no, [
                    cell_values.get(number) for number in range(1, max(cell_values) + 1)
                ]

    def _cell_text(self, cell: Element) -> str:
        if cell.get("t") == "inlineStr":
            return "".join(map(_extract_text, _find_children(cell, "is")))
        raw_value = "".join(value.text or "" for value in _find_children(cell, "v"))
        return (
            self._strings[int(raw_value)]
            if raw_value and cell.get("t") == "s"
            else raw_value
        )

    def _related(self, part: str, rel_type: str) -> dict[str, str]:
        """Return the target paths of a part's ``rel_type`` relationships, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        relationships = self._elements(
            posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
        return {
            rel.get("Id"): posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            for rel in relationships
            if rel.get("Type").endswith(f"/{rel_type}")
        }

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        """Stream a part's elements with the given tag, clearing each after use to free memory."""
        suffix = "}" + tag
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()


def _find_children(element: Element, tag: str) -> list[Element]:
    namespace, _, _ = element.tag.rpartition("}")
    return element.findall(f"{namespace}}}{tag}")


def _extract_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    elements = [item, *_find_children(item, "r")]
    return "".join(
        text.text or "" for element in elements for text in _find_children(element, "t")
    )


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address such as ``AB7``, or 0 if the address is empty."""
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"impossible cell address {address!r}")
    return number
