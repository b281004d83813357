"""Test helpers for building input datasets and comparing results."""

import io
import json
import math
import zipfile
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from framecast.sources.inputs import INPUT_SCHEMAS
from framecast.statements import build_query

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def month(offset):
    """Return the first day of the month ``offset`` months after January 2023."""
    return date(2023 + offset // 12, offset % 12 + 1, 1)


def label(offset):
    return month(offset).strftime("%m/%Y")


def make_series_key(
    code="VQ1", color="BLACK", region="AMER", line="VELQUOR OPTICAL", grid="5216001"
):
    """Return the seven key values that identify a series."""
    return ["VQO", line, "00700", code, grid, f"{code}/52/{color}", region]


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in INPUT_SCHEMAS.items():
        fields = [field.split() for field in schema_ddl.split(", ")]
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def sheet(workbook_id, rows, name="Brand View"):
    """Build report rows numbered from 1. A ``None`` entry skips that row number."""
    return [
        (workbook_id, name, row_number, cells)
        for row_number, cells in enumerate(rows, 1)
        if cells is not None
    ]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql_file(data_dir, name):
    """Run a packaged SQL file in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir).sql(build_query(name)).to_arrow_table()


def collect_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(table, list):
        return [tuple(row) for row in table]
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def report(out_dir, name):
    return json.loads((Path(out_dir) / "reports" / f"{name}.json").read_text())


def make_workbook(sheets, shared_strings=True):
    """Build a minimal ``.xlsx`` file. Cells are strings, numbers or ``None``; ``None`` rows are skipped."""
    string_indices, sheet_xml = {}, {}

    def render_cell(address, value):
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{string_indices.setdefault(text, len(string_indices))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'

    for name, rows in sheets.items():
        sheet_xml[name] = "".join(
            f'<row r="{row_number}">'
            + "".join(
                render_cell(f"{_column_letters(i)}{row_number}", v)
                for i, v in enumerate(row)
                if v is not None
            )
            + "</row>"
            for row_number, row in enumerate(rows, 1)
            if row is not None
        )
    return make_workbook_from_xml(
        sheet_xml, "".join(f"<si>{text}</si>" for text in string_indices)
    )


def make_workbook_from_xml(sheets, shared_strings_xml=""):
    """Build a workbook from each sheet's row XML. Sheet files are numbered in reverse order."""
    base_uri = "http://schemas.openxmlformats.org"
    main_ns = f"{base_uri}/spreadsheetml/2006/main"
    rels_ns = f"{base_uri}/officeDocument/2006/relationships"

    def render_relationships(*targets):
        items = [
            f'<Relationship Id="r{index}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{"".join(items)}</Relationships>'

    files = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            *[("worksheet", file) for file in files],
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings_xml}</sst>',
    }
    for file, rows_xml in zip(files, sheets.values()):
        parts[f"xl/{file}"] = (
            f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _sort_key(row):
    exact_values = [
        value
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return (
        repr(exact_values),
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
