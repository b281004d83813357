"""The raw input tables and their declared schemas."""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framecast.domain import SERIES_KEY_COLS
from framecast.sources.versions import CURRENT_MARKER, Versions

SERIES_SCHEMA = ", ".join(f"{name} string" for name in SERIES_KEY_COLS)

INPUT_SCHEMAS = {
    "demand_report": "workbook_id bigint, sheet_name string, row_no bigint, cells array<string>",
    "demand_lines": (
        f"line_id bigint, {SERIES_SCHEMA}, month_label string, quantity int, "
        "booked_at timestamp_ntz"
    ),
    "workbook_files": (
        "workbook_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
    ),
    "frame_styles": (
        "entry_id bigint, style_code string, material string, shape string, frame_type string"
    ),
    "catalog_sheets": (
        "workbook_id bigint, brand_name string, sheet_name string, row_no bigint, "
        "cells array<string>"
    ),
    "search_interest": "export_id bigint, term string, month_start date, interest int",
    "issued_forecasts": (
        f"forecast_id bigint, {SERIES_SCHEMA}, month_start date, forecast_quantity int"
    ),
    "review_replies": (
        "reply_id bigint, forecast_id bigint, replied_at timestamp_ntz, reply_text string, "
        "error_text string"
    ),
    "training_logs": "run_id bigint, eval_set string, round_no int, mae double, rmse double",
    "category_trends": "row_no bigint, time_text string, glasses int, sunglasses int",
    "trend_files": "file_name string, line_no bigint, line_text string",
    "color_rules": "rule_no bigint, keyword string, unless_text string, color_family string",
    "catalog_files": "workbook_id bigint, file_name string, file_bytes binary",
    "style_files": "file_id bigint, file_name string, file_bytes binary",
    "lookup_files": "file_name string, file_bytes binary",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a directory of them."""
    return posixpath.join(data_dir, f"{name}.parquet")


def _resolve_current_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the live version paths of a table written by ``import_files``, or its root path if unversioned."""
    versions = Versions(spark, input_path(data_dir, name))
    return (
        versions.live()
        if versions.folder.is_folder() and versions.folder.has(CURRENT_MARKER)
        else [versions.folder.path]
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        *_resolve_current_paths(spark, data_dir, name)
    )


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the paths, sizes and modification times of the tables' data files without opening them."""
    paths = [
        path for name in names for path in _resolve_current_paths(spark, data_dir, name)
    ]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def validate_inputs(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Validate input schemas, raising one error that lists all missing tables, missing columns and type mismatches."""
    errors = []
    for name in names:
        try:
            actual_types = dict(
                spark.read.parquet(
                    *_resolve_current_paths(spark, data_dir, name)
                ).dtypes
            )
        except AnalysisException as error:
            errors.append(f"{name} cannot be read ({error.getCondition()})")
            continue
        for field in StructType.fromDDL(INPUT_SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise ValueError(f"unusable inputs in {data_dir}: " + "; ".join(errors))
