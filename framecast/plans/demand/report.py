"""Parse, validate and unpivot wide-format demand spreadsheets.

A report is a table of sheet rows. Month columns and their order vary by sheet, so headers are
joined to the data rows instead of being used as a schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framecast.domain import (
    MONTH_COL,
    SERIES_KEY_COLS,
    SHEET_KEY_COLS,
    SHEET_ROW_KEY_COLS,
)
from framecast.functions.dates import month_of_label
from framecast.functions.text import to_number
from framecast.operators.joins import join_dimension
from framecast.sources.inputs import read_input

DEMAND_SHEET = "Brand View"
HEADER_ROW = 2
REPEATED_HEADER_MARKER = "COLLECTION"
TOTAL_LABEL = "Overall Result"

# Absolute tolerance for comparing demand values.
TOLERANCE = 1e-6


def extract_sheet_headers(report_df: DataFrame) -> DataFrame:
    """Return one row per demand sheet with its ``month_columns`` and ``total_column`` position."""
    labels = F.slice("cells", len(SERIES_KEY_COLS) + 1, F.size("cells"))

    def parse_label(label: Column, index: Column) -> Column:
        column_no = index + len(SERIES_KEY_COLS) + 1
        return F.struct(
            column_no.alias("column_no"), month_of_label(label).alias(MONTH_COL)
        )

    month_columns = F.filter(
        F.transform(labels, parse_label), lambda entry: entry[MONTH_COL].isNotNull()
    )
    total_column = F.nullifzero(F.array_position(labels, TOTAL_LABEL)) + len(
        SERIES_KEY_COLS
    )
    return report_df.filter(
        _in_demand_sheet() & (F.col("row_no") == HEADER_ROW)
    ).select(
        *SHEET_KEY_COLS,
        month_columns.alias("month_columns"),
        total_column.cast("int").alias("total_column"),
    )


def extract_product_rows(report_df: DataFrame) -> DataFrame:
    """Return product rows with their descriptor columns, joined to their sheet's header.

    Titles, repeated headers and subtotals (rows without a style) are filtered out.
    """
    body_df = report_df.filter(_in_demand_sheet() & (F.col("row_no") > HEADER_ROW))
    products_df = _with_descriptors(body_df).filter(
        ~_is_repeated_header() & F.col("style_text").isNotNull()
    )
    return join_dimension(
        products_df, extract_sheet_headers(report_df), SHEET_KEY_COLS, "inner"
    )


def get_valid_product_rows(report_df: DataFrame) -> DataFrame:
    """Return product rows with no nulls in the series key."""
    return extract_product_rows(report_df).dropna(subset=SERIES_KEY_COLS)


def unpivot_months(df: DataFrame) -> DataFrame:
    """Unpivot to one row per product row and month column; ``demand`` is null if ``cell`` is not numeric."""
    # Plain ``inline`` would push a filter on ``month_columns`` down into the header scan and slow it down.
    exploded_df = df.select(
        *SHEET_ROW_KEY_COLS, *SERIES_KEY_COLS, "cells", F.inline_outer("month_columns")
    )
    cells_df = exploded_df.filter(F.col(MONTH_COL).isNotNull()).withColumn(
        "cell", _get_cell(F.col("column_no"))
    )
    demand = to_number(F.col("cell")).alias("demand")
    return cells_df.select(
        *SHEET_ROW_KEY_COLS, "column_no", *SERIES_KEY_COLS, MONTH_COL, "cell", demand
    )


def count_rows_by_verdict(report_df: DataFrame) -> DataFrame:
    """Count rows by workbook and ``verdict``, which is either ``kept`` or the drop reason.

    Rows are aggregated before the missing-header check, so this needs a single scan and no join.
    """
    row_verdict = (
        F.when(~_in_demand_sheet(), "other_sheet")
        .when(F.col("row_no") <= HEADER_ROW, "heading")
        .when(_is_repeated_header(), "repeated_header")
        .when(F.col("style_text").isNull(), "no_style")
        .when(
            F.greatest(*[F.isnull(name) for name in SERIES_KEY_COLS]), "null_descriptor"
        )
        .otherwise("kept")
    )
    counts_df = (
        _with_descriptors(report_df)
        .groupBy(*SHEET_KEY_COLS, row_verdict.alias("verdict"))
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(F.col("row_no") == HEADER_ROW).alias("has_header"),
        )
    )
    has_header = F.bool_or("has_header").over(Window.partitionBy(*SHEET_KEY_COLS))
    keep_verdict = has_header | F.col("verdict").isin("other_sheet", "heading")
    final_df = counts_df.withColumn(
        "verdict", F.when(keep_verdict, F.col("verdict")).otherwise("no_header")
    )
    return final_df.groupBy("workbook_id", "verdict").agg(
        F.sum("rows").alias("row_count")
    )


def report_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the report to one typed row per demand cell, with its source position and no aggregation."""
    return unpivot_months(
        extract_product_rows(read_input(spark, data_dir, "demand_report"))
    ).drop("cell")


def report_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept rows, dropped rows by reason, and unparseable demand cells for each workbook."""
    report_df = read_input(spark, data_dir, "demand_report")
    is_unparseable = F.col("cell").isNotNull() & F.col("demand").isNull()
    bad_cell_counts_df = (
        unpivot_months(get_valid_product_rows(report_df))
        .groupBy("workbook_id")
        .agg(F.count_if(is_unparseable).alias("bad_cells"))
    )
    kept_bad_cells_df = bad_cell_counts_df.withColumn("verdict", F.lit("kept"))
    return (
        count_rows_by_verdict(report_df)
        .join(kept_bad_cells_df, ["workbook_id", "verdict"], "left")
        .fillna(0, "bad_cells")
    )


def report_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid product rows whose stated total is unparseable or differs from the sum of their months."""

    def add_month_demand(acc: Column, entry: Column) -> Column:
        return acc + F.coalesce(to_number(_get_cell(entry["column_no"])), F.lit(0.0))

    return (
        get_valid_product_rows(read_input(spark, data_dir, "demand_report"))
        .filter(F.col("total_column").isNotNull())
        .select(
            *SHEET_ROW_KEY_COLS,
            to_number(_get_cell(F.col("total_column"))).alias("stated_total"),
            F.aggregate("month_columns", F.lit(0.0), add_month_demand).alias(
                "month_total"
            ),
        )
        .withColumn("difference", F.col("stated_total") - F.col("month_total"))
        .filter(F.coalesce(F.abs("difference") > TOLERANCE, F.lit(True)))
    )


def _in_demand_sheet() -> Column:
    return F.col("sheet_name") == DEMAND_SHEET


def _get_cell(position: Column) -> Column:
    return F.try_element_at("cells", position)


def _with_descriptors(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.get("cells", index) for index, name in enumerate(SERIES_KEY_COLS)}
    )


def _is_repeated_header() -> Column:
    return F.upper(SERIES_KEY_COLS[0]).eqNullSafe(REPEATED_HEADER_MARKER)
