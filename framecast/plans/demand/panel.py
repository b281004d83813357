"""Build the panel of demand per product, region and month, and enrich it with search signals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.domain import MONTH_COL, PANEL_KEY_COLS, SERIES_KEY_COLS
from framecast.functions.text import UNKNOWN
from framecast.operators.concurrency import run_concurrently, estimate_task_count
from framecast.operators.joins import join_monthly
from framecast.operators.ordering import with_global_row_number
from framecast.operators.profiling import count_where, null_conditions
from framecast.operators.timeseries import pack_monthly_totals, unpack_monthly_totals
from framecast.plans.demand.products import (
    load_color_rules,
    with_tier_and_lookalike_id,
    with_product_attributes,
)
from framecast.plans.demand.report import (
    get_valid_product_rows,
    unpivot_months,
    count_rows_by_verdict,
)
from framecast.plans.signals.exports import audit_signal_files
from framecast.plans.signals.monthly import SIGNAL_SCHEMA, monthly_signals
from framecast.session import temporary_settings
from framecast.sources.inputs import SERIES_SCHEMA
from framecast.sources.scratch import materialize
from framecast.sources.workspace import Workspace

DEMAND_SCHEMA = f"{SERIES_SCHEMA}, month_start date, demand double"
PANEL_SCHEMA = (
    f"{DEMAND_SCHEMA}, frame_size string, color_text string, color_base string, "
    "color_finish string, is_multicolor int, segment string, brand_name string"
)
ENRICHED_SCHEMA = (
    f"{PANEL_SCHEMA}, brand_tier string, lookalike_id string, {SIGNAL_SCHEMA}"
)

PANEL_INPUTS = ("demand_report", "color_rules")
ENRICHED_INPUTS = (*PANEL_INPUTS, "category_trends", "trend_files")

# A grid value encodes size and colour and is shared across styles. Older plans are sorted by it.
GRID_KEY_COLS = ("region_code", "grid_value")
GRID_SORT_COLS = (
    MONTH_COL,
    "collection_code",
    "brand_line",
    "material_no",
    "style_code",
    "style_text",
)

# Spark pads part file numbers to five digits, so files beyond this limit would not sort by name.
MAX_EXPORT_FILES = 100_000

# This many enriched rows use about 100 MB while being packed into series, which sorts a task's entire input.
ENRICHED_ROW_GROUP_ROWS = 100_000


def pack_demand_by_year(report_df: DataFrame) -> DataFrame:
    """Sum the report's demand per series and month, packed as one row per series and year."""
    return pack_monthly_totals(
        unpivot_months(get_valid_product_rows(report_df)), SERIES_KEY_COLS, "demand"
    )


def build_monthly_demand(
    workspace: Workspace, packed_df: DataFrame | None = None
) -> DataFrame:
    """Build the panel's key and demand columns from the report, or from demand already packed by year."""
    return unpack_monthly_totals(
        (
            pack_demand_by_year(workspace.input("demand_report"))
            if packed_df is None
            else packed_df
        ),
        "demand",
    )


def partition_monthly_demand(workspace: Workspace) -> tuple[DataFrame, int]:
    """Return the rows of ``build_monthly_demand`` repartitioned for sorting, along with the partition count."""
    packed_df = materialize(pack_demand_by_year(workspace.input("demand_report")))
    num_tasks = estimate_task_count(
        workspace.spark, unpack_monthly_totals(packed_df, "demand").count()
    )
    return (
        unpack_monthly_totals(
            packed_df.repartition(num_tasks, *SERIES_KEY_COLS, "year"), "demand"
        ),
        num_tasks,
    )


def build_demand_panel(workspace: Workspace) -> DataFrame:
    """Build the panel, including product attributes, from the demand report."""
    return _build_panel_from_years(
        workspace, pack_demand_by_year(workspace.input("demand_report"))
    )


def build_latest_month_panel(workspace: Workspace) -> DataFrame:
    """Return the latest month of ``build_demand_panel`` without parsing or aggregating other months' cells."""
    valid_df = get_valid_product_rows(workspace.input("demand_report"))
    latest_month = valid_df.agg(
        F.max(F.array_max(F.col("month_columns")[MONTH_COL]))
    ).scalar()
    latest_df = unpivot_months(valid_df).filter(F.col(MONTH_COL) == latest_month)
    return _build_panel_from_years(
        workspace, pack_monthly_totals(latest_df, SERIES_KEY_COLS, "demand")
    )


def _build_panel_from_years(workspace: Workspace, packed_df: DataFrame) -> DataFrame:
    color_rules = load_color_rules(workspace.input("color_rules"))
    return unpack_monthly_totals(
        with_product_attributes(packed_df, color_rules), "demand"
    )


def enrich_panel(panel_df: DataFrame, signals_df: DataFrame) -> DataFrame:
    """Add the brand tier, lookalike ID and monthly search signals."""
    return join_monthly(with_tier_and_lookalike_id(panel_df), signals_df)


def quality_conditions() -> dict[str, Column]:
    """Return the predicates for the panel's data quality counts reported to planners, keyed by metric name."""
    return {
        "zero_rows": F.col("demand") == 0,
        "negative_rows": F.col("demand") < 0,
        "unknown_size_rows": F.col("frame_size") == UNKNOWN,
        "unknown_color_rows": F.col("color_base") == UNKNOWN,
        "unknown_finish_rows": F.col("color_finish") == UNKNOWN,
        "no_brand_rows": F.col("brand_name").isNull(),
    }


def write_panel(workspace: Workspace) -> DataFrame:
    """Build and write the panel, and report counts of dropped rows, nulls and data quality issues."""
    dropped_df = count_rows_by_verdict(workspace.input("demand_report")).filter(
        F.col("verdict") != "kept"
    )
    fingerprint = workspace.fingerprint(*PANEL_INPUTS)
    panel_df, dropped_counts = run_concurrently(
        workspace.spark,
        lambda: workspace.table("panel", PANEL_SCHEMA).replace(
            build_demand_panel(workspace), fingerprint
        ),
        dropped_df.groupBy("verdict").sum("row_count").collect,
    )
    counts = panel_df.agg(
        *count_where(quality_conditions() | null_conditions(panel_df))
    ).first()
    workspace.report(
        "panel",
        dropped_rows=dict(dropped_counts),
        quality={name: counts[name] for name in quality_conditions()},
        nulls={name: counts[name] for name in panel_df.columns},
    )
    return panel_df


def load_or_build_panel(workspace: Workspace) -> DataFrame:
    """Load the stored panel, rebuilding it if it is missing or its inputs have changed."""
    table = workspace.table("panel", PANEL_SCHEMA)
    return (
        table.read()
        if table.versions.is_from(workspace.fingerprint(*PANEL_INPUTS))
        else write_panel(workspace)
    )


def write_enriched_panel(workspace: Workspace) -> DataFrame:
    """Enrich the stored panel, write the result and report skipped signal files."""

    def audit_and_write_signals() -> DataFrame:
        audit_df = audit_signal_files(workspace.input("trend_files")).select(
            "file_name", "verdict"
        )
        workspace.set_aside(
            "skipped_signal_files", audit_df.filter(F.col("verdict") != "usable")
        )
        return workspace.table("monthly_signals").replace(monthly_signals(workspace))

    fingerprint = workspace.fingerprint(*ENRICHED_INPUTS)
    panel_df, signals_df = run_concurrently(
        workspace.spark, lambda: load_or_build_panel(workspace), audit_and_write_signals
    )
    with temporary_settings(
        workspace.spark, {"parquet.block.row.count.limit": str(ENRICHED_ROW_GROUP_ROWS)}
    ):
        return workspace.table("enriched_panel", ENRICHED_SCHEMA).replace(
            enrich_panel(panel_df, signals_df), fingerprint
        )


def load_or_build_enriched_panel(workspace: Workspace) -> DataFrame:
    """Load the stored enriched panel, rebuilding it if it is missing or its inputs have changed."""
    table = workspace.table("enriched_panel", ENRICHED_SCHEMA)
    return (
        table.read()
        if table.versions.is_from(workspace.fingerprint(*ENRICHED_INPUTS))
        else write_enriched_panel(workspace)
    )


def monthly_demand_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the panel from the demand spreadsheets, with size, colour and brand attributes."""
    return write_panel(Workspace(spark, data_dir, out_dir))


def demand_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the brand tier, lookalike ID and search signals to the stored panel, and write the result."""
    return write_enriched_panel(Workspace(spark, data_dir, out_dir))


def sorted_panel_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Export the panel sorted by region, grid value and month, as CSV files whose names preserve that order.

    Files exceed ``rows_per_file`` if there would otherwise be too many to sort by name; the report flags this.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    panel_df, num_tasks = partition_monthly_demand(workspace)
    numbered_df = with_global_row_number(
        panel_df, [*GRID_KEY_COLS, *GRID_SORT_COLS], "row_position", num_tasks
    )
    export_df = numbered_df.select("row_position", *PANEL_KEY_COLS, "demand")
    num_rows = export_df.count()
    num_files = min(num_rows // rows_per_file + 1, MAX_EXPORT_FILES)
    workspace.report(
        "sorted_panel",
        rows=num_rows,
        files=num_files,
        files_larger_than_asked=num_rows > num_files * rows_per_file,
    )
    sorted_df = export_df.repartitionByRange(
        num_files, "row_position"
    ).sortWithinPartitions("row_position")
    workspace.export("sorted_panel").replace(sorted_df)
    return export_df
