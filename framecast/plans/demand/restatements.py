"""Ingest incoming workbooks and apply their restatements to the stored panel and training targets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framecast.domain import MONTH_COL, PANEL_KEY_COLS, SERIES_KEY_COLS, TARGET
from framecast.operators.concurrency import run_concurrently
from framecast.operators.dedupe import keep_last
from framecast.operators.joins import join_dimension, bloom_filter_condition
from framecast.operators.timeseries import pack_monthly_totals, unpack_monthly_totals
from framecast.plans.demand.panel import (
    DEMAND_SCHEMA,
    build_monthly_demand,
    pack_demand_by_year,
)
from framecast.plans.demand.report import (
    DEMAND_SHEET,
    TOLERANCE,
    get_valid_product_rows,
    unpivot_months,
)
from framecast.plans.demand.training import build_target_rows, with_known_target
from framecast.sources.scratch import materialize
from framecast.sources.tables import KeyedTable
from framecast.sources.workbooks import get_scan_errors, scan_workbooks, get_sheet_rows
from framecast.sources.workspace import Workspace

FIGURES_SCHEMA = f"workbook_id bigint, {DEMAND_SCHEMA}"
RESTATED_SCHEMA = f"{DEMAND_SCHEMA}, change_kind string, source_workbook_id bigint, received_at timestamp_ntz"

# When several workbooks restate the same key, the one that sorts last by these columns takes precedence.
PRECEDENCE_COLUMNS = ("received_at", "source_workbook_id")


def restated_panel(workspace: Workspace) -> KeyedTable:
    """Return the demand panel table, which tracks the workbook that last restated each row."""
    return workspace.keyed_table("restated_panel", PANEL_KEY_COLS, RESTATED_SCHEMA)


def workbook_figures(sheet_rows_df: DataFrame) -> DataFrame:
    """Aggregate demand by workbook, series and month, using the same parsing rules as the report."""
    demand_df = unpivot_months(get_valid_product_rows(sheet_rows_df))
    return unpack_monthly_totals(
        pack_monthly_totals(demand_df, ["workbook_id", *SERIES_KEY_COLS], "demand"),
        "demand",
    )


def load_workbooks(workspace: Workspace) -> DataFrame:
    """Write the monthly demand from incoming workbooks, quarantining invalid files."""
    scanned_df = materialize(
        scan_workbooks(workspace.input("workbook_files"), DEMAND_SHEET)
    )
    workspace.set_aside("unusable_workbooks", get_scan_errors(scanned_df))
    demand_df = workbook_figures(get_sheet_rows(scanned_df))
    return workspace.table("workbook_figures", FIGURES_SCHEMA).replace(demand_df)


def upsert_restatements(
    panel: KeyedTable, updates_df: DataFrame, files_df: DataFrame
) -> Column:
    """Upsert workbook demand into the panel and return a Bloom filter predicate (may over-match) for its series.

    Each stored row records its source workbook, so the upsert is idempotent and order-independent.
    """
    timestamped_df = join_dimension(
        updates_df,
        files_df.select("workbook_id", "received_at"),
        ["workbook_id"],
        "inner",
    )
    timestamped_df = timestamped_df.withColumnRenamed(
        "workbook_id", "source_workbook_id"
    )
    change_kind = F.when(
        F.col("stored.change_kind") != "inserted", "updated"
    ).otherwise("inserted")
    latest_df = keep_last(timestamped_df, PANEL_KEY_COLS, PRECEDENCE_COLUMNS)
    series_filter = bloom_filter_condition(updates_df, SERIES_KEY_COLS)
    panel.upsert_newer(
        latest_df, PRECEDENCE_COLUMNS, {"change_kind": change_kind}, among=series_filter
    )
    return series_filter


def recompute_restated_targets(
    reported_df: DataFrame, restated_df: DataFrame, series_filter: Column
) -> DataFrame:
    """Recompute targets for the series in ``restated_df``. Other series are unaffected.

    ``series_filter`` must match every restated series. The same sort is used to overwrite reported
    values with restated ones and to compute the forward sum, so only one shuffle is needed.
    """
    old_df = reported_df.filter(series_filter).select(
        *PANEL_KEY_COLS, "demand", F.lit(False).alias("is_restated")
    )
    new_df = restated_df.select(
        *PANEL_KEY_COLS, "demand", F.lit(True).alias("is_restated")
    )
    series_window = Window.partitionBy(*SERIES_KEY_COLS).orderBy(
        MONTH_COL, "is_restated"
    )
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_restated_series = F.bool_or("is_restated").over(unbounded_window)
    is_superseded = F.lead(MONTH_COL).over(series_window).eqNullSafe(F.col(MONTH_COL))
    combined_df = old_df.unionByName(new_df).withColumn(
        "is_used", in_restated_series & ~is_superseded
    )
    return with_known_target(combined_df.filter("is_used")).select(
        *PANEL_KEY_COLS, TARGET
    )


def get_changed_targets(
    targets_df: DataFrame, recomputed_df: DataFrame, series_filter: Column
) -> DataFrame:
    """Return recomputed targets that are new or changed. ``series_filter`` must match every recomputed series."""
    old_df = targets_df.filter(series_filter).withColumnRenamed(TARGET, "old_demand_4m")
    new_df = recomputed_df.withColumnRenamed(TARGET, "new_demand_4m")
    is_changed = F.abs(F.col("new_demand_4m") - F.col("old_demand_4m")) > TOLERANCE
    return (
        new_df.join(old_df, list(PANEL_KEY_COLS), "left")
        .filter(F.col("old_demand_4m").isNull() | is_changed)
        .select(*PANEL_KEY_COLS, "old_demand_4m", "new_demand_4m")
    )


def workbook_sheet_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all sheet rows from incoming workbooks as cell text, quarantining unreadable files."""
    workspace = Workspace(spark, data_dir, out_dir)
    scanned_df = materialize(scan_workbooks(workspace.input("workbook_files")))
    workspace.set_aside("unreadable_workbooks", get_scan_errors(scanned_df))
    return get_sheet_rows(scanned_df)


def workbook_demand_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load monthly demand from incoming workbooks, quarantining invalid files."""
    return load_workbooks(Workspace(spark, data_dir, out_dir))


def panel_restatement_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming workbooks into the stored panel and return it. Earlier restatements are preserved."""
    workspace = Workspace(spark, data_dir, out_dir)
    panel, updates_df = _store_panel_and_figures(workspace)
    upsert_restatements(panel, updates_df, workspace.input("workbook_files"))
    return panel.read().drop("received_at")


def training_target_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored targets with all restatements to date and return those that differ from the report's."""
    workspace = Workspace(spark, data_dir, out_dir)
    yearly_df = _get_current_yearly_demand(workspace)
    panel_existed = restated_panel(workspace).exists()
    panel, updates_df = _store_panel_and_figures(workspace, yearly_df)
    reported_targets_df = build_target_rows(workspace, yearly_df).select(
        *PANEL_KEY_COLS, TARGET
    )
    targets_table = workspace.keyed_table("targets", PANEL_KEY_COLS)

    def reset_targets_if_stale() -> bool:
        if targets_table.versions.is_from(
            fingerprint := workspace.fingerprint("demand_report")
        ):
            return False
        targets_table.replace(reported_targets_df, fingerprint)
        return True

    files_df = workspace.input("workbook_files")
    targets_were_reset, incoming_filter = run_concurrently(
        spark,
        reset_targets_if_stale,
        lambda: upsert_restatements(panel, updates_df, files_df),
    )
    restated_df = panel.read().filter(F.col("change_kind") != "kept")
    # A new panel contains only this batch's restatements, so the batch's filter can be reused.
    series_filter = (
        bloom_filter_condition(restated_df, SERIES_KEY_COLS)
        if panel_existed
        else incoming_filter
    )
    recomputed_df = recompute_restated_targets(
        build_monthly_demand(workspace, yearly_df), restated_df, series_filter
    )
    if not targets_were_reset:
        recomputed_df = materialize(recomputed_df)
    changes_df = materialize(
        get_changed_targets(reported_targets_df, recomputed_df, series_filter)
    )
    # After a reset, the stored targets equal the reported targets, so the diff can be reused.
    target_updates_df = (
        changes_df
        if targets_were_reset
        else get_changed_targets(targets_table.read(), recomputed_df, series_filter)
    )
    targets_table.upsert(
        target_updates_df.select(*PANEL_KEY_COLS, F.col("new_demand_4m").alias(TARGET))
    )
    return changes_df


def _get_current_yearly_demand(workspace: Workspace) -> DataFrame:
    """Return the report's baseline demand, stored as one row per series and year and rebuilt if stale."""
    table = workspace.table("reported_years")
    fingerprint = workspace.fingerprint("demand_report")
    if table.versions.is_from(fingerprint):
        return table.read()
    return table.replace(
        pack_demand_by_year(workspace.input("demand_report")), fingerprint
    )


def _store_panel_and_figures(
    workspace: Workspace, yearly_df: DataFrame | None = None
) -> list:
    return run_concurrently(
        workspace.spark,
        lambda: _get_current_panel(workspace, yearly_df),
        lambda: load_workbooks(workspace),
    )


def _get_current_panel(workspace: Workspace, yearly_df: DataFrame | None) -> KeyedTable:
    """Return the stored panel. If the report has changed, rebuild it and reapply existing restatements."""
    panel = restated_panel(workspace)
    fingerprint = workspace.fingerprint("demand_report")
    if panel.versions.is_from(fingerprint):
        return panel
    default_metadata = {
        "change_kind": F.lit("kept"),
        **{name: F.lit(None) for name in PRECEDENCE_COLUMNS},
    }
    panel_df = build_monthly_demand(workspace, yearly_df).withColumns(default_metadata)
    join_keys = list(PANEL_KEY_COLS)
    if panel.exists():
        panel_df = materialize(panel_df)
        restated_df = (
            panel.read().filter(F.col("change_kind") != "kept").drop("change_kind")
        )
        change_kinds_df = panel_df.select(
            *join_keys, F.lit("updated").alias("change_kind")
        )
        reclassified_df = restated_df.join(change_kinds_df, join_keys, "left").fillna(
            {"change_kind": "inserted"}
        )
        panel_df = panel_df.join(restated_df, join_keys, "left_anti").unionByName(
            reclassified_df
        )
    panel.replace(panel_df, fingerprint)
    return panel
