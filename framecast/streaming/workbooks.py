"""Streaming ingestion of demand workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from framecast.plans.demand.report import DEMAND_SHEET
from framecast.plans.demand.restatements import FIGURES_SCHEMA, workbook_figures
from framecast.sources.scratch import cached
from framecast.sources.tables import Table
from framecast.sources.workbooks import (
    UNREADABLE,
    get_scan_errors,
    scan_workbooks,
    get_sheet_rows,
)
from framecast.sources.workspace import Workspace
from framecast.streaming.runner import for_each_batch, replay


def received_figures(space: Workspace) -> Table:
    """Return the table of demand figures from all ingested workbooks."""
    return space.table("received_figures", FIGURES_SCHEMA)


def workbook_ledger(space: Workspace) -> Table:
    """Return the audit table that records the ingestion status of each file."""
    schema = (
        "workbook_id bigint, file_name string, verdict string, row_count bigint, "
        "total_demand double, detail string"
    )
    return space.table("workbook_ledger", schema)


def build_ledger_entries(
    files: DataFrame, figures: DataFrame, scan_errors: DataFrame
) -> DataFrame:
    """Build one row per file with its status (``loaded``, ``no_figures`` or ``unreadable``) and totals."""
    workbook_totals = figures.groupBy("workbook_id").agg(
        F.count("*").alias("row_count"), F.sum("demand").alias("total_demand")
    )
    status = (
        F.when(F.col("fault") == UNREADABLE, UNREADABLE)
        .when(F.col("row_count").isNull(), "no_figures")
        .otherwise("loaded")
    )
    return (
        files.select("workbook_id", "file_name")
        .join(workbook_totals, "workbook_id", "left")
        .join(scan_errors, "workbook_id", "left")
        .withColumn("verdict", status)
        .fillna(0, ["row_count", "total_demand"])
    )


def workbook_intake_writers(
    space: Workspace, files: DataFrame
) -> list[DataStreamWriter]:
    """Build writers that idempotently append each micro-batch to ``received_figures``, then ``workbook_ledger``."""
    figures_table = received_figures(space)
    ledger_table = workbook_ledger(space)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(scan_workbooks(batch_df, DEMAND_SHEET)) as scanned:
            figures = workbook_figures(get_sheet_rows(scanned))
            figures_table.append(figures, batch_id)
            ledger_table.append(
                build_ledger_entries(batch_df, figures, get_scan_errors(scanned)),
                batch_id,
            )

    return [for_each_batch(space, "workbook_intake", files, process_batch)]


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None
) -> DataFrame:
    """Stream workbook files into ``received_figures`` and return the ingestion ledger."""
    space = Workspace(spark, data_dir, out_dir)
    replay(space, "workbook_files", workbook_intake_writers, state_partitions)
    return workbook_ledger(space).read().drop("detail")
