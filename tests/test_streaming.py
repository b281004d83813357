"""Test that streams produce the same tables after recovering from failures at critical points."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from framecast.plans.demand.restatements import workbook_demand_load
from framecast.sources.files import Folder
from framecast.sources.workspace import Workspace
from framecast.streaming import forecasts, lines, workbooks
from framecast.streaming.runner import read_landing, start
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    label,
    month,
    make_series_key,
    write_tables,
)

STREAMS = [
    (lines.stream_monthly_demand, "booked_demand"),
    (lines.stream_line_enrichment, "enriched_lines"),
    (lines.stream_sibling_density, "sibling_density"),
    (forecasts.stream_forecast_tracking, "forecast_tracking"),
    (forecasts.stream_review_overrides, "review_overrides"),
]


def crash_at_version(monkeypatch, run_stream, table_name, version, committed):
    """Run a stream and inject a failure just before or just after it commits the given table version."""
    original_write_text = Folder.write_text

    def write_text_with_failure(folder, name, text=""):
        should_fail = folder.path.endswith(table_name) and name.startswith(
            f"{version:08d}"
        )
        if committed or not should_fail:
            original_write_text(folder, name, text)
        if should_fail:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Folder, "write_text", write_text_with_failure)
        run_stream()


def test_intake_is_idempotent_after_crash_between_data_and_ledger_commits(
    spark, awkward_dir, out_dir, monkeypatch
):
    def run_intake():
        return workbooks.stream_workbook_intake(spark, awkward_dir, out_dir)

    crash_at_version(monkeypatch, run_intake, "received_figures", 2, committed=True)
    assert_same_rows(run_intake(), workbooks.stream_workbook_intake(spark, awkward_dir))
    received_df = workbooks.received_figures(
        Workspace(spark, awkward_dir, out_dir)
    ).read()
    assert_same_rows(received_df, workbook_demand_load(spark, awkward_dir))


def test_each_line_is_counted_or_quarantined_exactly_once_after_rerun(
    spark, awkward_dir, out_dir
):
    lines.stream_monthly_demand(spark, awkward_dir, out_dir)
    totals = lines.stream_monthly_demand(spark, awkward_dir, out_dir).collect()
    rejected_rows = (
        lines.rejected_lines(Workspace(spark, awkward_dir, out_dir)).read().collect()
    )
    [(distinct_lines,)] = (
        connect_duckdb(awkward_dir)
        .sql("SELECT count(DISTINCT line_id) FROM demand_lines")
        .fetchall()
    )
    assert sum(row.line_count for row in totals) + len(rejected_rows) == distinct_lines
    assert {row.reason for row in rejected_rows} == {
        "null_descriptor",
        "invalid_month_label",
    }


def test_running_stream_deduplicates_across_micro_batches(
    spark, empty_dir, out_dir, tmp_path
):
    workspace = Workspace(spark, empty_dir, out_dir)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_landing_file(name, *line_ids):
        rows = [
            (line_id, *make_series_key(), label(0), 10, datetime(2030, 1, 1))
            for line_id in line_ids
        ]
        Path(
            write_tables(tmp_path / name, demand_lines=rows), "demand_lines.parquet"
        ).rename(landing_dir / name)

    queries = start(
        spark,
        lines.monthly_demand_writers(
            workspace, read_landing(spark, str(landing_dir), "demand_lines")
        ),
    )
    try:
        for name, line_ids, totals in (
            ("first", [1], (10, 1)),
            ("second", [1, 2], (20, 2)),
        ):
            write_landing_file(name, *line_ids)
            for query in queries:
                query.processAllAvailable()
            assert_same_rows(
                lines.booked_demand(workspace).read(),
                [(*make_series_key(), month(0), *totals)],
            )
    finally:
        for query in queries:
            query.stop()


def test_tracking_skips_files_outside_all_forecast_horizons(spark, tmp_path, out_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for offset in range(8, 18):
        rows = [(offset, *make_series_key(), label(offset), 10, datetime(2030, 1, 1))]
        parquet_path = Path(
            write_tables(tmp_path / "data", demand_lines=rows), "demand_lines.parquet"
        )
        parquet_path.rename(landing_dir / str(offset))
    data_dir = write_tables(
        tmp_path / "data", issued_forecasts=[(1, *make_series_key(), month(10), 100)]
    )
    workspace = Workspace(spark, data_dir, out_dir)
    (writer,) = forecasts.forecast_tracking_writers(
        workspace, read_landing(spark, str(landing_dir), "demand_lines")
    )
    (query,) = start(spark, [writer.trigger(availableNow=True)], state_partitions=1)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 4
    assert_same_rows(
        forecasts.forecast_tracking(workspace).read(), [(1, 100, 4, 40, 60)]
    )


@pytest.mark.parametrize("latest", [month(30), date(9999, 12, 31)])
def test_tracking_handles_edge_case_lines_regardless_of_forecast_date_range(
    spark, tmp_path, latest
):
    bookings = [
        (1, label(1), 10),
        (1, label(1), 10),
        (2, label(4), None),
        (3, label(5), 7),
    ]
    bookings += [
        (line_id, text, 7)
        for line_id, text in enumerate([None, "", "2/2023", " 02/2023", "13/2023"], 4)
    ]
    demand_rows = [
        (line_id, *make_series_key(), text, units, datetime(2030, 1, 1))
        for line_id, text, units in bookings
    ]
    demand_rows.append(
        (9, *make_series_key(region=None), label(1), 7, datetime(2030, 1, 1))
    )
    forecast_rows = [
        (1, *make_series_key(), month(0), 30),
        (2, *make_series_key(), date(2023, 1, 31), 5),
    ]
    forecast_rows += [
        (3, *make_series_key(region=None), month(0), 8),
        (4, *make_series_key(), latest, 9),
    ]
    data_dir = write_tables(
        tmp_path, demand_lines=demand_rows, issued_forecasts=forecast_rows
    )
    tracking_df = forecasts.stream_forecast_tracking(
        spark, data_dir, state_partitions=1
    )
    assert_same_rows(
        tracking_df,
        [(1, 30, 2, 10, 20), (2, 5, 2, 10, -5), (3, 8, 0, 0, 8), (4, 9, 0, 0, 9)],
    )


def test_streams_leave_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    lines.stream_sibling_density(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_state_store_does_not_track_total_row_count(spark, tmp_path):
    spark.range(10).toDF("line_id").write.parquet(str(tmp_path / "landing"))
    stream_df = lines.deduplicate_lines(
        spark.readStream.schema("line_id bigint").parquet(str(tmp_path / "landing"))
    )
    writer = stream_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    (query,) = start(spark, [writer.trigger(availableNow=True)], state_partitions=1)
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (10, 0)
