"""Tests for rerunning jobs against the same output directory after their inputs change."""

from datetime import datetime

from framecast.plans.demand.restatements import (
    panel_restatement_upsert,
    training_target_refresh,
)
from framecast.plans.demand.training import training_table_build
from framecast.sources.workspace import Workspace
from framecast.streaming.lines import stream_monthly_demand
from framecast.streaming.workbooks import stream_workbook_intake
from tests.support import (
    assert_same_rows,
    label,
    month,
    make_series_key,
    sheet,
    make_workbook,
    write_tables,
)


def make_report_rows(demand):
    return [
        ["Title"],
        [None] * 7 + list(map(label, demand)),
        [*make_series_key(), *map(str, demand.values())],
    ]


def delivery(file_id, demand):
    return (
        file_id,
        f"{file_id}.xlsx",
        datetime(2025, 1, file_id),
        make_workbook({"Brand View": make_report_rows(demand)}),
    )


def test_restatements_persist_across_later_deliveries_and_new_report(
    spark, tmp_path, out_dir
):
    def run_upsert(reported_demand, *deliveries):
        report_rows = sheet(1, make_report_rows(reported_demand))
        data_dir = write_tables(
            tmp_path / "data", demand_report=report_rows, workbook_files=deliveries
        )
        return panel_restatement_upsert(spark, data_dir, out_dir).select(
            "month_start", "demand", "change_kind"
        )

    run_upsert({0: 1, 1: 2}, delivery(1, {0: 50, 2: 70}))
    expected = [(month(0), 50.0, "updated"), (month(1), 60.0, "updated")]
    assert_same_rows(
        run_upsert({0: 1, 1: 2}, delivery(2, {1: 60})),
        [*expected, (month(2), 70.0, "inserted")],
    )
    expected += [(month(2), 70.0, "updated"), (month(3), 4.0, "kept")]
    assert_same_rows(run_upsert({0: 1, 1: 2, 2: 3, 3: 4}), expected)


def test_stored_targets_reflect_all_deliveries(spark, tmp_path, out_dir):
    report_rows = sheet(1, make_report_rows(dict.fromkeys(range(5), 1)))
    for files in ([delivery(1, {1: 10})], [delivery(2, {2: 100})]):
        data_dir = write_tables(
            tmp_path / "data", demand_report=report_rows, workbook_files=files
        )
        changes_df = training_target_refresh(spark, data_dir, out_dir)
    assert_same_rows(
        changes_df.select("old_demand_4m", "new_demand_4m"), [(4.0, 112.0)]
    )
    targets_df = (
        Workspace(spark, data_dir, out_dir)
        .keyed_table("targets", ["month_start"])
        .read()
    )
    assert_same_rows(targets_df.select("month_start", "demand_4m"), [(month(0), 112.0)])


def test_edge_case_targets_reflect_earlier_restatements_and_new_report(
    spark, tmp_path, out_dir
):
    def run_refresh(units):
        title, header, row = make_report_rows(dict.fromkeys([0, 1, 3, 4, 5], units))
        unrestated_row, null_key_row = (
            [*key, *row[7:]]
            for key in (make_series_key("VQ2"), make_series_key(region=None))
        )
        report_rows = sheet(
            1, [title, header, row, row, unrestated_row, null_key_row, []]
        )
        changes_df = training_target_refresh(
            spark, write_tables(tmp_path / "data", demand_report=report_rows), out_dir
        )
        return changes_df.select(
            "style_code", "month_start", "old_demand_4m", "new_demand_4m"
        )

    duplicates = [delivery(file_id, {1: 0, 2: 100}) for file_id in (1, 2)]
    assert training_target_refresh(
        spark, write_tables(tmp_path / "data", workbook_files=duplicates), out_dir
    ).isEmpty()
    for units in (1, 3):
        expected = [
            ("VQ1", month(0), 8.0 * units, 100.0 + 4 * units),
            ("VQ1", month(1), None, 100.0 + 6 * units),
        ]
        assert_same_rows(run_refresh(units), expected)
    targets_df = (
        Workspace(spark, "unused", out_dir)
        .keyed_table("targets", ["style_code", "month_start"])
        .read()
    )
    expected = [
        ("VQ1", month(0), 112.0),
        ("VQ1", month(1), 118.0),
        ("VQ2", month(0), 12.0),
    ]
    assert_same_rows(
        targets_df.select("style_code", "month_start", "demand_4m"), expected
    )


def test_restarted_stream_ingests_only_new_records(spark, tmp_path, out_dir):
    for count in (1, 3):
        lines = [
            (line_id, *make_series_key(), label(0), 10, datetime(2025, 1, 1))
            for line_id in range(count)
        ]
        files = [delivery(index + 1, {0: 5}) for index in range(count)]
        data_dir = write_tables(
            tmp_path / "data", demand_lines=lines, workbook_files=files
        )
        totals_df = stream_monthly_demand(spark, data_dir, out_dir, state_partitions=2)
        assert_same_rows(
            totals_df.select("demand", "line_count"), [(10 * count, count)]
        )
        assert stream_workbook_intake(spark, data_dir, out_dir).count() == count
    assert len(list(tmp_path.glob("out/checkpoints/booked_demand/state/0/[0-9]*"))) == 2
