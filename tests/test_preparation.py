"""Tests for the data preparation pipeline's exports and CLI."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from framecast.__main__ import build_parser
from framecast.jobs import get_all_jobs
from framecast.plans.demand.panel import sorted_panel_export
from framecast.sources.workspace import Workspace
from tests.support import month, report, collect_rows


@pytest.mark.usefixtures("many_partitions")
def test_export_preserves_row_order_across_files_sorted_by_name(
    spark, small_dir, awkward_dir, out_dir
):
    sorted_panel_export(spark, small_dir, out_dir)
    expected = sorted(
        collect_rows(
            sorted_panel_export(spark, awkward_dir, out_dir, rows_per_file=100)
        )
    )
    (export_dir,) = (
        Workspace(spark, awkward_dir, out_dir).export("sorted_panel").versions.live()
    )
    files = sorted(Path(export_dir).glob("*.csv"))
    actual = []
    for file in files:
        with file.open(newline="") as stream:
            actual += [
                (int(row["row_position"]), row["style_text"])
                for row in csv.DictReader(stream)
            ]
    assert len(files) > 1
    assert actual == [(row[0], row[6]) for row in expected]


def test_help_text_lists_every_job():
    jobs = get_all_jobs()
    help_text = build_parser(jobs).format_help()
    assert all(name in help_text for name in jobs)
