"""Test reports on a small synthetic dataset against hand-calculated results.

Three series have six months of demand from January 2023, so January and February have a four-month target:

    series    demand               targets
    STEADY    1, 2, 3, 4, 5, 6     14, 18
    SPIKY     9, 0, 0, 0, 0, 98    0, 98     different brand, same grid value as STEADY
    ABROAD    2, -2, 0, 0, 0, 0    -2, 0     same product as STEADY, different region
"""

from datetime import date, datetime
from math import nan, sqrt

import pytest

from framecast.jobs import get_all_jobs
from tests.support import (
    assert_same_rows,
    label,
    month,
    make_series_key,
    sheet,
    write_tables,
)

STEADY = make_series_key()
SPIKY = make_series_key("LU1", "ZEBRA", line="LUMBREZZA SUN")
ABROAD = make_series_key(region="EMEA")
NOON = datetime(2025, 1, 1, 12)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    demand_rows = (
        [*STEADY, 1, 2, 3, 4, 5, 6, 21],
        [*SPIKY, 9, 0, 0, 0, 0, 98, 100],
        [*ABROAD, 2, -2, 0, 0, 0, 0, "n/a"],
    )
    header = [*[None] * 7, *map(label, range(6)), "Overall Result"]
    first_export = {0: 10, 1: 20, 2: 0, 3: 40, 5: 50, 6: 80, 7: 20}
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        demand_report=sheet(
            1, [None, header, *[list(map(str, row)) for row in demand_rows]]
        ),
        color_rules=[(1, "BLACK", None, "black")],
        trend_files=[
            ("benefit.csv", line_no, line)
            for line_no, line in enumerate(
                ['"Time","benefit eyewear"', "2023-01-01,40", "2023-03-01,0"], 1
            )
        ],
        frame_styles=[
            (2, "VQ1", "Metal", "Round", "Full Rim"),
            (1, "VQ1", None, "Round", "Full Rim"),
            (3, "VQ1", "Metal", "Round", "Full Rim"),
            (4, "lu1", "Plastic", "Oval", "Rimless"),
        ],
        demand_lines=[
            *[(1, *STEADY, label(0), 5, NOON)] * 2,
            (2, *STEADY, label(4), 7, NOON),
            (3, *SPIKY, label(1), None, NOON),
            (4, *SPIKY, "13/2023", 9, NOON),
        ],
        issued_forecasts=[
            (1, *STEADY, month(0), 10),
            (2, *SPIKY, month(1), 101),
            (3, *ABROAD, month(0), -5),
            (4, *STEADY, month(3), 7),
        ],
        review_replies=[
            (1, 1, NOON, '{"Adjusted_Prediction": 13}', None),
            (2, 2, NOON, None, "timed out"),
        ],
        search_interest=[
            *[
                (1, "rimless", month(offset), interest)
                for offset, interest in first_export.items()
            ],
            (2, "rimless", month(1), 30),
            (2, "rimless", month(5), None),
            (2, "rimless", date(2023, 5, 15), 99),
        ],
        training_logs=[
            *[
                (1, "test", iteration, mae, 0.0)
                for iteration, mae in {0: 9, 1: 5, 2: 5, 3: nan, 51: 6, 60: 1}.items()
            ],
            (2, "test", 0, 3.0, 0.0),
            (2, "test", 49, 4.0, 0.0),
            (2, "learn", 50, 0.1, 0.0),
            (3, "learn", 0, 1.0, 0.0),
        ],
    )
    jobs = get_all_jobs()
    return lambda job_name: jobs[job_name](spark, data_dir)


def collect_by_month(df, column):
    return [
        row[column] for row in sorted(df.collect(), key=lambda row: row.month_start)
    ]


def test_reconciliation_reports_mismatched_and_unparseable_totals(run):
    mismatches_df = run("report_total_reconciliation").drop("workbook_id", "sheet_name")
    assert_same_rows(mismatches_df, [(4, 100.0, 107.0, -7.0), (5, None, 0.0, None)])


def test_style_deduplication_keeps_first_record_including_nulls(run):
    expected = [
        ("VQ1", 1, None, "Round", "Full Rim", 3, 2),
        ("lu1", 4, "Plastic", "Oval", "Rimless", 1, 1),
    ]
    assert_same_rows(run("style_dimension_dedupe"), expected)


def test_grid_target_mixes_products_with_same_grid_value(run):
    # In sort order, the two products' interleaved demand is 9, 1, 0, 2, 0, 3, 0, 4, 0, 5, 98, 6.
    rows = (
        run("grid_forward_demand")
        .filter("region_code = 'AMER'")
        .orderBy("month_start", "brand_line")
        .collect()
    )
    assert [row.grid_demand_4m for row in rows] == [
        3,
        5,
        5,
        7,
        7,
        9,
        107,
        109,
        None,
        None,
        None,
        None,
    ]


def test_brand_share_is_null_when_region_net_demand_is_zero(run):
    expected = [
        ("AMER", "Velquor", 3.0, 25.0),
        ("AMER", "Lumbrezza", 9.0, 75.0),
        ("EMEA", "Velquor", 0.0, None),
    ]
    assert_same_rows(run("brand_share_by_region"), expected)


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(run):
    counts = {1: 1, 2: 9, 3: 3, 4: 2, 5: 1, 6: 1, 50: 1}
    assert_same_rows(
        run("demand_histogram"),
        [(n, 2.0 * n - 4, 2.0 * n - 2, counts.get(n, 0)) for n in range(1, 51)],
    )


def test_percentile_interpolates_between_two_largest_values(run):
    assert_same_rows(run("demand_quantile"), [(18, 9 + 0.83 * (98 - 9), 1)])


def test_demand_is_preserved_for_months_without_signal(run):
    totals = [12.0, 0.0, 3.0, 4.0, 5.0, 104.0]
    signal = {0: 40.0, 2: 0.0}
    assert_same_rows(
        run("demand_vs_signal"),
        [(month(n), n + 1, totals[n], signal.get(n)) for n in range(6)],
    )


def test_lookalikes_are_counted_across_regions(run):
    expected = [
        ("AMER", 1, 2, 1, 49.0, 49 / 32.5),
        ("AMER", 2, 2, 1, 16.0, 16 / 32.5),
        ("EMEA", 2, 2, 1, -1.0, 1.0),
    ]
    assert_same_rows(run("cannibalization_curve"), expected)


def test_accuracy_clips_forecasts_at_zero_and_skips_incomplete_horizons(run):
    # Forecasts 1 to 3 have errors of -4, 3 and 2.
    expected = [
        ("all", "all", 3, 3.0, sqrt(29 / 3)),
        *[
            ("region_code", "AMER", 2, 3.5, sqrt(12.5)),
            ("region_code", "EMEA", 1, 2.0, 2.0),
        ],
        *[
            ("brand_name", "Velquor", 2, 3.0, sqrt(10)),
            ("brand_name", "Lumbrezza", 1, 3.0, 3.0),
        ],
        *[
            ("month_start", "2023-01-01", 2, 3.0, sqrt(10)),
            ("month_start", "2023-02-01", 1, 3.0, 3.0),
        ],
    ]
    assert_same_rows(run("forecast_accuracy"), expected)


def test_error_extremes_use_unclipped_forecasts_and_rankings_can_overlap(run):
    expected = [
        *[("lowest", 1, 1, -4.0), ("lowest", 2, 3, -3.0), ("lowest", 3, 2, 3.0)],
        *[("highest", 1, 2, 3.0), ("highest", 2, 3, -3.0), ("highest", 3, 1, -4.0)],
    ]
    extremes_df = run("forecast_error_extremes").select(
        "direction", "error_rank", "forecast_id", "forecast_error"
    )
    assert_same_rows(extremes_df, expected)


def test_upsert_keeps_latest_export_value_even_if_null(run):
    assert collect_by_month(run("search_interest_upsert"), "interest") == [
        10,
        30,
        0,
        40,
        None,
        80,
        20,
    ]


def test_trailing_mean_requires_all_three_calendar_months(run):
    assert collect_by_month(run("search_trailing_mean"), "avg_3m") == [
        None,
        None,
        None,
        13,
        None,
        None,
        None,
    ]


def test_pct_change_is_null_for_zero_baseline_or_missing_month(run):
    changes_df = run("search_pct_change")
    assert collect_by_month(changes_df, "next_pct_change") == [
        200,
        -100,
        None,
        None,
        None,
        -75,
        None,
    ]
    assert collect_by_month(changes_df, "previous_pct_change") == [
        None,
        200,
        -100,
        None,
        None,
        None,
        -75,
    ]


def test_lags_skip_missing_months(run):
    lagged_df = run("search_lags_momentum")
    assert collect_by_month(lagged_df, "lag3") == [0, 0, 0, 10, 30, 0, 40]
    assert collect_by_month(lagged_df, "momentum_3m") == pytest.approx(
        [0, 0, 0, 3, 0, 0, -0.5]
    )
    assert collect_by_month(lagged_df, "momentum_6m") == pytest.approx(
        [0, 0, 0, 0, 0, 0, 1]
    )


def test_early_stopping_can_trigger_before_best_iteration(run):
    assert_same_rows(
        run("best_iteration"), [(1, 60, 1.0, 51, 1, 5.0), (2, 0, 3.0, None, 0, 3.0)]
    )


def test_unpivot_preserves_cell_positions_and_excludes_total_column(run):
    cells_df = (
        run("report_unpivot")
        .filter("row_no = 3")
        .select("column_no", "month_start", "demand")
    )
    assert_same_rows(cells_df, [(8 + n, month(n), n + 1.0) for n in range(6)])


def test_signal_scan_derives_name_from_header_and_keeps_zero_values(run):
    expected = [
        ("Trend_benefit_eyewear", month(n), interest, "benefit.csv")
        for n, interest in ((0, 40.0), (2, 0.0))
    ]
    assert_same_rows(run("signal_file_scan"), expected)


def test_product_attributes_are_derived_from_brand_line_and_color(run):
    expected = [
        ("Optical", "Sport", "Velquor_black_00700"),
        ("Sun", "Premium", "Lumbrezza_Unknown_00700"),
    ]
    assert_same_rows(
        run("product_attributes").select("segment", "brand_tier", "lookalike_id"),
        expected,
    )


def test_forecast_context_is_null_for_incomplete_horizon(run):
    context_df = run("forecast_context_join").select(
        "forecast_id", "shape", "trend_benefit_eyewear", "demand_4m"
    )
    expected = [
        (1, "Round", 40.0, 14.0),
        (2, None, None, 98.0),
        (3, "Round", 40.0, -2.0),
        (4, None, None, None),
    ]
    assert_same_rows(context_df, expected)


def test_segment_means_include_zeros_and_returns(run):
    expected = [(month(0), 1.5, 9.0, None, None), (month(1), 0.0, 0.0, None, None)]
    assert_same_rows(run("segment_signal_overlay"), expected)


def test_mean_demand_by_shape_excludes_styles_with_null_shape(run):
    # Demand for the round frames is 1, 2, 2 and -2.
    stddev = sqrt(10.75 / 3)
    shapes_df = run("mean_demand_by_attribute").filter("attribute_name = 'shape'")
    assert_same_rows(
        shapes_df, [("shape", "Round", "Optical", 4, 0.75, stddev, 1.96 * stddev / 2)]
    )
