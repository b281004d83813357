"""Test features, signals and catalog reports on a small synthetic dataset against hand-calculated results.

Three series have six months of demand from January 2023. In chronological order, the rows with a target are:

    January     SPIKY 0 (train)     STEADY 14 (train)    ABROAD -2 (train)
    February    SPIKY 98 (train)    STEADY 18 (test)     ABROAD 0 (test)

STEADY and ABROAD are the same product. SPIKY belongs to a different brand and is missing from frame_styles.
"""

from datetime import datetime
from math import sqrt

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
SPIKY = make_series_key("LU1", "BERRY", line="LUMBREZZA SUN")
ABROAD = make_series_key(region="EMEA")
NOON = datetime(2025, 1, 1, 12, 0, 0, 7)
EDGE_CASE_REPLY = ' "Ça va", \\\r\nthen\n'


def make_report(*demand_rows):
    header = [*[None] * 7, *map(label, range(len(demand_rows[0]) - 7))]
    return sheet(1, [None, header, *[list(map(str, row)) for row in demand_rows]])


def make_export(term, interest_by_month):
    lines = [
        f'"Time","{term}"',
        *[f"{month(offset)},{value}" for offset, value in interest_by_month.items()],
    ]
    return [(f"{term}.csv", line_no, line) for line_no, line in enumerate(lines, 1)]


def make_catalog(workbook_id, brand, *rows):
    return [
        (workbook_id, brand, "Sun", row_no, cells)
        for row_no, cells in enumerate(rows, 1)
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("features"),
        demand_report=make_report(
            [*STEADY, 1, 2, 3, 4, 5, 6],
            [*SPIKY, 9, 0, 0, 0, 0, 98],
            [*ABROAD, 2, -2, 0, 0, 0, 0],
        ),
        color_rules=[(1, "BLACK", "BERRY", "black"), (2, "BERR", None, "red")],
        frame_styles=[(1, "VQ1", "Plastic", "Round", "Full Rim")],
        trend_files=[
            *make_export("metal eyewear", {0: 10, 1: 30}),
            *make_export("benefit eyewear", {0: 40}),
        ],
        category_trends=[
            (1, "1/1/2023", 10, 0),
            (2, "2/1/2023", 20, 5),
            (3, "2/1/2023", 99, 99),
            (4, "3/1/2023", 32, None),
            (5, "4/1/2023", 8, 10),
            (6, "5/15/2023", 1, 1),
        ],
        catalog_sheets=[
            *make_catalog(
                1,
                "Velquor",
                [
                    "STYLECODE",
                    " colordescription ",
                    "MATERIALCODE1",
                    "FRAMECONSTRUCTION",
                    "RETIREDATE",
                    "EYESIZE",
                ],
                *[["VQ7", "BLACK", "ACETATE", "Full rim", None, "52"]] * 2,
                [None] * 6,
            ),
            *make_catalog(
                2,
                "Lumbrezza",
                [
                    "RETIREDATE",
                    "MATERIALCODE1",
                    "COLORDESCRIPTION",
                    "STYLECODE",
                    "FRAMECONSTRUCTION",
                ],
                [None, "REC METAL-STAINLESS", "BLACK", "77", None],
            ),
        ],
        demand_lines=[
            *[(1, *make_series_key(color="matte black-gold"), label(3), 1, NOON)] * 2,
            (2, *make_series_key(color="BLACKBERRY"), label(4), 2, NOON),
            (3, *make_series_key(color="GOLD-SATIN BLACK"), label(5), 3, NOON),
            (4, *make_series_key(color="BLACKBERRY"), label(5), None, NOON),
        ],
        search_interest=[
            (1, "rimless", month(n), value)
            for n, value in enumerate([10, 20, 30, 60, 40, 20])
        ],
        review_replies=[
            *[(1, 1, NOON, EDGE_CASE_REPLY, None)] * 2,
            (2, 1, NOON, "", "timed out"),
        ],
    )
    jobs = get_all_jobs()
    return lambda job_name: jobs[job_name](spark, data_dir)


def test_target_encoding_does_not_leak_same_month_labels(run):
    # Clipped at zero, the training labels have mean 28 and variance 1666; the product's two have mean 7 and variance 49.
    weight = 2 * 1666 / (2 * 1666 + 49)
    smoothed_mean = weight * 7 + (1 - weight) * 28
    encoded_df = run("target_encoding").select(
        "month_start", "fold_no", "style_encoded", "lookalike_encoded"
    )
    january_row = (month(0), 2, 98.0, 98.0)
    test_row = (month(1), None, smoothed_mean, smoothed_mean)
    assert_same_rows(
        encoded_df, [january_row] * 3 + [(month(1), 3, 0.0, 0.0)] + [test_row] * 2
    )


def test_standardization_fits_on_train_rows_only_and_imputes_mean(run):
    scaled_df = run("feature_standardization").select(
        "month_start", "z_trend_metal_eyewear", "z_trend_benefit_eyewear"
    )
    assert_same_rows(
        scaled_df, [(month(0), -5 / sqrt(75), 0.0), (month(1), 15 / sqrt(75), 0.0)] * 3
    )


def test_one_hot_encoding_treats_missing_as_separate_category(run):
    encoded_df = run("one_hot_encoding").select(
        "style_code", "slot_count", "active_slots"
    )
    assert_same_rows(
        encoded_df,
        [("VQ1", 11, [1, 2, 4, 6, 8, 9])] * 4 + [("LU1", 11, [0, 3, 5, 7, 8, 10])] * 2,
    )


def test_monthly_signals_keep_first_category_record_and_drop_mid_month_dates(run):
    signals_df = run("monthly_signal_table").select(
        "month_start",
        "glasses",
        "glasses_3m_avg",
        "glasses_pct_change",
        "sunglasses_3m_avg",
        "sunglasses_pct_change",
    )
    expected_glasses = [
        (10, None, 100.0),
        (20, None, 60.0),
        (32, None, -75.0),
        (8, 21.0, None),
    ]
    assert_same_rows(
        signals_df,
        [
            (month(n), *metrics, None, None)
            for n, metrics in enumerate(expected_glasses)
        ],
    )


def test_enrichment_preserves_demand_with_duplicate_or_missing_signals(run):
    enriched_df = run("demand_enrichment").filter("style_code = 'LU1'")
    demand_signal_pairs = [
        (9.0, 10),
        (0.0, 20),
        (0.0, 32),
        (0.0, 8),
        (0.0, None),
        (98.0, None),
    ]
    expected = [
        (month(n), "Premium", *pair) for n, pair in enumerate(demand_signal_pairs)
    ]
    assert_same_rows(
        enriched_df.select("month_start", "brand_tier", "demand", "glasses"), expected
    )


def test_search_term_correlation_can_change_sign_with_lag(run):
    expected = [
        ("rimless", 0, 3, -1.0),
        ("rimless", 3, 3, 1.0),
        ("rimless", 6, 0, None),
    ]
    assert_same_rows(run("search_term_correlation"), expected)


def test_color_family_uses_first_color_and_finish_uses_any_color(run):
    expected = [
        ("matte black-gold", "black", "matte", 1),
        ("BLACKBERRY", "red", "shiny", 0),
        ("GOLD-SATIN BLACK", "other", "satin", 1),
    ]
    assert_same_rows(run("color_classification"), expected)
