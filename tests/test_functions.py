from datetime import date

import pytest
from pyspark.sql import functions as F

from framecast.functions import dates, product, quantities, text
from framecast.plans.demand.products import (
    with_color_attributes,
    with_tier_and_lookalike_id,
    with_product_attributes,
    with_parsed_style,
)
from framecast.sources.rows import create_local_dataframe
from tests.support import assert_same_rows

# Synthetic test rules. The first keyword is a short prefix that shadows a later rule.
RULES = [
    text.KeywordRule("SOFT C", "brown", unless="COBALT"),
    text.KeywordRule("COBALT", "blue"),
    text.KeywordRule("CORAL", "red"),
    text.KeywordRule("BLACK", "black"),
    text.KeywordRule("SLATE", "grey"),
]


def assert_maps(spark, column_fn, cases, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_to_number_parses_only_finite_decimals(spark):
    valid_cases = {
        "007": 7.0,
        "12345678901": 12345678901.0,
        "\xa0-1.5e1\n": -15.0,
        ".5": 0.5,
        "5.": 5.0,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "1,204", "NaN", "Infinity", "7d", "15-", "<1", "1e999", "1 2"]
    )
    assert_maps(spark, text.to_number, valid_cases | invalid_cases)


def test_capitalize_lowercases_after_first_character(spark):
    assert_maps(
        spark,
        text.capitalize,
        {"CAT EYE": "Cat eye", " OVAL": " oval", "": "", None: None},
    )


def test_month_labels_require_exact_format(spark):
    invalid_cases = dict.fromkeys(
        ["13/2023", "9/2023", "09/2023\n", "Overall Result", None]
    )
    assert_maps(
        spark, dates.month_of_label, {"09/2023": date(2023, 9, 1)} | invalid_cases
    )


def test_release_date_is_parsed_from_last_token(spark):
    cases = {
        "Spring drop 3/15/2025 ": date(2025, 3, 15),
        "2025-02": date(2025, 2, 1),
        "Launch\t2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["Launch 2025-02-29", "2025-02-01 at best", "", None]),
    }
    assert_maps(spark, dates.trailing_date, cases)


def test_order_quantity_rounds_half_to_even_and_clamps_at_zero(spark):
    assert_maps(
        spark,
        quantities.order_quantity,
        {-3.2: 0, 0.5: 0, 2.5: 2, 3.5: 4, None: None},
        "double",
    )


def test_brand_name_returns_first_configured_match(spark):
    brands = {"NORTH": "North", "SOUTH": "South"}
    cases = {"SOUTH X NORTH": "North", "SOUTH SUN": "South", "north": None, None: None}
    assert_maps(spark, lambda brand_line: product.brand_name(brand_line, brands), cases)


def test_style_text_is_parsed_into_size_and_color(spark):
    cases = [
        ("A1/55/BLACK MATTE", "55", "BLACK MATTE"),
        ("A1/54/18/NAVY", "18", "NAVY"),
        ("A1/55/BLACK/GOLD", "55", "BLACK/GOLD"),
        ("A1/ 52 / RED ", "52", "RED"),
        ("A1/BLACK", "", "BLACK"),
        ("A1/BLACK/GOLD", "", "GOLD"),
        ("A1//RED", "", "RED"),
        ("A1/5", "5", ""),
        ("A1", "", ""),
        (None, "", ""),
    ]
    styles_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "style_text string"
    )
    assert_same_rows(with_parsed_style(styles_df), cases)


def test_color_rules_apply_in_order(spark):
    cases = [
        ("BLACK MATTE", "black", "matte", 0),
        ("SOFT COBALT", "blue", "shiny", 0),
        ("SOFT CORAL", "brown", "shiny", 0),
        ("SLATE COBALT", "blue", "shiny", 0),
        ("WOLF SLATE", "grey", "matte", 0),
        ("SATIN CORAL", "red", "satin", 0),
        ("BRUSHED SLATE", "grey", "brushed", 0),
        ("black-cobalt", "black", "shiny", 1),
        ("SLATE/MATTE CORAL", "grey", "matte", 1),
        ("CORAL//COBALT", "red", "shiny", 0),
        ("/RED", "Don't know", "shiny", 1),
        ("ZEBRA", "other", "shiny", 0),
        (" ", None, None, 0),
        (None, None, None, 0),
    ]
    colors_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "color_text string"
    )
    assert_same_rows(with_color_attributes(colors_df, RULES), cases)


@pytest.mark.parametrize(
    ("descriptors", "attributes", "position"),
    [
        (
            ("LUMBREZZA OPTICAL", "04605", "L1/55/BLACK MATTE"),
            ("55", "BLACK MATTE", "black", "matte", 0, "Optical", "Lumbrezza"),
            ("Premium", "Lumbrezza_black_04605"),
        ),
        (
            (None, None, None),
            ("Unknown", "", "Unknown", "Unknown", 0, "Sun", None),
            ("Other", "UnknownBrand_Unknown_UnknownMaterial"),
        ),
    ],
)
def test_product_attributes(spark, descriptors, attributes, position):
    df = create_local_dataframe(
        spark, [descriptors], "brand_line string, material_no string, style_text string"
    )
    enriched_df = with_tier_and_lookalike_id(with_product_attributes(df, RULES))
    assert_same_rows(enriched_df, [descriptors + attributes + position])
