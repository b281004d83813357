"""Product attributes parsed from descriptor columns or joined from the style dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.domain import STYLE_ATTRIBUTES
from framecast.functions import product
from framecast.functions.text import KeywordRule, fill_unknown
from framecast.operators.dedupe import keep_first
from framecast.operators.guards import collect_at_most
from framecast.operators.joins import join_dimension
from framecast.sources.inputs import read_input

# Rules are collected to the driver and embedded in the query plan, so this session config caps their count.
MAX_RULES_SETTING = "spark.framecast.maxColorRules"
DEFAULT_MAX_RULES = "10000"

# Sizes treated as missing: the empty string and the remnant of a truncated size.
PLACEHOLDER_SIZES = ("", "5")

COLOR_ATTRIBUTES = ("color_base", "color_finish", "is_multicolor")


def load_color_rules(rules_df: DataFrame) -> list[KeywordRule]:
    """Collect the colour rules in order of precedence."""
    limit = int(rules_df.sparkSession.conf.get(MAX_RULES_SETTING, DEFAULT_MAX_RULES))
    rows = collect_at_most(
        rules_df, limit, f"colour rules; {MAX_RULES_SETTING} allows more"
    )
    rows.sort(key=lambda row: row.rule_no)
    return [KeywordRule(row.keyword, row.color_family, row.unless_text) for row in rows]


def with_parsed_style(df: DataFrame) -> DataFrame:
    """Add ``frame_size`` and ``color_text``, parsed from ``style_text``. Either may be empty."""
    style_text = F.col("style_text")
    return df.withColumns(
        {
            "frame_size": product.frame_size(style_text),
            "color_text": product.color_text(style_text),
        }
    )


def with_size_and_color(df: DataFrame) -> DataFrame:
    """Add the parsed size and colour, filling missing sizes with ``Unknown``."""
    size = fill_unknown(F.col("frame_size"), *PLACEHOLDER_SIZES)
    return with_parsed_style(df).withColumn("frame_size", size)


def with_color_attributes(df: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Add the colour family, finish and multicolour flag derived from ``color_text``."""
    color_name = F.col("_color_name")
    primary_color = F.col("_leading_color")
    attributes = {
        "color_base": product.color_family(primary_color, rules),
        "color_finish": product.color_finish(color_name),
        "is_multicolor": product.is_multicolor(color_name),
    }
    return (
        df.withColumn("_color_name", product.normalize_color_name(F.col("color_text")))
        .withColumn("_leading_color", product.extract_primary_color(color_name))
        .withColumns(attributes)
        .drop("_color_name", "_leading_color")
    )


def fill_unknown_colors(df: DataFrame) -> DataFrame:
    """Replace missing or unmapped colour families and missing finishes with ``Unknown``."""
    return df.withColumns(
        {
            "color_base": fill_unknown(F.col("color_base"), product.UNMAPPED_COLOR),
            "color_finish": fill_unknown(F.col("color_finish")),
        }
    )


def with_brand(df: DataFrame) -> DataFrame:
    """Add ``segment`` and ``brand_name``, derived from ``brand_line``."""
    brand_line = F.col("brand_line")
    return df.withColumns(
        {
            "segment": product.segment(brand_line),
            "brand_name": product.brand_name(brand_line),
        }
    )


def with_product_attributes(df: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Add size, colour, segment and brand, derived from each row's descriptor columns."""
    return with_brand(
        fill_unknown_colors(with_color_attributes(with_size_and_color(df), rules))
    )


def with_tier_and_lookalike_id(df: DataFrame) -> DataFrame:
    """Add ``brand_tier`` and ``lookalike_id``. The ID uses the material number, not the material class."""
    brand = F.col("brand_name")
    lookalike_id = product.lookalike_id(
        brand, F.col("color_base"), F.col("material_no")
    )
    return df.withColumns(
        {"brand_tier": product.brand_tier(brand), "lookalike_id": lookalike_id}
    )


def deduplicate_styles(styles_df: DataFrame) -> DataFrame:
    """Keep the first entry per style code to prevent join fan-out."""
    return keep_first(styles_df, ["style_code"], ["entry_id"]).select(
        "style_code", *STYLE_ATTRIBUTES
    )


def with_style_attributes(df: DataFrame, styles_df: DataFrame) -> DataFrame:
    """Join material class, shape and frame type from the style dimension; unmatched styles get nulls."""
    return join_dimension(df, deduplicate_styles(styles_df), ["style_code"])


def style_descriptor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct style text in the feed with its parsed size and colour."""
    lines_df = read_input(spark, data_dir, "demand_lines")
    return with_parsed_style(lines_df.select("style_text").distinct())


def color_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct colour name in the feed with its family, finish and multicolour flag."""
    colors_df = style_descriptor_split(spark, data_dir).select("color_text").distinct()
    return with_color_attributes(
        colors_df, load_color_rules(read_input(spark, data_dir, "color_rules"))
    )


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the feed: size, colour, segment, brand, tier and lookalike ID."""
    lines_df = read_input(spark, data_dir, "demand_lines")
    products_df = lines_df.select("brand_line", "material_no", "style_text").distinct()
    rules = load_color_rules(read_input(spark, data_dir, "color_rules"))
    return with_tier_and_lookalike_id(with_product_attributes(products_df, rules))


def style_dimension_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry per style code, with the code's entry and variant counts."""
    variants_df = (
        read_input(spark, data_dir, "frame_styles")
        .groupBy("style_code", *STYLE_ATTRIBUTES)
        .agg(F.min("entry_id").alias("entry_id"), F.count("*").alias("entries"))
    )
    styles_df = variants_df.groupBy("style_code").agg(
        F.min_by(F.struct("entry_id", *STYLE_ATTRIBUTES), "entry_id").alias("first"),
        F.sum("entries").alias("entry_count"),
        F.count("*").alias("variant_count"),
    )
    return styles_df.select("style_code", "first.*", "entry_count", "variant_count")
