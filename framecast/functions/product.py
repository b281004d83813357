"""Extract a frame's size, colour and brand from its product columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from framecast.domain import BRAND_TIERS, BRANDS
from framecast.functions.literals import typed_literal
from framecast.functions.text import (
    WHITESPACE_PATTERN,
    KeywordRule,
    classify,
    map_values,
    strip,
)

UNMAPPED_COLOR = "other"
UNNAMED_COLOR = "Don't know"

# Maps colour name substrings to finishes; unmatched names default to shiny.
FINISH_RULES = (
    KeywordRule("MATT", "matte"),
    KeywordRule("WOLF", "matte"),
    KeywordRule("SATIN", "satin"),
    KeywordRule("BRUSH", "brushed"),
)

# Style text has the format code/size/colour. The size may be several numbers, a word, or absent.
_CODE_PATTERN = r"\A[^/]*+"
_NUMERIC_SIZES_PATTERN = (
    rf"(?:/{WHITESPACE_PATTERN}*+([0-9]++){WHITESPACE_PATTERN}*+(?=/|\z))++"
)
_WORD_SIZE_PATTERN = r"/[^/]*+(?=/)"

_RULE_ARRAY_TYPE = (
    "array<struct<place: int, keyword: string, label: string, unless: string>>"
)


def frame_size(style_text: Column) -> Column:
    """Return the last numeric size following the style code, or an empty string."""
    return F.coalesce(
        F.regexp_extract(style_text, _CODE_PATTERN + _NUMERIC_SIZES_PATTERN, 1),
        F.lit(""),
    )


def color_text(style_text: Column) -> Column:
    """Return the part of the style text after the code and size, or an empty string."""
    remainder = F.regexp_replace(
        style_text,
        f"{_CODE_PATTERN}(?:{_NUMERIC_SIZES_PATTERN}|{_WORD_SIZE_PATTERN})?/?",
        "",
    )
    return F.coalesce(strip(remainder), F.lit(""))


def normalize_color_name(text: Column) -> Column:
    """Upper-case a colour name for rule matching; blank values become null."""
    return F.when(strip(text) != "", F.upper(text))


def extract_primary_color(color_name: Column) -> Column:
    """Extract the first colour from a name delimited by ``/`` or ``-``."""
    return strip(F.substring_index(F.substring_index(color_name, "/", 1), "-", 1))


def find_matching_rules(primary_color: Column, rules: Iterable[KeywordRule]) -> Column:
    """Return the rules that match a primary colour, in order, each with its 1-based position in ``place``.

    The rules are filtered as a single array literal. With this many rules, one branch per rule would
    make the generated code too large for the JVM to compile.
    """

    def is_match(rule: Column) -> Column:
        is_excluded = primary_color.contains(rule["unless"]).eqNullSafe(True)
        return primary_color.contains(rule["keyword"]) & ~is_excluded

    rule_records = [
        {"place": position, **rule._asdict()}
        for position, rule in enumerate(rules, start=1)
    ]
    return F.filter(typed_literal(rule_records, _RULE_ARRAY_TYPE), is_match)


def color_family(primary_color: Column, rules: Iterable[KeywordRule]) -> Column:
    """Map a primary colour to its family using the first matching keyword rule."""
    family = F.coalesce(
        F.get(find_matching_rules(primary_color, rules), 0)["label"],
        F.lit(UNMAPPED_COLOR),
    )
    return F.when(primary_color == "", UNNAMED_COLOR).when(
        primary_color.isNotNull(), family
    )


def color_finish(color_name: Column) -> Column:
    """Classify the surface finish from keywords anywhere in the colour name."""
    return F.when(color_name.isNotNull(), classify(color_name, FINISH_RULES, "shiny"))


def is_multicolor(color_name: Column) -> Column:
    """Return 1 if a colour name lists a second colour, otherwise 0."""
    return F.when(
        color_name.rlike(rf"\A[^/-]*+[/-]{WHITESPACE_PATTERN}*+[^/-]"), 1
    ).otherwise(0)


def segment(brand_line: Column) -> Column:
    """Return ``Optical`` for prescription lines and ``Sun`` for all others."""
    return classify(brand_line, [KeywordRule("OPTICAL", "Optical")], "Sun")


def brand_name(brand_line: Column, brands: Mapping[str, str] = BRANDS) -> Column:
    """Return the brand that a brand line belongs to, or null if none matches."""
    return classify(
        brand_line, [KeywordRule(keyword, name) for keyword, name in brands.items()]
    )


def brand_tier(brand: Column, tiers: Mapping[str, str] = BRAND_TIERS) -> Column:
    """Look up a brand's market tier, defaulting to ``Other``."""
    return map_values(brand, tiers, "Other")


def lookalike_id(brand: Column, color: Column, material_no: Column) -> Column:
    """Build the grouping key for substitutable frames from brand, colour and material number."""
    return F.concat_ws(
        "_",
        F.coalesce(brand, F.lit("UnknownBrand")),
        F.coalesce(color, F.lit("UnknownColor")),
        F.coalesce(material_no, F.lit("UnknownMaterial")),
    )
