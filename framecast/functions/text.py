"""Clean and classify free text from spreadsheets and feeds."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
MISSING = "missing"

# Characters with the Unicode White_Space property, as a string and as a regex.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

_DIGITS_PATTERN = r"\A[0-9]{1,9}\z"
_NUMBER_PATTERN = rf"\A{WHITESPACE_PATTERN}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{WHITESPACE_PATTERN}*+\z"


class KeywordRule(NamedTuple):
    """Rule that assigns ``label`` to text that contains ``keyword`` but not ``unless``."""

    keyword: str
    label: str
    unless: str | None = None


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null if invalid.

    Stricter than a cast, which would also accept ``NaN``, ``Infinity`` and ``7d``.
    """
    value = strip(text).try_cast("double")
    validated = F.when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )
    # Fast path: nearly all cells contain only digits, which are several times cheaper to parse as an integer.
    return F.when(
        text.rlike(_DIGITS_PATTERN), text.try_cast("int").cast("double")
    ).otherwise(validated)


def capitalize(text: Column) -> Column:
    """Upper-case the first character and lower-case all others, even in later words."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def classify(
    text: Column, rules: Iterable[KeywordRule], default: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default``. Null text matches no rule."""
    case_expr = None
    for keyword, label, unless in rules:
        matches = text.contains(keyword)
        if unless is not None:
            matches &= ~text.contains(unless)
        case_expr = (
            F.when(matches, label)
            if case_expr is None
            else case_expr.when(matches, label)
        )
    return (
        F.lit(default).cast("string")
        if case_expr is None
        else case_expr.otherwise(default)
    )


def map_values(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up ``value`` in a small mapping, returning ``default`` for null and unmapped values."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *[F.lit(item) for pair in mapping.items() for item in pair]
    )
    return F.coalesce(F.try_element_at(lookup_map, value), F.lit(default))


def fill_unknown(label: Column, *placeholders: str) -> Column:
    """Replace null and the given placeholder labels with ``Unknown``."""
    valid_label = F.when(~label.isin(*placeholders), label) if placeholders else label
    return F.coalesce(valid_label, F.lit(UNKNOWN))


def as_category(value: Column) -> Column:
    """Cast a value to a categorical string, treating null as its own category."""
    return F.coalesce(value.cast("string"), F.lit(MISSING))
