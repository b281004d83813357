"""Helpers for month labels, date parsing and season flags."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from framecast.domain import SEASONS
from framecast.functions.text import WHITESPACE_PATTERN, strip

_MONTH_LABEL_PATTERN = r"\A(?:0[1-9]|1[0-2])/[0-9]{4}\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def month_of_label(label: Column) -> Column:
    """Parse a strict ``MM/yyyy`` label to the first day of that month, or null if invalid."""
    year = F.substring(label, 4, 4)
    month = F.substring(label, 1, 2)
    first_day = F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1))
    return F.when(label.rlike(_MONTH_LABEL_PATTERN), first_day)


def month_labels_after(start: date, end: date, num_months: int) -> list[str]:
    """Return ``MM/yyyy`` labels from the month after ``start`` through ``num_months`` months after ``end``."""
    month_indices = range(
        12 * start.year + start.month, 12 * end.year + end.month + num_months
    )
    return [f"{index % 12 + 1:02d}/{index // 12:04d}" for index in month_indices]


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd``, ``M/d/yyyy`` or ``yyyy-MM`` string to a date, or null if invalid."""
    reordered = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    iso_text = F.when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_US_DATE_PATTERN), reordered
    )
    return iso_text.try_cast("date")


def trailing_date(text: Column) -> Column:
    """Return the date at the end of a string such as ``Spring launch 2025-03-01``, or null."""
    return parse_date(F.element_at(F.split(strip(text), WHITESPACE_PATTERN), -1))


def is_first_of_month(date_col: Column) -> Column:
    """Check whether a date is the first day of its month."""
    return F.dayofmonth(date_col) == 1


def month_index(date_col: Column) -> Column:
    """Return a month index in which consecutive months differ by one."""
    return 12 * F.year(date_col) + F.month(date_col)


def season_flags(
    date_col: Column, seasons: Mapping[str, Sequence[int]] = SEASONS
) -> dict[str, Column]:
    """Return one 0/1 indicator column per season, for use with ``withColumns``."""
    month = F.month(date_col)
    return {
        flag: F.when(month.isin(*months), 1).otherwise(0)
        for flag, months in seasons.items()
    }
