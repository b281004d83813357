"""Helpers for matching and normalizing column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and upper-case every column name, raising ``ValueError`` if this creates duplicates."""
    names = [name.strip().upper() for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"columns differ only in case or padding: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def match_column_names(
    names: Iterable[str],
    *,
    prefixes: Sequence[str] = (),
    parts: Sequence[str] = (),
    exact: Sequence[str] = (),
) -> tuple[str, ...]:
    """Return the distinct names that match a prefix, substring or exact name, preserving input order."""
    return tuple(
        name
        for name in dict.fromkeys(names)
        if name.startswith(tuple(prefixes))
        or any(substring in name for substring in parts)
        or name in exact
    )
