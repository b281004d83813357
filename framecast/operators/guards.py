"""Fail-fast checks against writing incorrect results or collecting too many rows to the driver."""

from pyspark.sql import DataFrame, Row


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising instead of truncating if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def require_same_row_count(
    input_df: DataFrame, output_df: DataFrame, step_name: str
) -> None:
    """Raise if a step that should only add columns has changed the row count."""
    expected = input_df.count()
    actual = output_df.count()
    if actual != expected:
        raise ValueError(f"{step_name} turned {expected} rows into {actual}")
