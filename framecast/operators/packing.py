"""Packed tables, which let joins on group-level columns shuffle only one row per group."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Packed:
    """A DataFrame with one row per group, and the transform that expands it into individual rows.

    ``unpack`` must not shuffle, and must preserve any column added to ``groups``.
    """

    groups: DataFrame
    unpack: Transform

    @classmethod
    def of(cls, table: "DataFrame | Packed") -> "Packed":
        """Wrap a DataFrame as ``Packed``, treating each row as a group. Packed inputs are returned unchanged."""
        return table if isinstance(table, cls) else cls(table, lambda df: df)

    @cached_property
    def rows(self) -> DataFrame:
        """The unpacked DataFrame."""
        return self.unpack(self.groups)

    def transform(self, func: Transform) -> "Packed":
        """Like ``DataFrame.transform``, for a function that filters rows or adds columns after unpacking."""
        return Packed(self.groups, lambda groups_df: func(self.unpack(groups_df)))
