"""Monthly time series operators: totals, targets, lags, smoothing and growth rates.

The window functions expect one row per series and month. Window size is then bounded by the
number of months, regardless of how many raw rows the series had.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from framecast.domain import MONTH_COL
from framecast.functions.dates import month_index

# Added to the denominator in ``momentum``.
MOMENTUM_EPSILON = 1e-9


def monthly_window(*key: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by month."""
    return Window.partitionBy(*key).orderBy(MONTH_COL)


def pack_monthly_totals(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Sum ``value_col`` per key and month, packed as one row per key and year.

    ``value_col`` becomes an array of twelve totals: 0 for a month whose values are all null, and null
    for a month without rows. Keys are much wider than values, so this shuffles far fewer bytes than
    one row per month, and columns derived from the key are computed once per key and year.
    """
    values_df = df.select(
        *key,
        F.year(MONTH_COL).alias("year"),
        F.month(MONTH_COL).alias("month"),
        F.coalesce(value_col, F.lit(0)).alias("figure"),
    )
    monthly_totals = [
        F.expr(f"sum(figure) FILTER (WHERE month = {month})") for month in range(1, 13)
    ]
    return values_df.groupBy(*key, "year").agg(F.array(monthly_totals).alias(value_col))


def unpack_monthly_totals(packed_df: DataFrame, value_col: str) -> DataFrame:
    """Explode the output of ``pack_monthly_totals`` into one row per month with a non-null total."""
    other_cols = [name for name in packed_df.columns if name not in ("year", value_col)]
    exploded_df = packed_df.select(
        *other_cols, "year", F.posexplode_outer(value_col).alias("slot", value_col)
    )
    month_start = F.make_date("year", F.col("slot") + 1, F.lit(1))
    return exploded_df.filter(F.col(value_col).isNotNull()).select(
        *other_cols, month_start.alias(MONTH_COL), value_col
    )


def years_to_histories(
    packed_df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate the output of ``pack_monthly_totals`` into one ``history`` array per key, sorted by month."""

    def to_month_entries(year: Column) -> Column:
        def make_entry(total: Column, index: Column) -> Column:
            return F.struct(
                F.make_date(year["year"], index + 1, F.lit(1)).alias(MONTH_COL),
                total.alias(value_col),
            )

        return F.filter(
            F.transform(year[value_col], make_entry),
            lambda entry: entry[value_col].isNotNull(),
        )

    history = F.flatten(
        F.transform(
            F.sort_array(F.collect_list(F.struct("year", value_col))), to_month_entries
        )
    )
    # Each key already has only one row per year, so map-side aggregation would not help.
    return packed_df.repartition(*key).groupBy(*key).agg(history.alias("history"))


def collect_histories(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Aggregate one row per key and month into one ``history`` array per key, sorted by month."""
    history = F.sort_array(F.collect_list(F.struct(MONTH_COL, value_col))).alias(
        "history"
    )
    # Spark uses sort-based aggregation here. Grouping by a hash first avoids most string comparisons on the key.
    return (
        df.groupBy(F.xxhash64(*key).alias("_key_hash"), *key)
        .agg(history)
        .drop("_key_hash")
    )


def unpack_with_forward_sum(
    history_df: DataFrame, value_col: str, horizon: int, output_col: str
) -> DataFrame:
    """Explode histories into monthly rows, adding the sum of the next ``horizon`` entries as ``output_col``.

    Months with an incomplete horizon are dropped. This is equivalent to ``forward_sum`` with nulls
    filtered out, but needs neither a sort nor a window.
    """
    other_cols = [column for column in history_df.columns if column != "history"]
    exploded_df = history_df.select(
        "*", F.posexplode_outer("history").alias("place", "month")
    )
    leads = [
        F.get("history", F.col("place") + offset)[value_col]
        for offset in range(1, horizon + 1)
    ]
    is_complete = F.col("place") + horizon < F.size("history")
    return exploded_df.filter(is_complete).select(
        *other_cols, "month.*", reduce(operator.add, leads).alias(output_col)
    )


def densify(
    totals_df: DataFrame, key: Sequence[str], value_col: str, months_df: DataFrame
) -> DataFrame:
    """Return one row per series and month in ``months_df``, filling missing totals with 0."""
    calendar = months_df.agg(F.collect_set(MONTH_COL)).scalar()
    totals_by_month = F.map_from_entries(F.collect_list(F.struct(MONTH_COL, value_col)))
    return (
        totals_df.groupBy(*key)
        .agg(totals_by_month.alias("_history"))
        .withColumn(MONTH_COL, F.explode(calendar))
        .withColumn(
            value_col, F.coalesce(F.try_element_at("_history", MONTH_COL), F.lit(0))
        )
        .drop("_history")
    )


def forward_sum(value_col: str, window: WindowSpec, horizon: int) -> Column:
    """Return the sum over the next ``horizon`` rows, or null if any of them is missing or null."""
    return reduce(
        operator.add,
        [F.lead(value_col, offset).over(window) for offset in range(1, horizon + 1)],
    )


def calendar_range_window(key: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a per-series range window from ``start`` to ``end`` calendar months relative to the current row."""
    return (
        Window.partitionBy(*key)
        .orderBy(month_index(F.col(MONTH_COL)))
        .rangeBetween(start, end)
    )


def trailing_mean(value_col: str, key: Sequence[str], months: int = 3) -> Column:
    """Return the rounded mean of the previous ``months`` calendar months, or null if any has no value."""
    window = calendar_range_window(key, -months, -1)
    return F.when(
        F.count(value_col).over(window) == months,
        F.round(F.avg(value_col).over(window)),
    )


def value_at_month_offset(value_col: str, key: Sequence[str], offset: int) -> Column:
    """Return the series value ``offset`` calendar months later, or earlier if ``offset`` is negative."""
    return F.first(value_col).over(calendar_range_window(key, offset, offset))


def pct_change(previous: Column, current: Column) -> Column:
    """Return the percentage change, or null if either value is null or ``previous`` is 0."""
    return 100 * (F.try_divide(current, previous) - 1)


def lag_or_zero(value_col: str, window: WindowSpec, offset: int) -> Column:
    """Return the value ``offset`` rows earlier, or 0 if it is missing or null."""
    return F.coalesce(F.lag(value_col, offset).over(window), F.lit(0))


def momentum(current: Column, lagged: Column) -> Column:
    """Return the growth rate relative to ``lagged``, or 0 if ``lagged`` is 0 or either value is null."""
    growth = (current.cast("double") - lagged) / (lagged + MOMENTUM_EPSILON)
    return F.coalesce(F.when(lagged != 0, growth), F.lit(0.0))
