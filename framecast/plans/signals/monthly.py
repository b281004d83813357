"""The monthly signal table that demand rows and new products are joined to."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.domain import CATEGORY_SIGNALS, MONTH_COL, TERM_SIGNALS
from framecast.functions.dates import is_first_of_month, parse_date
from framecast.operators.dedupe import keep_first
from framecast.operators.timeseries import (
    value_at_month_offset,
    pct_change,
    trailing_mean,
)
from framecast.plans.signals.exports import SIGNAL_PREFIX, parse_signal_readings
from framecast.sources.workspace import Workspace

CATEGORY_MEANS = tuple(f"{name}_3m_avg" for name in CATEGORY_SIGNALS)
CATEGORY_CHANGES = tuple(f"{name}_pct_change" for name in CATEGORY_SIGNALS)
SIGNAL_COLUMNS = (*CATEGORY_SIGNALS, *CATEGORY_MEANS, *CATEGORY_CHANGES, *TERM_SIGNALS)
SIGNAL_SCHEMA = ", ".join(
    [f"{name} int" for name in CATEGORY_SIGNALS]
    + [f"{name} double" for name in (*CATEGORY_MEANS, *CATEGORY_CHANGES, *TERM_SIGNALS)]
)


def build_category_signals(trends: DataFrame) -> DataFrame:
    """Build one row per month with each category's interest, trailing mean and percent change.

    The percent change looks ahead one month, so it leaks future data and must not be used as a model
    feature. The windows need no partition key because there is only one row per month.
    """
    parsed = trends.withColumn(MONTH_COL, parse_date(F.col("time_text"))).drop(
        "time_text"
    )
    monthly_trends = keep_first(
        parsed.filter(is_first_of_month(F.col(MONTH_COL))), [MONTH_COL], ["row_no"]
    )
    means = [trailing_mean(name, key=[]) for name in CATEGORY_SIGNALS]
    changes = [
        pct_change(F.col(name), value_at_month_offset(name, [], 1))
        for name in CATEGORY_SIGNALS
    ]
    derived_cols = dict(zip(CATEGORY_MEANS + CATEGORY_CHANGES, means + changes))
    return monthly_trends.select(MONTH_COL, *CATEGORY_SIGNALS).withColumns(derived_cols)


def pivot_signals(readings: DataFrame, signals: Mapping[str, str]) -> DataFrame:
    """Pivot readings to one row per month; ``signals`` maps each output column to its signal name."""
    is_selected = F.col("signal_name").isin(list(signals.values())) & is_first_of_month(
        F.col("signal_date")
    )
    agg_exprs = [
        F.max(F.when(F.col("signal_name") == signal, F.col("interest"))).alias(column)
        for column, signal in signals.items()
    ]
    monthly_readings = readings.filter(is_selected).withColumnRenamed(
        "signal_date", MONTH_COL
    )
    return (
        monthly_readings.groupBy(MONTH_COL).agg(*agg_exprs)
        if agg_exprs
        else monthly_readings.select(MONTH_COL)
    )


def pivot_term_signals(
    readings: DataFrame, columns: Sequence[str] = TERM_SIGNALS
) -> DataFrame:
    """Apply ``pivot_signals`` to known terms, mapping signal ``Trend_x`` to column ``trend_x``."""
    return pivot_signals(
        readings,
        {column: SIGNAL_PREFIX + column[len(SIGNAL_PREFIX) :] for column in columns},
    )


def monthly_signals(workspace: Workspace) -> DataFrame:
    """Full outer join the category and term signals by month. Missing values stay null."""
    term_signals = pivot_term_signals(
        parse_signal_readings(workspace.input("trend_files"))
    )
    return build_category_signals(workspace.input("category_trends")).join(
        term_signals, MONTH_COL, "full"
    )


def monthly_signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly table of category and term search signals, with trailing means and percent changes."""
    return monthly_signals(Workspace(spark, data_dir))
