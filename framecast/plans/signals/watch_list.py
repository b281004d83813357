"""Search interest for watch list terms, where newer exports supersede overlapping older ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.domain import MONTH_COL, SIGNAL_LAGS
from framecast.functions.dates import is_first_of_month
from framecast.operators.dedupe import keep_last
from framecast.operators.joins import join_monthly
from framecast.operators.statistics import correlation
from framecast.operators.timeseries import (
    monthly_window,
    lag_or_zero,
    momentum,
    value_at_month_offset,
    pct_change,
    trailing_mean,
)
from framecast.plans.demand.feed import total_quantity, valid_lines
from framecast.sources.inputs import read_input
from framecast.sources.tables import KeyedTable
from framecast.sources.workspace import Workspace

TERM_MONTH_KEY = ("term", MONTH_COL)
INTEREST_SCHEMA = "term string, month_start date, interest int, export_id bigint"


def get_latest_interest(exports: DataFrame) -> DataFrame:
    """Return the latest exported value for each term and month, even if it is null."""
    monthly_exports = exports.filter(is_first_of_month(F.col(MONTH_COL)))
    return keep_last(
        monthly_exports.select(*TERM_MONTH_KEY, "interest", "export_id"),
        TERM_MONTH_KEY,
        ["export_id"],
    )


def upsert_exports(table: KeyedTable, exports: DataFrame) -> None:
    """Upsert exports into the search interest table. Idempotent and safe for out-of-order exports."""
    table.upsert_newer(get_latest_interest(exports), ["export_id"])


def search_interest_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the older and then the newer half of the exports, and return the resulting table."""
    workspace = Workspace(spark, data_dir, out_dir)
    exports = workspace.input("search_interest")
    table = workspace.keyed_table("search_interest", TERM_MONTH_KEY, INTEREST_SCHEMA)
    median_export_id = exports.agg(F.percentile_approx("export_id", 0.5)).first()[0]
    upsert_exports(table, exports.filter(F.col("export_id") <= median_export_id))
    upsert_exports(table, exports.filter(F.col("export_id") > median_export_id))
    return table.read()


def search_lags_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's interest lagged by three and six rows, and its momentum over each lag."""
    lag_cols = {
        f"lag{lag}": lag_or_zero("interest", monthly_window("term"), lag)
        for lag in SIGNAL_LAGS
    }
    momentum_cols = {
        f"momentum_{lag}m": momentum(F.col("interest"), F.col(f"lag{lag}"))
        for lag in SIGNAL_LAGS
    }
    return (
        _read_latest_interest(spark, data_dir)
        .withColumns(lag_cols)
        .withColumns(momentum_cols)
    )


def search_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's mean interest over the preceding three calendar months."""
    moving_avg = trailing_mean("interest", ["term"]).cast("int")
    return _read_latest_interest(spark, data_dir).withColumn("avg_3m", moving_avg)


def search_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's percent change to the next calendar month and from the previous one."""
    interest = F.col("interest")
    return _read_latest_interest(spark, data_dir).withColumns(
        {
            "next_pct_change": pct_change(
                interest, value_at_month_offset("interest", ["term"], 1)
            ),
            "previous_pct_change": pct_change(
                value_at_month_offset("interest", ["term"], -1), interest
            ),
        }
    )


def search_term_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate total demand with each term's interest lagged by zero, three and six months."""
    lines = valid_lines(read_input(spark, data_dir, "demand_lines"))
    deduped_lines = lines.select("line_id", MONTH_COL, "quantity").distinct()
    totals = deduped_lines.groupBy(MONTH_COL).agg(total_quantity().alias("total"))
    lagged_interest = (
        _read_latest_interest(spark, data_dir)
        .withColumn("lag_months", F.explode(F.lit([0, *SIGNAL_LAGS])))
        .withColumn(MONTH_COL, F.add_months(MONTH_COL, F.col("lag_months")))
    )
    return (
        join_monthly(lagged_interest, totals)
        .groupBy("term", "lag_months")
        .agg(
            F.regr_count("total", "interest").alias("pair_count"),
            correlation(F.col("total"), F.col("interest")).alias("correlation"),
        )
    )


def _read_latest_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_interest(read_input(spark, data_dir, "search_interest")).drop(
        "export_id"
    )
