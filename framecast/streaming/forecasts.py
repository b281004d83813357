"""Streaming jobs that track booked demand and review overrides for issued forecasts."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from framecast.domain import HORIZON_MONTHS, MONTH_COL, PANEL_KEY_COLS
from framecast.functions.dates import month_labels_after
from framecast.operators.joins import join_dimension
from framecast.plans.demand.feed import monthly_totals, valid_lines
from framecast.plans.review.replies import RECENCY, judge_replies, latest_replies
from framecast.sources.scratch import cached
from framecast.sources.tables import KeyedTable
from framecast.sources.workspace import Workspace
from framecast.streaming.lines import deduplicate_lines
from framecast.streaming.runner import for_each_batch, replay

# Skip the label filter above this limit. A sentinel date such as 9999-12-31 would add thousands of labels to the plan.
MAX_SCAN_LABELS = 1200


def forecast_tracking(space: Workspace) -> KeyedTable:
    """Return the table of line counts, booked units and remaining units within each forecast's horizon."""
    schema = (
        "forecast_id bigint, forecast_quantity int, line_count bigint, booked_quantity bigint, "
        "remaining_quantity bigint"
    )
    return space.keyed_table("forecast_tracking", ["forecast_id"], schema)


def review_overrides(space: Workspace) -> KeyedTable:
    """Return the table holding the latest review outcome for each forecast that has a reply."""
    schema = (
        "forecast_id bigint, reply_id bigint, review_status string, reviewed_quantity bigint, "
        "replied_at timestamp_ntz"
    )
    return space.keyed_table("review_overrides", ["forecast_id"], schema)


def forecast_tracking_writers(
    space: Workspace, lines: DataFrame
) -> list[DataStreamWriter]:
    """Create the writers that update ``forecast_tracking``.

    Lines are never joined directly to forecasts. Each is aggregated into the running totals of the four
    forecast months whose horizon covers it, and only the updated totals are joined to the forecasts.
    """
    forecasts = space.input("issued_forecasts").withColumn(
        MONTH_COL, F.trunc(MONTH_COL, "month")
    )
    table = forecast_tracking(space)
    min_month, max_month = _initialize_tracking_table(table, forecasts)

    def upsert_batch(updated_totals: DataFrame, _: int) -> None:
        # Cache eagerly: streaming state is only updated when the batch is consumed, which the join might skip.
        with cached(updated_totals):
            table.upsert(
                _with_booking_progress(
                    join_dimension(forecasts, updated_totals, PANEL_KEY_COLS, "inner")
                )
            )

    if (
        min_month
        and len(labels := month_labels_after(min_month, max_month, HORIZON_MONTHS))
        <= MAX_SCAN_LABELS
    ):
        # Unlike a filter on the parsed month, a filter on raw labels can be pushed down to skip row groups.
        lines = lines.filter(F.col("month_label").isin(labels))
    in_horizon = F.col(MONTH_COL).between(
        F.add_months(F.lit(min_month), 1),
        F.add_months(F.lit(max_month), HORIZON_MONTHS),
    )
    booked_lines = deduplicate_lines(
        valid_lines(lines)
        .filter(in_horizon)
        .select("line_id", *PANEL_KEY_COLS, "quantity")
    )
    forecast_months = F.array(
        [F.add_months(MONTH_COL, -offset) for offset in range(1, HORIZON_MONTHS + 1)]
    )
    totals = monthly_totals(
        booked_lines.withColumn(MONTH_COL, F.explode(forecast_months)).filter(
            F.col(MONTH_COL).between(min_month, max_month)
        )
    )
    return [
        for_each_batch(space, "forecast_tracking", totals, upsert_batch).outputMode(
            "update"
        )
    ]


def review_override_writers(
    space: Workspace, replies: DataFrame
) -> list[DataStreamWriter]:
    """Create the writers that update ``review_overrides``. A late-arriving reply never overwrites a newer one."""
    forecasts = space.input("issued_forecasts")
    table = review_overrides(space)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert_newer(judge_replies(latest_replies(batch), forecasts), RECENCY)

    return [for_each_batch(space, "review_overrides", replies, upsert_batch)]


def stream_forecast_tracking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream demand lines and return the demand booked to date within each forecast's four-month horizon."""
    space = Workspace(spark, data_dir, out_dir)
    replay(space, "demand_lines", forecast_tracking_writers, state_partitions)
    return forecast_tracking(space).read()


def stream_review_overrides(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream retried, duplicate and out-of-order replies and return each forecast's current override."""
    space = Workspace(spark, data_dir, out_dir)
    replay(space, "review_replies", review_override_writers, state_partitions)
    return review_overrides(space).read().drop("replied_at")


def _initialize_tracking_table(
    table: KeyedTable, forecasts: DataFrame
) -> tuple[date | None, date | None]:
    """Seed the table with zero bookings if it is new, and return the min and max forecast month in the same scan."""
    bounds = F.min(MONTH_COL).alias("first"), F.max(MONTH_COL).alias("last")
    if table.exists():
        return tuple(forecasts.agg(*bounds).first())
    observation = Observation()
    initial_totals = forecasts.observe(observation, *bounds).withColumns(
        {"demand": F.lit(0), "line_count": F.lit(0)}
    )
    table.replace(_with_booking_progress(initial_totals))
    return observation.get["first"], observation.get["last"]


def _with_booking_progress(totals: DataFrame) -> DataFrame:
    booked_quantity = F.col("demand").cast("bigint")
    return totals.withColumns(
        {
            "booked_quantity": booked_quantity,
            "remaining_quantity": F.col("forecast_quantity") - booked_quantity,
        }
    )
