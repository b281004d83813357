"""Accuracy of issued forecasts against actual demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.domain import (
    HORIZON_MONTHS,
    MONTH_COL,
    PANEL_KEY_COLS,
    SERIES_KEY_COLS,
    TARGET,
)
from framecast.functions.quantities import error_metrics, clip_at_zero, mae
from framecast.functions.text import MISSING
from framecast.operators.joins import join_monthly, join_dimension
from framecast.operators.ordering import top_and_bottom_k
from framecast.operators.profiling import stack_as_text
from framecast.operators.timeseries import calendar_range_window
from framecast.plans.demand.products import with_brand
from framecast.plans.demand.training import build_target_rows, build_training_rows
from framecast.plans.review.prompts import QUOTED_SIGNALS
from framecast.sources.workspace import Workspace

CONTEXT_COLUMNS = (
    "frame_size",
    "color_base",
    "color_finish",
    "segment",
    "brand_name",
    "shape",
    "frame_type",
    "material",
    *QUOTED_SIGNALS.values(),
    TARGET,
)

# Columns that planners use to identify a forecast.
FORECAST_COLUMNS = (
    "forecast_id",
    "style_text",
    "region_code",
    MONTH_COL,
    "forecast_quantity",
)


def with_context(
    forecasts: DataFrame,
    training_df: DataFrame,
    columns: Sequence[str] = CONTEXT_COLUMNS,
) -> DataFrame:
    """Left-join training columns to the forecasts by series and month; unmatched forecasts get nulls."""
    # Forecasts cover few of the training months, so filter out the rest before the large shuffle.
    forecast_months = forecasts.select(MONTH_COL).distinct()
    context = join_monthly(
        training_df.select(*PANEL_KEY_COLS, *columns), forecast_months, "left_semi"
    )
    return join_dimension(forecasts, context, PANEL_KEY_COLS).select(
        *forecasts.columns, *columns
    )


def get_forecasts_with_actuals(workspace: Workspace) -> DataFrame:
    """Return the issued forecasts whose four-month horizon has elapsed, with their actual demand."""
    return with_context(
        workspace.input("issued_forecasts"), build_target_rows(workspace), [TARGET]
    ).dropna(subset=TARGET)


def forecast_context_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every issued forecast with product features, two search signals and actual demand."""
    workspace = Workspace(spark, data_dir)
    return with_context(
        workspace.input("issued_forecasts"), build_training_rows(workspace)
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error metrics overall and by region, brand and month in a single aggregation."""
    eval_df = with_brand(
        get_forecasts_with_actuals(Workspace(spark, data_dir))
    ).withColumn("all", F.lit("all"))
    scope_cols = ["all", "region_code", "brand_name", MONTH_COL]
    metrics = error_metrics(clip_at_zero(F.col("forecast_quantity")), F.col(TARGET))
    return (
        stack_as_text(
            eval_df, scope_cols, "scope_name", keep=["forecast_quantity", TARGET]
        )
        .fillna(MISSING, "value_text")
        .groupBy("scope_name", "value_text")
        .agg(F.count("*").alias("forecast_count"), *metrics)
    )


def naive_forecast_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAE of the issued forecasts with two naive baselines, per region.

    ``recent`` uses the last four months of demand; ``last_year`` uses the forecast period one year earlier.
    Only forecasts with both baselines are compared. Positive ``skill`` means the forecasts beat both.
    """

    def sum_demand_between(start_offset: int, end_offset: int) -> Column:
        window = calendar_range_window(SERIES_KEY_COLS, start_offset, end_offset)
        return F.when(
            F.count("demand").over(window) == HORIZON_MONTHS,
            F.sum("demand").over(window),
        )

    workspace = Workspace(spark, data_dir)
    baselines = {
        "recent": sum_demand_between(1 - HORIZON_MONTHS, 0),
        "last_year": sum_demand_between(-11, HORIZON_MONTHS - 12),
    }
    eval_df = with_context(
        workspace.input("issued_forecasts"),
        build_target_rows(workspace).withColumns(baselines),
        [TARGET, *baselines],
    )
    metrics = [
        mae(clip_at_zero(F.col(name)) - F.col(TARGET)).alias(f"{name}_mae")
        for name in ("plan", *baselines)
    ]
    return (
        eval_df.dropna(subset=list(baselines))
        .withColumnRenamed("forecast_quantity", "plan")
        .groupBy("region_code")
        .agg(F.count("*").alias("forecast_count"), *metrics)
        .withColumn(
            "skill",
            1 - F.try_divide("plan_mae", F.least("recent_mae", "last_year_mae")),
        )
    )


def forecast_error_extremes(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the largest under-forecasts (``lowest``) and over-forecasts (``highest``)."""
    error = (F.col("forecast_quantity") - F.col(TARGET)).alias("forecast_error")
    errors_df = get_forecasts_with_actuals(Workspace(spark, data_dir)).select(
        *FORECAST_COLUMNS, TARGET, error
    )
    ranked = top_and_bottom_k(
        errors_df, F.col("forecast_error"), "forecast_id", count, "error_rank"
    )
    return ranked.select("direction", "error_rank", *errors_df.columns)
