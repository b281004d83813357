"""Select forecasts for review and submit them to an LLM."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framecast.domain import MONTH_COL, TARGET
from framecast.functions.quantities import mae
from framecast.operators.concurrency import ensure_min_partitions
from framecast.operators.ordering import top_k, top_k_per_group, with_global_row_number
from framecast.plans.demand.products import with_style_attributes
from framecast.plans.review.accuracy import CONTEXT_COLUMNS, get_forecasts_with_actuals
from framecast.plans.review.prompts import prompts_for
from framecast.plans.review.replies import VERDICT, judge_replies, with_verdict
from framecast.plans.review.respondents import (
    HostedModel,
    Respondent,
    TextReviewer,
    make_live_respondent,
    dry_run_reply,
    make_replay_respondent,
)
from framecast.sources.inputs import read_input
from framecast.sources.scratch import materialize
from framecast.sources.workspace import Workspace

RESPONSE_SCHEMA = "forecast_id bigint, reply_text string, error_text string"

TOP_REVIEW_COLUMNS = (
    "review_rank",
    "forecast_id",
    "style_text",
    "color_base",
    "color_finish",
    "region_code",
    MONTH_COL,
    TARGET,
    "forecast_quantity",
    *VERDICT,
    "mae_before",
    "mae_after",
)


def review_top_forecasts(
    workspace: Workspace, output_name: str, respondent: Respondent, count: int
) -> DataFrame:
    """Review the forecasts with the highest actual demand, then save and export them with their context.

    Ranking by actuals is only suitable for backtesting. Use ``review_queue`` to rank live forecasts.
    """
    top_forecasts = top_k(
        get_forecasts_with_actuals(workspace),
        [F.desc(TARGET), "forecast_id"],
        count,
        "review_rank",
    )
    enriched = with_style_attributes(
        prompts_for(workspace, top_forecasts), workspace.input("frame_styles")
    )
    prompts = enriched.select(
        *top_forecasts.drop(TARGET).columns, *CONTEXT_COLUMNS, "facts", "prompt"
    )
    reviewed = with_verdict(respondent(materialize(prompts)))
    global_window = Window.partitionBy()
    metrics = {
        "mae_before": mae(F.col("forecast_quantity") - F.col(TARGET)).over(
            global_window
        ),
        "mae_after": mae(F.col("reviewed_quantity") - F.col(TARGET)).over(
            global_window
        ),
    }
    saved_reviews = workspace.table(output_name).replace(
        reviewed.withColumns(metrics).drop("facts", "prompt")
    )
    workspace.export(output_name).replace(saved_reviews)
    return saved_reviews


def top_forecast_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    respondent: Respondent | None = None,
    count: int = 5,
) -> DataFrame:
    """Review the highest-volume forecasts and compare errors, replaying recorded replies by default."""
    workspace = Workspace(spark, data_dir, out_dir)
    respondent = respondent or make_replay_respondent(workspace.input("review_replies"))
    return review_top_forecasts(workspace, "top_review", respondent, count).select(
        *TOP_REVIEW_COLUMNS
    )


def hosted_model_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """Review the highest-volume forecasts with the hosted model configured in the Spark session.

    If a call fails or no endpoint is configured, the forecast is left unchanged and ``error_text`` is set.
    """
    respondent = make_live_respondent(
        HostedModel.from_settings(spark), calls_per_task=5
    )
    reviewed = review_top_forecasts(
        Workspace(spark, data_dir, out_dir), "hosted_review", respondent, count
    )
    return reviewed.select(*TOP_REVIEW_COLUMNS, "error_text")


def bulk_forecast_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reviewer: TextReviewer = dry_run_reply,
    batch_size: int = 20_000,
    calls_per_task: int = 1,
) -> DataFrame:
    """Submit every issued forecast to a reviewer (the dry-run reviewer by default).

    Responses, including failures, are saved in batches of ``batch_size`` rows. A restart skips
    forecasts that already have a saved response, so an interruption repeats at most one batch of calls.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    forecasts = workspace.input("issued_forecasts")
    response_table = workspace.table("answers", RESPONSE_SCHEMA)
    unreviewed = with_global_row_number(
        forecasts.join(response_table.read(), "forecast_id", "left_anti"),
        ["forecast_id"],
        "place",
    )
    batch_id_col = F.floor((F.col("place") - 1) / batch_size).alias("instalment")
    pending = materialize(
        prompts_for(workspace, unreviewed).select(
            "forecast_id", "prompt", batch_id_col
        ),
        ["instalment"],
    )
    respondent = make_live_respondent(reviewer, calls_per_task)
    for batch_id in range(math.ceil(pending.count() / batch_size)):
        response_table.append(
            respondent(
                ensure_min_partitions(pending.filter(F.col("instalment") == batch_id))
            )
        )
    verdicts = judge_replies(response_table.read(), forecasts)
    return verdicts.select("forecast_id", "forecast_quantity", *VERDICT, "error_text")


def review_queue(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Select the largest forecasts per month and region for review before actuals are available."""
    forecasts = read_input(spark, data_dir, "issued_forecasts")
    group_cols = [MONTH_COL, "region_code"]
    order_by = [F.desc("forecast_quantity"), "forecast_id"]
    queue = top_k_per_group(forecasts, group_cols, order_by, count, "queue_rank")
    return queue.select(
        *group_cols, "queue_rank", "forecast_id", "style_text", "forecast_quantity"
    )
