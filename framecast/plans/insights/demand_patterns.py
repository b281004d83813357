"""Demand distributions and their relationship to product attributes, seasons and search interest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framecast.domain import CATEGORY_SIGNALS, MONTH_COL, SEASONS, TARGET
from framecast.functions.dates import season_flags
from framecast.functions.quantities import clip_at_zero
from framecast.operators.joins import join_monthly, join_dimension
from framecast.operators.ordering import with_running_total
from framecast.operators.profiling import stack_as_text
from framecast.operators.statistics import Distribution, bootstrap_mean
from framecast.plans.demand.feed import booked_lines, monthly_totals
from framecast.plans.demand.panel import build_monthly_demand
from framecast.plans.demand.products import with_brand
from framecast.plans.demand.training import (
    build_targets_with_product_attributes,
    build_targets_with_style_attributes,
    build_target_rows,
)
from framecast.plans.signals.exports import parse_signal_readings
from framecast.plans.signals.monthly import build_category_signals, pivot_term_signals
from framecast.sources.inputs import read_input
from framecast.sources.scratch import materialize
from framecast.sources.workspace import Workspace

COMPARED_ATTRIBUTES = (
    "brand_name",
    "color_base",
    "color_finish",
    "shape",
    "frame_type",
    "frame_size",
    *SEASONS,
)
Z_SCORE_95 = 1.96

# ABC classification thresholds: cumulative share of demand covered by class A, and by classes A and B.
CLASS_A_PCT = 80
CLASS_B_PCT = 95

PERCENTILES = (50, 90, 99)
# Limits the rank error of the approximate percentiles to 1/10,000 of a region's rows.
PERCENTILE_ACCURACY = 10_000


def mean_demand_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly demand per segment and attribute value, with a 95% margin of error."""
    partial_stats = (
        build_targets_with_style_attributes(Workspace(spark, data_dir))
        .groupBy("segment", *COMPARED_ATTRIBUTES)
        .agg(
            F.count("*").alias("rows"),
            F.sum("demand").alias("total"),
            F.var_pop("demand").alias("variance"),
        )
    )
    # Pre-aggregate by attribute combination, because unpivoting copies each row once per attribute.
    group_cols = ["attribute_name", "value_text", "segment"]
    row_count = F.col("rows")
    group_mean = F.sum("total").over(Window.partitionBy(*group_cols)) / F.sum(
        row_count
    ).over(Window.partitionBy(*group_cols))
    return (
        stack_as_text(
            partial_stats,
            COMPARED_ATTRIBUTES,
            "attribute_name",
            keep=["segment", "rows", "total", "variance"],
        )
        .dropna(subset="value_text")
        .withColumn(
            "squares",
            row_count
            * (F.col("variance") + (F.col("total") / row_count - group_mean) ** 2),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(row_count).alias("row_count"),
            (F.sum("total") / F.sum(row_count)).alias("mean_demand"),
            F.sqrt(F.try_divide(F.sum("squares"), F.sum(row_count) - 1)).alias(
                "stddev_demand"
            ),
        )
        .withColumn(
            "margin_95", Z_SCORE_95 * F.col("stddev_demand") / F.sqrt("row_count")
        )
    )


def segment_signal_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each month's mean demand for optical and sun frames to the category search signals."""
    workspace = Workspace(spark, data_dir)
    segment = F.col("segment")
    demand = F.col("demand")
    means = (
        with_brand(build_target_rows(workspace))
        .groupBy(MONTH_COL)
        .agg(
            F.avg(F.when(segment == "Optical", demand)).alias("optical_mean_demand"),
            F.avg(F.when(segment == "Sun", demand)).alias("sun_mean_demand"),
        )
    )
    signals = build_category_signals(workspace.input("category_trends"))
    return join_monthly(means, signals.select(MONTH_COL, *CATEGORY_SIGNALS))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's mean demand relative to the segment mean, with its season flags.

    An index far from 1 with no flag set indicates seasonality that the model features do not capture.
    """
    panel = with_brand(build_monthly_demand(Workspace(spark, data_dir))).withColumns(
        season_flags(F.col(MONTH_COL))
    )
    totals = panel.groupBy(
        "segment", F.month(MONTH_COL).alias("month_of_year"), *SEASONS
    ).agg(F.count("*").alias("row_count"), F.sum("demand").alias("total"))
    return _with_relative_mean(totals, "segment", "mean_demand", "seasonal_index")


def style_volume_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank styles by descending demand and assign ABC classes by the cumulative share of preceding styles.

    Forecast errors cost the most in class A. Styles with net returns count as zero demand.
    """
    panel = build_monthly_demand(Workspace(spark, data_dir))
    style_totals = panel.groupBy("style_code").agg(
        F.sum("demand").alias("total_demand")
    )
    volumes = materialize(
        style_totals.withColumn("volume", clip_at_zero(F.col("total_demand")))
    )
    total_volume = volumes.agg(F.sum("volume")).scalar()
    keyed_volumes = volumes.withColumn("rank_key", -F.col("total_demand"))
    ranked = with_running_total(
        keyed_volumes, ["rank_key", "style_code"], "volume", "so_far"
    )
    preceding_pct = F.try_divide(
        100 * (F.col("so_far") - F.col("volume")), total_volume
    )
    volume_class = (
        F.when(preceding_pct < CLASS_A_PCT, "A")
        .when(preceding_pct < CLASS_B_PCT, "B")
        .otherwise("C")
    )
    return ranked.select(
        *style_totals.columns,
        F.try_divide(100 * F.col("so_far"), total_volume).alias("cumulative_pct"),
        volume_class.alias("volume_class"),
    )


def demand_vs_signal(
    spark: SparkSession, data_dir: str, *, signal: str = "trend_benefit_eyewear"
) -> DataFrame:
    """Join total monthly demand to one term's search interest (benefit-funded glasses by default)."""
    workspace = Workspace(spark, data_dir)
    totals = (
        build_monthly_demand(workspace)
        .groupBy(MONTH_COL)
        .agg(F.sum("demand").alias("total_demand"))
    )
    # An unpartitioned window is cheap here because there is only one row per month.
    month_no = F.row_number().over(Window.orderBy(MONTH_COL)).alias("month_no")
    interest = pivot_term_signals(
        parse_signal_readings(workspace.input("trend_files")), [signal]
    )
    return join_monthly(totals.select(MONTH_COL, month_no, "total_demand"), interest)


def brand_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's percentage share of branded demand per region."""
    totals = (
        _build_targets_with_brand(spark, data_dir)
        .groupBy("region_code", "brand_name")
        .agg(F.sum("demand").alias("total_demand"))
    )
    region_total = F.sum("total_demand").over(Window.partitionBy("region_code"))
    return totals.withColumn(
        "share_pct", F.try_divide(100 * F.col("total_demand"), region_total)
    )


def demand_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Build an equal-width histogram of monthly demand, including outliers."""
    return Distribution(
        build_monthly_demand(Workspace(spark, data_dir)), "demand"
    ).histogram(bins)


def training_demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of demand in the training rows, deriving the bin count from its spread."""
    distribution = Distribution(build_target_rows(Workspace(spark, data_dir)), "demand")
    return distribution.histogram(distribution.suitable_bins())


def demand_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of monthly demand and count the rows above it."""
    distribution = Distribution(
        build_monthly_demand(Workspace(spark, data_dir)), "demand"
    )
    (p99,) = distribution.quantiles(0.99)
    return distribution.above(p99).select(
        F.lit(distribution.size).cast("bigint").alias("row_count"),
        F.lit(p99).cast("double").alias("p99_demand"),
        "rows_above",
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of the feed's monthly totals per region."""
    totals = monthly_totals(booked_lines(read_input(spark, data_dir, "demand_lines")))
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    region_stats = totals.groupBy("region_code").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("demand", probabilities, PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates"))
    return region_stats.select(
        "region_code",
        "row_count",
        by_percentile.alias("percentile_no", "demand_estimate"),
    ).select("region_code", "percentile_no", "row_count", "demand_estimate")


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly demand per brand and segment, with a 95% bootstrap confidence interval."""
    intervals = bootstrap_mean(
        _build_targets_with_brand(spark, data_dir), ["brand_name", "segment"], "demand"
    )
    return intervals.withColumnRenamed("mean", "mean_demand")


def cannibalization_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean four-month demand per frame by region and lookalike group size."""
    group_cols = [MONTH_COL, "lookalike_id"]
    targets = build_targets_with_product_attributes(Workspace(spark, data_dir))
    totals = materialize(
        targets.groupBy(*group_cols, "region_code").agg(
            F.count("*").alias("rows"), F.sum(TARGET).alias("total")
        )
    )
    curve_points = (
        join_dimension(
            totals,
            totals.groupBy(*group_cols).agg(F.sum("rows").alias("sibling_density")),
            group_cols,
        )
        .groupBy("region_code", "sibling_density")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("lookalike_id").alias("lookalike_count"),
            F.sum("total").alias("total"),
        )
    )
    return _with_relative_mean(
        curve_points, "region_code", "mean_demand_4m", "relative_demand"
    )


def _with_relative_mean(
    totals: DataFrame, partition_col: str, mean_col: str, ratio_col: str
) -> DataFrame:
    """Replace each group's ``total`` with its mean and that mean's ratio to the ``partition_col`` mean."""
    window = Window.partitionBy(partition_col)
    partition_mean = F.sum("total").over(window) / F.sum("row_count").over(window)
    means = totals.withColumn(mean_col, F.col("total") / F.col("row_count"))
    return means.withColumn(ratio_col, F.try_divide(mean_col, partition_mean)).drop(
        "total"
    )


def _build_targets_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_brand(build_target_rows(Workspace(spark, data_dir))).dropna(
        subset="brand_name"
    )
