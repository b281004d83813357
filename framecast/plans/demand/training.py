"""Build the training table: panel rows with a known four-month target, plus all model features."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.domain import (
    HORIZON_MONTHS,
    MONTH_COL,
    PANEL_KEY_COLS,
    SEASONS,
    SERIES_KEY_COLS,
    STYLE_ATTRIBUTES,
    TARGET,
)
from framecast.functions.dates import season_flags
from framecast.operators.concurrency import run_concurrently, scoped_scan_split_size
from framecast.operators.joins import join_monthly
from framecast.operators.ordering import with_blockwise_forward_sum
from framecast.operators.packing import Packed
from framecast.operators.timeseries import (
    monthly_window,
    collect_histories,
    forward_sum,
    years_to_histories,
    unpack_with_forward_sum,
)
from framecast.plans.demand.panel import (
    ENRICHED_ROW_GROUP_ROWS,
    ENRICHED_INPUTS,
    ENRICHED_SCHEMA,
    GRID_KEY_COLS,
    GRID_SORT_COLS,
    partition_monthly_demand,
    load_or_build_enriched_panel,
    pack_demand_by_year,
)
from framecast.plans.demand.products import (
    load_color_rules,
    with_tier_and_lookalike_id,
    with_product_attributes,
    with_style_attributes,
)
from framecast.plans.signals.monthly import SIGNAL_COLUMNS, monthly_signals
from framecast.sources.scratch import materialize
from framecast.sources.workspace import Workspace

TRAINING_INPUTS = (*ENRICHED_INPUTS, "frame_styles")
TRAINING_SCHEMA = ", ".join(
    [
        ENRICHED_SCHEMA,
        *[f"{name} string" for name in STYLE_ATTRIBUTES],
        *[f"{flag} int" for flag in SEASONS],
        f"{TARGET} double",
    ]
)


def with_known_target(panel_df: DataFrame) -> DataFrame:
    """Add the target (demand summed over the series' next four rows) and drop rows with an incomplete horizon."""
    target = forward_sum("demand", monthly_window(*SERIES_KEY_COLS), HORIZON_MONTHS)
    return panel_df.withColumn(TARGET, target).filter(F.col(TARGET).isNotNull())


def with_style_and_season(df: DataFrame, styles_df: DataFrame) -> DataFrame:
    """Add the style attributes and the season flags for each row's month."""
    return with_style_attributes(df, styles_df).withColumns(
        season_flags(F.col(MONTH_COL))
    )


def build_target_rows(
    workspace: Workspace, yearly_df: DataFrame | None = None
) -> DataFrame:
    """Build the training keys, demand and target from the report, or from its aggregate ``yearly_df`` if given."""
    return unpack_with_forward_sum(
        _build_histories(workspace, yearly_df), "demand", HORIZON_MONTHS, TARGET
    )


def build_targets_with_product_attributes(workspace: Workspace) -> DataFrame:
    """Like ``build_target_rows``, plus product attributes, tier and lookalike ID, computed once per series."""
    return unpack_with_forward_sum(
        _build_histories_with_product_attributes(workspace),
        "demand",
        HORIZON_MONTHS,
        TARGET,
    )


def build_targets_with_style_attributes(workspace: Workspace) -> DataFrame:
    """Build the training table without signals. Styles are joined before each series is exploded into rows."""
    return _build_targets_with_season_flags(
        _build_histories_with_style_attributes(workspace)
    )


def build_training_rows(workspace: Workspace) -> DataFrame:
    """Build the full training table as a single query plan over the raw tables, with no intermediate tables."""
    return join_monthly(
        build_targets_with_style_attributes(workspace), monthly_signals(workspace)
    )


def materialize_training_columns(workspace: Workspace, *columns: str) -> DataFrame:
    """Materialize the training table's keys, target and given columns for reuse across multiple passes."""
    return materialize(
        build_training_rows(workspace).select(
            *dict.fromkeys([*PANEL_KEY_COLS, TARGET, *columns])
        )
    )


def materialize_training_series(workspace: Workspace, *columns: str) -> Packed:
    """Like ``materialize_training_columns``, but packed as one row per series for downstream joins by product."""
    histories_df = _build_histories_with_style_attributes(workspace)
    series_cols = [
        name for name in histories_df.columns if name in (*SERIES_KEY_COLS, *columns)
    ]
    signal_cols = [name for name in SIGNAL_COLUMNS if name in columns]
    # Two primitive arrays are a third of the shuffle size of one array of structs.
    months = F.col("history")[MONTH_COL].alias("_months")
    demands = F.col("history")["demand"].alias("_demands")
    packed_df, monthly_df = run_concurrently(
        workspace.spark,
        lambda: materialize(histories_df.select(*series_cols, months, demands)),
        lambda: (
            materialize(monthly_signals(workspace).select(MONTH_COL, *signal_cols))
            if signal_cols
            else None
        ),
    )

    def unpack(series_df: DataFrame) -> DataFrame:
        history = F.arrays_zip("_months", "_demands").cast(
            f"array<struct<{MONTH_COL}: date, demand: double>>"
        )
        unpacked_df = _build_targets_with_season_flags(
            series_df.withColumn("history", history).drop("_months", "_demands")
        )
        return join_monthly(unpacked_df, monthly_df) if signal_cols else unpacked_df

    return Packed(packed_df, unpack)


def pack_series(
    training_df: DataFrame, *columns: str, signals: Collection[str] = SIGNAL_COLUMNS
) -> Packed:
    """Materialize a stored training table's keys, target and given columns as one row per series.

    ``signals`` and season flags depend only on the month. Any other column that varies within a series
    splits it into multiple rows.
    """
    monthly_cols = [name for name in columns if name in (*signals, *SEASONS)]
    series_cols = [
        name
        for name in dict.fromkeys([*SERIES_KEY_COLS, *columns])
        if name not in monthly_cols
    ]
    histories_df = collect_histories(training_df, series_cols, TARGET)
    months = F.col("history")[MONTH_COL].alias("_months")
    targets = F.col("history")[TARGET].alias("_targets")
    packed_df, monthly_df = run_concurrently(
        training_df.sparkSession,
        lambda: materialize(histories_df.select(*series_cols, months, targets)),
        lambda: materialize(training_df.select(MONTH_COL, *monthly_cols).distinct()),
    )

    def unpack(series_df: DataFrame) -> DataFrame:
        unpacked_df = series_df.select(
            "*", F.inline(F.arrays_zip("_months", "_targets")).alias(MONTH_COL, TARGET)
        )
        return join_monthly(unpacked_df.drop("_months", "_targets"), monthly_df)

    return Packed(packed_df, unpack)


def _build_histories(
    workspace: Workspace, yearly_df: DataFrame | None = None
) -> DataFrame:
    return years_to_histories(
        (
            pack_demand_by_year(workspace.input("demand_report"))
            if yearly_df is None
            else yearly_df
        ),
        SERIES_KEY_COLS,
        "demand",
    )


def _build_histories_with_product_attributes(workspace: Workspace) -> DataFrame:
    rules = load_color_rules(workspace.input("color_rules"))
    return with_tier_and_lookalike_id(
        with_product_attributes(_build_histories(workspace), rules)
    )


def _build_histories_with_style_attributes(workspace: Workspace) -> DataFrame:
    return with_style_attributes(
        _build_histories_with_product_attributes(workspace),
        workspace.input("frame_styles"),
    )


def _build_targets_with_season_flags(histories_df: DataFrame) -> DataFrame:
    targets_df = unpack_with_forward_sum(histories_df, "demand", HORIZON_MONTHS, TARGET)
    return targets_df.withColumns(season_flags(F.col(MONTH_COL)))


def write_training_table(workspace: Workspace) -> DataFrame:
    """Build the training table from the stored enriched panel and write it.

    Each series is packed into one row, joined to the style dimension, then unpacked with its targets.
    """
    fingerprint = workspace.fingerprint(*TRAINING_INPUTS)
    enriched_df = load_or_build_enriched_panel(workspace)
    series_cols = [
        name
        for name in enriched_df.columns
        if name not in (MONTH_COL, "demand", *SIGNAL_COLUMNS)
    ]
    count_before = enriched_df.count()
    with scoped_scan_split_size(workspace.spark, count_before, ENRICHED_ROW_GROUP_ROWS):
        histories_df = collect_histories(enriched_df, series_cols, "demand")
        joined_df = materialize(
            with_style_attributes(histories_df, workspace.input("frame_styles"))
        )
    count_after = joined_df.agg(F.sum(F.size("history"))).first()[0] or 0
    if count_after != count_before:
        raise ValueError(f"adding styles turned {count_before} rows into {count_after}")
    training_df = join_monthly(
        _build_targets_with_season_flags(joined_df),
        enriched_df.select(MONTH_COL, *SIGNAL_COLUMNS).distinct(),
    )
    return workspace.table("training", TRAINING_SCHEMA).replace(
        training_df, fingerprint
    )


def get_or_build_training_table(workspace: Workspace) -> DataFrame:
    """Return the stored training table, rebuilding it directly from the raw tables if missing or stale."""
    table = workspace.table("training", TRAINING_SCHEMA)
    fingerprint = workspace.fingerprint(*TRAINING_INPUTS)
    return (
        table.read()
        if table.versions.is_from(fingerprint)
        else table.replace(build_training_rows(workspace), fingerprint)
    )


def training_table_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training table with style attributes, season flags and the four-month target."""
    return write_training_table(Workspace(spark, data_dir, out_dir))


def grid_forward_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-row target keyed only on region and grid value, for comparison with older plans.

    Any number of styles may share a grid value, so unlike a series these groups are unbounded in size.
    """
    panel_df, tasks = partition_monthly_demand(Workspace(spark, data_dir))
    return with_blockwise_forward_sum(
        panel_df,
        GRID_KEY_COLS,
        GRID_SORT_COLS,
        "demand",
        HORIZON_MONTHS,
        "grid_demand_4m",
        tasks=tasks,
    )
