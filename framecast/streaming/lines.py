"""Streaming jobs over the demand line feed. Lines are deduplicated and assigned to months by ``month_label``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from framecast.domain import (
    CATEGORY_SIGNALS,
    MONTH_COL,
    PANEL_KEY_COLS,
    SEASONS,
    TERM_SIGNALS,
)
from framecast.operators.dedupe import deduplicate_stream
from framecast.plans.demand.feed import (
    monthly_totals,
    rejection_reason,
    valid_lines,
    with_month,
)
from framecast.plans.demand.panel import enrich_panel
from framecast.plans.demand.products import (
    load_color_rules,
    with_tier_and_lookalike_id,
    with_product_attributes,
)
from framecast.plans.demand.training import with_style_and_season
from framecast.plans.signals.monthly import monthly_signals
from framecast.sources.inputs import INPUT_SCHEMAS, SERIES_SCHEMA
from framecast.sources.scratch import materialize
from framecast.sources.tables import KeyedTable, Table
from framecast.sources.workspace import Workspace
from framecast.streaming.runner import appending, replay, create_upsert_writer

ENRICHED_LINE_SCHEMA = ", ".join(
    [
        "line_id bigint, style_code string, region_code string, month_start date, quantity int",
        "frame_size string, color_base string, color_finish string, segment string",
        "brand_tier string, lookalike_id string, material string, shape string, frame_type string",
        *[f"{name} int" for name in (*SEASONS, *CATEGORY_SIGNALS)],
        *[f"{name} double" for name in TERM_SIGNALS],
    ]
)


def booked_demand(space: Workspace) -> KeyedTable:
    """Return the table of demand and line counts per series and month."""
    schema = f"{SERIES_SCHEMA}, month_start date, demand bigint, line_count bigint"
    return space.keyed_table("booked_demand", PANEL_KEY_COLS, schema)


def rejected_lines(space: Workspace) -> Table:
    """Return the quarantine table of lines with an invalid series or month, each with its rejection ``reason``."""
    return space.table(
        "quarantine/rejected_lines", f"{INPUT_SCHEMAS['demand_lines']}, reason string"
    )


def enriched_lines(space: Workspace) -> Table:
    """Return the table of lines with a valid month, enriched with product, style, season and signal columns."""
    return space.table("enriched_lines", ENRICHED_LINE_SCHEMA)


def get_sibling_density_table(space: Workspace) -> KeyedTable:
    """Return the table of active series counts per month and lookalike key."""
    schema = "month_start date, lookalike_id string, sibling_density bigint"
    return space.keyed_table("sibling_density", [MONTH_COL, "lookalike_id"], schema)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``, regardless of how late a duplicate arrives."""
    return deduplicate_stream(lines, ["line_id"])


def monthly_demand_writers(
    space: Workspace, lines: DataFrame
) -> list[DataStreamWriter]:
    """Create the writers that update ``booked_demand`` and append to ``rejected_lines``."""
    totals = monthly_totals(
        deduplicate_lines(
            valid_lines(lines).select("line_id", *PANEL_KEY_COLS, "quantity")
        )
    )
    rejected = deduplicate_lines(
        lines.withColumn("reason", rejection_reason()).dropna(subset="reason")
    )
    return [
        create_upsert_writer(space, "booked_demand", totals, booked_demand(space)),
        appending(space, "rejected_lines", rejected, rejected_lines(space)),
    ]


def line_enrichment_writers(
    space: Workspace, lines: DataFrame
) -> list[DataStreamWriter]:
    """Create the writers that append to ``enriched_lines``, using the rules, styles and signals as of startup."""
    rules = load_color_rules(space.input("color_rules"))
    signals = materialize(monthly_signals(space))
    styles = space.input("frame_styles")

    def enrich_batch(batch: DataFrame) -> DataFrame:
        # Only the style join may shuffle, so run it first, while the rows are still narrow.
        return enrich_panel(
            with_product_attributes(with_style_and_season(batch, styles), rules),
            signals,
        )

    lines_with_month = deduplicate_lines(
        with_month(lines)
        .dropna(subset=MONTH_COL)
        .select("line_id", *PANEL_KEY_COLS, "quantity")
    )
    return [
        appending(
            space,
            "enriched_lines",
            lines_with_month,
            enriched_lines(space),
            enrich_batch,
        )
    ]


def sibling_density_writers(
    space: Workspace, lines: DataFrame
) -> list[DataStreamWriter]:
    """Create the writers that update ``sibling_density``, counting each series on its first line of a month."""
    rules = load_color_rules(space.input("color_rules"))
    distinct_series_months = deduplicate_stream(
        valid_lines(lines).select(*PANEL_KEY_COLS), PANEL_KEY_COLS
    )
    densities = (
        with_tier_and_lookalike_id(
            with_product_attributes(distinct_series_months, rules)
        )
        .groupBy(MONTH_COL, "lookalike_id")
        .agg(F.count("*").alias("sibling_density"))
    )
    return [
        create_upsert_writer(
            space, "sibling_density", densities, get_sibling_density_table(space)
        )
    ]


def stream_monthly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream demand lines and return monthly demand per series, quarantining invalid lines."""
    space = Workspace(spark, data_dir, out_dir)
    replay(space, "demand_lines", monthly_demand_writers, state_partitions)
    return booked_demand(space).read()


def stream_line_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream demand lines and return them enriched with attributes, season flags and signals."""
    space = Workspace(spark, data_dir, out_dir)
    replay(space, "demand_lines", line_enrichment_writers, state_partitions)
    return enriched_lines(space).read()


def stream_sibling_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream demand lines and return the number of competing lookalike frames per month."""
    space = Workspace(spark, data_dir, out_dir)
    replay(space, "demand_lines", sibling_density_writers, state_partitions)
    return get_sibling_density_table(space).read()
