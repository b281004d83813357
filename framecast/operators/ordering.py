"""Global row numbers, ranks and ordered splits that avoid sorting a whole table or group in one task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framecast.operators.timeseries import forward_sum
from framecast.sources.scratch import materialize

# Maximum number of rows these operators sort within a single task.
BLOCK_ROWS = 50_000


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, tasks: int | None = None
) -> DataFrame:
    """Add a 1-based row number by ascending ``order_by``, which should be unique. ``tasks`` sets sort parallelism."""
    indexed_df = _range_partition_and_sort(df, order_by, tasks).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    sorted_df = materialize(indexed_df, rows_per_file=BLOCK_ROWS)
    # The generated ID holds the partition ID in its upper bits and a row counter in the lower 33 bits.
    local_index = F.col("_id") - F.shiftleft(F.col("_range").cast("bigint"), 33)
    offset_df = _with_range_offset(sorted_df, F.lit(1))
    return offset_df.withColumn(output_col, F.col("_offset") + local_index + 1).select(
        *df.columns, output_col
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` ordered by ``order_by``, including the current row."""
    offset_df = _with_range_offset(
        materialize(_range_partition_and_sort(df, order_by)), F.col(value_col)
    )
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    return offset_df.withColumn(output_col, F.col("_offset") + local_total).select(
        *df.columns, output_col
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Range-partition, sort and add the partition ID. Boundaries are sampled, so materialize before reuse."""
    partitioned_df = (
        df.repartitionByRange(tasks, *order_by)
        if tasks
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.sortWithinPartitions(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )


def _with_range_offset(df: DataFrame, weight: Column) -> DataFrame:
    """Add the total weight of all preceding range partitions, computed from one aggregate row per partition."""
    totals_df = df.groupBy("_range").agg(F.sum(weight).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")
    return df.join(
        F.broadcast(totals_df.select("_range", offset.alias("_offset"))), "_range"
    )


def with_blockwise_forward_sum(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    horizon: int,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Add the sum of ``value_col`` over the next ``horizon`` rows within groups of any size.

    The sorted table is split into fixed-size blocks. Each block overlaps the start of the next, so its
    last rows have a complete lookahead window. ``tasks`` sets the parallelism of the sort and the window.
    """
    block_rows = max(block_rows, horizon)
    numbered_df = with_global_row_number(df, [*key_cols, *order_by], "_position", tasks)
    block_id = F.floor(F.col("_position") / block_rows)
    overlap_block_id = F.floor((F.col("_position") - horizon) / block_rows)
    window = Window.partitionBy("_block", *key_cols).orderBy("_position")
    blocks_df = numbered_df.withColumn(
        "_block", F.explode(F.sequence(overlap_block_id, block_id))
    )
    return (
        (blocks_df.repartition(tasks, "_block", *key_cols) if tasks else blocks_df)
        .withColumn(output_col, forward_sum(value_col, window, horizon))
        .filter(F.col("_block") == block_id)
        .select(*df.columns, output_col)
    )


def first_fraction_condition(
    df: DataFrame, order_by: Sequence[str], fraction: Fraction
) -> Column:
    """Build a predicate that matches exactly the first ``floor(fraction * n)`` rows ordered by ``order_by``.

    The sort key must be unique, non-null and start with the month. Monthly row counts locate the month
    containing the cutoff, and only that month is ranked. The predicate compares each row with the
    first excluded row, so applying it needs no shuffle.
    """
    # Collect months as epoch days, because Python dates cannot represent year 0.
    epoch_day = F.unix_date(order_by[0])
    tiebreak_cols = order_by[1:]
    month_counts = sorted(df.groupBy(epoch_day).count().collect())
    rows_to_skip = math.floor(
        fraction * sum(row_count for _, row_count in month_counts)
    )
    for first_day, row_count in month_counts:
        if rows_to_skip < row_count:
            month = F.date_from_unix_date(F.lit(first_day))
            keys_df = df.filter(F.col(order_by[0]) == month).select(*tiebreak_cols)
            numbered_df = with_global_row_number(keys_df, tiebreak_cols, "_position")
            cutoff = [
                month,
                *map(
                    F.lit,
                    numbered_df.filter(F.col("_position") == rows_to_skip + 1).first(),
                ),
            ]
            return F.struct(*order_by) < F.struct(
                *[value.alias(name) for name, value in zip(order_by, cutoff)]
            )
        rows_to_skip -= row_count
    return F.lit(True)


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows ordered by ``order_by``, ranked from 1. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    For ``k`` up to 1,000, Spark applies the window group limit before and after the shuffle, so each
    task shuffles at most ``k`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def top_and_bottom_k(
    df: DataFrame, value: Column, tiebreak_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the ``k`` lowest and ``k`` highest rows, tagged by ``direction``. The two sets may overlap."""
    exploded_df = df.withColumn("direction", F.explode(F.lit(["lowest", "highest"])))
    sort_key = F.when(F.col("direction") == "lowest", value).otherwise(-value)
    return top_k_per_group(
        exploded_df, ["direction"], [sort_key, tiebreak_col], k, rank_col
    )
