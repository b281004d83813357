"""Distributions and summary statistics computed from value counts."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecast.operators.ordering import with_running_total
from framecast.sources.scratch import materialize

DRAWS_PER_BATCH = 2_000_000


def correlation(x: Column, y: Column, min_pairs: int = 3) -> Column:
    """Aggregate Pearson's r over non-null pairs; null if there are too few or either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    is_defined = (
        (F.count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def value_counts(df: DataFrame, column: str, key_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null ``value`` of a column, per key, with its count in ``rows``."""
    values_df = df.select(*key_cols, F.col(column).alias("value")).dropna(
        subset="value"
    )
    return values_df.groupBy(*key_cols, "value").agg(F.count("*").alias("rows"))


class Distribution:
    """The distribution of a numeric column, backed by value counts that are materialized once."""

    def __init__(self, df: DataFrame, column: str):
        self._counts = materialize(value_counts(df, column))
        total_count = F.coalesce(F.sum("rows"), F.lit(0))
        self.size, self.low, self.high = self._counts.agg(
            total_count, F.min("value"), F.max("value")
        ).first()

    def quantiles(self, *probabilities: float) -> list[float | None]:
        """Compute exact quantiles with linear interpolation. Each is ``None`` if there are no values.

        Spark's exact ``percentile`` sends all distinct values to one task; this keeps the ranking distributed.
        """
        if not self.size:
            return [None] * len(probabilities)
        positions = [probability * (self.size - 1) for probability in probabilities]

        def value_at(index: int) -> Column:
            return F.min(F.when(F.col("rows_so_far") > index, F.col("value")))

        cumulative_df = with_running_total(
            self._counts, ["value"], "rows", "rows_so_far"
        )
        bound_exprs = [
            F.array(value_at(math.floor(pos)), value_at(math.ceil(pos)))
            for pos in positions
        ]
        bounds = cumulative_df.agg(*bound_exprs).first()
        return [
            lower + pos % 1 * (upper - lower)
            for pos, (lower, upper) in zip(positions, bounds)
        ]

    def above(self, threshold: float | None) -> DataFrame:
        """Return a single row with the count of values strictly greater than ``threshold`` in ``rows_above``."""
        above_df = self._counts.filter(F.col("value") > threshold)
        return above_df.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_above"))

    def suitable_bins(self) -> int:
        """Return the Freedman-Diaconis bin count, capped at ``2 * sqrt(n)`` with Sturges' rule as the minimum."""
        if self.low == self.high:
            return 1
        first_quartile, third_quartile = self.quantiles(0.25, 0.75)
        bin_width = 2 * (third_quartile - first_quartile) / math.cbrt(self.size)
        fd_bins = (self.high - self.low) / bin_width if bin_width else math.inf
        return math.ceil(
            max(min(fd_bins, 2 * math.sqrt(self.size)), math.log2(self.size) + 1)
        )

    def histogram(self, bins: int) -> DataFrame:
        """Count values in equal-width bins from min to max, including empty bins. Constant data gets one bin."""
        if self.low == self.high:
            bins = min(self.size, 1)
        min_value, value_range = (
            (self.low, self.high - self.low) if self.size else (0.0, 0.0)
        )
        bin_expr = F.least(
            F.floor(bins * (F.col("value") - min_value) / (value_range or 1)) + 1,
            F.lit(bins),
        )
        bin_counts_df = self._counts.groupBy(bin_expr.alias("id")).agg(
            F.sum("rows").alias("rows")
        )
        bin_no = F.col("id")
        return (
            self._counts.sparkSession.range(1, bins + 1)
            .join(bin_counts_df, "id", "left")
            .select(
                bin_no.cast("int").alias("bin_no"),
                (min_value + (bin_no - 1) * value_range / bins).alias("bin_low"),
                (min_value + bin_no * value_range / bins).alias("bin_high"),
                F.coalesce("rows", F.lit(0)).alias("row_count"),
            )
        )


def bootstrap_mean(
    df: DataFrame,
    key_cols: Sequence[str],
    column: str,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute ``row_count``, the exact ``mean`` and its confidence interval (``ci_low``, ``ci_high``) per key.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row gets a Poisson(1) weight, so a
    value that occurs n times gets a Poisson(n) weight. Cost scales with the number of distinct values,
    and no group has to fit in a single task. Values are hashed into batches, each of which samples one
    weight matrix from its own seed, so results are deterministic across retries and partitionings.
    """
    counts_df = materialize(
        value_counts(
            df.withColumn(column, F.col(column).cast("double")), column, key_cols
        )
    )
    num_batches = counts_df.count() * resamples // DRAWS_PER_BATCH + 1

    def resample_batch(batch: pa.Table) -> pa.Table:
        """Compute weighted counts and sums per group and resample in one batch. Resample 0 is the original data."""
        batch = batch.sort_by([(name, "ascending") for name in (*key_cols, "value")])
        values, counts = (
            batch.column(len(key_cols) + offset).to_numpy() for offset in (0, 1)
        )
        weights = np.random.default_rng([seed, batch["lot"][0].as_py()]).poisson(
            counts[:, None], (len(counts), resamples + 1)
        )
        weights[:, 0] = counts
        indexed_keys = batch.select(key_cols).append_column(
            "place", [np.arange(len(counts))]
        )
        group_starts = np.sort(
            indexed_keys.group_by(key_cols)
            .aggregate([("place", "min")])["place_min"]
            .to_numpy()
        )
        partial_sums = {
            "resample_no": np.tile(np.arange(resamples + 1), len(group_starts)),
            "size": np.add.reduceat(weights, group_starts, dtype=float).ravel(),
            "total": np.add.reduceat(weights * values[:, None], group_starts).ravel(),
        }
        return pa.table(
            {
                name: batch[name].take(group_starts.repeat(resamples + 1))
                for name in key_cols
            }
            | partial_sums
        )

    schema = f"{counts_df.select(*key_cols).schema.toDDL()}, resample_no bigint, size double, total double"
    means_df = (
        counts_df.withColumn(
            "lot", F.pmod(F.xxhash64(*key_cols, "value"), F.lit(num_batches))
        )
        .groupBy("lot")
        .applyInArrow(resample_batch, schema)
        .groupBy(*key_cols, "resample_no")
        .agg(
            F.sum("size").alias("size"),
            F.try_divide(F.sum("total"), F.sum("size")).alias("mean"),
        )
    )
    is_original = F.col("resample_no") == 0
    tail_probability = (1 - confidence) / 2
    return means_df.groupBy(*key_cols).agg(
        F.max(F.when(is_original, F.col("size"))).cast("bigint").alias("row_count"),
        F.max(F.when(is_original, F.col("mean"))).alias("mean"),
        F.percentile(F.when(~is_original, F.col("mean")), tail_probability).alias(
            "ci_low"
        ),
        F.percentile(F.when(~is_original, F.col("mean")), 1 - tail_probability).alias(
            "ci_high"
        ),
    )
