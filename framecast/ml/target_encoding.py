"""Target encoding: replace each category with its mean label, smoothed towards the global mean.

The weight of the category mean is the empirical Bayes estimate of Micci-Barreca (2001). Each encoding is
computed from one of six training subsets ("sources"): five that each exclude one fold, and the full training set.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.functions.literals import typed_literal
from framecast.functions.text import as_category
from framecast.ml.categories import CategoryTable, join_categories, stack_categories
from framecast.operators.packing import Packed

NUM_FOLDS = 5
ALL_FOLDS = NUM_FOLDS

_MOMENTS = ("rows", "total", "squares")
_SOURCES_TYPE = "array<struct<rows: bigint, total: double, squares: double>>"
_SUMS_SCHEMA = f"sources {_SOURCES_TYPE}"


@dataclass(frozen=True)
class TargetEncoder:
    """Target encoder backed by label statistics per column, category and training subset."""

    sums: CategoryTable

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], label: Column, fold: Column
    ) -> "TargetEncoder":
        """Aggregate label statistics for all columns in one pass: by category combination, then by category."""
        labeled_df = train_df.select(
            *columns, label.cast("double").alias("label"), fold.alias("fold")
        )
        subset_labels = [
            F.when(F.col("fold") != held_out, F.col("label"))
            for held_out in range(ALL_FOLDS + 1)
        ]
        agg_exprs = {
            f"_{name}_{subset}": expr
            for subset, x in enumerate(subset_labels)
            for name, expr in zip(_MOMENTS, (F.count(x), F.sum(x), F.sum(x * x)))
        }
        combinations_df = labeled_df.groupBy(*columns).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        subset_stats = [
            F.struct([F.sum(f"_{name}_{subset}").alias(name) for name in _MOMENTS])
            for subset in range(len(subset_labels))
        ]
        by_category = stack_categories(
            combinations_df, columns, keep=list(agg_exprs)
        ).groupBy("feature", "category")
        return cls(
            CategoryTable.store(
                by_category.agg(F.array(subset_stats).alias("sources")), _SUMS_SCHEMA
            )
        )

    def save(self, path: str) -> None:
        """Write the label statistics to a new directory."""
        CategoryTable.store(self.sums.read(), _SUMS_SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoder":
        """Load an encoder from a directory written by ``save``."""
        return cls(CategoryTable(spark, path, _SUMS_SCHEMA))

    @property
    def train_rows(self) -> int:
        """The number of rows that the encoder was fitted on."""
        return self._overall[ALL_FOLDS]["rows"] if self._overall else 0

    def encode[Rows: (DataFrame, Packed)](
        self, df: Rows, column: str, name: str, fold: Column | None = None
    ) -> Rows:
        """Add the target encoding of ``column``: out-of-fold where ``fold`` is set, else from the full training set.

        Categories unseen in the training subset fall back to the subset's mean, or 0 if the subset is empty.
        A ``Packed`` input must have ``column`` in its groups and is returned packed.
        """
        subset = (
            F.lit(ALL_FOLDS) if fold is None else F.coalesce(fold, F.lit(ALL_FOLDS))
        )
        packed = Packed.of(df)
        encodings_col = f"_{name}_by_source"
        encoding = F.coalesce(
            F.get(encodings_col, "_source"), F.get(self._means, "_source"), F.lit(0.0)
        )
        encodings = F.zip_with(
            "sources", typed_literal(self._overall, _SOURCES_TYPE), _smoothed_mean
        )
        lookup_df = self.sums.of(column).select(
            "category", encodings.alias(encodings_col)
        )
        encoded = Packed(
            join_categories(packed.groups, column, lookup_df), packed.unpack
        ).transform(
            lambda rows: rows.withColumn("_source", subset)
            .withColumn(name, encoding)
            .drop(encodings_col, "_source")
        )
        return encoded if isinstance(df, Packed) else encoded.rows

    def encode_together(
        self, df: DataFrame, columns: Sequence[str], name: str
    ) -> DataFrame:
        """Add an array column with the encodings of ``columns``, as computed by ``encode`` without a fold.

        Each join adds a single scalar, which keeps rows narrow even with many columns.
        """
        encoding = _smoothed_mean(
            F.get("sources", ALL_FOLDS),
            F.get(typed_literal(self._overall, _SOURCES_TYPE), ALL_FOLDS),
        )
        joined_df = df
        fallback = F.coalesce(F.get(self._means, ALL_FOLDS), F.lit(0.0))
        for column in columns:
            lookup_df = self.sums.of(column).select(
                F.col("category").alias("_category"), encoding.alias(f"_{column}_code")
            )
            joined_df = joined_df.join(
                lookup_df, as_category(F.col(column)) == F.col("_category"), "left"
            ).drop("_category")
        encodings = [F.coalesce(f"_{column}_code", fallback) for column in columns]
        return joined_df.select(
            *df.columns, F.array(*encodings).cast("array<double>").alias(name)
        )

    @property
    def _means(self) -> Column:
        return typed_literal(
            [
                stats["rows"] and stats["total"] / stats["rows"]
                for stats in self._overall
            ],
            "array<double>",
        )

    @cached_property
    def _overall(self) -> list[dict]:
        """Label statistics for each training subset across all categories. These are identical for every column."""
        stats_df = self.sums.read().select(
            "feature", F.posexplode("sources").alias("source", "sums")
        )
        agg_exprs = [F.sum(f"sums.{name}").alias(name) for name in _MOMENTS]
        sorted_rows = sorted(
            stats_df.groupBy("feature", "source")
            .agg(F.struct(agg_exprs).alias("sums"))
            .collect()
        )
        return [row.sums.asDict() for row in sorted_rows[: ALL_FOLDS + 1]]


def _mean(stats: Column) -> Column:
    return F.try_divide(stats["total"], stats["rows"])


def _variance(stats: Column) -> Column:
    return F.greatest(
        F.try_divide(stats["squares"], stats["rows"]) - _mean(stats) ** 2, F.lit(0.0)
    )


def _smoothed_mean(own: Column, overall: Column) -> Column:
    """Return a category's smoothed mean label, or null if it has no rows or its weight is undefined."""
    scaled_variance = own["rows"] * _variance(overall)
    weight = F.try_divide(scaled_variance, scaled_variance + _variance(own))
    return weight * _mean(own) + (1 - weight) * _mean(overall)
