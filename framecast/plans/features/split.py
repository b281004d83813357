"""Chronological train/test splits, so that models are evaluated on later months than they were trained on."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.domain import (
    HORIZON_MONTHS,
    MONTH_COL,
    PANEL_KEY_COLS,
    TARGET,
    TIME_ORDER_COLS,
)
from framecast.functions.dates import month_index
from framecast.ml.target_encoding import NUM_FOLDS
from framecast.operators.ordering import first_fraction_condition
from framecast.operators.packing import Packed
from framecast.plans.demand.training import build_target_rows
from framecast.sources.scratch import materialize
from framecast.sources.workspace import Workspace

TRAIN_FRACTION = Fraction(4, 5)


def with_split[Rows: (DataFrame, Packed)](
    dataset: Rows, train_fraction: Fraction = TRAIN_FRACTION
) -> Rows:
    """Add ``split_name``: ``train`` for exactly the earliest ``train_fraction`` of rows, otherwise ``test``.

    Computing the cutoff scans ``dataset`` twice, so it should be materialized.
    """
    in_train_fraction = first_fraction_condition(
        Packed.of(dataset).rows, TIME_ORDER_COLS, train_fraction
    )
    return dataset.transform(
        lambda df: df.withColumn(
            "split_name", F.when(in_train_fraction, "train").otherwise("test")
        )
    )


def is_train() -> Column:
    """Return a predicate matching rows in the train split."""
    return F.col("split_name") == "train"


def is_test() -> Column:
    """Return a predicate matching rows in the test split."""
    return F.col("split_name") == "test"


def with_embargo(split_df: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """Relabel train rows as ``embargo`` if they are fewer than ``months`` months before the first test month."""
    first_test_month = split_df.filter(is_test()).agg(F.min(MONTH_COL)).scalar()
    is_embargoed = is_train() & (F.add_months(MONTH_COL, months) > first_test_month)
    return split_df.withColumn(
        "split_name", F.when(is_embargoed, "embargo").otherwise(F.col("split_name"))
    )


def month_fold() -> Column:
    """Return the fold index for out-of-fold encoding, assigned round-robin by month."""
    return month_index(F.col(MONTH_COL)) % NUM_FOLDS


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows chronologically at exactly 80%; the cutoff may fall within a month."""
    targets_df = build_target_rows(Workspace(spark, data_dir)).select(
        *PANEL_KEY_COLS, TARGET
    )
    return with_split(materialize(targets_df))


def embargoed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronological split, embargoing train rows whose target is unknown when the test period starts."""
    return with_embargo(chronological_split(spark, data_dir))
