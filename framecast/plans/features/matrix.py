"""Feature engineering for the linear models. All encoders are fitted on the train split only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.domain import PANEL_KEY_COLS, SEASONS, SIGNALS, TARGET
from framecast.functions.quantities import clip_at_zero
from framecast.ml.encoding import LinearFeatures, Standardizer, Vocabulary
from framecast.ml.linear import LABEL
from framecast.ml.target_encoding import TargetEncoder
from framecast.operators.columns import match_column_names
from framecast.operators.packing import Packed
from framecast.plans.demand.training import (
    materialize_training_columns,
    materialize_training_series,
)
from framecast.plans.features.split import is_train, month_fold, with_split
from framecast.sources.workspace import Workspace

# Matched by prefix, so new trend signals and season flags become features automatically.
NUMERIC_COLUMNS = match_column_names([*SIGNALS, *SEASONS], prefixes=["trend_", "is_"])
TARGET_ENCODED_COLUMNS = ("lookalike_id", "style_text")
ONE_HOT_COLUMNS = (
    "brand_tier",
    "shape",
    "frame_type",
    "color_base",
    "color_finish",
    "material",
)


def label() -> Column:
    """Return the label for the linear models: the target with negative values (net returns) clipped to 0."""
    return clip_at_zero(F.col(TARGET))


def fit_features(
    train_df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_COLUMNS
) -> LinearFeatures:
    """Fit the standardizer, target encoder and one-hot vocabulary on ``train_df``."""
    return LinearFeatures.fit(
        train_df,
        numeric=numeric_cols,
        coded=TARGET_ENCODED_COLUMNS,
        one_hot=ONE_HOT_COLUMNS,
        label=label(),
        fold=month_fold(),
    )


def build_feature_matrix(
    dataset: DataFrame | Packed,
    features: LinearFeatures,
    vector_cols: Sequence[Column | str] = ("numbers", "slots"),
) -> DataFrame:
    """Return keys, split name, label and feature vector (sparse by default); train rows are encoded out of fold."""
    encoded_df = features.transform(dataset, F.when(is_train(), month_fold()))
    return encoded_df.select(
        *PANEL_KEY_COLS, "split_name", label().alias(LABEL), *vector_cols
    )


def feature_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features using statistics from the train split."""
    split_df = with_split(
        materialize_training_columns(Workspace(spark, data_dir), *NUMERIC_COLUMNS)
    )
    scaled_exprs = Standardizer.fit(
        split_df.filter(is_train()), NUMERIC_COLUMNS
    ).scaled()
    scaled_cols = [expr.alias(f"z_{name}") for name, expr in scaled_exprs.items()]
    return split_df.select(*PANEL_KEY_COLS, "split_name", *scaled_cols)


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the lookalike ID and style text as smoothed target means, out of fold for train rows."""
    dataset = with_split(
        materialize_training_series(Workspace(spark, data_dir), *TARGET_ENCODED_COLUMNS)
    )
    encoder = TargetEncoder.fit(
        dataset.rows.filter(is_train()), TARGET_ENCODED_COLUMNS, label(), month_fold()
    )
    encoded = dataset.transform(
        lambda df: df.withColumn("fold_no", F.when(is_train(), month_fold()))
    )
    encoded = encoder.encode(
        encoded, "lookalike_id", "lookalike_encoded", F.col("fold_no")
    )
    encoded = encoder.encode(encoded, "style_text", "style_encoded", F.col("fold_no"))
    return encoded.rows.select(
        *PANEL_KEY_COLS, "split_name", "fold_no", "lookalike_encoded", "style_encoded"
    )


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode six attributes with the train split's vocabulary, returning active indices and names."""
    split_df = with_split(
        materialize_training_columns(Workspace(spark, data_dir), *ONE_HOT_COLUMNS)
    )
    vocabulary = Vocabulary.fit(split_df.filter(is_train()), ONE_HOT_COLUMNS)
    return vocabulary.encode(split_df).select(
        *PANEL_KEY_COLS,
        "split_name",
        F.lit(vocabulary.size).alias("slot_count"),
        F.col("slots").alias("active_slots"),
        F.col("slot_names").alias("active_names"),
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble one feature vector per row for the linear models.

    The feature names, in vector order, are reported and stored in the ``features`` column metadata.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    dataset = with_split(
        materialize_training_series(
            workspace, *NUMERIC_COLUMNS, *TARGET_ENCODED_COLUMNS, *ONE_HOT_COLUMNS
        )
    )
    features = fit_features(dataset.rows.filter(is_train()))
    workspace.report("feature_matrix", feature_names=features.names)
    vector_col = features.written_out().alias(
        "features", metadata={"feature_names": features.names}
    )
    return build_feature_matrix(dataset, features, [vector_col])
