"""Check that product-level joins shuffle one row per series and match the same joins on monthly rows."""

import pytest

from framecast.domain import PANEL_KEY_COLS, SERIES_KEY_COLS, TARGET
from framecast.plans.demand import training
from framecast.plans.features import matrix
from framecast.plans.features.split import month_fold
from framecast.session import temporary_settings
from framecast.sources.workspace import Workspace
from tests.support import assert_same_rows

COLUMNS = (
    *matrix.NUMERIC_COLUMNS,
    *matrix.TARGET_ENCODED_COLUMNS,
    *matrix.ONE_HOT_COLUMNS,
)


@pytest.fixture(scope="module")
def packed(spark, awkward_dir):
    return training.materialize_training_series(Workspace(spark, awkward_dir), *COLUMNS)


def assert_months_are_not_shuffled(df):
    with temporary_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    after_explode, _, before_explode = plan.partition("Generate ")
    assert "Exchange" not in after_explode
    assert "Exchange hashpartitioning" in before_explode


def test_features_are_looked_up_once_per_series(packed):
    features = matrix.fit_features(packed.rows)
    encoded_df = features.transform(packed, month_fold())
    assert_months_are_not_shuffled(encoded_df)
    assert_same_rows(encoded_df, features.transform(packed.rows, month_fold()))


def test_target_encodings_are_joined_before_exploding_months(spark, awkward_dir):
    assert_months_are_not_shuffled(matrix.target_encoding(spark, awkward_dir))


def test_pack_series_is_lossless_with_one_row_per_series(packed):
    repacked = training.pack_series(packed.rows, *COLUMNS)
    cols = [*dict.fromkeys([*PANEL_KEY_COLS, TARGET, *COLUMNS])]
    assert (
        repacked.groups.count()
        == packed.rows.select(*SERIES_KEY_COLS).distinct().count()
    )
    assert_same_rows(repacked.rows.select(cols), packed.rows.select(cols))


def test_one_hot_indicators_are_computed_once_per_series(spark, awkward_dir):
    features_df = matrix.feature_matrix(spark, awkward_dir)
    assert_months_are_not_shuffled(features_df)
    assert (
        "lambda"
        not in features_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Generate ")[0]
    )


def test_enriched_panel_is_packed_with_leading_hash_key(
    spark, awkward_dir, monkeypatch
):
    plans = []

    def capture_plan_and_abort(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        raise InterruptedError

    monkeypatch.setattr(training, "materialize", capture_plan_and_abort)
    with pytest.raises(InterruptedError):
        training.training_table_build(spark, awkward_dir)
    assert "xxhash64(collection_code" in plans[0]
