import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framecast.operators import ordering, timeseries
from framecast.operators.columns import match_column_names, normalize_column_names
from framecast.operators.guards import collect_at_most, require_same_row_count
from framecast.operators.joins import join_dimension
from framecast.operators.statistics import Distribution, bootstrap_mean
from framecast.plans.forecasting.training_logs import simulate_early_stopping
from framecast.sources.rows import create_local_dataframe
from tests.support import assert_same_rows, month, collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_over_months(spark, values, expression):
    rows = [(month(offset), value) for offset, value in enumerate(values)]
    df = create_local_dataframe(spark, rows, "month_start date, x int").repartition(3)
    return [
        value for _, value in sorted(df.select("month_start", expression).collect())
    ]


def test_forward_sum_requires_four_following_values(spark):
    target = timeseries.forward_sum("x", timeseries.monthly_window(), 4)
    assert evaluate_over_months(spark, [10, 20, 30, 40, 50, 60], target) == [
        140,
        180,
        *[None] * 4,
    ]
    assert evaluate_over_months(spark, [10, None, 30, 40, 50, 60], target) == [
        None,
        180,
        *[None] * 4,
    ]


def test_lag_and_momentum_are_zero_without_history(spark):
    lag = timeseries.lag_or_zero("x", timeseries.monthly_window(), 3)
    values = [0, 10, 20, 30, 15, None]
    assert evaluate_over_months(spark, values, lag) == [0, 0, 0, 0, 10, 20]
    momentum = timeseries.momentum(F.col("x"), lag)
    assert evaluate_over_months(spark, values, momentum) == pytest.approx(
        [0, 0, 0, 0, 0.5, 0]
    )


def test_trailing_mean_and_pct_change_to_next_month(spark):
    values = [43, 41, 44, 42, 41, 43]
    assert evaluate_over_months(spark, values, timeseries.trailing_mean("x", [])) == [
        None,
        None,
        None,
        43,
        42,
        42,
    ]
    change = timeseries.pct_change(
        F.col("x"), timeseries.value_at_month_offset("x", [], 1)
    )
    assert evaluate_over_months(spark, values, F.round(change, 2)) == [
        -4.65,
        7.32,
        -4.55,
        -2.38,
        4.88,
        None,
    ]


def test_packed_monthly_totals_keep_zeros_without_filling_gaps(spark):
    rows = [
        ("a", month(0), 3.0),
        ("a", month(0), 4.0),
        ("a", month(23), None),
        ("b", month(11), -1.0),
    ]
    df = create_local_dataframe(spark, rows, "key string, month_start date, x double")
    totals_df = timeseries.unpack_monthly_totals(
        timeseries.pack_monthly_totals(df, ["key"], "x"), "x"
    )
    assert_same_rows(
        totals_df, [("a", month(0), 7.0), ("a", month(23), 0.0), ("b", month(11), -1.0)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    df = create_local_dataframe(spark, [(value,) for value in values], "x bigint")
    ordered = sorted(values)
    assert_same_rows(
        ordering.with_global_row_number(df, ["x"], "n"),
        list(zip(ordered, range(1, 501))),
    )
    assert_same_rows(
        ordering.with_running_total(df, ["x"], "x", "n"),
        list(zip(ordered, accumulate(ordered))),
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_rows", [1, 5, 64])
def test_blockwise_forward_sum_spans_blocks_but_not_groups(spark, block_rows):
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(-9, 99) for _ in range(size)]
        for key, size in enumerate([1, 4, 150, 5, 9])
    }
    expected = [
        (
            key,
            index,
            value,
            sum(values[index + 1 : index + 5]) if index + 4 < len(values) else None,
        )
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    df = create_local_dataframe(
        spark, [row[:3] for row in expected], "key int, step int, x int"
    )
    result_df = ordering.with_blockwise_forward_sum(
        df, ["key"], ["step"], "x", 4, "ahead", block_rows
    )
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("count", "leading"), [(0, 0), (1, 0), (11, 8), (35, 28), (200, 160)]
)
def test_first_fraction_condition_splits_exactly(spark, count, leading):
    rows = [(month(index // 7), f"item {index}") for index in range(count)]
    df = create_local_dataframe(spark, rows, "month_start date, name string")
    in_first_fraction = ordering.first_fraction_condition(
        df, df.columns, Fraction(4, 5)
    )
    assert_same_rows(df.filter(in_first_fraction), sorted(rows)[:leading])


@few_examples
@given(st.lists(st.integers(-20, 400).map(lambda n: n / 4), min_size=1, max_size=120))
def test_distribution_matches_numpy(spark, values):
    distribution = Distribution(
        create_local_dataframe(spark, [(x,) for x in [*values, None]], "x double"), "x"
    )
    assert distribution.quantiles(0, 0.37, 1) == pytest.approx(
        np.quantile(values, [0, 0.37, 1])
    )
    counts = [row.row_count for row in sorted(distribution.histogram(8).collect())]
    assert counts == (
        np.histogram(values, 8)[0].tolist() if len(set(values)) > 1 else [len(values)]
    )


def test_bootstrap_interval_has_expected_width_regardless_of_partitioning(spark):
    values = np.random.default_rng(3).poisson(20, 3000).astype(float)
    rows = [
        *[("many", value) for value in values],
        ("one", 5.0),
        (None, 1.0),
        (None, 3.0),
    ]
    df = create_local_dataframe(spark, rows, "key string, x double")
    result_df = bootstrap_mean(df, ["key"], "x")
    assert_same_rows(bootstrap_mean(df.repartition(5), ["key"], "x"), result_df)
    stats_by_key = {key: stats for key, *stats in collect_rows(result_df)}
    count, mean, low, high = stats_by_key["many"]
    assert (count, mean) == (3000, pytest.approx(values.mean()))
    assert [mean - low, high - mean] == pytest.approx(
        [1.96 * values.std() / 3000**0.5] * 2, rel=0.15
    )
    assert stats_by_key["one"] == [1, 5.0, 5.0, 5.0]
    assert stats_by_key[None] == [2, 2.0, 1.0, 3.0]


@few_examples
@given(st.dictionaries(st.integers(0, 60), st.integers(0, 9).map(float), min_size=1))
def test_early_stopping_matches_reference_loop_across_blocks(spark, errors):
    best_round = min(sorted(errors), key=errors.get)
    running_best, stop_round = min(errors), None
    for round_no in sorted(errors):
        running_best = (
            round_no if errors[round_no] < errors[running_best] else running_best
        )
        if round_no - running_best >= 10:
            stop_round = round_no
            break
    df = create_local_dataframe(
        spark,
        [(1, *pair) for pair in errors.items()],
        "run_id int, round_no int, mae double",
    )
    expected = [
        (
            1,
            best_round,
            errors[best_round],
            stop_round,
            running_best,
            errors[running_best],
        )
    ]
    assert_same_rows(simulate_early_stopping(df, patience=10, block_rounds=4), expected)


def test_row_count_guards_raise_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")
    with pytest.raises(ValueError, match="joining turned 3 rows into 4"):
        require_same_row_count(spark.range(3), spark.range(4), "joining")


def test_normalize_column_names_rejects_collisions(spark):
    df = spark.range(1).select("id", "id")
    assert normalize_column_names(df.toDF(" Shape", "net.wt ")).columns == [
        "SHAPE",
        "NET.WT",
    ]
    with pytest.raises(ValueError, match="SHAPE"):
        normalize_column_names(df.toDF(" Shape", "shape"))


def test_match_column_names_deduplicates_and_preserves_order():
    names = [
        "x_lag3",
        "Is_other",
        "trend_a_lag3",
        "glasses",
        "glasses_3m_avg",
        "is_summer",
        "x_lag3",
    ]
    matched = match_column_names(
        names, prefixes=["trend_", "is_"], parts=["_lag"], exact=["glasses"]
    )
    assert matched == ("x_lag3", "trend_a_lag3", "glasses", "is_summer")


def test_first_fraction_condition_handles_cutoff_in_year_zero(spark):
    df = spark.range(10).select(
        F.make_date(F.floor(F.col("id") / 9), F.lit(1), F.lit(1)).alias("month_start"),
        "id",
    )
    filtered_df = df.filter(
        ordering.first_fraction_condition(df, df.columns, Fraction(4, 5))
    )
    assert_same_rows(filtered_df.select("id"), spark.range(8))


def test_join_dimension_matches_join_keys_of_different_types(spark):
    fact_df = create_local_dataframe(spark, [(1,), (2,), (None,)], "key int")
    dim_df = create_local_dataframe(
        spark, [(1, "one"), (2**40, "far"), (None, "none")], "key bigint, name string"
    )
    assert_same_rows(
        join_dimension(fact_df, dim_df, ["key"]), [(1, "one"), (2, None), (None, None)]
    )
