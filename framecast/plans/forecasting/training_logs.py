"""Simulate early stopping on logged training runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framecast.operators.joins import join_dimension
from framecast.sources.inputs import read_input

ROUNDS_PER_BLOCK = 10_000


def simulate_early_stopping(
    metrics_df: DataFrame, patience: int, block_rounds: int = ROUNDS_PER_BLOCK
) -> DataFrame:
    """Return each run's best round, its early stopping round, and the round that would have been selected.

    ``metrics_df`` has one row per ``run_id`` and ``round_no`` with the round's ``mae``. The best
    score at each round is a running minimum. It is computed within blocks of rounds and then across
    the block minima, so that even a very long run is distributed across tasks.
    """
    rounds_df = metrics_df.select(
        "run_id",
        "round_no",
        F.floor(F.col("round_no") / block_rounds).alias("block"),
        F.struct("mae", "round_no").alias("score"),
    )
    prior_blocks_window = (
        Window.partitionBy("run_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_best_df = (
        rounds_df.groupBy("run_id", "block")
        .agg(F.min("score").alias("block_best"))
        .select(
            "run_id",
            "block",
            F.min("block_best").over(prior_blocks_window).alias("carried"),
        )
    )
    block_window = Window.partitionBy("run_id", "block").orderBy("round_no")
    running_best = F.least(F.min("score").over(block_window), F.col("carried"))
    should_stop = (
        F.col("round_no").cast("bigint") - F.col("leader.round_no") >= patience
    )
    runs_df = (
        join_dimension(rounds_df, prior_best_df, ["run_id", "block"])
        .withColumn("leader", running_best)
        .groupBy("run_id")
        .agg(
            F.min("score").alias("best"),
            F.min(F.when(should_stop, F.struct("round_no", "leader"))).alias("stop"),
        )
    )
    selected_score = F.coalesce("stop.leader", "best")
    return runs_df.select(
        "run_id",
        F.col("best.round_no").alias("best_round"),
        F.col("best.mae").alias("best_mae"),
        F.col("stop.round_no").alias("stop_round"),
        selected_score["round_no"].alias("kept_round"),
        selected_score["mae"].alias("kept_mae"),
    )


def best_iteration(
    spark: SparkSession, data_dir: str, *, patience: int = 50
) -> DataFrame:
    """Return each logged run's best round by test MAE and the round early stopping would have selected."""
    logs_df = read_input(spark, data_dir, "training_logs")
    # Spark orders NaN above infinity, so this filter keeps exactly the finite MAE values.
    valid_df = logs_df.filter(
        (F.col("eval_set") == "test") & (F.abs("mae") < float("inf"))
    )
    return simulate_early_stopping(
        valid_df.select("run_id", "round_no", "mae").distinct(), patience
    )
