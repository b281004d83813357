"""Pivotal sampling (Deville and Tillé, 1998): random selection with a near-fixed total weight.

A unit's mass is its weight times its inclusion probability. Each step transfers mass between two undecided
units until one is selected or rejected, choosing the direction at random so that both inclusion
probabilities are preserved. The unit still undecided is paired with the next. Steps run as a tree
aggregation in which each node resolves a bounded number of units and passes one residual to its parent,
so a group of any size is distributed across the cluster.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecast.sources.scratch import materialize

FAN_IN = 128


def _sampling_state(residual: Column, selected: Column) -> Column:
    return F.struct(residual.alias("holder"), selected.alias("winners"))


def _pivotal_step(standing: Column, rival: Column) -> Column:
    residual = standing["holder"]
    selected = standing["winners"]
    total_mass = residual["mass"] + rival["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        selected_state = _sampling_state(
            donor.withField("mass", total_mass - recipient["weight"]),
            F.concat(selected, F.array(recipient["unit"])),
        )
        return F.when(total_mass >= recipient["weight"], selected_state).otherwise(
            _sampling_state(recipient.withField("mass", total_mass), selected)
        )

    gain = F.least(residual["weight"] - residual["mass"], rival["mass"])
    loss = F.least(rival["weight"] - rival["mass"], residual["mass"])
    uniform_draw = F.shiftrightunsigned(F.xxhash64(rival["ticket"]), 11) / 2.0**53
    return F.when(
        uniform_draw * (gain + loss) < loss, transfer_mass(residual, rival)
    ).otherwise(transfer_mass(rival, residual))


def _sample_tree_level(units: DataFrame, unit_hash: Column, fan_in: int) -> DataFrame:
    """Hash-partition each group's units into tree nodes and return each node's selected units and residual."""
    num_nodes = F.ceil(F.col("peers") / fan_in)
    entries = F.col("entries")
    entry = F.struct(unit_hash.alias("ticket"), "unit", "weight", "mass")
    nodes = units.groupBy(
        "group", num_nodes.alias("peers"), F.pmod(unit_hash, num_nodes).alias("node")
    ).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    initial_state = _sampling_state(entries[0], F.slice(entries["unit"], 1, 0))
    sampled = nodes.withColumn(
        "outcome",
        F.aggregate(F.slice(entries, 2, F.size(entries)), initial_state, _pivotal_step),
    )
    return materialize(sampled.select("group", "peers", "outcome"))


def sample_units(units: DataFrame, seed: int, fan_in: int = FAN_IN) -> DataFrame:
    """Run pivotal sampling within each group and return the selected ``unit`` values.

    The input has one row per ``unit``, with its ``group``, ``weight`` and inclusion probability (``chance``).
    ``peers`` must be an upper bound on the group's unit count and constant within the group. Each group's
    final residual is rounded to the nearer of selected or rejected, so the selected weight is within half
    a unit's weight of the group's mass. Draws are hashes of the units and ``seed``, so results are deterministic.
    """
    weight = F.col("weight").cast("double")
    undecided = units.select(
        "group",
        "peers",
        "unit",
        weight.alias("weight"),
        (weight * F.col("chance")).alias("mass"),
    )
    max_group_size = units.agg(F.max("peers")).first()[0] or 0
    selected_by_level = []
    while max_group_size > 1:
        level = _sample_tree_level(
            undecided,
            F.xxhash64("unit", F.lit(seed), F.lit(len(selected_by_level))),
            fan_in,
        )
        selected_by_level.append(
            level.select(F.explode("outcome.winners").alias("unit"))
        )
        undecided = level.select("group", "peers", "outcome.holder.*").drop("ticket")
        max_group_size = math.ceil(max_group_size / fan_in)
    return reduce(
        DataFrame.union,
        selected_by_level,
        undecided.filter(2 * F.col("mass") > F.col("weight")).select("unit"),
    )
