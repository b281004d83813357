"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecast.domain import MONTH_COL
from framecast.operators.packing import Packed

# Bloom filter size in 64-bit words: 2 MB, for a false positive rate of about 2% at one million keys.
BLOOM_FILTER_WORDS = 1 << 18


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a dimension table of any size that has one row per join key. Null keys never match.

    Spark broadcasts the dimension if it is small enough. Otherwise both sides are shuffled and
    adaptive query execution (AQE) splits skewed partitions. AQE can only do so if both sides read
    directly from a shuffle, but a dimension that was just grouped by the join key would reuse its
    partitioning. Adding the key's hash to the join keys forces a separate shuffle.
    Equal values of different types hash differently, so keys are cast to their common type before hashing.
    """
    common_schema = fact_df.select(*join_keys).union(dim_df.select(*join_keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )
    joined_df = fact_df.withColumn("_key_hash", key_hash).join(
        dim_df.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def bloom_filter_condition(keys_df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that matches every key in ``keys_df``, with few false positives.

    Use it to prefilter a large table before the shuffle of an exact join. The join keys must have the same
    types on both sides. The filter has a fixed size, so more keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(BLOOM_FILTER_WORDS)).cast(
        "int"
    )
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    ]
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    word_masks = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    # Use a scalar subquery, since a literal would be printed in full in every query plan string.
    bloom_filter = keys_df.sparkSession.createDataFrame(
        pa.table({"words": [bitset]})
    ).scalar()
    return F.get(bloom_filter, word_index).bitwiseAND(mask) == mask


def join_monthly(
    fact_df: DataFrame, monthly_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast join a numeric table that has one row per month.

    With at most twelve rows per year, the table is always small enough to broadcast.
    """
    return fact_df.join(F.broadcast(monthly_df), MONTH_COL, how)


def with_group_size(
    df: DataFrame | Packed, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of rows that share each row's key.

    Counts are aggregated and joined back, because a window would shuffle each group to a single task.
    A packed table is joined on the key columns present in its groups. The remaining key columns, such as
    the month, should have low cardinality.
    """
    packed = Packed.of(df)
    sizes_df = packed.rows.groupBy(*key_cols).agg(F.count("*").alias(output_col))
    join_keys = [column for column in key_cols if column in packed.groups.columns]
    if len(join_keys) == len(key_cols):
        return packed.unpack(join_dimension(packed.groups, sizes_df, key_cols))
    map_key = F.struct([column for column in key_cols if column not in join_keys])
    size_map = F.map_from_entries(F.collect_list(F.struct(map_key, output_col))).alias(
        "_sizes"
    )
    groups_df = join_dimension(
        packed.groups, sizes_df.dropna().groupBy(*join_keys).agg(size_map), join_keys
    )
    return (
        packed.unpack(groups_df)
        .withColumn(output_col, F.try_element_at("_sizes", map_key))
        .drop("_sizes")
    )
