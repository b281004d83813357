"""Sample-based range partitioning of a corpus into shards of nearly equal byte size.

Each row's key has a text hash in its high bits and an id hash in its low bits, so identical texts sort
together. Keys are sampled with probability proportional to row size, and the sample quantiles split the
key space into many small ranges. Exact range sizes are then computed, and oversized ranges are resampled
and split again. Consecutive ranges form a shard. Rows are shuffled once, and no task sorts a whole shard.

Rows with the same id and text share a key, so no splitter can separate them. If such a hot key makes a
range oversized, it is salted: its rows are numbered, which costs an extra shuffle of only those rows, and
the row number is hashed in place of the id.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framecast.llm.arrays import run_start_mask, run_offsets
from framecast.llm.corpus import unique_column_name, text_or_empty
from framecast.operators.ordering import with_global_row_number
from framecast.sources.scratch import temporary_tables

ID_BITS = 22
SAMPLES_PER_RANGE = 24


class RangeStats(NamedTuple):
    """Statistics for the non-empty key ranges, in key order."""

    number: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def row_size() -> Column:
    """Return a row's size in its shard: the UTF-8 byte length of its text plus one separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def _shard_key(id_col: str) -> Column:
    text_bits = F.shiftrightunsigned(F.xxhash64(text_or_empty()), ID_BITS + 2)
    return F.shiftleft(text_bits, ID_BITS) + F.shiftrightunsigned(
        F.xxhash64(id_col), 64 - ID_BITS
    )


def _salt_hot_keys(keyed: DataFrame, key_col: str, hot_keys: np.ndarray) -> DataFrame:
    """Salt ``hot_keys`` to spread their rows over all keys with the same text hash."""
    is_hot = F.col(key_col).isin(hot_keys.tolist())
    salt_col = unique_column_name(keyed, "position")
    sort_cols = {
        "key": F.col(key_col),
        "doc_id": F.col("doc_id"),
        "origin": F.spark_partition_id(),
    }
    hot_rows = (
        keyed.filter(is_hot)
        .select(F.struct("*"), *sort_cols.values())
        .toDF("row", *sort_cols)
    )
    numbered = with_global_row_number(hot_rows, list(sort_cols), salt_col).select(
        "row.*", salt_col
    )
    return keyed.filter(~is_hot).union(
        numbered.withColumn(key_col, _shard_key(salt_col)).drop(salt_col)
    )


def _range_id(key: Column, splitters: np.ndarray) -> Column:
    @F.arrow_udf("bigint")
    def find_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(), side="right"))

    return find_range_ids(key)


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    ]


def _compute_range_stats(keys: DataFrame, splitters: np.ndarray) -> RangeStats:
    with_range_ids = keys.withColumn("number", _range_id(F.col("key"), splitters))
    stats = with_range_ids.groupBy("number").agg(
        F.count("*"), F.sum("size"), F.min("key"), F.max("key")
    )
    return RangeStats(*_collect_sorted_columns(stats.toDF(*RangeStats._fields)))


def _sampled_quantiles(keys: DataFrame, range_size: float, seed: int) -> np.ndarray:
    """Return keys about ``range_size`` bytes apart, estimated from a size-weighted sample."""
    bytes_per_sample = range_size / SAMPLES_PER_RANGE
    uniform = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / 2.0**53
    sampled_keys, sizes = _collect_sorted_columns(
        keys.filter(uniform * bytes_per_sample < F.col("size")).distinct()
    )
    return sampled_keys[
        run_start_mask(np.cumsum(np.maximum(sizes, bytes_per_sample)) // range_size)
    ]


def compute_key_ranges(
    keys: DataFrame, num_ranges: int
) -> tuple[np.ndarray, RangeStats, np.ndarray]:
    """Return the splitters, range statistics and hot keys for a DataFrame of ``key`` and ``size``.

    Splittable ranges are limited to twice the total bytes divided by ``num_ranges``, or to the largest
    row's size if that is greater. A hot key exceeds this limit on its own. A range with several distinct
    texts is split between texts; only a single-text range is split between duplicates.
    """
    total_size, max_row_size = keys.agg(F.sum("size"), F.max("size")).first()
    range_size = (total_size or 0) / num_ranges
    size_limit = max(2 * range_size, max_row_size or 0)
    splitters = np.empty(0, np.int64)
    while True:
        ranges = _compute_range_stats(keys, splitters)
        needs_split = (ranges.size > size_limit) & (ranges.lowest < ranges.highest)
        if not needs_split.any():
            return splitters, ranges, ranges.lowest[ranges.size > size_limit]
        # Include each oversized range's maximum key to guarantee a split regardless of the sample.
        candidates = np.append(
            _sampled_quantiles(keys, range_size, seed=len(splitters)),
            ranges.highest[needs_split],
        )
        range_idx = np.searchsorted(ranges.highest, candidates)
        is_single_text = (ranges.lowest >> ID_BITS == ranges.highest >> ID_BITS)[
            range_idx
        ]
        text_hashes = candidates[needs_split[range_idx] & ~is_single_text] >> ID_BITS
        new_splitters = [
            candidates[needs_split[range_idx] & is_single_text],
            text_hashes << ID_BITS,
            (text_hashes + 1) << ID_BITS,
        ]
        splitters = np.unique(np.concatenate([splitters, *new_splitters]))


def _plan_shard_layout(
    ranges: RangeStats, shards: int, num_partitions: int
) -> pa.Table:
    """Map each range to its shard, the slot of its first row, and the shuffle partition that numbers its rows."""
    midpoints = (run_offsets(ranges.size) + ranges.size / 2) / max(ranges.size.sum(), 1)
    shard_ids = (midpoints * shards).astype(np.int32)
    row_offsets = run_offsets(ranges.rows)
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    partition_ids = (midpoints * num_partitions).astype(np.int32)
    return pa.table(
        {
            "number": ranges.number,
            "shard": shard_ids,
            "first_slot": first_slots,
            "task": partition_ids,
        }
    )


def assign_shards(
    docs: DataFrame, shards: int = 16, *, ranges_per_shard: int = 100
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Slots are consecutive from 0 within each shard.

    Shard sizes deviate from the mean by at most ``2 / ranges_per_shard`` of the mean, or by the largest
    document's size if that is greater. Identical texts, including duplicate rows, share a shard unless their
    combined size exceeds that tolerance. Null text has size 1. The result is independent of input order and
    partitioning, except that rows with the same id and text may swap positions. The number of ranges grows
    only with the number of shuffle partitions.
    """
    if min(shards, ranges_per_shard) < 1:
        raise ValueError("shards and ranges_per_shard must be at least 1")
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_col, range_col, first_slot_col, partition_col = (
        unique_column_name(docs, name)
        for name in ("key", "number", "first_slot", "task")
    )

    def plan_ranges(df: DataFrame) -> tuple[np.ndarray, RangeStats, np.ndarray]:
        with temporary_tables(spark) as store:
            keys = store(
                df.select(F.col(key_col).alias("key"), row_size().alias("size"))
            )
            return compute_key_ranges(
                keys, max(shards * ranges_per_shard, num_partitions)
            )

    keyed = docs.withColumn(key_col, _shard_key("doc_id"))
    splitters, ranges, hot_keys = plan_ranges(keyed)
    if len(hot_keys):
        keyed = _salt_hot_keys(keyed, key_col, hot_keys)
        splitters, ranges, _ = plan_ranges(keyed)
    layout = spark.createDataFrame(
        _plan_shard_layout(ranges, shards, num_partitions)
    ).toDF(range_col, "shard", first_slot_col, partition_col)
    row_number = F.row_number().over(
        Window.partitionBy(partition_col, range_col).orderBy(key_col, "doc_id")
    )
    return (
        keyed.withColumn(range_col, _range_id(F.col(key_col), splitters))
        .join(F.broadcast(layout), range_col, "left")
        .repartitionById(num_partitions, partition_col)
        .withColumn("slot", F.col(first_slot_col) + row_number - 1)
        .drop(key_col, range_col, first_slot_col, partition_col)
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, **kwargs) -> None:
    """Write Parquet to a new directory with one ``shard=<n>`` partition per shard and consecutive slots per file."""
    sharded = assign_shards(docs, shards, **kwargs)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
