"""Deduplication by key.

Each operator reduces hot keys map-side, before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Null is treated as a regular key value."""
    return _deduplicate_by(F.min_by, df, key_cols, order_by)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by``. Null is treated as a regular key value."""
    return _deduplicate_by(F.max_by, df, key_cols, order_by)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first occurrence of each key in a stream. Rows that share a key must be exact duplicates.

    Only the keys are kept as state. Spark would shuffle all duplicates of a key to a single task,
    so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_cols)
    )


def _deduplicate_by(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduped_df.select(
        [name if name in key_cols else f"_row.{name}" for name in df.columns]
    )
