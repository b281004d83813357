"""Pass texts to Python workers in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framecast.llm.arrays import split_by_weight
from framecast.session import get_unset_settings

# Vectorized code uses up to 100 bytes per word, so keep slices small to limit memory use.
SLICE_BYTES = 1 << 20
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already configures it."""
    for name, value in get_unset_settings(spark, ARROW_SETTINGS).items():
        spark.conf.set(name, value)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows in slices of about ``SLICE_BYTES`` of text. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, stop in split_by_weight(sizes, SLICE_BYTES):
            yield batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield dicts keyed by the column names in ``schema``."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_text_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one slice of texts at a time."""
    return map_partitions(
        df,
        lambda batches: (
            out for batch in iter_text_slices(batches) for out in func(batch)
        ),
        schema,
    )
