"""Store intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from framecast.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results.

    It must be configured except in local mode, where all tasks share one filesystem.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="framecast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty shared directory that is deleted when the application exits."""
    folder = _generate_unique_folder(spark)
    folder.create_temporary()
    return folder


def _generate_unique_folder(spark: SparkSession) -> Folder:
    return Folder(
        spark, f"{checkpoint_root(spark).rstrip('/')}/framecast-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int | None = None
) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    Unlike a cache, the files survive executor loss, support column pruning downstream, and give the
    planner accurate size statistics. A task scans a limited number of files (32 by default), so
    ``rows_per_file`` also caps the rows per task regardless of compression ratio.
    """
    return _write_and_read_back(
        df,
        create_scratch_folder(df.sparkSession).child("rows"),
        partition_by,
        rows_per_file,
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with _generate_unique_folder(spark).for_a_while() as folder:
        yield lambda df: _write_and_read_back(df, folder.child(uuid.uuid4().hex))


def _write_and_read_back(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` with a reliable checkpoint, preserving partitions and their row order."""
    sc = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` until the context exits, which also gives the planner accurate size statistics.

    Lineage is preserved, so lost partitions are recomputed.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
