"""Helpers to stream from a landing directory, run stream writers and replay stored tables."""

import posixpath
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from framecast.session import temporary_settings, get_unset_settings
from framecast.sources.files import Folder
from framecast.sources.inputs import INPUT_SCHEMAS
from framecast.sources.tables import KeyedTable, Table
from framecast.sources.versions import Versions
from framecast.sources.workspace import Workspace

WriterFactory = Callable[[Workspace, DataFrame], Sequence[DataStreamWriter]]

REPLAY_DELIVERY_COUNT = 3
PARTITION_SETTING = "spark.sql.shuffle.partitions"
DEFAULT_STATE_PARTITIONS = 16

# Lines and their duplicates can arrive arbitrarily late, so no watermark can evict state. RocksDB keeps
# that state on disk instead of the heap, and checkpoints only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query startup across threads, because it temporarily changes session settings.
_START_LOCK = threading.Lock()


def read_landing(
    spark: SparkSession, path: str, table_name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream Parquet files recursively from a landing directory, using an input table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
    ).parquet(path)


def for_each_batch(
    space: Workspace,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer that resumes from the checkpoint identified by ``name``.

    The last micro-batch is retried after a failure, so ``batch_handler`` must be idempotent.
    """

    def handle_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables adaptive query execution (AQE), but the handler's joins need it
        # to handle skewed keys.
        with temporary_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            batch_handler(batch, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", space.out.child("checkpoints", name)
    )
    return writer.foreachBatch(handle_batch_with_aqe)


def create_upsert_writer(
    space: Workspace, name: str, aggregates: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Create a writer that upserts the rows of a streaming aggregation updated by each micro-batch."""
    writer = for_each_batch(
        space, name, aggregates, lambda batch, _: table.upsert(batch)
    )
    return writer.outputMode("update")


def appending(
    space: Workspace,
    name: str,
    stream: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Create a writer that appends each transformed batch exactly once. Keep the table paired with its checkpoint."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.append(transform(batch), batch_id):
            # The batch is already committed, but it must still be consumed to update the streaming state.
            batch.write.format("noop").mode("append").save()

    return for_each_batch(space, name, stream, append_batch)


def start(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the writers, applying any ``STATE_SETTINGS`` that the session has not set.

    ``state_partitions`` cannot change after a query's first start, so size it for the expected state growth. It
    defaults to the session's shuffle partitions if set, otherwise ``DEFAULT_STATE_PARTITIONS``, never the core count.
    """
    with _START_LOCK:
        num_partitions = (
            state_partitions
            or spark.conf.get(PARTITION_SETTING, None)
            or DEFAULT_STATE_PARTITIONS
        )
        with temporary_settings(
            spark,
            {
                **get_unset_settings(spark, STATE_SETTINGS),
                PARTITION_SETTING: str(num_partitions),
            },
        ):
            return [writer.start() for writer in writers]


def process_available_data(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    queries = start(
        spark,
        [writer.trigger(availableNow=True) for writer in writers],
        state_partitions,
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    space: Workspace,
    table_name: str,
    writer_factory: WriterFactory,
    state_partitions: int | None = None,
) -> None:
    """Replay a stored input table as a stream, in several chunks.

    The queries process each chunk and then stop, like a scheduled job. An interrupted replay
    resumes with the remaining chunks. If the table changes, the next replay ingests only
    the rows whose ID (the table's first column) is not yet in the landing directory.
    """
    spark = space.spark
    replay_folder = Folder(
        space.spark, space.out.child("replays", writer_factory.__name__)
    )
    staging_store = Versions(spark, replay_folder.child("staged"))
    landing = Folder(spark, replay_folder.child("landing"))
    landing.create()
    if not staging_store.is_from(input_fingerprint := space.fingerprint(table_name)):
        df = space.input(table_name)
        if landing.names():
            existing_rows = spark.read.schema(df.schema).parquet(
                landing.path, recursiveFileLookup=True
            )
            df = df.join(existing_rows, df.columns[0], "left_anti")
        with staging_store.new(source=input_fingerprint) as path:
            chunk_id = F.pmod(F.monotonically_increasing_id(), REPLAY_DELIVERY_COUNT)
            df.withColumn("delivery", chunk_id).write.parquet(
                path, partitionBy="delivery"
            )
    staging_folder = Folder(spark, staging_store.live()[0])
    target_folder = Folder(
        spark, landing.child(posixpath.basename(staging_folder.path))
    )
    target_folder.create()
    writers = writer_factory(space, read_landing(spark, landing.path, table_name))
    pending_chunks = [
        name for name in staging_folder.names() if name.startswith("delivery=")
    ]
    for name in pending_chunks:
        staging_folder.move(name, target_folder)
        process_available_data(spark, writers, state_partitions)
    if not pending_chunks:
        process_available_data(spark, writers, state_partitions)
