"""Binary file I/O on shared storage that is safe under task failures and retries."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framecast.sources.files import Folder

MANIFEST_NAME = "manifest"


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. Raise if it is not empty, so that files from different runs never mix."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder


def commit_manifest(files: DataFrame, folder: Folder) -> DataFrame:
    """Run the job that writes ``files`` and save one manifest row per file, marking the folder as complete."""
    files.write.parquet(folder.child(MANIFEST_NAME))
    return read_manifest(files.sparkSession, folder.path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the list of files in a committed folder."""
    return spark.read.parquet(posixpath.join(str(path), MANIFEST_NAME))


def repartition_by_file(files: DataFrame, name: str) -> DataFrame:
    """Repartition a file listing into one partition per row."""
    numbered = files.withColumn("_task", F.row_number().over(Window.orderBy(name)) - 1)
    return numbered.repartitionById(max(files.count(), 1), "_task").drop("_task")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed attempt leaves at most a hidden file, and a retry overwrites the previous attempt's output.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(folder, name))
