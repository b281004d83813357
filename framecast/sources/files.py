"""File utilities built on the Hadoop FileSystem API, so that any URI scheme works."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PATH_SEPARATOR = "\0"


class Folder:
    """A folder on the cluster's shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, *names: str) -> str:
        """Return the path of an entry under this folder."""
        return posixpath.join(self.path, *names)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def has(self, *names: str) -> bool:
        """Return whether an entry exists under this folder."""
        return self._fs.exists(self._new_path(self.child(*names)))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._fs.exists(self._path):
            return []
        # Fetch all paths from the JVM as one string, because each Py4J call costs more than listing an entry.
        jvm = self.spark._jvm
        statuses = self._fs.listStatus(self._path)
        # Some file systems return an array of a FileStatus subclass, which Py4J cannot pass as FileStatus[].
        status_class = getattr(jvm, "org.apache.hadoop.fs.FileStatus")
        status_array = self.spark.sparkContext._gateway.new_array(
            status_class, len(statuses)
        )
        jvm.System.arraycopy(statuses, 0, status_array, 0, len(statuses))
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(status_array)
        joined_paths = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_PATH_SEPARATOR)
        )
        return sorted(
            posixpath.basename(path)
            for path in joined_paths.split(_PATH_SEPARATOR)
            if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small UTF-8 file, creating parent folders as needed."""
        stream = self._fs.create(self._new_path(self.child(name)))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._new_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system."""
        source = self.child(name)
        destination = target.child(name)
        if not self._fs.rename(self._new_path(source), self._new_path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def create(self) -> None:
        """Create this folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create this folder, which must not already exist, and delete it when the application exits."""
        if self._fs.exists(self._path):
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def for_a_while(self) -> Iterator["Folder"]:
        """Create this folder, which must not already exist, and delete it when the context exits."""
        self.create_temporary()
        try:
            yield self
        finally:
            self._fs.delete(self._path, True)
