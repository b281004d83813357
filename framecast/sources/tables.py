"""Versioned tables with atomic writes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framecast.operators.dedupe import keep_last
from framecast.sources.csv_files import read_csv, write_csv
from framecast.sources.files import Folder
from framecast.sources.rows import create_local_dataframe
from framecast.sources.scratch import cached
from framecast.sources.versions import FULL, Versions

MAX_PARTS = 16


class Table:
    """A Parquet table in which every write creates a new version.

    If a schema is declared, writes are conformed to it, reads use it, and the table reads as
    empty until the first write.

    A read opens at most ``max_parts`` versions. Above that limit, the latest versions are compacted. To limit
    write amplification, an older version is included only if it is no larger than their combined size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        max_parts: int = MAX_PARTS,
    ):
        self.spark = spark
        self.max_parts = max_parts
        self.versions = Versions(spark, path)
        self._declared = StructType.fromDDL(schema) if schema else None
        self._schema = self._declared

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.live())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        if paths := self.versions.live():
            return self._combine(paths)
        if self._declared:
            return create_local_dataframe(self.spark, [], self._declared.toDDL())
        raise FileNotFoundError(f"no finished table at {self.versions.folder.path}")

    def replace(self, df: DataFrame, source: str = "") -> DataFrame:
        """Overwrite the table with ``df``, record its ``source``, and return the stored rows."""
        return self._scan([self._commit(df, FULL, source)])

    def append(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Append rows unless ``batch_id`` is already committed, and return whether they were written."""
        label = "added" if batch_id is None else f"batch-{batch_id}"
        if batch_id is not None and self.versions.has(label):
            return False
        self._commit(df, label)
        self._compact()
        return True

    def _compact(self) -> None:
        paths = self.versions.live()
        if len(paths) > self.max_parts:
            sizes = [Folder(self.spark, path).size() for path in paths]
            start_index = self.max_parts // 2
            while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
                start_index -= 1
            with self.versions.new_since(paths[start_index]) as path:
                self._write(self._combine(paths[start_index:]), path)

    def _commit(self, df: DataFrame, label: str, source: str = "") -> str:
        if self._declared:
            df = df.select(self._declared.names).to(self._declared)
        with self.versions.new(label, source) as path:
            self._write(df, path)
        self._schema = df.schema
        return path

    def _combine(self, paths: list[str]) -> DataFrame:
        return self._scan(paths)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths)


class CsvTable(Table):
    """A table stored as CSV files for consumers outside Spark."""

    def _write(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)

    def _scan(self, paths: list[str]) -> DataFrame:
        return read_csv(self.spark, paths, self._schema)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key, maintained by upserts.

    An upsert writes only the changed rows, so its cost scales with their number rather than the table size.
    Reads apply the changes on top of the oldest live version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, schema, max_parts)
        self.key = list(key)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows; ``changes`` must have one row per key."""
        self._commit(changes, "patch")
        self._compact()

    def upsert_newer(
        self,
        changes: DataFrame,
        order_cols: Sequence[str],
        derived_cols: Mapping[str, Column] | None = None,
        among: Column | None = None,
    ) -> None:
        """Upsert rows that have a new key or sort after the stored row by ``order_cols`` (nulls first).

        Loads are idempotent and order-independent. ``derived_cols`` are added before the write and may
        reference the existing row through the ``stored`` struct, which is null for a new key.
        ``among`` filters the stored rows before the join and must hold for all changed keys.
        """
        with cached(changes):
            candidates = self.read() if among is None else self.read().filter(among)
            # If the cached changes are small enough to broadcast, this join avoids a shuffle.
            matched = candidates.join(changes, self.key, "left_semi")
            stored_values = F.struct(
                [name for name in matched.columns if name not in self.key]
            )
            joined = changes.join(
                matched.select(*self.key, stored_values.alias("stored")),
                self.key,
                "left",
            )
            is_newer = F.struct(*order_cols) > F.struct(
                [f"stored.{name}" for name in order_cols]
            )
            upserts = joined.filter(F.col("stored").isNull() | is_newer)
            self.upsert(upserts.withColumns(dict(derived_cols or {})).drop("stored"))

    def _combine(self, paths: list[str]) -> DataFrame:
        base = self._scan(paths[:1])
        if len(paths) == 1:
            return base
        patches = [
            self._scan([path]).withColumn("_patch_no", F.lit(patch_no))
            for patch_no, path in enumerate(paths[1:])
        ]
        changes = reduce(DataFrame.unionByName, patches)
        latest = (
            keep_last(changes, self.key, ["_patch_no"]) if len(patches) > 1 else changes
        )
        unchanged = base.join(changes, self.key, "left_anti")
        return unchanged.unionByName(latest.drop("_patch_no")).select(base.columns)
