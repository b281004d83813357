"""Lookup tables of fitted per-category values, persisted to storage to support high-cardinality columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.functions.text import as_category
from framecast.operators.joins import join_dimension
from framecast.sources.files import Folder
from framecast.sources.scratch import create_scratch_folder


def stack_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, with the column name in ``feature`` and its value in ``category``."""
    categories = df.select(
        *keep, *[as_category(F.col(name)).alias(name) for name in columns]
    )
    return categories.unpivot(list(keep), list(columns), "feature", "category")


def join_categories(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Join on ``column`` to add the value columns of a lookup table with one row per ``category``."""
    keyed_df = df.withColumn("_category", as_category(F.col(column)))
    return join_dimension(
        keyed_df, lookup_df.withColumnRenamed("category", "_category"), ["_category"]
    ).drop("_category")


@dataclass(frozen=True)
class CategoryTable:
    """A table of ``feature``, ``category`` and the columns in the ``values`` schema, partitioned by feature."""

    spark: SparkSession
    path: str
    values: str

    @classmethod
    def store(
        cls, df: DataFrame, value_schema: str, path: str | None = None
    ) -> "CategoryTable":
        """Write ``df`` to a new folder, which defaults to a scratch folder."""
        path = path or create_scratch_folder(df.sparkSession).child("categories")
        df.write.partitionBy("feature").parquet(path)
        return cls(df.sparkSession, path, value_schema)

    def read(self) -> DataFrame:
        """Read the rows for all features."""
        return self.spark.read.schema(
            f"category string, {self.values}, feature string"
        ).parquet(self.path)

    def of(self, feature: str) -> DataFrame:
        """Read one feature's partition directly, so that Spark can tell whether it is small enough to broadcast."""
        folder = Folder(self.spark, self.path)
        partition_dir = f"feature={feature}"
        paths = [folder.child(partition_dir)] if folder.has(partition_dir) else []
        return self.spark.read.schema(f"category string, {self.values}").parquet(*paths)
