"""Read and write spreadsheet-compatible CSV: UTF-8, a header row, and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Names given to an unnamed index column by Spark and by a pandas round trip, respectively.
_INDEX_COLUMNS = ("_c0", "Unnamed: 0")


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to a new folder, preserving whitespace and microsecond precision."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files, treating empty fields as null.

    Without a schema, any saved index column is dropped, and ``infer_types`` infers types in an extra pass.
    With ``multiline``, fields may contain line breaks, but each file is read by a single task. Disable
    it to make large files splittable when they have no multiline fields.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    if schema is None:
        return reader.csv(path, inferSchema=infer_types).drop(*_INDEX_COLUMNS)
    return reader.csv(path, schema=schema, enforceSchema=False)
