"""Shared helpers for the corpus operators: document keys, word tokenization and filtering."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_KEY_COL = "doc_key"
DOC_KEY_FIELD = f"{DOC_KEY_COL} struct<doc_id: bigint, text_hash: bigint>"


def doc_key() -> Column:
    """Build the document key. Structs compare null fields as equal, so joins on it are null-safe."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_key_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only the key, text and ``extra_cols``, so other input columns cannot collide with new ones."""
    return docs.select(
        doc_key().alias(DOC_KEY_COL), text_or_empty().alias("text"), *extra_cols
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = "_" + candidate
    return candidate


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on the document key."""
    key = unique_column_name(docs, DOC_KEY_COL)
    filtered = docs.withColumn(key, doc_key()).join(
        rejected.select(F.col(DOC_KEY_COL).alias(key)), key, "left_anti"
    )
    return filtered.drop(key)


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``is_good`` flag per labelled id. Null labels are ignored, and conflicts resolve to false."""
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).alias("is_good")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.min("is_good").alias("is_good"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
