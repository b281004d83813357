"""Aggregate and summarize text spans per document.

A span has a ``kind`` and covers ``start`` to ``end`` (exclusive) in zero-based code point offsets.
``is_base`` is true if a fixed pattern alone detects it, without a model or a related match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecast.llm.corpus import DOC_KEY_COL, doc_key

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean>>"


def collect_document_spans(
    docs: DataFrame, spans: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return the key, id and ``spans`` of each row of ``docs``, with spans sorted by start, then ``kinds`` order."""
    rank = F.array_position(F.lit(list(kinds)), F.col("kind"))
    entry = F.struct(
        "start",
        rank.alias("rank"),
        F.struct("kind", "start", "end", "is_base").alias("span"),
    )
    spans_by_doc = spans.groupBy(DOC_KEY_COL).agg(
        F.sort_array(F.collect_list(entry))["span"].alias("spans")
    )
    return (
        docs.select(doc_key().alias(DOC_KEY_COL))
        .join(spans_by_doc, DOC_KEY_COL, "left")
        .select(
            DOC_KEY_COL,
            f"{DOC_KEY_COL}.doc_id",
            F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
        )
    )


def summarize_spans(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Build a flat report without matched text: base span counts by kind, their digest, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return doc_spans.select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
