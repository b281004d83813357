"""Redaction of spans found by a secret or PII scan."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framecast.llm.corpus import DOC_KEY_COL, doc_key, unique_column_name


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])


def redact(docs: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Replace each detected span in ``docs`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Null text stays null.
    """

    @F.arrow_udf("string")
    def redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    key_col = unique_column_name(docs, DOC_KEY_COL)
    spans_col = unique_column_name(docs, "spans")
    findings = scan_results.filter(F.size("spans") > 0).select(
        F.col(DOC_KEY_COL).alias(key_col), F.col("spans").alias(spans_col)
    )
    joined = docs.withColumn(key_col, doc_key()).join(
        findings.distinct(), key_col, "left"
    )
    return joined.withColumn("text", redact_spans("text", spans_col)).drop(
        key_col, spans_col
    )
