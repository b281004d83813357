"""Detect and drop documents that contain exact or near-exact matches of benchmark passages.

The benchmark is indexed in blocks of bounded size, and each index is broadcast to the tasks that scan the
corpus, which avoids shuffling the corpus text. Matching is implemented in ``qgram_filter``.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framecast.llm.batches import map_text_slices
from framecast.llm.corpus import (
    DOC_KEY_COL,
    DOC_KEY_FIELD,
    doc_key,
    select_key_and_text,
    exclude_documents,
)
from framecast.llm.qgram_filter import (
    LeakRule,
    PassageIndex,
    find_leaked_passages,
    index_passages,
)
from framecast.operators.ordering import with_running_total
from framecast.sources.rows import create_local_dataframe
from framecast.sources.scratch import materialize

LEAK_SCHEMA = f"{DOC_KEY_FIELD}, item_id bigint, start bigint, end bigint"
# The index uses about 25 bytes per character.
BLOCK_CHARS = 4_000_000


def _scan(texts: DataFrame, items: pa.Table, rule: LeakRule) -> DataFrame:
    """Find and materialize the leaks for one block of benchmark items, then destroy its broadcast index."""
    index = index_passages(items["text"].to_pylist(), rule)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (tuple(index), items["item_id"].to_pylist())
    )

    def scan_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        index_arrays, item_ids = broadcast_index.value
        if leaks := find_leaked_passages(
            batch["text"].to_pylist(), PassageIndex(*index_arrays), rule
        ):
            row_indices, item_indices, starts, ends = map(list, zip(*leaks))
            yield {
                DOC_KEY_COL: batch[DOC_KEY_COL].take(row_indices),
                "item_id": [item_ids[i] for i in item_indices],
                "start": starts,
                "end": ends,
            }

    try:
        return materialize(map_text_slices(texts, scan_batch, LEAK_SCHEMA))
    finally:
        broadcast_index.destroy()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per leak: the document key, ``item_id``, and ``start`` and ``end`` offsets in code points.

    ``benchmark`` has the columns ``item_id`` and ``text``. Case, punctuation and whitespace are ignored on both
    sides. Null and empty texts never match, a null ``item_id`` is preserved, and leaks from duplicate documents
    or items are reported once. The corpus is scanned once per ``block_chars`` characters of the benchmark.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), "text", F.length("text").alias("size")
    )
    items = items.filter(F.col("size") > 0).distinct()
    blocked_items = with_running_total(items, ["item_id", "text"], "size", "reached")
    blocked_items = blocked_items.withColumn(
        "block", F.floor((F.col("reached") - F.col("size")) / block_chars)
    )
    leak_dfs = [
        _scan(
            select_key_and_text(docs),
            blocked_items.filter(F.col("block") == block).toArrow(),
            rule,
        )
        for (block,) in blocked_items.select("block").distinct().collect()
    ]
    return reduce(
        DataFrame.union,
        leak_dfs,
        create_local_dataframe(docs.sparkSession, [], LEAK_SCHEMA),
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule(), **kwargs
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``contaminated`` flag and ``leaks`` sorted by offset (null if none)."""
    leaks = F.sort_array(F.collect_list(F.struct("start", "end", "item_id")))
    leaks_by_doc = (
        find_leaks(docs, benchmark, rule, **kwargs)
        .groupBy(DOC_KEY_COL)
        .agg(leaks.alias("leaks"))
    )
    return (
        docs.select(doc_key().alias(DOC_KEY_COL))
        .join(leaks_by_doc, DOC_KEY_COL, "left")
        .select(
            DOC_KEY_COL,
            f"{DOC_KEY_COL}.doc_id",
            F.col("leaks").isNotNull().alias("contaminated"),
            "leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule(), **kwargs
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark leaks."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rule, **kwargs))
