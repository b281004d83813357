"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering (Deng et al., 2015).

Two similar sets differ in at most ``h`` shingles. Shingles are hashed into segments, and each set allocates
``h + 1`` probes across them: a segment's first probe finds sets with an identical segment, and its second
finds sets whose segment differs by one shingle. By the pigeonhole principle, any such allocation finds
every match, so each set picks its cheapest probes and skips common passages.

1. Prefilter on whole segments. A set with more than ``h`` unique segments cannot match and is pruned,
   which removes most of a corpus. Remaining exact duplicates are collapsed into one node.
2. Also index each remaining segment's single-shingle deletions, and allocate probes by posting list length.
3. ``block_verification`` checks each probing node exactly against the members of its selected posting lists.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framecast.llm.arrays import run_ids
from framecast.llm.batches import map_text_slices
from framecast.llm.block_verification import (
    TEXTS_PER_BLOCK,
    MaterializeFn,
    SimilarityVerifier,
)
from framecast.llm.components import connected_components
from framecast.llm.corpus import (
    DOC_KEY_COL,
    DOC_KEY_FIELD,
    doc_key,
    select_key_and_text,
    unique_column_name,
    text_or_empty,
)
from framecast.llm.shingles import TAG_LIMIT, ShingleSets, SizeBands
from framecast.operators.joins import join_dimension
from framecast.session import temporary_settings
from framecast.sources.scratch import materialize, temporary_tables

# Each step materializes its output, so its shuffle files can be cleaned up afterwards.
STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _build_sketches(docs: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return one row per document and assigned size band, with the signatures of its non-empty segments."""

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        shingle_sets = ShingleSets(batch["text"], width)
        rows, band = bands.placements(shingle_sets.sizes)
        segments = bands.cut(shingle_sets, rows, band)
        sizes = shingle_sets.sizes[rows]
        is_nonempty = np.bincount(segments.homes, minlength=len(segments.owners)) > 0
        offsets = np.searchsorted(
            segments.owners[is_nonempty], np.arange(len(rows) + 1)
        ).astype(np.int32)
        yield {
            DOC_KEY_COL: batch[DOC_KEY_COL].take(rows),
            "digest": batch["digest"].take(rows),
            "n_shingles": sizes,
            "band": band,
            "is_home": band == bands.own_band(sizes),
            "max_difference": bands.max_difference(
                sizes, np.minimum(bands.max_partner_size(sizes), bands.tops[band])
            ),
            "spare_steps": 2 * bands.segment_counts[band]
            - bands.max_difference(sizes, sizes)
            - 1,
            "signatures": pa.ListArray.from_arrays(
                offsets, segments.signatures[is_nonempty]
            ),
        }

    schema = (
        f"{DOC_KEY_FIELD}, digest binary, n_shingles bigint, band bigint, is_home boolean, "
        "max_difference bigint, spare_steps bigint, signatures array<bigint>"
    )
    texts = select_key_and_text(
        docs, F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    )
    return map_text_slices(texts, sketch_batch, schema).withColumn(
        "stay", F.monotonically_increasing_id()
    )


def _select_candidates(
    docs: DataFrame, sketches: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return one ``node`` per distinct text that may have a match, with the ``bands`` to search."""
    unique_segment_counts = (
        sketches.select("stay", F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min("stay").alias("stay"))
        .filter(F.col("holders") == 1)
        .groupBy("stay")
        .agg(F.count("*").alias("unshared"))
    )
    candidates = materialize_fn(
        sketches.filter(F.col("n_shingles") > 0)
        .join(unique_segment_counts, "stay", "left")
        .filter(F.coalesce("unshared", F.lit(0)) <= F.col("max_difference"))
        .groupBy("digest")
        .agg(
            F.min(DOC_KEY_COL).alias(DOC_KEY_COL),
            F.min("stay").alias("node"),
            F.min(f"{DOC_KEY_COL}.doc_id").alias("first_id"),
            # Exact duplicates share every segment, so they all pass the prefilter.
            F.greatest(F.count_if("is_home"), F.lit(1)).alias("copies"),
            F.collect_set("band").alias("bands"),
            F.max(F.when(F.col("is_home"), F.col("spare_steps"))).alias("spare_steps"),
        )
    )
    texts = candidates.join(select_key_and_text(docs), DOC_KEY_COL).dropDuplicates(
        ["node"]
    )
    return texts.withColumn("size", F.octet_length("text"))


def _build_postings(nodes: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return the signatures of every segment and its single-shingle deletions.

    ``segment`` is null for postings outside the node's own size band.
    """

    def index_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        shingle_sets = ShingleSets(batch["text"], width)
        rows = run_ids(batch["bands"].value_lengths().to_numpy())
        band = batch["bands"].flatten().to_numpy()
        segments = bands.cut(shingle_sets, rows, band)
        segment_indices = np.append(np.arange(len(segments.owners)), segments.homes)
        placement_indices = segments.owners[segment_indices]
        is_other_band = band != bands.own_band(shingle_sets.sizes[rows])
        yield {
            "signature": np.append(
                segments.signatures,
                segments.signatures[segments.homes] - segments.hashes,
            ),
            "node": batch["node"].to_numpy()[rows][placement_indices],
            "segment": pa.array(
                segments.numbers[segment_indices].astype(np.int32),
                mask=is_other_band[placement_indices],
            ),
            "is_whole": np.arange(len(segment_indices)) < len(segments.owners),
        }

    schema = "signature bigint, node bigint, segment int, is_whole boolean"
    return map_text_slices(nodes.select("node", "bands", "text"), index_batch, schema)


def _find_shared_postings(
    postings: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return postings that match another posting, with their signature's two list lengths and ``leader``."""
    list_lengths = postings.groupBy("signature").agg(
        F.count_if("is_whole").alias("wholes"),
        F.count_if(~F.col("is_whole")).alias("deletions"),
        F.min(F.hash("node")).alias("leader"),
    )
    shared_signatures = list_lengths.filter(
        (F.col("wholes") > 0) & (F.col("wholes") + F.col("deletions") > 1)
    )
    return postings.join(materialize_fn(shared_signatures), "signature")


def _posting_list_ref(is_whole: Column) -> Column:
    """Return the ID and ``leader`` of the whole-segment or deletion posting list for the row's signature."""
    list_id = F.when(is_whole, F.col("signature")).otherwise(F.bitwise_not("signature"))
    return F.struct(list_id.alias("list"), "leader")


def _allocate_probes(shared_postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Select the posting lists each node must probe, skipping its ``spare_steps`` most expensive probes."""
    is_whole = F.col("is_whole")
    exact_matches = F.when(is_whole, F.col("wholes") - 1).otherwise(0)
    near_matches = F.when(is_whole, F.col("deletions")).otherwise(F.col("wholes"))
    # Penalize empty segments: their posting lists group unrelated texts, so they are a last resort.
    penalty = F.when(F.col("signature").between(0, TAG_LIMIT), 1e12).otherwise(1.0)
    segments = (
        shared_postings.filter(F.col("segment").isNotNull())
        .join(nodes.select("node", "spare_steps"), "node")
        .groupBy("node", "spare_steps", "segment")
        .agg(
            F.sum(exact_matches * penalty).alias("first_cost"),
            F.sum(near_matches * penalty).alias("second_cost"),
            F.collect_list(
                F.when(exact_matches > 0, _posting_list_ref(is_whole))
            ).alias("first_lists"),
            F.collect_list(
                F.when(near_matches > 0, _posting_list_ref(~is_whole))
            ).alias("second_lists"),
        )
    )
    # The second probe requires the first, so average their costs when the second is cheaper.
    mean_cost = (F.col("first_cost") + F.col("second_cost")) / 2
    probe_options = [
        (F.least("first_cost", mean_cost), "first_lists"),
        (F.greatest("second_cost", mean_cost), "second_lists"),
    ]
    probes = [
        F.struct(
            F.lit(step).alias("step"),
            cost.alias("price"),
            F.col(lists_col).alias("lists"),
        )
        for step, (cost, lists_col) in enumerate(probe_options)
    ]
    cost_desc_window = Window.partitionBy("node").orderBy(
        F.desc("price"), "segment", F.desc("step")
    )
    return (
        segments.select("node", "spare_steps", "segment", F.inline(F.array(*probes)))
        .withColumn("place", F.row_number().over(cost_desc_window))
        .filter(F.col("place") > F.col("spare_steps"))
        .select("node", F.inline("lists"))
    )


def _build_list_entries(probes: DataFrame, shared_postings: DataFrame) -> DataFrame:
    """Return the probing nodes and members of each selected posting list, distinguished by ``reads``."""
    members = shared_postings.select(
        "node", _posting_list_ref(F.col("is_whole")).alias("entry")
    ).select("node", "entry.*")
    members = join_dimension(
        members, probes.select("list").distinct(), ["list"], "left_semi"
    )
    return probes.withColumn("reads", F.lit(True)).unionByName(
        members.withColumn("reads", F.lit(False))
    )


def _summarize_components(
    nodes: DataFrame, verified: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return each candidate text's link count and the key of the lowest-ID document in its component."""
    roots = connected_components(verified.select("node", "root"))
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_roots = materialize_fn(
        nodes.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            *("digest", "first_id", DOC_KEY_COL),
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    node_key = F.col(DOC_KEY_COL).withField("doc_id", F.col("first_id"))
    min_key = F.min(F.struct(F.isnull("first_id"), node_key.alias("key")))["key"]
    component_keys = nodes_with_roots.groupBy("root").agg(
        min_key.alias("component_key")
    )
    return join_dimension(nodes_with_roots, component_keys, ["root"]).select(
        "digest", "n_links", "component_key"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``n_shingles`` and ``component_id`` for each row.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is greater than or
    equal to ``threshold``. ``component_id`` is the smallest ID in the row's connected component, and is null
    only if every ID in it is null. ``component_key`` is that document's key. A text without words has no
    shingles and no links, even to identical texts. Duplicate rows are linked like any other identical texts.

    ``count_links`` adds ``n_links``, the number of links to other rows. This requires comparing all pairs
    in a group of distinct but similar texts, which clustering alone can avoid.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    bands = SizeBands(Fraction(threshold).limit_denominator(10**6))
    with temporary_settings(spark, STEP_SETTINGS), temporary_tables(
        spark
    ) as materialize_fn:
        with temporary_tables(spark) as materialize_for_step:
            sketches = materialize_for_step(_build_sketches(docs, width, bands))
            doc_digests = materialize(
                sketches.filter("is_home").select(DOC_KEY_COL, "digest", "n_shingles")
            )
            nodes = materialize_fn(
                _select_candidates(docs, sketches, materialize_for_step)
            )
        with temporary_tables(spark) as materialize_for_step:
            shared_postings = materialize_fn(
                _find_shared_postings(
                    materialize_for_step(_build_postings(nodes, width, bands)),
                    materialize_for_step,
                )
            )
        entries = _build_list_entries(
            materialize_fn(_allocate_probes(shared_postings, nodes)), shared_postings
        )
        verified = SimilarityVerifier(
            nodes, width, bands.threshold, block_texts, materialize_fn
        ).verify(entries, count_links)
        components = materialize(_summarize_components(nodes, verified, materialize_fn))
    component_key = F.coalesce("component_key", DOC_KEY_COL)
    clustered = doc_digests.join(components, "digest", "left").select(
        *(DOC_KEY_COL, f"{DOC_KEY_COL}.doc_id", "n_shingles"),
        component_key["doc_id"].alias("component_id"),
        component_key.alias("component_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return clustered if count_links else clustered.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one lowest-ID row per ``cluster_near_duplicates`` component."""
    key_col = unique_column_name(docs, DOC_KEY_COL)
    row_number_col = unique_column_name(docs, "place")
    representatives = cluster_near_duplicates(docs, **settings).filter(
        F.col(DOC_KEY_COL) == F.col("component_key")
    )
    return (
        docs.withColumn(key_col, doc_key())
        .withColumn(
            row_number_col,
            F.row_number().over(
                Window.partitionBy(key_col).orderBy(_tiebreak_key(docs))
            ),
        )
        .filter(F.col(row_number_col) == 1)
        .join(
            representatives.select(F.col(DOC_KEY_COL).alias(key_col)).distinct(),
            key_col,
            "left_semi",
        )
        .drop(key_col, row_number_col)
    )


def _tiebreak_key(docs: DataFrame) -> Column:
    """Build a sort key for rows with the same ID and text, cast to string to support any column type."""
    other_cols = [
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    ]
    return F.struct(*other_cols).cast("string")
