"""Exact verification of Jaccard join candidates, without materializing the candidate pairs.

A candidate pair is a node that probes a posting list and a node indexed in that list. Texts are grouped into
blocks of bounded size, with similar texts colocated. For each block pair with candidates, one task receives
the relevant texts, computes their overlaps, and returns one row per matched text.

A near-duplicate cluster that spans many blocks would need one task per block pair. Unless link counts are
required, it is first compared against its first block only. Texts connected by that pass are marked ``settled``
and skip further comparison with each other, so only the remaining texts are compared with the whole cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecast.llm.components import connected_components
from framecast.llm.shingles import ShingleSets
from framecast.operators.joins import join_dimension

BLOCK_BYTES = 1 << 21
TEXTS_PER_BLOCK = 1024

MaterializeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityVerifier:
    """Finds similarity edges among ``nodes``, a DataFrame with ``node`` (id), ``text``, ``size`` and ``copies``."""

    nodes: DataFrame
    width: int
    threshold: Fraction
    block_texts: int
    store: MaterializeFn

    def verify(self, entries: DataFrame, count_links: bool) -> DataFrame:
        """Return rows with a ``node``, a ``root`` it is connected to, and a partial edge count in ``links``.

        Each row of ``entries`` has a ``node``, a posting ``list``, a probe flag (``reads``) and the list's ``leader``.
        Nodes are grouped by their minimum leader to colocate similar texts; the grouping affects only performance,
        not correctness. With ``count_links``, a node's ``links`` values sum to its total edge count.
        """
        block_fraction = F.greatest(
            F.col("size") / BLOCK_BYTES, F.lit(1 / self.block_texts)
        )
        nodes_df = self.store(
            entries.groupBy("node")
            .agg(
                F.min("leader").alias("leader"),
                F.collect_list(F.struct("list", "reads")).alias("entries"),
            )
            .join(self.nodes.select("node", block_fraction.alias("room")), "node")
        )
        if count_links:
            return self._compare(
                self._candidates(nodes_df.withColumn("settled", F.lit(False)))
            )
        initial_edges = self._compare(self._rally(nodes_df))
        return initial_edges.union(
            self._compare(
                self._candidates(_flag_largest_component(nodes_df, initial_edges))
            )
        )

    def _in_blocks(self, nodes_df: DataFrame, group_key: Column) -> DataFrame:
        """Hash-partition each group into enough ``parts`` for its size and give each part a ``block`` id."""
        grouped = nodes_df.withColumn("party", group_key)
        part_counts = grouped.groupBy("party").agg(F.ceil(F.sum("room")).alias("parts"))
        bucketed = join_dimension(grouped, part_counts, ["party"]).withColumn(
            "part", F.pmod(F.xxhash64("node"), "parts")
        )
        return self.store(bucketed.withColumn("block", F.xxhash64("party", "part")))

    def _rally(self, nodes_df: DataFrame) -> DataFrame:
        """Pair each block of a multi-block ``leader`` group with the group's first block."""
        blocked_nodes = self._in_blocks(
            nodes_df.drop("entries"), F.col("leader")
        ).filter(F.col("parts") > 1)
        max_paired_part = F.when(F.col("part") == 0, F.col("parts") - 1).otherwise(0)
        node_block_pairs = blocked_nodes.withColumn(
            "met", F.explode(F.sequence(F.lit(0), max_paired_part))
        )
        return node_block_pairs.withColumn("other", F.xxhash64("party", "met"))

    def _candidates(self, nodes_df: DataFrame) -> DataFrame:
        """Pair each node with the blocks that contain its candidates. ``settled`` nodes skip their own group."""
        blocked_nodes = self._in_blocks(nodes_df, F.xxhash64("leader", "settled"))
        entries = blocked_nodes.select(
            "node", "settled", "party", "block", F.inline("entries")
        )
        other_entries = entries.select(
            "list",
            (~F.col("reads")).alias("reads"),
            F.col("party").alias("other_party"),
            F.col("block").alias("other"),
        )
        return (
            entries.join(other_entries.drop("other").distinct(), ["list", "reads"])
            .filter(~F.col("settled") | (F.col("party") != F.col("other_party")))
            .join(other_entries.distinct(), ["list", "reads", "other_party"])
        )

    def _compare(self, node_block_pairs: DataFrame) -> DataFrame:
        """Compare each ``node`` with the nodes in the ``other`` block that are paired with its own ``block``."""
        width, threshold = self.width, self.threshold

        def compare_tile(tile: pa.Table) -> pa.Table:
            return _find_edges_in_tile(tile, width, threshold)

        low = F.least("block", "other").alias("low")
        high = F.greatest("block", "other").alias("high")
        tile_nodes = node_block_pairs.select(low, high, "block", "node").distinct()
        tiles = tile_nodes.join(
            self.nodes.select("node", "copies", "text"), "node"
        ).groupBy("low", "high")
        return self.store(
            tiles.applyInArrow(compare_tile, "node bigint, root bigint, links bigint")
        )


def _flag_largest_component(nodes_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag nodes as ``settled`` if they are in their ``leader`` group's largest component found so far."""
    with_roots = nodes_df.join(
        connected_components(edges.select("node", "root")), "node", "left"
    )
    component_sizes = with_roots.dropna(subset="root").groupBy("leader", "root").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "root"))["root"].alias("core")
    )
    in_largest = F.coalesce("root", "node").eqNullSafe(F.col("core"))
    return join_dimension(with_roots, largest, ["leader"]).select(
        *nodes_df.columns, in_largest.alias("settled")
    )


def _find_edges_in_tile(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Find similarity edges between the texts in blocks ``low`` and ``high``, which may be the same block."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    block_ids, node_ids, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    left = slice(0, np.searchsorted(block_ids, tile["low"][0].as_py(), side="right"))
    right = slice(np.searchsorted(block_ids, tile["high"][0].as_py()), len(block_ids))
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), width)
    intersection_sizes = shingle_sets.overlaps(left, right)
    union_sizes = (
        shingle_sets.sizes[left, None] + shingle_sets.sizes[right] - intersection_sizes
    )
    left_idx, right_idx = np.nonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    right_idx = right_idx + right.start
    left_idx, right_idx = (
        left_idx[left_idx < right_idx],
        right_idx[left_idx < right_idx],
    )
    src = np.append(left_idx, right_idx)
    dst = np.append(right_idx, left_idx)
    roots = node_ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    link_counts = np.bincount(src, copies[dst], len(node_ids)).astype(np.int64)
    return pa.table({"node": node_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
