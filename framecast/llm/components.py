"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join, so a high-degree node's neighbours are never collected in one task.
The number of steps grows logarithmically with the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framecast.operators.joins import join_dimension
from framecast.sources.scratch import materialize


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = join_dimension(edges, _min_neighbours(edges, "root"), ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges, "node"), ["node"])
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(src.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its connected component.

    ``edges`` has two columns of non-null node ids, in either order. Self-loops and duplicate edges are allowed.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    return edges
