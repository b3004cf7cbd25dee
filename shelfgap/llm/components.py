"""Connected components: array-based union-find within a task, and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.corpus import Materializer, materialize, with_group_min


def union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` in place. ``root`` maps each node to its set's smallest node."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root[:] = grandparent


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    endpoints = edges.selectExpr(
        "stack(2, root, node, node, NULL) AS (centre, node)", "root"
    )
    with_min = with_group_min(
        endpoints, "centre", "root", spread_by=F.coalesce("node", "root")
    )
    return with_min.filter(F.col("node").isNotNull()).select(
        "node", F.col("least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min = with_group_min(edges, "node", "root", spread_by="root")
    return with_min.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_member, as_root)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("as_member") + F.max("as_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map each node to the smallest node in its component, given ``node, root`` edges with ``node > root``.

    The smallest node itself has no output row. Large-star and small-star steps alternate (Kiveris et al., 2014),
    so even a long chain converges in few iterations. Each step is materialized before the next begins. The joins
    are salted to avoid skew, because the centre of a large star is an endpoint of all its edges.
    """
    edges = materializer(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materializer(
            _small_star(materializer(_large_star(edges), "links")), "links"
        )
    return edges
