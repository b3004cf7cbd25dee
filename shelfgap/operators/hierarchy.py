"""The hierarchy of chains and their banners."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_ancestors(
    chains: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build the transitive closure: each chain paired with itself and its known ancestors, ``steps`` levels up.

    Uses path doubling: each iteration extends the longest paths with all paths found so far, so d levels
    take log2(d) joins. Only shortest paths are kept, so the loop also terminates on cycles. ``materialize``
    stores each intermediate result to truncate its lineage.
    """
    self_paths = chains.select(
        "chain_id", F.col("chain_id").alias("ancestor_id"), F.lit(0).alias("steps")
    )
    parent_edges = chains.select(
        "chain_id",
        F.col("parent_chain_id").alias("ancestor_id"),
        F.lit(1).alias("steps"),
    )
    known_ids = self_paths.select("ancestor_id")
    valid_edges = parent_edges.filter("ancestor_id != chain_id").join(
        known_ids, "ancestor_id", "left_semi"
    )
    paths = materialize(self_paths.unionByName(valid_edges))
    max_steps = 1
    while not (frontier := paths.filter(F.col("steps") == max_steps)).isEmpty():
        suffixes = paths.select(
            F.col("chain_id").alias("via"),
            "ancestor_id",
            (F.col("steps") + max_steps).alias("steps"),
        )
        extended = (
            frontier.select("chain_id", F.col("ancestor_id").alias("via"))
            .join(suffixes, "via")
            .drop("via")
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("chain_id", "ancestor_id")
            .agg(F.min("steps").alias("steps"))
        )
        paths = materialize(shortest)
        max_steps = 2 * max_steps
    return paths


def chain_visit_rollup(
    chains: DataFrame, ancestors: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return each chain's root and depth, with distinct visit and outlet counts for it and its descendants.

    Root and depth are null for a chain whose ancestry contains a cycle.
    """
    known_ids = chains.select(F.col("chain_id").alias("parent_chain_id"))
    roots = chains.join(known_ids, "parent_chain_id", "left_anti").select(
        F.col("chain_id").alias("ancestor_id")
    )
    root_paths = ancestors.join(roots, "ancestor_id")
    totals = (
        visits.filter(F.col("visit_deleted") == 0)
        .select("chain_id", "visit_id", "outlet_id")
        .distinct()
        .join(ancestors, "chain_id")
        .groupBy(F.col("ancestor_id").alias("chain_id"))
        .agg(
            F.count_distinct("visit_id").alias("visits"),
            F.count_distinct("outlet_id").alias("outlets"),
        )
    )
    return (
        chains.select("chain_id")
        .join(
            root_paths.withColumnsRenamed(
                {"ancestor_id": "top_chain_id", "steps": "depth"}
            ),
            "chain_id",
            "left",
        )
        .join(totals, "chain_id", "left")
        .fillna(0, ["visits", "outlets"])
    )
