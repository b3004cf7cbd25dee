"""Hamming distance self-join using a Gray-ordered hierarchical index (based on Tang et al., EDBT 2015).

Neighbours in Gray order share most of their leading bits. Each node covers a contiguous range of that order
and stores the bits common to the range as a mask and a pattern; its children add their own common bits. The
distance between two nodes' patterns can therefore only grow with depth, and once it exceeds the maximum
distance, that pair of subtrees is pruned.

The index is a single tree. Its upper levels are DataFrames, down to fixed-size pages of fingerprints.
The levels within a page are arrays, built in the task that compares two pages.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.batches import map_batches
from shelfgap.llm.components import union_sets
from shelfgap.llm.corpus import Materializer, materialize

PAGE_SIZE = 1 << 15
_PAGE_FANOUT_BITS = 3
_FRONTIER_BATCH_SIZE = 1 << 13
_ROW_NUMBER_BITS = 33


def with_gray_rank(rows: DataFrame) -> DataFrame:
    """Add ``rank``, the position of ``fingerprint`` in the reflected Gray code, starting at the minimum bigint."""
    rows = rows.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return rows.withColumn("rank", F.col("rank").bitwiseXOR(F.lit(-(1 << 63))))


def _build_page_tree(
    fingerprints: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a binary tree over a page and return each level's masks and patterns, from the leaves to the root."""
    and_bits = or_bits = fingerprints
    levels = [(~(and_bits ^ or_bits), and_bits)]
    for _ in range(height):
        starts = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
        levels.append((~(and_bits ^ or_bits), and_bits))
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs from two pages whose fingerprints are within ``max_distance``.

    Pass the same array twice to search within one page. The traversal is depth-first over batches of the
    frontier, so memory use doesn't depend on the number of matches.
    """
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_page_tree(left, height)
    right_levels = _build_page_tree(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        (mask_a, pattern_a), (mask_b, pattern_b) = (
            left_levels[level],
            right_levels[level],
        )
        diff_bits = pattern_a.take(a, mode="clip") ^ pattern_b.take(b, mode="clip")
        diff_bits &= mask_a.take(a, mode="clip") & mask_b.take(b, mode="clip")
        candidates = (
            (np.bitwise_count(diff_bits) <= max_distance)
            & (a < len(mask_a))
            & (b < len(mask_b))
        )
        candidates = np.flatnonzero(
            candidates & (a <= b) if left is right else candidates
        )
        a, b = a[candidates], b[candidates]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _FRONTIER_BATCH_SIZE):
            i = 2 * a[start : start + _FRONTIER_BATCH_SIZE]
            j = 2 * b[start : start + _FRONTIER_BATCH_SIZE]
            stack.append(
                (
                    level - 1,
                    np.concatenate([i, i, i + 1, i + 1]),
                    np.concatenate([j, j + 1, j, j + 1]),
                )
            )


def _build_pages(
    entries: DataFrame, page_size: int, materializer: Materializer
) -> tuple[DataFrame, int]:
    """Split Gray-ordered entries into pages of ``page_size``, regardless of skew. Return the pages and their count."""
    ordered = (
        with_gray_rank(entries).repartitionByRange("rank").sortWithinPartitions("rank")
    )
    ordered = materializer(
        ordered.withColumn("row", F.monotonically_increasing_id()), "gray-order"
    )
    partition_id = F.shiftright("row", _ROW_NUMBER_BITS)
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    prefix_sums = [
        0,
        *accumulate(
            sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)
        ),
    ]
    offsets = F.from_json(F.lit(str(prefix_sums)), "array<bigint>")
    row_index = F.get(offsets, partition_id.cast("int")) + F.col("row") % (
        1 << _ROW_NUMBER_BITS
    )
    pages = ordered.groupBy(F.floor(row_index / page_size).alias("node")).agg(
        F.bit_and("fingerprint").alias("in_all"),
        F.bit_or("fingerprint").alias("in_any"),
        F.sort_array(F.collect_list(F.struct("rank", "fingerprint"))).alias("entries"),
    )
    pages = pages.selectExpr(
        "node", "in_all", "in_any", "entries.fingerprint AS fingerprints"
    )
    return materializer(pages, "gray-pages"), -(-prefix_sums[-1] // page_size)


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` on ``node_a`` and on ``node_b``, suffixing its columns with ``_a`` and ``_b`` respectively."""
    for side in "ab":
        pairs = pairs.join(
            nodes.toDF(*(f"{name}_{side}" for name in nodes.columns)), f"node_{side}"
        )
    return pairs


def _find_candidate_page_pairs(
    pages: DataFrame, n_pages: int, max_distance: int
) -> DataFrame:
    """Traverse from the root to find page pairs whose common bits differ in at most ``max_distance`` positions."""
    fanout = 1 << _PAGE_FANOUT_BITS
    pairs = pages.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS node_a", "id AS node_b"
    )
    min_distance = F.expr("bit_count((pattern_a ^ pattern_b) & mask_a & mask_b)")
    for shift in reversed(
        range(0, max(n_pages - 1, 0).bit_length(), _PAGE_FANOUT_BITS)
    ):
        nodes = pages.groupBy(F.shiftright("node", shift).alias("node")).agg(
            F.bit_and("in_all").alias("pattern"),
            F.expr("~(bit_and(in_all) ^ bit_or(in_any))").alias("mask"),
        )
        for side in ("node_a", "node_b"):
            pairs = pairs.withColumn(
                side,
                F.explode(
                    F.sequence(F.col(side) * fanout, (F.col(side) + 1) * fanout - 1)
                ),
            )
        children = _join_pair_nodes(pairs.filter("node_a <= node_b"), nodes)
        pairs = children.filter(min_distance <= max_distance).select("node_a", "node_b")
    return pairs


def find_spanning_edges(
    entries: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return ``node > root`` edges spanning the connected components of fingerprints within ``max_distance``.

    ``entries`` must be unique by ``fingerprint``. Each page pair reduces its matches to at most one edge per
    fingerprint, so a dense cluster never produces all of its pairwise edges.
    """

    def compute_edges(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [
                    batch[f"fingerprints_{side}"][row].values.to_numpy()
                    for side in "ab"
                ]
                nodes, node_index = np.unique(
                    np.concatenate(sides), return_inverse=True
                )
                left, right = (side.view(np.uint64) for side in sides)
                root = np.arange(len(nodes))
                same_page = batch["node_a"][row] == batch["node_b"][row]
                for a, b in find_close_pairs(
                    left, left if same_page else right, max_distance
                ):
                    union_sets(root, node_index[a], node_index[len(left) + b])
                has_parent = root != np.arange(len(nodes))
                yield {"node": nodes[has_parent], "root": nodes[root[has_parent]]}

    pages, n_pages = _build_pages(
        entries.select("fingerprint"), page_size, materializer
    )
    pairs = materializer(
        _find_candidate_page_pairs(pages, n_pages, max_distance), "page-pairs"
    )
    page_fingerprints = pages.select("node", "fingerprints").hint("merge")
    return map_batches(
        _join_pair_nodes(pairs, page_fingerprints),
        compute_edges,
        "node bigint, root bigint",
    )
