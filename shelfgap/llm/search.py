"""Exact top-k search by inner product over inverted indexes, with MaxScore pruning (Turtle and Flood, 1995)."""

from bisect import bisect_right
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfgap.llm.arrays import run_starts
from shelfgap.llm.batches import prepare_workers
from shelfgap.llm.corpus import materialize, deduplicate_by_key

SHARD_POSTINGS = 1 << 20
BLOCK_QUERY_TERMS = 1 << 18
_FIRST_SEGMENT, _SEGMENT_GROWTH = 256, 8
_BIGINT = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert ``vec_id, embedding`` to ``id, vector``, where each dimension is a term with weight floor(scale * x).

    Vectors that are null or have a null or non-finite component are dropped. Weights are clamped to the
    signed 64-bit range.
    """
    valid_embeddings = embeddings.filter(
        F.forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    )
    entries = F.transform(
        "embedding",
        lambda x, dimension: F.struct(dimension, F.floor(x.cast("double") * scale)),
    )
    return valid_embeddings.select(
        F.col("vec_id").alias("id"), F.map_from_entries(entries).alias("vector")
    )


class _Segment:
    """Posting lists for a contiguous range of rows, with the minimum and maximum weight of each term."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["id"].to_numpy()
        terms = batch["terms"].flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        starts = run_starts(terms[order])
        self.terms = terms[order][starts]
        self.edges = np.append(starts, len(terms))
        self.rows = pc.list_parent_indices(batch["terms"]).to_numpy()[order]
        self.weights = batch["weights"].flatten().to_numpy()[order]
        self.lowest, self.highest = np.minimum.reduceat(
            self.weights, starts
        ), np.maximum.reduceat(self.weights, starts)
        self.magnitude = np.maximum(self.highest, -self.lowest.astype(float))

    @cached_property
    def _unbounded_weights(self) -> np.ndarray:
        return self.weights.astype(object)

    def scoring_above(
        self, threshold, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of all rows that score above ``threshold`` for a query."""
        term_idx = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, "right") > term_idx
        term_idx = term_idx[is_indexed]
        weights = weights[is_indexed]
        if (
            weights.dtype.kind == "f"
            or np.fabs(weights) @ self.magnitude[term_idx] < _BIGINT.max / 2
        ):
            return self._traverse(threshold, term_idx, weights, self.weights)
        ids, scores = self._traverse(
            threshold, term_idx, weights.astype(object), self._unbounded_weights
        )
        return ids, np.clip(scores, _BIGINT.min, _BIGINT.max).astype(np.int64)

    def _traverse(
        self,
        threshold,
        term_idx: np.ndarray,
        weights: np.ndarray,
        posting_weights: np.ndarray,
    ):
        """Run MaxScore over the posting lists at ``term_idx``, using the dtype of ``posting_weights``."""
        # A missing term contributes zero to a row's score, so upper bounds are never negative.
        upper_bounds = np.maximum(
            0,
            np.maximum(
                weights * self.highest[term_idx], weights * self.lowest[term_idx]
            ),
        )
        bound_order = np.argsort(upper_bounds)
        term_idx = term_idx[bound_order]
        weights = weights[bound_order].tolist()
        posting_slices = [
            *map(
                slice, self.edges[term_idx].tolist(), self.edges[term_idx + 1].tolist()
            )
        ]
        cumulative_bounds = [*accumulate(upper_bounds[bound_order].tolist(), initial=0)]

        # The terms with the lowest bounds are non-essential as long as their sum doesn't exceed the threshold.
        n_non_essential = max(0, bisect_right(cumulative_bounds, threshold) - 1)
        scores = np.zeros(len(self.ids), posting_weights.dtype)
        for postings, weight in zip(
            posting_slices[n_non_essential:], weights[n_non_essential:]
        ):
            scores[self.rows[postings]] += weight * posting_weights[postings]
        rows = np.flatnonzero(scores > threshold - cumulative_bounds[n_non_essential])
        scores = scores[rows]
        for term in reversed(range(n_non_essential)):
            if not len(rows):
                break
            posting_rows = self.rows[posting_slices[term]]
            probe = np.minimum(
                np.searchsorted(posting_rows, rows), len(posting_rows) - 1
            )
            scores += (
                weights[term]
                * posting_weights[posting_slices[term]][probe]
                * (posting_rows[probe] == rows)
            )
            is_competitive = scores > threshold - cumulative_bounds[term]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        return self.ids[rows], scores


def search_shard(shard: pa.Table, queries: pa.Table, k: int, skip_own: bool) -> dict:
    """Return the top ``k`` rows of one shard for each query.

    Rows are scanned in id order, in segments of increasing size. The threshold rises from one segment to
    the next. Ties go to the smaller id, so a later row that only equals the threshold can be skipped.
    """
    shard, boundaries = shard.sort_by("id").combine_chunks(), [0]
    while boundaries[-1] < shard.num_rows:
        boundaries.append(max(_FIRST_SEGMENT, boundaries[-1] * _SEGMENT_GROWTH))
    segments = [
        _Segment(shard.slice(start, end - start).to_batches()[0])
        for start, end in pairwise(boundaries)
    ]
    results = {"query_id": [], "id": [], "score": []}
    for query_id, terms, weights in zip(
        queries["id"].to_pylist(), queries["terms"], queries["weights"]
    ):
        terms = terms.values.to_numpy()
        weights = weights.values.to_numpy()
        best_ids = np.zeros(0, np.int64)
        best_scores = weights[:0]
        for segment in segments:
            threshold = best_scores[-1].item() if len(best_scores) == k else -np.inf
            ids, scores = segment.scoring_above(threshold, terms, weights)
            is_eligible = (ids != query_id) | (not skip_own)
            ids = np.append(best_ids, ids[is_eligible])
            scores = np.append(best_scores, scores[is_eligible])
            top_idx = np.lexsort((~ids, scores))[::-1][:k]
            best_ids = ids[top_idx]
            best_scores = scores[top_idx]
        results["query_id"] += [query_id] * len(best_ids)
        results["id"] += best_ids.tolist()
        results["score"] += best_scores.tolist()
    return results


def _build_postings(
    vectors: DataFrame, weight_type: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Return the vectors as ``id, terms, weights``, and the partition count at ``partition_size`` postings each."""
    sparse_vector = F.map_filter(
        F.col("vector").cast(f"map<bigint, {weight_type}>"),
        lambda _, weight: weight != 0,
    )
    df = vectors.filter(F.col("vector").isNotNull()).select(
        F.col("id").cast("bigint"), sparse_vector.alias("vector")
    )
    df = materialize(
        df.selectExpr(
            "id", "map_keys(vector) AS terms", "map_values(vector) AS weights"
        ),
        "vectors",
    )
    n_postings = df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    return deduplicate_by_key(df, "id"), n_postings // partition_size + 1


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    shard_postings: int = SHARD_POSTINGS,
    block_query_terms: int = BLOCK_QUERY_TERMS,
) -> DataFrame:
    """Return ``query_id, rank, id, score`` for each query's top ``k`` candidates by inner product.

    Both inputs have ``id`` and ``vector``, a map from integer terms to finite weights of either sign. Integer
    weights give exact scores, clamped to the signed 64-bit range. Ties go to the smaller id. Candidates are
    hash-partitioned by id into shards and queries into blocks, both of bounded size, and every block is
    searched against every shard. Duplicate vectors therefore don't cause skew.

    Missing terms and null weights count as zero, and a candidate with no terms in common scores zero. Rows with
    a null id or vector are dropped, and duplicate ids are resolved by keeping the greatest row. ``skip_own``
    excludes the candidate with the query's own id. Either input may be empty, and other columns are ignored.
    """
    is_integral = all(
        isinstance(df.schema["vector"].dataType.valueType, IntegralType)
        for df in (queries, candidates)
    )
    weight_type = "bigint" if is_integral else "double"
    candidate_postings, n_shards = _build_postings(
        candidates, weight_type, shard_postings
    )
    query_postings, n_blocks = _build_postings(queries, weight_type, block_query_terms)
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "score": pa.int64() if is_integral else pa.float64(),
        }
    )

    def group_by_shard_and_block(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ).groupBy("shard", "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table(search_shard(shard, block, k, skip_own), schema)

    prepare_workers(candidates.sparkSession)
    shards = group_by_shard_and_block(
        candidate_postings, "shard", n_shards, "block", n_blocks
    )
    blocks = group_by_shard_and_block(
        query_postings, "block", n_blocks, "shard", n_shards
    )
    shard_results = shards.cogroup(blocks).applyInArrow(
        search, f"query_id bigint, id bigint, score {weight_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return shard_results.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
