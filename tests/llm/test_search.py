"""MaxScore top-k search returns the same results as brute-force scoring of every pair."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfgap.llm import queries, queries_sql, search
from shelfgap.sources.frames import create_literal_df
from tests.llm.support import assert_columns_match_sql, with_conflicting_columns

VECTOR_SCHEMA = "id bigint, vector map<int, bigint>"


def random_vectors(
    seed: int, count: int, n_terms: int, min_weight: int
) -> dict[int, dict[int, int]]:
    rng = random.Random(seed)
    term_samples = (
        rng.sample(range(n_terms), rng.randint(0, min(n_terms, 8)))
        for _ in range(count)
    )
    return {
        key: {term: rng.randint(min_weight, 4) for term in terms}
        for key, terms in enumerate(term_samples)
    }


def brute_force_top_k(query_vectors: dict, index_vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        dot_products = {
            key: sum(w * v.get(t, 0) for t, w in query.items())
            for key, v in index_vectors.items()
        }
        scores = [
            (-max(-(2**63), min(score, 2**63 - 1)), key)
            for key, score in dot_products.items()
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("terms", "lowest"), [(4, -4), (30, -4), (30, 1), (5000, -4)])
def test_multi_segment_shard_search_matches_brute_force(terms, lowest):
    vectors = random_vectors(terms, 2500, terms, lowest)
    columns = [
        list(vectors),
        [list(v) for v in vectors.values()],
        [list(v.values()) for v in vectors.values()],
    ]
    table = pa.table(columns, ["id", "terms", "weights"])
    actual = search.search_shard(table, table.slice(0, 40), 7, skip_own=True)
    expected = brute_force_top_k({key: vectors[key] for key in range(40)}, vectors, 7)
    assert list(zip(*actual.values())) == [
        (query_id, key, score) for query_id, _, key, score in expected
    ]


def test_merges_shards_and_query_blocks_with_ties_duplicates_and_nulls(spark):
    vectors = random_vectors(1, 200, 6, -2) | {
        key: {0: 3, 1: 3} for key in range(200, 300)
    }
    rows = [*vectors.items(), (7, vectors[7]), (None, {0: 9}), (400, None)]
    df = with_conflicting_columns(create_literal_df(spark, rows, VECTOR_SCHEMA))
    actual = search.top_k(
        df.filter("id % 25 = 0"), df, 5, shard_postings=300, block_query_terms=20
    )
    assert sorted(actual.collect()) == brute_force_top_k(
        {k: v for k, v in vectors.items() if k % 25 == 0}, vectors, 5
    )


def test_excludes_invalid_embeddings_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    rows = [(0, [0.5, -0.0001]), (1, [1.0]), (2, []), (3, None)]
    rows += [(4, [None, 1.0]), (5, [np.nan]), (6, [np.inf]), (7, [1.0, -np.inf])]
    vectors = search.quantize_embeddings(
        create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")
    )
    assert sorted(search.top_k(vectors.filter("id = 0"), vectors).collect()) == [
        (0, 1, 1, 512 * 1024),
        (0, 2, 2, 0),
    ]
    assert (
        search.top_k(vectors, vectors.limit(0)).isEmpty()
        and search.top_k(vectors.limit(0), vectors).isEmpty()
    )


def test_includes_embeddings_with_large_finite_values(spark):
    rows = [
        (0, [0.5, 0.5]),
        (1, [2.0**30, 0.0]),
        (2, [1e30, 0.0]),
        (3, [-1e30, 0.0]),
        (4, [2.0**50, -(2.0**50)]),
    ]
    vectors = search.quantize_embeddings(
        create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")
    )
    actual = (
        search.top_k(vectors.filter("id = 0"), vectors)
        .sort("rank")
        .select("id", "score")
        .collect()
    )
    assert actual == [(2, 2**63 - 1), (1, 2**49), (4, 0), (3, -(2**63))]


def test_products_exceeding_int64_do_not_overflow_or_break_pruning():
    unscaled = random_vectors(2, 700, 6, -4)
    vectors = {
        key: {term: w << key % 7 * 10 for term, w in vector.items()}
        for key, vector in unscaled.items()
    }
    columns = [
        list(vectors),
        [list(v) for v in vectors.values()],
        [list(v.values()) for v in vectors.values()],
    ]
    table = pa.table(columns, ["id", "terms", "weights"])
    actual = search.search_shard(table, table.slice(0, 28), 60, skip_own=True)
    expected = brute_force_top_k({key: vectors[key] for key in range(28)}, vectors, 60)
    assert list(zip(*actual.values())) == [
        (query_id, key, score) for query_id, _, key, score in expected
    ]


def test_report_matches_sql(spark, sample_dir):
    assert_columns_match_sql(
        queries.nearest_embeddings(spark, sample_dir),
        queries_sql.NEAREST_EMBEDDINGS,
        sample_dir,
    )
