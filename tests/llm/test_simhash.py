"""SimHash groups match the connected components from an all-pairs fingerprint comparison."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfgap.llm import gray_index, queries, simhash
from shelfgap.llm.components import connected_components
from shelfgap.sources.frames import create_literal_df
from tests.llm.support import documents, generate_text


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root] * (root not in component_ids)
        while stack:
            component_ids[node := stack.pop()] = root
            unvisited = fingerprints.keys() - component_ids.keys()
            stack += [
                key
                for key in unvisited
                if (fingerprints[key] ^ fingerprints[node]).bit_count() <= max_distance
            ]
    return component_ids


def clustered_fingerprints(count: int) -> list[int]:
    rng, values = random.Random(0), [0, 2**64 - 1]
    while len(values) < count:
        flipped = rng.choice(values) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
        )
        values = list(
            dict.fromkeys(
                [*values, flipped if rng.random() < 0.9 else rng.getrandbits(64)]
            )
        )
    return rng.sample(values, count)


def test_fingerprints_adjacent_in_gray_order_differ_by_one_bit(spark):
    ranked_df = gray_index.with_gray_rank(
        spark.range(64).selectExpr("shiftleft(id, 58) AS fingerprint")
    )
    values = [row.fingerprint % 2**64 for row in ranked_df.orderBy("rank").collect()]
    assert values[0] == 0 and {
        (a ^ b).bit_count() for a, b in zip(values, values[1:])
    } == {1}


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_pruning_keeps_all_pairs_within_hamming_distance(distance):
    values = np.array(sorted(clustered_fingerprints(1500)), np.uint64)
    left, right = values[::2], values[::7]
    actual = [
        pair
        for a, b in gray_index.find_close_pairs(left, right, distance)
        for pair in zip(a, b)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= distance))
    )


def test_multi_page_index_connects_all_close_fingerprints(spark):
    fingerprints = {
        value - (value >> 63 << 64): value for value in clustered_fingerprints(600)
    }
    edges = gray_index.find_spanning_edges(
        create_literal_df(spark, zip(fingerprints), "fingerprint bigint"),
        2,
        page_size=8,
    )
    assert {key: key for key in fingerprints} | dict(
        connected_components(edges).collect()
    ) == brute_force_components(fingerprints, 2)


def test_merges_star_graphs_with_low_and_high_centre_ids(spark):
    low_star_edges = spark.range(2, 3000).selectExpr("id AS node", "1L AS root")
    high_star_edges = spark.range(2999, 6000).selectExpr("6000L AS node", "id AS root")
    assert dict(
        connected_components(low_star_edges.union(high_star_edges)).collect()
    ) == dict.fromkeys(range(2, 6001), 1)


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    long_text = generate_text(1, 9000)
    duplicate = generate_text(2, 50)
    text_a = generate_text(3, 50)
    text_b = generate_text(4, 50)
    near_duplicate = next(
        text
        for text in (
            f"{long_text} {generate_text(5, n_words)}" for n_words in range(1, 50)
        )
        if (plain_fingerprint(text) ^ plain_fingerprint(long_text)).bit_count()
        in (1, 2)
    )
    rows = [
        (1, long_text),
        (2, near_duplicate),
        (2, text_a),
        (3, duplicate),
        (4, duplicate),
        (4, text_b, "fr"),
        (4, text_b, "de"),
    ]
    docs = documents(spark, rows).withColumn("a.map", F.create_map("doc_id", "lang"))
    groups = simhash.near_duplicate_groups(docs).select("doc_id", "component_id")
    assert sorted(groups.collect()) == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (4, 4),
        (4, 4),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs).select(
        "doc_id", "text", "lang"
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, long_text, None),
        (2, text_a, None),
        (3, duplicate, None),
        (4, text_b, "de"),
    ]


def test_handles_edge_case_rows_and_skewed_group(spark):
    long_text = generate_text(1, 70_000)
    texts = {
        0: None,
        1: "",
        2: " \n",
        3: "One",
        4: "ONE",
        5: "É two",
        6: "é\ttwo",
        7: long_text,
        8: long_text + " more",
    }
    texts |= {doc_id: generate_text(2, 50) for doc_id in range(10, 300)}
    docs = documents(spark, [*texts.items(), (3, "One"), (None, "nobody")])
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    groups = brute_force_components(fingerprints, 2)
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in simhash.near_duplicate_groups(docs).collect()
    ]
    assert sorted(actual) == [
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in sorted([*texts, 3])
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [0, 3, 5, 6, 7, 10]


def test_empty_table_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    fingerprints = dict(zip(table["doc_id"], map(plain_fingerprint, table["text"])))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in sorted(brute_force_components(fingerprints, 2).items())
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected
