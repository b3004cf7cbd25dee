"""Suffix-array deduplication removes the same bytes as a brute-force sliding-window search."""

import random
from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.llm import maximal_repeats, queries, repeats
from shelfgap.llm.suffix_array import LEFT_DIVERSE, maximal_intervals
from tests.llm.support import documents, generate_text


def brute_force_remove_repeats(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[bytes, int]]:
    """Return each document's remaining bytes and number of removed spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        results[doc_id] = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        ), (b"\0" + mask).count(b"\0\1")
    return results


def brute_force_repeat_groups(
    texts: dict[int, str | None], min_length: int
) -> list[tuple]:
    """Return the occurrences of every maximal repeat by extending each repeated window byte by byte."""
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = defaultdict(list)
    rows = []
    for doc_id in sorted(data):
        for start in range(len(data[doc_id]) - min_length + 1):
            windows[data[doc_id][start : start + min_length]].append((doc_id, start))
    pending = [(min_length, occurrences) for occurrences in windows.values()]
    while pending:
        length, occurrences = pending.pop()
        if (
            len(
                {
                    data[doc_id][start - 1] if start else (doc_id,)
                    for doc_id, start in occurrences
                }
            )
            < 2
        ):
            continue
        extensions = defaultdict(list)
        for doc_id, start in occurrences:
            extensions[
                data[doc_id][start + length : start + length + 1] or doc_id
            ].append((doc_id, start))
        if len(extensions) > 1:
            rows += [
                (*occurrences[0], length, len(occurrences), *occurrence)
                for occurrence in occurrences
            ]
        pending += [(length + 1, group) for group in extensions.values()]
    return sorted(rows)


def removed(docs, *args) -> dict[int, tuple[bytes, int]]:
    rows = repeats.remove_repeats(docs, *args).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (bytes(row.kept), len(row.removed)) for row in rows}


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=30))
def test_stack_scan_finds_every_maximal_repeat_with_all_occurrences(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ] + [0]
    preceding_bytes = [
        ord(text[start - 1]) if start else LEFT_DIVERSE for start in suffix_array
    ]
    actual = {
        text[suffix_array[a] :][:n]: sorted(suffix_array[a:b])
        for n, a, b in maximal_intervals(lcp, preceding_bytes)
    }
    occurrences = defaultdict(list)
    padded = f"^{text}$"
    for start in range(len(text)):
        for end in range(start + 1, len(text) + 1):
            occurrences[text[start:end]].append(start)
    assert actual == {
        repeat: starts
        for repeat, starts in occurrences.items()
        if len({padded[s] for s in starts}) > 1
        and len({padded[s + len(repeat) + 1] for s in starts}) > 1
    }


def test_removal_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    passage = generate_text(1, 60, "fr")
    long_text = generate_text(2, 40_000)
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {passage} {generate_text(-doc_id, 5)}"
        for doc_id in range(10, 60)
    }
    texts |= {doc_id: generate_text(3, 80) for doc_id in range(100, 140)}
    texts |= {
        -5: passage,
        0: None,
        1: "",
        2: "a" * 99,
        3: "a" * 100,
        4: "a" * 3000,
        5: "\0é" * 700,
        6: "ab " * 500,
    }
    texts |= {
        7: long_text + long_text[5000:5300],
        8: passage[:50],
        9: passage[50:],
        2**40: long_text[70_000:70_100],
    }
    rows = [*texts.items(), (3, texts[3]), (4, "a"), (None, passage)]
    assert removed(documents(spark, rows[::-1])) == brute_force_remove_repeats(
        texts, 100
    )


@pytest.mark.parametrize("shard_suffixes", [repeats.SHARD_SUFFIXES, 20])
def test_splitting_skewed_keys_preserves_result(spark, shard_suffixes):
    rng = random.Random(4)
    texts = {
        doc_id: "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 90)))
        for doc_id in range(150)
    }
    assert removed(
        documents(spark, texts.items()), 16, shard_suffixes
    ) == brute_force_remove_repeats(texts, 16)


def test_repeat_group_reports_full_length_and_all_occurrences(spark):
    passage = generate_text(5, 300)
    texts = {
        1: f"1{passage}1",
        2: f"{'2' * 30}{passage}2 3{passage}3",
        3: generate_text(6, 100),
    }
    groups = sorted(
        maximal_repeats.repeat_groups(documents(spark, texts.items())).collect()
    )
    assert groups == [
        (1, 1, len(passage), 3, *occurrence)
        for occurrence in [(1, 1), (2, 30), (2, len(passage) + 33)]
    ]


def test_reports_nested_overlapping_and_periodic_repeats_in_full(spark):
    passage = generate_text(5, 200, "fr")
    rng = random.Random(2)
    texts = {
        1: f"<{passage}>",
        2: f"({passage})",
        3: passage[300:500],
        4: passage[:700] + "!",
        5: "?" + passage[900:],
    }
    texts |= {
        6: passage,
        7: passage,
        8: None,
        9: "",
        10: "a" * 60,
        11: "ab " * 120,
        -1: passage[310:330] * 2,
    }
    texts |= {
        doc_id: "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 90)))
        for doc_id in range(20, 80)
    }
    docs = documents(spark, [*texts.items(), (6, passage), (None, passage)])
    assert sorted(
        maximal_repeats.repeat_groups(docs, 16).collect()
    ) == brute_force_repeat_groups(texts, 16)


def test_splitting_prefix_with_many_extensions_preserves_groups(spark):
    texts = {
        doc_id: f"{doc_id} {generate_text(1, 5)} {generate_text(doc_id, 10)}"
        for doc_id in range(200)
    }
    groups = maximal_repeats.repeat_groups(
        documents(spark, texts.items()), 16, shard_suffixes=200, family_bytes=6000
    )
    assert sorted(groups.collect()) == brute_force_repeat_groups(texts, 16)


def test_empty_table_returns_no_rows(spark):
    assert maximal_repeats.repeat_groups(documents(spark, [])).isEmpty()
    assert removed(documents(spark, [])) == {}


def test_report_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_remove_repeats(
        dict(zip(table["doc_id"], table["text"])), 100
    )
    rows = queries.repeated_substrings(spark, sample_dir).collect()
    assert {
        row.doc_id: (row.n_bytes - row.n_removed, row.n_spans, row.kept_sha256)
        for row in rows
    } == {
        doc_id: (len(remaining), n_spans, sha256(remaining).hexdigest())
        for doc_id, (remaining, n_spans) in expected.items()
    }
