"""Tests that BPE encoding and decoding match the tokenizers library."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfgap.llm import bpe, queries
from shelfgap.sources.frames import create_literal_df
from tests.llm.support import documents, generate_text

EDGE_CASE_TEXTS = [
    "",
    " \n\t",
    "It's <|endoftext|>THEY'LL<|startoftext|><|ENDOFTEXT|> 12.50€",
    "ΟΔΟΣ İstanbul é 中文 😀\x1c\x85\xa0x²",
    "a" * 20_000,
    "".join(
        f"a{chr(code)}b {chr(code)}{chr(code)}'"
        for code in [*range(0x130), *range(0x131, 0x180), 0x2019, 0x20AC]
    ),
    generate_text(1, 30_000, "de"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request) -> tuple[bpe.Codec, Tokenizer]:
    vocabulary = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return bpe.Codec(vocabulary), Tokenizer.from_str(vocabulary)


def assert_codecs_match(codecs, texts: list[str]) -> None:
    codec, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_edge_case_texts_match_reference(codecs):
    assert_codecs_match(codecs, EDGE_CASE_TEXTS)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab' st\n1é!"), max_size=4))
def test_arbitrary_texts_match_reference(codecs, texts):
    assert_codecs_match(codecs, texts)


def test_merges_lowest_rank_first_and_skips_stale_entries():
    merges = {(2, 3): (0, 10), (1, 2): (1, 11), (1, 1): (2, 12), (12, 10): (3, 13)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [1, 10]
    assert bpe.merge_symbols([1, 1, 1], merges) == [12, 1]
    assert bpe.merge_symbols([1, 1, 2, 3], merges) == [13]


def test_dataframe_round_trips_with_lossless_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2, EDGE_CASE_TEXTS[2]),
        (None, "nobody"),
        (50, None),
    ]
    assert bpe.decode(bpe.encode(documents(spark, rows), path), path).collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.encode(documents(spark, []), path).isEmpty()
    invalid_df = create_literal_df(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 65])],
        "doc_id bigint, token_ids array<int>",
    )
    assert bpe.decode(invalid_df, path).collect() == [(1, ""), (2, "ab")]


def test_token_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(queries.vocabulary_path())
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert sorted(queries.token_digests(spark, sample_dir).collect()) == sorted(
        expected
    )
