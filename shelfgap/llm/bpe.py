"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary."""

import hashlib
import heapq
import json
import re
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfgap.llm.arrays import lengths_to_offsets, utf8_bytes
from shelfgap.llm.batches import map_batches, iter_text_blocks
from shelfgap.llm.corpus import doc_id, sanitize_text

MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
# Characters whose case, category and composition are stable across all Unicode versions in use.
_FAST_PATH_CHARS = "".join(
    map(chr, [*range(0x130), *range(0x131, 0x180), *range(0x2010, 0x2028), 0x20AC])
)
_SLOW_PATH_PATTERN = re.compile(f"[^{re.escape(_FAST_PATH_CHARS)}]")
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    unprintable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, a mapping of pair to (rank, merged id), to ``symbols``: lowest rank first, then leftmost.

    Symbols are stored in a doubly linked list and candidate merges in a min-heap, so a word of any length takes
    O(n log n). The heap uses lazy deletion: entries invalidated by an adjacent merge are skipped when popped.
    """
    n_symbols, get_merge = len(symbols), merges.get
    heap = [
        (merge, index)
        for index, pair in enumerate(pairwise(symbols))
        if (merge := get_merge(pair))
    ]
    heapq.heapify(heap)
    # The trailing sentinel also serves as the first symbol's predecessor, via index -1.
    symbols = [*symbols, -1]
    next_index = [*range(1, n_symbols + 2)]
    prev_index = [*range(-1, n_symbols)]
    while heap:
        merge, left = heapq.heappop(heap)
        right = next_index[left]
        if get_merge((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], -1
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if candidate := get_merge((symbols[predecessor], merge[1])):
            heapq.heappush(heap, (candidate, predecessor))
        if candidate := get_merge((merge[1], symbols[successor])):
            heapq.heappush(heap, (candidate, left))
    return [symbol for symbol in symbols if symbol >= 0]


class _PreTokenizer:
    """Normalizes text and splits it into words according to the vocabulary file.

    The file's rules are the source of truth because they pin a Unicode version. For lowercase word
    vocabularies, Latin text is split with a single equivalent regex, which is many times faster.
    """

    def __init__(self, spec: dict):
        empty_model_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model_spec))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._to_bytes = {
            ord(character): byte for byte, character in enumerate(_byte_alphabet())
        }
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        if steps[-1]["type"] != "ByteLevel":
            raise ValueError("only byte-level vocabularies are supported")
        self._latin_words = None
        is_lowercase = (spec["normalizer"] or {}).get(
            "normalizers"
        ) == _LOWERCASE_NORMALIZERS
        if (
            is_lowercase
            and steps[0].get("pattern") == {"Regex": _WORD_PATTERN}
            and not steps[-1]["use_regex"]
        ):
            expanded_pattern = re.sub(
                r"\\s|\\p\{.\}",
                lambda m: "".join(regex.findall(m[0], _FAST_PATH_CHARS)),
                _WORD_PATTERN,
            )
            self._latin_words = re.compile(expanded_pattern)

    def __call__(self, text: str) -> list[str]:
        if self._latin_words and not _SLOW_PATH_PATTERN.search(text):
            return self._latin_words.findall(text.lower())
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [
            pre_token.translate(self._to_bytes).encode("latin-1").decode()
            for pre_token, _ in pre_tokens
        ]


class _WordCache(dict):
    """Cache of packed token ids, keyed by word. It is cleared when full."""

    def __init__(self, encode_word: Callable[[str], bytes]):
        self._encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self._encode_word(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizer.json`` format."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model, alphabet = spec["model"], _byte_alphabet()
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._inner = [vocab[character] for character in alphabet]
        self._final = [
            vocab[character + (model.get("end_of_word_suffix") or "")]
            for character in alphabet
        ]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_tokens_by_length = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens_by_length)) or '(?!)'})"
        )
        self._split = _PreTokenizer(spec)
        self._words = _WordCache(self._encode_word)

        # If no decoder is configured, the format specifies joining the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            n: bytes(map(char_to_byte.get, s)) if spec["decoder"] else s.encode()
            for s, n in vocab.items()
        }
        id_to_bytes |= {n: token.encode() for token, n in self._special.items()}
        self._strings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)], pa.binary()
        )

    def _encode_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = [self._inner[byte] for byte in word_bytes]
        symbols[-1] = self._final[word_bytes[-1]]
        return array("i", merge_symbols(symbols, self._merges)).tobytes()

    def _encode_text(self, text: str) -> bytes:
        packed_ids = []
        for index, segment in enumerate(self._special_pattern.split(text)):
            if index % 2:
                packed_ids.append(array("i", [self._special[segment]]).tobytes())
            else:
                packed_ids.extend(map(self._words.__getitem__, self._split(segment)))
        return b"".join(packed_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens in the input are recognized, but none are added."""
        packed_ids = [self._encode_text(text) for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed_ids]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and out-of-vocabulary ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._strings))
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._strings.take(ids[in_vocab])
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator))
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )


def _map_with_codec(
    df: DataFrame, vocabulary_path: str, transform: Callable, schema: str
) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path).read_text(encoding="utf-8")
    )
    return map_batches(
        df, transform, schema, setup=lambda: Codec(broadcast_vocab.value)
    )


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenize ``docs`` without a shuffle, returning ``doc_id, n_tokens, token_ids`` for each row.

    Null or empty text produces no tokens, and text is never truncated. Duplicate rows and null ids are preserved,
    and other columns are ignored. The vocabulary file is read only on the driver.
    """

    def encode_batches(batches, codec: Codec):
        for block in iter_text_blocks(batches):
            token_ids = codec.encode(block["text"])
            yield {
                "doc_id": block["doc_id"],
                "n_tokens": token_ids.value_lengths(),
                "token_ids": token_ids,
            }

    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>"
    return _map_with_codec(
        docs.select(doc_id(), sanitize_text()), vocabulary_path, encode_batches, schema
    )


def decode(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``doc_id, token_ids`` rows to ``doc_id, text``. A null token list decodes to an empty string."""

    def decode_batches(batches, codec: Codec):
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "text": codec.decode(batch["token_ids"])}

    token_ids_df = encoded_df.select(doc_id(), F.col("token_ids").cast("array<int>"))
    return _map_with_codec(
        token_ids_df, vocabulary_path, decode_batches, "doc_id bigint, text string"
    )


def _sha256_digests(values: np.ndarray, offsets: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(offsets.tolist())
    ]


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode in one pass, keeping only checksums for comparing tokenizations.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for the same rows as :func:`encode`. Token ids are
    hashed as little-endian 32-bit integers and the decoded text as UTF-8.
    """

    def compute_digests(batches, codec: Codec):
        for block in iter_text_blocks(batches):
            token_ids = codec.encode(block["text"])
            yield {
                "doc_id": block["doc_id"],
                "n_tokens": token_ids.value_lengths(),
                "ids_sha256": _sha256_digests(
                    token_ids.values.to_numpy().astype("<u4"),
                    token_ids.offsets.to_numpy(),
                ),
                "decoded_sha256": _sha256_digests(*utf8_bytes(codec.decode(token_ids))),
            }

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _map_with_codec(
        docs.select(doc_id(), sanitize_text()), vocabulary_path, compute_digests, schema
    )
