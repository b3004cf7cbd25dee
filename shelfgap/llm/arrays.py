"""Vectorized conversion, hashing and grouping helpers for text batches stored as flat NumPy arrays."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LOWER, UPPER, DIGIT = 0, 1, 2, 4
_BMP_SIZE = 1 << 16
_ALPHABETS_END = 0x2000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with identical ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. The high output bits depend on all input bits."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram in ``symbols``, using O(log ``ngram_size``) passes."""
    hashes, window_size = symbols.astype(np.uint64), 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        window_size += step
    return mix64(hashes)


def segment_hashes(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each segment of ``symbols`` delimited by ``offsets``. Segments must be non-empty."""
    positions = np.arange(1, len(symbols) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return np.add.reduceat(
        mix64(mix64(((positions << 21) | symbols).view(np.uint64))), offsets[:-1]
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offset of each text."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offset of each text."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace, returning the flattened words and each word's source text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chars = [chr(code) for code in range(_BMP_SIZE)]
    types = [
        (
            DIGIT
            if c.isdigit()
            else UPPER if c.isupper() else unicodedata.category(c)[0] in "LM"
        )
        for c in chars
    ]
    lower = [c.lower()[0] for c in chars]
    folded = [
        unicodedata.normalize("NFD", c)[0] if ord(c) < _ALPHABETS_END else c
        for c in lower
    ]
    return (
        np.array(types, np.uint8),
        np.array([*map(ord, lower)], np.uint16),
        np.array([*map(ord, folded)], np.uint16),
    )


def classify_characters(codepoints: np.ndarray) -> np.ndarray:
    """Classify code points as UPPER, LOWER (any other letter or mark), DIGIT or OTHER (includes all non-BMP)."""
    return _character_tables()[0].take(codepoints, mode="clip")


def to_lowercase(codepoints: np.ndarray) -> np.ndarray:
    """Convert code points to lowercase."""
    return _character_tables()[1].take(codepoints, mode="clip")


def fold_case_and_accents(codepoints: np.ndarray) -> np.ndarray:
    """Convert code points to lowercase and strip accents."""
    return _character_tables()[2].take(codepoints, mode="clip")
