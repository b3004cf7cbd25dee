"""Array routines for :mod:`shelfgap.llm.repeats`: minimizer-based segmentation and suffix array scans."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shelfgap.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    run_starts,
    expand_segment_indices,
    utf8_bytes,
)

MAX_SEGMENT_WINDOWS = 256
# Sentinel for a suffix with no preceding byte, or an interval whose suffixes have different preceding bytes.
LEFT_DIVERSE = 256
_LOW_HALF = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Runs of consecutive windows with the same label: their text index, start offset and window count."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    label: np.ndarray
    may_repeat_itself: np.ndarray


def segment_by_minimizer(
    texts: pa.Array, window_size: int, ngram_size: int
) -> Segments:
    """Label each sliding window with its minimum byte n-gram hash, and group runs of equal labels into segments.

    The label depends only on the window's content, so identical windows get the same label at any position.
    """
    data, offsets = utf8_bytes(texts)
    hashes = ngram_hashes(data, ngram_size)
    minimizers = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while n_covered <= window_size - ngram_size:
        step = min(n_covered, window_size - ngram_size + 1 - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    start_limits = offsets[1:] - window_size + 1
    starts = np.sort(
        np.concatenate(
            [run_starts(minimizers), offsets[:-1][offsets[:-1] < start_limits]]
        )
    )
    starts = starts[run_starts(starts)]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[text_idx]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    labels = hashes[minimizers[starts] & _LOW_HALF].view(np.int64)

    run_offsets = run_starts(text_idx, labels)
    n_minimizers = np.diff(run_offsets, append=len(starts))
    starts = starts[run_offsets]
    text_idx = text_idx[run_offsets]
    labels = labels[run_offsets]
    n_windows = (
        np.minimum(np.append(starts[1:], len(data)), start_limits[text_idx]) - starts
    )
    run_idx, chunk_idx = expand_segment_indices(-(-n_windows // MAX_SEGMENT_WINDOWS))
    chunk_offsets = chunk_idx * MAX_SEGMENT_WINDOWS
    return Segments(
        text_idx[run_idx],
        (starts - offsets[text_idx])[run_idx] + chunk_offsets,
        np.minimum(n_windows[run_idx] - chunk_offsets, MAX_SEGMENT_WINDOWS),
        labels[run_idx],
        n_minimizers[run_idx] > 1,
    )


class EnhancedSuffixArray(NamedTuple):
    """Sorted suffixes: their segment, offset, preceding byte and longest common prefix (LCP) with the next suffix."""

    segment: np.ndarray
    offset: np.ndarray
    before: list[int]
    shared: list[int]


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length in bytes of the longest common prefix of ``a`` and ``b``."""
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )


def find_candidate_suffixes(
    segments: pa.Array, copy_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset and preceding byte of each suffix that can start a maximal repeat.

    Repeats must be at least ``window_size`` bytes long. A suffix is ruled out if its first window occurs only
    once or is always preceded by the same byte.
    """
    data, segment_offsets = utf8_bytes(segments)
    segment_idx, offset = expand_segment_indices(
        np.diff(segment_offsets) - window_size + 1
    )
    positions = segment_offsets[segment_idx] + offset
    prev_bytes = np.where(
        offset > 0, data[positions - 1].astype(np.int16), LEFT_DIVERSE
    )

    hashes = ngram_hashes(data, window_size)[positions]
    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    min_prev = np.minimum.reduceat(prev_bytes[order], group_starts)
    max_prev = np.maximum.reduceat(prev_bytes[order], group_starts)
    is_candidate = ((min_prev != max_prev) | (max_prev == LEFT_DIVERSE)) & (
        np.add.reduceat(copy_counts[segment_idx[order]], group_starts) > 1
    )
    candidate_idx = order[
        np.repeat(is_candidate, np.diff(group_starts, append=len(order)))
    ]
    return segment_idx[candidate_idx], offset[candidate_idx], prev_bytes[candidate_idx]


def enhanced_suffix_array(
    segments: pa.Array, copy_counts: np.ndarray, window_size: int
) -> EnhancedSuffixArray:
    """Build the suffix and LCP arrays over the :func:`find_candidate_suffixes` of distinct segments.

    The full text of a segment with multiple copies appears twice; the second entry represents all later copies.
    LCP values below ``window_size`` are set to zero.
    """
    segment_idx, offset, prev_bytes = find_candidate_suffixes(
        segments, copy_counts, window_size
    )
    suffix_idx = np.repeat(
        np.arange(len(segment_idx)),
        1 + ((offset == 0) & (copy_counts[segment_idx] > 1)),
    )
    texts = segments.to_pylist()
    suffixes = [
        texts[i][start:]
        for i, start in zip(
            segment_idx[suffix_idx].tolist(), offset[suffix_idx].tolist()
        )
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    adjacent_pairs = pairwise(map(suffixes.__getitem__, order))
    lcp = [
        common_prefix_length(a, b) if a[:window_size] == b[:window_size] else 0
        for a, b in adjacent_pairs
    ]
    suffix_idx = suffix_idx[order]
    return EnhancedSuffixArray(
        segment_idx[suffix_idx],
        offset[suffix_idx],
        prev_bytes[suffix_idx].tolist(),
        [*lcp, 0],
    )


def maximal_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, first, end)`` for each maximal repeat, which occurs at suffixes ``first`` to ``end - 1``.

    Traverses the LCP interval tree bottom-up in a single stack-based pass (Abouelhoda et al., 2004). Every
    interval is right-maximal; it is reported if it is also left-diverse, meaning its preceding bytes differ.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for i, (depth, prev_byte) in enumerate(zip(lcp, prev_bytes)):
        first = i
        while depth < stack[-1][0]:
            length, first, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE:
                yield length, first, i + 1
        if depth > stack[-1][0]:
            stack.append([depth, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = LEFT_DIVERSE


def repeat_members(block: pa.RecordBatch, window_size: int) -> dict:
    """Return the members of the maximal repeats in a block of distinct segments (``text, copies, doc_id, start``).

    A member is a position in a segment's first copy. If it also represents the other copies, its ``key`` is the
    segment's hash. Each position is emitted only for the longest repeat in which it isn't the earliest
    occurrence, which covers the duplicate bytes of all repeats in linear space.
    """
    copy_counts, doc_ids, starts = (
        block[name].to_numpy() for name in ("copies", "doc_id", "start")
    )
    segment_idx, offset, prev_bytes, lcp = enhanced_suffix_array(
        block["text"], copy_counts, window_size
    )
    is_later_copy = np.ones(len(segment_idx), bool)
    is_later_copy[run_starts(segment_idx, offset)] = False
    suffix_doc_ids = doc_ids[segment_idx]
    suffix_starts = starts[segment_idx] + offset
    corpus_rank = np.argsort(
        np.lexsort((is_later_copy, suffix_starts, suffix_doc_ids))
    ).tolist()

    repeats, members, pending, n_seen = [], [], [], 0
    for length, first, end in maximal_intervals(lcp, prev_bytes):
        pending.extend(range(n_seen, end))
        n_seen, interval_members = end, []
        while pending and pending[-1] >= first:
            interval_members.append(pending.pop())
        earliest = min(interval_members, key=corpus_rank.__getitem__)
        pending.append(earliest)
        interval_members.remove(earliest)
        members.extend(interval_members)
        repeats.append((length, first, end, earliest, len(interval_members)))

    length, first, end, earliest, member_counts = (
        np.array(repeats, np.int64).reshape(-1, 5).T
    )
    members = np.array(members, np.int64)
    repeat_idx = np.repeat(np.arange(len(repeats)), member_counts)
    cumulative_counts = lengths_to_offsets(
        np.where(is_later_copy, 0, copy_counts[segment_idx])
    )
    keys = pa.array(map(xxh3_128_digest, block["text"].to_pylist()), pa.binary())
    return {
        "first_doc_id": suffix_doc_ids[earliest][repeat_idx],
        "first_start": suffix_starts[earliest][repeat_idx],
        "length": length[repeat_idx],
        "n_occurrences": (cumulative_counts[end] - cumulative_counts[first])[
            repeat_idx
        ],
        "doc_id": suffix_doc_ids[members],
        "start": suffix_starts[members],
        "offset": offset[members],
        "key": keys.take(pa.array(segment_idx[members], mask=~is_later_copy[members])),
    }
