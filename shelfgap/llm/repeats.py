"""Exact substring deduplication with a sharded, enhanced suffix array.

Each suffix is labelled by the minimizer of its first ``min_length`` bytes, so all suffixes in an
LCP interval share a label and the suffix array splits into independent shards. Consecutive
suffixes usually share a label too and are shuffled together as a *segment*:

1. Count labels without shuffling any text. A segment whose label occurs once can't contain a repeat.
2. Extract the remaining segments and deduplicate them locally before the shuffle.
3. Split skewed labels (those with too many distinct segments) by the minimizer of a longer n-gram, up to
   the full window. This bounds the shard size however repetitive the corpus is.
4. Scan each shard's suffix array for maximal repeats and join them back to every copy of the segment.

Shards see a long repeat as overlapping fragments, which is sufficient to remove it. To list complete repeats,
:mod:`shelfgap.llm.maximal_repeats` extends them across shards.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfgap.llm.arrays import lengths_to_offsets, expand_segment_indices
from shelfgap.llm.batches import (
    map_batches,
    map_text_blocks,
    iter_text_blocks,
    iter_label_aligned_blocks,
)
from shelfgap.llm.corpus import (
    Materializer,
    doc_id,
    interim_tables,
    materialize,
    deduplicate_by_key,
)
from shelfgap.llm.suffix_array import (
    segment_by_minimizer,
    find_candidate_suffixes,
    repeat_members,
)

MIN_LENGTH = 100
SHARD_SUFFIXES = 1 << 19
_DEDUP_BATCH_SIZE = 100_000
_HASH_BATCH_SIZE = 1 << 16
_SEGMENT_SCHEMA = "label bigint, key binary, text binary, windows int, doc_ids array<bigint>, starts array<int>"
_OCCURRENCE_COLUMNS = [
    "first_doc_id",
    "first_start",
    "length",
    "n_occurrences",
    "doc_id",
    "start",
]


def _minimizer_lengths(window_size: int) -> list[int]:
    """Return the minimizer n-gram sizes, from the smallest (which gives the longest segments) to the full window."""
    return sorted({max(1, window_size * eighths // 8) for eighths in (2, 5, 7, 8)})


def to_binary_texts(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``doc_id`` as UTF-8 bytes, treating null as empty."""
    return deduplicate_by_key(
        docs.select(
            doc_id(), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
        )
    )


def _unique_segment_bitmaps(
    texts: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Build a per-document bitmap of the segments whose label is unique in the corpus."""

    def compute_labels(batches):
        for block in iter_text_blocks(batches, _HASH_BATCH_SIZE):
            segments = segment_by_minimizer(block["text"], window_size, ngram_size)
            _, segment_idx = expand_segment_indices(np.bincount(segments.owner))
            segment_idx[segments.may_repeat_itself] = -1
            yield {
                "label": segments.label,
                "doc_id": block["doc_id"].to_numpy()[segments.owner],
                "number": segment_idx,
            }

    unique_segments = (
        map_batches(texts, compute_labels, "label bigint, doc_id bigint, number int")
        .groupBy("label")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("number").alias("number"),
        )
        .filter("uses = 1 AND number >= 0")
    )
    bitmap_words = unique_segments.groupBy(
        "doc_id", F.shiftright("number", 6).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, number & 63))").alias("bits"))
    return bitmap_words.groupBy("doc_id").agg(
        F.collect_list(F.struct("word", "bits")).alias("lone")
    )


def _deduplicate_segments(
    occurrences: Iterable[tuple[int, bytes, int, int]], window_size: int
) -> Iterator[dict]:
    """Group ``(label, text, doc_id, start)`` occurrences by segment within each batch, earliest position first."""
    occurrences = iter(occurrences)
    while True:
        positions = defaultdict(list)
        for _, (label, text, doc, start) in zip(range(_DEDUP_BATCH_SIZE), occurrences):
            positions[label, text].append((doc, start))
        if not positions:
            return
        labels, texts = zip(*positions)
        offsets = lengths_to_offsets(
            [len(copies) for copies in positions.values()]
        ).astype(np.int32)
        doc_ids, starts = np.array(
            [position for copies in positions.values() for position in sorted(copies)]
        ).T
        yield {
            "label": labels,
            "key": [*map(xxh3_128_digest, texts)],
            "text": texts,
            "windows": [len(text) - window_size + 1 for text in texts],
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "starts": pa.ListArray.from_arrays(offsets, starts.astype(np.int32)),
        }


def _find_shared_segments(
    texts: DataFrame, window_size: int, ngram_size: int, materializer: Materializer
) -> DataFrame:
    """Return the segments whose label occurs more than once, along with their positions."""

    def iter_occurrences(batches):
        for block in iter_text_blocks(batches, _HASH_BATCH_SIZE):
            segments = segment_by_minimizer(block["text"], window_size, ngram_size)
            word_idx, bits = (
                field.to_numpy() for field in block["lone"].flatten().flatten()
            )
            base_idx = (
                np.searchsorted(
                    segments.owner, pc.list_parent_indices(block["lone"]).to_numpy()
                )
                + 64 * word_idx
            )
            entry_idx, bit_idx = np.divmod(
                np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")),
                64,
            )
            shared_segments = np.delete(
                np.column_stack(segments[:4]), base_idx[entry_idx] + bit_idx, axis=0
            )
            doc_ids = block["doc_id"].to_pylist()
            raw_texts = block["text"].to_pylist()
            for row_idx, start, n_windows, label in shared_segments.tolist():
                yield label, raw_texts[row_idx][
                    start : start + n_windows + window_size - 1
                ], doc_ids[row_idx], start

    with_bitmaps = texts.join(
        materializer(
            _unique_segment_bitmaps(texts, window_size, ngram_size), "lone-segments"
        ),
        "doc_id",
        "left",
    )
    return map_batches(
        with_bitmaps,
        lambda batches: _deduplicate_segments(iter_occurrences(batches), window_size),
        _SEGMENT_SCHEMA,
    )


def _resegment(segments: DataFrame, window_size: int, ngram_size: int) -> DataFrame:
    """Split segments into shorter ones covering the same windows, using the minimizers of a longer n-gram."""

    def iter_occurrences(batches):
        for block in iter_text_blocks(batches, _HASH_BATCH_SIZE):
            doc_ids, starts, raw_texts = (
                block[name].to_pylist() for name in ("doc_ids", "starts", "text")
            )
            for row_idx, offset, n_windows, label in np.column_stack(
                segment_by_minimizer(block["text"], window_size, ngram_size)[:4]
            ).tolist():
                text = raw_texts[row_idx][offset : offset + n_windows + window_size - 1]
                for doc, start in zip(doc_ids[row_idx], starts[row_idx]):
                    yield label, text, doc, start + offset

    return map_batches(
        segments,
        lambda batches: _deduplicate_segments(iter_occurrences(batches), window_size),
        _SEGMENT_SCHEMA,
    )


def _shard_segments(
    texts: DataFrame, window_size: int, shard_suffixes: int, materializer: Materializer
) -> DataFrame:
    """Label shared segments so that each label's distinct segments total at most ``shard_suffixes`` windows."""
    ngram_size, *larger_sizes = _minimizer_lengths(window_size)
    bounded_dfs = []
    segments = materializer(
        _find_shared_segments(texts, window_size, ngram_size, materializer), "segments"
    )
    for ngram_size in larger_sizes:
        sizes = (
            segments.select("label", "key", "windows")
            .distinct()
            .groupBy("label")
            .agg(F.sum("windows").alias("n"))
        )
        skewed_labels = materializer(
            sizes.filter(F.col("n") > shard_suffixes).select("label"), "crowded-labels"
        )
        if skewed_labels.isEmpty():
            break
        bounded_dfs.append(segments.join(skewed_labels, "label", "left_anti"))
        segments = materializer(
            _resegment(
                segments.join(skewed_labels, "label", "left_semi"),
                window_size,
                ngram_size,
            ),
            "segments",
        )
    return reduce(DataFrame.unionByName, bounded_dfs, segments)


def _map_shards(
    segments: DataFrame, scan_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``scan_fn`` to blocks of whole shards: each distinct ``text``, its ``copies`` and its first position."""
    first_position = F.struct(
        F.col("doc_ids")[0].alias("doc_id"), F.col("starts")[0].alias("start")
    )
    distinct_segments = segments.groupBy("label", "text").agg(
        F.sum(F.size("starts")).alias("copies"), F.min(first_position).alias("first")
    )
    shards = distinct_segments.select("label", "text", "copies", "first.*").repartition(
        "label"
    )
    return map_batches(
        shards.sortWithinPartitions("label"),
        lambda batches: map(scan_fn, iter_label_aligned_blocks(batches)),
        schema,
    )


def _explode_occurrences(segments: DataFrame, positions: DataFrame) -> DataFrame:
    """Expand each segment ``key`` and ``offset`` into one ``doc_id, start`` row per copy of the segment."""
    other_cols = positions.drop("key", "offset").columns
    occurrences = segments.select("key", "doc_ids", "starts").join(positions, "key")
    occurrences = occurrences.select(
        *other_cols, "offset", F.inline(F.arrays_zip("doc_ids", "starts"))
    )
    return occurrences.selectExpr(
        *other_cols, "doc_ids AS doc_id", "starts + offset AS start"
    )


def _find_shard_repeats(
    texts: DataFrame, window_size: int, shard_suffixes: int, materializer: Materializer
) -> DataFrame:
    """Return occurrences of the repeats that are maximal within their shard."""
    segments = _shard_segments(texts, window_size, shard_suffixes, materializer)
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _OCCURRENCE_COLUMNS),
            "offset int",
            "key binary",
        ]
    )
    members = materializer(
        _map_shards(segments, lambda block: repeat_members(block, window_size), schema),
        "repeat-members",
    )
    exploded = _explode_occurrences(segments, members.drop("doc_id", "start"))
    return (
        members.filter(F.col("key").isNull())
        .select(*_OCCURRENCE_COLUMNS)
        .unionByName(exploded)
    )


def find_candidate_starts(
    texts: DataFrame, window_size: int, shard_suffixes: int, materializer: Materializer
) -> DataFrame:
    """Return the ``doc_id, start`` of every repeated window that may have more than one left extension."""

    def find_block_candidates(block: pa.RecordBatch) -> dict:
        segment_idx, offset, _ = find_candidate_suffixes(
            block["text"], block["copies"].to_numpy(), window_size
        )
        keys = pa.array(map(xxh3_128_digest, block["text"].to_pylist()), pa.binary())
        return {"key": keys.take(segment_idx), "offset": offset}

    segments = _shard_segments(texts, window_size, shard_suffixes, materializer)
    return _explode_occurrences(
        segments,
        materializer(
            _map_shards(segments, find_block_candidates, "key binary, offset int"),
            "openings",
        ),
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ``(start, end)`` spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(block: pa.RecordBatch) -> dict:
    cleaned_texts, removed_spans = [], []
    for text, packed_spans in zip(
        block["text"].to_pylist(), block["spans"].to_pylist()
    ):
        merged_spans = _merge_spans(
            divmod(span, 1 << 32) for span in packed_spans or ()
        )
        boundaries = [
            0,
            *(boundary for span in merged_spans for boundary in span),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
        removed_spans.append([tuple(span) for span in merged_spans])
    return {
        "doc_id": block["doc_id"],
        "n_bytes": pc.binary_length(block["text"]),
        "removed": removed_spans,
        "kept": cleaned_texts,
    }


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_suffixes: int = SHARD_SUFFIXES
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text, overlaps included. Returns
    ``doc_id, n_bytes, removed`` (merged byte ranges, end exclusive) and ``kept`` (the remaining UTF-8 bytes;
    a removal can split a multi-byte character). Null texts are treated as empty, and texts are never
    truncated. Rows with a null id are dropped; duplicate ids are resolved by keeping the greatest text. Other
    columns are ignored.
    """
    texts = to_binary_texts(docs)
    with interim_tables(docs.sparkSession, "repeats") as materializer:
        occurrences = _find_shard_repeats(
            texts, min_length, shard_suffixes, materializer
        )
        duplicates = occurrences.filter(
            "doc_id != first_doc_id OR start != first_start"
        )
        packed_spans = duplicates.select(
            "doc_id",
            (F.shiftleft("start", 32) + F.col("start") + F.col("length")).alias("span"),
        )
        spans = materialize(
            packed_spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")),
            "repeated-spans",
        )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    return map_text_blocks(texts.join(spans, "doc_id", "left"), _remove_spans, schema)
