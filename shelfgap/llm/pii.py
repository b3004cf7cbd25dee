"""PII detection and redaction.

Regexes detect structured PII. A skip-chain conditional random field (CRF; Sutton and McCallum, 2004) also tags
names and credentials. In addition to linear-chain edges between adjacent tokens, it links repeated and similar
tokens at any distance, so one clear mention disambiguates the others in the same document.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm import arrays, crf
from shelfgap.llm.batches import map_text_blocks, prepare_workers, iter_text_blocks
from shelfgap.llm.corpus import balanced_sample, doc_id, sanitize_text
from shelfgap.llm.pii_examples import GIVEN_NAMES, generate_synthetic_examples
from shelfgap.llm.pii_patterns import (
    Span,
    find_pattern_spans,
    find_embedded_number_spans,
)

LABELS = (None, "person", "secret")
STEM_LENGTH = 5
_PREFIX_LENGTH = 4
_LENGTH_CLASSES = (2, 4, 6, 13, 20)
_MAX_CHAIN_GAP = 2
_FREE, _MATCHED, _MAILBOX = 0, 1, 2


def _hashes(strings: Sequence[str]) -> np.ndarray:
    points, offsets = arrays.code_points(strings)
    return arrays.segment_hashes(arrays.fold_case_and_accents(points), offsets)


@cache
def _given_name_hashes() -> np.ndarray:
    return np.sort(_hashes(GIVEN_NAMES))


def _is_given_name(hashes: np.ndarray) -> np.ndarray:
    return (
        _given_name_hashes().take(
            np.searchsorted(_given_name_hashes(), hashes), mode="clip"
        )
        == hashes
    )


class _TokenGraph:
    """Alphanumeric tokens for a batch of texts and the CRF graph built over them.

    Only PII candidates become nodes: tokens with an uppercase letter or digit, values after ``=`` or ``:``,
    and email local parts. All other tokens are treated as non-PII and only provide context features.
    """

    # Two padding tokens between texts stop context features from crossing document boundaries.
    _BORDER = "\n\0\nx x\n\0\n"

    def __init__(self, texts: list[str]):
        self.matches = [find_pattern_spans(text) for text in texts]
        points, offsets = arrays.code_points(
            [self._BORDER + text for text in [*texts, ""]]
        )
        self.offsets = offsets[:-1] + len(self._BORDER)
        self._kinds = arrays.classify_characters(points)
        self._plain = arrays.fold_case_and_accents(points)
        boundaries = np.append(arrays.run_starts(self._kinds > 0), len(points))
        hashes = arrays.segment_hashes(self._plain, boundaries)
        self._starts = boundaries[1:-1:2]
        self._ends = boundaries[2::2]
        self._gaps = hashes[::2]
        self._words = hashes[1::2]

        self._cover = np.full(len(points), _FREE, np.uint8)
        for text, offset, matches in zip(texts, self.offsets, self.matches):
            for kind, start, end in matches:
                self._cover[offset + start : offset + end] = _MATCHED
                if kind == "email":
                    self._cover[offset + start : offset + text.index("@", start)] = (
                        _MAILBOX
                    )
        non_initial_kinds = self._kinds.copy()
        non_initial_kinds[self._starts] = arrays.OTHER
        self._cases = 8 * self._kinds[self._starts] + np.bitwise_or.reduceat(
            non_initial_kinds, self._starts
        )
        delimiters = np.flatnonzero((points == ord("=")) | (points == ord(":")))
        value_tokens = np.searchsorted(self._starts, delimiters)
        is_candidate = (self._cases & 9 * (arrays.UPPER | arrays.DIGIT) > 0) | (
            self._cover[self._starts] == _MAILBOX
        )
        is_candidate[value_tokens[self._starts[value_tokens] - delimiters <= 3]] = True
        self._nodes = np.flatnonzero(is_candidate)
        self.starts, self.ends = self._starts[self._nodes], self._ends[self._nodes]
        self.owners = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.unmatched = self._cover[self.starts] == _FREE
        self.graph = crf.Graph(
            self._features(), [*self._chain_edges(), *self._skip_edges()]
        )

    def _beginnings(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each node, ignoring case and accents."""
        prefix_hash = np.zeros(len(self._nodes), np.uint64)
        for i in range(length):
            prefix_hash = arrays.mix64(prefix_hash) + self._plain[self.starts + i] * (
                self.starts + i < self.ends
            )
        return prefix_hash

    def _features(self) -> np.ndarray:
        word, prev_word, prev2_word, next_word = (
            self._words[self._nodes + offset] for offset in (0, -1, -2, 1)
        )
        case, prev_case, next_case = (
            self._cases[self._nodes + offset] for offset in (0, -1, 1)
        )
        prev_gap = self._gaps[self._nodes]
        next_gap = self._gaps[self._nodes + 1]
        length_bin = np.digitize(self.ends - self.starts, _LENGTH_CLASSES)
        has_digit = case & 9 * arrays.DIGIT > 0
        is_repeated = (word == prev_word) | (word == next_word)
        templates = [
            (),
            (word,),
            (case, length_bin),
            (self._beginnings(_PREFIX_LENGTH) * (length_bin == len(_LENGTH_CLASSES)),),
            (has_digit, case & 9 * (arrays.LOWER | arrays.UPPER) > 0, length_bin),
            (case, self._cover[self.starts], is_repeated),
            (has_digit, prev_word),
            (has_digit, prev_gap),
            (case, prev_word, prev_gap, is_repeated),
            (case, prev2_word, prev_word),
            (case, prev_case, prev_gap, is_repeated),
            (case, next_case, next_gap, is_repeated),
            (case, _is_given_name(word), next_gap, next_case, is_repeated),
            (case, _is_given_name(prev_word), prev_gap, prev_case, is_repeated),
        ]
        features = np.empty((len(templates), len(self._nodes)), np.uint64)
        for template_idx, parts in enumerate(templates):
            feature_hash = arrays.mix64(
                np.full(len(self._nodes), template_idx + 1, np.uint64)
            )
            for part in parts:
                feature_hash = arrays.mix64(feature_hash + part.astype(np.uint64))
            features[template_idx] = feature_hash
        return features

    def _chain_edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return edges between adjacent nodes, grouped by gap width (one or two characters)."""
        gaps = self.starts[1:] - self.ends[:-1]
        sources_by_gap = [
            np.flatnonzero(gaps == width) for width in range(1, _MAX_CHAIN_GAP + 1)
        ]
        return [(src, src + 1) for src in sources_by_gap]

    def _skip_edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Link each node to the next in its text with the same stem, grouped into whole-word and stem-only matches."""
        stem_key = arrays.mix64(self._beginnings(STEM_LENGTH)) + self.owners.astype(
            np.uint64
        )
        order = np.argsort(stem_key, kind="stable")
        src, dst = order[:-1], order[1:]
        is_linked = (stem_key[src] == stem_key[dst]) & (
            self._nodes[dst] - self._nodes[src] > 1
        )
        is_same_word = self._words[self._nodes[src]] == self._words[self._nodes[dst]]
        return [
            (src[mask], dst[mask])
            for mask in (is_linked & is_same_word, is_linked & ~is_same_word)
        ]


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> crf.CRFModel:
    """Fit the CRF tagger on texts annotated with ``person`` and ``secret`` spans."""
    tokens = _TokenGraph([text for text, _ in examples])
    labels = np.zeros(len(tokens.starts), np.intp)
    for offset, (_, spans) in zip(tokens.offsets, examples):
        for kind, start, end in spans:
            labels[
                slice(*np.searchsorted(tokens.starts, [offset + start, offset + end]))
            ] = LABELS.index(kind)
    return crf.fit(tokens.graph, labels, len(LABELS))


def train_tagger(
    docs: DataFrame, max_rows: int = 300, max_bytes: int = 1 << 20, examples: int = 1500
) -> crf.CRFModel:
    """Train the tagger without annotations by injecting synthetic PII into a sample of ``docs``.

    The sample is capped at ``max_rows`` texts and ``max_bytes`` in total, and may be empty.
    """
    sample = balanced_sample(
        docs.select("text", F.lit(0).alias("label")), max_rows, max_bytes
    )
    return fit_tagger(
        generate_synthetic_examples(
            sample.toArrow().sort_by("draw")["text"].to_pylist(), examples
        )
    )


def tag_texts(texts: list[str], tagger: crf.CRFModel) -> list[list[Span]]:
    """Return each text's regex matches, additional CRF spans and embedded numbers, sorted by start offset."""
    tokens = _TokenGraph(texts)
    labels = crf.marginals(tagger, tokens.graph).argmax(axis=0)
    crf_spans_by_text = [[] for _ in texts]
    for node in np.flatnonzero((labels > 0) & tokens.unmatched):
        text_idx, kind = tokens.owners[node], LABELS[labels[node]]
        start, end = (
            int(bounds[node] - tokens.offsets[text_idx])
            for bounds in (tokens.starts, tokens.ends)
        )
        spans = crf_spans_by_text[text_idx]
        if spans and spans[-1].kind == kind and start - spans[-1].end == 1:
            start = spans.pop().start
        spans.append(Span(kind, start, end))
    return [
        sorted(
            matches + crf_spans + find_embedded_number_spans(text, matches),
            key=lambda span: span.start,
        )
        for text, matches, crf_spans in zip(texts, tokens.matches, crf_spans_by_text)
    ]


def detect_pii(docs: DataFrame, tagger: crf.CRFModel) -> DataFrame:
    """Return ``doc_id, spans`` for each row, without a shuffle.

    Each span has a ``kind`` and code point offsets ``start, end``. Null and empty texts have no spans, and long
    texts are never truncated. Regex matches of different kinds may overlap; ties on ``start`` are ordered email,
    ip, card, phone. Duplicate rows and null ids pass through, and other columns are ignored.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_block(block: pa.RecordBatch) -> dict:
        return {
            "doc_id": block["doc_id"],
            "spans": tag_texts(block["text"].to_pylist(), broadcast_tagger.value),
        }

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"
    return map_text_blocks(docs.select(doc_id(), sanitize_text()), tag_block, schema)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, tagger: crf.CRFModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, without a shuffle.

    Overlapping spans share the first span's placeholder. Null texts stay null, and all rows and other columns
    are preserved.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("string")
    def redact_text(column: pa.Array) -> pa.Array:
        results = []
        for block in iter_text_blocks(
            [pa.record_batch({"text": column.fill_null("")})]
        ):
            texts = block["text"].to_pylist()
            results += map(
                _redact_spans, texts, tag_texts(texts, broadcast_tagger.value)
            )
        return pa.array(
            results, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False)
        )

    return docs.withColumn("text", redact_text(F.make_valid_utf8("text")))
