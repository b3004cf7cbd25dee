"""Quality filtering with count-based heuristics and a calibrated logistic regression on hashed n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    code_points,
    ngram_hashes,
    lengths_to_offsets,
    segment_hashes,
    run_starts,
    mix64,
    split_words,
    utf8_bytes,
)
from shelfgap.llm.batches import map_text_blocks, iter_text_blocks
from shelfgap.llm.corpus import (
    doc_id,
    training_sample,
    sanitize_text,
    join_sampled_labels,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

FEATURE_BITS = 18
CHAR_NGRAM_SIZES = (2, 4)
_EPOCHS = 6
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-5
_CALIBRATION_STRIDE = 5


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed n-gram features as (text index, bucket, value) arrays.

    Values are square roots of relative frequencies, so each row has unit L2 norm.
    """
    points, offsets = code_points(texts.to_pylist())
    char_text_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    feature_groups = [
        (char_text_idx, ngram_hashes(points, n), n) for n in CHAR_NGRAM_SIZES
    ]

    words, word_text_idx = split_words(texts)
    word_hashes = segment_hashes(*utf8_bytes(words))
    feature_groups.append((word_text_idx.astype(np.uint64), mix64(word_hashes), 1))
    # Hash bigrams by the difference of their word hashes, so all immediate repeats share one bucket and weight.
    feature_groups.append(
        (word_text_idx.astype(np.uint64), mix64(np.diff(word_hashes)), 2)
    )

    keys = []
    for row_ids, hashes, n in feature_groups:
        start_row_ids = row_ids[: len(hashes)]
        keys.append(
            ((start_row_ids << FEATURE_BITS) | (hashes >> 64 - FEATURE_BITS))[
                start_row_ids == row_ids[n - 1 :]
            ]
        )
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    text_idx = keys[starts] >> FEATURE_BITS
    bucket = keys[starts] & (1 << FEATURE_BITS) - 1
    return text_idx, bucket, np.sqrt(counts / np.bincount(text_idx, counts)[text_idx])


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights per hash bucket and an intercept, both with calibration already applied."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is labelled good quality."""
        text_idx, bucket, value = _ngram_features(texts)
        return _sigmoid(
            np.bincount(text_idx, self.weights[bucket] * value, len(texts))
            + self.intercept
        )


def _fit_logistic_regression(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression using stochastic gradient descent with per-bucket learning rates (AdaGrad)."""
    weights = np.zeros(1 << FEATURE_BITS)
    grad_sq_sum = np.full(1 << FEATURE_BITS, 1e-3)
    intercept, intercept_grad_sq_sum = 0.0, 1e-3
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row_idx in rng.permutation(len(rows)):
            bucket = rows[row_idx][0].astype(np.intp)
            value = rows[row_idx][1]
            active_weights = weights[bucket]
            error = (
                _sigmoid((active_weights * value).sum() + intercept) - labels[row_idx]
            )
            gradient = error * value + _WEIGHT_DECAY * active_weights
            grad_sq_sum[bucket] = active_grad_sq_sum = grad_sq_sum[bucket] + gradient**2
            weights[bucket] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                active_grad_sq_sum
            )
            intercept_grad_sq_sum += error**2
            intercept -= _LEARNING_RATE * error / intercept_grad_sq_sum**0.5
    return weights, intercept


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that calibrate held-out margins into probabilities (Platt, 1999).

    A weak prior regularizes towards the identity transform and dominates when there are few rows.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    target = np.where(labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    prior_mean = np.array([1.0, 0.0])
    # Using an upper bound on the Hessian guarantees descent, unlike Newton's method on separable data.
    inverse_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params, step = prior_mean.copy(), np.inf
    while np.abs(step).max() > 1e-7:
        step = inverse_bound @ (
            design.T @ (_sigmoid(design @ params) - target) + params - prior_mean
        )
        params -= step
    return params[0], params[1]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5000, max_bytes: int = 20 << 20
) -> QualityModel:
    """Train the quality classifier on a sample of documents labelled 1 or 0 in ``labels`` (``doc_id, quality``).

    The sample is capped at ``max_rows`` texts and ``max_bytes`` in total; every fifth text is held out for
    calibration. Null labels are ignored, and conflicting labels resolve to the minimum. If either class is
    missing from the sample, the returned model accepts everything.
    """
    doc_labels = labels.groupBy(doc_id()).agg((F.min("quality") > 0).alias("label"))
    labelled_docs = join_sampled_labels(
        docs.select(doc_id(), "text"), doc_labels, max_rows
    )
    sample = (
        training_sample(labelled_docs, max_rows, max_bytes).toArrow().sort_by("draw")
    )
    targets = np.array(sample["label"].to_pylist(), bool)
    if targets.all() or not targets.any():
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), np.inf)

    rows = []
    for block in iter_text_blocks(sample.to_batches()):
        text_idx, bucket, value = _ngram_features(block["text"])
        bounds = pairwise(
            lengths_to_offsets(np.bincount(text_idx, minlength=block.num_rows))
        )
        rows += [
            (bucket[start:end].astype(np.int32), value[start:end].astype(np.float32))
            for start, end in bounds
        ]
    held_out = np.arange(1, len(rows) + 1) % _CALIBRATION_STRIDE == 0
    weights, intercept = _fit_logistic_regression(
        [row for row, is_held_out in zip(rows, held_out) if not is_held_out],
        targets[~held_out],
    )
    margins = np.array(
        [(weights[bucket] * value).sum() + intercept for bucket, value in rows]
    )
    slope, bias = platt_scaling(margins[held_out], targets[held_out])
    return QualityModel(
        (slope * weights).astype(np.float32), float(slope * intercept + bias)
    )


def _count_repeated_words(
    words: pa.Array, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the words in each text covered by an n-gram of ``REPEAT_WINDOW`` words that repeats within that text.

    Prefix doubling assigns equal ranks to identical n-grams without hashing. Each round keeps only the n-grams
    whose halves both repeat.
    """
    n_words = len(words)
    positions = np.arange(n_words)
    keys = text_idx * n_words + words.dictionary_encode().indices.to_numpy()
    ngram_size = 1
    while True:
        _, ranks, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ranks] > 1
        positions = positions[is_repeated]
        ranks = ranks[is_repeated]
        if ngram_size == REPEAT_WINDOW:
            break
        step = min(ngram_size, REPEAT_WINDOW - ngram_size)
        rank_by_position = np.full(n_words + step, -1)
        rank_by_position[positions] = ranks
        positions = positions[rank_by_position[positions + step] >= 0]
        keys = (
            rank_by_position[positions] * n_words + rank_by_position[positions + step]
        )
        ngram_size = ngram_size + step
    is_covered = np.zeros(n_words, bool)
    for step in range(REPEAT_WINDOW):
        is_covered[positions + step] = True
    return np.bincount(text_idx[is_covered], minlength=n_texts)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_rule_counts(texts: pa.Array) -> dict:
    words, text_idx = split_words(texts)
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    whitespace_and_continuation_bytes = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
    return {
        "n_words": np.bincount(text_idx, minlength=len(texts)),
        "word_chars": [
            len(text.translate(None, whitespace_and_continuation_bytes))
            for text in encoded_texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
        "n_repeat_words": _count_repeated_words(words, text_idx, len(texts)),
    }


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    keep_threshold: float = 0.5,
    high_threshold: float = 0.9,
) -> DataFrame:
    """Score and classify the quality of each row of ``docs``, without a shuffle.

    Returns ``doc_id``, the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept`` (passed those rules and scored at least
    ``keep_threshold``), ``probability`` and ``tier`` (rejected, medium or high). Null texts are treated as empty
    and fail. Long texts are never truncated, duplicate rows and null ids pass through, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_block(block: pa.RecordBatch) -> dict:
        probability = broadcast_model.value.probabilities(block["text"])
        return {
            "doc_id": block["doc_id"],
            **_compute_rule_counts(block["text"]),
            "probability": probability,
        }

    bigint_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    schema = ", ".join(
        [*(f"{name} bigint" for name in bigint_cols), "probability double"]
    )
    n_words = F.col("n_words")
    probability = F.col("probability")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~fails_rules & (probability >= keep_threshold)
    tier = (
        F.when(~is_kept, "rejected")
        .when(probability >= high_threshold, "high")
        .otherwise("medium")
    )
    return map_text_blocks(
        docs.select(doc_id(), sanitize_text()), score_block, schema
    ).select(
        *bigint_cols,
        fails_rules.alias("base_failed"),
        is_kept.alias("kept"),
        probability,
        tier.alias("tier"),
    )
