"""Document scoring with a recurrent language model trained on the corpus itself.

The network predicts *symbols*: an end-of-document token, one symbol per frequent word, and word groups that
bucket all other words by a hash of their prefix. A word's probability within its group comes from exact
corpus counts, with add-one smoothing and one unknown word per group. This gives every text a properly
normalised probability, regardless of vocabulary size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm import gru
from shelfgap.llm.arrays import lengths_to_offsets, mix64, split_words, utf8_bytes
from shelfgap.llm.batches import map_batches, iter_text_blocks
from shelfgap.llm.corpus import doc_id, materialize, sanitize_text

_TEXT_BYTES_PER_BATCH = 10 << 20
_TOKENS_PER_BATCH = 6_000_000
_GROUP_PREFIX_BYTES = 3
_AVERAGED_SLICES = 256


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model dimensions and training schedule.

    ``broadcast_words`` only limits how many word counts are broadcast; the rest are joined. Training runs for
    one epoch, in phases that split the documents by ``phase_shares`` and use the matching ``learning_rates``.
    """

    network_words: int = 3072
    word_groups: int = 1024
    embedding: int = 16
    hidden: int = 24
    lanes: int = 256
    steps: int = 24
    phase_shares: tuple[int, ...] = (1, 2, 5)
    learning_rates: tuple[float, ...] = (0.02, 0.01, 0.005)
    broadcast_words: int = 1 << 17


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, their counts, and the mapping from words to network symbols."""

    words: pa.Array
    counts: np.ndarray
    word_symbols: np.ndarray
    group_symbols: np.ndarray
    symbol_masses: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its lexicon, and the exact ``word, count`` table of its training documents."""

    settings: LanguageModelConfig
    network: gru.Network
    lexicon: Broadcast
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def _assign_word_groups(words: pa.Array, n_groups: int) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    prefix = np.zeros(len(words), np.uint64)
    for i in range(_GROUP_PREFIX_BYTES):
        prefix = (prefix << 8) | data[np.minimum(offsets[:-1] + i, offsets[1:] - 1)]
    return ((mix64(prefix) >> 32) % n_groups).astype(np.int32)


def _count_words(texts_df: DataFrame, n_groups: int) -> DataFrame:
    def count_partition(batches):
        for block in iter_text_blocks(batches, _TEXT_BYTES_PER_BATCH):
            words, counts = pc.value_counts(
                split_words(pc.ascii_lower(block["text"]))[0]
            ).flatten()
            yield {
                "word": words,
                "word_group": _assign_word_groups(words, n_groups),
                "count": counts,
            }

    # Counts are already pre-aggregated per block, so another map-side aggregation would save little.
    partial_df = map_batches(
        texts_df, count_partition, "word string, word_group int, count bigint"
    ).repartition("word")
    return partial_df.groupBy("word", "word_group").agg(F.sum("count").alias("count"))


def _get_top_words(counts_df: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` most frequent words, using a histogram to filter out the long tail before sorting."""
    min_count = n_candidates = 0
    for exponent, n_words in sorted(
        counts_df.groupBy(F.floor(F.log2("count"))).agg(F.count("*")).collect(),
        reverse=True,
    ):
        if n_candidates < top_k:
            min_count = (1 << exponent) - 1
            n_candidates = n_candidates + n_words
    return (
        counts_df.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(top_k)
        .toArrow()
    )


def _build_lexicon(
    top_words: pa.Table, group_totals: list, n_docs: int, config: LanguageModelConfig
) -> Lexicon:
    counts = top_words["count"].to_numpy()
    groups = top_words["word_group"].to_numpy()
    n_network_words = min(config.network_words, len(counts))
    group_masses = 1.0 - np.bincount(
        groups[:n_network_words], counts[:n_network_words] + 1, config.word_groups
    )
    for group, n_tokens, n_distinct in group_totals:
        group_masses[group] += n_tokens + n_distinct
    masses = np.concatenate([counts[:n_network_words] + 1, group_masses])
    sort_order = np.argsort(-masses, kind="stable")
    symbols = (1 + np.argsort(sort_order)).astype(np.int32)
    word_symbols = np.concatenate(
        [symbols[:n_network_words], symbols[n_network_words:][groups[n_network_words:]]]
    )
    words = top_words["word"].combine_chunks()
    return Lexicon(
        words,
        counts,
        word_symbols,
        symbols[n_network_words:],
        np.append(n_docs + 1, masses[sort_order]),
    )


class _TokenizedBlock:
    """A block of texts encoded as one symbol stream, with each word's lexicon index (-1 if not found)."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon):
        words, self.owner = split_words(pc.ascii_lower(texts))
        self.entry = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
        self.listed = self.entry >= 0
        self.rare_words = words.filter(~self.listed)
        symbols = np.append(lexicon.word_symbols, gru.END)[self.entry]
        symbols[~self.listed] = lexicon.group_symbols[
            _assign_word_groups(self.rare_words, len(lexicon.group_symbols))
        ]
        self.stream = np.full(len(words) + len(texts), gru.END, np.int32)
        self.stream[np.arange(len(words)) + self.owner] = symbols


def _iter_token_batches(
    batches: Iterable[pa.RecordBatch],
    lexicon: Lexicon,
    metadata_fn: Callable | None = None,
) -> Iterator:
    """Yield symbol streams long enough to fill all batch lanes, each with per-block results of ``metadata_fn``."""
    streams, metadata = [], []
    for block in iter_text_blocks(batches, _TEXT_BYTES_PER_BATCH):
        tokens = _TokenizedBlock(block["text"], lexicon)
        streams.append(tokens.stream)
        metadata.append(metadata_fn and metadata_fn(block, tokens, lexicon))
        if sum(map(len, streams)) >= _TOKENS_PER_BATCH:
            yield np.concatenate(streams), metadata
            streams, metadata = [], []
    if streams:
        yield np.concatenate(streams), metadata


def _train_phase(
    texts_df: DataFrame,
    base_network: gru.Network,
    lexicon: Broadcast,
    config: LanguageModelConfig,
    learning_rate: float,
) -> gru.Network:
    """Train a copy of ``base_network`` on each partition and average the parameters, weighted by token count."""

    def train_partition(batches):
        network = gru.Network(base_network.shape, base_network.parameters.copy())
        streams = (stream for stream, _ in _iter_token_batches(batches, lexicon.value))
        if n_tokens := gru.train(
            network, streams, config.lanes, config.steps, learning_rate
        ):
            slices = np.array_split(
                network.parameters, min(_AVERAGED_SLICES, len(network.parameters))
            )
            yield {
                "slice": range(len(slices)),
                "tokens": [float(n_tokens)] * len(slices),
                "values": slices,
            }

    params_df = map_batches(
        texts_df, train_partition, "slice int, tokens double, values array<float>"
    )
    means = (
        params_df.groupBy("slice")
        .agg(Summarizer.mean(array_to_vector(F.col("values")), F.col("tokens")))
        .collect()
    )
    if not means:
        return base_network
    return gru.Network(
        base_network.shape,
        np.concatenate([mean.toArray() for _, mean in sorted(means)], dtype=np.float32),
    )


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Compute word counts for ``docs`` and train the network on all of their tokens.

    Texts are ASCII-lowercased and split on ASCII whitespace, with one end token per row. Null texts are treated
    as empty, and rows are not deduplicated. Empty input produces a uniform model. The weights vary slightly
    with the input partitioning.
    """
    texts_df = docs.select(doc_id(), sanitize_text())
    counts_df = materialize(
        _count_words(texts_df.select("text"), config.word_groups), "word-counts"
    )
    group_totals = (
        counts_df.groupBy("word_group").agg(F.sum("count"), F.count("*")).collect()
    )
    top_words = _get_top_words(
        counts_df, max(config.broadcast_words, config.network_words)
    )
    n_docs = texts_df.count()
    lexicon = _build_lexicon(top_words, group_totals, n_docs, config)
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)

    network = gru.Network.from_frequencies(
        lexicon.symbol_masses, config.embedding, config.hidden
    )
    phase_bounds = lengths_to_offsets(config.phase_shares).tolist()
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(phase_bounds[-1]))
    for low, high, learning_rate in zip(
        phase_bounds[:-1], phase_bounds[1:], config.learning_rates, strict=True
    ):
        phase_df = texts_df.filter(hash_bucket.between(low, high - 1)).select("text")
        network = _train_phase(
            phase_df, network, lexicon_broadcast, config, learning_rate
        )
    n_tokens = n_docs + sum(row[1] for row in group_totals)
    n_distinct = min(n_docs, 1) + sum(row[2] for row in group_totals)
    return LanguageModel(
        config,
        network,
        lexicon_broadcast,
        counts_df.select("word", "count"),
        n_docs,
        n_tokens,
        n_distinct,
    )


def _compute_count_terms(
    block: pa.RecordBatch, tokens: _TokenizedBlock, lexicon: Lexicon
) -> pa.RecordBatch:
    """Return each text's count-based score terms and the rare words whose counts still need a lookup."""
    n_words = np.bincount(tokens.owner, minlength=block.num_rows)
    n_rare = np.bincount(tokens.owner[~tokens.listed], minlength=block.num_rows)
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)[tokens.entry]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(np.arange(block.num_rows)),
            "n_tokens": n_words + 1,
            "n_listed": n_words - n_rare,
            "log_counts": np.bincount(tokens.owner, log_counts, block.num_rows).astype(
                float
            ),
            "log_masses": np.add.reduceat(
                np.log10(lexicon.symbol_masses)[tokens.stream],
                lengths_to_offsets(n_words + 1)[:-1],
            ),
            "rare_words": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare).astype(np.int32), tokens.rare_words
            ),
        }
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the base-10 log-probability of each full text under the network and under a unigram baseline.

    Returns ``doc_id, n_tokens, n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    unigram), ``score`` and ``perplexity``. A null text is scored as a single end token, and the hidden state is
    carried through a text of any length. Duplicate rows and null ids each produce an output row, and other
    columns are ignored.
    """
    network = model.network
    lexicon = model.lexicon
    config = model.settings

    def score_partition(batches):
        for stream, block_terms in _iter_token_batches(
            batches, lexicon.value, _compute_count_terms
        ):
            terms = pa.concat_batches(block_terms)
            log_symbols = gru.log_likelihoods(
                network, stream, config.lanes, config.steps
            ) / log(10)
            yield {name: terms[name] for name in terms.schema.names} | {
                "log_symbols": log_symbols
            }

    schema = (
        "doc_id bigint, n_tokens bigint, n_listed bigint, log_counts double, log_masses double, "
        "rare_words array<string>, log_symbols double"
    )
    scored_df = map_batches(
        docs.select(doc_id(), sanitize_text()), score_partition, schema
    )
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "scored-documents"
    )
    # Frequent words were resolved from the broadcast lexicon, so this join has no hot keys. It spreads each
    # document's words across all partitions, so a map-side aggregation before the next shuffle would save nothing.
    rare_df = scored_df.select("row", F.explode("rare_words").alias("word"))
    rare_df = (
        rare_df.join(model.word_counts.hint("shuffle_hash"), "word")
        .select("row", "count")
        .repartition("row")
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
    )

    n_tokens = F.col("n_tokens")
    log_counts = (
        F.col("log_counts")
        + F.coalesce("log_rare", F.lit(0.0))
        + log10(model.documents + 1)
    )
    log_probability = F.col("log_symbols") + log_counts - F.col("log_masses")
    return scored_df.join(rare_df, "row", "left").select(
        "doc_id",
        n_tokens,
        (
            F.col("n_listed") + F.coalesce("n_rare", F.lit(0)) + min(model.documents, 1)
        ).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (log_counts - n_tokens * log10(model.tokens + model.distinct_tokens + 1)).alias(
            "base_score"
        ),
        log_probability.alias("score"),
        F.pow(10.0, -log_probability / n_tokens).alias("perplexity"),
    )
