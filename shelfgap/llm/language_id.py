"""Language identification that combines text features with markup, URL and host metadata.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

The host prior is the language distribution of the host's other texts, with hierarchical smoothing: from the
host to the site's other hosts, then to the domain suffix, then to the corpus. The reliability of declared
languages is also estimated from the data. All estimates aggregate the text-only predictions over every row.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm import arrays
from shelfgap.llm.batches import map_text_blocks, iter_text_blocks
from shelfgap.llm.corpus import (
    MAX_LABELS,
    balanced_sample,
    materialize,
    salt,
    unique_column_name,
    sanitize_text,
)

UNDETERMINED = "und"
NGRAM_SIZE = 3
BUCKET_BITS = 17
PRIOR_STRENGTH = 10.0
_UNSEEN_SHARE = 0.1
_DECLARED_LANGUAGE_RELIABILITY = 0.9
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-odds of each letter trigram hash bucket, relative to an unknown-language baseline."""

    languages: list[str]
    log_odds: np.ndarray


def _trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the lowercased trigram centred on each letter, and the per-text offsets."""
    code_points, offsets = arrays.code_points([f" {text} " for text in texts])
    is_letter = (
        arrays.classify_characters(code_points) & (arrays.LOWER | arrays.UPPER) > 0
    )
    letter_positions = np.flatnonzero(is_letter)
    hashes = arrays.ngram_hashes(
        arrays.to_lowercase(code_points) * is_letter, NGRAM_SIZE
    )[letter_positions - 1]
    return (hashes >> 64 - BUCKET_BITS).view(np.int64), np.searchsorted(
        letter_positions, offsets
    )


def _primary_language_subtag(language: Column) -> Column:
    return F.regexp_extract(F.lower(language), "[a-z]+", 0)


def train_profiles(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    max_languages: int = MAX_LABELS,
) -> LanguageProfiles:
    """Train language profiles on a sample of ``text, lang`` rows, capped at ``max_rows`` and ``max_bytes`` in total.

    The sample is balanced across the ``max_languages`` most frequent languages, regardless of class
    imbalance. Each profile uses half a megabyte.
    """
    labelled_df = docs.select(
        "text", _primary_language_subtag(F.col("lang")).alias("label")
    )
    labelled_df = labelled_df.filter(~F.col("label").isin("", UNDETERMINED))
    sample = balanced_sample(labelled_df, max_rows, max_bytes, max_languages).toArrow()
    languages = sorted(set(sample["label"].to_pylist()))
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    for block in iter_text_blocks(sample.to_batches()):
        buckets, offsets = _trigram_buckets(block["text"].to_pylist())
        language_indices = np.repeat(
            np.searchsorted(languages, block["label"].to_pylist()), np.diff(offsets)
        )
        np.add.at(
            counts.reshape(-1),
            (language_indices << BUCKET_BITS) + buckets,
            np.float32(1),
        )
    relative_freqs = counts / np.maximum(counts.mean(axis=1, keepdims=True), 1e-9)
    return LanguageProfiles(
        languages, np.log((1 - _UNSEEN_SHARE) * relative_freqs + _UNSEEN_SHARE)
    )


def page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Extract ``key, text, declared, host`` from ``url, html`` pages, stripping markup, scripts and navigation."""
    declared = F.regexp_extract(
        "html", r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)""", 1
    )
    host = F.regexp_extract("url", r"^\s*(?:\w+:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
    text = F.regexp_replace("html", _BOILERPLATE_PATTERN, " ")
    return pages.select(
        key.alias("key"),
        text.alias("text"),
        declared.alias("declared"),
        host.alias("host"),
    )


def document_evidence(docs: DataFrame, key: Column) -> DataFrame:
    """Map plain documents to ``key, text, declared, host``, with ``lang`` as ``declared`` and ``source`` as ``host``."""
    return docs.select(
        key.alias("key"),
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
    )


def _with_language_log_odds(df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Replace ``text`` with a ``letters`` count and per-language ``log_odds``. The last entry is the unknown class."""
    log_odds_broadcast = df.sparkSession.sparkContext.broadcast(profiles.log_odds)

    def score_block(block: pa.RecordBatch) -> dict:
        buckets, offsets = _trigram_buckets(block["text"].to_pylist())
        has_letters = np.diff(offsets) > 0
        scores = np.zeros((block.num_rows, len(log_odds_broadcast.value) + 1))
        for i, log_odds in enumerate(log_odds_broadcast.value):
            # Divide by the n-gram size because each letter appears in three overlapping trigrams.
            scores[has_letters, i] = (
                np.add.reduceat(log_odds.take(buckets), offsets[:-1][has_letters])
                / NGRAM_SIZE
            )
        passthrough_columns = {
            name: block[name] for name in ("key", "declared", "host")
        }
        return passthrough_columns | {
            "letters": np.diff(offsets),
            "log_odds": scores.tolist(),
        }

    tag = F.coalesce(_primary_language_subtag(F.col("declared")), F.lit(""))
    declared = (
        F.when(tag.isin("", *profiles.languages), tag)
        .otherwise(UNDETERMINED)
        .alias("declared")
    )
    host = F.coalesce(F.btrim(F.lower("host"), F.lit(".")), F.lit("")).alias("host")
    key_type = df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, declared string, host string, letters bigint, log_odds array<double>"
    return map_text_blocks(
        df.select(F.col("key").cast(key_type), sanitize_text(), declared, host),
        score_block,
        schema,
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    def zip_with_scalar(array_col: str, scalar: Column, func) -> Column:
        return F.zip_with(array_col, F.array_repeat(scalar, F.size(array_col)), func)

    odds_df = df.withColumn(
        output_col,
        zip_with_scalar(
            logits_col, F.array_max(logits_col), lambda x, x_max: F.exp(x - x_max)
        ),
    )
    return odds_df.withColumn(
        output_col,
        zip_with_scalar(output_col, _array_sum(output_col), lambda x, total: x / total),
    )


def _smoothed_prior(counts_col: str, excluded_col: str, parent_col: str) -> Column:
    """Return the distribution of ``counts_col - excluded_col`` plus ``PRIOR_STRENGTH * parent_col`` pseudo-counts."""
    leave_one_out = F.zip_with(
        counts_col,
        excluded_col,
        lambda count, excluded: F.greatest(count - excluded, F.lit(0.0)),
    )
    smoothed = F.zip_with(
        leave_one_out, parent_col, lambda count, prior: count + PRIOR_STRENGTH * prior
    )
    return F.zip_with(
        smoothed,
        F.array_repeat(_array_sum(smoothed), F.size(parent_col)),
        lambda count, total: count / total,
    )


def _build_context_priors(counts_df: DataFrame, labels: list[str]) -> DataFrame:
    """Return the host counts, site prior and declaration likelihood for each host and declared language."""
    summed_counts = F.array(*(F.sum(F.col("counts")[i]) for i in range(len(labels))))
    # Declared languages were normalised to the known labels, so the confusion matrix is small enough to collect.
    confusion = {
        row[0]: np.array(row[1])
        for row in counts_df.groupBy("declared").agg(summed_counts).collect()
    }
    corpus_counts = sum(confusion.values(), np.ones(len(labels)))
    declared_counts = corpus_counts - 1 - confusion.get("", 0)
    likelihood = F.lit([1.0] * len(labels))
    for tag in confusion.keys() - {""}:
        tag_prior = np.where(
            np.array(labels) == tag,
            _DECLARED_LANGUAGE_RELIABILITY,
            (1 - _DECLARED_LANGUAGE_RELIABILITY) / len(labels),
        )
        tag_likelihood = (confusion[tag] + PRIOR_STRENGTH * tag_prior) / (
            declared_counts + PRIOR_STRENGTH
        )
        likelihood = F.when(
            F.col("declared") == tag, F.lit(tag_likelihood.tolist())
        ).otherwise(likelihood)

    # A site is the registered domain under a suffix such as "de" or "co.uk".
    suffix_pattern = r"((?:(?:ac|co|com|edu|gov|net|org)\.(?=[a-z]{2}$))?[^.]*)$"
    counts_df = counts_df.withColumns(
        {
            "suffix": F.regexp_extract("host", rf"\.{suffix_pattern}", 1),
            "site": F.regexp_extract(
                "host", rf"(?:^|\.)((?:[^.]*\.)?{suffix_pattern})", 1
            ),
        }
    )
    suffixes_df = counts_df.groupBy("suffix").agg(summed_counts.alias("suffix_counts"))
    sites_df = (
        counts_df.groupBy("suffix", "site")
        .agg(summed_counts.alias("site_counts"))
        .join(suffixes_df, "suffix")
        .withColumn(
            "corpus_prior", F.lit((corpus_counts / corpus_counts.sum()).tolist())
        )
        .select(
            "site",
            "site_counts",
            _smoothed_prior("suffix_counts", "site_counts", "corpus_prior").alias(
                "suffix_prior"
            ),
        )
    )
    hosts_df = (
        counts_df.groupBy("site", "host")
        .agg(summed_counts.alias("host_counts"))
        .join(sites_df, "site")
        .select(
            "host",
            "host_counts",
            _smoothed_prior("site_counts", "host_counts", "suffix_prior").alias(
                "site_prior"
            ),
        )
    )
    return counts_df.join(hosts_df, "host").select(
        "host",
        "declared",
        F.explode("salts").alias("salt"),
        "host_counts",
        "site_prior",
        likelihood.alias("trust"),
    )


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    min_confidence: float = 0.65,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Classify each ``key, text, declared, host`` row and return ``key, language, confidence, kept``.

    ``kept`` is true if the language is in ``wanted`` (default: all known languages) and the confidence is at
    least ``min_confidence``. A text that is null, has no letters or matches no profile is labelled ``und`` and
    rejected. A null declared language adds no evidence, and rows without a host are grouped as one host. Ties
    are broken alphabetically. Duplicate rows and null keys each get a prediction, and other columns are ignored.

    Texts are read once, in full, and never shuffled. Host priors are attached with a salted join.
    """
    labels = [*profiles.languages, UNDETERMINED]
    scored_df = materialize(_with_language_log_odds(df, profiles), "language-evidence")
    scored_df = _with_softmax(scored_df, "log_odds", "by_text").withColumn(
        "salt", salt("key")
    )
    counts_df = scored_df.groupBy("host", "declared").agg(
        F.array(
            *(
                F.sum(F.col("by_text")[i] * F.sign("letters"))
                for i in range(len(labels))
            )
        ).alias("counts"),
        F.collect_set("salt").alias("salts"),
    )
    joined_df = scored_df.join(
        _build_context_priors(materialize(counts_df, "host-languages"), labels),
        ["host", "declared", "salt"],
    )
    context_scores = F.zip_with(
        _smoothed_prior("host_counts", "by_text", "site_prior"),
        "trust",
        lambda a, b: F.log(a) + F.log(b),
    )
    joined_df = joined_df.withColumn(
        "fused", F.zip_with("log_odds", context_scores, lambda a, b: a + b)
    )

    has_letters = F.col("letters") > 0
    max_posterior = F.array_max("posterior")
    language = F.element_at(
        F.lit(labels), F.array_position("posterior", max_posterior).cast("int")
    )
    predictions_df = _with_softmax(joined_df, "fused", "posterior").select(
        "key",
        F.when(has_letters, language).otherwise(UNDETERMINED).alias("language"),
        F.when(has_letters, max_posterior).otherwise(0.0).alias("confidence"),
    )
    is_target_language = F.col("language").isin(
        list(profiles.languages if wanted is None else wanted)
    )
    return predictions_df.withColumn(
        "kept", is_target_language & (F.col("confidence") >= min_confidence)
    )


def filter_by_language(
    docs: DataFrame, profiles: LanguageProfiles, **criteria
) -> DataFrame:
    """Return the documents accepted by :func:`identify_languages`, with ``lang`` set to the predicted language.

    All columns are preserved. Only rejections and corrections are joined back, which avoids shuffling the
    texts as long as there are few of them.
    """
    join_key = F.struct("doc_id", "lang", F.xxhash64("text", "source").alias("content"))
    # Materialize the predictions, as predicate pushdown would otherwise evaluate the posterior several times.
    predictions_df = materialize(
        identify_languages(document_evidence(docs, join_key), profiles, **criteria),
        "languages",
    )
    changes_df = (
        predictions_df.filter("NOT (kept AND language <=> key.lang)")
        .drop("confidence")
        .dropDuplicates(["key"])
    )
    change_col = unique_column_name(docs, "change")
    changes_df = materialize(changes_df, "language-changes").select(
        F.struct("*").alias(change_col)
    )
    change = F.col(change_col)
    filtered_df = docs.join(changes_df, join_key == change["key"], "left").filter(
        F.coalesce(change["kept"], F.lit(True))
    )
    return filtered_df.withColumn("lang", F.coalesce(change["language"], "lang")).drop(
        change_col
    )
