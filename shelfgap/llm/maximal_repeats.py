"""Find all maximal repeats in a corpus, with their full lengths and all occurrences.

The shards in :mod:`shelfgap.llm.repeats` identify candidate start positions, but hold only a short prefix of
each suffix. This module traverses the longest common prefix (LCP) interval tree from those candidates in passes.
A *family* is the group of suffixes that share their first ``depth`` bytes, and a *branch* is a subgroup that also
shares the next ``reach`` bytes (the lookahead). Each pass sorts the branches of every family and scans them for
LCP intervals. A branch with multiple left extensions becomes a family in the next pass, with a longer lookahead,
so a repeat of n bytes takes O(log n) passes. A family with too many branches for one task is retried with a
shorter lookahead.
"""

from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfgap.llm.batches import (
    map_batches,
    iter_text_blocks,
    iter_label_aligned_blocks,
)
from shelfgap.llm.corpus import Materializer, interim_tables, materialize, salt
from shelfgap.llm.repeats import (
    MIN_LENGTH,
    SHARD_SUFFIXES,
    to_binary_texts,
    find_candidate_starts,
)
from shelfgap.llm.suffix_array import (
    LEFT_DIVERSE,
    maximal_intervals,
    common_prefix_length,
)

MAX_SUFFIX_GROUP_BYTES = 32 << 20
_GROWTH, _SHRINKAGE = 8, 16
_BRANCH_OVERHEAD = 64
_READ_BATCH_BYTES = 4 << 20
_REPEAT_GROUP_COLUMNS = ["first_doc_id", "first_start", "length", "n_occurrences"]


def _read_ahead(texts_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Add the preceding byte, lookahead text, and family and branch hashes to ``doc_id, start, depth, reach`` rows."""
    int_columns = ["doc_id", "start", "depth", "reach", "before"]
    binary_columns = ["text", "family", "branch"]

    def iter_lookahead_rows(batches):
        for block in iter_text_blocks(batches):
            for doc_id, text, suffixes in zip(
                *(block[name].to_pylist() for name in ("doc_id", "text", "suffixes"))
            ):
                for start, depth, lookahead in suffixes:
                    prefix_end = start + depth
                    end = start + depth + lookahead
                    hashes = xxh3_128_digest(text[start:prefix_end]), xxh3_128_digest(
                        text[start:end]
                    )
                    yield doc_id, start, depth, lookahead, (
                        text[start - 1] if start else LEFT_DIVERSE
                    ), text[prefix_end:end], *hashes

    def read_partition(batches):
        rows, batch_bytes = [], 0
        for row in iter_lookahead_rows(batches):
            rows.append(row)
            batch_bytes += len(row[len(int_columns)]) + _BRANCH_OVERHEAD
            if batch_bytes >= _READ_BATCH_BYTES:
                yield dict(zip(int_columns + binary_columns, zip(*rows)))
                rows, batch_bytes = [], 0
        if rows:
            yield dict(zip(int_columns + binary_columns, zip(*rows)))

    doc_suffixes_df = suffixes_df.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "depth", "reach")).alias("suffixes")
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in int_columns),
            *(f"{name} binary" for name in binary_columns),
        ]
    )
    return map_batches(
        texts_df.join(doc_suffixes_df, "doc_id"), read_partition, schema
    ).withColumn("salt", salt("doc_id", "start"))


def _aggregate_branches(suffixes_df: DataFrame) -> DataFrame:
    """Aggregate suffixes to one row per branch, with their common preceding byte or ``LEFT_DIVERSE`` if it varies."""
    return suffixes_df.groupBy("family", "branch", "depth", "reach", "text").agg(
        F.count("*").alias("copies"),
        F.when(F.min("before") == F.max("before"), F.min("before"))
        .otherwise(LEFT_DIVERSE)
        .alias("before"),
        F.min(F.array("doc_id", "start")).alias("first"),
        F.collect_set("salt").alias("salts"),
    )


def _find_repeat_branches(block: pa.RecordBatch) -> dict:
    """Return the branches of each maximal repeat ending within the lookahead. Requires sorted, complete families."""
    families, texts, depths, lookaheads, counts, preceding_bytes, first_occurrences = (
        block[name].to_pylist()
        for name in ("family", "text", "depth", "reach", "copies", "before", "first")
    )
    # If a branch has multiple suffixes that all stop at a document end, list it twice so it forms its own interval.
    leaves = [
        row
        for row in range(len(texts))
        for _ in range(1 + (counts[row] > 1 and len(texts[row]) < lookaheads[row]))
    ]
    lcp = [
        (
            depths[a] + common_prefix_length(texts[a], texts[b])
            if families[a] == families[b]
            else 0
        )
        for a, b in pairwise(leaves)
    ]
    row_indices, groups = [], []
    for length, low, high in maximal_intervals(
        [*lcp, 0], [preceding_bytes[row] for row in leaves]
    ):
        rows = slice(leaves[low], leaves[high - 1] + 1)
        row_indices += range(rows.start, rows.stop)
        groups += [(*min(first_occurrences[rows]), length, sum(counts[rows]))] * (
            rows.stop - rows.start
        )
    passthrough_columns = {
        name: block[name].take(pa.array(row_indices, pa.int64()))
        for name in ("branch", "salts")
    }
    return passthrough_columns | {
        name: [group[i] for group in groups]
        for i, name in enumerate(_REPEAT_GROUP_COLUMNS)
    }


def _run_refinement_pass(
    suffixes_df: DataFrame,
    min_length: int,
    family_bytes: int,
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences of repeats that end within the lookahead, and the suffixes for the next pass."""

    def join_suffixes(df: DataFrame) -> DataFrame:
        salted_df = df.withColumn("salt", F.explode("salts")).drop("salts")
        return suffixes_df.select("branch", "salt", "doc_id", "start").join(
            salted_df, ["branch", "salt"]
        )

    branches_df = materializer(_aggregate_branches(suffixes_df), "branches")
    lookahead = F.col("reach")
    sizes_df = (
        branches_df.filter(lookahead > 1)
        .groupBy("family")
        .agg(F.sum(F.length("text") + _BRANCH_OVERHEAD).alias("size"))
    )
    oversized_df = materializer(
        sizes_df.filter(F.col("size") > family_bytes).select("family"),
        "crowded-families",
    )
    within_limit_df = branches_df.join(oversized_df, "family", "left_anti")

    partitioned_df = within_limit_df.withColumn(
        "label", F.xxhash64("family")
    ).repartition("label")
    repeats_df = map_batches(
        partitioned_df.sortWithinPartitions("label", "family", "text"),
        lambda batches: map(_find_repeat_branches, iter_label_aligned_blocks(batches)),
        ", ".join(
            [
                "branch binary, salts array<smallint>",
                *(f"{name} bigint" for name in _REPEAT_GROUP_COLUMNS),
            ]
        ),
    )
    unresolved_df = within_limit_df.filter(
        (F.col("copies") > 1)
        & (F.col("before") == LEFT_DIVERSE)
        & (F.length("text") == lookahead)
    )
    extended_df = unresolved_df.withColumns(
        {"depth": F.col("depth") + lookahead, "reach": lookahead * _GROWTH + min_length}
    )
    retry_df = branches_df.join(oversized_df, "family", "left_semi").withColumn(
        "reach", F.ceil(lookahead / _SHRINKAGE)
    )
    next_suffixes_df = join_suffixes(
        extended_df.unionByName(retry_df).select("branch", "salts", "depth", "reach")
    )
    return join_suffixes(repeats_df).select(
        *_REPEAT_GROUP_COLUMNS, "doc_id", "start"
    ), next_suffixes_df.select("doc_id", "start", "depth", "reach")


def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_suffixes: int = SHARD_SUFFIXES,
    family_bytes: int = MAX_SUFFIX_GROUP_BYTES,
) -> DataFrame:
    """Return every occurrence (``doc_id, start``) of each maximal repeat of at least ``min_length`` UTF-8 bytes.

    A repeat is maximal if extending it by a byte on either side would lose an occurrence. Each group is keyed by
    its earliest occurrence and length, ``first_doc_id, first_start, length``, and has ``n_occurrences`` rows.
    ``shard_suffixes`` and ``family_bytes`` limit per-task memory and don't affect the result.

    Null texts are treated as empty. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    maximum text. Other columns are ignored. Periodic text produces a quadratic number of occurrences, which
    :func:`shelfgap.llm.repeats.remove_repeats` doesn't need to enumerate.
    """
    texts_df, result_dfs = to_binary_texts(docs), []
    with interim_tables(docs.sparkSession, "maximal-repeats") as materializer:
        # The first pass uses no lookahead, because most candidates turn out to have a single left extension.
        initial_columns = {"depth": F.lit(min_length), "reach": F.lit(0)}
        suffixes_df = find_candidate_starts(
            texts_df, min_length, shard_suffixes, materializer
        ).withColumns(initial_columns)
        while not result_dfs or not suffixes_df.isEmpty():
            with interim_tables(docs.sparkSession, "descent") as pass_materializer:
                lookahead_df = pass_materializer(
                    _read_ahead(texts_df, suffixes_df), "stretches"
                )
                repeats_df, next_suffixes_df = _run_refinement_pass(
                    lookahead_df, min_length, family_bytes, pass_materializer
                )
                result_dfs.append(materializer(repeats_df, "groups"))
                suffixes_df = materializer(next_suffixes_df, "suffixes")
        return materialize(reduce(DataFrame.unionByName, result_dfs), "repeat-groups")
