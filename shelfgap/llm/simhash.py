"""Near-duplicate detection using SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shelfgap.llm.batches import map_text_blocks
from shelfgap.llm.components import connected_components
from shelfgap.llm.corpus import (
    Materializer,
    doc_id,
    interim_tables,
    materialize,
    salt,
    unique_column_name,
    with_group_min,
)
from shelfgap.llm.gray_index import PAGE_SIZE, find_spanning_edges

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes. Only ASCII letters are
    lowercased. A text shorter than ``shingle_words`` is a single shingle, and one with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    hashes = map(
        xxh64_digest,
        map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))),
        repeat(SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id, fingerprint`` for each row, plus a ``text_hash`` to distinguish rows with the same id."""

    def fingerprint_block(block: pa.RecordBatch) -> dict:
        values = [
            fingerprint(text, shingle_words) for text in block["text"].to_pylist()
        ]
        return {
            "doc_id": block["doc_id"],
            "fingerprint": values,
            "text_hash": block["text_hash"],
        }

    binary_text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    texts = docs.select(doc_id(), F.xxhash64("text").alias("text_hash"), binary_text)
    return map_text_blocks(
        texts, fingerprint_block, "doc_id bigint, fingerprint bigint, text_hash bigint"
    )


def _with_group_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    page_size: int,
    materializer: Materializer,
) -> DataFrame:
    """Return :func:`fingerprints` for non-null ids, with each group's minimum ``(doc_id, text_hash)`` as ``least``."""
    doc_fingerprints = materializer(
        fingerprints(docs.filter(F.col("doc_id").isNotNull()), shingle_words),
        "fingerprints",
    )
    doc_fingerprints = doc_fingerprints.withColumn("salt", salt("doc_id"))
    distinct_fingerprints = materializer(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.collect_set("salt").alias("salts")
        ),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_spanning_edges(
            distinct_fingerprints, max_distance, page_size, materializer
        ),
        materializer,
    )
    groups = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).select(
        "fingerprint",
        F.explode("salts").alias("salt"),
        F.coalesce("root", "fingerprint").alias("root"),
    )
    members = materializer(
        doc_fingerprints.join(groups, ["fingerprint", "salt"]).drop("salt"),
        "group-members",
    )
    return with_group_min(
        members, "root", F.struct("doc_id", "text_hash"), spread_by="doc_id"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Group near-duplicates into connected components and return ``doc_id, fingerprint, component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected; ``component_id`` is the smallest id in
    the component. Texts are read once, in full, and never shuffled. Identical fingerprints share one index
    entry and are mapped back to their group with salted joins. Texts that are null or have no words have
    fingerprint zero and so form one group. Rows with a null id are dropped, and other columns are ignored.
    Rows with duplicate ids each get a result based on their own text; sharing an id doesn't connect them.
    """
    with interim_tables(docs.sparkSession, "simhash") as materializer:
        members = _with_group_representatives(
            docs, shingle_words, max_distance, page_size, materializer
        )
        return materialize(
            members.selectExpr("doc_id", "fingerprint", "least.doc_id AS component_id"),
            "near-copies",
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` group, with all its columns.

    Ties on id are broken by text hash, then by the other columns, so the result is deterministic across task
    retries. Only the keys of duplicate rows are joined back, which avoids shuffling the texts as long as
    there are few duplicates.
    """
    row_key = F.struct("doc_id", "text_hash")
    with interim_tables(docs.sparkSession, "simhash") as materializer:
        members = _with_group_representatives(
            docs, shingle_words, max_distance, PAGE_SIZE, materializer
        )
        key_counts = members.groupBy(
            row_key.alias("row"), (row_key == F.col("least")).alias("leads")
        ).count()
        duplicate_keys = materialize(
            key_counts.filter("NOT leads OR count > 1"), "contested-rows"
        )

    temp_col = unique_column_name(docs, "row")
    join_key = F.struct(doc_id(), F.xxhash64("text").alias("text_hash"))

    def filter_docs(keys: DataFrame, how: str) -> DataFrame:
        aliased_keys = keys.select(F.col("row").alias(temp_col))
        return docs.filter(F.col("doc_id").isNotNull()).join(
            aliased_keys, join_key == F.col(temp_col), how
        )

    unique_docs = filter_docs(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("leads")
    if tied_keys.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy(join_key).orderBy(F.to_json(F.struct("*")))
    )
    return unique_docs.union(
        filter_docs(tied_keys, "left_semi")
        .withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )
