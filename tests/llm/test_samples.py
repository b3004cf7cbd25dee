"""Training samples respect size limits, are independent of partitioning, and include rare labels."""

from collections import Counter

from shelfgap.llm import language_id
from shelfgap.llm.corpus import balanced_sample, training_sample
from tests.llm.support import documents, generate_text


def create_numbered_df(
    spark, n_rows: int, label_expr: str, text_expr: str = "id", partitions: int = 2
):
    return spark.range(n_rows, numPartitions=partitions).selectExpr(
        f"string({text_expr}) AS text", f"{label_expr} AS label"
    )


def collect_texts_in_draw_order(sample) -> list[str]:
    return [row.text for row in sample.sort("draw").collect()]


def test_keeps_all_rare_label_rows_and_balances_remaining_labels(spark):
    labelled_df = create_numbered_df(
        spark,
        100_000,
        "CASE WHEN id < 5 THEN 'rare' WHEN id < 900 THEN 'minor' ELSE 'major' END",
    )
    label_counts = Counter(
        row.label for row in balanced_sample(labelled_df, 205, 1 << 20).collect()
    )
    assert (
        label_counts.total() == 205
        and label_counts["rare"] == 5
        and 70 < label_counts["minor"] < 130
    )
    assert {
        row.label
        for row in balanced_sample(labelled_df, 205, 1 << 20, max_labels=2).collect()
    } == {"major", "minor"}


def test_single_label_matches_unstratified_sample_with_mostly_duplicate_or_null_rows(
    spark,
):
    text_expr = "CASE WHEN id % 100 = 0 THEN id WHEN id % 2 = 0 THEN 7 END"
    expected = collect_texts_in_draw_order(
        training_sample(create_numbered_df(spark, 20_000, "0", text_expr), 50, 120)
    )
    assert (
        collect_texts_in_draw_order(
            balanced_sample(
                create_numbered_df(spark, 20_000, "0", text_expr, partitions=5), 50, 120
            )
        )
        == expected
    )
    assert 115 < len("".join(expected)) <= 120


def test_retains_rare_language_when_corpus_is_much_larger_than_sample(spark):
    majority_rows = [
        (doc_id, generate_text(doc_id, 40), "en", "big") for doc_id in range(3000)
    ]
    docs = documents(
        spark,
        [
            *majority_rows,
            *(
                (-seed, generate_text(seed, 80, "fr"), "fr", "small")
                for seed in (1, 2, 3)
            ),
        ],
    )
    filtered_df = language_id.filter_by_language(
        docs, language_id.train_profiles(docs, max_rows=20)
    )
    assert dict(filtered_df.groupBy("lang").count().collect()) == {"en": 3000, "fr": 3}
