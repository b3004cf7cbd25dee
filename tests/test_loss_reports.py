"""Tests for gap, restatement, outage and loss reports, checking hand-calculated values and exact column types."""

import pytest
from pyspark.sql import DataFrame

from shelfgap.cli import discover_queries
from tests.shelves import ABSENT, merge_facts, make_series_facts
from tests.support import day, append_inputs, load, collect_sorted_rows

AMOUNT, TOTAL = "decimal(15,2)", "decimal(25,2)"


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that adds a ten-day load log to the inputs and drops the constant tenant and item columns."""

    def run_query(query_name: str, tables: dict[str, list]) -> DataFrame:
        append_inputs(
            spark,
            tmp_path,
            load_log=[("t", day(n), load(n), None) for n in range(10)],
            **tables
        )
        return discover_queries()[query_name](spark, str(tmp_path)).drop(
            "tenant", "item_hk"
        )

    return run_query


def get_column_types(df: DataFrame) -> list[str]:
    return [dtype for _, dtype in df.dtypes]


def restated(store: str, *quantities) -> dict[str, list]:
    """Build day 0 facts for one series, with its sales restated on each following day."""
    restatements = (
        make_series_facts(store, [qty], ABSENT, ABSENT, late=days_late)
        for days_late, qty in enumerate(quantities[1:], 1)
    )
    return merge_facts(make_series_facts(store, [quantities[0]]), *restatements)


def test_amount_is_stale_only_if_restated_after_valuation_and_not_reverted(report):
    late_price_facts = [
        make_series_facts("priced late", [0], price=ABSENT),
        make_series_facts("priced late", [1], baseline=ABSENT, late=3),
    ]
    impact_df = report(
        "restatement_impact",
        merge_facts(
            restated("stale", 0, 1), restated("undone", 0, 1, 0), *late_price_facts
        ),
    )
    assert collect_sorted_rows(impact_df) == [("stale", day(0), load(0), 6, 3)]
    assert get_column_types(impact_df) == [
        "string",
        "date",
        "timestamp",
        AMOUNT,
        AMOUNT,
    ]


def test_unpriced_lost_sales_forward_fills_prices_and_never_backfills(report):
    known_price_facts = make_series_facts(
        "known", [2, 0, 0.5, 3], price=[0.05, ABSENT, None, ABSENT]
    )
    unpriced_df = report(
        "unpriced_lost_sales",
        merge_facts(
            known_price_facts, make_series_facts("new", [1, 2], price=[ABSENT, 3])
        ),
    )
    assert collect_sorted_rows(unpriced_df) == [
        ("known", day(1), 2, day(0), 0.05, 0.10),
        ("known", day(2), 1.5, day(0), 0.05, 0.08),
        ("new", day(0), 1, None, None, None),
    ]
    assert get_column_types(unpriced_df) == [
        "string",
        "date",
        "decimal(16,2)",
        "date",
        AMOUNT,
        AMOUNT,
    ]


def test_rollup_counts_distinct_stores_and_limits_availability_to_expected_sales(
    report,
):
    rollup_df = report(
        "lost_sales_rollup",
        merge_facts(
            make_series_facts("a", [0, 2], first=6),
            make_series_facts("b", [0], baseline=0.5, first=6),
        ),
    )
    total_rows = [(None, 2, 7.5, 2, 1, 0.5)]
    weekly_rows = [(day(0), 2, 7.5, 1, 1, 0), (day(7), 1, 0, 1, 0, 1)]
    expected_by_level = {
        "item": total_rows,
        "item_week": weekly_rows,
        "tenant": total_rows,
        "week": weekly_rows,
    }
    assert collect_sorted_rows(rollup_df) == [
        (level, *row) for level, rows in expected_by_level.items() for row in rows
    ]
    assert get_column_types(rollup_df) == [
        "string",
        "date",
        "bigint",
        TOTAL,
        "bigint",
        "bigint",
        "double",
    ]
