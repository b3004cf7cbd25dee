"""Tests for lost sales, availability and cleanup rules against hand-calculated results."""

from shelfgap.operators import availability, inventory, lost_sales
from shelfgap.vocabulary import (
    SERIES_DAY_KEY,
    PHANTOM_MESSAGE,
    SLOW_MESSAGE,
    VOID_MESSAGE,
)
from tests.shelves import ABSENT, make_series_facts, valued
from tests.support import day, create_df, collect_sorted_rows

ALERT_KIND_BY_MESSAGE = {
    PHANTOM_MESSAGE: "phantom",
    VOID_MESSAGE: "void",
    SLOW_MESSAGE: "slow",
}
OUTAGES = [
    make_series_facts("empty", [0] * 5),
    make_series_facts("low baseline", [0] * 5, baseline=1),
    make_series_facts("no stock once", [0] * 5, stock=[4, 4, 0, 4, 4]),
    make_series_facts("absent day", [0, 0, ABSENT, 0, 0]),
    make_series_facts("no baseline today", [0, 0], baseline=[2, ABSENT]),
    make_series_facts("negative price", [0, 0], price=[3, -3]),
]


def test_lost_sales_value(spark):
    daily_df = valued(
        spark,
        make_series_facts("a", [2, 5, 7, -1, None], baseline=5, price=2.5),
        make_series_facts(
            "b",
            [0] * 5,
            baseline=[5, 5, 0.02, 0.02, 9e12],
            price=[None, ABSENT, 1.25, -1.25, 9],
        ),
    )
    amounts = [
        amount
        for *_, amount in collect_sorted_rows(lost_sales.lost_sales_value(daily_df))
    ]
    assert amounts == [7.5, 0, 0, 15, 0] + [0, 0.03, -0.03, None]


def test_osa_alerts_use_first_matching_rule(spark):
    alerts_df = availability.osa_alerts(
        availability.with_availability(valued(spark, *OUTAGES))
    )
    alerts_by_store = {}
    for store, _, message, amount in collect_sorted_rows(
        alerts_df, "store_hk", "sales_dt", "alert_message", "lost_sales_amt"
    ):
        alerts_by_store.setdefault(store, []).append(
            f"{ALERT_KIND_BY_MESSAGE[message]} {amount:g}"
        )
    assert alerts_by_store == {
        "empty": ["slow 6", "void 6", "void 6", "void 6", "phantom 6"],
        "low baseline": ["slow 3", "slow 6", "slow 6", "slow 6", "phantom 3"],
        "no stock once": ["slow 6", "void 6", "void 6", "void 6", "void 6"],
        "absent day": ["slow 6", "void 6", "slow 6", "void 6"],
        "no baseline today": ["slow 6", "slow 6"],
        "negative price": ["slow 6"],
    }


def test_single_pass_matches_separate_rules_merged_by_priority(spark):
    daily_df = valued(spark, *OUTAGES)
    dates_df = create_df(
        spark,
        "tenant string, sales_dt date",
        [("t", day(offset)) for offset in range(5)],
    )
    merged_df = availability.prioritize_alerts(
        availability.phantom_inventory(daily_df),
        availability.availability_voids(daily_df),
        availability.slow_sales(daily_df, dates_df),
    )
    columns = [*SERIES_DAY_KEY, "alert_message", "lost_sales_amt"]
    single_pass_rows = collect_sorted_rows(
        availability.osa_alerts(availability.with_availability(daily_df)), *columns
    )
    keys_without_sales_row = [
        row[1:4:2]
        for row in collect_sorted_rows(merged_df, *columns)
        if row not in single_pass_rows
    ]
    assert keys_without_sales_row == [("absent day", day(2))]


def test_cleanup_alert_values(spark):
    daily_df = valued(
        spark,
        make_series_facts("steady", [1] * 23, baseline=2, stock=28, price=2.5),
        make_series_facts(
            "sparse", [100, 4, *[ABSENT] * 20, 0], baseline=ABSENT, stock=7, price=None
        ),
        make_series_facts("barcode as stock", [0.01] * 23, baseline=None, stock=9e12),
        make_series_facts("no demand", [0] * 23, baseline=0),
    )
    alerts_df = inventory.inventory_cleanup_alerts(
        inventory.with_weekly_demand(daily_df)
    ).filter(f"sales_dt = '{day(22)}'")
    assert collect_sorted_rows(
        alerts_df, "store_hk", "weeks_cover", "lost_sales_amt"
    ) == [
        ("barcode as stock", None, None),
        ("sparse", 0.5, None),
        ("steady", 2.0, 63.0),
    ]
