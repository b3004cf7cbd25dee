"""Tests for order statistics, peer groups and peer-based alerts."""

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shelfgap.operators import availability, peer_alerts, peer_groups, ranking
from tests.shelves import make_series_facts, valued
from tests.support import day, create_df, collect_sorted_rows

SERIES_SCHEMA = "tenant string, store_hk string, item_hk string"
PEER_GROUP_SCHEMA = (
    f"{SERIES_SCHEMA}, tier string, store_nbr bigint, item_nbr string, days_in_tier int"
)


def skewed_values() -> dict[str, list[int]]:
    rng = random.Random(1)
    return {
        "hot": [rng.randrange(500) for _ in range(3000)],
        "lone": [7],
        "ties": [2] * 5,
        "hundred": [*range(100)],
    }


def test_percentiles_match_nearest_rank_values(spark):
    groups = skewed_values()
    df = create_df(
        spark,
        "name string, qty int",
        [(name, qty) for name, values in groups.items() for qty in values],
    )
    # Use decimals: in floating point, 0.07 * 100 is slightly above 7 and would select the next rank.
    quantiles = [Decimal(quantile) for quantile in ("0", "0.07", "0.6", "1")]
    quantile_cols = {f"p{i}": F.lit(quantile) for i, quantile in enumerate(quantiles)}
    assert collect_sorted_rows(
        ranking.percentiles(
            ranking.histogram(df, ["name"], "qty"), ["name"], quantile_cols
        )
    ) == sorted(
        (
            name,
            len(values),
            *(
                sorted(values)[max(math.ceil(quantile * len(values)), 1) - 1]
                for quantile in quantiles
            ),
        )
        for name, values in groups.items()
    )


def test_top_n_rows_and_group_counts_are_correct_with_salting(spark):
    groups = skewed_values()
    rows = [
        (name, row_id, qty)
        for name, values in groups.items()
        for row_id, qty in enumerate(values)
    ]
    top_df = ranking.top_with_count(
        create_df(spark, "name string, id int, qty int", rows),
        ["name"],
        [F.desc("qty")],
        3,
        "id",
    )
    assert collect_sorted_rows(top_df, "name", "place", "qty", "group_size") == sorted(
        (name, rank, qty, len(values))
        for name, values in groups.items()
        for rank, qty in enumerate(sorted(values, reverse=True)[:3], 1)
    )


def test_tier_lower_bounds_are_exclusive(spark):
    rows = [
        ("t", "s", item, qty / scale)
        for item, scale in (("fast", 1), ("slow", 4))
        for qty in range(1, 11)
    ]
    tiers_df = peer_groups.velocity_tiers(
        create_df(spark, f"{SERIES_SCHEMA}, qty decimal(15,2)", rows)
    ).filter("tier != 'slow'")
    assert collect_sorted_rows(tiers_df, "qty", "tier") == [
        (7, "middle"),
        (8, "middle"),
        (9, "top"),
        (10, "top"),
    ]


def test_membership_minimum_applies_per_tier_not_per_store(spark):
    days_in_tier = {"steady": [10, 20, 30, 40, 50], "erratic": [5, 10, 20, 30, 80]}
    rows = [
        ("t", f"s{days}", item, "top", 3, 5, 9)
        for item in days_in_tier
        for days in days_in_tier[item]
        for _ in range(days)
    ]
    tiers_df = create_df(
        spark,
        f"{SERIES_SCHEMA}, tier string, min_qty int, mid_threshold int, top_threshold int",
        rows,
    )
    members = collect_sorted_rows(
        peer_groups.tier_membership(tiers_df),
        "item_hk",
        "days_in_tier",
        "membership_threshold",
    )
    assert members == [("steady", 40, 40), ("steady", 50, 40)]


def test_outliers_are_at_or_below_lower_iqr_fence(spark):
    tier_by_baseline = {
        2: "top",
        10: "top",
        11: "top",
        12: "top",
        13: "top",
        5: "middle",
    }
    shelf_days_df = valued(
        spark,
        *(
            make_series_facts(f"s{qty}", [1], baseline=qty, price=2)
            for qty in tier_by_baseline
        ),
    )
    groups_df = create_df(
        spark,
        PEER_GROUP_SCHEMA,
        [
            ("t", f"s{qty}", "item", tier, qty, "1", 40)
            for qty, tier in tier_by_baseline.items()
        ],
    )
    outliers_df = peer_alerts.iqr_low_outliers(
        peer_alerts.peer_baselines(shelf_days_df, groups_df)
    )
    assert collect_sorted_rows(
        outliers_df, "store_hk", "peers", "q1", "q2", "q3", "fence", "lost_sales_amt"
    ) == [
        ("s2", 5, 10, 11, 12, 8, 18),
        ("s5", 1, 5, 5, 5, 5, 0),
    ]


def test_alert_is_invalid_only_if_peer_sales_also_dropped(spark):
    # All stores have low sales on day 0, which also explains the day 1 alerts. On day 3, only store a does.
    sales_by_store = {
        "a": [4, 10, 10, 4],
        "b": [4, 10, 10, 10],
        "c": [5, 10, 10, 300],
        "no group": [4, 10, 10, 10],
    }
    series_facts = [
        *(
            make_series_facts(store, units, baseline=10)
            for store, units in sales_by_store.items()
        ),
        make_series_facts("alone", [0], tenant="u"),
    ]
    shelf_days_df = availability.with_availability(valued(spark, *series_facts))
    groups_df = create_df(
        spark,
        PEER_GROUP_SCHEMA,
        [("t", store, "item", "top", 1, "1", 40) for store in "abc"],
    )
    validated_df = peer_alerts.validate_alerts_against_peers(
        shelf_days_df, shelf_days_df, groups_df
    ).filter("store_hk NOT IN ('b', 'c')")
    assert collect_sorted_rows(
        validated_df, "store_hk", "sales_dt", "tier", "peers", "verdict"
    ) == [
        ("a", day(0), "top", 2, "invalid"),
        ("a", day(1), "top", 2, "invalid"),
        ("a", day(3), "top", 2, "valid"),
        ("alone", day(0), "all", 0, "unjudged"),
        ("no group", day(0), "top", 3, "invalid"),
        ("no group", day(1), "top", 3, "invalid"),
    ]
    ungrouped_df = peer_alerts.validate_alerts_against_peers(
        shelf_days_df, shelf_days_df, groups_df.limit(0)
    ).filter("store_hk = 'a'")
    assert collect_sorted_rows(ungrouped_df, "tier", "peers", "verdict") == [
        ("all", 3, "invalid")
    ] * 2 + [("all", 3, "valid")]
