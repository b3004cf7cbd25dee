"""Tests that compare approximate quantile reports with exact counts and ranks."""

import math
from bisect import bisect_left, bisect_right

import pytest

from shelfgap.queries import common_sql, peers, peers_sql
from tests.support import run_sql


def pair_with_sql_rows(df, sql, input_dir, *key_cols):
    """Pair each row of ``df`` with the ``sql`` result row that has the same key."""
    estimated, exact = (
        {tuple(row[name] for name in key_cols): row for row in table.to_pylist()}
        for table in (df.toArrow(), run_sql(sql, input_dir))
    )
    assert exact and estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def assert_near_rank(estimate, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 1 + len(sorted_values) / 1000
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= math.ceil(quantile * len(sorted_values))
        <= max_rank + tolerance
    )


def test_velocity_thresholds(spark, full_dir):
    sql = f"SELECT tenant, item_hk, list(qty ORDER BY qty) AS sorted FROM ({peers_sql.GROUPING_INPUT}) GROUP BY ALL"
    for row, exact in pair_with_sql_rows(
        peers.approx_velocity_thresholds(spark, full_dir),
        sql,
        full_dir,
        "tenant",
        "item_hk",
    ):
        assert row["n"] == len(exact["sorted"])
        assert_near_rank(row["mid_threshold"], exact["sorted"], 0.6)
        assert_near_rank(row["top_threshold"], exact["sorted"], 0.8)


def test_baseline_quartiles(spark, full_dir):
    sql = f"""SELECT tenant, item_hk, sales_dt, list(baseline_qty ORDER BY baseline_qty) AS sorted
              FROM {common_sql.FORECASTS} WHERE baseline_qty IS NOT NULL GROUP BY ALL"""
    quartiles_df = peers.approx_baseline_quartiles(spark, full_dir)
    for row, exact in pair_with_sql_rows(
        quartiles_df, sql, full_dir, "tenant", "item_hk", "sales_dt"
    ):
        assert (row["n"], row["fence"]) == (
            len(exact["sorted"]),
            2 * row["q1"] - row["q3"],
        )
        for name, quantile in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert_near_rank(row[name], exact["sorted"], quantile)
