"""Tests that fact rows which cannot affect a result are filtered out before the shuffle."""

import pytest

from shelfgap.cli import discover_queries
from shelfgap.operators import lost_sales
from shelfgap.operators.versions import align_current
from shelfgap.vocabulary import EXTERNAL
from tests.support import day, append_inputs, load, collect_sorted_rows


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the latest tables passed to ``align_current`` for the shelf-day shuffle, keyed by name."""
    captured_tables = {}

    def spy_align_current(tables, **options):
        captured_tables.update(tables)
        return align_current(tables, **options)

    monkeypatch.setattr(lost_sales, "align_current", spy_align_current)
    return captured_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given facts, with a load log entry for every sales row."""

    def run_query(query_name: str, pos, prices, forecasts):
        load_log = [
            (tenant, sales_dt, load_ts, None)
            for tenant, _, _, sales_dt, load_ts, *_ in pos
        ]
        append_inputs(
            spark,
            tmp_path,
            pos_daily=pos,
            unit_prices=prices,
            external_forecasts=forecasts,
            load_log=load_log,
        )
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def facts(day_offsets, *values, tenant="t", store="s", late=0) -> list[tuple]:
    """Build one row with ``values`` for each of ``day_offsets``, loaded ``late`` days after it was due."""
    return [
        (tenant, store, "i", day(offset), load(offset + late), *values)
        for offset in day_offsets
    ]


def test_lost_sales_prunes_tenants_and_dates_without_forecasts_before_shuffle(
    run, shuffled
):
    pos = facts(range(5), 1, 2, 9) + facts(range(5), 1, 2, 9, tenant="unforecast")
    prices = facts(range(5), 2) + facts(range(5), 2, tenant="unforecast")
    forecasts = facts([1], EXTERNAL, 4, None) + facts([3], EXTERNAL, None, None)
    lost_sales_df = run("lost_sales_value", pos, prices, forecasts)
    assert collect_sorted_rows(
        lost_sales_df, "tenant", "sales_dt", "lost_sales_amt"
    ) == [("t", day(1), 6), ("t", day(3), 0)]
    for name in ("has_sales", "has_price"):
        assert collect_sorted_rows(shuffled[name], "tenant", "sales_dt") == [
            ("t", day(1)),
            ("t", day(3)),
        ]


def test_lost_sales_is_empty_without_forecasts(run):
    assert (
        collect_sorted_rows(
            run("lost_sales_value", facts([0], 1, 2, 9), facts([0], 2), [])
        )
        == []
    )


def restated_outages() -> tuple[list, list, list]:
    """Build five days of sales, prices and forecasts for stores whose third day of sales is restated."""
    no_sales = (0, 0, 9)
    with_sales = (3, 6, 9)
    out_of_stock = (0, 0, 0)
    third_day_versions = {
        "restated": (with_sales, no_sales),
        "recovered": (no_sales, with_sales),
        "sold out": (no_sales, out_of_stock),
    }
    pos, prices, forecasts = [], [], []
    for store, (original, restated) in third_day_versions.items():
        pos += facts([0, 1, 3, 4], *no_sales, store=store)
        pos += facts([2], *original, store=store) + facts(
            [2], *restated, store=store, late=7
        )
        prices += facts(range(5), 2, store=store)
        forecasts += facts(range(5), EXTERNAL, 4, None, store=store)
    return pos, prices, forecasts


def test_unpriced_lost_sales_keeps_price_history_and_prunes_sales_without_forecasts(
    run, shuffled
):
    pos = facts([0, 400], 1, 2, 9) + facts([400], 1, 2, 9, tenant="unforecast")
    prices = facts([0], 2) + facts([400], 5, tenant="unforecast")
    unpriced_df = run(
        "unpriced_lost_sales", pos, prices, facts([400], EXTERNAL, 4, None)
    )
    assert collect_sorted_rows(
        unpriced_df, "sales_dt", "price_dt", "lost_sales_amt"
    ) == [(day(400), day(0), 6)]
    assert collect_sorted_rows(shuffled["has_sales"], "tenant", "sales_dt") == [
        ("t", day(400))
    ]
    assert collect_sorted_rows(shuffled["has_price"], "tenant", "sales_dt") == [
        ("t", day(0))
    ]


def test_sales_with_null_tenant_or_date_still_match_forecasts(run):
    keys = [(None, "s", "i", day(0), load(0)), ("t", "s", "i", None, load(0))]
    pos = [(*key, 1, 2, 9) for key in keys]
    forecasts = [(*key, EXTERNAL, 4, None) for key in keys]
    unpriced_df = run("unpriced_lost_sales", pos, [], forecasts)
    assert collect_sorted_rows(unpriced_df, "tenant", "sales_dt", "lost_qty") == [
        (None, day(0), 3),
        ("t", None, 3),
    ]
