"""Tests for the built-in forecast and external forecast requests, using hand-calculated cases."""

from datetime import date

import pytest

from shelfgap.operators import forecast
from shelfgap.operators.forecast_replay import replay_daily_forecasts
from shelfgap.operators.forecast_requests import forecast_horizon
from tests.shelves import ABSENT
from tests.support import day, create_df, load, collect_sorted_rows

DATE_SCHEMA = "tenant string, sales_dt date"
TARGET = 140

# Weekly sales histories (oldest first, ending a week before the target date) and their expected baselines.
HISTORIES = {
    "one point": ([5], None),
    "two points": ([5, 7], None),
    "oldest has no weight": ([100, 4, 6], 8.0),
    "flat": ([5] * 12, 5.0),
    "straight": (list(range(1, 13)), 13.0),
    "only twelve weeks count": ([900, 900, *range(1, 13)], 13.0),
    "never negative": ([9, 6, 1], 0.0),
    "general": ([3, 5, 4, 8, 6], 7.37),
    "missing weeks close up": ([3, ABSENT, 5, 4, ABSENT, ABSENT, 8, 6, ABSENT], 7.37),
    "a pause shortens the reach": ([900, 900, 100, 4, 6, *[ABSENT] * 9], 8.0),
    "null counts as zero": ([4, 6, None, 8], 10.17),
    "too large": ([0, 0, 9_000_000_000_000], None),
}


def weekly_sales(spark, histories):
    rows = [
        ("t", store, "item", day(TARGET - 1), load(0), 1, 1, 1) for store in histories
    ]
    for store, values in histories.items():
        dated_units = (
            (day(TARGET - 7 * weeks_ago), units)
            for weeks_ago, units in enumerate(reversed(values), 1)
        )
        rows += [
            ("t", store, "item", sales_dt, load(0), units, 1, 1)
            for sales_dt, units in dated_units
            if units is not ABSENT
        ]
    return create_df(spark, "pos_daily", rows)


@pytest.fixture
def sales(spark):
    return weekly_sales(
        spark,
        {name: values for name, (values, _) in HISTORIES.items()} | {"no history": []},
    )


@pytest.fixture
def pending(spark):
    return create_df(spark, DATE_SCHEMA, [("t", day(TARGET - 1))])


def test_loess_baseline_matches_hand_calculated_values(sales, pending):
    baselines_df = forecast.loess_baseline(sales, pending, horizon=1)
    assert dict(collect_sorted_rows(baselines_df, "store_hk", "baseline_qty")) == {
        name: qty for name, (_, qty) in HISTORIES.items()
    }


def test_precomputed_coefficients_match_weighted_linear_fit(sales, pending):
    histories_df = forecast.weekday_histories(sales, pending, horizon=1).filter(
        "n >= 3 AND store_hk != 'too large'"
    )
    weighted_fit_df = forecast.weighted_linear_fit(
        forecast.tricube_weights(forecast.same_weekday_history(histories_df))
    )
    expected = {
        store: coefficients
        for store, *coefficients in collect_sorted_rows(
            weighted_fit_df, "store_hk", "slope", "intercept"
        )
    }
    assert expected["general"] == pytest.approx([0.599143, 3.771810], abs=1e-6)
    for store, *coefficients in collect_sorted_rows(
        forecast.fit_trend_lines(histories_df), "store_hk", "slope", "intercept"
    ):
        assert coefficients == pytest.approx(expected[store], abs=1e-9)


def test_robust_trend_ignores_bulk_purchase_and_outage(spark):
    sales_df = weekly_sales(
        spark,
        {"bulk": [20] * 7 + [400] + [20] * 4, "outage": [20] * 8 + [0] + [20] * 3},
    )
    baselines = collect_sorted_rows(
        forecast.robust_loess_baseline(sales_df, day(TARGET - 1)), "baseline_qty"
    )
    assert [qty for (qty,) in baselines] == pytest.approx([20, 20])


def test_replay_ignores_later_restatements_and_late_arriving_rows(spark):
    versions = [(0, 0, 100), (7, 7, 4), (14, 14, 6), (14, 16, 50), (1, 30, 9)]
    pos_df = create_df(
        spark,
        "pos_daily",
        [
            ("t", "s", "i", day(day_offset), load(load_offset), qty, 0, 0)
            for day_offset, load_offset, qty in versions
        ],
    )
    load_log_df = create_df(
        spark,
        "load_log",
        [("t", day(14), load(load_offset), None) for load_offset in (14, 16, 31)],
    )
    replayed_rows = collect_sorted_rows(
        replay_daily_forecasts(pos_df, load_log_df),
        "sales_dt",
        "baseline_qty",
        "run_ts",
    )
    assert replayed_rows == [(day(15), None, load(31)), (day(21), 8.0, load(14))]


def test_source_selection_is_case_insensitive(spark):
    baseline_df = create_df(
        spark,
        "external_forecasts",
        [("t", "s", "i", day(0), load(0), "tag", 2, "model")],
    )
    baselines_by_source = {"loess": baseline_df.drop("model_id"), "drfe": baseline_df}
    assert collect_sorted_rows(
        forecast.select_baseline(baselines_by_source, "LoEsS"), "source", "model_id"
    ) == [("loess", None)]
    with pytest.raises(ValueError, match="unknown forecast source"):
        forecast.select_baseline(baselines_by_source, "crystal ball")


def test_forecast_request_is_capped_and_skipped_for_old_dates(spark):
    tenants_df = create_df(
        spark,
        "tenant string",
        [("fresh_client_uk",), ("restated_x",), ("idle",), ("unsold_",)],
    )
    pending_df = create_df(
        spark,
        DATE_SCHEMA,
        [
            (tenant, date(2020, 2, 28))
            for tenant in ("fresh_client_uk", "restated_x", "unsold_")
        ],
    )
    pos_df = create_df(
        spark,
        DATE_SCHEMA,
        [("fresh_client_uk", date(2020, 2, 28)), ("restated_x", date(2020, 2, 29))],
    )
    assert collect_sorted_rows(
        forecast_horizon(tenants_df, pending_df, pos_df, days=20)
    ) == [
        ("fresh_client_uk", "fresh", "client", "20200319", "14"),
        ("idle", "idle", None, "00010101", "0"),
        ("restated_x", "restated", "x", "00010101", "0"),
        ("unsold_", "unsold", "", "20200319", "14"),
    ]
