"""Tests for report and field-work operators against hand-calculated results."""

from datetime import date

from shelfgap.operators import calendars, forecast, hierarchy, sales_reports
from shelfgap.operators.forecast_requests import forecast_horizon
from tests.shelves import ABSENT, merge_facts, make_series_facts
from tests.support import day, create_df, collect_sorted_rows

DATE_SCHEMA = "tenant string, sales_dt date"


def test_ty_ly_sales_joins_each_week_to_same_week_last_year(spark):
    last_year_facts = [
        make_series_facts("both", [2], first=-364),
        make_series_facts("gone", [3, None], first=-364),
    ]
    facts = merge_facts(
        make_series_facts("both", [1] * 7, stock=[9] * 6 + [4]), *last_year_facts
    )
    stores_df = create_df(spark, "store_hub", [("both", 1), ("gone", 2)])
    items_df = create_df(spark, "item_hub", [("item", "07")])
    report_df = sales_reports.ty_ly_sales(
        create_df(spark, "pos_daily", facts["pos_daily"]), stores_df, items_df, day(7)
    )
    assert collect_sorted_rows(report_df) == [
        ("t", 20240106, 1, "07", 14, 7, 4, 4, 2, None),
        ("t", 20240106, 2, "07", None, None, None, 6, 3, None),
    ]
    measure_types = ["decimal(25,2)", "decimal(25,2)", "decimal(15,2)"]
    assert [dtype for _, dtype in report_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "string",
        *measure_types,
        *measure_types,
    ]


def test_sliding_52_weeks_excludes_current_week_for_any_first_weekday(spark):
    as_of_df = create_df(spark, "tenant string, as_of date", [("t", date(2024, 6, 28))])
    for first_weekday, last_week_start in (
        (5, date(2024, 6, 15)),
        (0, date(2024, 6, 17)),
    ):
        weeks = collect_sorted_rows(
            calendars.sliding_52_weeks(as_of_df, first_weekday=first_weekday),
            "week_seq",
            "week",
        )
        assert weeks[-1] == (52, last_week_start)


def test_calendar_last_year_mapping_starts_in_second_year(spark):
    calendar_df = calendars.calendar_dim(
        create_df(spark, DATE_SCHEMA, [("t", date(2020, 3, 1))])
    )
    assert calendar_df.count() == 365 + 366
    assert collect_sorted_rows(calendars.calendar_last_year(calendar_df))[0] == (
        date(2019, 12, 28),
    ) * 2 + (53, 1, date(2018, 12, 29))


def test_chain_rollup_counts_distinct_visits_at_each_ancestor(spark):
    chains_df = create_df(
        spark, "retail_chains", [(1, None, None), (2, 1, None), (3, 2, None)]
    )
    responses = [(1, 10, 3, 0), (2, 10, 3, 0), (3, 11, 2, 0), (4, 12, 1, 1)]
    rows = [
        (response_id, visit_id, 1, 5, chain_id, 1, None, deleted, 0)
        for response_id, visit_id, chain_id, deleted in responses
    ]
    visits_df = create_df(spark, "store_visits", rows)
    rollup_df = hierarchy.chain_visit_rollup(
        chains_df, hierarchy.chain_ancestors(chains_df, lambda df: df), visits_df
    )
    assert collect_sorted_rows(rollup_df) == [
        (1, 1, 0, 2, 1),
        (2, 1, 1, 2, 1),
        (3, 1, 2, 1, 1),
    ]


def test_forecast_grid_lists_horizon_dates_missing_a_forecast(spark):
    facts = merge_facts(
        make_series_facts("seen", [1] + [ABSENT] * 5),
        make_series_facts("not seen", [1], first=-1),
    )
    pos_df, forecasts_df = (
        create_df(spark, table, facts[table])
        for table in ("pos_daily", "external_forecasts")
    )
    grid_df = forecast.forecast_grid(
        pos_df, create_df(spark, DATE_SCHEMA, [("t", day(0))]), forecasts_df
    )
    assert collect_sorted_rows(grid_df, "store_hk", "target_dt") == [
        ("seen", day(6)),
        ("seen", day(7)),
    ]


def test_forecast_request_is_noop_when_batch_only_restates_old_dates(spark):
    pending_df = create_df(
        spark,
        DATE_SCHEMA,
        [("new", date(2020, 2, 28)), ("restated", date(2020, 2, 27))],
    )
    pos_df = create_df(
        spark,
        DATE_SCHEMA,
        [(tenant, date(2020, 2, 28)) for tenant in ("new", "restated")],
    )
    requests_df = forecast_horizon(
        pending_df.select("tenant"), pending_df, pos_df
    ).select("tenant", "last_day", "num_days")
    assert collect_sorted_rows(requests_df) == [
        ("new", "20200306", "7"),
        ("restated", "00010101", "0"),
    ]
