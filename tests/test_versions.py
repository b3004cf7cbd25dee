"""Tests for record versioning and pending date detection."""

from shelfgap.operators import incremental, versions
from shelfgap.operators.joins import skew_safe_join
from tests.support import day, create_df, load, collect_sorted_rows

VERSION_SCHEMA = "id string, load_ts timestamp, value int"


def test_current_rows_returns_latest_version_even_if_value_is_null(spark):
    df = create_df(
        spark,
        VERSION_SCHEMA,
        [("a", load(1), None), ("a", load(0), 1), ("b", load(0), 2), ("b", load(0), 2)],
    )
    assert collect_sorted_rows(
        versions.current_rows(df, key=["id"]), "id", "value"
    ) == [("a", None), ("b", 2)]


def test_align_current_distinguishes_missing_row_from_null_value(spark):
    left_df = create_df(
        spark, VERSION_SCHEMA, [("both", load(0), 1), ("both", load(1), None)]
    )
    right_df = create_df(
        spark,
        "id string, load_ts timestamp, other int",
        [("both", load(9), 5), ("right", load(0), 6)],
    )
    aligned_df = versions.align_current(
        {"in_left": left_df, "in_right": right_df}, ["id"]
    )
    assert collect_sorted_rows(aligned_df) == [
        ("both", True, None, True, 5),
        ("right", False, None, True, 6),
    ]


def test_change_detection_compares_against_latest_version_only(spark):
    stored_rows = [
        ("back", load(0), 1),
        ("back", load(1), 2),
        ("same", load(0), 1),
        ("null", load(0), None),
    ]
    incoming_rows = [("back", 1), ("same", 1), ("null", None), ("new and null", None)]
    changed_df = versions.changed_rows_only(
        create_df(spark, "id string, value int", incoming_rows),
        create_df(spark, VERSION_SCHEMA, stored_rows),
        ["id"],
    )
    assert collect_sorted_rows(changed_df) == [("back", 1), ("new and null", None)]


def test_only_loads_strictly_after_tenant_watermark_are_pending(spark):
    loads = [("t", 5, 5), ("t", 6, 6), ("t", 0, 7), ("t", 0, 0), ("unmarked", 1, 1)]
    load_log_df = create_df(
        spark,
        "load_log",
        [
            (tenant, day(day_offset), load(load_offset), None)
            for tenant, day_offset, load_offset in loads
        ],
    )
    watermarks_df = create_df(
        spark, "tenant string, watermark timestamp", [("t", load(5))]
    )
    assert collect_sorted_rows(
        incremental.pending_sales_dates(load_log_df, watermarks_df)
    ) == [
        ("t", day(0), load(7)),
        ("t", day(6), load(6)),
        ("unmarked", day(1), load(1)),
    ]


def test_skew_safe_join_matches_standard_join_for_mixed_key_types(spark):
    int_df = create_df(spark, "id int", [(1,), (2,)])
    bigint_df = create_df(spark, "id bigint", [(2,), (2**40,)])
    assert collect_sorted_rows(skew_safe_join(int_df, bigint_df, ["id"])) == [(2,)]
