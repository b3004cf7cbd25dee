"""Tests that large tables shuffle on a numeric surrogate key (the series code) without changing the results."""

import re
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfgap.cli import discover_queries
from shelfgap.mart.tables import LOST_SALES, Mart
from shelfgap.operators.versions import align_current
from shelfgap.plans.duties import Stage
from shelfgap.plans.runs import run_stages
from shelfgap.sources import partitioning
from shelfgap.vocabulary import EXTERNAL, SERIES_CODE
from tests.support import day, append_inputs, load, collect_sorted_rows

DAYS = 30


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write a month of inputs with outages, missing prices, a restated day and series present in only one table."""
    keys = [
        (*series, offset)
        for series in product("tu", ("s0", "s1", "s2"), ("i0", "i1"))
        for offset in range(DAYS)
    ]
    pos = [
        (*series, day(offset), load(offset), 0 if offset % 15 < 7 else i % 5, 2, i % 11)
        for i, (*series, offset) in enumerate(keys)
    ]
    prices = [
        (*series, day(offset), load(offset), 1 + i % 7)
        for i, (*series, offset) in enumerate(keys)
        if i % 13
    ]
    forecasts = [
        (*series, day(offset), load(offset), EXTERNAL, 2 + i % 3, None)
        for i, (*series, offset) in enumerate(keys)
    ]
    return append_inputs(
        spark,
        tmp_path_factory.mktemp("month"),
        pos_daily=[*pos, *pos[:9], ("t", "s1", "i0", day(3), load(9), 4, 8, None)],
        unit_prices=[*prices, ("t", "priced", "i0", day(0), load(0), 9)],
        external_forecasts=[
            *forecasts,
            ("t", "forecast", "i0", day(0), load(0), EXTERNAL, 9, None),
        ],
        load_log=[
            (tenant, day(offset), load(offset), None)
            for tenant in "tu"
            for offset in range(DAYS)
        ],
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a function that enables series key encoding regardless of table size."""
    return lambda: monkeypatch.setattr(
        partitioning, "_FEWEST_BYTES_TO_CODE", 0, raising=False
    )


@pytest.fixture
def shuffled_by(spark, inputs, as_if_large, capsys, monkeypatch):
    """Return a function that runs a query with encoded keys, checks its result and lists each shuffle's columns."""

    def with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain("formatted")
            write(writer, *args, **kwargs)

        return explain_and_write

    def get_shuffle_columns(
        query_name: str, input_dir: str = inputs.folder
    ) -> list[str]:
        query = discover_queries()[query_name]
        unencoded_df = query(spark, input_dir)
        as_if_large()
        for method in ("save", "parquet"):
            monkeypatch.setattr(
                DataFrameWriter, method, with_explain(getattr(DataFrameWriter, method))
            )
        encoded_df = query(spark, input_dir)
        encoded_df.explain("formatted")
        assert SERIES_CODE not in encoded_df.columns
        assert (
            encoded_df.dtypes == unencoded_df.dtypes
            and collect_sorted_rows(encoded_df)
            == collect_sorted_rows(unencoded_df)
            != []
        )
        return re.findall(r"\) Exchange\nInput \[\d+]: (.*)", capsys.readouterr().out)

    return get_shuffle_columns


def assert_fact_shuffles_omit_series_key(shuffles: list[str]) -> None:
    (fact_columns,) = (columns for columns in shuffles if "has_sales_ts" in columns)
    assert not re.search("tenant|store_hk|item_hk", fact_columns)


def assert_daily_shuffles_omit_series_key(shuffles: list[str]) -> None:
    assert_fact_shuffles_omit_series_key(shuffles)
    assert not [
        columns
        for columns in shuffles
        if "store_hk#" in columns and re.search(r"(dt|day)#", columns)
    ]


def test_short_hash_collisions_do_not_merge_series(inputs, as_if_large, monkeypatch):
    as_if_large()
    short_hash, long_hash = partitioning._hashes(0)
    monkeypatch.setattr(partitioning, "_hashes", lambda _: (short_hash % 12, long_hash))
    tables = {"sold": inputs.pos, "priced": inputs.prices, "forecast": inputs.forecasts}
    encoded_df = align_current(
        tables, codes=partitioning.build_series_codes(*tables.values())
    )
    assert {code < 0 for (code,) in collect_sorted_rows(encoded_df, SERIES_CODE)} == {
        True,
        False,
    }
    assert collect_sorted_rows(encoded_df.drop(SERIES_CODE)) == collect_sorted_rows(
        align_current(tables)
    )


def test_keys_with_nulls_round_trip_or_disable_encoding(spark, tmp_path, as_if_large):
    as_if_large()
    prices_df = append_inputs(
        spark, tmp_path, unit_prices=[("t", None, "x", day(0), load(0), 1)]
    ).prices
    encoded_df = align_current(
        {"priced": prices_df}, codes=partitioning.build_series_codes(prices_df)
    )
    assert SERIES_CODE in encoded_df.columns and collect_sorted_rows(
        encoded_df, "store_hk", "item_hk"
    ) == [(None, "x")]
    # Spark's hash functions skip nulls, so this series key collides with the first.
    prices_df = append_inputs(
        spark, tmp_path, unit_prices=[("t", "x", None, day(0), load(0), 2)]
    ).prices
    assert partitioning.build_series_codes(prices_df) is None


def test_lost_sales_fact_shuffle_omits_series_key(shuffled_by):
    assert_fact_shuffles_omit_series_key(shuffled_by("lost_sales_value"))


def test_lost_sales_fact_shuffle_has_single_measure_right_after_series_code(
    shuffled_by,
):
    (fact_columns,) = (
        columns
        for columns in shuffled_by("lost_sales_value")
        if "has_sales_ts" in columns
    )
    *time_columns, code_column, _ = re.findall(r"(\w+)#", fact_columns)
    assert code_column == SERIES_CODE and all(
        name.endswith(("_dt", "_ts")) for name in time_columns
    )


def test_existing_lost_sales_are_matched_by_series_code(spark, tmp_path, as_if_large):
    as_if_large()
    mart = Mart.open(spark, str(tmp_path / "mart"))
    for run_index, stores in enumerate((["early"], ["early", "late"])):
        keys = [("t", store, "i", day(0), load(run_index)) for store in stores]
        inputs = append_inputs(
            spark,
            tmp_path / "inputs",
            pos_daily=[(*key, run_index, 2, 5) for key in keys],
            unit_prices=[(*key, 2) for key in keys],
            external_forecasts=[(*key, EXTERNAL, 3, None) for key in keys],
            load_log=[("t", day(0), load(run_index), None)],
        )
        run_stages(inputs, mart, EXTERNAL, Stage.LOST_SALES)
    assert collect_sorted_rows(
        mart.table(LOST_SALES).read(), "store_hk", "lost_sales_amt"
    ) == [("early", 6), ("late", 4)]


def test_weekly_avg_units_daily_shuffles_omit_series_key(shuffled_by):
    assert_daily_shuffles_omit_series_key(shuffled_by("weekly_avg_units"))


def test_lost_sales_rollup_aggregates_weeks_without_extra_shuffle(shuffled_by):
    shuffles = shuffled_by("lost_sales_rollup")
    assert_daily_shuffles_omit_series_key(shuffles)
    assert (
        sum("store_hk#" in columns and "sum#" in columns for columns in shuffles) == 1
    )


def test_forecast_accuracy_daily_shuffles_omit_series_key(shuffled_by):
    assert_daily_shuffles_omit_series_key(shuffled_by("forecast_accuracy"))


def test_unpriced_lost_sales_daily_shuffles_omit_series_key(shuffled_by):
    assert_daily_shuffles_omit_series_key(shuffled_by("unpriced_lost_sales"))
