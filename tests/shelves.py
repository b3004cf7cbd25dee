"""Helpers for building small synthetic store-item series from one list of daily values per measure."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.operators.lost_sales import shelf_days, with_lost_sales
from tests.support import day, create_df, load

ABSENT = object()


def make_series_facts(
    store: str,
    units_sold: list,
    baseline=2,
    price=3,
    stock=4,
    tenant="t",
    first=0,
    late=0,
) -> dict[str, list]:
    """Build fact rows for one series from day ``first``. Measures are lists or scalars; ``ABSENT`` omits the row."""
    rows = {"pos_daily": [], "unit_prices": [], "external_forecasts": []}
    for index, units in enumerate(units_sold):
        forecast, unit_price, on_hand = (
            v[index] if isinstance(v, list) else v for v in (baseline, price, stock)
        )
        version_key = (
            tenant,
            store,
            "item",
            day(first + index),
            load(first + index + late),
        )
        if units is not ABSENT:
            rows["pos_daily"].append(
                (*version_key, units, None if units is None else 2 * units, on_hand)
            )
        if unit_price is not ABSENT:
            rows["unit_prices"].append((*version_key, unit_price))
        if forecast is not ABSENT:
            rows["external_forecasts"].append((*version_key, "tag", forecast, "model"))
    return rows


def merge_facts(*series_facts: dict[str, list]) -> dict[str, list]:
    """Concatenate the fact rows of several series by table."""
    return {
        table: [row for facts in series_facts for row in facts[table]]
        for table in series_facts[0]
    }


def valued(spark: SparkSession, *series_facts: dict[str, list]) -> DataFrame:
    """Build daily store-item records from ``series_facts`` and add their lost sales."""
    pos, prices, forecasts = (
        create_df(spark, table, rows)
        for table, rows in merge_facts(*series_facts).items()
    )
    return with_lost_sales(shelf_days(pos, prices, {"drfe": forecasts}))
