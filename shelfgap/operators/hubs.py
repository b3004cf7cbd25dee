"""Resolve hash keys to business keys: the retailer's store and item numbers."""

from pyspark.sql import DataFrame

from shelfgap.operators.joins import skew_safe_join
from shelfgap.sources.partitioning import by_series
from shelfgap.vocabulary import SERIES_KEY


def with_business_keys(
    df: DataFrame, stores: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``store_nbr`` and ``item_nbr``. By default, rows without a match in both hubs are dropped."""
    return skew_safe_join(
        skew_safe_join(df, stores, ["store_hk"], how), items, ["item_hk"], how
    )


def with_business_keys_by_series(
    df: DataFrame, series: DataFrame, stores: DataFrame, items: DataFrame
) -> DataFrame:
    """Apply :func:`with_business_keys` once per series in ``series`` and join the result to the daily rows in ``df``.

    ``df`` is repartitioned by series at most once, regardless of hub size.
    """
    business_keys = with_business_keys(
        series.select(*SERIES_KEY).distinct(), stores, items
    )
    return by_series(df).join(business_keys.hint("shuffle_hash"), SERIES_KEY)


def filter_by_hub_keys(df: DataFrame, stores: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the rows whose store and item both exist in the hubs."""
    return with_business_keys(df, stores, items).select(*df.columns)
