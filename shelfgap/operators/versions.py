"""Deduplication and change detection for append-only tables, in which each key can have many versions."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfgap.operators.joins import join_days, skew_safe_join
from shelfgap.sources.partitioning import (
    SeriesCodes,
    by_series,
    sort_partitions_by_series,
)
from shelfgap.vocabulary import SERIES_DAY_KEY, SERIES_SORT_COLUMNS


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _latest_value_aggs(
    versions: DataFrame, key: Sequence[str], load_ts_col: str
) -> list[Column]:
    return [
        F.max_by(name, load_ts_col).alias(name)
        for name in versions.columns
        if name not in (*key, "load_ts")
    ]


def _map_value_columns(
    tables: Iterable[DataFrame], key: Sequence[str], shared: bool
) -> list[dict[str, str]]:
    """Map each table's value columns to their names in the union. If ``shared``, tables reuse columns of the same type."""
    slot_ids, mappings = {}, []
    for versions in tables:
        type_counts, mapping = Counter(), {}
        for name, dtype in versions.drop(*key, "load_ts").dtypes:
            type_counts[dtype] += 1
            mapping[name] = (
                f"_value_{slot_ids.setdefault((dtype, type_counts[dtype]), len(slot_ids))}"
                if shared
                else name
            )
        mappings.append(mapping)
    return mappings


def _is_daily_key(key: Sequence[str]) -> bool:
    return set(SERIES_DAY_KEY) <= set(key)


def _repartition_if_daily(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    return by_series(versions) if _is_daily_key(key) else versions


def _union_with_stored(
    df: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union ``df`` with ``stored`` so they share one shuffle. As in a join, null keys never match: ``_matches`` is false."""
    combined = _repartition_if_daily(
        union_by_name(
            [df, sort_partitions_by_series(stored) if _is_daily_key(key) else stored]
        ),
        key,
    )
    return combined.withColumn(
        "_matches", reduce(and_, (F.col(name).isNotNull() for name in key))
    )


def _key_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(
        *(dict.fromkeys([*SERIES_SORT_COLUMNS, *key]) if _is_daily_key(key) else key)
    )


def current_rows(
    versions: DataFrame,
    *extra_aggs: Column,
    key: Sequence[str] = SERIES_DAY_KEY,
    codes: SeriesCodes | None = None,
) -> DataFrame:
    """Return the row with the latest ``load_ts`` per key, preserving nulls, plus any ``extra_aggs``.

    Rows with the same key and load time must be exact duplicates. Most days of a series have one version,
    so partial aggregation before the shuffle would only spill. Rows are partitioned by series, which later
    windows reuse, and a task holds one row per key regardless of how many versions it has. For ``codes``,
    see :func:`align_current`.
    """
    load_ts_aggs = [] if "load_ts" in key else [F.max("load_ts").alias("load_ts")]
    aggregates = [
        *load_ts_aggs,
        *_latest_value_aggs(versions, key, "load_ts"),
        *extra_aggs,
    ]
    if codes and aggregates:
        return codes.aggregate(versions, key, aggregates)
    versions = _repartition_if_daily(versions, key)
    return (
        versions.groupBy(*key).agg(*aggregates) if aggregates else versions.distinct()
    )


def align_current(
    tables: Mapping[str, DataFrame],
    key: Sequence[str] = SERIES_DAY_KEY,
    among: DataFrame | None = None,
    codes: SeriesCodes | None = None,
) -> DataFrame:
    """Combine the current rows of several versioned tables into one row per key found in any of them.

    Each table's name becomes a boolean column indicating whether it contains the key. This is a full outer
    join of their :func:`current_rows`, implemented as a single aggregation: one shuffle and no sort. To
    filter to a few keys, pass a DataFrame with some or all of their key columns as ``among``. If ``codes``
    is given for all series, rows are shuffled without their series key columns and gain a ``series_code``.
    The tables then share value columns during the shuffle, and each row's load time column identifies its table.
    """
    aggregates, renamed_tables = [], []
    for name, mapping in zip(
        tables, _map_value_columns(tables.values(), key, shared=codes is not None)
    ):
        load_ts_col = f"{name}_ts"
        aggregates.append(F.max(load_ts_col).isNotNull().alias(name))
        aggregates += [
            F.max_by(union_col, load_ts_col).alias(value_col)
            for value_col, union_col in mapping.items()
        ]
        renamed_tables.append(
            tables[name].withColumnsRenamed({"load_ts": load_ts_col, **mapping})
        )
    combined = union_by_name(renamed_tables)
    if among is not None:
        combined = skew_safe_join(combined, among, among.columns, "left_semi")
    if codes:
        return codes.aggregate(combined, key, aggregates)
    return _repartition_if_daily(combined, key).groupBy(*key).agg(*aggregates)


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key by ``order_by``. Spark prunes lower-ranked rows in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def latest_version(
    versions: DataFrame, key: Sequence[str], *tie_breakers: Column
) -> DataFrame:
    """Return the latest row per key, for tables where one load may contain conflicting rows for a key."""
    if _is_daily_key(key):
        versions = by_series(sort_partitions_by_series(versions))
    return first_per_key(versions, key, F.desc("load_ts"), *tie_breakers)


def new_rows_only(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str] = SERIES_DAY_KEY
) -> DataFrame:
    """Return the incoming rows whose key isn't stored yet (first write wins)."""
    return join_days(incoming, stored, key, "left_anti")


def changed_rows_only(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that have a new key or differ from its latest stored version.

    Value comparison is null-safe and uses only the latest version, so reverting to an earlier value is a change.
    One shuffle both finds that version and matches it to the incoming rows; none is needed if ``stored`` is empty.
    """
    columns = [*key, *(name for name in incoming.columns if name not in key)]
    if stored.isEmpty():
        return incoming.select(*columns)
    values = F.struct(
        *(name for name in incoming.columns if name not in (*key, "load_ts"))
    )
    history = stored.select(
        *key, F.col("load_ts").alias("_stored_ts"), values.alias("_stored")
    )
    is_incoming = F.col("_stored").isNull()
    latest_first = (
        _key_window(key)
        .orderBy(is_incoming, F.desc("_stored_ts"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _union_with_stored(incoming, history, key)
        .withColumn(
            "_newest", F.when(F.col("_matches"), F.first("_stored").over(latest_first))
        )
        .filter(is_incoming & ~values.eqNullSafe(F.col("_newest")))
        .select(*columns)
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that were 'added', 'withdrawn' or 'changed', with their ``old_`` and ``new_`` values.

    Value comparison is null-safe. Daily rows are partitioned by series, and unchanged keys are filtered
    out before old and new rows are paired.
    """
    before = F.col("old")
    after = F.col("new")
    values = F.coalesce("old", "new")
    key_window = _key_window(key)
    on_both_sides = (
        F.col("_matches")
        & (F.count(before).over(key_window) > 0)
        & (F.count(after).over(key_window) > 0)
    )
    sides = (
        df.select(*key, F.struct(*value_cols).alias(side))
        for side, df in (("new", new_df), ("old", old_df))
    )
    paired = (
        _union_with_stored(*sides, key)
        .withColumn(
            "_agrees",
            on_both_sides
            & (F.min(values).over(key_window) == F.max(values).over(key_window)),
        )
        .filter(~F.col("_agrees"))
        .groupBy(*key, (F.col("_matches") | before.isNull()).alias("_pairing"))
        .agg(F.collect_list(before).alias("old"), F.collect_list(after).alias("new"))
        .withColumn("old", F.explode_outer(before))
        .withColumn("new", F.explode_outer(after))
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "withdrawn")
        .otherwise("changed")
    )
    diff_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in value_cols
        for side in ("old", "new")
    )
    return paired.filter(~before.eqNullSafe(after)).select(
        *key, change_type.alias("change"), *diff_cols
    )


def change_history(
    versions: DataFrame, key: Sequence[str] = SERIES_DAY_KEY
) -> DataFrame:
    """Build an SCD Type 2 history: versions that changed a value, numbered per key, with their ``superseded_ts``."""
    value_cols = [name for name in versions.columns if name not in (*key, "load_ts")]
    key_window = Window.partitionBy(*key).orderBy("load_ts")
    values = F.struct(*value_cols)
    return (
        versions.distinct()
        .withColumn("changed", ~values.eqNullSafe(F.lag(values).over(key_window)))
        .filter("changed")
        .select(
            *key,
            F.row_number().over(key_window).alias("version"),
            "load_ts",
            F.lead("load_ts").over(key_window).alias("superseded_ts"),
            *value_cols,
        )
    )
