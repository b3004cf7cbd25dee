"""Build shelf days, the input to every alert rule, and calculate their lost sales."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfgap.functions.dates import sales_date_in
from shelfgap.functions.money import to_amount, shortfall_value
from shelfgap.operators.versions import align_current, union_by_name
from shelfgap.sources.partitioning import SeriesCodes, by_series
from shelfgap.vocabulary import (
    SERIES_DAY_KEY,
    SERIES_KEY,
    SERIES_CODE,
    SERIES_SORT_COLUMNS,
    SOURCE_SERIES_DAY_KEY,
    TENANT_DAY_KEY,
)

# The versioned sales and price tables.
Facts = tuple[DataFrame, DataFrame]


def shelf_days(
    pos: DataFrame | None,
    prices: DataFrame | None,
    baselines: Mapping[str, DataFrame],
    booked: DataFrame | None = None,
    series: DataFrame | None = None,
    codes: SeriesCodes | None = None,
) -> DataFrame:
    """Return the current facts, one row per key and forecast source, using a single shuffle.

    ``has_sales``, ``has_price`` and ``has_baseline`` distinguish a missing row from a null value, and
    ``day`` is the date as an integer for range frames. A baseline without ``load_ts`` must have one row
    per key. Passing stored lost sales as ``booked`` adds the ``booked`` and ``booked_amt`` columns.
    Passing ``series`` filters to those series before the shuffle. If ``pos`` or ``prices`` is None, its
    columns are omitted. Passing ``codes``, which must cover every series in the inputs, reduces the
    shuffle size by partitioning on ``series_code``.
    """
    tables = (
        {}
        if pos is None
        else {
            "has_sales": pos.select(
                *SERIES_DAY_KEY, "load_ts", "pos_qty", "on_hand_qty"
            )
        }
    )
    if prices is not None:
        tables["has_price"] = prices
    for source, baseline in baselines.items():
        version = F.col("load_ts") if "load_ts" in baseline.columns else F.lit(0)
        tables[f"{source}_has_baseline"] = baseline.select(
            *SERIES_DAY_KEY,
            version.alias("load_ts"),
            F.col("baseline_qty").alias(f"{source}_baseline_qty"),
        )
        if booked is not None:
            tables[f"{source}_booked"] = booked.filter(
                F.col("source") == source
            ).select(
                *SERIES_DAY_KEY,
                "load_ts",
                F.col("lost_sales_amt").alias(f"{source}_booked_amt"),
            )

    source_columns = [
        "has_baseline",
        "baseline_qty",
        *(["booked", "booked_amt"] if booked is not None else []),
    ]
    source_structs = [
        F.struct(
            F.lit(source).alias("source"),
            *(F.col(f"{source}_{name}").alias(name) for name in source_columns),
        )
        for source in baselines
    ]
    return align_current(
        tables,
        among=None if series is None else series.select(*SERIES_KEY),
        codes=codes,
    ).select(
        *SERIES_DAY_KEY,
        SERIES_CODE if codes else F.xxhash64(*SERIES_KEY).alias(SERIES_CODE),
        F.unix_date("sales_dt").alias("day"),
        *(["has_sales", "pos_qty", "on_hand_qty"] if pos is not None else []),
        *(["has_price", "unit_price"] if prices is not None else []),
        F.inline(F.array(*source_structs)),
    )


def _baseline_coverage_filters(baselines: Iterable[DataFrame]) -> tuple[Column, Column]:
    """Build literal filters for the tenants and the dates covered by ``baselines``. Nulls pass both filters.

    Collects eagerly. The result is small: at most one row per tenant and date, regardless of store and item counts.
    """
    tenant_days = (
        union_by_name(baseline.select(*TENANT_DAY_KEY) for baseline in baselines)
        .distinct()
        .collect()
    )
    tenants, days = (
        {row[name] for row in tenant_days} - {None} for name in TENANT_DAY_KEY
    )
    return F.col("tenant").isin(sorted(tenants)) | F.isnull("tenant"), sales_date_in(
        days
    ) | F.isnull("sales_dt")


def prune_facts_by_baselines(
    pos: DataFrame, prices: DataFrame, baselines: Iterable[DataFrame]
) -> Facts:
    """Drop tenants and dates with no baseline at all from ``pos`` and ``prices``, since they can't be valued."""
    tenant_filter, date_filter = _baseline_coverage_filters(baselines)
    return pos.filter(tenant_filter & date_filter), prices.filter(
        tenant_filter & date_filter
    )


def shelf_day_window() -> WindowSpec:
    """Return a window per series and source, ordered by date. Windows derived from it share a single sort."""
    return Window.partitionBy(SERIES_CODE, *SERIES_SORT_COLUMNS, "source").orderBy(
        "day"
    )


def with_lost_sales(days: DataFrame, due: Column | None = None) -> DataFrame:
    """Add ``valued`` and ``lost_sales_amt`` to shelf days.

    A day is valued if it has sales, price and baseline rows and satisfies ``due`` (default: all days).
    A day that is already booked keeps its amount regardless of later restatements.
    """
    is_valued = F.col("has_sales") & F.col("has_price") & F.col("has_baseline")
    if due is not None:
        is_valued &= due
    loss = F.when(
        is_valued,
        shortfall_value(F.col("baseline_qty"), F.col("pos_qty"), F.col("unit_price")),
    )
    if "booked" in days.columns:
        is_valued = is_valued | F.col("booked")
        loss = F.when(F.col("booked"), F.col("booked_amt")).otherwise(loss)
    return days.withColumns({"valued": is_valued, "lost_sales_amt": loss})


def lost_sales_value(days: DataFrame) -> DataFrame:
    """Return lost-sales rows for the days valued by :func:`with_lost_sales`, including zero amounts."""
    return days.filter("valued").select(*SOURCE_SERIES_DAY_KEY, "lost_sales_amt")


def unpriced_facts(
    pos: DataFrame, prices: DataFrame, baselines: Iterable[DataFrame]
) -> Facts:
    """Like :func:`prune_facts_by_baselines`, but keep prices for all dates, since any may be the last known price."""
    tenant_filter, date_filter = _baseline_coverage_filters(baselines)
    return pos.filter(tenant_filter & date_filter), prices.filter(tenant_filter)


def unpriced_lost_sales(days: DataFrame) -> DataFrame:
    """Value shortfalls on days without a price by forward-filling the series' last known price, with no age limit."""
    running_window = shelf_day_window().rowsBetween(Window.unboundedPreceding, 0)
    is_priced = F.col("unit_price").isNotNull()
    lost_qty = F.col("baseline_qty") - F.col("pos_qty")
    return (
        days.filter(is_priced | (lost_qty > 0))
        .withColumns(
            {
                "price_dt": F.max(F.when(is_priced, F.col("sales_dt"))).over(
                    running_window
                ),
                "last_price": F.last("unit_price", ignorenulls=True).over(
                    running_window
                ),
            }
        )
        .filter(~is_priced)
        .select(
            *SOURCE_SERIES_DAY_KEY,
            lost_qty.alias("lost_qty"),
            "price_dt",
            F.col("last_price").alias("unit_price"),
            to_amount(lost_qty * F.col("last_price")).alias("lost_sales_amt"),
        )
    )


def restatement_impact(
    pos: DataFrame, prices: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the keys whose current loss differs from their loss when they could first be valued.

    Uses a single shuffle. Losses are computed only for the few keys that received a version after that time.
    """
    measure_tables = {"baseline_qty": forecasts, "pos_qty": pos, "unit_price": prices}
    versions = union_by_name(
        table.select(
            *SERIES_DAY_KEY,
            "load_ts",
            F.lit(tag).alias("measure"),
            F.col(name).alias("value"),
        )
        for tag, (name, table) in enumerate(measure_tables.items())
    )
    load_times = [
        F.when(F.col("measure") == tag, F.col("load_ts"))
        for tag in range(len(measure_tables))
    ]
    current_loss = shortfall_value(
        *(F.max_by("value", load_ts) for load_ts in load_times)
    )
    key_window = Window.partitionBy(*SERIES_SORT_COLUMNS, "sales_dt")
    first_load_times = [F.min(load_ts).over(key_window) for load_ts in load_times]
    in_all_tables = (
        first_load_times[0].isNotNull()
        & first_load_times[1].isNotNull()
        & first_load_times[2].isNotNull()
    )
    load_times_at_valuation = [
        F.when(load_ts <= F.col("valued_ts"), load_ts) for load_ts in load_times
    ]
    first_loss = shortfall_value(
        *(F.max_by("value", load_ts) for load_ts in load_times_at_valuation)
    )
    return (
        by_series(versions)
        .withColumns(
            {
                "valued_ts": F.when(in_all_tables, F.greatest(*first_load_times)),
                "newest_ts": F.max("load_ts").over(key_window),
            }
        )
        .filter(F.col("newest_ts") > F.col("valued_ts"))
        .groupBy(*SERIES_DAY_KEY, "valued_ts")
        .agg(first_loss.alias("first_amt"), current_loss.alias("current_amt"))
        .filter(~F.col("first_amt").eqNullSafe(F.col("current_amt")))
        .select(*SERIES_KEY, "sales_dt", "valued_ts", "first_amt", "current_amt")
    )
