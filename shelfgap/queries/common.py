"""Shared defaults and helpers for the predefined queries."""

import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfgap.mart.catalog import MartCatalog, get_tenant_names
from shelfgap.mart.tables import Layout, Mart
from shelfgap.operators import availability, forecast
from shelfgap.operators.incremental import pending_sales_dates
from shelfgap.operators.lost_sales import Facts, shelf_days, with_lost_sales
from shelfgap.operators.versions import current_rows
from shelfgap.sources.folders import new_scratch_path
from shelfgap.sources.inputs import Inputs
from shelfgap.sources.partitioning import SeriesCodes, build_series_codes
from shelfgap.vocabulary import EXTERNAL, LOESS, TENANT_DAY_KEY, source_named

# Default reporting date and watermark. Loads at or before the watermark count as already processed.
AS_OF = date(2024, 6, 28)
WATERMARK = datetime(2024, 6, 22, tzinfo=UTC)

# Takes sales, prices and baselines, and returns the sales and prices pruned to what a report needs.
FactPruner = Callable[[DataFrame, DataFrame, Iterable[DataFrame]], Facts]


def scratch_mart(spark: SparkSession, layout: Layout = Layout.SHARED) -> Mart:
    """Create an empty mart in the cluster's shared scratch space."""
    return Mart.open(spark, new_scratch_path(spark, "mart"), layout)


def unique_catalog_name(prefix: str) -> str:
    """Generate a catalog name with a random suffix to avoid collisions with earlier queries."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_catalog(inputs: Inputs) -> tuple[MartCatalog, list[str]]:
    """Create an empty mart with per-tenant directories, and return its catalog and the configured tenants."""
    catalog = MartCatalog(
        scratch_mart(inputs.spark, Layout.TENANT_DAYS), unique_catalog_name("alerts")
    )
    tenants = get_tenant_names(inputs.tenant_configs)
    catalog.create(tenants)
    return catalog, tenants


def _compute_loess_baseline(
    pos: DataFrame, load_log: DataFrame, codes: SeriesCodes | None = None
) -> DataFrame:
    return forecast.loess_baseline(
        current_rows(pos, codes=codes), pending_sales_dates(load_log)
    )


def builtin_baseline(inputs: Inputs) -> DataFrame:
    """Compute the built-in LOESS baseline, treating every date in the load log as pending."""
    return _compute_loess_baseline(inputs.pos, inputs.load_log)


def all_shelf_days(
    inputs: Inputs, *sources: str, priced: bool = True, needed: FactPruner | None = None
) -> DataFrame:
    """Return shelf days for the given forecast sources (default: external), including dates not in the load log."""
    selected = [source_named(source) for source in sources or [EXTERNAL]]
    pos, prices = inputs.pos, inputs.prices if priced else None
    external = {EXTERNAL: inputs.forecasts} if EXTERNAL in selected else {}
    codes = build_series_codes(pos, *([prices] if priced else []), *external.values())
    baselines = {
        name: (
            _compute_loess_baseline(pos, inputs.load_log, codes)
            if name == LOESS
            else external[name]
        )
        for name in selected
    }
    if needed:
        pos, prices = needed(pos, prices, baselines.values())
    return shelf_days(pos, prices, baselines, codes=codes)


def days_with_lost_sales(
    inputs: Inputs, *sources: str, needed: FactPruner | None = None
) -> DataFrame:
    """Return shelf days with their lost sales for the dates in the load log."""
    return with_lost_sales(
        all_shelf_days(inputs, *sources, needed=needed).join(
            inputs.load_log, TENANT_DAY_KEY, "left_semi"
        )
    )


def availability_alerts(inputs: Inputs, *sources: str) -> DataFrame:
    """Compute availability alerts for all dates in the load log, without using a mart."""
    return availability.osa_alerts(
        availability.with_availability(days_with_lost_sales(inputs, *sources))
    )
