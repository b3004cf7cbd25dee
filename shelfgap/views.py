"""SQL views that expose the data mart and its alert rules to analysts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.mart.tables import LOST_SALES, RESULT_TABLES, WATERMARKS, Mart
from shelfgap.operators import availability, inventory
from shelfgap.operators.lost_sales import shelf_days, with_lost_sales
from shelfgap.plans.assessment import read_baseline_versions
from shelfgap.queries import field_work, reporting
from shelfgap.sources.inputs import Inputs
from shelfgap.vocabulary import SOURCE_SERIES_DAY_KEY, SOURCES


def published_views(inputs: Inputs, mart: Mart, as_of: date) -> dict[str, DataFrame]:
    """Return the current mart tables, each rule's results before prioritization, and the reports, by view name.

    The rule views cover both forecast sources and use the lost sales persisted in the mart.
    """
    baselines = {
        source: read_baseline_versions(inputs, mart, source) for source in SOURCES
    }
    shelf_days_df = shelf_days(
        inputs.pos, inputs.prices, baselines, booked=mart.table(LOST_SALES).read()
    )
    lost_sales_df = with_lost_sales(shelf_days_df, due=F.lit(False))
    stock_df = inventory.stocked_items(
        inventory.with_weekly_demand(shelf_days(inputs.pos, inputs.prices, baselines))
    )
    return {
        **{spec.name: mart.current(spec) for spec in (*RESULT_TABLES, WATERMARKS)},
        "phantom_inventory": availability.phantom_inventory_any_stock(lost_sales_df),
        "availability_voids": availability.availability_voids(lost_sales_df),
        "slow_sales": availability.slow_sales(lost_sales_df, inputs.load_log),
        "weekly_avg_units": stock_df.select(
            *SOURCE_SERIES_DAY_KEY,
            "on_hand_qty",
            "unit_price",
            "days",
            "weekly_avg_qty"
        ),
        "calendar_last_year": reporting.calendar_last_year(inputs.spark, inputs.folder),
        "sliding_52_weeks": reporting.sliding_52_weeks(inputs.spark, inputs.folder),
        "ty_ly_sales": reporting.ty_ly_sales(inputs.spark, inputs.folder, as_of),
        "intervention_feed": field_work.intervention_feed(inputs.spark, inputs.folder),
    }


def register_views(inputs: Inputs, mart: Mart, as_of: date) -> None:
    """Register :func:`published_views` as temporary views. Call again to pick up later runs."""
    for name, df in published_views(inputs, mart, as_of).items():
        df.createOrReplaceTempView(name)
