"""Reports on lost sales, alerts and the underlying forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions.dates import week_start
from shelfgap.functions.money import TOTAL_TYPE, safe_ratio, sum_or_zero
from shelfgap.operators.availability import priority_to_message, message_to_priority
from shelfgap.operators.hubs import with_business_keys, with_business_keys_by_series
from shelfgap.operators.ranking import top_with_count
from shelfgap.sources.partitioning import by_series
from shelfgap.vocabulary import SERIES_DAY_KEY, SERIES_KEY, SERIES_CODE, SOURCES

# 2^12 registers give a standard error of about 1.6%.
_HLL_LG_CONFIG_K = 12


def lost_sales_rollup(daily_df: DataFrame) -> DataFrame:
    """Aggregate lost sales and availability of ``valued`` rows by item and week, with subtotals within each tenant.

    Availability is the share of days with nonzero sales among those expected to sell at least one unit.
    Rows are pre-aggregated by series and week before being expanded into the four grouping sets.
    """
    is_sale_expected = (F.col("baseline_qty") >= 1) & F.col("pos_qty").isNotNull()
    weekly_df = (
        daily_df.filter("valued")
        .groupBy(SERIES_CODE, *SERIES_KEY, week_start("sales_dt").alias("week_start"))
        .agg(
            F.sum("lost_sales_amt").alias("lost_sales_amt"),
            F.count_if(is_sale_expected).alias("expected_days"),
            F.count_if(is_sale_expected & (F.col("pos_qty") == 0)).alias("zero_days"),
        )
    )
    grouping_sets = [
        ["tenant", "item_hk", "week_start"],
        ["tenant", "item_hk"],
        ["tenant", "week_start"],
        ["tenant"],
    ]
    has_item = F.col("item_hk").isNotNull()
    has_week = F.col("week_start").isNotNull()
    level = (
        F.when(has_item & has_week, "item_week")
        .when(has_item, "item")
        .when(has_week, "week")
        .otherwise("tenant")
    )
    return (
        weekly_df.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count_distinct("store_hk").alias("stores"),
            sum_or_zero("lost_sales_amt").alias("lost_sales_amt"),
            F.sum("expected_days").alias("expected_days"),
            F.sum("zero_days").alias("zero_days"),
        )
        .select(
            "tenant",
            level.alias("level"),
            "item_hk",
            "week_start",
            "stores",
            "lost_sales_amt",
            "expected_days",
            "zero_days",
            (1 - safe_ratio(F.col("zero_days"), F.col("expected_days"))).alias(
                "availability"
            ),
        )
    )


def store_alert_worklist(
    alerts_df: DataFrame,
    stores_df: DataFrame,
    items_df: DataFrame,
    top_n: int = 3,
    series_df: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top_n`` availability alerts per store and day, ranked by priority and then by lost sales.

    Pass a ``series_df`` covering all alerted series, such as the sales, to avoid shuffling the alerts for each hub.
    """
    group_key = ["tenant", "store_nbr", "sales_dt"]
    hubs = (stores_df, items_df)
    enriched_df = (
        with_business_keys(alerts_df, *hubs)
        if series_df is None
        else with_business_keys_by_series(alerts_df, series_df, *hubs)
    )
    prioritized_df = enriched_df.select(
        *group_key,
        "item_nbr",
        "alert_message",
        "lost_sales_amt",
        message_to_priority(F.col("alert_message")).alias("priority"),
    )
    order_by = [
        F.asc("priority"),
        F.desc_nulls_last("lost_sales_amt"),
        F.asc("item_nbr"),
    ]
    return top_with_count(
        prioritized_df, group_key, order_by, top_n, member="item_nbr"
    ).select(
        *group_key,
        "place",
        "item_nbr",
        "alert_message",
        "lost_sales_amt",
        F.col("group_size").alias("store_alerts"),
    )


def alert_source_agreement(alerts_df: DataFrame) -> DataFrame:
    """Match the two sources' alerts by series and day, and count each pair of messages."""
    # Encode messages as numeric priorities to avoid a sort-based aggregation.
    measures = {
        "priority": message_to_priority(F.col("alert_message")),
        "amt": F.col("lost_sales_amt"),
    }
    pivoted_df = (
        by_series(alerts_df)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            *(
                F.max(F.when(F.col("source") == source, value)).alias(
                    f"{source}_{name}"
                )
                for source in SOURCES
                for name, value in measures.items()
            )
        )
    )
    messages = [
        F.coalesce(priority_to_message(F.col(f"{s}_priority")), F.lit("none")).alias(
            f"{s}_message"
        )
        for s in SOURCES
    ]
    totals = [sum_or_zero(f"{source}_amt").alias(f"{source}_amt") for source in SOURCES]
    return pivoted_df.groupBy("tenant", *messages).agg(
        F.count("*").alias("alerts"), *totals
    )


def approx_alert_reach(alerts_df: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Count alerts and approximate distinct stores and store-item pairs per message over a rolling ``window_weeks``.

    Each week is aggregated into two HyperLogLog sketches, which are merged to avoid rescanning the alerts.
    """
    weekly_df = alerts_df.groupBy(
        "tenant", "alert_message", week_start("sales_dt").alias("week_start")
    ).agg(
        F.count("*").alias("alerts"),
        F.hll_sketch_agg(F.xxhash64("store_hk"), _HLL_LG_CONFIG_K).alias("stores"),
        F.hll_sketch_agg(F.xxhash64("store_hk", "item_hk"), _HLL_LG_CONFIG_K).alias(
            "shelves"
        ),
    )
    weekly_window = Window.partitionBy("tenant", "alert_message").orderBy(
        F.unix_date("week_start")
    )
    rolling_window = weekly_window.rangeBetween(7 - 7 * window_weeks, 0)
    return weekly_df.withColumns(
        {
            "alerts": F.sum("alerts").over(rolling_window),
            "stores": F.hll_sketch_estimate(
                F.hll_union_agg("stores").over(rolling_window)
            ),
            "shelves": F.hll_sketch_estimate(
                F.hll_union_agg("shelves").over(rolling_window)
            ),
        }
    )


def forecast_accuracy(daily_df: DataFrame) -> DataFrame:
    """Compute weekly forecast error and bias per source, over rows that have both actual units and a baseline."""
    error = F.col("baseline_qty") - F.col("pos_qty")
    return (
        daily_df.filter(error.isNotNull())
        .groupBy("tenant", "source", week_start("sales_dt").alias("week_start"))
        .agg(
            F.count("*").alias("scored"),
            F.sum(F.abs("pos_qty")).alias("actual_qty"),
            F.sum(F.abs(error)).try_cast(TOTAL_TYPE).alias("abs_error"),
            F.sum(error).try_cast(TOTAL_TYPE).alias("bias"),
        )
        .withColumn("wape", safe_ratio(F.col("abs_error"), F.col("actual_qty")))
    )
