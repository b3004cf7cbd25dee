"""Data quality checks for the sales feed: duplicate, invalid or missing data, and rows dropped downstream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions.dates import to_utc_date
from shelfgap.operators.hubs import with_business_keys
from shelfgap.operators.versions import union_by_name
from shelfgap.sources.partitioning import by_series
from shelfgap.vocabulary import SERIES_DAY_KEY, SERIES_KEY, TENANT_DAY_KEY

DROP_REASONS = ["no_price", "no_forecast", "no_hub"]
AUDIT_COUNTS = [
    "raw_rows",
    "repeated_rows",
    "superseded_rows",
    "current_rows",
    "null_qty",
    "negative_qty",
    "negative_stock",
    *DROP_REASONS,
]
_DAYS_PER_BLOCK = 64


def audit_findings(
    pos: DataFrame,
    prices: DataFrame,
    forecasts: DataFrame,
    stores: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Compute audit counts per key for keys that would be dropped downstream, and per tenant and date otherwise.

    The result is much smaller than the feed but supports both :func:`audit_summary` and :func:`dropped_keys`.
    """
    sales = pos.select(
        *SERIES_DAY_KEY, "load_ts", "pos_qty", "on_hand_qty", F.lit(1).alias("copies")
    )
    price_keys = prices.select(*SERIES_DAY_KEY, F.lit(True).alias("priced"))
    forecast_keys = forecasts.select(*SERIES_DAY_KEY, F.lit(True).alias("forecast"))
    key_stats = (
        by_series(union_by_name([sales, price_keys, forecast_keys]))
        .groupBy(*SERIES_DAY_KEY, "load_ts", "pos_qty", "on_hand_qty")
        .agg(
            F.sum("copies").alias("copies"),
            F.max("priced").alias("priced"),
            F.max("forecast").alias("forecast"),
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("copies").alias("versions"),
            F.max_by("pos_qty", "load_ts").alias("pos_qty"),
            F.max_by("on_hand_qty", "load_ts").alias("on_hand_qty"),
            F.max("priced").isNull().alias("no_price"),
            F.max("forecast").isNull().alias("no_forecast"),
        )
        .filter(F.col("versions") > 0)
    )
    is_dropped = F.col("no_price") | F.col("no_forecast") | F.col("no_hub")
    return (
        with_business_keys(key_stats, stores, items, how="left")
        .withColumn("no_hub", F.col("store_nbr").isNull() | F.col("item_nbr").isNull())
        .groupBy(
            *TENANT_DAY_KEY,
            *(
                F.when(is_dropped, F.col(name)).alias(name)
                for name in ("store_hk", "item_hk")
            ),
        )
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.col("copies") - F.col("versions")).alias("repeated_rows"),
            F.sum(F.col("versions") - 1).alias("superseded_rows"),
            F.count("*").alias("current_rows"),
            F.count_if(F.col("pos_qty").isNull()).alias("null_qty"),
            F.count_if(F.col("pos_qty") < 0).alias("negative_qty"),
            F.count_if(F.col("on_hand_qty") < 0).alias("negative_stock"),
            *(F.count_if(reason).alias(reason) for reason in DROP_REASONS),
        )
    )


def audit_summary(findings: DataFrame, load_log: DataFrame) -> DataFrame:
    """Aggregate :func:`audit_findings` by tenant and sales date; ``logged`` flags dates found in the load log."""
    logged_dates = load_log.select(
        *TENANT_DAY_KEY, F.lit(True).alias("logged")
    ).distinct()
    return (
        findings.groupBy(*TENANT_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in AUDIT_COUNTS))
        .join(logged_dates, TENANT_DAY_KEY, "left")
        .fillna(False, "logged")
    )


def dropped_keys(findings: DataFrame) -> DataFrame:
    """Return the keys in :func:`audit_findings` that lack a price, forecast or hub entry, with their ``reasons``."""
    reasons = F.concat_ws(
        ",", *(F.when(F.col(reason) > 0, reason) for reason in DROP_REASONS)
    )
    return findings.filter(F.col("store_hk").isNotNull()).select(
        *SERIES_DAY_KEY, reasons.alias("reasons")
    )


def load_delays(versions: DataFrame) -> DataFrame:
    """Count loaded and late-arriving rows per tenant and UTC load date.

    Expects deduplicated ``versions``. A row is late if it was loaded more than one day after its sales date.
    """
    delay = F.datediff("load_day", "sales_dt")
    return (
        versions.withColumn("load_day", to_utc_date(F.col("load_ts")))
        .groupBy("tenant", "load_day")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(delay > 1).alias("late_rows"),
            F.max(delay).alias("max_delay"),
            F.max("sales_dt").alias("newest_sales_dt"),
        )
    )


def _gaps(bitmaps: DataFrame, key_cols: list[str]) -> DataFrame:
    """Find the missing date ranges between the days set in ``bitmaps``, per ``key_cols``.

    Only boundary days (next to a missing day or at the edge of a block) are decoded. Two successive
    boundaries enclose a gap if the first ends a streak of present days and the second isn't the next day.
    """
    present_mask = F.col("present")
    streak_end_mask = present_mask.bitwiseAND(
        F.bitwise_not(F.shiftrightunsigned(present_mask, 1))
    )
    streak_start_mask = present_mask.bitwiseAND(
        F.bitwise_not(F.shiftleft(present_mask, 1))
    )
    next_boundary = F.lead("day").over(Window.partitionBy(*key_cols).orderBy("day"))
    return (
        bitmaps.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_BLOCK - 1)))
        )
        .filter(
            F.bit_get(streak_end_mask.bitwiseOR(streak_start_mask), F.col("bit")) == 1
        )
        .select(
            *key_cols,
            F.date_from_unix_date(F.col("block_start") + F.col("bit")).alias("day"),
            (F.bit_get(streak_end_mask, F.col("bit")) == 1).alias("ends_run"),
        )
        .withColumns(
            {"gap_start": F.date_add("day", 1), "gap_end": F.date_sub(next_boundary, 1)}
        )
        .filter(F.col("ends_run") & (F.col("gap_start") <= F.col("gap_end")))
        .select(*key_cols, "gap_start", "gap_end")
    )


def reporting_gaps(pos: DataFrame) -> DataFrame:
    """Find the missing date ranges in each series and flag those where the whole store reported no data.

    Presence is encoded as one bit per day before the shuffle, which also collapses versions and duplicates.
    A series has rows on both sides of its gap, so the gap is store-wide if and only if the store has the same gap.
    """
    store_key = ["tenant", "store_hk"]
    epoch_day = F.unix_date("sales_dt")
    bit_index = F.pmod(epoch_day, F.lit(_DAYS_PER_BLOCK))
    # Spark infers this filter on the store side of the join. Applying it to both sides lets them share one scan.
    valid_pos = pos.filter("tenant IS NOT NULL AND store_hk IS NOT NULL")
    series_bitmaps = valid_pos.groupBy(
        *SERIES_KEY, (epoch_day - bit_index).alias("block_start")
    ).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        ).alias("present")
    )
    store_bitmaps = series_bitmaps.groupBy(*store_key, "block_start").agg(
        F.bit_or("present").alias("present")
    )
    store_gaps = _gaps(store_bitmaps, store_key).withColumn("silent", F.lit(True))
    return (
        _gaps(series_bitmaps, SERIES_KEY)
        .join(store_gaps, [*store_key, "gap_start", "gap_end"], "left")
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            (F.datediff("gap_end", "gap_start") + 1).alias("days"),
            F.col("silent").isNotNull().alias("store_silent"),
        )
    )
