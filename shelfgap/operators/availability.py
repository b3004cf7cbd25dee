"""On-shelf availability (OSA): detect store items that sold less than their baseline predicts.

All functions take shelf days with their lost sales (see :mod:`shelfgap.operators.lost_sales`).
Streaks count consecutive calendar days, so a missing or unvalued day ends a streak.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions.money import to_amount
from shelfgap.operators.incremental import expand_date_window
from shelfgap.operators.lost_sales import (
    Facts,
    prune_facts_by_baselines,
    shelf_day_window,
)
from shelfgap.operators.versions import first_per_key, union_by_name
from shelfgap.sources.partitioning import by_series
from shelfgap.vocabulary import (
    AVAILABILITY_TYPE,
    PHANTOM_MESSAGE,
    SERIES_CODE,
    SLOW_MESSAGE,
    SOURCE_SERIES_DAY_KEY,
    SOURCE_SERIES_KEY,
    TENANT_DAY_KEY,
    VOID_MESSAGE,
)

# When several rules match, the lowest number takes precedence.
PRIORITIES = {PHANTOM_MESSAGE: 1, VOID_MESSAGE: 2, SLOW_MESSAGE: 3}


@dataclass(frozen=True)
class ZeroSalesRule:
    """Rule matching ``days`` consecutive zero-sales days, each with a baseline of at least ``min_baseline``."""

    days: int
    min_baseline: int
    needs_stock: bool = False

    def day_qualifies(self) -> Column:
        """Return whether a shelf day can be part of a zero-sales streak."""
        zero_sales = (
            F.col("valued")
            & (F.col("pos_qty") == 0)
            & (F.col("baseline_qty") >= self.min_baseline)
        )
        return (
            zero_sales & (F.col("on_hand_qty") > 0) if self.needs_stock else zero_sales
        )

    def fires(self) -> Column:
        """Return whether a shelf day completes a zero-sales streak and has positive lost sales."""
        qualifying_days = F.count_if(self.day_qualifies()).over(
            shelf_day_window().rangeBetween(1 - self.days, 0)
        )
        return (qualifying_days == self.days) & (F.col("lost_sales_amt") > 0)


PHANTOM_RULE = ZeroSalesRule(days=5, min_baseline=1, needs_stock=True)
VOID_RULE = ZeroSalesRule(days=2, min_baseline=2)
OUTAGE_RULE = ZeroSalesRule(days=1, min_baseline=1)
SLOW_SALES_DAYS = 2
LOOKBACK_DAYS = max(PHANTOM_RULE.days, VOID_RULE.days, SLOW_SALES_DAYS) - 1


def message_to_priority(message: Column) -> Column:
    """Map an availability alert message to its priority."""
    return F.create_map(
        *(F.lit(part) for entry in PRIORITIES.items() for part in entry)
    )[message]


def priority_to_message(priority: Column) -> Column:
    """Map a priority to its alert message. Inverse of :func:`message_to_priority`."""
    return F.create_map(
        *(F.lit(part) for entry in PRIORITIES.items() for part in reversed(entry))
    )[priority]


def with_availability(
    shelf_days: DataFrame,
    phantom_rule: ZeroSalesRule = PHANTOM_RULE,
    void_rule: ZeroSalesRule = VOID_RULE,
    slow_days: int = SLOW_SALES_DAYS,
) -> DataFrame:
    """Add ``availability_message`` and ``availability_amt`` from the first rule that each day matches.

    All three rules are evaluated in a single pass over each series.
    """
    flagged = shelf_days.withColumns(
        {
            "is_phantom": phantom_rule.fires(),
            "is_void": void_rule.fires(),
            "recent_loss": F.sum("lost_sales_amt").over(
                shelf_day_window().rangeBetween(1 - slow_days, 0)
            ),
        }
    )
    is_phantom = F.col("is_phantom")
    is_void = F.col("is_void")
    recent_loss = F.col("recent_loss")
    message = (
        F.when(is_phantom, PHANTOM_MESSAGE)
        .when(is_void, VOID_MESSAGE)
        .when(recent_loss > 0, SLOW_MESSAGE)
    )
    return flagged.withColumns(
        {
            "availability_message": F.when(F.col("has_sales"), message),
            "availability_amt": F.when(
                is_phantom | is_void, F.col("lost_sales_amt")
            ).otherwise(to_amount(recent_loss)),
        }
    ).drop("is_phantom", "is_void", "recent_loss")


def osa_alerts(assessed: DataFrame) -> DataFrame:
    """Return the alerts flagged by :func:`with_availability`, at most one per key and source."""
    return assessed.filter(F.col("availability_message").isNotNull()).select(
        *SOURCE_SERIES_DAY_KEY,
        F.lit(AVAILABILITY_TYPE).alias("alert_type"),
        F.col("availability_message").alias("alert_message"),
        "on_hand_qty",
        F.col("availability_amt").alias("lost_sales_amt"),
    )


def _to_alert_candidates(df: DataFrame, message: str, *extra_cols: str) -> DataFrame:
    alert_cols = [
        F.lit(message).alias("alert_message"),
        F.lit(PRIORITIES[message]).alias("priority"),
    ]
    return df.select(*SOURCE_SERIES_DAY_KEY, *alert_cols, "lost_sales_amt", *extra_cols)


def _find_zero_sales_streaks(
    shelf_days: DataFrame, rule: ZeroSalesRule, **extra_cols: Column
) -> DataFrame:
    """Return the days on which ``rule`` fires. Non-qualifying days are filtered out before the shuffle."""
    return (
        shelf_days.filter(rule.day_qualifies())
        .withColumns({"fires": rule.fires(), **extra_cols})
        .filter("fires")
    )


def prune_facts_for_zero_sales(
    pos: DataFrame,
    prices: DataFrame,
    baselines: Iterable[DataFrame],
    needs_stock: bool = False,
) -> Facts:
    """Prune ``pos`` and ``prices`` to the data needed for zero-sales streaks, reducing shuffle size.

    Non-qualifying versions have their quantities set to null. Their rows are kept because they may
    supersede a qualifying version.
    """
    qualifies = F.col("pos_qty") == 0
    if needs_stock:
        qualifies &= F.col("on_hand_qty") > 0
    masked_quantities = {
        name: F.when(qualifies, F.col(name)) for name in ("pos_qty", "on_hand_qty")
    }
    return prune_facts_by_baselines(
        pos.withColumns(masked_quantities), prices, baselines
    )


def phantom_inventory(
    shelf_days: DataFrame, rule: ZeroSalesRule = PHANTOM_RULE
) -> DataFrame:
    """Detect phantom inventory: stock is recorded on hand but nothing sells, so it probably doesn't exist."""
    return _to_alert_candidates(
        _find_zero_sales_streaks(shelf_days, rule), PHANTOM_MESSAGE
    )


def phantom_inventory_any_stock(
    shelf_days: DataFrame, rule: ZeroSalesRule = PHANTOM_RULE
) -> DataFrame:
    """Detect :func:`phantom_inventory` streaks without the stock check; ``stocked`` flags those that also pass it."""
    streaks = _find_zero_sales_streaks(
        shelf_days,
        replace(rule, needs_stock=False),
        stocked=replace(rule, needs_stock=True).fires(),
    )
    return _to_alert_candidates(streaks, PHANTOM_MESSAGE, "stocked")


def availability_voids(
    shelf_days: DataFrame, rule: ZeroSalesRule = VOID_RULE
) -> DataFrame:
    """Detect items that normally sell daily but have stopped, which suggests an empty shelf."""
    return _to_alert_candidates(
        _find_zero_sales_streaks(shelf_days, rule), VOID_MESSAGE
    )


def slow_sales(
    shelf_days: DataFrame, dates: DataFrame, window_days: int = SLOW_SALES_DAYS
) -> DataFrame:
    """Detect positive total lost sales over the ``window_days`` days ending on each of ``dates``.

    The end date itself doesn't need any fact rows.
    """
    return _to_alert_candidates(
        expand_date_window(
            shelf_days.filter(F.col("lost_sales_amt") != 0), 0, window_days - 1
        )
        .groupBy(SERIES_CODE, *SOURCE_SERIES_KEY, F.col("dt").alias("sales_dt"))
        .agg(F.sum("lost_sales_amt").alias("loss"))
        .filter(F.col("loss") > 0)
        .join(dates, TENANT_DAY_KEY, "left_semi")
        .withColumn("lost_sales_amt", to_amount(F.col("loss"))),
        SLOW_MESSAGE,
    )


def prioritize_alerts(*candidates: DataFrame) -> DataFrame:
    """Union the candidates from separate rules and keep the highest-priority alert per key, with its own amount."""
    return first_per_key(
        by_series(union_by_name(candidates)), SOURCE_SERIES_DAY_KEY, "priority"
    )


def outage_episodes(
    shelf_days: DataFrame, rule: ZeroSalesRule = OUTAGE_RULE
) -> DataFrame:
    """Return one row per zero-sales streak, with its length and total lost sales."""
    return (
        shelf_days.filter(rule.day_qualifies())
        # Gaps and islands: date minus row number is constant within a streak.
        .withColumn("episode", F.col("day") - F.row_number().over(shelf_day_window()))
        .groupBy(SERIES_CODE, *SOURCE_SERIES_KEY, "episode")
        .agg(
            F.min("sales_dt").alias("start_dt"),
            F.max("sales_dt").alias("end_dt"),
            F.count("*").cast("int").alias("days"),
            F.count_if(F.col("on_hand_qty") > 0).cast("int").alias("stocked_days"),
            F.sum("baseline_qty").alias("lost_qty"),
            F.sum("lost_sales_amt").alias("lost_sales_amt"),
        )
        .filter(F.col("days") >= rule.days)
        .drop(SERIES_CODE, "episode")
    )


def phantom_threshold_sweep(
    shelf_days: DataFrame,
    streak_lengths: Sequence[int] = range(2, 8),
    min_baselines: Sequence[int] = range(1, 4),
) -> DataFrame:
    """Count the phantom-inventory alerts that each combination of streak length and minimum baseline would raise.

    Each day's streak length is computed once per minimum baseline. Days are then aggregated by streak
    length, so only the aggregates are exploded across the thresholds they meet.
    """
    window = Window.partitionBy(
        SERIES_CODE, *SOURCE_SERIES_KEY, "min_baseline"
    ).orderBy("day")
    continues_streak = F.lag("day").over(window).eqNullSafe(F.col("day") - 1)
    streak_start = F.max(F.when(~continues_streak, F.col("day"))).over(window)
    totals_by_length = (
        shelf_days.filter(
            replace(PHANTOM_RULE, min_baseline=min(min_baselines)).day_qualifies()
        )
        .withColumn("min_baseline", F.explode(F.lit(list(min_baselines))))
        .filter(F.col("baseline_qty") >= F.col("min_baseline"))
        .withColumn(
            "run_length",
            F.least(F.col("day") - streak_start + 1, F.lit(max(streak_lengths))),
        )
        .filter(F.col("lost_sales_amt") > 0)
        .groupBy("tenant", "source", "min_baseline", "run_length")
        .agg(
            F.count("*").alias("alerts"),
            F.sum("lost_sales_amt").alias("lost_sales_amt"),
        )
    )
    return (
        totals_by_length.withColumn("run_days", F.explode(F.lit(list(streak_lengths))))
        .filter(F.col("run_days") <= F.col("run_length"))
        .groupBy("tenant", "source", "run_days", "min_baseline")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum("lost_sales_amt").try_cast("decimal(25,2)").alias("lost_sales_amt"),
        )
    )
