"""Generate and validate alerts by comparing a store with its peer group on the same day."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.money import to_amount, safe_ratio
from shelfgap.operators.availability import (
    LOOKBACK_DAYS,
    PHANTOM_RULE,
    SLOW_SALES_DAYS,
    VOID_RULE,
)
from shelfgap.operators.joins import skew_safe_join
from shelfgap.operators.lost_sales import shelf_day_window
from shelfgap.operators.peer_groups import (
    DEFAULT_RULE,
    ITEM,
    MEMBER,
    MIDDLE,
    PEER_GROUP,
    TOP,
    Rules,
    with_rule_columns,
)
from shelfgap.operators.ranking import histogram, percentiles
from shelfgap.operators.versions import first_per_key
from shelfgap.sources.partitioning import by_series, by_spans
from shelfgap.vocabulary import (
    SERIES_DAY_KEY,
    LOW_EXPECTED_MESSAGE,
    LOW_EXPECTED_TYPE,
    PHANTOM_MESSAGE,
    SERIES_KEY,
    SOURCE_SERIES_DAY_KEY,
    VOID_MESSAGE,
)

GROUP_DAY_KEY = [*PEER_GROUP, "sales_dt", "source"]
_ITEM_DAY_KEY = [*ITEM, "sales_dt", "source"]
# Fallback comparison group for an alert when neither tier of its item has enough stores.
ALL_STORES = "all"
QUARTILES = {"q1": Decimal("0.25"), "q2": Decimal("0.5"), "q3": Decimal("0.75")}


def peer_baselines(days: DataFrame, groups: DataFrame) -> DataFrame:
    """Return group members' shelf days that have a baseline and a price row, once per tier."""
    sales_columns = [
        name for name in ("has_sales", "on_hand_qty") if name in days.columns
    ]
    return (
        days.filter(F.col("baseline_qty").isNotNull() & F.col("has_price"))
        .select(*SOURCE_SERIES_DAY_KEY, "baseline_qty", "unit_price", *sales_columns)
        .join(groups.select(*MEMBER, "store_nbr", "item_nbr"), SERIES_KEY)
    )


def iqr_low_outliers(
    member_baselines: DataFrame, rules: Rules = DEFAULT_RULE
) -> DataFrame:
    """Return the :func:`peer_baselines` rows at or below their group's lower IQR fence, valued against its median.

    If the IQR is zero, every member at or below Q1 is flagged, even in a single-member group.
    """
    quantiles = {name: F.lit(quantile) for name, quantile in QUARTILES.items()}
    quartiles = percentiles(
        histogram(member_baselines, GROUP_DAY_KEY, "baseline_qty"),
        GROUP_DAY_KEY,
        quantiles,
    )
    fences = (
        with_rule_columns(
            quartiles.withColumnRenamed("n", "peers"), rules, "multiplier"
        )
        .withColumn(
            "fence", F.col("q1") - F.col("multiplier") * (F.col("q3") - F.col("q1"))
        )
        .drop("multiplier")
    )
    return (
        skew_safe_join(member_baselines, fences, GROUP_DAY_KEY)
        .filter(F.col("baseline_qty") <= F.col("fence"))
        .withColumn(
            "lost_sales_amt",
            to_amount((F.col("q2") - F.col("baseline_qty")) * F.col("unit_price")),
        )
    )


def low_expected_alerts(outliers: DataFrame) -> DataFrame:
    """Convert outliers that have a sales row to alerts. A store in both tiers may get two different alerts."""
    return (
        outliers.filter("has_sales")
        .select(
            *SOURCE_SERIES_DAY_KEY,
            F.lit(LOW_EXPECTED_TYPE).alias("alert_type"),
            F.lit(LOW_EXPECTED_MESSAGE).alias("alert_message"),
            "on_hand_qty",
            "lost_sales_amt",
            "store_nbr",
            "item_nbr",
        )
        .distinct()
    )


def _sell_through_terms() -> list[Column]:
    """Return a shelf day's contribution to group totals: store count, units sold (capped at baseline) and expected."""
    is_comparable = (F.col("baseline_qty") > 0) & F.col("pos_qty").isNotNull()
    capped_qty = F.least(F.greatest("pos_qty", F.lit(0)), "baseline_qty")
    terms = {"stores": F.lit(1), "sold": capped_qty, "expected": F.col("baseline_qty")}
    return [
        F.when(is_comparable, term).otherwise(0).alias(name)
        for name, term in terms.items()
    ]


def _explode_alert_days(assessed_days: DataFrame) -> DataFrame:
    """Explode each alert into its contributing days: the days of its run or, for slow sales, the days with a loss."""
    message = F.col("availability_message")

    def contributes_to_alert(day: Column) -> Column:
        age = F.datediff("sales_dt", day["sales_dt"])
        in_run = F.when(message == PHANTOM_MESSAGE, age < PHANTOM_RULE.days).when(
            message == VOID_MESSAGE, age < VOID_RULE.days
        )
        return in_run.otherwise((age < SLOW_SALES_DAYS) & (day["lost_sales_amt"] > 0))

    day = F.struct("sales_dt", "lost_sales_amt", *_sell_through_terms())
    recent = assessed_days.withColumn(
        "recent",
        F.collect_list(day).over(shelf_day_window().rangeBetween(-LOOKBACK_DAYS, 0)),
    )
    return recent.filter(message.isNotNull()).select(
        *SERIES_KEY,
        "source",
        F.col("sales_dt").alias("alert_dt"),
        message,
        "availability_amt",
        F.inline(F.filter("recent", contributes_to_alert)),
    )


def validate_alerts_against_peers(
    assessed_days: DataFrame,
    days: DataFrame,
    groups: DataFrame,
    min_peers: int = 2,
    margin: float = 0.1,
) -> DataFrame:
    """Assign each availability alert in ``assessed_days`` a ``verdict`` based on peer sales on its contributing days.

    ``days`` holds the shelf days of all stores. A member of ``groups`` is compared with the tier in which it
    spent more days; any other store is compared with the item's tier whose baselines are closest to its own.
    If no tier has ``min_peers`` other stores, the comparison falls back to all of the item's stores. If there
    are still too few, the verdict is 'unjudged'.

    Sell-through is the fraction of the baseline that was sold. Each store's units are capped at its baseline
    so that one bulk purchase can't mask a drop in sales. An alert is 'invalid' if the peers, excluding the
    store itself, fell short by more than ``margin`` and their sell-through exceeded the store's by at most
    ``margin``: this points to a shared cause, such as weather or a bad forecast, rather than an availability
    problem at this store. Otherwise it is 'valid'.
    """
    terms = ("stores", "sold", "expected")
    memberships = groups.groupBy(*SERIES_KEY).agg(
        F.collect_set("tier").alias("tiers"),
        F.min_by("tier", F.struct(-F.col("days_in_tier"), "tier")).alias("home"),
    )

    def is_in_tier(tier: Column) -> Column:
        return (tier == ALL_STORES) | F.array_contains("tiers", tier).eqNullSafe(True)

    def aggregate_tier(tier: Column) -> Column:
        sums = (
            F.sum(F.when(is_in_tier(tier), F.col(name)).otherwise(0)).alias(
                f"all_{name}"
            )
            for name in terms
        )
        return F.struct(tier.alias("tier"), *sums)

    item_day_totals = (
        days.select(*SOURCE_SERIES_DAY_KEY, *_sell_through_terms())
        .join(memberships, SERIES_KEY, "left")
        .transform(by_spans, _ITEM_DAY_KEY)
        .groupBy(*_ITEM_DAY_KEY, "span")
        .agg(
            F.array(
                *(aggregate_tier(F.lit(tier)) for tier in (MIDDLE, TOP, ALL_STORES))
            ).alias("totals")
        )
        .drop("span")
    )
    peer_count, peer_sold, peer_expected = (
        F.col(f"all_{name}")
        - F.when(is_in_tier(F.col("tier")), F.col(name)).otherwise(0)
        for name in terms
    )
    comparisons = (
        skew_safe_join(
            _explode_alert_days(assessed_days).join(memberships, SERIES_KEY, "left"),
            item_day_totals,
            _ITEM_DAY_KEY,
        )
        .transform(by_series)
        .select("*", F.inline("totals"))
        .withColumn("sales_dt", F.col("alert_dt"))
        .groupBy(
            *SOURCE_SERIES_DAY_KEY,
            "availability_message",
            "availability_amt",
            "home",
            "tier",
        )
        .agg(
            F.max(peer_count).alias("peers"),
            safe_ratio(F.sum("sold"), F.sum("expected")).alias("sell_through"),
            safe_ratio(F.sum(peer_sold), F.sum(peer_expected)).alias(
                "peer_sell_through"
            ),
            F.abs(
                safe_ratio(F.sum(peer_expected), F.sum(peer_count)) - F.avg("expected")
            ).alias("distance"),
        )
    )
    too_few_peers = F.col("peers") < min_peers
    tier = F.col("tier")
    store_rate = F.coalesce("sell_through", F.lit(0.0))
    peer_rate = F.col("peer_sell_through")
    verdict = F.when(too_few_peers, "unjudged").when(
        (peer_rate < 1 - margin) & (peer_rate <= store_rate + margin), "invalid"
    )
    candidates = comparisons.filter(~too_few_peers | (tier == ALL_STORES))
    best = first_per_key(
        candidates,
        SOURCE_SERIES_DAY_KEY,
        tier == ALL_STORES,
        ~tier.eqNullSafe(F.col("home")),
        "distance",
        tier,
    )
    return best.select(
        *SERIES_DAY_KEY,
        F.col("availability_message").alias("alert_message"),
        F.col("availability_amt").alias("lost_sales_amt"),
        "tier",
        "peers",
        "sell_through",
        "peer_sell_through",
        verdict.otherwise("valid").alias("verdict"),
    )
