"""Peer groups: the stores that are consistently middle or top sellers of an item.

``rules`` is either one :class:`GroupingRule` for all tenants, or a DataFrame with one row per tenant
and the rule's fields as columns. Tenants missing from that DataFrame get no groups. If ``as_of`` is None,
the DataFrame must also provide each tenant's date in an ``as_of`` column.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.hubs import filter_by_hub_keys, with_business_keys
from shelfgap.operators.joins import skew_safe_join
from shelfgap.operators.ranking import histogram, percentiles
from shelfgap.operators.versions import current_rows
from shelfgap.vocabulary import EXTERNAL, SERIES_DAY_KEY, SERIES_KEY

ITEM = ["tenant", "item_hk"]
PEER_GROUP = [*ITEM, "tier"]
MEMBER = [*SERIES_KEY, "tier"]
SLOW, MIDDLE, TOP = "slow", "middle", "top"


@dataclass(frozen=True)
class GroupingRule:
    """Parameters for building peer groups and detecting outliers within them."""

    p_high: Decimal = Decimal("0.8")
    """Days above this percentile of an item's daily units are in the top tier."""
    p_mid: Decimal = Decimal("0.6")
    """Remaining days above this percentile are in the middle tier."""
    p_member: Decimal = Decimal("0.8")
    """Percentile of a tier's per-store day counts that a store must reach to be a member."""
    min_days_ratio: Decimal = Decimal("0.4")
    """A tier forms a group only if its membership threshold is at least this fraction of the lookback period."""
    min_qty: int = 3
    """Items whose middle threshold is below this many units sell too slowly to group."""
    weeks: int = 12
    """Length of the lookback period."""
    multiplier: Decimal = Decimal(1)
    """Number of interquartile ranges below the first quartile at which a member is an outlier."""


DEFAULT_RULE = GroupingRule()
Rules = GroupingRule | DataFrame
AsOf = date | None


def with_rule_columns(df: DataFrame, rules: Rules, *fields: str) -> DataFrame:
    """Add the named ``fields`` of each row's rule as columns."""
    if isinstance(rules, GroupingRule):
        return df.withColumns({name: F.lit(getattr(rules, name)) for name in fields})
    return df.join(rules.select("tenant", *fields), "tenant")


def within_weeks(versions: DataFrame, as_of: date, weeks: int) -> DataFrame:
    """Filter to the ``weeks`` weeks ending on ``as_of``, using a predicate that is pushed down to the scan."""
    lookback_days = min(7 * weeks, as_of.toordinal())
    return versions.filter(
        F.col("sales_dt").between(F.date_sub(F.lit(as_of), lookback_days - 1), as_of)
    )


def grouping_input(
    versions: DataFrame,
    measure: str,
    stores: DataFrame,
    items: DataFrame,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULE,
) -> DataFrame:
    """Return the current, non-negative ``measure`` as ``qty``, for the lookback period and keys present in the hubs."""
    if isinstance(rules, GroupingRule):
        recent = within_weeks(versions, as_of, rules.weeks)
    else:
        dated_rules = (
            rules if as_of is None else rules.withColumn("as_of", F.lit(as_of))
        )
        age = F.datediff("as_of", "sales_dt")
        recent = with_rule_columns(versions, dated_rules, "weeks", "as_of").filter(
            (age >= 0) & (age / 7 < F.col("weeks"))
        )
    current = current_rows(
        recent.select(*SERIES_DAY_KEY, "load_ts", F.col(measure).alias("qty"))
    )
    return filter_by_hub_keys(
        current.filter(F.col("qty") >= 0).select(*SERIES_DAY_KEY, "qty"), stores, items
    )


def velocity_tiers(quantities: DataFrame, rules: Rules = DEFAULT_RULE) -> DataFrame:
    """Label each :func:`grouping_input` row slow, middle or top, using its item's percentiles over all stores and days."""
    counts = with_rule_columns(
        histogram(quantities, ITEM, "qty"), rules, "p_mid", "p_high", "min_qty"
    )
    quantiles = {"mid_threshold": F.col("p_mid"), "top_threshold": F.col("p_high")}
    thresholds = percentiles(counts, [*ITEM, "min_qty"], quantiles).drop("n")
    tier = (
        F.when(F.col("mid_threshold") < F.col("min_qty"), SLOW)
        .when(F.col("qty") > F.col("top_threshold"), TOP)
        .when(F.col("qty") > F.col("mid_threshold"), MIDDLE)
        .otherwise(SLOW)
    )
    return skew_safe_join(quantities, thresholds, ITEM).withColumn("tier", tier)


def tier_membership(tiers: DataFrame, rules: Rules = DEFAULT_RULE) -> DataFrame:
    """Return the stores that spent the most days in each tier of an item. A store can be in both tiers.

    The minimum day count applies to the tier's membership threshold, not to individual stores, so a
    tier with few consistent stores has no members at all.
    """
    tier_days = (
        tiers.filter(F.col("tier") != SLOW)
        .groupBy(*MEMBER, "min_qty", "mid_threshold", "top_threshold")
        .agg(F.count("*").cast("int").alias("days_in_tier"))
    )
    counts = with_rule_columns(
        histogram(tier_days, PEER_GROUP, "days_in_tier"),
        rules,
        "p_member",
        "weeks",
        "min_days_ratio",
    )
    counts = counts.withColumn("min_days", F.col("weeks") * F.col("min_days_ratio") * 7)
    thresholds = percentiles(
        counts, [*PEER_GROUP, "min_days"], {"membership_threshold": F.col("p_member")}
    )
    eligible_tiers = thresholds.filter(
        F.col("membership_threshold") >= F.col("min_days")
    ).drop("n", "min_days")
    return skew_safe_join(tier_days, eligible_tiers, PEER_GROUP).filter(
        F.col("days_in_tier") >= F.col("membership_threshold")
    )


def peer_groups(
    versions: DataFrame,
    measure: str,
    stores: DataFrame,
    items: DataFrame,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULE,
) -> DataFrame:
    """Return the members of every peer group based on ``measure``, either forecast or actual units."""
    quantities = grouping_input(versions, measure, stores, items, as_of, rules)
    members = tier_membership(velocity_tiers(quantities, rules), rules)
    return with_business_keys(members, stores, items).select(
        *MEMBER,
        "store_nbr",
        "item_nbr",
        F.lit(EXTERNAL).alias("source"),
        "min_qty",
        F.col("mid_threshold").cast("double"),
        F.col("top_threshold").cast("double"),
        "days_in_tier",
        "membership_threshold",
    )


def peer_group_changes(old_groups: DataFrame, new_groups: DataFrame) -> DataFrame:
    """Report which stores joined, left or stayed in each group between two refreshes."""
    before = old_groups.select(*MEMBER, F.col("days_in_tier").alias("old_days"))
    after = new_groups.select(*MEMBER, F.col("days_in_tier").alias("new_days"))
    change_type = (
        F.when(F.col("old_days").isNull(), "joined")
        .when(F.col("new_days").isNull(), "left")
        .otherwise("stayed")
    )
    return before.join(after, MEMBER, "full").select(
        *MEMBER, change_type.alias("change"), "old_days", "new_days"
    )
