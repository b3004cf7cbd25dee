"""Resolve which stages are enabled for each tenant and source."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, fields
from enum import StrEnum

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.peer_groups import GroupingRule
from shelfgap.operators.tenants import checked_configs
from shelfgap.sources.frames import create_literal_df
from shelfgap.vocabulary import EXTERNAL, LOESS, source_named

logger = logging.getLogger(__name__)

# The source value used in the watermarks of tenant-wide stages.
ALL_SOURCES = "all"

# Maximum (integer, fractional) digits for which multiplying by a row count or a quantity stays exact.
_SHARE_DIGITS = (1, 17)
_RULE_DIGITS = {
    "p_high": _SHARE_DIGITS,
    "p_mid": _SHARE_DIGITS,
    "p_member": _SHARE_DIGITS,
    "min_days_ratio": _SHARE_DIGITS,
    "multiplier": (10, 10),
}
_RULE_TYPES = {
    name: f"decimal({integer_digits + scale},{scale})"
    for name, (integer_digits, scale) in _RULE_DIGITS.items()
}
_RULE_TYPES |= {"min_qty": "int", "weeks": "int"}


class Stage(StrEnum):
    """A unit of work with its own watermark per tenant and source."""

    FORECAST = "forecast"
    LOST_SALES = "lost_sales"
    AVAILABILITY = "osa"
    CLEANUP = "cleanup"
    LOW_EXPECTED = "low_expected"
    COMPLETION = "completion"
    FORECAST_REQUEST = "forecast_request"
    OUTSIDE_FORECAST = "outside_forecast"


@dataclass(frozen=True)
class Tenant:
    """A tenant with a parseable configuration."""

    name: str
    duties: frozenset[tuple[Stage, str]]
    """The (stage, source) pairs enabled by the tenant's feature flags."""
    rule: GroupingRule | None
    """The peer-group rule, or None if a parameter is invalid."""


def _enabled_stage_sources(
    loess_on: bool, drfe_on: bool, low_expected_allowed: bool
) -> frozenset[tuple[Stage, str]]:
    common_stages = (Stage.LOST_SALES, Stage.AVAILABILITY, Stage.CLEANUP)
    enabled = set()
    if loess_on:
        enabled |= {(stage, LOESS) for stage in (*common_stages, Stage.FORECAST)}
    if drfe_on:
        enabled |= {
            (stage, EXTERNAL) for stage in (*common_stages, Stage.FORECAST_REQUEST)
        }
    if drfe_on and low_expected_allowed:
        enabled.add((Stage.LOW_EXPECTED, EXTERNAL))
    if enabled:
        enabled.add((Stage.COMPLETION, ALL_SOURCES))
    return frozenset(enabled)


def _parse_grouping_rule(config: Row) -> GroupingRule | None:
    """Parse the configured rule. Log a warning and return None if it is invalid or would lose precision."""
    if not config.valid:
        logger.warning(
            "tenant %s has invalid grouping parameters and gets no peer groups",
            config.tenant,
        )
        return None
    for name, (max_integer_digits, max_scale) in _RULE_DIGITS.items():
        integer_part, _, fractional_part = config[name].partition(".")
        if (
            len(integer_part.lstrip("0")) > max_integer_digits
            or len(fractional_part.rstrip("0")) > max_scale
        ):
            logger.warning(
                "tenant %s gets no peer groups: %s has too many digits",
                config.tenant,
                name,
            )
            return None
    return GroupingRule(
        *(field.type(config[field.name]) for field in fields(GroupingRule))
    )


def read_tenants(
    tenant_configs: DataFrame, names: Collection[str] | None = None
) -> list[Tenant]:
    """Return the runnable tenants in ``names`` (default: all). Configuration errors are logged, never raised."""
    configs = [
        row
        for row in checked_configs(tenant_configs).collect()
        if names is None or row.tenant in names
    ]
    for name in sorted(set(names or ()) - {row.tenant for row in configs}):
        logger.warning("tenant %s has no configuration and is skipped", name)
    tenants = []
    for row in configs:
        if not row.readable:
            logger.warning(
                "the configuration of tenant %s is no JSON object; the tenant is skipped",
                row.tenant,
            )
            continue
        tenants.append(
            Tenant(
                row.tenant,
                _enabled_stage_sources(
                    row.loess_on, row.drfe_on, row.low_expected_allowed
                ),
                _parse_grouping_rule(row),
            )
        )
    return tenants


def build_rules_df(spark: SparkSession, tenants: Iterable[Tenant]) -> DataFrame:
    """Return the valid peer-group rules as a DataFrame."""
    rows = [
        (tenant.name, *(str(getattr(tenant.rule, name)) for name in _RULE_TYPES))
        for tenant in tenants
        if tenant.rule
    ]
    raw_rules = create_literal_df(
        spark, rows, ", ".join(f"{name} string" for name in ("tenant", *_RULE_TYPES))
    )
    return raw_rules.selectExpr(
        "tenant",
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in _RULE_TYPES.items()
        ),
    )


def expand_loads_by_config(load_log: DataFrame, tenants: Iterable[Tenant]) -> DataFrame:
    """Expand each log row into one row per ``stage`` and ``source`` enabled for its tenant."""
    enabled_stages = [
        (tenant.name, stage.value, source)
        for tenant in tenants
        for stage, source in tenant.duties
    ]
    schema = "tenant string, stage string, source string"
    return load_log.join(
        create_literal_df(load_log.sparkSession, enabled_stages, schema), "tenant"
    )


def expand_loads_by_stage(
    load_log: DataFrame, source: str, *stages: Stage
) -> DataFrame:
    """Expand each log row into one row per stage in ``stages`` for ``source``, ignoring tenant configuration."""
    stage_col = F.explode(F.lit([stage.value for stage in stages])).alias("stage")
    return load_log.select("*", stage_col, F.lit(source_named(source)).alias("source"))
