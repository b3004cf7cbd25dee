"""Reference SQL for :mod:`shelfgap.queries.peers`."""

from shelfgap.queries import common_sql as sql
from shelfgap.queries.common_sql import FORECASTS, KEY, SALES, SERIES
from shelfgap.queries.jobs_sql import CONFIGURED_RULES

_FORECAST_GROUPS = sql.peer_groups(FORECASTS, "baseline_qty")
_OUTLIERS = sql.low_outliers(sql.member_days(_FORECAST_GROUPS))

GROUPING_INPUT = f"SELECT {KEY}, qty FROM {sql.grouping_rows(SALES, 'pos_qty')}"

VELOCITY_TIERS = f"""
SELECT {KEY}, qty AS pos_qty, CAST(mid AS DOUBLE) AS mid_threshold, CAST(top AS DOUBLE) AS top_threshold, tier
FROM {sql.tiers(sql.grouping_rows(SALES, "pos_qty"))}"""

LOW_EXPECTED_GROUPS = f"SELECT * FROM {_FORECAST_GROUPS}"

INVALID_ALERT_GROUPS = f"SELECT * FROM {sql.peer_groups(SALES, 'pos_qty')}"

TIER_MEMBERSHIP = f"SELECT {SERIES}, tier, days_in_tier, membership_threshold FROM ({INVALID_ALERT_GROUPS})"

REFRESH_PEER_GROUPS = f"""
SELECT 'low_expected' AS grouping_type, * FROM {sql.peer_groups(FORECASTS, "baseline_qty", CONFIGURED_RULES)}
UNION ALL SELECT 'invalid_alert', * FROM {sql.peer_groups(SALES, "pos_qty", CONFIGURED_RULES)}"""

PEER_GROUP_CHANGES = f"""
WITH earlier AS {sql.peer_groups(FORECASTS, "baseline_qty", as_of="DATE '2024-05-03'")}, later AS {_FORECAST_GROUPS}
SELECT {SERIES}, tier,
       CASE WHEN earlier.days_in_tier IS NULL THEN 'joined' WHEN later.days_in_tier IS NULL THEN 'left'
            ELSE 'stayed' END AS change,
       earlier.days_in_tier AS old_days, later.days_in_tier AS new_days
FROM earlier FULL JOIN later USING ({SERIES}, tier)"""

PEER_BASELINES = f"SELECT * FROM {sql.member_days(_FORECAST_GROUPS)}"

IQR_LOW_OUTLIERS = f"SELECT {KEY}, tier, baseline_qty, peers, q1, q2, q3, fence, lost_sales_amt FROM {_OUTLIERS}"

LOW_EXPECTED_ALERTS = f"SELECT * FROM {sql.low_expected_alerts(_OUTLIERS)}"
