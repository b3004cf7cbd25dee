"""Reference SQL for :mod:`shelfgap.queries.lost_sales`."""

from shelfgap.queries import common_sql as sql
from shelfgap.queries.common_sql import FORECASTS, KEY, PRICES, SALES, LOST_SALES

LOST_SALES_VALUE = f"SELECT {KEY}, 'drfe' AS source, lost_sales_amt FROM {LOST_SALES}"

LOST_SALES_ROLLUP = f"""
SELECT tenant, ['item_week', 'item', 'week', 'tenant'][1 + grouping(item_hk, week_start)] AS level, item_hk, week_start,
       count(DISTINCT store_hk) AS stores, coalesce(sum(lost_sales_amt), 0) AS lost_sales_amt,
       count(pos_qty) FILTER (baseline_qty >= 1) AS expected_days,
       count(*) FILTER (baseline_qty >= 1 AND pos_qty = 0) AS zero_days,
       1 - zero_days / nullif(expected_days, 0) AS availability
FROM (SELECT *, {sql.week_start("sales_dt")} AS week_start FROM {LOST_SALES})
GROUP BY tenant, CUBE (item_hk, week_start)"""

UNPRICED_LOST_SALES = f"""
SELECT gap.*, known.sales_dt AS price_dt, unit_price, {sql.monetary_value("lost_qty", "unit_price")} AS lost_sales_amt
FROM (SELECT {KEY}, baseline_qty - pos_qty AS lost_qty
      FROM {SALES} JOIN {FORECASTS} USING ({KEY}) LEFT JOIN {PRICES} USING ({KEY})
      WHERE pos_qty < baseline_qty AND unit_price IS NULL) gap
ASOF LEFT JOIN (SELECT * FROM {PRICES} WHERE unit_price IS NOT NULL) known
ON {sql.series_join_condition("gap", "known")} AND gap.sales_dt > known.sales_dt"""


def _first_load_times(table: str) -> str:
    return f"(SELECT {KEY}, min(load_ts) AS first_ts FROM {table} GROUP BY ALL)"


def _version_at_valuation(table: str) -> str:
    return sql.current(f"{table} JOIN moments USING ({KEY})", "load_ts <= valued_ts")


RESTATEMENT_IMPACT = f"""
WITH moments AS (
    SELECT {KEY}, greatest(s.first_ts, p.first_ts, f.first_ts) AS valued_ts
    FROM {_first_load_times("pos_daily")} s JOIN {_first_load_times("unit_prices")} p USING ({KEY})
    JOIN {_first_load_times("external_forecasts")} f USING ({KEY}))
SELECT {KEY}, valued_ts, first_amt, current_amt
FROM (SELECT {KEY}, s.valued_ts, {sql.loss()} AS first_amt
      FROM {_version_at_valuation("pos_daily")} s JOIN {_version_at_valuation("unit_prices")} p USING ({KEY})
      JOIN {_version_at_valuation("external_forecasts")} f USING ({KEY}))
JOIN (SELECT {KEY}, {sql.loss()} AS current_amt FROM {SALES} JOIN {PRICES} USING ({KEY}) JOIN {FORECASTS} USING ({KEY}))
USING ({KEY})
WHERE first_amt IS DISTINCT FROM current_amt"""
