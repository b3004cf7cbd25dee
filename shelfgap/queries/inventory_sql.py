"""SQL specifications of :mod:`shelfgap.queries.inventory`."""

from shelfgap.queries.common_sql import (
    KEY,
    LOGGED,
    PRICES,
    SALES,
    cleanup_alerts,
    stock_and_demand,
)

STOCKED_ITEMS = f"""
SELECT {KEY}, on_hand_qty, unit_price
FROM {SALES} JOIN {PRICES} USING ({KEY}) JOIN {LOGGED} USING (tenant, sales_dt) WHERE on_hand_qty > 0"""

WEEKLY_AVG_UNITS = f"""
SELECT {KEY}, on_hand_qty, unit_price, days,
       CAST(CAST(weekly_millionths AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(21,6)) AS weekly_avg_qty
FROM {stock_and_demand()}"""

INVENTORY_CLEANUP_ALERTS = f"SELECT * FROM {cleanup_alerts('drfe', stock_and_demand())}"

EXCESS_STOCK_RANKING = f"""
SELECT tenant, item_hk, sales_dt,
       CAST(row_number() OVER (PARTITION BY tenant, item_hk, sales_dt
                               ORDER BY weeks_cover DESC, on_hand_qty DESC, store_hk) AS INTEGER) AS place,
       store_hk, weeks_cover, on_hand_qty, lost_sales_amt,
       count(*) OVER (PARTITION BY tenant, item_hk, sales_dt) AS stores
FROM ({INVENTORY_CLEANUP_ALERTS}) WHERE weeks_cover IS NOT NULL QUALIFY place <= 5"""
