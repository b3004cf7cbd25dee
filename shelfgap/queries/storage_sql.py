"""Reference SQL for :mod:`shelfgap.queries.storage`."""

from shelfgap.queries.common_sql import (
    UP_TO_WATERMARK,
    KEY,
    LOGGED,
    PENDING,
    SALES,
    SERIES,
    current,
)
from shelfgap.queries.jobs_sql import LISTED_TENANTS

TYPED_CSV_ROUND_TRIP = "SELECT *, count(*) AS copies FROM pos_daily GROUP BY ALL"

SNAPSHOT_TABLE = f"SELECT * FROM {current('pos_daily', UP_TO_WATERMARK)}"

APPEND_AND_SCAN_PARTITIONS = f"""
SELECT {KEY}, 'drfe' AS source, count(*) AS stored_rows, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM external_forecasts JOIN {PENDING} USING (tenant, sales_dt) GROUP BY ALL"""

OVERWRITE_PARTITIONS = f"""
SELECT * FROM {current("pos_daily", UP_TO_WATERMARK)} ANTI JOIN {PENDING} USING (tenant, sales_dt)
UNION ALL SELECT * FROM {SALES} SEMI JOIN {PENDING} USING (tenant, sales_dt)"""

CREATE_MART = f"""
SELECT tenant, table_name,
       CASE WHEN table_name LIKE '%baseline' THEN 'sales_dt' WHEN table_name LIKE '%groups' THEN 'source,tier'
            ELSE 'sales_dt,source' END AS layout,
       coalesce(stored_rows, 0) AS stored_rows, coalesce(current_rows, 0) AS current_rows
FROM (SELECT tenant, unnest(['loess_baseline', 'external_baseline', 'lost_sales', 'osa_alerts', 'cleanup_alerts',
                             'low_expected_alerts', 'intervention_effects', 'low_expected_groups',
                             'invalid_alert_groups']) AS table_name
      FROM {LISTED_TENANTS})
LEFT JOIN (SELECT tenant, 'external_baseline' AS table_name, count(*) AS stored_rows,
                  count(DISTINCT (store_hk, item_hk, sales_dt)) AS current_rows
           FROM external_forecasts GROUP BY tenant) USING (tenant, table_name)"""

EXACT_TABLE_STATS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count({column}) AS null_rows, CAST(max(length({column})) AS INTEGER) AS max_length,
               count(DISTINCT {column}) AS distinct_values FROM {table}"""
    for table in ("pos_daily", "unit_prices", "external_forecasts")
    for column in ("store_hk", "item_hk")
)

RECONCILE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, tenant, sales_dt, count(*) AS total_rows FROM {table} GROUP BY ALL"
    for table in ("pos_daily", "unit_prices", "external_forecasts")
)

SALES_INPUT_AUDIT = f"""
SELECT tenant, sales_dt, raw_rows, raw_rows - versions AS repeated_rows, versions - count(*) AS superseded_rows,
       count(*) AS current_rows, count(*) - count(pos_qty) AS null_qty, count(*) FILTER (pos_qty < 0) AS negative_qty,
       count(*) FILTER (on_hand_qty < 0) AS negative_stock, count(*) - count(priced) AS no_price,
       count(*) - count(forecast) AS no_forecast, count(*) FILTER (store_nbr IS NULL OR item_nbr IS NULL) AS no_hub,
       count(listed) > 0 AS logged
FROM {SALES}
JOIN (SELECT tenant, sales_dt, count(*) AS raw_rows, count(DISTINCT (store_hk, item_hk, load_ts)) AS versions
      FROM pos_daily GROUP BY ALL) USING (tenant, sales_dt)
LEFT JOIN (SELECT DISTINCT {KEY}, true AS priced FROM unit_prices) USING ({KEY})
LEFT JOIN (SELECT DISTINCT {KEY}, true AS forecast FROM external_forecasts) USING ({KEY})
LEFT JOIN (SELECT *, true AS listed FROM {LOGGED}) USING (tenant, sales_dt)
LEFT JOIN store_hub USING (store_hk) LEFT JOIN item_hub USING (item_hk)
GROUP BY tenant, sales_dt, raw_rows, versions"""

REPORTING_GAPS = f"""
SELECT *, NOT EXISTS (SELECT 1 FROM pos_daily p WHERE p.tenant = gap.tenant AND p.store_hk = gap.store_hk
                                                  AND p.sales_dt BETWEEN gap_start AND gap_end) AS store_silent
FROM (SELECT {SERIES}, sales_dt + 1 AS gap_start,
             lead(sales_dt) OVER (PARTITION BY {SERIES} ORDER BY sales_dt) - 1 AS gap_end,
             CAST(gap_end - gap_start + 1 AS INTEGER) AS days
      FROM (SELECT DISTINCT {KEY} FROM pos_daily) QUALIFY days > 0) gap"""
