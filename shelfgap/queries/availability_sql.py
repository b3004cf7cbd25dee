"""SQL specifications of :mod:`shelfgap.queries.availability`."""

from shelfgap.queries import common_sql as sql
from shelfgap.queries.common_sql import (
    UP_TO_WATERMARK,
    EXTERNAL_ALERTS,
    KEY,
    BUILTIN_ALERTS,
    PENDING,
    PHANTOM_MESSAGE,
    SERIES,
    LOST_SALES,
    VOID_MESSAGE,
)

OSA_ALERTS = f"SELECT * FROM {EXTERNAL_ALERTS}"

LOESS_OSA_ALERTS = f"SELECT * FROM {BUILTIN_ALERTS}"

OSA_ALERT_HISTORY = f"""
WITH sales_then AS {sql.current("pos_daily", UP_TO_WATERMARK)},
forecasts_then AS {sql.current("external_forecasts", UP_TO_WATERMARK)},
first_losses AS MATERIALIZED
    {sql.valued("forecasts_then", "sales_then", sql.current("unit_prices", UP_TO_WATERMARK), sql.logged(UP_TO_WATERMARK))},
all_losses AS (SELECT * FROM first_losses
               UNION ALL SELECT * FROM {sql.valued(dates=PENDING)} ANTI JOIN first_losses USING ({KEY})),
first_run AS MATERIALIZED
    {sql.availability_alerts("drfe", "first_losses", "forecasts_then", "sales_then", sql.logged(UP_TO_WATERMARK))},
second_run AS (SELECT * FROM {sql.availability_alerts("drfe", "all_losses", dates=PENDING)}
               EXCEPT SELECT * FROM first_run)
SELECT {KEY}, run, alert_message, on_hand_qty, lost_sales_amt, run = max(run) OVER (PARTITION BY {KEY}) AS is_current
FROM (SELECT *, 1 AS run FROM first_run UNION ALL SELECT *, 2 FROM second_run)"""

REPAIR_STALE_ALERTS = f"""
SELECT {KEY}, CASE WHEN o.run IS NULL THEN 'added' WHEN n.source IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       o.alert_message AS old_alert_message, n.alert_message AS new_alert_message,
       o.on_hand_qty AS old_on_hand_qty, n.on_hand_qty AS new_on_hand_qty,
       o.lost_sales_amt AS old_lost_sales_amt, n.lost_sales_amt AS new_lost_sales_amt
FROM (SELECT * FROM ({OSA_ALERT_HISTORY}) WHERE is_current) o FULL JOIN {EXTERNAL_ALERTS} n USING ({KEY})
WHERE o.alert_message IS DISTINCT FROM n.alert_message OR o.on_hand_qty IS DISTINCT FROM n.on_hand_qty
   OR o.lost_sales_amt IS DISTINCT FROM n.lost_sales_amt"""

_ANY_STOCK_STREAKS = sql.completed_streaks(
    LOST_SALES, "pos_qty = 0 AND baseline_qty >= 1", 5
)
_IN_STOCK_STREAKS = sql.completed_streaks(
    LOST_SALES, "pos_qty = 0 AND baseline_qty >= 1 AND on_hand_qty > 0", 5
)

PHANTOM_INVENTORY = f"""
SELECT {KEY}, {PHANTOM_MESSAGE} AS alert_message, 1 AS priority, lost_sales_amt
FROM {LOST_SALES} JOIN {_IN_STOCK_STREAKS} USING ({KEY}) WHERE lost_sales_amt > 0"""

PHANTOM_INVENTORY_ANY_STOCK = f"""
SELECT {KEY}, {PHANTOM_MESSAGE} AS alert_message, 1 AS priority, lost_sales_amt, coalesce(passes, false) AS stocked
FROM {LOST_SALES} JOIN {_ANY_STOCK_STREAKS} USING ({KEY})
LEFT JOIN (SELECT *, true AS passes FROM {_IN_STOCK_STREAKS}) USING ({KEY}) WHERE lost_sales_amt > 0"""

AVAILABILITY_VOIDS = f"""
SELECT {KEY}, {VOID_MESSAGE} AS alert_message, 2 AS priority, lost_sales_amt
FROM {LOST_SALES} JOIN {sql.completed_streaks(LOST_SALES, "pos_qty = 0 AND baseline_qty >= 2", 2)} USING ({KEY})
WHERE lost_sales_amt > 0"""

SLOW_SALES = f"""
SELECT {KEY}, 'Slow Sales' AS alert_message, 3 AS priority, TRY_CAST(recent_loss AS DECIMAL(15,2)) AS lost_sales_amt
FROM {sql.two_day_losses(LOST_SALES)} JOIN {sql.LOGGED} USING (tenant, sales_dt) WHERE recent_loss > 0"""

PRIORITIZE_ALERTS = f"""
SELECT * FROM ({PHANTOM_INVENTORY} UNION ALL {AVAILABILITY_VOIDS} UNION ALL {SLOW_SALES})
QUALIFY priority = min(priority) OVER (PARTITION BY {KEY})"""

OUTAGE_EPISODES = f"""
WITH empty_days AS (SELECT * FROM {LOST_SALES} WHERE pos_qty = 0 AND baseline_qty >= 1),
starts AS (SELECT {SERIES}, sales_dt AS start_dt FROM empty_days EXCEPT SELECT {SERIES}, sales_dt + 1 FROM empty_days)
SELECT d.tenant, d.store_hk, d.item_hk, start_dt, max(sales_dt) AS end_dt, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (on_hand_qty > 0) AS INTEGER) AS stocked_days,
       sum(baseline_qty) AS lost_qty, sum(lost_sales_amt) AS lost_sales_amt
FROM empty_days d ASOF JOIN starts s ON {sql.series_join_condition("d", "s")} AND sales_dt >= start_dt GROUP BY ALL"""


def _alert_totals_for_threshold(run_days: int, min_baseline: int) -> str:
    streaks = sql.completed_streaks(
        "facts",
        f"pos_qty = 0 AND on_hand_qty > 0 AND baseline_qty >= {min_baseline}",
        run_days,
    )
    return f"""SELECT tenant, {run_days} AS run_days, {min_baseline} AS min_baseline, count(*) AS alerts,
                      sum(lost_sales_amt) AS lost_sales_amt
               FROM facts JOIN {streaks} USING ({KEY}) WHERE lost_sales_amt > 0 GROUP BY tenant"""


PHANTOM_THRESHOLD_SWEEP = (
    f"WITH facts AS MATERIALIZED {LOST_SALES} "
    + " UNION ALL ".join(
        _alert_totals_for_threshold(run_days, min_baseline)
        for run_days in range(2, 8)
        for min_baseline in range(1, 4)
    )
)

STORE_ALERT_WORKLIST = f"""
SELECT tenant, store_nbr, sales_dt,
       CAST(row_number() OVER (PARTITION BY tenant, store_nbr, sales_dt
                               ORDER BY list_position([{PHANTOM_MESSAGE}, {VOID_MESSAGE}, 'Slow Sales'], alert_message),
                                        lost_sales_amt DESC NULLS LAST, item_nbr) AS INTEGER) AS place,
       item_nbr, alert_message, lost_sales_amt, count(*) OVER (PARTITION BY tenant, store_nbr, sales_dt) AS store_alerts
FROM {EXTERNAL_ALERTS} JOIN store_hub USING (store_hk) JOIN item_hub USING (item_hk) QUALIFY place <= 3"""

ALERT_SOURCE_AGREEMENT = f"""
SELECT tenant, coalesce(own.alert_message, 'none') AS loess_message,
       coalesce(outside.alert_message, 'none') AS drfe_message,
       count(*) AS alerts, coalesce(sum(own.lost_sales_amt), 0) AS loess_amt,
       coalesce(sum(outside.lost_sales_amt), 0) AS drfe_amt
FROM {BUILTIN_ALERTS} own FULL JOIN {EXTERNAL_ALERTS} outside USING ({KEY}) GROUP BY ALL"""

EXACT_ALERT_REACH = f"""
WITH alerts AS MATERIALIZED (SELECT *, {sql.week_start("sales_dt")} AS own_week FROM {EXTERNAL_ALERTS})
SELECT tenant, alert_message, week_start, count(*) AS alerts, count(DISTINCT store_hk) AS stores,
       count(DISTINCT (store_hk, item_hk)) AS shelves
FROM (SELECT *, own_week + unnest([0, 7, 14, 21]) AS week_start FROM alerts)
GROUP BY tenant, alert_message, week_start HAVING max(own_week) = week_start"""
