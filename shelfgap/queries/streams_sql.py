"""Reference SQL for the final results of :mod:`shelfgap.queries.streams`."""

from shelfgap.queries import common_sql as sql
from shelfgap.queries.common_sql import FORECASTS, KEY, PRICES, SALES, SERIES
from shelfgap.queries.jobs_sql import ALERTS_WITH_FULL_LOOKBACK

RUN_DAILY_ON_ARRIVAL = ALERTS_WITH_FULL_LOOKBACK

_ALL_DATES_LOST_SALES = sql.valued(
    dates="(SELECT DISTINCT tenant, sales_dt FROM pos_daily)"
)

STREAM_ALERTS_ON_ARRIVAL = f"""
SELECT * FROM {sql.cleanup_alerts("drfe", sql.stock_and_demand())}
UNION ALL SELECT *, NULL FROM {sql.availability_alerts("drfe", _ALL_DATES_LOST_SALES)}"""

STREAM_CURRENT_FORECASTS = (
    f"SELECT {KEY}, load_ts, baseline_qty, model_id FROM {FORECASTS}"
)

STREAM_LOST_SALES = f"""
SELECT {KEY}, s.load_ts, {sql.loss()} AS lost_sales_amt
FROM {SALES} s JOIN {PRICES} USING ({KEY}) JOIN {FORECASTS} USING ({KEY})"""

STREAM_WEEKLY_SALES = f"""
SELECT tenant, item_hk, {sql.week_start("sales_dt")} AS week_start, count(*) AS store_days,
       sum(pos_amt) AS pos_sales, sum(pos_qty) AS pos_qty
FROM {SALES} GROUP BY ALL"""

STREAM_OPEN_OUTAGES = f"""
SELECT {SERIES}, last_dt, CAST(count(*) AS INTEGER) AS zero_days,
       max(on_hand_qty) FILTER (sales_dt = last_dt) AS on_hand_qty
FROM (SELECT * FROM (SELECT *, max(sales_dt) OVER (PARTITION BY {SERIES}) AS last_dt FROM {SALES}) WHERE pos_qty = 0
      QUALIFY row_number() OVER (PARTITION BY {SERIES} ORDER BY sales_dt DESC) = last_dt - sales_dt + 1)
GROUP BY {SERIES}, last_dt"""

STREAM_LOAD_MONITOR = f"""
SELECT tenant, load_day, count(*) AS loaded_rows, count(*) FILTER (load_day - sales_dt > 1) AS late_rows,
       CAST(max(load_day - sales_dt) AS INTEGER) AS max_delay, max(sales_dt) AS newest_sales_dt
FROM (SELECT DISTINCT {KEY}, load_ts, CAST(make_timestamp(epoch_us(load_ts)) AS DATE) AS load_day FROM pos_daily)
GROUP BY ALL"""
