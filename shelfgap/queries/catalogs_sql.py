"""SQL specifications of :mod:`shelfgap.queries.catalogs`."""

from shelfgap.queries import common_sql as sql
from shelfgap.queries import field_work_sql, jobs_sql
from shelfgap.queries.common_sql import AS_OF, KEY, SALES
from shelfgap.queries.jobs_sql import LISTED_TENANTS


def _table_rows_after_run(
    run_number: int, prefix: str, baseline: str, alerts: str
) -> str:
    loss_queries = (
        f"SELECT {run_number}, 'lost_sales', tenant, '{source}', sales_dt, lost_sales_amt FROM {prefix}_{source}_losses"
        for source in ("loess", "drfe")
    )
    return f"""
        SELECT {run_number} AS run, 'loess_baseline' AS table_name, tenant, 'loess' AS source, sales_dt,
               baseline_qty AS measure
        FROM {baseline} UNION ALL {" UNION ALL ".join(loss_queries)}
        UNION ALL
        SELECT {run_number}, CASE alert_type WHEN 'OnShelfAvailability' THEN 'osa_alerts'
                              WHEN 'Inv Cleanup' THEN 'cleanup_alerts' ELSE 'low_expected_alerts' END,
               tenant, source, sales_dt, lost_sales_amt
        FROM {alerts}"""


LIVE_MART_CATALOG = f"""
WITH {jobs_sql.TWO_RUN_CTES},
later_loess AS (SELECT * FROM first_loess UNION ALL
                SELECT * FROM {sql.builtin_baseline("daily_sales", "daily_loess_dates")}
                ANTI JOIN first_loess USING ({KEY}))
SELECT run, tenant, table_name, source, sales_dt, count(*) AS current_rows, sum(measure) AS total
FROM ({_table_rows_after_run(1, "first", "first_loess", "first_alerts")}
      UNION ALL {_table_rows_after_run(2, "daily", "later_loess", "daily_alerts")})
SEMI JOIN {LISTED_TENANTS} USING (tenant) GROUP BY ALL"""


def _view_rows(source: str) -> str:
    losses = f"first_{source}_losses"
    dates = f"first_{source}_dates"
    stock = sql.stock_and_demand(
        f"first_{source}", "first_sales", "first_prices", dates
    )

    def build_zero_sales_streaks(min_baseline_qty: int, length: int) -> str:
        streak_ends = sql.completed_streaks(
            losses, f"pos_qty = 0 AND baseline_qty >= {min_baseline_qty}", length
        )
        return f"{losses} JOIN {streak_ends} USING ({KEY}) WHERE lost_sales_amt > 0"

    views = {
        "phantom_inventory": ("lost_sales_amt", build_zero_sales_streaks(1, 5)),
        "voids": ("lost_sales_amt", build_zero_sales_streaks(2, 2)),
        "slow_sales": (
            "TRY_CAST(recent_loss AS DECIMAL(15,2))",
            f"{sql.two_day_losses(losses)} JOIN {dates} USING (tenant, sales_dt) WHERE recent_loss > 0",
        ),
        "stocked_items": ("on_hand_qty", stock),
        "weekly_avg_units": (
            "weekly_millionths::DECIMAL(30,0) * 0.000001",
            f"{stock} WHERE weekly_millionths > 0",
        ),
    }
    return " UNION ALL ".join(
        f"SELECT {KEY}, '{source}' AS source, '{name}' AS view_name, ({measure})::DECIMAL(21,6) AS measure FROM {rows}"
        for name, (measure, rows) in views.items()
    )


PUBLISH_ALERT_VIEWS = f"""
WITH {jobs_sql.backfill("true")}
SELECT tenant, source, view_name, sales_dt, count(*) AS view_rows, count(DISTINCT store_hk) AS stores,
       sum(measure) AS total
FROM ({_view_rows("loess")} UNION ALL {_view_rows("drfe")}) SEMI JOIN {LISTED_TENANTS} USING (tenant) GROUP BY ALL"""

PUBLISH_REPORT_VIEWS = f"""
WITH weeks AS (
    SELECT *, week - 364 AS week_ly, (row_number() OVER (PARTITION BY delivery ORDER BY week))::INTEGER AS week_seq
    FROM (SELECT DISTINCT unnest([1, 2]) AS delivery,
                 unnest([{sql.week_start("day")}, date_trunc('week', day)::DATE]) AS week
          FROM (SELECT {AS_OF} - unnest(range(7, 365))::INTEGER AS day))),
sales AS (
    SELECT delivery, tenant, week, count(DISTINCT (store_hk, item_hk)) AS report_rows,
           sum(pos_amt) FILTER (sales_dt >= week) AS ty_pos_sales,
           sum(pos_amt) FILTER (sales_dt < week) AS ly_pos_sales,
           sum(on_hand_qty) FILTER (sales_dt >= week AND dayname(sales_dt) = 'Friday') AS ty_on_hand_qty,
           sum(on_hand_qty) FILTER (sales_dt < week AND dayname(sales_dt) = 'Friday') AS ly_on_hand_qty
    FROM {SALES} JOIN store_hub USING (store_hk) JOIN item_hub USING (item_hk)
    JOIN (SELECT *, week + unnest(range(7) || range(-364, -357))::INTEGER AS sales_dt FROM weeks) USING (sales_dt)
    GROUP BY ALL),
visits AS (
    SELECT delivery, tenant, week, count(*) AS interventions
    FROM ({field_work_sql.INTERVENTION_FEED}) JOIN weeks ON intervention_date BETWEEN week AND week + 6 GROUP BY ALL)
SELECT delivery, tenant, week, week_ly, week_seq, coalesce(report_rows, 0) AS report_rows, ty_pos_sales, ly_pos_sales,
       ty_on_hand_qty, ly_on_hand_qty, coalesce(interventions, 0) AS interventions
FROM (SELECT * FROM weeks, {LISTED_TENANTS})
LEFT JOIN sales USING (delivery, tenant, week) LEFT JOIN visits USING (delivery, tenant, week)"""
