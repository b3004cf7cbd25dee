"""Reference SQL for :mod:`shelfgap.queries.reporting`."""

from shelfgap.queries.common_sql import SALES, week_start

_DAYS = f"""(
    SELECT day_date, {week_start("day_date")} AS week_start
    FROM (SELECT CAST(unnest(generate_series(DATE '2019-01-01', make_date(year(max(sales_dt)), 12, 31),
                                             INTERVAL 1 DAY)) AS DATE) AS day_date
          FROM pos_daily))"""

CALENDAR_DIM = f"""
SELECT CAST(strftime(day_date, '%Y%m%d') AS INTEGER) AS day_id, day_date,
       strftime(day_date, '%A') AS day_wkday_nm, strftime(day_date, '%a') AS day_wkday_shnm,
       CAST(dayofyear(day_date) AS INTEGER) AS day_clndr_day_of_yr_num,
       CAST(month(day_date) AS INTEGER) AS clndr_mth_num,
       strftime(day_date, '%B') AS clndr_mth_nm, strftime(day_date, '%b') AS clndr_mth_shnm,
       CAST(quarter(day_date) AS INTEGER) AS clndr_qtr_num, 'Q' || quarter(day_date) AS clndr_qtr_nm,
       CAST(year(day_date) AS INTEGER) AS clndr_yr_num,
       CAST(date_trunc('month', day_date) AS DATE) AS clndr_mth_strt_date, last_day(day_date) AS clndr_mth_end_date,
       CAST(dense_rank() OVER (PARTITION BY year(day_date) ORDER BY week_start) AS INTEGER) AS clndr_wk_num,
       week_start AS clndr_wk_strt_date, week_start + 6 AS clndr_wk_end_date
FROM {_DAYS}"""

CALENDAR_LAST_YEAR = f"""
SELECT day_date, week_start, CAST(dense_rank() OVER (ORDER BY week_start) AS INTEGER) AS week_id,
       week_id - 52 AS week_id_prev, week_start - 364 AS week_start_ly
FROM {_DAYS} QUALIFY week_id > 52"""

SLIDING_52_WEEKS = f"""
SELECT tenant, CAST(row_number() OVER (PARTITION BY tenant ORDER BY week) AS INTEGER) AS week_seq,
       week, week - 364 AS week_ly
FROM (SELECT DISTINCT tenant, {week_start("day_date")} AS week
      FROM (SELECT tenant, as_of - CAST(unnest(range(7, 365)) AS INTEGER) AS day_date
            FROM (SELECT tenant, max(sales_dt) AS as_of FROM load_log GROUP BY ALL)))
WHERE week - 364 >= DATE '2019-12-28'"""

_WEEKS = f"""(
    SELECT tenant, {week_start("sales_dt")} AS week_start, store_nbr, item_nbr, sum(pos_amt) AS pos_sales,
           sum(pos_qty) AS pos_qty, max(on_hand_qty) FILTER (dayname(sales_dt) = 'Friday') AS on_hand_qty
    FROM {SALES} JOIN store_hub USING (store_hk) JOIN item_hub USING (item_hk) GROUP BY ALL)"""
_WEEK_NUMBER = "CAST(strftime(week_start, '%Y%m%d') AS INTEGER)"

WEEKLY_SALES = f"""
SELECT tenant, {_WEEK_NUMBER} AS week, store_nbr, item_nbr, pos_sales, pos_qty, on_hand_qty FROM {_WEEKS}"""

TY_LY_SALES = f"""
SELECT tenant, {_WEEK_NUMBER} AS week, store_nbr, item_nbr,
       ty.pos_sales AS ty_pos_sales, ty.pos_qty AS ty_pos_qty, ty.on_hand_qty AS ty_on_hand_qty,
       ly.pos_sales AS ly_pos_sales, ly.pos_qty AS ly_pos_qty, ly.on_hand_qty AS ly_on_hand_qty
FROM {_WEEKS} ty FULL JOIN (SELECT * REPLACE (week_start + 364 AS week_start) FROM {_WEEKS}) ly
USING (tenant, week_start, store_nbr, item_nbr)
WHERE week_start BETWEEN DATE '2023-06-24' AND DATE '2024-06-15'"""

LIKE_FOR_LIKE_GROWTH = f"""
SELECT *, CASE WHEN ly_pos_sales > 0 THEN CAST(ty_pos_sales - ly_pos_sales AS DOUBLE) / ly_pos_sales END AS growth
FROM (SELECT tenant, item_nbr, count(DISTINCT store_nbr) AS stores, count(*) AS store_weeks,
             sum(ty_pos_sales) AS ty_pos_sales, sum(ly_pos_sales) AS ly_pos_sales
      FROM ({TY_LY_SALES}) WHERE ty_pos_sales IS NOT NULL AND ly_pos_sales IS NOT NULL GROUP BY ALL)"""
