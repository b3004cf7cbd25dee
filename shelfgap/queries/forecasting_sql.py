"""SQL specifications of :mod:`shelfgap.queries.forecasting`."""

from shelfgap.queries import common_sql as sql
from shelfgap.queries.common_sql import (
    AS_OF,
    FORECASTS,
    KEY,
    LOGGED,
    TREND_PREDICTION,
    PENDING,
    SALES,
    SERIES,
)

FORECAST_GRID = f"""
SELECT * FROM {sql.forecast_targets("pos_daily", PENDING)} EXCEPT SELECT {KEY} FROM external_forecasts"""

SAME_WEEKDAY_HISTORY = f"SELECT * FROM {sql.history_points(SALES, PENDING)}"

TRICUBE_WEIGHTS = f"""
SELECT {SERIES}, target_dt, history_dt, n, n + 1 - x AS distance, x, y,
       CASE WHEN n > 1 THEN pow(1 - pow(distance / n, 3), 3) END AS weight
FROM {sql.history_points(SALES, PENDING)}"""

WEIGHTED_LINEAR_FIT = f"""
SELECT {SERIES}, target_dt, n, CASE WHEN abs(a) < 1e-8 THEN 0 ELSE a END AS slope,
       CASE WHEN abs(b) < 1e-8 THEN 0 ELSE b END AS intercept
FROM (SELECT *, CASE WHEN n >= 3 THEN rise / denominator / 100 END AS a,
             CASE WHEN n >= 3 THEN base / denominator / 100 END AS b
      FROM {sql.fitted_lines(sql.history_points(SALES, LOGGED), f"{SERIES}, target_dt")})"""

LOESS_BASELINE = (
    f"SELECT {KEY}, 'loess' AS source, baseline_qty FROM {sql.builtin_baseline()}"
)


def _fit_robust_line(points: str) -> str:
    return f"""(
        SELECT * EXCLUDE (w, mean_x, mean_y),
               sum(w * (x - mean_x) * (y - mean_y)) OVER (PARTITION BY {KEY})
                   / sum(w * (x - mean_x) * (x - mean_x)) OVER (PARTITION BY {KEY}) AS slope,
               mean_y - slope * mean_x AS intercept
        FROM (SELECT *, sum(w * x) OVER (PARTITION BY {KEY}) / sum(w) OVER (PARTITION BY {KEY}) AS mean_x,
                     sum(w * y) OVER (PARTITION BY {KEY}) / sum(w) OVER (PARTITION BY {KEY}) AS mean_y
              FROM {points}))"""


def _reweight_points(fitted_points: str) -> str:
    return f"""(
        SELECT {KEY}, n, x, y, base,
               base * pow(greatest(0, 1 - pow(r / (6 * greatest(median(r) OVER (PARTITION BY {KEY}), 0.5)), 2)), 2) AS w
        FROM (SELECT *, abs(y - intercept - slope * x) AS r FROM {fitted_points}))"""


ROBUST_LOESS_BASELINE = f"""
WITH numbered AS (
    SELECT {SERIES}, target_dt, CAST(coalesce(pos_qty, 0) AS DOUBLE) AS y,
           CAST(count(*) OVER (PARTITION BY {SERIES}, target_dt) AS INTEGER) AS n,
           row_number() OVER (PARTITION BY {SERIES}, target_dt ORDER BY sales_dt) AS x
    FROM (SELECT *, sales_dt + CAST(unnest(range(7, 85, 7)) AS INTEGER) AS target_dt FROM {SALES})
    WHERE target_dt - {AS_OF} BETWEEN 1 AND 7),
points AS (
    SELECT {SERIES}, target_dt AS sales_dt, n, x, y, pow(1 - pow((n + 1 - x) / n, 3), 3) AS base, base AS w
    FROM numbered WHERE n >= 3)
SELECT {KEY}, n,
       CASE WHEN intercept + slope * (n + 1) < 1e-6 THEN 0 ELSE intercept + slope * (n + 1) END AS baseline_qty
FROM {_fit_robust_line(_reweight_points(_fit_robust_line(_reweight_points(_fit_robust_line("points")))))} WHERE x = 1"""

DAILY_FORECAST_REPLAY = f"""
WITH runs AS (SELECT DISTINCT tenant, sales_dt, load_ts AS run_ts FROM load_log),
versions AS (
    SELECT *, lead(load_ts) OVER (PARTITION BY {KEY} ORDER BY load_ts) AS replaced_ts
    FROM (SELECT DISTINCT {KEY}, load_ts, coalesce(pos_qty, 0) AS y FROM pos_daily)),
attempts AS (
    SELECT {SERIES}, run_ts, target_dt
    FROM (SELECT DISTINCT {SERIES}, run_ts FROM versions JOIN runs USING (tenant, sales_dt) WHERE load_ts <= run_ts)
    JOIN (SELECT DISTINCT tenant, run_ts, sales_dt + CAST(unnest(range(1, 8)) AS INTEGER) AS target_dt FROM runs)
    USING (tenant, run_ts)),
seen AS (
    SELECT {SERIES}, target_dt, run_ts, sales_dt, y
    FROM attempts
    JOIN (SELECT *, sales_dt + CAST(unnest(range(7, 85, 7)) AS INTEGER) AS target_dt FROM versions)
    USING ({SERIES}, target_dt)
    WHERE load_ts <= run_ts AND (replaced_ts IS NULL OR replaced_ts > run_ts)
    QUALIFY run_ts = min(run_ts) OVER (PARTITION BY {SERIES}, target_dt)),
points AS (
    SELECT *, count(*) OVER (PARTITION BY {SERIES}, target_dt) AS n,
           row_number() OVER (PARTITION BY {SERIES}, target_dt ORDER BY sales_dt) AS x
    FROM seen)
SELECT {SERIES}, target_dt AS sales_dt, {TREND_PREDICTION} AS baseline_qty, run_ts
FROM {sql.fitted_lines("points", f"{SERIES}, target_dt, run_ts")}"""

SELECT_BASELINE = f"""
SELECT *, CAST(NULL AS VARCHAR) AS model_id FROM ({LOESS_BASELINE})
UNION ALL SELECT {KEY}, 'drfe', baseline_qty, model_id FROM {FORECASTS}"""

FORECAST_ACCURACY = f"""
SELECT *, CAST(abs_error AS DOUBLE) / CAST(nullif(actual_qty, 0) AS DOUBLE) AS wape
FROM (SELECT tenant, source, {sql.week_start("sales_dt")} AS week_start, count(*) AS scored,
             sum(abs(pos_qty)) AS actual_qty, sum(abs(baseline_qty - pos_qty)) AS abs_error,
             sum(baseline_qty - pos_qty) AS bias
      FROM ({SELECT_BASELINE}) JOIN {SALES} USING ({KEY})
      WHERE pos_qty IS NOT NULL AND baseline_qty IS NOT NULL GROUP BY ALL)"""

FORECAST_HORIZON = f"""
SELECT tenant, string_split(tenant, '_')[1] AS retailer, string_split(tenant, '_')[2] AS client,
       coalesce(strftime(newest + 7, '%Y%m%d'), '00010101') AS last_day,
       CASE WHEN newest IS NULL THEN '0' ELSE '7' END AS num_days
FROM tenant_configs
LEFT JOIN (SELECT * FROM (SELECT tenant, max(sales_dt) AS newest FROM {PENDING} GROUP BY ALL) batch
           WHERE NOT EXISTS (SELECT 1 FROM pos_daily p WHERE p.tenant = batch.tenant AND p.sales_dt > newest))
USING (tenant)"""
