"""Reference SQL for :mod:`shelfgap.queries.jobs`."""

from shelfgap.queries import common_sql as sql
from shelfgap.queries.common_sql import UP_TO_WATERMARK, KEY, AFTER_WATERMARK

LISTED_TENANTS = """(
    SELECT DISTINCT replace(replace(lower(list_entry), '-', ''), ' ', '') AS tenant
    FROM tenant_configs WHERE list_entry IS NOT NULL)"""


def _config_param(
    field: str, default: str, pattern: str, sql_type: str, constraint: str
) -> str:
    raw_value = f"coalesce(json_extract_string(config, '$.groupParameters.{field}'), '{default}')"
    typed_value = f"TRY_CAST({raw_value} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({raw_value}, '{pattern}') AND {typed_value} {constraint} THEN {typed_value} END"


def _decimal_param(field: str, default: str, constraint: str = "<= 1") -> str:
    return _config_param(
        field, default, r"[0-9]+\.?[0-9]*|\.[0-9]+", "DECIMAL(19,10)", constraint
    )


def _integer_param(field: str, default: str) -> str:
    return _config_param(field, default, "[0-9]+", "INTEGER", "> 0")


_SETTINGS = f"""(
    SELECT tenant, config IS NOT NULL AS readable, json_extract_string(config, '$.countryCode') AS country_code,
           coalesce(json_extract_string(config, '$.StatusLOESS') = 'ON', false) AS loess_on,
           coalesce(json_extract_string(config, '$.StatusDRFE') = 'ON', false) AS drfe_on,
           {_decimal_param("percentile_high", "0.8")} AS p_high, {_decimal_param("percentile_low", "0.6")} AS p_mid,
           {_decimal_param("group_filter_percentile", "0.8")} AS p_member,
           {_decimal_param("min_days_ratio", "0.4")} AS min_days_ratio,
           {_integer_param("minimum_pos", "3")} AS min_qty, {_integer_param("week_number", "12")} AS weeks,
           {_decimal_param("membership_multipler", "1", ">= 0")} AS multiplier,
           readable AND p_high + p_mid + p_member + min_days_ratio + min_qty + weeks + multiplier IS NOT NULL AS valid,
           drfe_on AND coalesce(low_expected_allowed, false) AS low_expected_on
    FROM (SELECT *, CASE WHEN json_type(TRY_CAST(config_json AS JSON)) = 'OBJECT' THEN config_json END AS config
          FROM tenant_configs))"""

CONFIGURED_RULES = f"(SELECT * FROM {_SETTINGS} WHERE valid)"

TENANT_SETTINGS = f"""
SELECT tenant, readable, valid, country_code, loess_on, drfe_on, CAST(p_high AS DOUBLE) AS p_high,
       CAST(p_mid AS DOUBLE) AS p_mid, CAST(p_member AS DOUBLE) AS p_member,
       CAST(min_days_ratio AS DOUBLE) AS min_days_ratio, min_qty, weeks, CAST(multiplier AS DOUBLE) AS multiplier
FROM {_SETTINGS}"""

ARRIVAL_MANIFEST = """
SELECT marker_path, 'infomart' AS layer, replace(string_split(marker_path, '/')[1], '-', '_') AS tenant,
       strftime(moment, '%Y%m%d%H%M%S') AS batch_ts, strftime(moment, '%m/%d/%Y %H:%M:%S') AS batch_time
FROM (SELECT DISTINCT marker_path,
             left(string_split(string_split(marker_path, '/')[-1], '_')[-2] || '000000', 14) AS stamp,
             CASE WHEN regexp_full_match(stamp, '[0-9]{14}') AND stamp NOT LIKE '0000%'
                  THEN try_strptime(stamp, '%Y%m%d%H%M%S') END AS moment
      FROM load_log WHERE marker_path IS NOT NULL)"""


def _run_input_ctes(run: str, fact_filter: str, load_filter: str) -> str:
    """Build CTEs for the facts visible to ``run`` and its pending dates for each feature flag."""
    date_ctes = ", ".join(
        f"""{run}_{flag}_dates AS MATERIALIZED (
                SELECT tenant, sales_dt FROM {sql.logged(load_filter)} JOIN settings USING (tenant) WHERE {flag}_on)"""
        for flag in ("loess", "drfe", "low_expected")
    )
    return f"""{run}_sales AS MATERIALIZED {sql.current("pos_daily", fact_filter)},
               {run}_prices AS MATERIALIZED {sql.current("unit_prices", fact_filter)},
               {run}_drfe AS MATERIALIZED {sql.current("external_forecasts", fact_filter)}, {date_ctes}"""


def _losses(run: str, source: str) -> str:
    return sql.valued(
        f"{run}_{source}", f"{run}_sales", f"{run}_prices", f"{run}_{source}_dates"
    )


def _alerts_for_run(run: str) -> str:
    """Build a subquery for all alerts that ``run`` raises on its pending dates."""
    sales, prices = f"{run}_sales", f"{run}_prices"
    alert_queries = []
    for source in ("loess", "drfe"):
        baseline = f"{run}_{source}"
        dates = f"{run}_{source}_dates"
        alert_queries += [
            f"SELECT * FROM {sql.cleanup_alerts(source, sql.stock_and_demand(baseline, sales, prices, dates))}",
            f"SELECT *, NULL FROM {sql.availability_alerts(source, f'{run}_{source}_losses', baseline, sales, dates)}",
        ]
    outliers = sql.low_outliers(
        sql.member_days("members", f"{run}_drfe", prices, f"{run}_low_expected_dates"),
        "rules",
    )
    alert_queries.append(
        f"""SELECT * EXCLUDE (store_nbr, item_nbr), NULL FROM {sql.low_expected_alerts(outliers, sales)}
            QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY lost_sales_amt DESC NULLS LAST) = 1"""
    )
    return f"({' UNION ALL '.join(alert_queries)})"


def backfill(load_filter: str) -> str:
    """Build CTEs for an initial load of the rows matching ``load_filter``; ``first_alerts`` holds the result."""
    return f"""
        settings AS MATERIALIZED {_SETTINGS}, rules AS (SELECT * FROM settings WHERE valid),
        {_run_input_ctes("first", load_filter, load_filter)},
        first_loess AS MATERIALIZED {sql.builtin_baseline("first_sales", "first_loess_dates")},
        members AS MATERIALIZED {sql.peer_groups("first_drfe", "baseline_qty", "rules")},
        first_loess_losses AS MATERIALIZED {_losses("first", "loess")},
        first_drfe_losses AS MATERIALIZED {_losses("first", "drfe")},
        first_alerts AS {_alerts_for_run("first")}"""


RUN_BACKFILL = f"WITH {backfill('true')} SELECT * FROM first_alerts"


def _merged_lost_sales(source: str) -> str:
    return f"""(SELECT * FROM first_{source}_losses
                UNION ALL SELECT * FROM {_losses("daily", source)} ANTI JOIN first_{source}_losses USING ({KEY}))"""


# CTEs for an initial load followed by a daily run; ``daily_alerts`` holds the merged result.
TWO_RUN_CTES = f"""
{backfill(UP_TO_WATERMARK)}, {_run_input_ctes("daily", "true", AFTER_WATERMARK)},
daily_loess AS (SELECT * FROM first_loess),
daily_loess_losses AS {_merged_lost_sales("loess")},
daily_drfe_losses AS {_merged_lost_sales("drfe")},
replaced AS (SELECT *, 'LowExpectedSales' AS alert_type FROM daily_low_expected_dates),
daily_alerts AS (
    SELECT * EXCLUDE (run)
    FROM (SELECT *, 1 AS run FROM first_alerts ANTI JOIN replaced USING (tenant, sales_dt, alert_type)
          UNION ALL SELECT *, 2 FROM {_alerts_for_run("daily")})
    QUALIFY run = max(run) OVER (PARTITION BY {KEY}, source, alert_type))"""

RUN_DAILY = f"WITH {TWO_RUN_CTES} SELECT * FROM daily_alerts"

# Alerts under each tenant's config when baselines and lost sales are available for every sales date.
ALERTS_WITH_FULL_LOOKBACK = f"""
WITH settings AS MATERIALIZED {_SETTINGS}, rules AS (SELECT * FROM settings WHERE valid),
{_run_input_ctes("any", "true", "true")},
sold AS (SELECT DISTINCT tenant, sales_dt - unnest([0, 1]) AS sales_dt FROM pos_daily),
any_loess AS MATERIALIZED {sql.builtin_baseline("any_sales", "sold")},
members AS MATERIALIZED {sql.peer_groups("any_drfe", "baseline_qty", "rules")},
any_loess_losses AS MATERIALIZED {sql.valued("any_loess", "any_sales", "any_prices", "sold")},
any_drfe_losses AS MATERIALIZED {sql.valued("any_drfe", "any_sales", "any_prices", "sold")}
SELECT * FROM {_alerts_for_run("any")}"""

MULTI_TENANT_ALERTS = f"""
SELECT tenant, source, alert_type,
       CASE WHEN NOT coalesce(readable, false) THEN 'no_config'
            WHEN CASE WHEN alert_type = 'LowExpectedSales' THEN source = 'drfe' AND low_expected_on
                      WHEN source = 'drfe' THEN drfe_on ELSE loess_on END THEN 'done'
            ELSE 'off' END AS status,
       coalesce(alerts, 0) AS alerts, coalesce(stores, 0) AS stores, coalesce(lost_sales_amt, 0) AS lost_sales_amt
FROM (SELECT *, unnest(['OnShelfAvailability', 'Inv Cleanup', 'LowExpectedSales']) AS alert_type
      FROM (SELECT tenant, unnest(['loess', 'drfe']) AS source FROM {LISTED_TENANTS}))
LEFT JOIN {_SETTINGS} USING (tenant)
LEFT JOIN (SELECT tenant, source, alert_type, count(*) AS alerts, count(DISTINCT store_hk) AS stores,
                  sum(lost_sales_amt) AS lost_sales_amt
           FROM ({RUN_BACKFILL}) GROUP BY ALL) USING (tenant, source, alert_type)"""

RESUME_AFTER_STOP = f"""
SELECT stage, tenant, sales_dt, count(*) AS stored_rows, sum(lost_sales_amt) AS lost_sales_amt, watermark
FROM (SELECT 'lost_sales' AS stage, tenant, sales_dt, lost_sales_amt FROM {sql.LOST_SALES}
      UNION ALL SELECT 'osa', tenant, sales_dt, lost_sales_amt FROM {sql.EXTERNAL_ALERTS}
      UNION ALL SELECT 'cleanup', tenant, sales_dt, lost_sales_amt
      FROM {sql.cleanup_alerts("drfe", sql.stock_and_demand())})
JOIN (SELECT tenant, max(load_ts) AS watermark FROM load_log GROUP BY ALL) USING (tenant)
GROUP BY ALL"""
