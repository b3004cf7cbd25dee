"""Shared builders for the SQL specifications, in DuckDB's dialect over views named after the input tables.

Each query builder takes its input relations as table names or parenthesized subqueries, and
returns a parenthesized subquery. Rounding uses integer arithmetic, so the results are exact.
"""

SERIES = "tenant, store_hk, item_hk"
KEY = f"{SERIES}, sales_dt"
WATERMARK = "TIMESTAMPTZ '2024-06-22 00:00:00+00'"
AS_OF = "DATE '2024-06-28'"
PHANTOM_MESSAGE = "'Availability (Phantom Inventory/Book Stock Error)'"
VOID_MESSAGE = "'Availability (Voids)'"


def series_join_condition(left: str, right: str) -> str:
    """Build the condition that joins two table aliases on the series key."""
    return " AND ".join(
        f"{left}.{column} = {right}.{column}" for column in SERIES.split(", ")
    )


def week_start(day: str) -> str:
    """Build an expression for the Saturday on or before ``day``."""
    return f"({day} - CAST((dayofweek({day}) + 1) % 7 AS INTEGER))"


def monetary_value(quantity: str, price: str) -> str:
    """Build an expression for ``quantity`` times ``price``, rounded to cents and null on overflow."""
    return f"TRY_CAST(round(CAST({quantity} AS DECIMAL(20,2)) * {price}, 2) AS DECIMAL(15,2))"


def loss(
    baseline: str = "baseline_qty", sold: str = "pos_qty", price: str = "unit_price"
) -> str:
    """Build an expression for a row's lost sales amount."""
    shortfall = monetary_value(f"{baseline} - {sold}", price)
    return f"CASE WHEN {sold} < {baseline} AND {price} IS NOT NULL THEN {shortfall} ELSE 0 END"


def current(table: str, predicate: str = "true") -> str:
    """Select the latest row per key among the rows matching ``predicate``."""
    return f"""(SELECT * FROM {table} WHERE {predicate}
                QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY load_ts DESC) = 1)"""


def logged(predicate: str = "true") -> str:
    """Select the distinct tenant and date pairs from the load log rows matching ``predicate``."""
    return f"(SELECT DISTINCT tenant, sales_dt FROM load_log WHERE {predicate})"


UP_TO_WATERMARK = f"load_ts <= {WATERMARK}"
AFTER_WATERMARK = f"load_ts > {WATERMARK}"
SALES = current("pos_daily")
PRICES = current("unit_prices")
FORECASTS = current("external_forecasts")
LOGGED = logged()
PENDING = logged(AFTER_WATERMARK)


def forecast_targets(sales: str, dates: str) -> str:
    """Pair each series that has a sales row on ``dates`` with every target date 1 to 7 days after any of them."""
    return f"""(
        SELECT {SERIES}, target_dt
        FROM (SELECT DISTINCT {SERIES} FROM {sales} s JOIN {dates} d USING (tenant, sales_dt))
        JOIN (SELECT DISTINCT tenant, sales_dt + CAST(unnest(range(1, 8)) AS INTEGER) AS target_dt FROM {dates})
        USING (tenant))"""


def history_points(sales: str, dates: str) -> str:
    """Select the same-weekday sales history of each forecast target, numbered from oldest to newest."""
    return f"""(
        SELECT {SERIES}, target_dt, sales_dt AS history_dt,
               CAST(count(*) OVER (PARTITION BY {SERIES}, target_dt) AS INTEGER) AS n,
               CAST(row_number() OVER (PARTITION BY {SERIES}, target_dt ORDER BY sales_dt) AS INTEGER) AS x,
               CAST(coalesce(pos_qty, 0) AS DECIMAL(15,2)) AS y
        FROM (SELECT *, sales_dt + CAST(unnest(range(7, 85, 7)) AS INTEGER) AS target_dt FROM {sales})
        JOIN {forecast_targets(sales, dates)} USING ({SERIES}, target_dt))"""


def fitted_lines(points: str, group_key: str) -> str:
    """Fit a tricube-weighted least squares line per ``group_key``.

    The slope ``rise / denominator`` and intercept ``base / denominator`` are exact fractions in hundredths of a unit.
    """
    return f"""(
        SELECT {group_key}, n, sw * swxx - swx * swx AS denominator,
               sw * swxy - swx * swy AS rise, swxx * swy - swx * swxy AS base
        FROM (SELECT {group_key}, n, sum(w) AS sw, sum(w * x) AS swx, sum(w * x * x) AS swxx,
                     sum(w * cents) AS swy, sum(w * x * cents) AS swxy
              FROM (SELECT *, CAST(y * 100 AS HUGEINT) AS cents,
                           CAST(n * n * n - (n + 1 - x) * (n + 1 - x) * (n + 1 - x) AS HUGEINT) AS root,
                           root * root * root AS w
                    FROM {points})
              GROUP BY ALL))"""


TREND_PREDICTION = """CASE WHEN n >= 3 THEN TRY_CAST(
    CAST((2 * greatest(base + rise * (n + 1), 0) + denominator) // (2 * denominator) AS DECIMAL(30,0)) * 0.01
    AS DECIMAL(15,2)) END"""


def builtin_baseline(sales: str = SALES, dates: str = LOGGED) -> str:
    """Compute the built-in LOESS baseline."""
    return f"""(SELECT {SERIES}, target_dt AS sales_dt, {TREND_PREDICTION} AS baseline_qty
                FROM {fitted_lines(history_points(sales, dates), f"{SERIES}, target_dt")})"""


def valued(
    baseline: str = FORECASTS,
    sales: str = SALES,
    prices: str = PRICES,
    dates: str = LOGGED,
) -> str:
    """Inner join sales, prices and baselines for ``dates``, and compute the lost sales amount per key."""
    return f"""(
        SELECT {KEY}, pos_qty, on_hand_qty, baseline_qty, CAST({loss()} AS DECIMAL(15,2)) AS lost_sales_amt
        FROM {sales} s JOIN {prices} p USING ({KEY}) JOIN {baseline} b USING ({KEY})
        JOIN {dates} d USING (tenant, sales_dt))"""


def completed_streaks(daily_rows: str, condition: str, length: int) -> str:
    """Select the keys that end a streak of ``length`` consecutive calendar days matching ``condition``."""
    return f"""(
        SELECT {SERIES}, last_dt AS sales_dt
        FROM (SELECT {SERIES}, sales_dt + CAST(unnest(range({length})) AS INTEGER) AS last_dt
              FROM {daily_rows} WHERE {condition})
        GROUP BY ALL HAVING count(*) = {length})"""


def two_day_losses(lost_sales: str) -> str:
    """Compute the rolling two-day sum of lost sales per series as ``recent_loss``."""
    return f"""(
        SELECT {SERIES}, last_dt AS sales_dt, sum(lost_sales_amt) AS recent_loss
        FROM (SELECT {SERIES}, lost_sales_amt, sales_dt + unnest([0, 1]) AS last_dt FROM {lost_sales}) GROUP BY ALL)"""


def availability_alerts(
    source: str,
    lost_sales: str,
    baseline: str = FORECASTS,
    sales: str = SALES,
    dates: str = LOGGED,
) -> str:
    """Derive availability alerts for ``dates`` from ``lost_sales``, keeping the highest-priority alert per key."""
    phantom = completed_streaks(
        "facts", "pos_qty = 0 AND on_hand_qty > 0 AND baseline_qty >= 1", 5
    )
    voids = completed_streaks("facts", "pos_qty = 0 AND baseline_qty >= 2", 2)
    return f"""(
        WITH facts AS MATERIALIZED (
            SELECT {KEY}, l.lost_sales_amt, s.pos_qty, s.on_hand_qty, b.baseline_qty
            FROM {lost_sales} l JOIN {sales} s USING ({KEY}) LEFT JOIN {baseline} b USING ({KEY})),
        candidates AS (
            SELECT {KEY}, 1 AS priority, {PHANTOM_MESSAGE} AS alert_message, lost_sales_amt
            FROM facts JOIN {phantom} USING ({KEY}) WHERE lost_sales_amt > 0
            UNION ALL
            SELECT {KEY}, 2, {VOID_MESSAGE}, lost_sales_amt FROM facts JOIN {voids} USING ({KEY}) WHERE lost_sales_amt > 0
            UNION ALL
            SELECT {KEY}, 3, 'Slow Sales', TRY_CAST(recent_loss AS DECIMAL(15,2))
            FROM {two_day_losses("facts")} WHERE recent_loss > 0)
        SELECT {KEY}, '{source}' AS source, 'OnShelfAvailability' AS alert_type,
               alert_message, on_hand_qty, lost_sales_amt
        FROM candidates JOIN {sales} s USING ({KEY}) JOIN {dates} d USING (tenant, sales_dt)
        QUALIFY priority = min(priority) OVER (PARTITION BY {KEY}))"""


def stock_and_demand(
    baseline: str = FORECASTS,
    sales: str = SALES,
    prices: str = PRICES,
    dates: str = LOGGED,
) -> str:
    """Select the in-stock keys on ``dates`` that have a price row, with weekly demand in millionths of a unit."""
    return f"""(
        SELECT {KEY}, on_hand_qty, unit_price, CAST(days AS INTEGER) AS days,
               CASE WHEN cents > 0 THEN 7 * ((20000 * cents + days) // (2 * days)) END AS weekly_millionths
        FROM {sales} s JOIN {prices} p USING ({KEY}) JOIN {dates} d USING (tenant, sales_dt)
        JOIN (SELECT {SERIES}, last_dt AS sales_dt, count(*) AS days, CAST(sum(demand) * 100 AS HUGEINT) AS cents
              FROM (SELECT {SERIES}, sales_dt + CAST(unnest(range(22)) AS INTEGER) AS last_dt,
                           greatest(coalesce(pos_qty, 0), coalesce(baseline_qty, 0)) AS demand
                    FROM {sales} s LEFT JOIN {baseline} b USING ({KEY}))
              GROUP BY ALL) USING ({KEY})
        WHERE on_hand_qty > 0)"""


def cleanup_alerts(source: str, stock: str) -> str:
    """Derive inventory cleanup alerts from the output of :func:`stock_and_demand`."""
    on_hand_hundredths = "CAST(CAST(on_hand_qty AS DECIMAL(20,2)) * 100 AS HUGEINT)"
    return f"""(
        SELECT {KEY}, '{source}' AS source, 'Inv Cleanup' AS alert_type, '' AS alert_message, on_hand_qty,
               {monetary_value("on_hand_qty", "unit_price * 0.9")} AS lost_sales_amt,
               TRY_CAST(CAST((2000000 * {on_hand_hundredths} + weekly_millionths) // (2 * weekly_millionths) AS DECIMAL(30,0))
                        * 0.01 AS DECIMAL(15,2)) AS weeks_cover
        FROM {stock} WHERE weekly_millionths > 0)"""


DEFAULT_RULES = """(
    SELECT tenant, 0.8 AS p_high, 0.6 AS p_mid, 0.8 AS p_member, 0.4 AS min_days_ratio, 3 AS min_qty, 12 AS weeks,
           1 AS multiplier
    FROM (SELECT tenant FROM pos_daily UNION SELECT tenant FROM external_forecasts))"""


def grouping_rows(
    facts: str, measure: str, rules: str = DEFAULT_RULES, as_of: str = AS_OF
) -> str:
    """Select the input rows for peer grouping, joined to their tenant's rule."""
    return f"""(
        SELECT {KEY}, {measure} AS qty, store_nbr, item_nbr, p_high, p_mid, p_member, min_days_ratio, min_qty, weeks
        FROM {facts} f JOIN {rules} r USING (tenant) JOIN store_hub USING (store_hk) JOIN item_hub USING (item_hk)
        WHERE {measure} >= 0 AND {as_of} - sales_dt BETWEEN 0 AND 7 * CAST(weeks AS BIGINT) - 1)"""


def tiers(rows: str) -> str:
    """Add per-item percentile thresholds and a tier to each row of :func:`grouping_rows`."""
    return f"""(
        SELECT *, CASE WHEN mid < min_qty THEN 'slow' WHEN qty > top THEN 'top' WHEN qty > mid THEN 'middle'
                       ELSE 'slow' END AS tier
        FROM (SELECT *, max(CASE WHEN place = greatest(ceil(p_mid * n), 1) THEN qty END) OVER item AS mid,
                     max(CASE WHEN place = greatest(ceil(p_high * n), 1) THEN qty END) OVER item AS top
              FROM (SELECT *, row_number() OVER (PARTITION BY tenant, item_hk ORDER BY qty) AS place,
                           count(*) OVER (PARTITION BY tenant, item_hk) AS n
                    FROM {rows})
              WINDOW item AS (PARTITION BY tenant, item_hk)))"""


def peer_groups(
    facts: str, measure: str, rules: str = DEFAULT_RULES, as_of: str = AS_OF
) -> str:
    """Select the members of all peer groups."""
    return f"""(
        SELECT {SERIES}, tier, store_nbr, item_nbr, 'drfe' AS source, min_qty,
               CAST(mid AS DOUBLE) AS mid_threshold, CAST(top AS DOUBLE) AS top_threshold, days_in_tier,
               max(CASE WHEN place = greatest(ceil(p_member * n), 1) THEN days_in_tier END)
                   OVER (PARTITION BY tenant, item_hk, tier) AS membership_threshold
        FROM (SELECT *, row_number() OVER (PARTITION BY tenant, item_hk, tier ORDER BY days_in_tier) AS place,
                     count(*) OVER (PARTITION BY tenant, item_hk, tier) AS n
              FROM (SELECT {SERIES}, tier, store_nbr, item_nbr, min_qty, mid, top, p_member, weeks, min_days_ratio,
                           CAST(count(*) AS INTEGER) AS days_in_tier
                    FROM {tiers(grouping_rows(facts, measure, rules, as_of))} WHERE tier <> 'slow' GROUP BY ALL))
        QUALIFY days_in_tier >= membership_threshold AND membership_threshold >= min_days_ratio * weeks * 7)"""


def member_days(
    groups: str, forecasts: str = FORECASTS, prices: str = PRICES, dates: str = LOGGED
) -> str:
    """Select the baselines and prices on ``dates`` for the members of ``groups``."""
    return f"""(
        SELECT {KEY}, tier, store_nbr, item_nbr, baseline_qty, unit_price
        FROM {forecasts} f JOIN {prices} p USING ({KEY}) JOIN {dates} d USING (tenant, sales_dt)
        JOIN {groups} g USING ({SERIES}) WHERE baseline_qty IS NOT NULL)"""


def low_outliers(members: str, rules: str = DEFAULT_RULES) -> str:
    """Select the :func:`member_days` rows whose baseline is at or below their peer group's lower IQR fence."""
    return f"""(
        SELECT {KEY}, tier, store_nbr, item_nbr, baseline_qty, peers, q1, q2, q3, q1 - multiplier * (q3 - q1) AS fence,
               {monetary_value("q2 - baseline_qty", "unit_price")} AS lost_sales_amt
        FROM (SELECT *, len(sorted) AS peers, sorted[(peers + 3) // 4] AS q1, sorted[(peers + 1) // 2] AS q2,
                     sorted[(3 * peers + 3) // 4] AS q3
              FROM (SELECT *,
                           list_sort(list(baseline_qty) OVER (PARTITION BY tenant, item_hk, tier, sales_dt)) AS sorted
                    FROM {members}))
        JOIN {rules} r USING (tenant) WHERE baseline_qty <= fence)"""


def low_expected_alerts(outliers: str, sales: str = SALES) -> str:
    """Derive deduplicated alerts from the :func:`low_outliers` that have a matching sales row."""
    return f"""(
        SELECT DISTINCT {KEY}, 'drfe' AS source, 'LowExpectedSales' AS alert_type,
               'low expected sales' AS alert_message, on_hand_qty, lost_sales_amt, store_nbr, item_nbr
        FROM {outliers} o JOIN {sales} s USING ({KEY}))"""


LOST_SALES = valued()
EXTERNAL_ALERTS = availability_alerts("drfe", LOST_SALES)
BUILTIN_ALERTS = f"""(WITH own AS MATERIALIZED {builtin_baseline()}
                  SELECT * FROM {availability_alerts("loess", valued("own"), "own")})"""
