"""Reference SQL for the only fully deterministic query in :mod:`shelfgap.queries.learning`."""

from shelfgap.queries.common_sql import SALES, SERIES


def _factor_update_ctes(iteration: int) -> str:
    return f"""
        items_{iteration} AS MATERIALIZED (
            SELECT tenant, item_hk, coalesce(sum(qty) / nullif(sum(store_factor), 0), 0) AS item_rate
            FROM kept JOIN stores_{iteration - 1} USING (tenant, store_hk) GROUP BY ALL),
        stores_{iteration} AS MATERIALIZED (
            SELECT tenant, store_hk, coalesce(sum(qty) / nullif(sum(item_rate), 0), 0) AS store_factor
            FROM kept JOIN items_{iteration} USING (tenant, item_hk) GROUP BY ALL)"""


STORE_ITEM_DEMAND_FACTORS = f"""
WITH kept AS MATERIALIZED (SELECT {SERIES}, CAST(pos_qty AS DOUBLE) AS qty FROM {SALES} WHERE pos_qty >= 0),
stores_0 AS (SELECT DISTINCT tenant, store_hk, CAST(1 AS DOUBLE) AS store_factor FROM kept),
{", ".join(_factor_update_ctes(iteration) for iteration in range(1, 11))}
SELECT {SERIES}, store_factor, item_rate, store_factor * item_rate AS expected_qty, avg(qty) AS mean_qty
FROM kept JOIN stores_10 USING (tenant, store_hk) JOIN items_10 USING (tenant, item_hk) GROUP BY ALL"""
