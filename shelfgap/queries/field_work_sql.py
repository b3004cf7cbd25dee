"""SQL specifications of :mod:`shelfgap.queries.field_work`."""

from shelfgap.queries.common_sql import EXTERNAL_ALERTS, FORECASTS, KEY, SALES, SERIES

PRODUCT_REFERENCES = """
SELECT DISTINCT company_id, product_id, coalesce(c.parent_chain_id, chain_id) AS parent_chain_id,
       trim(replace(p.ref_external, chr(9), ''), ' ') AS ref_external
FROM product_codes p JOIN retail_chains c USING (chain_id) WHERE company_id IS NOT NULL"""

_RESPONSES = """(
    SELECT tenant, answer_id, visit_id, callfile_id, outlet_id, chain_ref_external, visit_date,
           c.full_name AS chain_name, coalesce(parent.full_name, c.full_name) AS parent_chain_name,
           coalesce(control_product_id, subject_product_id, 0) AS product_id,
           option_id, variant_code, parent_variant_code, response_value, company_id, c.chain_id, c.parent_chain_id
    FROM survey_answers JOIN store_visits v USING (response_id)
    JOIN retail_chains c ON c.chain_id = v.chain_id JOIN tenant_configs t ON t.chain_id = v.chain_id
    LEFT JOIN retail_chains parent ON parent.chain_id = c.parent_chain_id
    WHERE response_value IS NOT NULL AND answer_deleted = 0 AND response_deleted = 0 AND visit_deleted = 0)"""

_RULE_MATCHES = f"""(
    SELECT a.*, rule_id, intervention_group, intervention, day_start, day_end, intervention_rank
    FROM {_RESPONSES} a
    JOIN intervention_rules r ON r.company_id = a.company_id AND r.option_id = coalesce(a.option_id, 0)
    WHERE CASE WHEN parent_variant_code IS NULL THEN contains(',' || parent_variants || ',', ',' || variant_code || ',')
               ELSE contains(',' || child_variants || ',', ',' || variant_code || ',')
                    AND contains(',' || parent_variants || ',', ',' || parent_variant_code || ',') END)"""

_FEED = f"""(
    SELECT tenant, answer_id AS intervention_id, visit_id, parent_chain_name, chain_name,
           chain_ref_external, ref_external,
           visit_date AS intervention_date, coalesce(intervention_group, '') AS intervention_group, intervention,
           'Diff Day' || day_start AS diff_start, 'Diff Day' || day_end AS diff_end,
           TRY_CAST(abs(CAST(day_end AS BIGINT) - day_start) + 1 AS INTEGER) AS duration, day_start, day_end
    FROM {_RULE_MATCHES} m LEFT JOIN ({PRODUCT_REFERENCES}) p USING (company_id, product_id)
    QUALIFY row_number() OVER (
        PARTITION BY tenant, callfile_id, outlet_id, product_id, visit_date
        ORDER BY intervention_rank NULLS FIRST, answer_id, intervention NULLS LAST, rule_id,
                 CASE WHEN p.parent_chain_id IN (m.chain_id, m.parent_chain_id) THEN 0 ELSE 1 END,
                 ref_external NULLS LAST) = 1)"""

VISIT_RESPONSES = (
    f"SELECT * EXCLUDE (company_id, chain_id, parent_chain_id) FROM {_RESPONSES}"
)

MATCH_INTERVENTION_RULES = f"""
SELECT tenant, answer_id, rule_id, product_id, visit_date, intervention_group, intervention, day_start, day_end,
       intervention_rank
FROM {_RULE_MATCHES}"""

INTERVENTION_FEED = f"SELECT * EXCLUDE (day_start, day_end) FROM {_FEED}"

INTERVENTION_SALES_WINDOWS = f"""
SELECT tenant, intervention_id, sales_dt, store_hk, item_hk, intervention,
       CAST(sales_dt - intervention_date AS INTEGER) AS diff_day, pos_qty, baseline_qty
FROM (SELECT * FROM {_FEED} JOIN store_hub ON store_nbr = chain_ref_external JOIN item_hub ON item_nbr = ref_external)
JOIN {SALES} USING ({SERIES}) LEFT JOIN {FORECASTS} USING ({KEY})
WHERE diff_day BETWEEN day_start AND day_end OR diff_day BETWEEN day_end AND day_start"""

INTERVENTION_UPLIFT = f"""
SELECT *, CASE WHEN baseline_qty > 0 THEN CAST(pos_qty - baseline_qty AS DOUBLE) / baseline_qty END AS uplift
FROM (SELECT tenant, intervention, CASE WHEN diff_day < 0 THEN 'before' ELSE 'after' END AS phase,
             count(DISTINCT intervention_id) AS interventions, count(*) AS days,
             sum(pos_qty) AS pos_qty, sum(baseline_qty) AS baseline_qty
      FROM ({INTERVENTION_SALES_WINDOWS})
      WHERE intervention IS NOT NULL AND pos_qty IS NOT NULL AND baseline_qty IS NOT NULL GROUP BY ALL)"""

ALERT_VISIT_FOLLOWUP = f"""
SELECT {KEY}, alert_message, visit_id, visit_date, CAST(visit_date - sales_dt AS INTEGER) AS wait_days
FROM (SELECT * FROM {EXTERNAL_ALERTS} WHERE alert_message <> 'Slow Sales')
LEFT JOIN tenant_configs t USING (tenant) LEFT JOIN store_hub USING (store_hk)
LEFT JOIN (SELECT * FROM store_visits WHERE visit_deleted = 0 AND response_deleted = 0) v
       ON v.chain_id = t.chain_id AND chain_ref_external = store_nbr AND visit_date > sales_dt
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY visit_date, visit_id) = 1"""

CHAIN_VISIT_ROLLUP = """
WITH RECURSIVE walk AS (
    SELECT chain_id, chain_id AS reached, parent_chain_id AS upward, [chain_id] AS trail FROM retail_chains
    UNION ALL
    SELECT walk.chain_id, c.chain_id, c.parent_chain_id, list_append(trail, c.chain_id)
    FROM walk JOIN retail_chains c ON c.chain_id = upward WHERE NOT list_contains(trail, c.chain_id))
SELECT chain_id, top_chain_id, depth, coalesce(visits, 0) AS visits, coalesce(outlets, 0) AS outlets
FROM retail_chains
LEFT JOIN (SELECT walk.chain_id, reached AS top_chain_id, CAST(len(trail) - 1 AS INTEGER) AS depth
           FROM walk ANTI JOIN retail_chains c ON c.chain_id = upward) USING (chain_id)
LEFT JOIN (SELECT reached AS chain_id, count(DISTINCT visit_id) AS visits, count(DISTINCT outlet_id) AS outlets
           FROM walk JOIN store_visits USING (chain_id) WHERE visit_deleted = 0 GROUP BY reached) USING (chain_id)"""
