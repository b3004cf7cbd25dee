"""SQL specifications of :mod:`shelfgap.queries.incremental`."""

from shelfgap.queries.common_sql import (
    UP_TO_WATERMARK,
    FORECASTS,
    KEY,
    AFTER_WATERMARK,
    LOGGED,
    current,
)

PENDING_SALES_DATES = f"SELECT tenant, sales_dt, max(load_ts) AS load_ts FROM load_log WHERE {AFTER_WATERMARK} GROUP BY ALL"

ADVANCE_WATERMARK = f"""
SELECT tenant, max(load_ts) FILTER ({UP_TO_WATERMARK}) AS watermark,
       count(DISTINCT sales_dt) FILTER ({UP_TO_WATERMARK}) AS processed_dates,
       count(DISTINCT sales_dt) FILTER ({AFTER_WATERMARK}) AS pending_dates
FROM load_log GROUP BY ALL"""

EXPAND_DATE_WINDOW = " UNION ALL ".join(
    f"""SELECT tenant, '{stage}' AS stage, sales_dt AS anchor_dt,
               sales_dt + CAST(unnest(generate_series({offset_range})) AS INTEGER) AS dt FROM {LOGGED}"""
    for stage, offset_range in {
        "forecast": "1, 7",
        "phantom": "-4, 0",
        "voids": "-1, 0",
        "cleanup": "-21, 0",
    }.items()
)

LATEST_VERSION = f"""
SELECT {KEY}, load_ts, baseline_qty, model_id, versions
FROM {FORECASTS} JOIN (SELECT {KEY}, count(DISTINCT load_ts) AS versions FROM external_forecasts GROUP BY ALL)
USING ({KEY})"""

NEW_ROWS_ONLY = f"""
SELECT {KEY}, load_ts, baseline_qty, model_id, batch
FROM (SELECT *, 1 AS batch FROM {current("external_forecasts", UP_TO_WATERMARK)}
      UNION ALL SELECT *, 2 FROM {current("external_forecasts", AFTER_WATERMARK)})
QUALIFY batch = min(batch) OVER (PARTITION BY {KEY})"""

CHANGED_ROWS_ONLY = f"""
SELECT {KEY}, CAST(row_number() OVER kept AS INTEGER) AS version, load_ts, lead(load_ts) OVER kept AS superseded_ts,
       pos_qty, pos_amt, on_hand_qty
FROM (SELECT * FROM (SELECT DISTINCT * FROM pos_daily)
      WINDOW loads AS (PARTITION BY {KEY} ORDER BY load_ts)
      QUALIFY row_number() OVER loads = 1 OR pos_qty IS DISTINCT FROM lag(pos_qty) OVER loads
           OR pos_amt IS DISTINCT FROM lag(pos_amt) OVER loads
           OR on_hand_qty IS DISTINCT FROM lag(on_hand_qty) OVER loads)
WINDOW kept AS (PARTITION BY {KEY} ORDER BY load_ts)"""
