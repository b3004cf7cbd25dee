"""A demand model that can replace the external forecast provider.

A single global model learns how to combine each series' historical sales levels and estimates the
uplift from discounts. Its predictions are written to the mart's external baseline table.
"""

import uuid
from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.windows import RangeSum
from shelfgap.mart.catalog import announce
from shelfgap.mart.tables import EXTERNAL_BASELINE, FORECAST_REQUESTS, Mart
from shelfgap.models.features import LONG_WINDOW_DAYS, with_level_features, with_units
from shelfgap.models.units_regression import fit_units_model, predict_units
from shelfgap.operators.forecast import HORIZON_DAYS
from shelfgap.operators.versions import align_current, new_rows_only, union_by_name
from shelfgap.sources.folders import work_folder
from shelfgap.sources.frames import create_literal_df, snapshot
from shelfgap.sources.inputs import Inputs
from shelfgap.vocabulary import EXTERNAL, SERIES_DAY_KEY, SERIES_KEY

FEATURES = [
    "level",
    "usual",
    "usual_on_weekday",
    "usual_lately",
    "promotion",
    "deep_promotion",
]
# A series is forecast only if it has a sales row within this many days.
ACTIVE_DAYS = 28
# Above roughly this many units a day, a zero-sales day is more likely a stockout than a lack of demand.
_OUTAGE_SCALE = 4
# Appended to the model ID when a prediction overflows the output type and falls back to the series' level.
FALLBACK_SUFFIX = "-level"


def demand_features(
    pos_df: DataFrame,
    prices_df: DataFrame | None,
    forecasts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``units``, :data:`FEATURES` and the in-stock probability ``on_full_shelf`` for each key in ``pos_df``.

    ``wanted`` is set to false for keys already in ``forecasts_df``. Doing that here avoids an extra shuffle.
    """
    tables = (
        {"has_sales": pos_df}
        if prices_df is None
        else {"has_sales": pos_df, "has_price": prices_df}
    )
    if forecasts_df is not None:
        tables["has_forecast"] = forecasts_df.select(
            *SERIES_DAY_KEY, F.lit(0).alias("load_ts")
        )
    daily_df = with_units(align_current(tables).filter("has_sales"))
    if forecasts_df is not None:
        daily_df = daily_df.withColumn(
            "wanted", F.col("wanted") & ~F.col("has_forecast")
        )
    log_price = F.log(F.lit(None) if prices_df is None else F.col("unit_price"))
    priced_df = daily_df.withColumns(
        {"log_price": log_price, "priced": log_price.isNotNull().cast("int")}
    )
    past_price_sums = {
        f"past_{name}": RangeSum(name, -LONG_WINDOW_DAYS, -1)
        for name in ("log_price", "priced")
    }
    discount = F.expr(
        "tanh(coalesce(try_divide(past_log_price, past_priced) - log_price, 0))"
    )

    # Slow movers have zero-sales days even when in stock; the higher the sales rate, the more likely a stockout.
    in_stock_prob = 1 / (1 + (F.col("selling_level") / _OUTAGE_SCALE) ** 6)
    adjusted_share = 1 - in_stock_prob * (1 - F.col("selling_share"))
    weekday_demand = adjusted_share * F.col("weekday_level")
    return with_level_features(priced_df, **past_price_sums).select(
        *SERIES_DAY_KEY,
        "wanted",
        "units",
        F.coalesce(F.when(F.col("units") == 0, in_stock_prob), F.lit(1.0)).alias(
            "on_full_shelf"
        ),
        "level",
        (adjusted_share * F.col("selling_level")).alias("usual"),
        weekday_demand.alias("usual_on_weekday"),
        (adjusted_share * F.col("recent_level")).alias("usual_lately"),
        (weekday_demand * discount).alias("promotion"),
        (weekday_demand * discount * F.abs(discount)).alias("deep_promotion"),
    )


def _with_forecast_rows(pos_df: DataFrame) -> DataFrame:
    """Keep sales before ``first_day`` and add ``wanted`` rows from then through ``last_day`` for each active series."""
    history_df = pos_df.filter(F.col("sales_dt") < F.col("first_day"))
    horizon_df = (
        history_df.filter(F.col("sales_dt") >= F.date_sub("first_day", ACTIVE_DAYS))
        .groupBy(*SERIES_KEY, "first_day", "last_day")
        .agg(F.max("load_ts").alias("load_ts"), F.lit(True).alias("wanted"))
        .withColumn("sales_dt", F.explode(F.sequence("first_day", "last_day")))
    )
    return union_by_name([history_df, horizon_df]).drop("first_day", "last_day")


def forecast_demand(
    inputs: Inputs,
    mart: Mart,
    last_sales_dt: date,
    horizon_days: int = HORIZON_DAYS,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Train on sales up to ``last_sales_dt``, then store and return ``horizon_days`` of baselines per active series."""
    horizon_bounds = {
        "first_day": F.lit(last_sales_dt + timedelta(1)),
        "last_day": F.lit(last_sales_dt + timedelta(horizon_days)),
    }
    return _train_and_store_predictions(
        mart,
        demand_features(
            _with_forecast_rows(inputs.pos.withColumns(horizon_bounds)), inputs.prices
        ),
        run_ts,
    )


def answer_requests(
    inputs: Inputs, mart: Mart, tenants: Collection[str], run_ts: datetime | None = None
) -> None:
    """Store baselines for exactly the dates in the forecast requests of ``tenants``, using only their sales."""
    last_day = F.try_to_date("last_day", "yyyyMMdd")
    num_days = F.col("num_days").try_cast("int")
    requests_df = mart.current(FORECAST_REQUESTS).filter(
        F.col("tenant").isin(list(tenants)) & (num_days > 0)
    )
    if (
        date_ranges := requests_df.select(
            "tenant", F.date_sub(last_day, num_days - 1), last_day
        )
        .dropna()
        .collect()
    ):
        sales_df = inputs.pos.filter(
            F.col("tenant").isin([row.tenant for row in date_ranges])
        )
        date_ranges_df = create_literal_df(
            mart.spark, date_ranges, "tenant string, first_day date, last_day date"
        )
        _train_and_store_predictions(
            mart,
            demand_features(
                _with_forecast_rows(sales_df.join(date_ranges_df, "tenant")), None
            ),
            run_ts,
        )


def nowcast_demand(
    inputs: Inputs,
    mart: Mart,
    tenants: Collection[str] | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Backfill and return the missing historical baselines for ``tenants`` (default: all).

    Delivered or stored forecasts are never replaced. A series' first day has no history and gets no baseline.
    """
    tenant_filter = (
        F.lit(True) if tenants is None else F.col("tenant").isin(list(tenants))
    )
    sales_df = inputs.pos.filter(tenant_filter).withColumn("wanted", F.lit(True))
    features_df = demand_features(
        sales_df,
        inputs.prices.filter(tenant_filter),
        inputs.forecasts.filter(tenant_filter),
    )
    features_df = features_df.withColumn(
        "wanted", F.col("wanted") & F.col("level").isNotNull()
    )
    return _train_and_store_predictions(
        mart,
        features_df,
        run_ts,
        mart.table(EXTERNAL_BASELINE).read().filter(tenant_filter),
    )


def _train_and_store_predictions(
    mart: Mart,
    features_df: DataFrame,
    run_ts: datetime | None,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Train, save and reload a model, then append its predictions for the ``wanted`` rows not in ``existing_df``."""
    run_ts = run_ts or datetime.now(UTC)
    model_id = f"demand-{run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model_path = f"{mart.root}/models/{model_id}"
    table = mart.table(EXTERNAL_BASELINE)
    with work_folder(mart.spark, "demand") as work_dir:
        features_df = snapshot(features_df, "features", work_dir, bulky=True)
        fit_units_model(features_df, FEATURES, credence=F.col("on_full_shelf")).save(
            model_path
        )
        scoring_df = features_df.filter("wanted")
        tenants, days = scoring_df.agg(
            F.collect_set("tenant"), F.collect_set("sales_dt")
        ).first()
        scoring_df = (
            scoring_df
            if existing_df is None
            else new_rows_only(scoring_df, existing_df)
        )
        baselines_df = predict_units(
            LinearRegressionModel.load(model_path), scoring_df, FEATURES, "baseline_qty"
        )
        model_id_col = F.when(F.col("fell_back"), model_id + FALLBACK_SUFFIX).otherwise(
            model_id
        )
        audit_cols = {
            "load_ts": F.lit(run_ts),
            "record_source": F.lit(EXTERNAL),
            "model_id": model_id_col,
        }
        table.append(baselines_df.withColumns(audit_cols))
    announce(mart, EXTERNAL_BASELINE, tenants, days)
    return (
        table.read(days)
        .filter(F.col("model_id").startswith(model_id))
        .select(*SERIES_DAY_KEY, "baseline_qty")
    )
