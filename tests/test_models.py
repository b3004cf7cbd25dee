"""Tests for the ML models: holdout accuracy, no leakage of future data, and recovery of synthetic effects."""

import random
from pathlib import Path

import numpy as np
import pytest

from shelfgap.mart.tables import EXTERNAL_BASELINE, Mart
from shelfgap.models import demand, store_segments, zero_sales
from shelfgap.models.units_regression import fit_units_model, predict_units
from shelfgap.queries import learning
from shelfgap.queries.common_sql import (
    UP_TO_WATERMARK,
    KEY,
    SALES,
    SERIES,
    current,
    builtin_baseline,
)
from tests.shelves import merge_facts, make_series_facts
from tests.support import (
    day,
    append_inputs,
    create_df,
    load,
    collect_sorted_rows,
    run_sql,
)


def scores(sql: str, input_dir: str, result_df) -> dict:
    return run_sql(sql, input_dir, result=result_df.toArrow()).to_pylist()[0]


def test_demand_forecast_outperforms_seasonal_naive(spark, sample_dir):
    sql = f"""
        WITH naive AS (SELECT {SERIES}, dayofweek(sales_dt) AS weekday, arg_max(pos_qty, sales_dt) AS guess FROM {SALES}
                       WHERE sales_dt <= DATE '2024-06-21' AND pos_qty IS NOT NULL GROUP BY ALL)
        SELECT sum(abs(baseline_qty - pos_qty)) AS model, sum(abs(coalesce(guess, 0) - pos_qty)) AS naive,
               count(*) FILTER (baseline_qty >= 0) AS forecasts,
               (SELECT 7 * count(DISTINCT ({SERIES})) FROM pos_daily
                WHERE sales_dt BETWEEN DATE '2024-05-25' AND DATE '2024-06-21') AS wanted
        FROM (SELECT *, dayofweek(sales_dt) AS weekday FROM result)
        LEFT JOIN {SALES} USING ({KEY}) LEFT JOIN naive USING ({SERIES}, weekday)"""
    metrics = scores(sql, sample_dir, learning.demand_model_forecast(spark, sample_dir))
    assert metrics["forecasts"] == metrics["wanted"]
    assert metrics["model"] / metrics["naive"] < 0.85


def test_demand_forecast_ignores_future_sales_and_handles_edge_case_series(
    spark, tmp_path
):
    history = [
        make_series_facts("a", [9, 11, 10] * 7),
        make_series_facts("new", [4], first=20),
        make_series_facts("blank", [None, -2], price=0, first=19),
    ]
    forecasts = []
    for future_qty in (0, 500):
        inputs = append_inputs(
            spark,
            tmp_path / f"in{future_qty}",
            **merge_facts(*history, make_series_facts("a", [future_qty] * 7, first=21)),
        )
        mart = Mart.open(spark, str(tmp_path / f"mart{future_qty}"))
        forecasts.append(
            collect_sorted_rows(
                demand.forecast_demand(inputs, mart, day(20), run_ts=load(20))
            )
        )
    assert forecasts[0] == forecasts[1]
    assert len(forecasts[0]) == 21 and all(qty >= 0 for *_, qty in forecasts[0])
    ((model_id, run_ts),) = collect_sorted_rows(
        mart.table(EXTERNAL_BASELINE).read().select("model_id", "load_ts").distinct()
    )
    assert run_ts == load(20) and Path(mart.root, "models", model_id).is_dir()


def test_nowcast_fills_missing_forecasts_and_outperforms_builtin_trend(
    spark, recent_dir
):
    sql = f"""
        SELECT count(result.baseline_qty) / count(*) FILTER (delivered IS NULL) AS coverage,
               count(result.baseline_qty) FILTER (delivered) AS replaced,
               median(abs(result.baseline_qty - pos_qty)) FILTER (trend.baseline_qty IS NOT NULL) AS model,
               median(abs(trend.baseline_qty - pos_qty)) AS trend
        FROM {SALES} LEFT JOIN result USING ({KEY}) LEFT JOIN {builtin_baseline()} trend USING ({KEY})
        LEFT JOIN (SELECT DISTINCT {KEY}, true AS delivered FROM external_forecasts) USING ({KEY})"""
    metrics = scores(sql, recent_dir, learning.demand_model_nowcast(spark, recent_dir))
    assert metrics["coverage"] > 0.98 and metrics["replaced"] == 0
    assert metrics["model"] < metrics["trend"]


def test_requested_forecasts_outperform_seasonal_naive_as_of_watermark(
    spark, sample_dir
):
    sql = f"""
        WITH naive AS (SELECT {SERIES}, dayofweek(sales_dt) AS weekday, arg_max(pos_qty, sales_dt) AS guess
                       FROM {current("pos_daily", UP_TO_WATERMARK)} WHERE pos_qty IS NOT NULL GROUP BY ALL)
        SELECT sum(abs(baseline_qty - pos_qty)) / sum(abs(coalesce(guess, 0) - pos_qty)) AS relative_error,
               bool_and(strptime(last_day, '%Y%m%d')::DATE - sales_dt BETWEEN 0 AND 6) AS as_requested
        FROM (SELECT *, dayofweek(sales_dt) AS weekday FROM result)
        LEFT JOIN {SALES} USING ({KEY}) LEFT JOIN naive USING ({SERIES}, weekday)"""
    metrics = scores(sql, sample_dir, learning.forecast_on_request(spark, sample_dir))
    assert metrics["as_requested"] and metrics["relative_error"] < 0.9


def test_units_model_is_robust_to_outlier_labels(spark):
    rows = [(float(level), 2.0 * level) for level in range(1, 60)] + [
        (5.0, 1e12),
        (40.0, 0.0),
    ]
    train_df = create_df(spark, "level double, units double", rows)
    model = fit_units_model(train_df, ["level"])
    assert model.coefficients[0] == pytest.approx(2, abs=0.02)
    predictions_df = predict_units(
        model, create_df(spark, "level double", [(9e12,)]), ["level"], "qty"
    )
    assert collect_sorted_rows(predictions_df, "qty", "fell_back") == [
        (pytest.approx(9e12), True)
    ]


def test_zero_sale_risk_outperforms_base_rate(spark, full_dir):
    sql = f"""
        WITH examples AS (SELECT *, CAST(pos_qty = 0 AS INTEGER) AS label FROM {SALES} WHERE pos_qty IS NOT NULL)
        SELECT avg(pow(risk - label, 2)) AS model,
               avg(pow((SELECT avg(label) FROM examples WHERE sales_dt <= DATE '2024-06-14') - label, 2)) AS constant,
               bool_and(coalesce(risk BETWEEN 0 AND 1 AND zero_sale = (label = 1), false)) AS complete
        FROM examples FULL JOIN result USING ({KEY}) WHERE sales_dt > DATE '2024-06-14' OR risk IS NOT NULL"""
    metrics = scores(sql, full_dir, learning.zero_sale_risk(spark, full_dir))
    assert metrics["complete"]
    assert metrics["model"] < 0.8 * metrics["constant"]


def test_risk_features_do_not_leak_same_day_data(spark):
    facts = merge_facts(
        make_series_facts("a", [3, 0, -1, 0, 0], stock=[1, 0, 0, 0, 0]),
        make_series_facts("b", [3, 0, -1, 9, 7], stock=[1, 0, 0, 8, 8]),
    )
    features_df = zero_sales.risk_features(
        create_df(spark, "pos_daily", facts["pos_daily"])
    ).filter(f"sales_dt = '{day(3)}'")
    first, second = collect_sorted_rows(features_df, "features")
    assert first == second


@pytest.mark.parametrize(
    "train_until", [day(-1), day(1)], ids=["no examples", "no zero among the examples"]
)
def test_risk_is_valid_probability_with_insufficient_training_data(spark, train_until):
    sales_df = create_df(
        spark, "pos_daily", make_series_facts("a", [3, 4, 0, None, 2])["pos_daily"]
    )
    risks = collect_sorted_rows(
        zero_sales.zero_sale_risk(sales_df, train_until), "risk"
    )
    assert risks and all(0 <= risk <= 1 for (risk,) in risks)


def test_stores_are_assigned_to_nearest_centroid(spark, full_dir):
    weekday_shares_sql = ", ".join(
        f"coalesce(sum(pos_qty) FILTER (dayofweek(sales_dt) = {n}), 0) / sum(pos_qty)"
        for n in range(7)
    )
    sql = f"""SELECT segment, total_qty = sum(pos_qty) AS adds_up, [{weekday_shares_sql}] AS profile
              FROM {SALES} LEFT JOIN result USING (tenant, store_hk) WHERE pos_qty > 0
              GROUP BY tenant, store_hk, segment, total_qty"""
    stores = run_sql(
        sql, full_dir, result=learning.store_segments(spark, full_dir).toArrow()
    ).to_pydict()
    profiles = np.array(stores["profile"])
    segments = np.array(stores["segment"])
    assert all(stores["adds_up"]) and set(segments) == {0, 1, 2}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(3)]
    )
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == segments
    ).all()


def test_no_undersized_segments_without_outlier_stores(spark, sample_dir):
    sizes = [
        size
        for _, size in collect_sorted_rows(
            learning.store_segments(spark, sample_dir).groupBy("segment").count()
        )
    ]
    assert len(sizes) == 3 and min(sizes) > sum(sizes) / 10


def test_stores_with_same_weekday_profile_share_segment_regardless_of_volume(spark):
    sales_df = create_df(
        spark,
        "pos_daily",
        merge_facts(
            make_series_facts("small", [0.1, 0.2]),
            make_series_facts("large", [70, 140, -5]),
        )["pos_daily"],
    )
    assert collect_sorted_rows(store_segments.store_segments(sales_df), "segment") == [
        (0,),
        (0,),
    ]
