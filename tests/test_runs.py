"""Tests for incremental mart runs: watermarks, reruns, restatements and failures."""

import json
from dataclasses import replace

import pytest

from shelfgap import cli
from shelfgap.mart import tables
from shelfgap.mart.tables import Layout, Mart
from shelfgap.plans.duties import Stage, expand_loads_by_stage, read_tenants
from shelfgap.plans.repair import repair_stale_alerts
from shelfgap.plans.runs import run_backfill, run_daily, run_stages
from shelfgap.plans.stages import start_run
from shelfgap.sources.tables import Table
from shelfgap.vocabulary import PHANTOM_MESSAGE
from tests.shelves import ABSENT, merge_facts, make_series_facts
from tests.support import (
    day,
    append_inputs,
    create_df,
    load,
    collect_sorted_rows,
    list_data_files,
)


def logged(*day_offsets: int, late: int = 0) -> list[tuple]:
    return [
        (
            "t",
            day(offset),
            load(offset + late),
            f"t/sales_{load(offset + late):%Y%m%d}_end.txt",
        )
        for offset in day_offsets
    ]


def watermarks(mart: Mart) -> list[tuple]:
    return collect_sorted_rows(
        mart.table(tables.WATERMARKS).read(), "stage", "source", "watermark"
    )


@pytest.fixture
def mart(spark, tmp_path):
    return Mart.open(spark, str(tmp_path / "mart"))


def test_cli_backfill_then_daily_run(spark, tmp_path, mart):
    group_params = {
        "week_number": "1",
        "percentile_low": "0.1",
        "percentile_high": "0.1",
        "group_filter_percentile": "0",
    }
    config = json.dumps(
        {"StatusLOESS": "ON", "StatusDRFE": "ON", "groupParameters": group_params}
    )
    stores = {f"s{qty}": qty for qty in (3, 4, 10, 11, 12, 13)}
    append_inputs(
        spark,
        tmp_path / "in",
        **merge_facts(
            *(
                make_series_facts(store, [qty] * 3, baseline=qty)
                for store, qty in stores.items()
            )
        ),
        load_log=logged(0, 1, 2),
        store_hub=list(stores.items()),
        item_hub=[("item", "1")],
        tenant_configs=[
            (name, name, config, True, None, None) for name in ("t", "without loads")
        ],
    )
    path_args = ["--input", str(tmp_path / "in"), "--mart", mart.root]
    cli.main(["backfill", *path_args, "--run-ts", "2024-02-01T00:00"])
    low_expected_alerts = collect_sorted_rows(
        mart.current(tables.LOW_EXPECTED_ALERTS), "store_hk", "sales_dt"
    )
    assert low_expected_alerts == [("s4", day(0)), ("s4", day(1)), ("s4", day(2))]

    # Correct the low forecast for day 1 and load day 3 for one store.
    new_facts = merge_facts(
        make_series_facts("s4", [4], baseline=10, first=1, late=2),
        make_series_facts("s3", [0], baseline=3, first=3),
    )
    append_inputs(
        spark, tmp_path / "in", **new_facts, load_log=logged(3) + logged(1, late=2)
    )
    cli.main(["daily", *path_args, "--run-ts", "2024-02-02T00:00"])
    assert collect_sorted_rows(
        mart.current(tables.LOW_EXPECTED_ALERTS), "sales_dt"
    ) == [(day(0),), (day(2),)]
    assert collect_sorted_rows(
        mart.current(tables.OSA_ALERTS), "store_hk", "sales_dt", "source"
    ) == [("s3", day(3), "drfe")]
    assert mart.table(tables.LOESS_BASELINE).days() == [day(7), day(8), day(9), day(10)]
    requests = collect_sorted_rows(
        mart.current(tables.FORECAST_REQUESTS), "tenant", "last_day", "num_days"
    )
    assert requests == [
        ("t", f"{day(10):%Y%m%d}", "7"),
        ("without loads", "00010101", "0"),
    ]
    assert collect_sorted_rows(mart.current(tables.COMPLETIONS), "batch_ts") == [
        ("20240109000000",),
        ("20240110000000",),
    ]
    assert [watermark for *_, watermark in watermarks(mart)] == [load(3)] * 10

    files_before = list_data_files(tmp_path / "mart")
    cli.main(["daily", *path_args])
    cli.main(["backfill", *path_args])
    assert list_data_files(tmp_path / "mart") == files_before


def test_listed_tenant_is_onboarded_and_registered_in_catalog(spark, tmp_path, capsys):
    configs = [
        (name, None, '{"StatusDRFE": "ON"}', None, None, None)
        for name in ("t", "unlisted")
    ]
    facts = merge_facts(
        make_series_facts("s", [0]), make_series_facts("s", [0], tenant="unlisted")
    )
    load_log = [*logged(0), ("unlisted", day(0), load(0), None)]
    append_inputs(
        spark, tmp_path / "in", **facts, load_log=load_log, tenant_configs=configs
    )
    (tmp_path / "tenants.txt").write_text("T\nstranger\n")
    path_args = ["--input", str(tmp_path / "in"), "--mart", str(tmp_path / "mart")]
    for command in ("onboard", "create-mart"):
        cli.main([command, *path_args, "--tenant-list", str(tmp_path / "tenants.txt")])
    assert capsys.readouterr().out.count("no_config") == 6
    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "mart").glob("osa_alerts/tenant=*")
    ] == ["tenant=t"]
    assert collect_sorted_rows(
        spark.table("alerts_t.osa_alerts_current"), "sales_dt", "lost_sales_amt"
    ) == [(day(0), 6)]
    assert collect_sorted_rows(
        spark.table("alerts_t.watermarks").filter("stage = 'osa'"), "watermark"
    ) == [(load(0),)]


def test_backfill_with_since_uses_older_loads_only_as_history(spark, tmp_path, mart):
    configs = [("t", None, '{"StatusDRFE": "ON"}', None, None, None)]
    facts = make_series_facts("s", [6, 0], stock=56)
    inputs = append_inputs(
        spark, tmp_path / "in", **facts, load_log=logged(0, 1), tenant_configs=configs
    )
    run_backfill(inputs, mart, since=load(0))
    assert collect_sorted_rows(
        mart.current(tables.CLEANUP_ALERTS), "sales_dt", "weeks_cover"
    ) == [(day(1), 2)]


def test_demand_model_alerts_are_queryable_with_sql(spark, tmp_path, mart):
    append_inputs(
        spark,
        tmp_path / "in",
        **make_series_facts("s", [9, 11] * 4 + [0, 0], baseline=ABSENT),
        load_log=logged(8, 9),
    )
    path_args = ["--input", str(tmp_path / "in"), "--mart", mart.root]
    cli.main(["model-demand", *path_args, "--past"])
    cli.main(["stages", *path_args, "--source", "DRFE", "lost_sales", "osa"])
    statement = (
        "SELECT sales_dt, source FROM osa_alerts NATURAL JOIN availability_voids"
    )
    cli.main(["sql", *path_args, "--output", str(tmp_path / "result"), statement])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (day(9), "drfe")
    ]


def test_restatements_add_alert_versions_without_changing_stored_amounts(
    spark, tmp_path, mart
):
    for days_late, (units_sold, stock) in enumerate(
        [(0, None), (1, None), (1, 9), (1, None)]
    ):
        facts = make_series_facts("s", [units_sold], stock=stock, late=days_late)
        inputs = append_inputs(
            spark, tmp_path / "in", **facts, load_log=logged(0, late=days_late)
        )
        run_stages(
            inputs,
            mart,
            "drfe",
            Stage.LOST_SALES,
            Stage.AVAILABILITY,
            run_ts=load(days_late),
        )
    assert collect_sorted_rows(
        mart.table(tables.LOST_SALES).read(), "load_ts", "lost_sales_amt"
    ) == [(load(0), 6)]
    versions = collect_sorted_rows(
        mart.table(tables.OSA_ALERTS).read(), "load_ts", "on_hand_qty", "lost_sales_amt"
    )
    assert versions == [(load(0), None, 6), (load(2), 9, 6), (load(3), None, 6)]


def test_load_arriving_during_run_stays_pending(spark, tmp_path, mart):
    inputs = append_inputs(
        spark, tmp_path / "in", **make_series_facts("s", [5]), load_log=logged(0)
    )
    with start_run(
        inputs, mart, expand_loads_by_stage(inputs.load_log, "drfe", Stage.AVAILABILITY)
    ) as run:
        append_inputs(
            spark,
            tmp_path / "in",
            **make_series_facts("s", [0], first=1),
            load_log=logged(1),
        )
        run.execute(Stage.AVAILABILITY)
    assert mart.table(tables.OSA_ALERTS).days() == []
    assert watermarks(mart) == [("osa", "drfe", load(0))]
    with start_run(
        inputs, mart, expand_loads_by_stage(inputs.load_log, "drfe", Stage.AVAILABILITY)
    ) as run:
        assert run.batches[Stage.AVAILABILITY].days == {day(1)}


def test_failed_write_does_not_advance_watermark(spark, tmp_path, mart, monkeypatch):
    def failing_append(table, df):
        raise OSError("made-up failure")

    inputs = append_inputs(
        spark, tmp_path / "in", **make_series_facts("s", [0]), load_log=logged(0)
    )
    monkeypatch.setattr(Table, "append", failing_append)
    with pytest.raises(OSError, match="made-up failure"):
        run_stages(inputs, mart, "drfe", Stage.LOST_SALES)
    assert watermarks(mart) == []


def test_stored_forecast_is_not_overwritten(spark, tmp_path, mart):
    for days_late, units in enumerate((5, 9)):
        inputs = append_inputs(
            spark,
            tmp_path / "in",
            **make_series_facts("s", [units] * 15, late=days_late),
            load_log=logged(14, late=days_late),
        )
        run_stages(inputs, mart, "loess", Stage.FORECAST)
    assert collect_sorted_rows(
        mart.table(tables.LOESS_BASELINE).read(), "baseline_qty"
    ) == [(None,)] * 6 + [(5,)]


def test_tenants_with_invalid_or_missing_config_are_logged(spark, caplog):
    raw_configs = {
        "good": '{"StatusDRFE": "ON"}',
        "garbled": "{",
        "odd": '{"groupParameters": {"week_number": "x"}}',
    }
    configs_df = create_df(
        spark,
        "tenant_configs",
        [
            (name, name, config, None, None, None)
            for name, config in raw_configs.items()
        ],
    )
    tenants = {
        tenant.name: tenant
        for tenant in read_tenants(configs_df, [*raw_configs, "unknown"])
    }
    assert sorted(tenants) == ["good", "odd"]
    assert tenants["odd"] == replace(tenants["odd"], duties=frozenset(), rule=None)
    assert sorted(record.args[0] for record in caplog.records) == [
        "garbled",
        "odd",
        "unknown",
    ]


def test_setting_with_excess_precision_is_logged_and_not_rounded(spark, caplog):
    config = json.dumps({"groupParameters": {"membership_multipler": "0.00000000001"}})
    (tenant,) = read_tenants(
        create_df(spark, "tenant_configs", [("t", None, config, None, None, None)])
    )
    assert tenant.rule is None and "multiplier has too many digits" in caplog.text


@pytest.mark.parametrize("stage", [Stage.AVAILABILITY, Stage.CLEANUP])
def test_incremental_runs_of_single_stage_match_full_run(spark, tmp_path, mart, stage):
    inputs = append_inputs(spark, tmp_path / "in", **make_series_facts("s", [0] * 5))
    for day_offsets in ([0, 1, 2, 3], [4]):
        append_inputs(spark, tmp_path / "in", load_log=logged(*day_offsets))
        run_stages(inputs, mart, "drfe", stage)
    full_run_mart = Mart.open(spark, str(tmp_path / "at-once"))
    run_stages(inputs, full_run_mart, "drfe", stage)
    assert collect_sorted_rows(mart.alerts()) == collect_sorted_rows(
        full_run_mart.alerts()
    )
    assert stage is Stage.CLEANUP or collect_sorted_rows(
        mart.alerts([day(4)]), "alert_message"
    ) == [(PHANTOM_MESSAGE,)]


def peer_tables(*extra_tenants: str) -> dict[str, list]:
    """Build three days of inputs for tenant t's six stores, with s4's forecast far below those of its peers."""
    group_params = {
        "week_number": "1",
        "percentile_low": "0.1",
        "percentile_high": "0.1",
        "group_filter_percentile": "0",
    }
    config = json.dumps({"StatusDRFE": "ON", "groupParameters": group_params})
    stores = {f"s{qty}": qty for qty in (3, 4, 10, 11, 12, 13)}
    return merge_facts(
        *(
            make_series_facts(store, [qty] * 3, baseline=qty)
            for store, qty in stores.items()
        )
    ) | {
        "store_hub": list(stores.items()),
        "item_hub": [("item", "1")],
        "tenant_configs": [
            (name, name, config, True, None, None) for name in ("t", *extra_tenants)
        ],
    }


def test_tenant_first_loaded_after_backfill_gets_peer_groups_from_mart_baselines(
    spark, tmp_path, mart
):
    rows_by_table = peer_tables()
    mart.table(tables.EXTERNAL_BASELINE).append(
        create_df(spark, "external_forecasts", rows_by_table.pop("external_forecasts"))
    )
    run_backfill(append_inputs(spark, tmp_path / "in", **rows_by_table), mart)
    run_daily(append_inputs(spark, tmp_path / "in", load_log=logged(0, 1, 2)), mart)
    assert (
        collect_sorted_rows(mart.current(tables.LOW_EXPECTED_ALERTS), "store_hk")
        == [("s4",)] * 3
    )


def test_demand_model_filters_by_tenant_and_preserves_external_forecasts(
    spark, tmp_path, mart
):
    facts = merge_facts(
        make_series_facts("s", [9, 11, 10], baseline=[50, 50, ABSENT]),
        make_series_facts("s", [9] * 3, baseline=ABSENT, tenant="u"),
    )
    configs = [(name, None, '{"StatusDRFE": "ON"}', None, None, None) for name in "tu"]
    load_log = [*logged(2), ("u", day(2), load(2), None)]
    append_inputs(
        spark, tmp_path / "in", **facts, load_log=load_log, tenant_configs=configs
    )
    command = [
        "model-demand",
        "--input",
        str(tmp_path / "in"),
        "--mart",
        mart.root,
        "--tenant",
        "t",
    ]
    for options in (["--past"], [], [], ["--last-day", str(day(21)), "--days", "2"]):
        cli.main([*command, *options])
    stored_rows = collect_sorted_rows(
        mart.table(tables.EXTERNAL_BASELINE).read(), "tenant", "sales_dt"
    )
    assert stored_rows == [("t", day(offset)) for offset in (*range(2, 10), 20, 21)]
    assert watermarks(mart) == [("outside_forecast", "drfe", load(2))]


@pytest.mark.parametrize("layout", [Layout.SHARED, Layout.TENANT_MONTHS])
def test_repair_adds_updates_and_withdraws_alerts_idempotently(spark, tmp_path, layout):
    mart = Mart.open(spark, str(tmp_path / "mart"), layout)
    facts = make_series_facts("s", [0, 2, 1, 2, 2] + [2] * 35 + [1])
    inputs = append_inputs(
        spark, tmp_path / "in", **facts, load_log=logged(0, 2, 4, 40)
    )
    run_stages(inputs, mart, "drfe", Stage.LOST_SALES, Stage.AVAILABILITY)
    unaffected_files = {
        entry
        for entry in list_data_files(tmp_path / "mart")
        if "=2024-02" in str(entry[0])
    }
    append_inputs(
        spark, tmp_path / "in", **make_series_facts("s", [2, 2, 0, 2, 1], late=50)
    )
    corrections_df = repair_stale_alerts(inputs, mart, "drfe")
    assert collect_sorted_rows(
        corrections_df, "sales_dt", "change", "old_lost_sales_amt", "new_lost_sales_amt"
    ) == [
        (day(0), "withdrawn", 6, None),
        (day(2), "changed", 3, 6),
        (day(4), "added", None, 3),
    ]
    assert collect_sorted_rows(mart.alerts(), "sales_dt", "lost_sales_amt") == [
        (day(2), 6),
        (day(4), 3),
        (day(40), 3),
    ]
    files_after_repair = list_data_files(tmp_path / "mart")
    assert repair_stale_alerts(inputs, mart, "drfe").isEmpty()
    assert (
        unaffected_files
        and unaffected_files < files_after_repair == list_data_files(tmp_path / "mart")
    )
