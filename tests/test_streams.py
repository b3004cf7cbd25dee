"""Tests that streaming results match batch results regardless of row order, batching, duplicates or restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from shelfgap.mart.tables import Mart
from shelfgap.queries import streams_sql
from shelfgap.sources.tables import Table
from shelfgap.streaming.forecasts import CurrentForecasts
from shelfgap.streaming.sales import LoadMonitor, LostSales, OpenOutages, WeeklySales
from tests.shelves import ABSENT, merge_facts, make_series_facts
from tests.support import (
    assert_matches_sql,
    day,
    append_inputs,
    create_df,
    load,
    collect_sorted_rows,
    list_data_files,
)

FACTS = merge_facts(
    make_series_facts("long outage", [3] + [0] * 24),
    make_series_facts("healed", [0] * 25),
    make_series_facts("healed", [4], baseline=None, first=24, late=2),
    make_series_facts("joined runs", [0] * 9 + [5] + [0] * 15),
    make_series_facts("joined runs", [0], baseline=7, first=9, late=30),
    make_series_facts("broken run", [0] * 20 + [ABSENT, 0, None, 0, 0]),
    make_series_facts("delisted", [1, 0, 0], tenant="other"),
    make_series_facts(
        "stand-in date",
        [0],
        first=(date.min - day(0)).days,
        late=(day(0) - date.min).days,
    ),
)
JOBS = {
    "forecasts": (CurrentForecasts, streams_sql.STREAM_CURRENT_FORECASTS),
    "lost sales": (LostSales, streams_sql.STREAM_LOST_SALES),
    "weekly sales": (WeeklySales, streams_sql.STREAM_WEEKLY_SALES),
    "open outages": (OpenOutages, streams_sql.STREAM_OPEN_OUTAGES),
    "load monitor": (LoadMonitor, streams_sql.STREAM_LOAD_MONITOR),
}


@pytest.mark.parametrize(("job", "sql"), JOBS.values(), ids=JOBS)
def test_out_of_order_overlapping_batches_match_sql_after_restart(
    spark, tmp_path, job, sql
):
    source_table = job.follows
    rows = random.Random(3).sample(FACTS[source_table], len(FACTS[source_table]))
    inputs = append_inputs(
        spark,
        tmp_path / "in",
        **{name: FACTS[name] for name in FACTS if name != source_table}
    )
    for batch_rows in (rows[:70], rows[50:]):
        append_inputs(spark, tmp_path / "in", **{source_table: batch_rows})
        restarted_job = job(inputs, str(tmp_path / "home"))
        assert assert_matches_sql(restarted_job.catch_up(), sql, inputs.folder) > 0


def test_open_outages_extend_across_batches_and_update_on_late_data(spark, tmp_path):
    job = OpenOutages(append_inputs(spark, tmp_path / "in"), str(tmp_path / "home"))
    batches = [
        (
            merge_facts(
                make_series_facts("a", [0, 5] + [0] * 12),
                make_series_facts("b", [0], tenant="quiet"),
            ),
            [("a", 12), ("b", 1)],
        ),
        (make_series_facts("a", [0], first=14), [("a", 13), ("b", 1)]),
        (
            merge_facts(
                make_series_facts("a", [0], first=1, late=20),
                make_series_facts("b", [2], tenant="quiet", late=20),
            ),
            [("a", 15)],
        ),
    ]
    for batch_id, (facts, expected) in enumerate(batches):
        job.apply(create_df(spark, "pos_daily", facts["pos_daily"]), batch_id)
        assert collect_sorted_rows(job.result(), "store_hk", "zero_days") == expected


@pytest.mark.parametrize("job", [job for job, _ in JOBS.values()], ids=JOBS)
def test_single_row_batch_appends_one_row_per_table_without_rewriting_files(
    spark, tmp_path, job
):
    job_dir = tmp_path / "home"
    new_rows = make_series_facts("long outage", [0], first=24, late=40)[job.follows]
    streaming_job = job(append_inputs(spark, tmp_path / "in", **FACTS), str(job_dir))
    streaming_job.apply(create_df(spark, job.follows, FACTS[job.follows]), 0)
    files_before = list_data_files(job_dir)
    streaming_job.apply(create_df(spark, job.follows, new_rows), 1)
    new_files = [file for file, _ in list_data_files(job_dir) - files_before]
    assert files_before < list_data_files(job_dir) and all(
        "tenant=t" in file.parts for file in new_files
    )
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == len(
        list(job_dir.iterdir())
    )
