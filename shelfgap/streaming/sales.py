"""Streaming jobs that consume daily sales."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.dates import clamp_to_min_date, sales_date_in, to_utc_date
from shelfgap.functions.money import shortfall_value
from shelfgap.operators.feed_quality import load_delays
from shelfgap.operators.sales_reports import weekly_item_totals
from shelfgap.operators.versions import align_current
from shelfgap.operators.zero_runs import latest_runs, weekly_run_ends
from shelfgap.sources.folders import work_folder
from shelfgap.sources.frames import snapshot
from shelfgap.sources.inputs import VERSION_COLUMNS, Inputs
from shelfgap.streaming.state import WEEK, StreamJob, by_week
from shelfgap.vocabulary import SERIES_DAY_KEY, SERIES_KEY

# Above this size, prefiltering facts by the batch's keys needs an extra shuffle that costs more than it saves.
_SMALL_BATCH_ROWS = 1_000_000


@contextmanager
def _stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the context, so it is computed once and has a known size."""
    with work_folder(rows.sparkSession, "batch") as work_dir:
        yield snapshot(rows, "rows", work_dir)


class LostSales(StreamJob):
    """Computes lost sales per row from the current price and forecast. Restatements replace earlier amounts."""

    follows = "pos_daily"

    def __init__(self, inputs: Inputs, state_dir: str) -> None:
        super().__init__(inputs, state_dir)
        self.amounts = self.log(
            "lost_sales",
            f"{VERSION_COLUMNS}, lost_sales_amt decimal(15,2)",
            SERIES_DAY_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tenants, days, row_count = batch_df.agg(
            F.collect_set("tenant"), F.collect_set("sales_dt"), F.count("*")
        ).first()
        in_batch = F.col("tenant").isin(tenants) & sales_date_in(days)
        facts = {
            "sold": batch_df.select(
                *SERIES_DAY_KEY, "load_ts", "pos_qty", F.col("load_ts").alias("arrived")
            ),
            "priced": self.inputs.prices.filter(in_batch),
            "forecast": self.inputs.forecasts.filter(in_batch).select(
                *SERIES_DAY_KEY, "load_ts", "baseline_qty"
            ),
        }
        lost_sales_amt = shortfall_value(
            F.col("baseline_qty"), F.col("pos_qty"), F.col("unit_price")
        )
        with (
            _stored(batch_df.select(*SERIES_DAY_KEY))
            if row_count <= _SMALL_BATCH_ROWS
            else nullcontext()
        ) as keys_df:
            matched_df = align_current(facts, among=keys_df).filter(
                "sold AND priced AND forecast"
            )
            amounts_df = matched_df.select(
                *SERIES_DAY_KEY,
                F.col("arrived").alias("load_ts"),
                lost_sales_amt.alias("lost_sales_amt"),
            )
            self.amounts.append(by_week(amounts_df), batch_id)

    def result(self) -> DataFrame:
        return self.amounts.current().drop(WEEK)


class WeeklySales(StreamJob):
    """Maintains weekly item totals. Affected totals are recomputed per batch to avoid double-counting restatements."""

    follows = "pos_daily"
    _TOTALS = "tenant string, item_hk string, store_days bigint, pos_sales decimal(25,2), pos_qty decimal(25,2)"

    def __init__(self, inputs: Inputs, state_dir: str) -> None:
        super().__init__(inputs, state_dir)
        self.sales = self.log(
            "sales",
            f"{VERSION_COLUMNS}, pos_qty decimal(15,2), pos_amt decimal(15,2)",
            SERIES_DAY_KEY,
        )
        self.totals = self.log("totals", self._TOTALS, ["tenant", "item_hk"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sales.append(by_week(batch_df), batch_id)
        with _stored(
            by_week(batch_df).select(*self.totals.key).distinct()
        ) as affected_keys_df:
            self.totals.append(
                weekly_item_totals(self.sales.current(affected_keys_df)), batch_id
            )

    def result(self) -> DataFrame:
        return self.totals.current()


class OpenOutages(StreamJob):
    """Tracks series with an ongoing run of zero-sales days.

    Run state is stored per series at the end of each week. A batch resumes each series from the week before
    its earliest new row, so even a multi-year run is extended without rereading its history.
    """

    follows = "pos_daily"
    _RUN = "tenant string, store_hk string, item_hk string, last_dt date, zero_days int, on_hand_qty decimal(15,2)"

    def __init__(self, inputs: Inputs, state_dir: str) -> None:
        super().__init__(inputs, state_dir)
        self.sales = self.log(
            "sales",
            f"{VERSION_COLUMNS}, pos_qty decimal(15,2), on_hand_qty decimal(15,2)",
            SERIES_DAY_KEY,
        )
        self.week_ends = self.log("week_ends", self._RUN, SERIES_KEY)
        self.runs = self.log("latest_runs", self._RUN, SERIES_KEY, weekly=False)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sales.append(by_week(batch_df), batch_id)
        first_week = F.col("first_week")
        weeks = F.lit([*map(str, self.sales.table.days())]).cast("array<date>")
        with _stored(
            by_week(batch_df).groupBy(*SERIES_KEY).agg(F.min(WEEK).alias("first_week"))
        ) as affected_series_df:
            affected_weeks_df = affected_series_df.select(
                *SERIES_KEY,
                F.explode(F.filter(weeks, lambda week: week >= first_week)).alias(WEEK),
            )
            prior_week_df = affected_series_df.withColumn(
                WEEK, clamp_to_min_date(F.date_sub(first_week, 7))
            ).filter(F.col(WEEK) < first_week)
            prior_runs_df = self.week_ends.current(prior_week_df.drop("first_week"))
            with _stored(
                weekly_run_ends(self.sales.current(affected_weeks_df), prior_runs_df)
            ) as run_ends_df:
                self.week_ends.append(run_ends_df, batch_id)
                self.runs.append(latest_runs(run_ends_df), batch_id)

    def result(self) -> DataFrame:
        return self.runs.current().filter(F.col("zero_days") > 0)


class LoadMonitor(StreamJob):
    """Tracks deduplicated sales row counts and load delays per tenant and load date."""

    follows = "pos_daily"
    _LOADS = "tenant string, load_day date, loaded_rows bigint, late_rows bigint, max_delay int, newest_sales_dt date"

    def __init__(self, inputs: Inputs, state_dir: str) -> None:
        super().__init__(inputs, state_dir)
        self.seen = self.log(
            "seen", f"{VERSION_COLUMNS}, load_day date", [*SERIES_DAY_KEY, "load_ts"]
        )
        self.loads = self.log("loads", self._LOADS, ["tenant", "load_day"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = by_week(
            batch_df.withColumn("load_day", to_utc_date(F.col("load_ts"))), "load_day"
        )
        self.seen.append(arrivals_df, batch_id)
        with _stored(
            arrivals_df.select(*self.loads.key).distinct()
        ) as affected_keys_df:
            self.loads.append(
                by_week(load_delays(self.seen.current(affected_keys_df)), "load_day"),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.loads.current().drop(WEEK)
