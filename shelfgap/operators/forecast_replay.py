"""Rebuild the baselines that the daily job would have stored after each load, in a single query plan.

There is one run per tenant and load timestamp. Because the first write wins, runs don't need to be
replayed sequentially: a key is written by the earliest run that targets its date, finds its series on
a pending date, and has some of its history available.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions.dates import to_utc_date
from shelfgap.operators import forecast
from shelfgap.operators.incremental import expand_date_window
from shelfgap.vocabulary import SERIES_DAY_KEY, SERIES_KEY, TENANT_DAY_KEY

_RUNS_PER_BLOCK = 64


def _index_runs(load_log: DataFrame) -> DataFrame:
    """Return each run's pending dates, with the ``block`` and ``bit`` that identify the run in a bitset."""
    run_number = F.dense_rank().over(Window.partitionBy("tenant").orderBy("run_ts"))
    return (
        load_log.select(*TENANT_DAY_KEY, F.col("load_ts").alias("run_ts"))
        .withColumns(
            {
                "block": F.floor(run_number / _RUNS_PER_BLOCK),
                "bit": run_number % _RUNS_PER_BLOCK,
            }
        )
        .distinct()
    )


def _latest_versions_per_run(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the latest version of each key loaded since the previous run, setting ``load_ts`` to the run timestamp.

    This leaves at most one version per key and run, regardless of how often the key was delivered.
    Versions are matched to runs with an equi-join on the load date.
    """
    run_window = Window.partitionBy("tenant").orderBy("run_ts")
    dates_since_previous_run = F.sequence(
        to_utc_date(F.coalesce("previous_ts", "run_ts")), to_utc_date(F.col("run_ts"))
    )
    run_load_dates = (
        runs.select("tenant", "run_ts")
        .distinct()
        .withColumn("previous_ts", F.lag("run_ts").over(run_window))
        .withColumn("load_day", F.explode(dates_since_previous_run))
    )
    return (
        versions.join(
            runs.groupBy("tenant").agg(F.min("run_ts").alias("first_ts")), "tenant"
        )
        .withColumn("load_day", to_utc_date(F.greatest("load_ts", "first_ts")))
        .join(run_load_dates, ["tenant", "load_day"])
        .filter("load_ts <= run_ts AND (previous_ts IS NULL OR load_ts > previous_ts)")
        .groupBy(*SERIES_DAY_KEY, "run_ts")
        .agg(F.max_by("units", "load_ts").alias("units"))
        .withColumnRenamed("run_ts", "load_ts")
    )


def _run_bitsets_by_series(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a ``seen_by`` bitset per series, marking the runs in which the series has data on a pending date."""
    return (
        versions.join(runs, TENANT_DAY_KEY)
        .filter(F.col("load_ts") <= F.col("run_ts"))
        .groupBy(*SERIES_KEY, "block")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias(
                "seen_by"
            )
        )
    )


def _collect_past_versions(versions: DataFrame, weeks: int) -> DataFrame:
    """Collect recent same-weekday versions into ``past``, oldest date first, for every target that ever had history."""
    weekday_window = Window.partitionBy(*SERIES_KEY).orderBy("position")
    version_window = Window.partitionBy(*SERIES_KEY).orderBy("position", "load_ts")
    days_to_next = F.lead("position").over(version_window) - F.col("position")
    replaced_ts = F.when(days_to_next == 0, F.lead("load_ts").over(version_window))
    version = F.struct("sales_dt", "load_ts", "replaced_ts", "units")
    return forecast.explode_target_dates(
        versions.withColumn("position", forecast.weekday_position("sales_dt"))
        .withColumns({"days_to_next": days_to_next, "replaced_ts": replaced_ts})
        .withColumn(
            "past",
            F.collect_list(version).over(
                weekday_window.rangeBetween(-7 * (weeks - 1), 0)
            ),
        )
        .filter(F.col("replaced_ts").isNull()),
        weeks,
    ).select(*forecast.TARGET, "past")


def replay_daily_forecasts(
    pos: DataFrame,
    load_log: DataFrame,
    horizon: int = forecast.HORIZON_DAYS,
    weeks: int = forecast.HISTORY_WEEKS,
) -> DataFrame:
    """Compute each key's point-in-time baseline as of the first run able to forecast it, with that run's ``run_ts``."""
    versions = pos.select(
        *SERIES_DAY_KEY, "load_ts", forecast.units_in_hundredths().alias("units")
    )
    runs = _index_runs(load_log)
    runs_by_target = (
        expand_date_window(runs, 1, horizon)
        .groupBy("tenant", F.col("dt").alias("target_dt"))
        .agg(F.collect_set(F.struct("run_ts", "block", "bit")).alias("attempts"))
    )

    def is_in_lookback(version: Column) -> Column:
        return F.datediff("target_dt", version["sales_dt"]) <= 7 * weeks

    def can_forecast(run: Column) -> Column:
        has_series = F.bit_get(F.col("seen_by")[run["block"]], run["bit"]) == 1
        return has_series & F.exists(
            "past", lambda v: is_in_lookback(v) & (v["load_ts"] <= run["run_ts"])
        )

    def is_used_by_run(version: Column) -> Column:
        is_superseded = (version["replaced_ts"] <= F.col("run_ts")).eqNullSafe(True)
        return (
            is_in_lookback(version)
            & (version["load_ts"] <= F.col("run_ts"))
            & ~is_superseded
        )

    first_eligible_run = F.slice(
        F.sort_array(F.filter("attempts", can_forecast)["run_ts"]), 1, 1
    )
    return (
        _collect_past_versions(_latest_versions_per_run(versions, runs), weeks)
        .join(_run_bitsets_by_series(versions, runs), SERIES_KEY)
        .join(runs_by_target, ["tenant", "target_dt"])
        .withColumn("run_ts", F.explode(first_eligible_run))
        .withColumn("history", F.filter("past", is_used_by_run)["units"])
        .select(
            *SERIES_KEY,
            F.col("target_dt").alias("sales_dt"),
            forecast.baseline_from_history(F.col("history"), weeks).alias(
                "baseline_qty"
            ),
            "run_ts",
        )
    )
