"""The built-in baseline forecast: a recency-weighted trend fitted to the same weekday in recent weeks."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfgap.functions import regression
from shelfgap.functions.money import from_hundredths, to_hundredths
from shelfgap.operators.incremental import distinct_dates_in_window
from shelfgap.operators.joins import skew_safe_join
from shelfgap.operators.versions import current_rows, new_rows_only, union_by_name
from shelfgap.vocabulary import (
    SERIES_DAY_KEY,
    LOESS,
    SERIES_KEY,
    SERIES_CODE,
    TENANT_DAY_KEY,
    source_named,
)

HORIZON_DAYS = 7
HISTORY_WEEKS = 12
TARGET = [*SERIES_KEY, "target_dt"]

# Larger than any date difference, so a range frame over one weekday never includes rows from another.
_WEEKDAY_SPACING = 2**33


def weekday_position(day: Column | str) -> Column:
    """Return a sort key that orders days by weekday, then by date, and increases by 7 per week."""
    return F.weekday(day).cast("bigint") * _WEEKDAY_SPACING + F.unix_date(day)


def units_in_hundredths() -> Column:
    """Return a history point's value: ``pos_qty`` in hundredths, treating null as 0."""
    return F.coalesce(to_hundredths(F.col("pos_qty")), F.lit(0))


def baseline_from_history(history: Column, weeks: int = HISTORY_WEEKS) -> Column:
    """The stored baseline for an array of :func:`units_sold`: never negative, rounded half-up to two places."""
    forecast = F.floor(
        F.greatest(regression.trend_forecast(history, weeks), F.lit(0.0)) + 0.5
    )
    return F.when(F.size(history) >= regression.MIN_POINTS, from_hundredths(forecast))


def history_day_offsets(
    horizon: int = HORIZON_DAYS, weeks: int = HISTORY_WEEKS
) -> tuple[int, int]:
    """Return the first and last sales day that a forecast reads, as offsets from a pending date."""
    return 1 - 7 * weeks, max(horizon - 7, 0)


def forecast_grid(
    pos: DataFrame, pending: DataFrame, existing: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the forecast targets that are not yet in ``existing``.

    Targets pair each series present on a pending date with each day in its tenant's horizon.
    """
    series = (
        pos.join(pending, TENANT_DAY_KEY, "left_semi").select(*SERIES_KEY).distinct()
    )
    target_dates = distinct_dates_in_window(pending, 1, horizon)
    targets = skew_safe_join(series, target_dates, ["tenant"])
    existing_in_horizon = existing.join(target_dates, TENANT_DAY_KEY, "left_semi")
    return new_rows_only(targets, existing_in_horizon).withColumnRenamed(
        "sales_dt", "target_dt"
    )


def explode_target_dates(points: DataFrame, weeks: int) -> DataFrame:
    """Explode each point to every ``target_dt`` for which it is the latest history point, using ``days_to_next``."""
    max_weeks_ahead = (F.least("days_to_next", F.lit(7 * weeks)) / 7).cast("int")
    exploded = points.withColumn(
        "weeks_ahead", F.explode(F.sequence(F.lit(1), max_weeks_ahead))
    )
    return exploded.withColumn(
        "target_dt", F.date_add("sales_dt", 7 * F.col("weeks_ahead"))
    )


def weekday_histories(
    sales: DataFrame,
    pending: DataFrame,
    horizon: int = HORIZON_DAYS,
    weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Return one row per forecast target that has history, with its points as arrays, oldest first.

    ``sales`` must contain current rows and ``pending`` distinct dates. The targets match
    :func:`forecast_grid`, but the grid is never built. Instead, each sales row generates the targets
    for which it is the latest point, usually just the date one week later. All target dates share
    one shuffle and one sort, and rows aren't duplicated for every week they contribute to.
    """
    series_window = _weekday_window(sales).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = sales.join(
        pending.select(*TENANT_DAY_KEY, F.lit(True).alias("pending")),
        TENANT_DAY_KEY,
        "left",
    )
    has_pending_date = (
        F.max("pending").over(series_window).alias("seen_on_pending_date")
    )
    points = _with_recent_points(flagged, has_pending_date, weeks=weeks)
    target_dates = distinct_dates_in_window(pending, 1, horizon).withColumnRenamed(
        "sales_dt", "target_dt"
    )
    return _build_target_histories(
        target_dates, points.filter("seen_on_pending_date"), weeks
    )


def _weekday_window(sales: DataFrame) -> WindowSpec:
    series_code_cols = [SERIES_CODE] if SERIES_CODE in sales.columns else []
    return Window.partitionBy(*series_code_cols, *SERIES_KEY).orderBy("position")


def _with_recent_points(sales: DataFrame, *extra_cols: Column, weeks: int) -> DataFrame:
    lookback_window = _weekday_window(sales).rangeBetween(-7 * (weeks - 1), 0)
    return sales.withColumns(
        {"position": weekday_position("sales_dt"), "units": units_in_hundredths()}
    ).select(
        *SERIES_DAY_KEY,
        F.collect_list("units").over(lookback_window).alias("history"),
        F.collect_list("sales_dt").over(lookback_window).alias("history_dates"),
        (F.lead("position").over(_weekday_window(sales)) - F.col("position")).alias(
            "days_to_next"
        ),
        *extra_cols,
    )


def _build_target_histories(
    targets: DataFrame, points: DataFrame, weeks: int
) -> DataFrame:
    lookback_dates = F.filter(
        "history_dates", lambda day: F.datediff("target_dt", day) <= 7 * weeks
    )
    return (
        explode_target_dates(points, weeks)
        .join(targets, targets.columns, "left_semi")
        .withColumn(
            "n",
            F.when(F.col("weeks_ahead") == 1, F.size("history")).otherwise(
                F.size(lookback_dates)
            ),
        )
        .select(
            *TARGET,
            "n",
            *(
                F.slice(name, -F.col("n"), "n").alias(name)
                for name in ("history", "history_dates")
            ),
        )
    )


def _compute_baselines(histories: DataFrame, weeks: int) -> DataFrame:
    return histories.select(
        *SERIES_KEY,
        F.col("target_dt").alias("sales_dt"),
        F.lit(LOESS).alias("source"),
        baseline_from_history(F.col("history"), weeks).alias("baseline_qty"),
    )


def loess_baseline(
    sales: DataFrame,
    pending: DataFrame,
    horizon: int = HORIZON_DAYS,
    weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Compute the baseline for every target with history. Targets with fewer than three points get null."""
    return _compute_baselines(weekday_histories(sales, pending, horizon, weeks), weeks)


def loess_baseline_for_grid(
    grid: DataFrame,
    pos: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Compute :func:`loess_baseline` from versioned sales for only the targets in a :func:`forecast_grid`.

    In a daily run, nearly all series are missing one day, so only that weekday is shuffled in full. Other
    weekdays are first filtered to the few series, mostly new ones, that also need them. ``materialize``
    stores an intermediate result so that Spark can plan using its actual size.
    """
    grid = materialize(grid)
    target_weekdays = grid.select(*SERIES_KEY, F.weekday("target_dt").alias("weekday"))
    counts = dict(target_weekdays.groupBy("weekday").count().collect())
    is_common = F.col("weekday").isin(
        [day for day, count in counts.items() if 2 * count > max(counts.values())]
    )
    sales = pos.withColumn("weekday", F.weekday("sales_dt"))
    pruned_sales = sales.filter(~is_common).join(
        materialize(target_weekdays.filter(~is_common)),
        target_weekdays.columns,
        "left_semi",
    )
    points = _with_recent_points(
        current_rows(sales.filter(is_common).unionByName(pruned_sales)), weeks=weeks
    )
    return _compute_baselines(
        _build_target_histories(grid.select(*TARGET), points, weeks), weeks
    )


def fit_trend_lines(histories: DataFrame, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Fit a trend line to each row of :func:`weekday_histories` and return its slope and intercept in units."""
    fits = histories.withColumns(
        {
            "slope": regression.trend_slope(F.col("history"), weeks) / 100,
            "intercept": regression.trend_intercept(F.col("history"), weeks) / 100,
        }
    )
    coefficients = [
        F.when(F.abs(c) < 1e-8, 0.0).otherwise(F.col(c)).alias(c)
        for c in ("slope", "intercept")
    ]
    return fits.select(*TARGET, "n", *coefficients)


def same_weekday_history(histories: DataFrame) -> DataFrame:
    """Explode :func:`weekday_histories` to one row per point, with its ``history_dt``, index ``x`` and units ``y``."""
    return histories.select(
        "*", F.posexplode("history_dates").alias("index", "history_dt")
    ).select(
        *TARGET,
        "history_dt",
        "n",
        (F.col("index") + 1).alias("x"),
        from_hundredths(F.get("history", "index")).alias("y"),
    )


def tricube_weights(points: DataFrame) -> DataFrame:
    """Add each point's recency rank ``distance`` and its ``weight``. Missing weeks close up."""
    distance = F.col("n") + 1 - F.col("x")
    return points.withColumns(
        {"distance": distance, "weight": regression.tricube(distance, F.col("n"))}
    )


def weighted_linear_fit(
    points: DataFrame, key_cols: Sequence[str] = TARGET
) -> DataFrame:
    """Fit a weighted linear regression of ``y`` on ``x`` per key, using the existing ``weight`` column."""
    slope, intercept = regression.weighted_line(
        F.col("x"), F.col("y").cast("double"), F.col("weight")
    )
    return points.groupBy(*key_cols).agg(
        F.count("*").cast("int").alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )


def robust_loess_baseline(
    sales: DataFrame, as_of: date, weeks: int = HISTORY_WEEKS, num_refits: int = 2
) -> DataFrame:
    """Forecast the seven days after ``as_of`` with a trend robust to outliers such as outages and bulk purchases.

    Each refit downweights points with large residuals from the previous fit, relative to the median
    absolute residual (Cleveland, 1979). All fits reuse the same sorted partitions.
    """
    target_window = Window.partitionBy(*TARGET).orderBy("sales_dt")
    full_window = target_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_target = F.lit(as_of + timedelta(1))
    points = tricube_weights(
        sales.filter(F.col("sales_dt").between(as_of - timedelta(7 * weeks - 1), as_of))
        .withColumn(
            "target_dt",
            F.date_add(
                first_target, F.pmod(F.datediff("sales_dt", first_target), F.lit(7))
            ),
        )
        .select(
            *TARGET,
            "sales_dt",
            (units_in_hundredths() / 100).alias("y"),
            F.row_number().over(target_window).alias("x"),
            F.count("*").over(full_window).alias("n"),
        )
        .filter(F.col("n") >= regression.MIN_POINTS)
    ).withColumn("base_weight", F.col("weight"))

    x, y = F.col("x"), F.col("y")
    slope, intercept = regression.weighted_line(
        x, y, F.col("weight"), lambda term: F.sum(term).over(full_window)
    )
    residual_scale = F.greatest(
        F.median("residual").over(Window.partitionBy(*TARGET)), F.lit(0.5)
    )
    for _ in range(num_refits):
        points = points.withColumn(
            "residual", F.abs(y - intercept - slope * x)
        ).withColumn(
            "weight",
            F.col("base_weight")
            * regression.bisquare(F.col("residual"), 6 * residual_scale),
        )

    forecast = F.col("intercept") + F.col("slope") * (F.col("n") + 1)
    return weighted_linear_fit(points).select(
        *SERIES_KEY,
        F.col("target_dt").alias("sales_dt"),
        "n",
        F.when(forecast < 1e-6, 0.0).otherwise(forecast).alias("baseline_qty"),
    )


def select_baseline(
    baselines: Mapping[str, DataFrame], *source_names: str
) -> DataFrame:
    """Union the current baselines of the named sources (default: all) into one schema. Other sources aren't read."""
    sources = dict.fromkeys(map(source_named, source_names or baselines))
    combined = union_by_name(
        baselines[source].withColumn("source", F.lit(source)) for source in sources
    )
    model_id = (
        F.col("model_id")
        if "model_id" in combined.columns
        else F.lit(None).cast("string")
    )
    return combined.select(
        *SERIES_DAY_KEY, "source", "baseline_qty", model_id.alias("model_id")
    )
