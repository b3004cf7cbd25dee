"""Day-ahead prediction of the probability that a series has zero sales."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.windows import RangeSum, with_span_totals
from shelfgap.models.features import SHORT_WINDOW_DAYS, series_window
from shelfgap.sources.frames import snapshot
from shelfgap.vocabulary import SERIES_DAY_KEY

# Well above what a fit needs. Reaching this limit is treated as a convergence failure.
_MAX_ITERATIONS = 10_000


def _log_odds(zero_days: Column, total_days: Column) -> Column:
    return F.log((zero_days + 0.5) / (total_days - zero_days + 1.5))


def risk_features(sales_df: DataFrame) -> DataFrame:
    """Build the ``zero_sale`` label and lagged ``features`` for each current sales row with a non-null quantity."""
    is_zero = F.col("zero")
    trailing_sums = {
        "days": RangeSum("one", None, -1),
        "zeros": RangeSum("zero", None, -1),
        "log_units": RangeSum("log_qty", None, -1),
        "recent_days": RangeSum("one", -SHORT_WINDOW_DAYS, -1),
        "recent_zeros": RangeSum("zero", -SHORT_WINDOW_DAYS, -1),
    }
    lag_cols = {
        "zero_last": F.lag(is_zero, 1, 0).over(series_window()),
        "zero_before_last": F.lag(is_zero, 2, 0).over(series_window()),
        "stock": F.lag("on_hand_qty").over(series_window()),
    }
    examples_df = sales_df.filter(F.col("pos_qty").isNotNull()).withColumns(
        {
            "day": F.unix_date("sales_dt"),
            "one": F.lit(1),
            "zero": (F.col("pos_qty") == 0).cast("int"),
            "log_qty": F.log1p(F.abs("pos_qty")),
        }
    )
    history_df = with_span_totals(
        examples_df.withColumns(lag_cols), series_window(), trailing_sums
    )
    log_sales_rate = (F.col("log_units") + 1) / (F.col("days") - F.col("zeros") + 1)
    prev_zero = F.col("zero_last")
    prev_two_zero = prev_zero * F.col("zero_before_last")
    out_of_stock = (F.col("stock") == 0).eqNullSafe(True).cast("int")
    features = F.array(
        _log_odds(F.col("zeros"), F.col("days")),
        _log_odds(F.col("recent_zeros"), F.col("recent_days")),
        log_sales_rate,
        F.exp(-log_sales_rate),
        prev_zero,
        prev_zero * log_sales_rate,
        prev_two_zero,
        prev_two_zero * log_sales_rate,
        out_of_stock,
        out_of_stock * prev_zero,
    )
    return history_df.select(
        *SERIES_DAY_KEY, (is_zero == 1).alias("zero_sale"), features.alias("features")
    )


def zero_sale_risk(sales_df: DataFrame, train_until: date) -> DataFrame:
    """Train a logistic regression on dates up to ``train_until`` and predict the ``risk`` for all later dates.

    Consecutive zeros are noise for a slow mover but signal a stockout for a fast one. The model learns this
    from interactions between the lag features and the series' sales rate. Without training data, the risk
    falls back to the series' smoothed historical share of zero-sales days.
    """
    examples_df = snapshot(risk_features(sales_df), "risk-features")
    labeled_df = examples_df.withColumns(
        {
            "vector": array_to_vector("features"),
            "label": F.col("zero_sale").cast("double"),
        }
    )
    train_df = labeled_df.filter(F.col("sales_dt") <= train_until)
    scoring_df = labeled_df.filter(F.col("sales_dt") > train_until)
    if train_df.isEmpty():
        return scoring_df.select(
            *SERIES_DAY_KEY,
            "zero_sale",
            (1 / (1 + F.exp(-F.col("features")[0]))).alias("risk"),
        )
    regression = LogisticRegression(
        featuresCol="vector", family="binomial", regParam=1e-4, maxIter=_MAX_ITERATIONS
    )
    model = regression.fit(train_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError("the zero-sale model did not converge")
    return model.transform(scoring_df).select(
        *SERIES_DAY_KEY, "zero_sale", vector_to_array("probability")[1].alias("risk")
    )
