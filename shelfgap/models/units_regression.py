"""A robust regression that combines several estimates of daily units into one prediction."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.money import to_amount

_OVERDISPERSION = 0.1
_TOLERANCE = 2e-3
# Well above what a fit needs. Reaching this limit is treated as a convergence failure.
_MAX_ITERATIONS = 1000


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features",
        array_to_vector(
            F.array(*(F.coalesce(name, F.lit(0.0)) for name in feature_cols))
        ),
    )


def fit_units_model(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    loss_scale: float = 1.0,
    credence: Column | float = 1.0,
) -> LinearRegressionModel:
    """Fit ``units`` on the materialized ``train_df``. Features are also in units; the first is the initial estimate.

    Residuals are scaled by the standard deviation of a count whose mean is the row's largest feature.
    The Cauchy loss downweights residuals beyond ``loss_scale`` standard deviations, so stockouts, bulk
    purchases and bad values need no filtering. It is minimized by iteratively reweighted least squares
    (IRLS), with one pass per iteration. ``credence`` is an additional sample weight.
    """
    labeled_df = _with_feature_vector(
        train_df.filter(F.col("units").isNotNull()), feature_cols
    )
    count_scale = F.greatest(F.lit(1.0), *(F.abs(name) for name in feature_cols))
    variance = count_scale + _OVERDISPERSION * count_scale * count_scale
    # Two synthetic rows with negligible weight keep the fit well-defined for small, constant or empty training sets.
    synthetic_df = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("units")
    )
    synthetic_df = synthetic_df.select(
        array_to_vector(F.array_repeat("units", len(feature_cols))),
        "units",
        F.lit(1e-6),
    )
    regression = LinearRegression(
        labelCol="units",
        weightCol="weight",
        fitIntercept=False,
        regParam=1e-3,
        solver="normal",
    )
    coefficients = [1.0] + [0.0] * (len(feature_cols) - 1)
    for _ in range(_MAX_ITERATIONS):
        prediction = sum(
            F.coalesce(name, F.lit(0.0)) * coef
            for name, coef in zip(feature_cols, coefficients)
        )
        weight = (
            credence / (variance + ((F.col("units") - prediction) / loss_scale) ** 2)
        ).alias("weight")
        model = regression.fit(
            labeled_df.select("features", "units", weight).union(synthetic_df)
        )
        prev_coefficients, coefficients = (
            coefficients,
            model.coefficients.toArray().tolist(),
        )
        if all(
            abs(new - old) <= _TOLERANCE * max(1, abs(new))
            for old, new in zip(prev_coefficients, coefficients)
        ):
            return model
    raise ArithmeticError("the units regression did not converge")


def predict_units(
    model: LinearRegressionModel,
    df: DataFrame,
    feature_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the model's units as the two-place decimal ``output``, never negative.

    Where they are too many for that type, the first feature stands in and ``fell_back`` is true.
    """
    units = to_amount(F.greatest("prediction", F.lit(0.0)))
    result_cols = {
        output_col: F.coalesce(units, to_amount(F.col(feature_cols[0]) * (1 - 1e-12))),
        "fell_back": units.isNull(),
    }
    return (
        model.transform(_with_feature_vector(df, feature_cols))
        .withColumns(result_cols)
        .drop("features", "prediction")
    )
