"""Store segmentation by day-of-week sales pattern, independent of store size."""

from functools import partial
from itertools import batched

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.money import TOTAL_TYPE
from shelfgap.session import run_concurrently
from shelfgap.sources.frames import snapshot

_SEEDS = range(20)
_MAX_CONCURRENT_FITS = 4


def weekday_profiles(sales_df: DataFrame) -> DataFrame:
    """Compute each store's ``total_qty`` of current, positive sales and its ``profile`` of shares by weekday."""
    weekday_cols = [f"weekday_{number}" for number in range(7)]
    weekday_sums = [
        F.sum(F.when(F.weekday("sales_dt") == n, F.col("pos_qty"))).alias(name)
        for n, name in enumerate(weekday_cols)
    ]
    store_totals_df = (
        sales_df.filter(F.col("pos_qty") > 0)
        .groupBy("tenant", "store_hk")
        .agg(F.sum("pos_qty").cast(TOTAL_TYPE).alias("total_qty"), *weekday_sums)
    )
    # Divide as decimals before casting, so stores with equal shares get identical profiles.
    shares = [
        (F.coalesce(name, F.lit(0)) / F.col("total_qty")).cast("double")
        for name in weekday_cols
    ]
    return store_totals_df.select(
        "tenant", "store_hk", "total_qty", F.array(*shares).alias("profile")
    )


def store_segments(sales_df: DataFrame, num_segments: int = 3) -> DataFrame:
    """Cluster all stores into up to ``num_segments`` segments using k-means on their :func:`weekday_profiles`."""
    profiles_df = snapshot(weekday_profiles(sales_df), "store-profiles").withColumn(
        "features", array_to_vector("profile")
    )
    effective_k = profiles_df.select("profile").distinct().limit(num_segments).count()
    if effective_k < 2:
        clustered_df = profiles_df.withColumn("segment", F.lit(0))
    else:
        clustered_df = _fit_best_kmeans(profiles_df, effective_k).transform(profiles_df)
    return clustered_df.select("tenant", "store_hk", "total_qty", "segment")


def _fit_best_kmeans(profiles_df: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost of several fits, since poor initialization can produce empty or outlier-only clusters."""
    for seeds in batched(_SEEDS, _MAX_CONCURRENT_FITS):
        estimators = [
            KMeans(
                k=num_segments,
                seed=seed,
                maxIter=100,
                tol=1e-6,
                predictionCol="segment",
            )
            for seed in seeds
        ]
        models = run_concurrently(
            profiles_df.sparkSession,
            [partial(estimator.fit, profiles_df) for estimator in estimators],
        )
        if valid_models := [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == num_segments
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"k-means found no {num_segments} non-empty segments in {len(_SEEDS)} starts"
    )
