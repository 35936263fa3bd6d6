"""Clustering commodity days by liquidity and volatility."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, coalesce, col, count, lit, when

from tickloom.operators.lookback import COMMODITY_DAY_KEY, with_returns
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

FEATURES = {
    "log_volume": "ln(sum(greatest(volume, 0)) / count(*))",
    "filled_share": "count_if(volume = 0) / count(*)",
    "log_move": "ln(avg(abs(log_return)))",
}
MAX_STARTS = 5
MAX_ITERATIONS = 1000
# A clustering has converged when at least this fraction of days is assigned to the nearest centroid.
SETTLED_SHARE = 0.98

log = logging.getLogger(__name__)


def cluster_days(
    history: DataFrame, n_regimes: int = 4, min_returns: int = 5
) -> DataFrame:
    """Return each commodity day's features and `regime`, assigned by k-means on the standardised features.

    Restarts with a tighter tolerance if a cluster is empty, the run has not converged or most variance is unexplained.
    Raises RuntimeError if no run converges. Unexplained variance only logs a warning, as the data may not cluster well.
    """
    daily_features = materialize(
        with_returns(history)
        .groupBy(COMMODITY_DAY_KEY)
        .agg(
            count("log_return").alias("returns"),
            *[F.expr(expr).alias(name) for name, expr in FEATURES.items()],
        )
        .filter(f"returns >= {min_returns} AND log_move IS NOT NULL")
        .drop("returns")
    )
    moment_exprs = [f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES]
    feature_stats = daily_features.selectExpr(*moment_exprs).first()
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not standardized:
        return daily_features.withColumn("regime", lit(0))

    points = daily_features.withColumn("point", array(*standardized)).withColumn(
        "features", array_to_vector("point")
    )
    expected_clusters = points.select("point").distinct().limit(n_regimes).count()
    converged_runs = []
    for run in range(MAX_STARTS):
        kmeans = KMeans(
            k=n_regimes,
            seed=run,
            tol=0.01 ** (run + 1),
            maxIter=MAX_ITERATIONS,
            predictionCol="regime",
        )
        clustered = kmeans.fit(points).transform(points)
        n_clusters, stable_fraction, unexplained_variance = _clustering_metrics(
            clustered, len(standardized)
        )
        if n_clusters == expected_clusters and stable_fraction >= SETTLED_SHARE:
            converged_runs.append((unexplained_variance, run, clustered))
            if unexplained_variance <= 0.5:
                break
    if not converged_runs:
        raise RuntimeError(
            f"none of {MAX_STARTS} starts gave {expected_clusters} settled regimes"
        )
    unexplained_variance, _, best_clustering = min(converged_runs)
    if unexplained_variance > 0.5:
        log.warning(
            "the best regimes found leave %.0f%% of the variance unexplained",
            100 * unexplained_variance,
        )
    return best_clustering.drop("point", "features")


def _clustering_metrics(
    clustered: DataFrame, n_features: int
) -> tuple[int, float, float]:
    """Return the cluster count, the fraction of days nearest their own centroid, and the unexplained variance ratio."""
    centroids = (
        clustered.groupBy("regime")
        .agg(*[avg(col("point")[axis]) for axis in range(n_features)])
        .collect()
    )
    distances = {
        regime: sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        for regime, *centroid in centroids
    }
    assigned_distance = coalesce(
        *[
            when(col("regime") == regime, distance)
            for regime, distance in distances.items()
        ]
    )
    is_nearest = assigned_distance <= array_min(array(*distances.values()))
    return (
        len(centroids),
        *clustered.select(
            avg(is_nearest.cast("int")), avg(assigned_distance) / n_features
        ).first(),
    )


def day_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all commodity days into four regimes."""
    return cluster_days(read_table(spark, data_dir, "txn_history"))
