"""Per-product seasonal profiles, and clustering of products with similar seasonality."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numbers import round_half_even, zero_if_negligible
from stockcast.functions.series import array_mean, array_sum, let, sum_of_squares
from stockcast.operators.ordering import repartition_deterministically
from stockcast.operators.panel import require_history
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize

MIN_EFFECT = 1e-6
# Shapes are rounded to this many decimal places so that near-identical ones compare equal.
SHAPE_DIGITS = 9
_SEEDS = range(42, 52)
_MAX_ITERATIONS = 100
_CENTRE_TOLERANCE = 0.005


def seasonal_effects(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return weekly ``observations`` and ``effect`` arrays for products with at least two seasons.

    An effect is the mean deviation of that week of the season from a centred one-season moving
    average, which removes any linear trend. Each product's effects sum to zero.
    """
    units = F.col("units")
    period = settings.season_weeks
    preceding = period // 2
    following = (period - 1) // 2

    def detrend(week: Column) -> Column:
        return (
            units[week]
            - array_sum(F.slice(units, week - (preceding - 1), period)) / period
        )

    def phase_deviations(phase: Column) -> Column:
        weeks = F.sequence(phase, F.size(units) - (following + 1), F.lit(period))
        return F.transform(F.filter(weeks, lambda week: week >= preceding), detrend)

    def subtract_mean(means: Column) -> Column:
        return let(
            array_mean(means),
            lambda mean: F.transform(
                means, lambda x: zero_if_negligible(x - mean, MIN_EFFECT)
            ),
        )

    return (
        require_history(series, 2 * period)
        .withColumn(
            "deviations",
            F.transform(F.sequence(F.lit(0), F.lit(period - 1)), phase_deviations),
        )
        .select(
            "product_id",
            F.transform("deviations", lambda values: F.size(values)).alias(
                "observations"
            ),
            let(F.transform("deviations", array_mean), subtract_mean).alias("effect"),
        )
    )


def seasonal_profiles(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode ``seasonal_effects`` into one row per product and 1-based ``season_week``."""
    season_week = F.sequence(F.lit(1), F.lit(settings.season_weeks)).alias(
        "season_week"
    )
    return seasonal_effects(series, settings).select(
        "product_id", F.inline(F.arrays_zip(season_week, "observations", "effect"))
    )


def cluster_demand_shapes(
    series: DataFrame, clusters: int = 6, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster products with k-means on their L2-normalised seasonal effects.

    Products with no seasonality are excluded. Clusters are numbered from 1 in order of their
    smallest product id, and ``distance`` is the Euclidean distance to the cluster centroid.
    """
    shape = let(
        _l2_norm(F.col("effect")),
        lambda norm: F.transform(
            "effect",
            lambda value: round_half_even(F.try_divide(value, norm), SHAPE_DIGITS),
        ),
    )
    effects = seasonal_effects(series, settings)
    shapes = materialize(effects.select("product_id", shape.alias("shape")))
    seasonal = shapes.filter("shape[0] IS NOT NULL")
    assignments, centroids = _cluster_shapes(seasonal, clusters, settings.season_weeks)
    # There is only one row per cluster, so the unpartitioned window and the broadcast are safe.
    cluster_id = F.row_number().over(Window.orderBy("first_product"))
    numbered_centroids = centroids.withColumn("cluster_id", cluster_id)
    offset = F.zip_with("shape", "centre", lambda value, mean: value - mean)
    return assignments.join(F.broadcast(numbered_centroids), "cluster").select(
        "product_id", "cluster_id", _l2_norm(offset).alias("distance")
    )


def _cluster_shapes(
    shapes: DataFrame, clusters: int, period: int
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``cluster`` to every shape and return the assignments and centroids."""
    distinct_shapes = [
        row.shape for row in shapes.select("shape").distinct().take(clusters + 1)
    ]
    if len(distinct_shapes) <= clusters or clusters == 1:
        cases = [
            F.when(F.col("shape") == F.lit(shape), i)
            for i, shape in enumerate(distinct_shapes[:clusters])
        ]
        assignments = shapes.withColumn("cluster", F.coalesce(*cases, F.lit(0)))
        return assignments, _compute_centroids(assignments, period)
    points = repartition_deterministically(shapes, "product_id").withColumn(
        "features", array_to_vector("shape")
    )
    kmeans = KMeans(
        k=clusters,
        maxIter=_MAX_ITERATIONS,
        tol=_CENTRE_TOLERANCE,
        predictionCol="cluster",
    )
    # K-means occasionally leaves a cluster empty, so retry with a different seed.
    for seed in _SEEDS:
        assignments = kmeans.setSeed(seed).fit(points).transform(points)
        centroids = _compute_centroids(assignments, period)
        if centroids.count() == clusters:
            return assignments, centroids
    raise RuntimeError(
        f"k-means found no division into {clusters} clusters; ask for fewer"
    )


def _compute_centroids(assignments: DataFrame, period: int) -> DataFrame:
    means = ", ".join(f"avg(shape[{week}])" for week in range(period))
    aggregates = (
        F.min("product_id").alias("first_product"),
        F.expr(f"array({means}) AS centre"),
    )
    return materialize(assignments.groupBy("cluster").agg(*aggregates))


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(sum_of_squares(vector))
