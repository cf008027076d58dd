"""K-means segmentation of tickers by volatility, volume and price level."""

from dataclasses import dataclass, field, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from barmart.functions.measures import clip_return
from barmart.models.saving import JsonModelMixin
from barmart.operators.bars import with_returns
from barmart.operators.series import MIN_RETURNS
from barmart.scratch import materialize

FEATURES = ("avg_move", "log_volume", "log_close")

# Relative tolerance below which a feature is treated as constant up to floating-point error.
_EPSILON = 1e-12
_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class Segmentation(JsonModelMixin):
    """Feature standardization parameters and each segment's centroid in standardized feature space."""

    offsets: dict[str, float]
    factors: dict[str, float]
    centres: list[list[float]] = field(default_factory=list)

    def point(self) -> list[Column]:
        """Return a ticker's standardized features as column expressions."""
        return [
            (col(name) - self.offsets[name]) * self.factors[name] for name in FEATURES
        ]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``segment``, the 1-based index of the nearest centroid, to the output of ``build_ticker_features``."""
        point = self.point()
        distances = [
            sum((x - mean) ** 2 for x, mean in zip(point, centroid, strict=True))
            for centroid in self.centres
        ]
        with_distances = features.withColumn(
            "_distances", array(*distances).cast("array<double>")
        )
        nearest = array_position("_distances", array_min("_distances")).cast("int")
        return with_distances.withColumn("segment", nearest).drop("_distances")


def build_ticker_features(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each ticker's mean absolute clipped return, mean log volume and mean log close."""
    return (
        with_returns(bars)
        .groupBy("ticker")
        .agg(
            avg(F.abs(clip_return(col("simple_return")))).alias("avg_move"),
            avg(ln("volume")).alias("log_volume"),
            avg(ln("close")).alias("log_close"),
            count("simple_return").alias("returns"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def segment_tickers(
    bars: DataFrame, model_dir: str, num_segments: int = 6
) -> DataFrame:
    """Fit k-means, save the model to ``model_dir``, and return each ticker's features and segment."""
    features = materialize(build_ticker_features(bars))
    scaler = _fit_scaler(features)
    points = features.select(array(*scaler.point()).alias("point"))
    segmentation = replace(scaler, centres=sorted(_fit_centroids(points, num_segments)))
    segmentation.save(bars.sparkSession, model_dir)
    return segmentation.assign(features)


def _fit_scaler(features: DataFrame) -> Segmentation:
    """Return a segmentation with fitted scaling and no centroids. Constant features get a scale factor of zero."""

    def offset_expr(name: str) -> Column:
        return coalesce(avg(name), lit(0.0)).alias(name)

    def scale_expr(name: str) -> Column:
        stddev = stddev_pop(name)
        return (
            when(stddev > _EPSILON * F.abs(avg(name)), 1 / stddev)
            .otherwise(0.0)
            .alias(name)
        )

    offsets, scales = features.agg(
        struct(*map(offset_expr, FEATURES)), struct(*map(scale_expr, FEATURES))
    ).first()
    return Segmentation(offsets.asDict(), scales.asDict())


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means centroids, retrying with a new seed if any cluster is empty.

    With at most ``num_segments`` distinct points, each point becomes its own centroid.
    """
    distinct_points = points.distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return [row.point for row in distinct_points]
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        model = KMeans(
            k=num_segments, maxIter=100, tol=1e-3, initSteps=2 * attempt, seed=attempt
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise ArithmeticError(
        f"K-means left one of {num_segments} segments empty in each of {_MAX_ATTEMPTS} attempts."
    )
