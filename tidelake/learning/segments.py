"""Customer segmentation using k-means on order count, lifetime value and recency.

MLlib's k-means initialises from a sample that depends on partitioning, so the same buyers could be
assigned to different segments between nightly runs. This module runs Lloyd's algorithm from fixed
initial centroids. Each iteration is one aggregation that returns a row per segment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.times import calendar_days_between, timestamp_ntz_literal
from tidelake.models.marts import aggregate_buyers
from tidelake.session import cached, create_small_df

Point = Sequence[float]

SEGMENTS = 4
FEATURE_EXPRESSIONS = (
    "ln(total_transactions)",
    "ln(lifetime_value)",
    "days_since_last_txn",
)

# K-means has converged when at most this fraction of buyers would be reassigned.
CONVERGENCE_THRESHOLD = 0.005
MAX_PASSES = 100

# Round fitted parameters so that they do not depend on floating-point summation order.
DECIMAL_PLACES = 9


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and the centroid of each segment in standardised space."""

    means: Point
    deviations: Point
    centres: Sequence[Point]

    @classmethod
    def from_table(cls, table: DataFrame) -> SegmentModel:
        return cls(**table.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        return create_small_df(
            spark, [(self.means, self.deviations, self.centres)], schema
        )

    def standardised(self, profiles: DataFrame) -> DataFrame:
        """Add the standardised feature vector as `point`. Zero-variance features are set to 0."""
        feature_stats = zip(
            FEATURE_EXPRESSIONS, self.means, self.deviations, strict=True
        )
        scaled = [
            (F.expr(expr) - mean) / std if std else F.lit(0.0)
            for expr, mean, std in feature_stats
        ]
        return profiles.withColumn("point", F.array(*scaled))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Assign each profile to the `segment` with the nearest centroid."""
        segment = _nearest_centroid(self.centres)["segment"]
        return self.standardised(profiles).withColumn("segment", segment).drop("point")


def buyer_profiles(sales: DataFrame, now: datetime) -> DataFrame:
    """Return each buyer's order count, lifetime value and days since their last order."""
    return aggregate_buyers(sales).select(
        "user_id",
        "total_transactions",
        "lifetime_value",
        calendar_days_between("last_transaction_at", timestamp_ntz_literal(now)).alias(
            "days_since_last_txn"
        ),
    )


def fit_segments(profiles: DataFrame, k: int = SEGMENTS) -> SegmentModel:
    """Fit `k` segments in ascending mean lifetime value, or fewer if buyers are too similar."""
    features = [F.expr(expr) for expr in FEATURE_EXPRESSIONS]
    moments = profiles.agg(
        _aggregate_per_feature(F.avg, features),
        _aggregate_per_feature(F.stddev_pop, features),
    )
    # Initialise centroids at evenly spaced normal quantiles along the lifetime value axis.
    initial_centroids = [
        (0.0, NormalDist().inv_cdf((i + 0.5) / k), 0.0) for i in range(k)
    ]
    model = SegmentModel(*moments.first(), initial_centroids)
    with cached(
        model.standardised(profiles).select("point", "lifetime_value")
    ) as points:
        centroids, clusters = _run_kmeans(points, initial_centroids)
    sorted_segments = sorted(
        clusters, key=lambda segment: (clusters[segment].mean_value, segment)
    )
    return replace(
        model,
        centres=[centroids[segment] for segment in sorted_segments]
        or initial_centroids,
    )


def _run_kmeans(
    points: DataFrame, centroids: list[Point]
) -> tuple[list[Point], dict[int, Row]]:
    """Run Lloyd's algorithm to convergence and return the centroids and cluster statistics."""
    clusters = _compute_cluster_stats(points, centroids, centroids)
    max_reassigned = CONVERGENCE_THRESHOLD * sum(
        cluster.size for cluster in clusters.values()
    )
    for _ in range(MAX_PASSES):
        means = {index: cluster.mean for index, cluster in clusters.items()}
        new_centroids = [
            means.get(index, centroid) for index, centroid in enumerate(centroids)
        ]
        empty_clusters = [
            index for index in range(len(centroids)) if index not in clusters
        ]
        farthest_point = (
            _find_farthest_point(points, new_centroids) if empty_clusters else None
        )
        if farthest_point is not None:
            new_centroids[empty_clusters[0]] = farthest_point
        new_clusters = _compute_cluster_stats(points, new_centroids, centroids)
        n_reassigned = sum(cluster.switched for cluster in new_clusters.values())
        if farthest_point is None and n_reassigned <= max_reassigned:
            return centroids, clusters
        centroids, clusters = new_centroids, new_clusters
    raise RuntimeError(f"the segments have not settled after {MAX_PASSES} passes")


def _compute_cluster_stats(
    points: DataFrame, centroids: Sequence[Point], prev_centroids: Sequence[Point]
) -> dict[int, Row]:
    """Return each cluster's size, means and number of points reassigned since `prev_centroids`."""
    assigned = points.withColumns(
        {
            "segment": _nearest_centroid(centroids)["segment"],
            "was": _nearest_centroid(prev_centroids)["segment"],
        }
    )
    summaries = assigned.groupBy("segment").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("segment") != F.col("was")).alias("switched"),
        F.avg("lifetime_value").alias("mean_value"),
        _aggregate_per_feature(
            F.avg, [F.col("point")[axis] for axis in range(len(FEATURE_EXPRESSIONS))]
        ).alias("mean"),
    )
    return {summary.segment: summary for summary in summaries.collect()}


def _find_farthest_point(points: DataFrame, centroids: Sequence[Point]) -> Point | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    distance = _nearest_centroid(centroids)["distance"]
    candidates = points.filter(F.sqrt(distance) > 10.0 ** (1 - DECIMAL_PLACES))
    return candidates.agg(F.max(F.struct(distance, "point"))["point"]).first()[0]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of squared `distance` and `segment` for the centroid nearest to `point`."""
    distances = [
        " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    ]
    candidates = [
        f"struct({distance} AS distance, {index} AS segment)"
        for index, distance in enumerate(distances)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _aggregate_per_feature(
    agg_func: Callable[[Column], Column], features: Sequence[Column]
) -> Column:
    return F.array(
        *[F.round(agg_func(feature), DECIMAL_PLACES) for feature in features]
    )
