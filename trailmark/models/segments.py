"""Segment players by play style and engagement level."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.operators.events import is_event_type
from trailmark.schemas import (
    ACTION_EVENT,
    ANONYMOUS_USER,
    EXPLORATION_EVENT,
    SUSPICIOUS_EVENT,
)
from trailmark.sources.scratch import materialize

COUNT_COLUMNS = ("explorations", "actions", "reports", "sessions")

_POINTS_PER_TASK = 200_000
_MAX_SEEDS = 20


def compute_engagement_counts(events: DataFrame) -> DataFrame:
    """Count explorations, actions, fraud reports and distinct sessions per signed-in user."""
    return (
        events.filter(F.col("user_id") != ANONYMOUS_USER)
        .groupBy("user_id")
        .agg(
            F.count_if(is_event_type(EXPLORATION_EVENT)).alias("explorations"),
            F.count_if(is_event_type(ACTION_EVENT)).alias("actions"),
            F.count_if(is_event_type(SUSPICIOUS_EVENT)).alias("reports"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


def segment_players(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's counts and ``segment``, assigned by k-means on the standardised log counts.

    Segments are numbered from least to most engaged. Users with identical counts are clustered as one
    weighted point, which keeps iterations cheap because many low-activity players share the same counts.
    """
    users = materialize(compute_engagement_counts(events))
    profile = F.struct(*COUNT_COLUMNS)
    moments = [
        F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
        for name in COUNT_COLUMNS
    ]
    num_profiles, *column_stats = users.agg(F.count_distinct(profile), *moments).first()
    if num_profiles <= num_segments:
        profiles = sorted(
            users.select(*COUNT_COLUMNS).distinct().collect(),
            key=lambda counts: (sum(counts), counts),
        )
        profile_array = F.array(*[F.lit(list(counts)) for counts in profiles]).cast(
            "array<array<long>>"
        )
        return users.withColumn(
            "segment",
            F.array_position(profile_array, F.array(*COUNT_COLUMNS)).cast("int") - 1,
        )

    features = array_to_vector(
        F.array(
            *[
                _standardise_log_count(name, *stats)
                for name, stats in zip(COUNT_COLUMNS, column_stats)
            ]
        )
    )
    # Initial centroids are sampled per partition, so reproducibility requires fixed partitioning and row order.
    points = (
        users.groupBy(*COUNT_COLUMNS)
        .count()
        .repartition(num_profiles // _POINTS_PER_TASK + 1, *COUNT_COLUMNS)
    )
    model = _fit_kmeans(
        points.sortWithinPartitions(*COUNT_COLUMNS).select(
            features.alias("features"), "count"
        ),
        num_segments,
    )
    clusters_by_engagement = sorted(
        range(num_segments),
        key=[centroid.sum() for centroid in model.clusterCenters()].__getitem__,
    )
    segment = (
        F.array_position(F.lit(clusters_by_engagement), F.col("prediction")).cast("int")
        - 1
    )
    return model.transform(users.withColumn("features", features)).select(
        *users.columns, segment.alias("segment")
    )


def _standardise_log_count(count_col: str, mean: float, stddev: float) -> Column:
    mean, stddev = round(mean, 9), round(stddev, 9)
    return (F.log1p(count_col) - mean) / stddev if stddev else F.lit(0.0)


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means with a fixed sequence of seeds and return the first model with no empty clusters."""
    for seed in range(_MAX_SEEDS):
        model = KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=0.01
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise RuntimeError(
        f"k-means found no {num_segments} segments in {_MAX_SEEDS} attempts"
    )
