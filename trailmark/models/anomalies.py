"""Rank sessions by movement anomaly score to detect cheating that existing rules don't cover."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailmark.functions.columns import alias_columns
from trailmark.functions.geo import Point, distance_km
from trailmark.operators.movement import with_step
from trailmark.operators.timeline import Timeline
from trailmark.sources.scratch import materialize

BY_PHONE_SESSION = Timeline(("user_id", "device_id", "session_id"), tiebreak="fix_id")

# The median and the bounds of normal behaviour, about one standard deviation on either side.
_BASELINE_PERCENTILES = [0.16, 0.5, 0.84]
_MIN_SPREAD = 0.05
_SCORE_DECIMALS = 3


def compute_session_features(fixes: DataFrame) -> DataFrame:
    """Compute movement and timing features per session, mostly log-scaled.

    A feature is null if the session has too few fixes to compute it.
    """

    def add_step_metrics(df: DataFrame, window: WindowSpec) -> DataFrame:
        position = Point.of()
        with_steps = with_step(
            df.withColumn(
                "progress_km", distance_km(position.earlier(window, 3), position)
            ),
            window,
        )
        path_length_km = F.sum("distance_km").over(window.rowsBetween(-2, 0))
        return with_steps.withColumns(
            {
                "straightness": F.try_divide("progress_km", path_length_km),
                "gap_change_ms": F.abs(F.col("gap_ms") - F.lag("gap_ms").over(window)),
            }
        )

    features = {
        "speed": F.avg(F.log1p("speed_kmh")),
        "longest_step": F.log1p(1000 * F.max("distance_km")),
        "step_length": F.avg(F.log1p(1000 * F.col("distance_km"))),
        "interval": F.avg(F.log1p("time_diff_seconds")),
        "timing_jitter": F.avg(F.log1p("gap_change_ms")),
        "straightness": F.avg("straightness"),
        "untimed_distance": F.log1p(
            F.zeroifnull(F.sum(F.when(F.col("gap_ms") == 0, F.col("distance_km"))))
        ),
    }
    steps = BY_PHONE_SESSION.look_back(
        fixes.filter(F.isnotnull("session_id")), 3, add_step_metrics
    )
    return steps.groupBy(*BY_PHONE_SESSION.keys).agg(
        F.count("gap_ms").alias("steps"), *alias_columns(features)
    )


def score_session_anomalies(fixes: DataFrame) -> DataFrame:
    """Return each session's features, ``anomaly_score``, ``rank`` and ``most_unusual`` feature.

    The baseline uses percentiles because they are robust to cheating sessions; a clustering model would
    give a common cheat its own cluster and treat it as normal. The score is the root mean square of the
    features' deviations from the median. Each deviation is scaled by the spread on its side of the median and
    log-transformed, so one extreme feature counts for less than several. Null features have zero deviation.
    """
    sessions = materialize(compute_session_features(fixes))
    feature_cols = [
        name
        for name in sessions.columns
        if name not in (*BY_PHONE_SESSION.keys, "steps")
    ]
    baseline = sessions.agg(
        *[F.percentile_approx(name, _BASELINE_PERCENTILES) for name in feature_cols]
    ).first()
    deviations = []
    for name, percentiles in zip(feature_cols, baseline):
        low, median, high = percentiles or (0.0, 0.0, 0.0)
        upper_deviation = (F.col(name) - median) / max(high - median, _MIN_SPREAD)
        lower_deviation = (median - F.col(name)) / max(median - low, _MIN_SPREAD)
        deviations.append(
            F.log1p(F.greatest(upper_deviation, lower_deviation, F.lit(0.0)))
        )

    mean_square = sum(deviation * deviation for deviation in deviations) / len(
        deviations
    )
    max_deviation_position = F.array_position(
        F.array(*deviations), F.greatest(*deviations)
    ).cast("int")
    scored = sessions.withColumns(
        {
            "anomaly_score": F.round(F.sqrt(mean_square), _SCORE_DECIMALS),
            "most_unusual": F.element_at(F.lit(feature_cols), max_deviation_position),
        }
    )
    # No feature exceeds 50, so there are under 7,000 distinct scores; ranking needs one small task and a broadcast.
    higher_score_count = F.sum("count").over(
        Window.orderBy(F.desc("anomaly_score"))
    ) - F.col("count")
    ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .select("anomaly_score", (higher_score_count + 1).alias("rank"))
    )
    return scored.join(F.broadcast(ranks), "anomaly_score").select(
        "rank", *scored.columns
    )
