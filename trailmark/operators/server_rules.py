"""The six server-side fraud rules, evaluated over each user's pings.

All features used by the rules are computed in one pass over the trajectory. Batch, incremental and
streaming detection all call ``fraud_alerts``, so each rule has a single definition.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from trailmark.functions.clock import Interval
from trailmark.functions.columns import alias_columns
from trailmark.operators.movement import (
    BY_USER,
    gap_variance,
    is_jump,
    speeding_score,
    with_step,
)
from trailmark.operators.timeline import RECENT_ROWS_COLUMN, RateWindow, Timeline
from trailmark.sources.scratch import materialize

IMPOSSIBLE_SPEED = "impossible_speed"
TELEPORTATION = "teleportation"
RAPID_UPDATES = "rapid_location_updates"
POOR_ACCURACY = "poor_gps_accuracy"
IDENTICAL_COORDINATES = "identical_coordinates"
ROBOTIC_TIMING = "robotic_timing"

# Risk score per alert type. For impossible speed, this is the maximum score.
ALERT_SCORES = {
    IMPOSSIBLE_SPEED: 95.0,
    TELEPORTATION: 90.0,
    RAPID_UPDATES: 70.0,
    POOR_ACCURACY: 40.0,
    IDENTICAL_COORDINATES: 75.0,
    ROBOTIC_TIMING: 80.0,
}
ALERT_TYPES = tuple(ALERT_SCORES)

# The one-minute update rate window covers the current ten-second bucket and the five preceding ones.
UPDATE_RATE_WINDOW = RateWindow(bucket_ms=10_000, earlier_buckets=5)


@dataclass(frozen=True)
class ServerRules:
    """Thresholds for the server-side rules. All threshold comparisons are strict."""

    max_speed_kmh: float = 50.0
    min_speed_seconds: float = 5.0
    teleport_km: float = 1.0
    teleport_seconds: float = 3.0
    max_updates_per_minute: int = 20
    max_accuracy_meters: float = 100.0
    history: int = 10
    min_history: int = 5
    max_identical: int = 3
    identical_degrees: float = 1e-6
    min_timing_variance: float = 1000.0

    def __post_init__(self) -> None:
        if not 2 <= self.min_history <= self.history:
            raise ValueError("min_history must be at least 2 and at most history")

    def scores(self) -> dict[str, Column]:
        """Return a risk score expression over the ping features per alert type; null where the rule doesn't fire."""
        is_stationary = F.col("identical_count") > self.max_identical
        has_regular_timing = (F.col("timing_variance") < self.min_timing_variance) & (
            F.col("average_interval_ms") > 0
        )
        conditions = {
            TELEPORTATION: is_jump(self.teleport_km, self.teleport_seconds),
            RAPID_UPDATES: F.col("updates_per_minute") > self.max_updates_per_minute,
            POOR_ACCURACY: F.col("accuracy") > self.max_accuracy_meters,
            IDENTICAL_COORDINATES: F.col("has_history") & is_stationary,
            ROBOTIC_TIMING: F.col("has_history") & ~is_stationary & has_regular_timing,
        }
        speed_score = speeding_score(
            self.max_speed_kmh, self.min_speed_seconds, ALERT_SCORES[IMPOSSIBLE_SPEED]
        )
        return {IMPOSSIBLE_SPEED: speed_score} | {
            name: F.when(condition, ALERT_SCORES[name])
            for name, condition in conditions.items()
        }

    def details(self) -> dict[str, dict[str, Column]]:
        """Return the detail fields of each alert type's message, keyed by the names that consumers expect."""
        step_fields = {
            "distance_km": F.col("distance_km"),
            "time_diff_seconds": F.col("time_diff_seconds"),
        }
        return {
            IMPOSSIBLE_SPEED: {
                "calculated_speed_kmh": F.col("speed_kmh"),
                **step_fields,
                "max_allowed_speed": F.lit(self.max_speed_kmh),
            },
            TELEPORTATION: {
                **step_fields,
                "threshold_km": F.lit(self.teleport_km),
                "threshold_seconds": F.lit(self.teleport_seconds),
            },
            RAPID_UPDATES: {
                "updates_per_minute": F.col("updates_per_minute"),
                "threshold": F.lit(self.max_updates_per_minute),
            },
            POOR_ACCURACY: {
                "accuracy_meters": F.col("accuracy"),
                "threshold_meters": F.lit(self.max_accuracy_meters),
            },
            IDENTICAL_COORDINATES: {
                "identical_count": F.col("identical_count"),
                "coordinate": F.concat_ws(",", "latitude", "longitude"),
            },
            ROBOTIC_TIMING: {
                "timing_variance": F.col("timing_variance"),
                "average_interval_ms": F.col("average_interval_ms"),
            },
        }


def _with_last_step(pings: DataFrame, window: WindowSpec) -> DataFrame:
    return with_step(
        pings.withColumn("previous_event_id", F.lag("event_id").over(window)), window
    )


def _with_history_features(
    pings: DataFrame, window: WindowSpec, rules: ServerRules
) -> DataFrame:
    """Add last-step and history features. Timing statistics exclude the gap to the current ping."""
    offsets = range(1, rules.history + 1)
    lag_columns = {
        f"_{axis}_{offset}": F.lag(axis, offset).over(window)
        for offset in offsets
        for axis in ("latitude", "longitude")
    }
    identical_count_sql = " + ".join(
        f"if(abs(_latitude_{offset} - latitude) < {rules.identical_degrees!r}D"
        f" AND abs(_longitude_{offset} - longitude) < {rules.identical_degrees!r}D, 1, 0)"
        for offset in offsets
    )
    has_history = F.lag("event_id", rules.min_history).over(window).isNotNull()
    gap_window = window.rowsBetween(1 - rules.history, -1)
    timing_columns = {
        "average_interval_ms": F.avg("gap_ms").over(gap_window),
        "timing_variance": gap_variance(gap_window),
    }
    steps_df = _with_last_step(
        pings.withColumns({**lag_columns, "has_history": has_history}), window
    )
    return (
        steps_df.withColumn("identical_count", F.expr(identical_count_sql))
        .drop(*lag_columns)
        .withColumns(timing_columns)
    )


def with_ping_features(
    pings: DataFrame, rules: ServerRules = ServerRules(), timeline: Timeline = BY_USER
) -> DataFrame:
    """Add the features used by the rules: last step, history features and update rate.

    Flagged pings remain in the history. The update rate is based on the timeline's time column.
    """
    features_df = timeline.look_back(
        pings,
        rules.history,
        partial(_with_history_features, rules=rules),
        UPDATE_RATE_WINDOW,
    )
    return features_df.withColumnRenamed(RECENT_ROWS_COLUMN, "updates_per_minute")


def score_pings(
    pings: DataFrame, rules: ServerRules = ServerRules(), timeline: Timeline = BY_USER
) -> DataFrame:
    """Return all pings with their features and one score column per alert type, null where the rule doesn't fire."""
    return with_ping_features(pings, rules, timeline).withColumns(rules.scores())


def detect_rule_alerts(
    pings: DataFrame,
    alert_type: str,
    rules: ServerRules = ServerRules(),
    timeline: Timeline = BY_USER,
) -> DataFrame:
    """Return the pings flagged by one rule, with ``risk_score``. Only the features it needs are computed."""
    if alert_type in (IMPOSSIBLE_SPEED, TELEPORTATION):
        pings = timeline.look_back(pings, 1, _with_last_step)
    elif alert_type in (IDENTICAL_COORDINATES, ROBOTIC_TIMING):
        pings = timeline.look_back(
            pings, rules.history, partial(_with_history_features, rules=rules)
        )
    elif alert_type == RAPID_UPDATES:
        rate_df = timeline.look_back(pings, 0, lambda df, _: df, UPDATE_RATE_WINDOW)
        pings = rate_df.withColumnRenamed(RECENT_ROWS_COLUMN, "updates_per_minute")
    return pings.withColumn("risk_score", rules.scores()[alert_type]).filter(
        F.isnotnull("risk_score")
    )


def fraud_alerts(
    pings: DataFrame, rules: ServerRules = ServerRules(), timeline: Timeline = BY_USER
) -> DataFrame:
    """Return one row per ping and triggered ``alert_type``, with ``risk_score`` and the feature columns."""
    alert_structs = [
        F.struct(*alias_columns({"alert_type": F.lit(name), "risk_score": score}))
        for name, score in rules.scores().items()
    ]
    features_df = with_ping_features(pings, rules, timeline)
    return features_df.select("*", F.inline(F.array(*alert_structs))).filter(
        F.isnotnull("risk_score")
    )


def detect_fraud_alerts_in_interval(
    pings: DataFrame, interval: Interval, rules: ServerRules = ServerRules()
) -> DataFrame:
    """Return the ``fraud_alerts`` in an interval. Later pings are skipped; earlier ones are lookback context only.

    Of the earlier pings, only those in the preceding minute can affect the update rate. For older pings,
    each task emits only the last few per user.
    """
    timestamp = F.col("timestamp")
    rate_window_ms = UPDATE_RATE_WINDOW.bucket_ms * (
        UPDATE_RATE_WINDOW.earlier_buckets + 1
    )
    extended_interval = Interval(interval.start_ms - rate_window_ms, interval.end_ms)
    context_df = materialize(
        BY_USER.context(
            pings.filter(timestamp < extended_interval.start_ms), rules.history
        )
    )
    return fraud_alerts(
        context_df.unionByName(pings.filter(extended_interval.holds())), rules
    ).filter(timestamp >= interval.start_ms)
