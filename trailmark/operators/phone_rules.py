"""The app's on-device fraud checks, replayed over the GPS fixes of all phones."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailmark.functions.columns import all_of, alias_columns, fill_null
from trailmark.functions.geo import Point, points_within_tolerance
from trailmark.functions.parsing import (
    try_parse_double,
    json_number,
    try_parse_json_object,
)
from trailmark.operators import kernels
from trailmark.operators.events import is_event_type, meta
from trailmark.operators.movement import (
    BY_PHONE,
    gap_variance,
    is_jump,
    speeding_score,
    with_step,
)
from trailmark.schemas import INT, SUSPICIOUS_EVENT, build_struct

LOCATION_SPOOFING = "location_spoofing"
RAPID_EXPLORATION = "rapid_exploration"
AUTOMATION = "automation_detected"

# Risk score of each spoofing check, in reporting order. The value for impossible speed is the
# maximum score rather than a fixed one.
CHECK_SCORES = {
    "impossible_speed": 90.0,
    "poor_accuracy": 30.0,
    "identical_coordinates": 70.0,
    "teleportation": 95.0,
}
RAPID_EXPLORATION_SCORE = 85.0
AUTOMATION_SCORE = 95.0

_LOOP_FIXES = 3


@dataclass(frozen=True)
class PhoneRules:
    """Thresholds for the on-device checks. All comparisons against a limit are strict."""

    max_speed_kmh: float = 50.0
    min_speed_seconds: float = 5.0
    max_accuracy_meters: float = 100.0
    history: int = 100
    min_history: int = 5
    max_identical: int = 3
    identical_degrees: float = 1e-6
    teleport_km: float = 1.0
    teleport_seconds: float = 2.0
    reject_above: float = 80.0
    max_tiles_per_minute: int = 8

    def __post_init__(self) -> None:
        if self.history < 2:
            raise ValueError("history must hold at least 2 fixes")


@dataclass(frozen=True)
class AutomationRules:
    """Thresholds for bot detection."""

    history: int = 20
    min_history: int = 10
    min_interval_variance: float = 100.0
    min_step_km: float = 0.001
    loop_degrees: float = 1e-4

    def __post_init__(self) -> None:
        if not 2 * _LOOP_FIXES <= self.min_history <= self.history:
            raise ValueError(
                f"min_history must be at least {2 * _LOOP_FIXES} and at most history"
            )


def with_location_verdicts(
    fixes: DataFrame, rules: PhoneRules = PhoneRules()
) -> DataFrame:
    """Add spoofing verdict columns to ``fixes``, which must be deduplicated and have coordinates.

    ``failed_checks`` lists the checks that failed, ``risk_score`` is the highest of their scores
    and ``reason`` is the first check with that score. A valid fix gets 0 and ``location_valid``.
    ``history_count`` is the size of the phone's history, including the current fix.
    """
    lookback_rows = rules.history - 1

    def add_movement_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        # Comparing a fix with 99 others is five times faster in NumPy than in a window frame. The
        # kernel relies on the sort order produced by the preceding window.
        steps = with_step(
            df.withColumn("position", F.row_number().over(window)), window
        )
        kernel = partial(
            kernels.count_repeats, depth=lookback_rows, degrees=rules.identical_degrees
        )
        return steps.mapInArrow(kernel, build_struct(steps.schema, repeats=INT))

    is_stationary = (F.col("position") >= rules.min_history) & (
        F.col("repeats") + 1 > rules.max_identical
    )
    failure_conditions = {
        "poor_accuracy": F.col("accuracy") > rules.max_accuracy_meters,
        "identical_coordinates": is_stationary,
        "teleportation": is_jump(rules.teleport_km, rules.teleport_seconds),
    }
    speed_score = speeding_score(
        rules.max_speed_kmh, rules.min_speed_seconds, CHECK_SCORES["impossible_speed"]
    )
    scores = {"impossible_speed": speed_score} | {
        name: F.when(failed, CHECK_SCORES[name])
        for name, failed in failure_conditions.items()
    }
    max_score = F.greatest(*CHECK_SCORES, F.lit(0.0))
    verdict_columns = {
        "failed_checks": F.array_remove(
            F.array(
                *[
                    F.when(F.isnotnull(name), name).otherwise("")
                    for name in CHECK_SCORES
                ]
            ),
            "",
        ),
        "risk_score": max_score,
        "reason": F.coalesce(
            *[F.when(F.col(name) == max_score, name) for name in CHECK_SCORES],
            F.lit("location_valid"),
        ),
        "history_count": F.least("position", F.lit(rules.history)),
    }
    return (
        BY_PHONE.look_back(fixes, lookback_rows, add_movement_features)
        .withColumns(scores)
        .select(*fixes.columns, *alias_columns(verdict_columns))
    )


def _starts_with_repeated_route(window: WindowSpec, rules: AutomationRules) -> Column:
    """Return whether the oldest fixes in the history follow the same short route twice."""
    loop_end = 2 * _LOOP_FIXES
    in_full_history = F.lag("ends_loop", rules.history - loop_end).over(window)
    in_partial_history = F.nth_value("ends_loop", loop_end).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.when(F.col("position") >= rules.history, in_full_history).otherwise(
        in_partial_history
    )


def with_automation_verdicts(
    fixes: DataFrame, rules: AutomationRules = AutomationRules()
) -> DataFrame:
    """Add bot detection verdict columns based on each phone's recent fixes, including the current one.

    The signals are ``perfect_timing``, ``unnatural_precision`` (every step is tiny but nonzero) and
    ``repetitive_movement``. Signals and interval statistics are null until there are ``min_history`` fixes.
    """

    def add_automation_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        current_point = Point.of()
        ends_loop = all_of(
            points_within_tolerance(
                current_point.earlier(window, lag),
                current_point.earlier(window, lag + _LOOP_FIXES),
                rules.loop_degrees,
            )
            for lag in range(_LOOP_FIXES)
        )
        annotated = df.withColumns(
            {"position": F.row_number().over(window), "ends_loop": ends_loop}
        )
        history_frame = window.rowsBetween(2 - rules.history, 0)
        is_tiny_step = (F.col("distance_km") > 0) & (
            F.col("distance_km") < rules.min_step_km
        )
        signals = {
            "average_interval_ms": F.avg("gap_ms").over(history_frame),
            "interval_variance": gap_variance(history_frame),
            "unnatural_precision": F.bool_and(is_tiny_step).over(history_frame),
            "repetitive_movement": _starts_with_repeated_route(window, rules),
        }
        has_min_history = F.col("position") >= rules.min_history
        return with_step(annotated, window).withColumns(
            {name: F.when(has_min_history, signal) for name, signal in signals.items()}
        )

    with_signals = BY_PHONE.look_back(fixes, rules.history - 1, add_automation_signals)
    with_signals = with_signals.withColumn(
        "perfect_timing", F.col("interval_variance") < rules.min_interval_variance
    )
    is_automated = F.expr(
        "perfect_timing OR unnatural_precision OR repetitive_movement"
    )
    reason = (
        F.when(is_automated, AUTOMATION)
        .when(~is_automated, "human_behavior")
        .otherwise("insufficient_data")
    )
    return with_signals.select(
        *fixes.columns,
        reason.alias("reason"),
        F.when(is_automated, AUTOMATION_SCORE).otherwise(0.0).alias("risk_score"),
        "average_interval_ms",
        "interval_variance",
        "perfect_timing",
        "unnatural_precision",
        "repetitive_movement",
    )


def report_score(
    suspicious_type: Column, failed_checks: Column, tiles_per_minute: Column
) -> Column:
    """Compute the risk score of a phone's fraud report from its type and details."""
    spoofing_score = F.when(
        F.array_contains(failed_checks, "impossible_speed"), 80.0
    ).otherwise(60.0)
    exploration_score = F.when(tiles_per_minute > 10, 90.0).otherwise(70.0)
    return (
        F.when(suspicious_type == LOCATION_SPOOFING, spoofing_score)
        .when(suspicious_type == RAPID_EXPLORATION, exploration_score)
        .when(suspicious_type == AUTOMATION, AUTOMATION_SCORE)
        .otherwise(50.0)
    )


def rescore_reports(events: DataFrame) -> DataFrame:
    """Recompute each fraud report's score from its details and compare it with the score the phone sent."""
    details = try_parse_json_object(meta("details"))
    score = report_score(
        meta("suspicious_type"),
        F.try_variant_get(details, "$.failed_checks", "array<string>"),
        json_number(details, "$.tiles_per_minute"),
    )
    rescored = events.filter(is_event_type(SUSPICIOUS_EVENT)).select(
        "event_id",
        "user_id",
        meta("suspicious_type"),
        score.alias("risk_score"),
        try_parse_double(meta("risk_score")).alias("sent_score"),
    )
    return rescored.withColumn(
        "changed", fill_null(F.col("sent_score") != F.col("risk_score"), True)
    )
