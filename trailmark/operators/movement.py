"""Trajectory operators for server pings (per user) and raw GPS fixes (per phone)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailmark.functions.columns import all_not_null
from trailmark.functions.geo import Point, distance_km
from trailmark.operators.timeline import Timeline

# A user's pings across sessions and phones, ordered by event time (phone clock) or by arrival time.
BY_USER = Timeline(("user_id",))
BY_ARRIVAL = Timeline(("user_id",), time="arrived_ms")
# GPS fixes partitioned by user and device.
BY_PHONE = Timeline(("user_id", "device_id"), tiebreak="fix_id")


def select_pings(locations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return location events with a user, timestamp and coordinates, selecting the rule inputs and ``extra_columns``."""
    required = ("user_id", "timestamp", "latitude", "longitude")
    return locations.filter(all_not_null(*required)).select(
        "event_id", *required, "accuracy", *extra_columns
    )


def select_located_fixes(fixes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct fixes that have coordinates, selecting ids, timestamp, coordinates and ``extra_columns``."""
    output_columns = (
        "fix_id",
        "user_id",
        "device_id",
        "timestamp",
        "latitude",
        "longitude",
        *extra_columns,
    )
    return (
        fixes.filter(all_not_null("latitude", "longitude"))
        .select(*output_columns)
        .distinct()
    )


def with_step(points: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``gap_ms``, ``time_diff_seconds``, ``distance_km`` and ``speed_kmh`` relative to the previous point."""
    current_point = Point.of()
    with_deltas = points.withColumns(
        {
            "gap_ms": F.col("timestamp") - F.lag("timestamp").over(window),
            "distance_km": distance_km(current_point.earlier(window), current_point),
        }
    )
    seconds = F.col("gap_ms") / 1000
    return with_deltas.withColumns(
        {
            "time_diff_seconds": seconds,
            "speed_kmh": F.try_divide("distance_km", seconds) * 3600,
        }
    )


def gap_variance(frame: WindowSpec) -> Column:
    """Return the population variance of ``gap_ms`` over a window frame, without rounding error near thresholds.

    The variance of n integers times n squared is an integer, so rounding that product removes the error.
    """
    scale = F.pow(F.count("gap_ms").over(frame), 2)
    return F.try_divide(F.rint(F.var_pop("gap_ms").over(frame) * scale), scale)


def speeding_score(limit_kmh: float, min_seconds: float, max_score: float) -> Column:
    """Return 50 plus the excess speed, capped at ``max_score``; null if the step is within the limit or too brief."""
    is_speeding = (F.col("speed_kmh") > limit_kmh) & (
        F.col("time_diff_seconds") > min_seconds
    )
    return F.when(
        is_speeding,
        F.least(F.lit(float(max_score)), 50 + (F.col("speed_kmh") - limit_kmh)),
    )


def is_jump(min_km: float, max_seconds: float) -> Column:
    """Return whether a step covers over ``min_km`` in under ``max_seconds``, including zero or negative durations."""
    return (F.col("distance_km") > min_km) & (F.col("time_diff_seconds") < max_seconds)


def compute_movement_steps(
    points: DataFrame, timeline: Timeline = BY_USER
) -> DataFrame:
    """Compute distance, elapsed time and speed from the previous point; null for a trajectory's first point."""
    return timeline.look_back(points, 1, with_step)


def recent_locations(
    points: DataFrame, count: int = 10, timeline: Timeline = BY_USER
) -> DataFrame:
    """Return the latest ``count`` points of each trajectory, numbered by ``position`` from 1, oldest first."""
    trajectory_window = Window.partitionBy(*timeline.keys).orderBy(
        timeline.time, timeline.tiebreak
    )
    return timeline.latest(points, count).withColumn(
        "position", F.row_number().over(trajectory_window)
    )
