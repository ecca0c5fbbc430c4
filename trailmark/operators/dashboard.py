"""Dashboard panel queries over the typed event tables for a given time interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import Interval, utc_date
from trailmark.functions.columns import all_not_null
from trailmark.functions.geo import Point, distance_km
from trailmark.operators.envelopes import CONVERSION_ACTION
from trailmark.operators.exploration import with_tiles
from trailmark.operators.movement import compute_movement_steps, select_pings
from trailmark.operators.reporting import (
    EVENTS,
    USERS,
    Measure,
    filter_events,
    build_timeseries,
    top_n,
)


def overview_metrics(
    locations: DataFrame, reports: DataFrame, interval: Interval
) -> DataFrame:
    """Return one row of summary metrics: active users, location events, fraud reports and risk scores."""
    location_events = filter_events(locations, interval).select(
        "user_id", F.lit(True).alias("explored")
    )
    fraud_reports = filter_events(reports, interval).select(
        "risk_score", F.lit(False).alias("explored")
    )
    return location_events.unionByName(fraud_reports, allowMissingColumns=True).agg(
        F.count_distinct("user_id").alias("daily_active_users"),
        F.count_if("explored").alias("total_events"),
        F.count_if(~F.col("explored")).alias("fraud_alerts"),
        F.zeroifnull(F.sum("risk_score")).alias("total_risk"),
        F.zeroifnull(F.avg("risk_score")).alias("avg_risk_score"),
    )


def platform_distribution(
    locations: DataFrame, interval: Interval, limit: int = 10
) -> DataFrame:
    """Return the top platforms by number of distinct users with location events."""
    measures = {"unique_users": USERS, "events": EVENTS}
    return top_n(
        filter_events(locations, interval), "platform", "unique_users", limit, measures
    )


def user_activity(
    locations: DataFrame, interval: Interval, granularity: str = "hour"
) -> DataFrame:
    """Aggregate events, active users, tiles and distance in kilometres per time bucket.

    A user's first step in the interval starts at their last ping before it, so ``locations`` must
    include earlier data. Those earlier pings are scanned once, and only one per user and task is shuffled.
    """
    pings = select_pings(locations).filter(F.col("timestamp") < interval.end_ms)
    point = F.struct("timestamp", "event_id", "latitude", "longitude")
    in_interval = interval.holds()
    boundary_pings = pings.groupBy("user_id").agg(
        F.max(F.when(~in_interval, point)).alias("left"),
        F.min(F.when(in_interval, point)).alias("entered"),
    )
    endpoints = [
        Point.of(f"{ping_col}.latitude", f"{ping_col}.longitude")
        for ping_col in ("left", "entered")
    ]
    first_steps = boundary_pings.select(
        "entered.timestamp", distance_km(*endpoints).alias("distance_km")
    )
    steps = (
        compute_movement_steps(pings.filter(in_interval))
        .select(first_steps.columns)
        .unionByName(first_steps)
    )
    activity_df = locations.select(
        "timestamp", "user_id", F.lit(1).alias("tile")
    ).unionByName(steps, allowMissingColumns=True)
    measures = {
        "events": Measure("count", "tile"),
        "active_users": USERS,
        "tiles_explored": Measure("sum", "tile"),
        "distance_covered": Measure("sum", "distance_km"),
    }
    return build_timeseries(activity_df, interval, [granularity], measures).drop(
        "granularity"
    )


def feature_usage(actions: DataFrame, interval: Interval, limit: int = 20) -> DataFrame:
    """Return the top features by event count."""
    return top_n(filter_events(actions, interval), "action_type", "events", limit)


def fraud_timeline(
    reports: DataFrame, interval: Interval, granularity: str = "hour"
) -> DataFrame:
    """Aggregate reports, flagged users and risk scores per time bucket. ``reports`` also accepts server alerts."""
    measures = {
        "alerts": EVENTS,
        "flagged_users": USERS,
        "max_risk_score": Measure("max", "risk_score"),
        "total_risk": Measure("sum", "risk_score"),
    }
    return build_timeseries(reports, interval, [granularity], measures).drop(
        "granularity"
    )


def top_suspicious_types(
    reports: DataFrame,
    interval: Interval,
    limit: int = 10,
    kind: str = "suspicious_type",
) -> DataFrame:
    """Return the most reported types of suspicious activity. For server alerts, set ``kind`` to ``alert_type``."""
    return top_n(
        filter_events(reports, interval),
        kind,
        "alerts",
        limit,
        {"alerts": EVENTS, "unique_users": USERS},
    )


def high_risk_users(
    reports: DataFrame, interval: Interval, limit: int = 20, min_score: float = 70
) -> DataFrame:
    """Return the top users by total risk score, counting only reports that score at least ``min_score``."""
    high_risk_reports = filter_events(
        reports, interval, at_least={"risk_score": min_score}
    ).filter(F.isnotnull("user_id"))
    measures = {"total_risk": Measure("sum", "risk_score"), "alerts": EVENTS}
    return top_n(high_risk_reports, "user_id", "total_risk", limit, measures)


def ab_test_results(
    actions: DataFrame, interval: Interval, test_name: str | None = None
) -> DataFrame:
    """Aggregate events, users and conversions per day and variant, for one A/B test or all tests."""
    tagged_actions = filter_events(actions, interval).filter(
        F.col("metadata_json").contains('"test_name":"')
    )
    experiment_events = tagged_actions.select(
        "timestamp",
        "user_id",
        F.json_tuple("metadata_json", "test_name", "variant_name").alias(
            "test_name", "variant_name"
        ),
        F.when(F.col("action_type") == CONVERSION_ACTION, 1).alias("conversion"),
    ).filter(
        F.isnotnull("test_name")
        if test_name is None
        else F.col("test_name") == test_name
    )
    measures = {
        "events": EVENTS,
        "unique_users": USERS,
        "conversions": Measure("count", "conversion"),
    }
    daily_metrics = build_timeseries(
        experiment_events,
        interval,
        ["day"],
        measures,
        ["test_name", "variant_name"],
        fill_gaps=False,
    )
    return daily_metrics.select(
        "test_name",
        utc_date("bucket_ms").cast("string").alias("date"),
        "variant_name",
        *measures,
    )


def heatmap_points(
    locations: DataFrame, interval: Interval, limit: int = 1000
) -> DataFrame:
    """Return the earliest ``limit`` exploration points in the interval for the map panel."""
    points = filter_events(locations, interval).select(
        "timestamp", "event_id", "latitude", "longitude", "platform"
    )
    first_page = points.orderBy("timestamp", "event_id").limit(limit)
    return first_page.selectExpr(
        "event_id", "latitude AS lat", "longitude AS lng", "1 AS weight", "platform"
    )


def heatmap_cells(locations: DataFrame) -> DataFrame:
    """Count events per platform and tile, deriving the tile from the coordinates instead of using the reported one."""
    tiled_locations = with_tiles(
        locations.filter(all_not_null("latitude", "longitude"))
    )
    return tiled_locations.groupBy("tile_x", "tile_y", "platform").agg(
        F.count("*").alias("weight")
    )
