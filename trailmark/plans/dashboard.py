"""Query plans for the dashboard panels and the underlying reporting queries."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import Interval, epoch_ms
from trailmark.jobs.active_users import ActiveUserSketches
from trailmark.jobs.dashboard import DashboardRollups, refresh_dashboard
from trailmark.operators import dashboard, reporting, sketches
from trailmark.operators.events import is_event_type
from trailmark.operators.reporting import DEFAULT_MEASURES, Measure
from trailmark.operators.retries import retry_count
from trailmark.operators.server_rules import detect_fraud_alerts_in_interval
from trailmark.plans.common import (
    AS_OF,
    create_temp_warehouse,
    read_actions,
    read_events,
    read_locations,
    read_pings,
    read_reports,
    stack,
)
from trailmark.schemas import EXPLORATION_EVENT
from trailmark.session import run_concurrently
from trailmark.sources.scratch import create_scratch_dir
from trailmark.sources.warehouse import EVENT_TABLES

LAST_DAY = Interval.before(AS_OF, hours=24)
LAST_WEEK = Interval.before(AS_OF, days=7)
FORTNIGHT = Interval.before(datetime(2024, 3, 4, tzinfo=timezone.utc), days=14)

# The (label, value) columns used to summarize each panel except the overview.
_PANEL_FIGURES = {
    "platform_distribution": ("platform", "unique_users"),
    "user_activity": ("bucket_ms", "active_users"),
    "feature_usage": ("action_type", "events"),
    "fraud_timeline": ("bucket_ms", "alerts"),
    "top_suspicious_types": ("suspicious_type", "alerts"),
    "high_risk_users": ("user_id", "total_risk"),
    "heatmap_points": ("platform", "weight"),
}


def overview_metrics(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Return active user, location event and fraud report counts, with total and average risk scores."""
    return dashboard.overview_metrics(
        read_locations(spark, data_dir), read_reports(spark, data_dir), interval
    )


def platform_distribution(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Return the top 10 platforms by distinct users with exploration events."""
    return dashboard.platform_distribution(read_locations(spark, data_dir), interval)


def user_activity(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Aggregate events, active users, tiles explored and distance covered by hour."""
    return dashboard.user_activity(read_locations(spark, data_dir), interval)


def feature_usage(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Return the top 20 action types by event count."""
    return dashboard.feature_usage(read_actions(spark, data_dir), interval)


def fraud_timeline(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Aggregate fraud reports, flagged users and risk scores by hour."""
    return dashboard.fraud_timeline(read_reports(spark, data_dir), interval)


def server_alert_timeline(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Build the fraud timeline from server-side alerts, which a tampered client cannot suppress."""
    return dashboard.fraud_timeline(
        detect_fraud_alerts_in_interval(read_pings(spark, data_dir), interval), interval
    )


def top_suspicious_types(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Return the top 10 suspicious activity types by report count."""
    return dashboard.top_suspicious_types(read_reports(spark, data_dir), interval)


def high_risk_users(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Return the top 20 users by total risk score across high-risk reports."""
    return dashboard.high_risk_users(read_reports(spark, data_dir), interval)


def ab_test_results(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_WEEK
) -> DataFrame:
    """Count events, distinct users and conversions by test, date and variant."""
    return dashboard.ab_test_results(read_actions(spark, data_dir), interval)


def heatmap_points(
    spark: SparkSession, data_dir: str, interval: Interval = LAST_DAY
) -> DataFrame:
    """Return the earliest 1,000 exploration points for the map panel."""
    return dashboard.heatmap_points(read_locations(spark, data_dir), interval)


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all exploration events by tile and platform."""
    return dashboard.heatmap_cells(read_locations(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: int = 24
) -> DataFrame:
    """Write the event tables, refresh all panels from them, and return each panel's main metric by label."""
    events = read_events(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    run_concurrently(
        spark,
        *[
            partial(warehouse.table(name).append, flatten(events))
            for name, flatten in EVENT_TABLES.items()
        ],
    )
    panels = refresh_dashboard(
        warehouse, create_scratch_dir(spark, "panels"), as_of, hours
    )
    panel_metrics = {
        name: panels[name].select(*columns).toDF("label", "value")
        for name, columns in _PANEL_FIGURES.items()
    }
    panel_metrics["overview_metrics"] = panels["overview_metrics"].unpivot(
        [], None, "label", "value"
    )
    combined_df = stack(
        metric_df.selectExpr(
            f"'{name}' AS panel", "string(label) AS label", "double(value) AS value"
        )
        for name, metric_df in panel_metrics.items()
    )
    return combined_df.groupBy("panel", "label").agg(F.sum("value").alias("value"))


def dashboard_rollups(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int = 7 * 24,
    first_load: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Load hourly rollups in two batches and build three panels from them at every granularity."""
    events = read_events(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "rollups")
    rollups = DashboardRollups(spark, f"{scratch_dir}/summaries")
    in_first_batch = F.unix_millis("received_at") < epoch_ms(first_load)
    for batch_id, batch_filter in enumerate((in_first_batch, ~in_first_batch), start=1):
        rollups.load(events.filter(batch_filter), batch_id)

    def refresh_panels(granularity: str) -> DataFrame:
        panels = rollups.refresh(f"{scratch_dir}/panels", as_of, hours, granularity)
        combined_df = stack(
            panel_df.withColumn("panel", F.lit(name))
            for name, panel_df in panels.items()
        )
        return combined_df.withColumn("granularity", F.lit(granularity))

    granularity_dfs = run_concurrently(
        spark,
        *[
            partial(refresh_panels, name)
            for name in ("hour", "day", "week", "month", "all")
        ],
    )
    key_columns = ("panel", "granularity", "bucket_ms", "test_name", "variant_name")
    return stack(granularity_dfs).select(
        *key_columns, "events", "unique_users", "conversions", "total_risk"
    )


def _filter_moving_events(events: DataFrame, interval: Interval) -> DataFrame:
    return reporting.filter_events(
        events, interval, {"event_type": EXPLORATION_EVENT}, {"location.speed": 1}
    )


def filter_events(
    spark: SparkSession, data_dir: str, interval: Interval = FORTNIGHT
) -> DataFrame:
    """Return exploration events at walking speed or faster, combining interval, equality and lower-bound filters."""
    moving_df = _filter_moving_events(read_events(spark, data_dir), interval)
    return moving_df.select(
        "event_id", "timestamp", "user_id", "device_info.platform", "location.speed"
    )


def top_n_by_dimension(
    spark: SparkSession, data_dir: str, interval: Interval = FORTNIGHT
) -> DataFrame:
    """Return the top sessions, devices, app versions and OS versions by event and user count, for moving events only."""
    moving_df = _filter_moving_events(read_events(spark, data_dir), interval).select(
        "*", "device_info.*"
    )
    return reporting.top_n_by_dimension(
        moving_df, ["session_id", "device_id", "app_version", "os_version"]
    )


def event_timeseries(
    spark: SparkSession, data_dir: str, interval: Interval = FORTNIGHT
) -> DataFrame:
    """Build a gap-filled exploration time series per platform by hour, day, week, month and overall."""
    exploration_df = read_events(spark, data_dir).filter(
        is_event_type(EXPLORATION_EVENT)
    )
    flattened_df = exploration_df.select(
        "timestamp",
        "user_id",
        "device_info.platform",
        "location.*",
        retry_count().alias("resent"),
    )
    measures = DEFAULT_MEASURES | {
        "retries": Measure("sum", "resent"),
        "total_accuracy": Measure("sum", "accuracy"),
        "max_speed": Measure("max", "speed"),
    }
    return reporting.build_timeseries(
        flattened_df,
        interval,
        ["hour", "day", "week", "month", "all"],
        measures,
        ["platform"],
    )


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users with exploration events by day and platform, by day, and overall."""
    return sketches.approx_unique_users(read_locations(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate rolling 1-, 7- and 30-day active users from the sketches alone."""
    daily_sketches = ActiveUserSketches(
        spark, f"{create_scratch_dir(spark, 'active')}/days"
    )
    daily_sketches.summarise(read_locations(spark, data_dir))
    return daily_sketches.rolling()


def approx_top_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 tiles by exploration event count."""
    return sketches.top_tiles(read_locations(spark, data_dir))
