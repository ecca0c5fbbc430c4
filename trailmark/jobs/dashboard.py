"""Refresh the dashboard from either the stored event tables or hourly rollups."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailmark.functions.clock import Interval
from trailmark.operators import dashboard, rollups
from trailmark.session import run_concurrently
from trailmark.sources.batches import BatchLog, KeyedTable
from trailmark.sources.warehouse import (
    ACTIONS_TABLE,
    LOCATIONS_TABLE,
    SUSPICIOUS_TABLE,
    Warehouse,
)


def _publish(
    spark: SparkSession, path: str, panels: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Write each panel as JSON and return the written results keyed by panel name.

    Each refresh atomically adds a numbered batch directory per panel, so a client that loads the
    latest batch never sees a partial result.
    """

    def publish_panel(name: str) -> DataFrame:
        panel_df = panels[name]()
        batch_log = BatchLog(spark, f"{path}/{name}", panel_df.schema, "json")
        batch_id = max(batch_log.batches(), default=-1) + 1
        batch_log.write(panel_df, batch_id)
        return batch_log.read([batch_id]).select(panel_df.columns)

    return dict(
        zip(
            panels,
            run_concurrently(spark, *[partial(publish_panel, name) for name in panels]),
        )
    )


def refresh_dashboard(
    warehouse: Warehouse,
    panel_path: str,
    as_of: datetime,
    hours: int = 24,
    granularity: str = "hour",
    test_days: int | None = None,
    test_name: str | None = None,
) -> dict[str, DataFrame]:
    """Write the eight panels for the ``hours`` before ``as_of`` to ``panel_path`` and return them keyed by name.

    The two timelines are bucketed by ``granularity``. Setting ``test_days`` adds a ninth panel with that
    many days of A/B results, optionally filtered to ``test_name``. Only events from the relevant days are read.
    """
    interval = Interval.before(as_of, hours=hours)
    locations, actions, reports = (
        warehouse.table(name).read_interval(interval)
        for name in (LOCATIONS_TABLE, ACTIONS_TABLE, SUSPICIOUS_TABLE)
    )
    previous_pings = warehouse.table(LOCATIONS_TABLE).last_pings_before(interval)
    locations_with_lookback = locations.unionByName(
        previous_pings, allowMissingColumns=True
    )
    panels = {
        "overview_metrics": partial(
            dashboard.overview_metrics, locations, reports, interval
        ),
        "platform_distribution": partial(
            dashboard.platform_distribution, locations, interval
        ),
        "user_activity": partial(
            dashboard.user_activity, locations_with_lookback, interval, granularity
        ),
        "feature_usage": partial(dashboard.feature_usage, actions, interval),
        "fraud_timeline": partial(
            dashboard.fraud_timeline, reports, interval, granularity
        ),
        "top_suspicious_types": partial(
            dashboard.top_suspicious_types, reports, interval
        ),
        "high_risk_users": partial(dashboard.high_risk_users, reports, interval),
        "heatmap_points": partial(dashboard.heatmap_points, locations, interval),
    }
    if test_days:
        test_interval = Interval.before(as_of, days=test_days)
        test_actions = warehouse.table(ACTIONS_TABLE).read_interval(test_interval)
        panels["ab_test_results"] = partial(
            dashboard.ab_test_results, test_actions, test_interval, test_name
        )
    return _publish(warehouse.spark, panel_path, panels)


class DashboardRollups:
    """Hourly rollups that can serve any interval, with one bounded-size summary per panel, hour, test and variant."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.summaries = KeyedTable(
            spark,
            path,
            rollups.SUMMARY_SCHEMA,
            rollups.SUMMARY_KEY,
            merge=rollups.merge_summaries,
        )

    def load(self, events: DataFrame, batch_id: int) -> None:
        """Merge game events into the hourly rollups by event time. Idempotent for a given ``batch_id``."""
        loaded_ids = self.summaries.log.batches()
        if loaded_ids and batch_id < loaded_ids[-1] and batch_id not in loaded_ids:
            raise ValueError(
                f"load {batch_id} would come after load {loaded_ids[-1]}, which has a higher number"
            )
        self.summaries.upsert(rollups.build_hourly_summaries(events), batch_id)

    def refresh(
        self,
        panel_path: str,
        as_of: datetime,
        hours: int,
        granularity: str,
        test_name: str | None = None,
    ) -> dict[str, DataFrame]:
        """Write and return the activity, fraud and A/B panels for the ``hours`` before ``as_of``, which must be hour-aligned."""
        query_args = Interval.before(as_of, hours=hours), granularity, test_name
        panels = {
            name: partial(rollups.serve_panel, self.summaries.read(), name, *query_args)
            for name in rollups.PANELS
        }
        return _publish(self.spark, f"{panel_path}/{granularity}", panels)
