"""Jobs for experiment assignment and conversion attribution."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import epoch_ms
from trailmark.jobs.resets import Cutoffs, reset_users
from trailmark.operators.envelopes import (
    EVENT_KEY,
    build_assignment_events,
    build_conversion_events,
)
from trailmark.operators.experiments import (
    ASSIGNMENT_SCHEMA,
    CONVERSION_SCHEMA,
    USER_TEST_KEY,
    select_credited_conversions,
    match_conversions,
    resolve_sticky_assignments,
)
from trailmark.session import run_concurrently
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import staged
from trailmark.sources.tables import MIN_BUCKETS, UserTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AttributionReport:
    """Counts of distinct conversion calls that were credited, had no assignment, or preceded their assignment."""

    credited: int
    unassigned: int
    too_early: int


class ExperimentLedger:
    """The ``assignments`` and credited ``conversions`` tables, stored under one path. Rows are never updated."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = MIN_BUCKETS):
        self.spark = spark
        self.assignments = UserTable(
            spark, f"{path}/assignments", ASSIGNMENT_SCHEMA, buckets
        )
        self.conversions = UserTable(
            spark, f"{path}/conversions", CONVERSION_SCHEMA, buckets
        )
        self.cutoffs = Cutoffs.of(spark, path)

    def assign(
        self,
        attributes: DataFrame,
        experiments: DataFrame,
        device_assignments: DataFrame,
        as_of: datetime,
        event_store: RawEvents,
    ) -> None:
        """Import the variants in ``device_assignments`` and assign all other eligible players.

        Each new assignment emits an event to ``event_store``. Events are derived from the table, so rerunning
        with the same ``as_of`` writes any that an interrupted run missed, without creating duplicates.
        Imported and new assignments dated at or before the user's reset are skipped.
        """
        device_assignments = self.cutoffs.since(
            device_assignments, "assignment_timestamp"
        )
        assignments = resolve_sticky_assignments(
            attributes, experiments, device_assignments, as_of
        )
        self.assignments.insert_missing(
            self.cutoffs.since(assignments, "assignment_timestamp"), USER_TEST_KEY
        )
        new_assignments = self.assignments.read().filter(
            F.col("is_new") & (F.col("assignment_timestamp") == epoch_ms(as_of))
        )
        with_device_info = new_assignments.join(
            attributes.select("user_id", "device_id", "platform", "app_version"),
            "user_id",
            "left",
        )
        event_store.insert_missing(build_assignment_events(with_device_info), EVENT_KEY)

    def attribute(
        self,
        conversion_calls: DataFrame,
        event_store: RawEvents,
        assignments: DataFrame | None = None,
    ) -> AttributionReport:
        """Attribute each distinct conversion call to the user's variant at that time and emit events to ``event_store``.

        ``assignments`` must have one row per user and test. It defaults to this store's assignments.
        """
        user_assignments = (
            self.assignments.read_users(conversion_calls)
            if assignments is None
            else assignments
        )
        matched = match_conversions(conversion_calls.distinct(), user_assignments)
        observation = Observation()
        observed = matched.observe(
            observation,
            F.count_if("credited").alias("credited"),
            F.count_if(F.isnull("assignment_timestamp")).alias("unassigned"),
            F.count_if(F.col("assignment_timestamp") > F.col("timestamp")).alias(
                "too_early"
            ),
        )
        with staged(select_credited_conversions(observed)) as credited:
            run_concurrently(
                self.spark,
                lambda: self.conversions.insert_missing(credited, ["conversion_id"]),
                lambda: event_store.insert_missing(
                    build_conversion_events(credited), EVENT_KEY
                ),
            )
        report = AttributionReport(**observation.get)
        log.info("conversion calls: %s", report)
        return report

    def reset(self, requests: DataFrame) -> None:
        """Delete the assignments of users who requested a reset, so that they can be reassigned."""
        self.cutoffs.add(requests)
        reset_users(self.assignments, requests, "assignment_timestamp")
