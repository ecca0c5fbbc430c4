"""Mergeable hourly event rollups with exact counts and sums, and a distinct-count sketch of users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import HOUR_MS, Interval, period_start
from trailmark.functions.columns import alias_columns
from trailmark.functions.parsing import try_parse_double
from trailmark.operators.envelopes import CONVERSION_ACTION
from trailmark.operators.events import is_event_type, meta
from trailmark.operators.reporting import bucket_start
from trailmark.operators.sketches import (
    estimate_distinct_count,
    merge_sketches,
    build_sketch,
)
from trailmark.schemas import (
    ACTION_EVENT,
    BINARY,
    DOUBLE,
    EXPLORATION_EVENT,
    LONG,
    STRING,
    SUSPICIOUS_EVENT,
    build_struct,
)

ACTIVITY_PANEL = "activity"
FRAUD_PANEL = "fraud"
AB_TEST_PANEL = "ab_test"
# Columns that each panel returns in addition to the bucket, event count and unique user count.
PANELS = {
    ACTIVITY_PANEL: (),
    FRAUD_PANEL: ("total_risk",),
    AB_TEST_PANEL: ("test_name", "variant_name", "conversions"),
}

SUMMARY_KEY = ("panel", "hour_ms", "test_name", "variant_name")
SUMMARY_SCHEMA = build_struct(
    panel=STRING,
    hour_ms=LONG,
    test_name=STRING,
    variant_name=STRING,
    events=LONG,
    users=BINARY,
    conversions=LONG,
    total_risk=DOUBLE,
)


def build_hourly_summaries(events: DataFrame) -> DataFrame:
    """Aggregate game events into hourly ``SUMMARY_SCHEMA`` rows, skipping events without a timestamp."""
    is_ab_test = is_event_type(ACTION_EVENT) & meta("test_name").isNotNull()
    panel = (
        F.when(is_event_type(EXPLORATION_EVENT), ACTIVITY_PANEL)
        .when(is_event_type(SUSPICIOUS_EVENT), FRAUD_PANEL)
        .when(is_ab_test, AB_TEST_PANEL)
    )
    keys = {"panel": panel, "hour_ms": period_start("timestamp", HOUR_MS)}
    keys |= {
        name: F.when(is_ab_test, meta(name)) for name in ("test_name", "variant_name")
    }
    return (
        events.filter(panel.isNotNull() & F.isnotnull("timestamp"))
        .groupBy(alias_columns(keys))
        .agg(
            F.count("*").alias("events"),
            build_sketch("user_id").alias("users"),
            F.count_if(is_ab_test & (meta("action_type") == CONVERSION_ACTION)).alias(
                "conversions"
            ),
            F.zeroifnull(
                F.sum(
                    F.when(
                        is_event_type(SUSPICIOUS_EVENT),
                        try_parse_double(meta("risk_score")),
                    )
                )
            ).alias("total_risk"),
        )
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Merge summaries by ``keys``. A user who appears in several merged rows is counted once."""
    totals = [
        F.sum(name).alias(name) for name in ("events", "conversions", "total_risk")
    ]
    return summaries.groupBy(*keys).agg(merge_sketches("users").alias("users"), *totals)


def serve_panel(
    summaries: DataFrame,
    panel: str,
    interval: Interval,
    granularity: str,
    test_name: str | None = None,
) -> DataFrame:
    """Return a panel's non-empty buckets over an hour-aligned interval. ``test_name`` filters the A/B panel."""
    if (
        granularity == "minute"
        or interval.start_ms % HOUR_MS
        or interval.end_ms % HOUR_MS
    ):
        raise ValueError("hourly summaries can answer only for whole hours")
    filtered = summaries.filter((F.col("panel") == panel) & interval.holds("hour_ms"))
    if panel == AB_TEST_PANEL and test_name is not None:
        filtered = filtered.filter(F.col("test_name") == test_name)
    bucketed = filtered.withColumn(
        "bucket_ms", bucket_start(granularity, F.col("hour_ms"), interval)
    )
    merged = merge_summaries(bucketed, ("bucket_ms", "test_name", "variant_name"))
    return merged.select(
        "bucket_ms",
        "events",
        estimate_distinct_count("users").alias("unique_users"),
        *PANELS[panel]
    )
