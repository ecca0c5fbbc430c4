"""Data quality checks on raw events, broken down by app version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import DAY_MS, period_start, timestamp_to_utc_date
from trailmark.functions.columns import all_not_null
from trailmark.operators.events import claimed_tile_columns, is_event_type, meta
from trailmark.operators.retries import RETRY_KEY
from trailmark.schemas import EVENT_TYPES, EXPLORATION_EVENT


def event_quality_report(events: DataFrame) -> DataFrame:
    """Count events and failures of each check per arrival date and app version. An event can fail several checks."""
    received_ms = F.unix_millis("received_at")
    failure_conditions = {
        "unknown_type": F.isnull("event_type")
        | ~F.col("event_type").isin(*EVENT_TYPES),
        "missing_keys": ~all_not_null(
            "user_id", "session_id", "timestamp", "device_info.platform"
        ),
        "missing_position": is_event_type(EXPLORATION_EVENT)
        & ~all_not_null("location.latitude", "location.longitude"),
        "bad_tile": is_event_type(EXPLORATION_EVENT)
        & ~all_not_null(*claimed_tile_columns().values()),
        "resent": F.isnotnull(meta(RETRY_KEY)),
        "late": F.col("timestamp") < period_start(received_ms, DAY_MS),
        "from_future": F.col("timestamp") > received_ms,
    }
    grouped = events.groupBy(
        timestamp_to_utc_date("received_at").alias("date"), "device_info.app_version"
    )
    failure_counts = [
        F.count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return grouped.agg(F.count("*").alias("events"), *failure_counts).withColumn(
        "date", F.col("date").cast("string")
    )
