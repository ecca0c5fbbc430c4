"""Flatten raw event envelopes into three typed tables. Duplicates and rows with nulls are kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import time_parts
from trailmark.functions.columns import alias_columns
from trailmark.functions.geo import TILE_COLUMNS
from trailmark.functions.parsing import try_parse_int, try_parse_double, to_sorted_json
from trailmark.schemas import ACTION_EVENT, EXPLORATION_EVENT, SUSPICIOUS_EVENT

_COMMON_COLUMNS = (
    "event_id",
    "timestamp",
    "user_id",
    "session_id",
    "device_info.platform",
)


def meta(key: str) -> Column:
    """Return a metadata value as a string, or null if the key or the map is missing."""
    return F.col(f"metadata.`{key}`")


def is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def claimed_tile_columns() -> dict[str, Column]:
    """Return the tile coordinates claimed in the event metadata, which may differ from the event's location."""
    return {axis: try_parse_int(meta(axis)) for axis in TILE_COLUMNS}


def with_time_parts(df: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Add ``event_datetime``, ``year``, ``month``, ``day`` and ``hour`` in UTC, from epoch milliseconds."""
    return df.withColumns(time_parts(timestamp_col))


def location_events(events: DataFrame) -> DataFrame:
    """Flatten exploration events into location, claimed tile and time part columns."""
    flattened = events.filter(is_event_type(EXPLORATION_EVENT)).select(
        *_COMMON_COLUMNS,
        "device_info.app_version",
        "location.latitude",
        "location.longitude",
        "location.accuracy",
        "location.speed",
        *alias_columns(claimed_tile_columns()),
        # Fall back to the key used by older app versions.
        F.coalesce(meta("event_type"), meta("exploration_type")).alias(
            "exploration_type"
        ),
        try_parse_double(meta("movement_speed")).alias("movement_speed"),
    )
    return with_time_parts(flattened)


def user_actions(events: DataFrame) -> DataFrame:
    """Flatten user actions, adding time parts and keeping the full metadata as JSON."""
    flattened = events.filter(is_event_type(ACTION_EVENT)).select(
        *_COMMON_COLUMNS, "device_info.app_version", meta("action_type"), "metadata"
    )
    return (
        with_time_parts(flattened)
        .withColumn("metadata_json", to_sorted_json("metadata"))
        .drop("metadata")
    )


def suspicious_activities(events: DataFrame) -> DataFrame:
    """Flatten client-side fraud reports, keeping the reported risk score and the full metadata as JSON."""
    flattened = events.filter(is_event_type(SUSPICIOUS_EVENT)).select(
        *_COMMON_COLUMNS,
        "location.latitude",
        "location.longitude",
        meta("suspicious_type"),
        try_parse_double(meta("risk_score")).alias("risk_score"),
        "metadata",
    )
    return (
        with_time_parts(flattened)
        .withColumn("fraud_details", to_sorted_json("metadata"))
        .drop("metadata")
    )
