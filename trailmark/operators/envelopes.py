"""Build game events from flat rows so that job results can be written back to the event history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    fill_null,
)
from trailmark.functions.geo import GAME_ZOOM
from trailmark.operators.exploration import FIRST_VISIT, REJECTION, REVISIT
from trailmark.operators.phone_rules import (
    LOCATION_SPOOFING,
    RAPID_EXPLORATION,
    PhoneRules,
    report_score,
)
from trailmark.schemas import (
    ACTION_EVENT,
    ANONYMOUS_USER,
    DEVICE_INFO,
    EXPLORATION_EVENT,
    LIFECYCLE_EVENT,
    LOCATION,
    SUSPICIOUS_EVENT,
    UNKNOWN_DEVICE,
)

# Values the app sets on every exploration event: the new-tile code and the radius in metres.
NEW_TILE_CODE = "1"
EXPLORATION_RADIUS = 100

ASSIGNMENT_ACTION = "ab_test_assignment"
CONVERSION_ACTION = "ab_test_conversion"

# Composite key for generated events. The id is a hash, so on its own it would collide across billions of rows.
EVENT_KEY = ["event_id", "user_id", "timestamp"]

Metadata = Mapping[str, ColumnOrName]


def _build_event_content(
    event_type: str, subtype: Column, metadata: Metadata
) -> Column:
    values = [as_column(value).cast("string") for value in metadata.values()]
    metadata_map = F.map_from_arrays(F.lit(list(metadata)), F.array(*values))
    return F.struct(
        *alias_columns(
            {
                "event_type": F.lit(event_type),
                "subtype": subtype,
                "metadata": metadata_map,
            }
        )
    )


def _own(*columns: str) -> dict[str, str]:
    """Return a metadata mapping with each column keyed by its own name."""
    return {name: name for name in columns}


def exploration_event(metadata: Metadata | None = None) -> Column:
    """Build the content struct for a new-tile event. Requires ``tile_x``, ``tile_y`` and ``speed`` columns."""
    default_metadata = {
        **_own("tile_x", "tile_y"),
        "tile_z": F.lit(GAME_ZOOM),
        "event_type": F.lit(NEW_TILE_CODE),
        "exploration_radius": F.lit(EXPLORATION_RADIUS),
        "movement_speed": F.zeroifnull("speed"),
    }
    return _build_event_content(
        EXPLORATION_EVENT,
        F.lit(NEW_TILE_CODE),
        {**default_metadata, **(metadata or {})},
    )


def action_event(action_type: str | Column, metadata: Metadata | None = None) -> Column:
    """Build the content struct for a user action. ``metadata`` can override the default ``action_type`` entry."""
    return _build_event_content(
        ACTION_EVENT,
        F.lit(action_type),
        {"action_type": F.lit(action_type), **(metadata or {})},
    )


def lifecycle_event(name: str | Column, metadata: Metadata | None = None) -> Column:
    """Build the content struct for a lifecycle event, such as a launch or a crash."""
    return _build_event_content(
        LIFECYCLE_EVENT,
        F.lit(name),
        {"lifecycle_event": F.lit(name), **(metadata or {})},
    )


def suspicious_event(
    suspicious_type: str, details: Metadata, metadata: Metadata | None = None
) -> Column:
    """Build the content struct for a fraud report. ``details`` determines the risk score and is stored as JSON."""
    detail_columns = {name: as_column(value) for name, value in details.items()}
    subtype = F.lit(suspicious_type)
    failed_checks = detail_columns.get(
        "failed_checks", F.lit(None).cast("array<string>")
    )
    default_metadata = {
        "suspicious_type": subtype,
        "details": F.to_json(F.struct(*alias_columns(detail_columns))),
        "risk_score": report_score(
            subtype, failed_checks, detail_columns.get("tiles_per_minute", F.lit(0))
        ).cast("int"),
    }
    return _build_event_content(
        SUSPICIOUS_EVENT, subtype, {**default_metadata, **(metadata or {})}
    )


def build_events(df: DataFrame, key_columns: list[str], *contents: Column) -> DataFrame:
    """Build one game event for each non-null content struct of each row.

    Time, user, session, device and location are read from the standard columns, where present.
    ``key_columns`` identifies a row and is hashed into the event id, so ids are stable across reruns.
    ``received_at`` is set to the event time, so events are partitioned under the day they occurred.
    """

    def column_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(data_type)

    device_fields = {name: column_or_null(name, "string") for name in DEVICE_INFO.names}
    device_fields["device_id"] = fill_null(
        F.nullif(device_fields["device_id"], F.lit("")), UNKNOWN_DEVICE
    )
    location = F.struct(
        *[column_or_null(name, "double").alias(name) for name in LOCATION.names]
    )
    return (
        df.withColumn("_event", F.explode(F.array(*contents)))
        .filter(F.isnotnull("_event"))
        .select(
            F.xxhash64(*key_columns, "_event.event_type", "_event.subtype").alias(
                "event_id"
            ),
            F.timestamp_millis("timestamp").alias("received_at"),
            "_event.event_type",
            "timestamp",
            fill_null(column_or_null("user_id", "string"), ANONYMOUS_USER).alias(
                "user_id"
            ),
            column_or_null("session_id", "string").alias("session_id"),
            F.struct(*alias_columns(device_fields)).alias("device_info"),
            F.when(
                F.col("_event.event_type").isin(EXPLORATION_EVENT, SUSPICIOUS_EVENT),
                location,
            ).alias("location"),
            "_event.metadata",
        )
    )


def build_exploration_events(
    outcomes: DataFrame, rules: PhoneRules = PhoneRules()
) -> DataFrame:
    """Build an outcome event for each row from ``with_fix_outcomes``, plus a fraud report for each detection."""
    source_metadata = _own("fix_id")
    location_metadata = _own("latitude", "longitude")
    revisit_metadata = {
        **_own("tile_x", "tile_y"),
        "tile_z": F.lit(GAME_ZOOM),
        **location_metadata,
        **source_metadata,
    }
    outcome_event = (
        F.when(F.col("outcome") == FIRST_VISIT, exploration_event(source_metadata))
        .when(F.col("outcome") == REVISIT, action_event(REVISIT, revisit_metadata))
        .otherwise(
            action_event(
                REJECTION,
                {
                    **_own("reason", "risk_score"),
                    **location_metadata,
                    **source_metadata,
                },
            )
        )
    )
    spoofing_details = {
        "failed_checks": "failed_checks",
        "location_history_count": "history_count",
        "primary_reason": "reason",
    }
    rate_details = {
        "tiles_per_minute": F.size("recent_tiles"),
        "threshold": F.lit(rules.max_tiles_per_minute),
    }
    return build_events(
        outcomes,
        ["fix_id"],
        outcome_event,
        F.when(
            F.size("failed_checks") > 0,
            suspicious_event(LOCATION_SPOOFING, spoofing_details, source_metadata),
        ),
        F.when(
            F.isnotnull("recent_tiles"),
            suspicious_event(
                RAPID_EXPLORATION, rate_details | _own("recent_tiles"), source_metadata
            ),
        ),
    )


def build_assignment_events(assignments: DataFrame) -> DataFrame:
    """Build an action event for each new assignment."""
    content = action_event(
        ASSIGNMENT_ACTION,
        _own("test_name", "variant_id", "variant_name", "assignment_timestamp"),
    )
    with_timestamp = assignments.withColumn("timestamp", F.col("assignment_timestamp"))
    return build_events(with_timestamp, ["user_id", "test_name", "timestamp"], content)


def build_conversion_events(credited_conversions: DataFrame) -> DataFrame:
    """Build an action event for each credited conversion."""
    content = action_event(
        CONVERSION_ACTION,
        _own("test_name", "variant_id", "variant_name", "metric_name", "value"),
    )
    return build_events(credited_conversions, ["conversion_id"], content)
