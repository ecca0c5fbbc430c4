"""Format alerts for moderators with a severity, a subject line and a JSON message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import alias_columns
from trailmark.operators.server_rules import RAPID_UPDATES, ServerRules
from trailmark.schemas import DOUBLE, LONG, STRING, build_struct

# Minimum risk scores for high and medium severity.
HIGH_SEVERITY = 80
MEDIUM_SEVERITY = 60

PUBLISHED_ALERT_SCHEMA = build_struct(
    event_id=LONG,
    alert_type=STRING,
    user_id=STRING,
    timestamp=LONG,
    risk_score=DOUBLE,
    severity=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    published_ms=LONG,
    subject=STRING,
    message=STRING,
)


def severity(score: Column) -> Column:
    return (
        F.when(score >= HIGH_SEVERITY, "HIGH")
        .when(score >= MEDIUM_SEVERITY, "MEDIUM")
        .otherwise("LOW")
    )


def format_alerts(
    alerts: DataFrame, rules: ServerRules = ServerRules(), time_col: str = "timestamp"
) -> DataFrame:
    """Convert ``fraud_alerts`` rows to ``PUBLISHED_ALERT_SCHEMA``.

    Update-rate alerts aren't tied to a single location or reading, so their position is null and
    their timestamp comes from ``time_col``, the column the rate was measured on.
    """
    has_location = F.col("alert_type") != RAPID_UPDATES
    details = F.coalesce(
        *[
            F.when(
                F.col("alert_type") == alert_type,
                F.to_variant_object(F.struct(*alias_columns(detail_columns))),
            )
            for alert_type, detail_columns in rules.details().items()
        ]
    )
    enriched_df = alerts.withColumns(
        {
            "published_ms": F.col(time_col),
            "timestamp": F.when(has_location, F.col("timestamp")).otherwise(
                F.col(time_col)
            ),
            "latitude": F.when(has_location, F.col("latitude")),
            "longitude": F.when(has_location, F.col("longitude")),
            "location": F.when(has_location, F.array("latitude", "longitude")),
            "severity": severity(F.col("risk_score")),
            "details": details,
        }
    )
    payload = F.struct(
        "alert_type",
        "user_id",
        "risk_score",
        "timestamp",
        "details",
        "location",
        "severity",
    )
    text_columns = {
        "subject": F.format_string(
            "Fraud Alert: %s (Score: %s)", "alert_type", "risk_score"
        ),
        "message": F.to_json(payload, {"ignoreNullFields": "false"}),
    }
    return enriched_df.withColumns(text_columns).select(PUBLISHED_ALERT_SCHEMA.names)
