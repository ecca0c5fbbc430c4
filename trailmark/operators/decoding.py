"""Decode client payloads: individual records from the event stream and batched upload envelopes.

Every input row gets a status, so invalid rows can be quarantined with a reason without affecting other rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import fill_null, with_column_evaluated_once
from trailmark.functions.parsing import (
    STRICT_JSON_OPTIONS,
    json_integer,
    json_number,
    try_parse_json_object,
    json_string,
)
from trailmark.schemas import ENVELOPE, EXPLORATION_EVENT

ACCEPTED = "accepted"
IGNORED = "ignored"
REJECTED = "rejected"
MALFORMED = "malformed"
EMPTY = "empty"

# Ping fields in validation order, each mapped to its typed extractor and JSON path.
_PING_FIELDS = {
    "user_id": (json_string, "$.user_id"),
    "timestamp": (json_integer, "$.timestamp"),
    "latitude": (json_number, "$.location.latitude"),
    "longitude": (json_number, "$.location.longitude"),
    "accuracy": (json_number, "$.location.accuracy"),
    "speed": (json_number, "$.location.speed"),
    "platform": (json_string, "$.device_info.platform"),
    "session_id": (json_string, "$.session_id"),
    "device_id": (json_string, "$.device_info.device_id"),
}
PING_FIELDS = tuple(_PING_FIELDS)
_OPTIONAL_FIELDS = ("speed",)


def decode_pings(records: DataFrame) -> DataFrame:
    """Parse each record's JSON ``payload`` and add ``status``, ``reason`` and the ping fields.

    A record is malformed if it is not a single JSON object, ignored if it is not an exploration event,
    and rejected if a required field is missing or has the wrong type; ``reason`` names the first
    such field. Ping fields are null unless the record is accepted. Supports streaming DataFrames.
    """
    parsed_df = with_column_evaluated_once(
        records, "document", try_parse_json_object("payload")
    )
    ping_struct = F.struct(
        *[
            extract("document", path).alias(name)
            for name, (extract, path) in _PING_FIELDS.items()
        ]
    )
    is_exploration = (
        F.try_variant_get("document", "$.event_type", "string") == EXPLORATION_EVENT
    )
    typed_df = with_column_evaluated_once(
        parsed_df, "ping", F.when(is_exploration, ping_struct)
    )

    required_fields = [name for name in PING_FIELDS if name not in _OPTIONAL_FIELDS]
    first_invalid_field = F.coalesce(
        *[F.when(F.isnull(f"ping.{name}"), name) for name in required_fields]
    )
    status = (
        F.when(F.isnull("document"), MALFORMED)
        .when(F.isnull("ping"), IGNORED)
        .when(F.isnotnull("reason"), REJECTED)
        .otherwise(ACCEPTED)
    )
    has_no_field_errors = F.isnull("reason")
    return typed_df.withColumn(
        "reason", F.when(F.isnotnull("ping"), first_invalid_field)
    ).select(
        *records.columns,
        status.alias("status"),
        "reason",
        *[
            F.when(has_no_field_errors, F.col(f"ping.{name}")).alias(name)
            for name in PING_FIELDS
        ],
    )


def drop_decoded_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out ``payload`` to reduce storage, except on the rows that ``select_undecodable_records`` returns."""
    return decoded_df.withColumn(
        "payload", F.when(F.col("status").isin(MALFORMED, REJECTED), F.col("payload"))
    )


def select_accepted_pings(decoded_df: DataFrame) -> DataFrame:
    """Return accepted records in the fraud rules' input schema, with ``record_id`` as ``event_id``."""
    return decoded_df.filter(F.col("status") == ACCEPTED).selectExpr(
        "record_id AS event_id",
        "unix_millis(arrived_at) AS arrived_ms",
        "user_id",
        "timestamp",
        "latitude",
        "longitude",
        "accuracy",
    )


def select_undecodable_records(decoded_df: DataFrame) -> DataFrame:
    """Return malformed and rejected records with their original columns, status and reason."""
    return decoded_df.filter(F.col("status").isin(MALFORMED, REJECTED)).drop(
        *PING_FIELDS
    )


def to_json_line(json_col: str, extra_cols: Sequence[str]) -> Column:
    """Put a valid JSON object on one line and append ``extra_cols`` as fields, leaving the rest unchanged.

    Replacing line breaks is safe because valid JSON has them only between tokens. The new fields
    come last, so they override any client-supplied fields with the same name.
    """
    unclosed_json = F.regexp_replace(
        F.translate(json_col, "\r\n", "  "), r"\}\s*+\z", ""
    )
    separator = F.when(F.rlike(json_col, F.lit(r"^\s*+\{\s*+\}")), "").otherwise(",")
    return F.concat(
        unclosed_json, separator, F.substr(F.to_json(F.struct(*extra_cols)), F.lit(2))
    )


def unpack_event_batches(uploads: DataFrame) -> DataFrame:
    """Explode each upload ``body`` into one row per event, parsed with the event schema.

    An upload with an empty or missing ``events`` array produces a single row at position -1,
    so every upload is accounted for. ``body`` is retained only for malformed uploads.
    """
    # Only JSON objects can be cast to a struct, so all other array elements become null.
    elements = F.try_variant_get(
        try_parse_json_object("body"), "$.events", "array<struct<timestamp: bigint>>"
    )
    envelope = F.from_json(
        "body",
        "batch_id string, app_version string, events array<string>",
        STRICT_JSON_OPTIONS,
    )
    flagged_df = with_column_evaluated_once(
        uploads, "is_object", F.transform(elements, lambda element: element.isNotNull())
    )
    parsed_df = with_column_evaluated_once(
        flagged_df, "envelope", F.when(F.isnotnull("is_object"), envelope)
    )
    status = (
        F.when(F.isnull("is_object"), MALFORMED)
        .when(F.size("is_object") == 0, EMPTY)
        .otherwise(ACCEPTED)
    )
    exploded_df = parsed_df.select(
        "upload_id",
        "received_at",
        status.alias("status"),
        "envelope.batch_id",
        "envelope.app_version",
        F.when(F.isnull("is_object"), F.col("body")).alias("body"),
        F.expr(
            "zip_with(envelope.events, is_object, (text, wanted) -> if(wanted, text, NULL))"
        ).alias("texts"),
    ).select("*", F.posexplode_outer("texts").alias("position", "text"))
    event = F.from_json("text", ENVELOPE, STRICT_JSON_OPTIONS)
    return with_column_evaluated_once(exploded_df.drop("texts"), "event", event).select(
        "upload_id",
        fill_null("position", -1).alias("position"),
        "received_at",
        "status",
        "batch_id",
        "app_version",
        "event.*",
        "body",
    )
