"""Tests for decoding, retry deduplication, session metrics and event building. Corrupted payloads are synthetic."""

import json

from pyspark.sql import functions as F

from tests.builders import DAY_START, column, event, make_df, moment
from tests.compare import assert_same_rows
from trailmark.operators import envelopes
from trailmark.operators.decoding import decode_pings, unpack_event_batches
from trailmark.operators.events import location_events, user_actions
from trailmark.operators.retries import dedupe_retried_events
from trailmark.operators.sessions import daily_user_metrics, session_metrics
from trailmark.schemas import (
    ACTION_EVENT,
    ENVELOPE,
    GAME_EVENTS,
    LONG,
    STREAM_RECORDS,
    STRING,
    UPLOAD_BATCHES,
    build_struct,
)
from trailmark.sources.warehouse import (
    DAILY_METRICS_TABLE,
    EVENT_TABLES,
    SESSIONS_TABLE,
    get_table_schema,
)


def payload(**overrides) -> str:
    return json.dumps(
        {name: value for name, value in event(0).items() if name in ENVELOPE.names}
        | overrides
    )


def compute_session_metrics(spark, rows):
    events_df = make_df(spark, GAME_EVENTS, rows)
    return session_metrics(location_events(events_df), user_actions(events_df))


def test_decode_pings_reports_status_and_first_invalid_field(spark):
    cases = {
        payload(): ("accepted", None),
        payload(user_id="", extra={"user_id": 1}): ("accepted", None),
        payload(
            location={"latitude": 1, "longitude": 2e0, "accuracy": 3, "speed": "fast"}
        ): ("accepted", None),
        payload(event_type=ACTION_EVENT, user_id=None): ("ignored", None),
        payload(event_type=["location_exploration"]): ("ignored", None),
        payload(user_id=7, timestamp=None): ("rejected", "user_id"),
        payload(timestamp=1.0): ("rejected", "timestamp"),
        payload(timestamp=2**63): ("rejected", "timestamp"),
        payload(location="here"): ("rejected", "latitude"),
        payload(location={"latitude": 1, "longitude": 2, "accuracy": True}): (
            "rejected",
            "accuracy",
        ),
        payload(device_info={"platform": "ios"}, session_id=None): (
            "rejected",
            "session_id",
        ),
        payload()[:-1]: ("malformed", None),
        payload() + payload(): ("malformed", None),
    }
    decoded = decode_pings(
        make_df(spark, STREAM_RECORDS, [{"payload": text} for text in cases])
    ).collect()
    assert {row["payload"]: (row["status"], row["reason"]) for row in decoded} == cases
    assert all(
        (row["longitude"] is not None) == (row["status"] == "accepted")
        and row["speed"] is None
        for row in decoded
    )


def test_unpack_event_batches_emits_rows_for_every_upload(spark):
    bodies = [
        f'{{"batch_id":"b","events":[{payload()},null,{json.dumps(payload())},{payload(timestamp="5")}]}}',
        '{"events":[],"batch_id":"b"}',
        '{"events":null,"batch_id":"b"}',
        '{"batch_id":"b","events":[{}',
    ]
    unpacked_df = unpack_event_batches(
        make_df(
            spark,
            UPLOAD_BATCHES,
            [(i, moment(0), body) for i, body in enumerate(bodies)],
        )
    )
    assert_same_rows(
        unpacked_df.select(
            "upload_id",
            "position",
            "status",
            "batch_id",
            "user_id",
            "timestamp",
            "body",
        ),
        [
            (0, 0, "accepted", "b", "ann", DAY_START, None),
            (0, 1, "accepted", "b", None, None, None),
            (0, 2, "accepted", "b", None, None, None),
            (0, 3, "accepted", "b", "ann", None, None),
            (1, -1, "empty", "b", None, None, None),
            (2, -1, "malformed", None, None, None, bodies[2]),
            (3, -1, "malformed", None, None, None, bodies[3]),
        ],
    )


def test_deduplication_compares_normalized_content(spark):
    duplicates = [
        {"device_info": None, "location": {"speed": 0.0}, "metadata": None},
        {
            "device_info": {},
            "location": {"speed": -0.0},
            "metadata": {"retry_count": "2"},
        },
        {"device_info": None, "location": {"speed": 0.0}, "metadata": {}},
    ]
    distinct = [
        {"metadata": {"a": None, "b": None}},
        {"metadata": {"a": "b"}},
        {"metadata": {"a": ""}},
        {"metadata": {"a": None}},
        {"user_id": None, "session_id": "x"},
        {"user_id": "x", "session_id": None},
        {"device_info": {"platform": "x"}},
        {"device_info": {"app_version": "x"}},
        {"location": {"speed": 1.0}},
        {"location": {"heading": 1.0}},
    ]
    rows = [
        event(i, received=DAY_START - i, **fields)
        for i, fields in enumerate(duplicates + distinct)
    ]
    deduplicated_df = dedupe_retried_events(make_df(spark, GAME_EVENTS, rows)).select(
        "event_id", "deliveries", "max_retry_count"
    )
    assert_same_rows(
        deduplicated_df, [(2, 3, 2)] + [(i, 1, 0) for i in range(3, len(rows))]
    )


def test_sessions_require_location_events_and_null_join_key_matches_no_actions(spark):
    def make_action(event_id, session_id, action_type, offset=0):
        return event(
            event_id,
            DAY_START + offset,
            session_id=session_id,
            event_type=ACTION_EVENT,
            metadata={"action_type": action_type},
        )

    rows = [
        event(i, session_id=session_id)
        for i, session_id in enumerate(["busy", "quiet", "untyped", None])
    ]
    rows += [
        make_action(12, "busy", "b"),
        make_action(11, "busy", ""),
        make_action(13, "busy", None, 10**6),
        make_action(10, "busy", "b", 10**7),
    ]
    rows += [
        make_action(14, "untyped", None),
        make_action(15, None, "a"),
        make_action(16, "actions only", "a"),
    ]
    assert_same_rows(
        compute_session_metrics(spark, rows).select(
            "session_id", "total_actions", "unique_action_types", "action_sequence"
        ),
        [
            ("busy", 4, 2, ",b,b"),
            ("quiet", 0, 0, None),
            ("untyped", 1, 0, ""),
            (None, 0, 0, None),
        ],
    )


def test_daily_metrics_split_at_midnight_and_aggregate_sessions(spark):
    rows = [
        event(0, DAY_START - 1),
        event(1, DAY_START),
        event(2, DAY_START, session_id="s2"),
    ]
    daily_df = daily_user_metrics(compute_session_metrics(spark, rows))
    assert_same_rows(
        daily_df.select(
            "date",
            "daily_sessions",
            "daily_unique_tiles",
            "daily_play_time_minutes",
            "tiles_per_minute",
        ),
        [("2024-03-01", 1, 1, 0.0, 1.0), ("2024-03-02", 2, 2, 0.0, 2.0)],
    )


def test_table_schemas_match_operator_output(spark):
    events_df = make_df(spark, GAME_EVENTS)
    sessions_df = compute_session_metrics(spark, [])
    outputs = {name: flatten(events_df) for name, flatten in EVENT_TABLES.items()}
    for name, df in (
        outputs
        | {
            SESSIONS_TABLE: sessions_df,
            DAILY_METRICS_TABLE: daily_user_metrics(sessions_df),
        }
    ).items():
        assert dict(df.dtypes) == {
            field.name: field.dataType.simpleString()
            for field in get_table_schema(name)
        }


def test_build_events_applies_defaults_and_metadata_overrides(spark):
    source_df = make_df(
        spark, build_struct(timestamp=LONG, user_id=STRING), [(5, None)]
    )
    contents = envelopes.lifecycle_event(
        "crash", {"stack": F.lit("…")}
    ), envelopes.action_event("a", {"action_type": F.lit("b")})
    events_df = envelopes.build_events(source_df, ["timestamp"], *contents)
    assert events_df.schema.simpleString() == GAME_EVENTS.simpleString()
    assert len(set(column(events_df, "event_id"))) == 2
    assert_same_rows(
        events_df.select(
            "event_type", "user_id", "device_info.device_id", "location", "metadata"
        ),
        [
            (
                "app_lifecycle",
                "anonymous",
                "unknown",
                None,
                {"lifecycle_event": "crash", "stack": "…"},
            ),
            ("user_action", "anonymous", "unknown", None, {"action_type": "b"}),
        ],
    )
