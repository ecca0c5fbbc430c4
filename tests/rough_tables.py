"""Generate a small set of edge-case input tables. All data, including the corrupted JSON, is synthetic.

The tables cover cases that are rare in the regular test data: skew (one user with a third of the rows),
bursts within one millisecond, many users in one tile, long chains of linked records, empty IDs,
pre-epoch timestamps, and malformed values throughout.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import DAY_START, make_arrow_table, moment
from trailmark import schemas
from trailmark.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from trailmark.sources.inputs import INPUT_TABLES

_USERS = ["", "Ünï😀", "￮", "a:1", "shared", *[f"u{i}" for i in range(7)]]
_EXPERIMENT_NAMES = ["fog", "été🧭", "odd rules", "ended", "no variants"]
_EVENING_MS = DAY_START + 18 * HOUR_MS
_INTEGER_STRINGS = [
    " 7 ",
    "+8",
    "-3",
    "007",
    "12.7",
    "",
    "NaN",
    "2147483648",
    "1e2",
    None,
]
_NUMBER_STRINGS = [
    "70",
    " 88.5",
    "1e2",
    ".5",
    "5.",
    "-1",
    "9",
    "high",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "",
    None,
]
_EDGE_CASE_COORDINATES = [
    (90.0, 0.0),
    (-90.0, 180.0),
    (0.0, 0.0),
    (1.0, 179.9999),
    (1.0, -179.9999),
    (None, 3.0),
    (3.0, None),
]
_DETAILS_PAYLOADS = [
    '{"failed_checks":["poor_accuracy","impossible_speed"]}',
    '{"failed_checks":"impossible_speed"}',
    '{"failed_checks":[1,null,["impossible_speed"]]}',
    '{"tiles_per_minute":10.5}',
    '{"tiles_per_minute":"12"}',
    '{"tiles_per_minute":12} trailing',
    '[{"tiles_per_minute":12}]',
    None,
]


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _generate_trips(rng: random.Random, n_trips: int) -> list[dict]:
    """Generate GPS points for short trips, ranging from realistic walks to high-frequency bursts."""
    points = []
    for trip_index in range(n_trips):
        user_id = "anonymous" if trip_index % 3 == 0 else rng.choice(_USERS)
        device_id = (
            "unknown"
            if user_id == "anonymous"
            else rng.choice([f"d-{user_id}", f"d-{user_id}", "shared", ""])
        )
        start_ms = rng.choice(
            [
                _EVENING_MS,
                _EVENING_MS,
                _EVENING_MS,
                DAY_START + DAY_MS - MINUTE_MS,
                DAY_START - 7 * DAY_MS,
            ]
        )
        timestamp_ms = start_ms + rng.randrange(0, 400) * 1000
        lat, lng = rng.choice([(48.1, 11.5), (48.102, 11.5), (-33.9, 151.2)])
        interval_ms = rng.choice([0, 1, 900, 2000, 4000, 10_000, 30_000])
        lat_step = rng.choice([0, 5e-6, 2e-4, 2.1e-3, 0.02])
        max_jitter_ms = rng.choice([0, 0, 20, 3000])
        loop_length = rng.choice([3, 1000, 1000])
        for step in range(rng.randrange(3, 45)):
            timestamp_ms += interval_ms + rng.randint(0, max_jitter_ms)
            coordinates = _maybe_edge_case(
                rng,
                (lat + lat_step * (step % loop_length), lng),
                *_EDGE_CASE_COORDINATES,
            )
            points.append(
                {
                    "user_id": user_id,
                    "device_id": device_id,
                    "session_id": _maybe_edge_case(rng, f"s{trip_index % 9}", "", None),
                    "platform": ["ios", "android", "iOS "][trip_index % 4 % 3],
                    "app_version": _maybe_edge_case(rng, "3.4.0", "2.9", None),
                    "timestamp": timestamp_ms,
                    "latitude": coordinates[0],
                    "longitude": coordinates[1],
                    "accuracy": rng.choice([5.0, 5.0, 12.5, 100.0, 100.1, 0.0, None]),
                    "speed": rng.choice([1.0, 0.25, -1.0, None]),
                }
            )
    return points


def _metadata(
    rng: random.Random, event_type: str | None, timestamp: int
) -> dict | None:
    if event_type == schemas.EXPLORATION_EVENT:
        tile = {
            "tile_x": timestamp // 20_000 % 5 - 1,
            "tile_y": 2,
            "tile_z": _maybe_edge_case(rng, 17, 15, 22),
        }
        metadata = {
            axis: _maybe_edge_case(rng, str(value), *_INTEGER_STRINGS)
            for axis, value in tile.items()
        }
        metadata |= {
            rng.choice(["event_type", "exploration_type"]): "1",
            "movement_speed": rng.choice(_NUMBER_STRINGS),
        }
    elif event_type == schemas.SUSPICIOUS_EVENT:
        suspicious_type = rng.choice(
            [
                "location_spoofing",
                "rapid_exploration",
                "automation_detected",
                "other",
                None,
            ]
        )
        metadata = {
            "suspicious_type": suspicious_type,
            "risk_score": rng.choice(_NUMBER_STRINGS),
            "details": rng.choice(_DETAILS_PAYLOADS),
        }
    else:
        metadata = {
            "action_type": rng.choice(
                ["map", "shop", "a,b", "", "ab_test_conversion", None]
            ),
            "test_name": rng.choice([*_EXPERIMENT_NAMES, None]),
            "variant_name": rng.choice(["control", "", None]),
            "lifecycle_event": rng.choice(["launch", "crash", None]),
            "message": rng.choice(
                ['line\nbreak\r"quoted" \\ / 😀 ', "", '"test_name":"x"']
            ),
        }
    return _maybe_edge_case(rng, metadata, None, {})


def _events(rng: random.Random) -> list[dict]:
    event_types = [schemas.EXPLORATION_EVENT] * 7 + [
        schemas.ACTION_EVENT,
        schemas.ACTION_EVENT,
        schemas.SUSPICIOUS_EVENT,
        schemas.LIFECYCLE_EVENT,
    ]
    events = []
    for point in _generate_trips(rng, 70):
        event_type = _maybe_edge_case(
            rng, rng.choice(event_types), "User_Action", "", None
        )
        event_ms = point["timestamp"]
        event = {
            "received_ms": _maybe_edge_case(
                rng,
                event_ms + rng.choice([0, 5000]),
                event_ms + DAY_MS,
                event_ms - 2 * HOUR_MS,
            )
            // 2000
            * 2000,
            "event_type": event_type,
            "timestamp": _maybe_edge_case(
                rng, event_ms, event_ms, event_ms - 2 * MINUTE_MS, -1, None
            ),
            "user_id": _maybe_edge_case(rng, point["user_id"], None),
            "session_id": point["session_id"],
            "device_info": _maybe_edge_case(
                rng,
                {name: point.get(name) for name in schemas.DEVICE_INFO.names},
                None,
                {},
            ),
            "location": _maybe_edge_case(
                rng, {name: point.get(name) for name in schemas.LOCATION.names}, None
            ),
            "metadata": _metadata(rng, event_type, event_ms),
        }
        events.append(event)
        for attempt in range(_maybe_edge_case(rng, 0, 1, 2, 3, 3, 30)):
            delay_ms = (
                rng.choice([0, 0, DAY_MS, DAY_MS + 1, 20 * HOUR_MS])
                if attempt < 3
                else 0
            )
            retry_metadata = {
                "retry_count": rng.choice(["1", "3", "x", None]),
                **dict(reversed((event["metadata"] or {}).items())),
            }
            events.append(
                event
                | {
                    "received_ms": events[-1]["received_ms"] + delay_ms,
                    "metadata": retry_metadata,
                }
            )
    for link_index in range(60):
        device_info = {"device_id": f"chain{(link_index + 1) // 2}"}
        events.append(
            {
                "received_ms": _EVENING_MS,
                "user_id": f"farm{link_index // 2}",
                "device_info": device_info,
            }
        )
    rng.shuffle(events)
    return [
        event | {"event_id": i - 50, "received_at": moment(event["received_ms"])}
        for i, event in enumerate(events)
    ]


def _to_client_event(rng: random.Random, event: dict) -> dict:
    """Convert an event to the client payload format, occasionally injecting a field of the wrong type."""
    invalid_overrides = [
        {"timestamp": "17"},
        {"timestamp": 1.5},
        {"location": [1, 2]},
        {"location": {"latitude": "12.5", "longitude": 2, "accuracy": 3}},
        {"device_info": "phone"},
        {"user_id": 42},
        {"event_id": "mine", "shard_id": 3},
    ]
    return {
        name: event.get(name) for name in schemas.ENVELOPE.names
    } | _maybe_edge_case(rng, {}, *invalid_overrides)


def _maybe_corrupt_json(rng: random.Random, text: str) -> str:
    return _maybe_edge_case(
        rng,
        text,
        text[:-1],
        text + text,
        f"[{text}]",
        f" \n{text}\r\n",
        f"{text},1",
        "",
        "null",
        "{ }",
    )


def _generate_experiments() -> list[dict]:
    def make_variant(name: str, weight: float | None, config: dict | None) -> dict:
        return {
            "variant_id": f"v-{name}",
            "variant_name": name,
            "traffic_weight": weight,
            "config": config,
        }

    def make_rule(attribute: str | None, operator: str | None, **value: object) -> dict:
        return {"attribute": attribute, "operator": operator, "value": value or None}

    variants = [
        make_variant("control", 0.3, {"enabled": "false", "theme": ""}),
        make_variant("unweighted", None, None),
        make_variant("treatment", 0.35, {"reward_multiplier": "0", "theme": None}),
        make_variant("control", 0.1, None),
    ]
    overrides = [
        {"test_name": "fog", "status": "paused"},
        {"test_name": "fog", "targeting_rules": []},
        {
            "test_name": "été🧭",
            "traffic_allocation": 0.57,
            "start_date": "soon",
            "end_date": "2024-03-03T07:00:00-05:00",
        },
        {
            "test_name": "odd rules",
            "targeting_rules": [
                make_rule("x", "not_equals"),
                make_rule("level", "not_equals", s="0", n=0.0),
            ],
        },
        {
            "test_name": "levels",
            "targeting_rules": [
                make_rule("level", "less_than", n=5.0),
                make_rule("user_id", "contains", s=""),
            ],
        },
        {"test_name": "null rule", "targeting_rules": [None]},
        {"test_name": "ended", "end_date": "2024-03-03"},
        {"test_name": "no variants", "variants": []},
    ]
    defaults = {
        "variants": variants,
        "traffic_allocation": 1.0,
        "start_date": "2024-03-03",
        "end_date": "",
        "status": "active",
        "primary_metric": "bought",
        "secondary_metrics": ["seen", None, "seen", "never"],
    }
    return [
        defaults | override | {"list_position": i, "test_id": f"t{i}"}
        for i, override in enumerate(overrides)
    ]


def _generate_saved_tiles(rng: random.Random) -> list[tuple]:
    centres = [
        {"lat": 48.1, "lng": 11.5},
        {"lat": 48.0, "lng": 11.6},
        {"lat": None, "lng": 1.0},
        None,
    ]
    random_tiles = [
        (
            rng.choice(_USERS[:4]),
            rng.randint(-1, 7),
            rng.randint(0, 7),
            rng.choice([15, 17]),
        )
        for _ in range(300)
    ]
    chained_tiles = [
        ("anonymous", 69_700 + (step + 1) // 2, 45_490 + step // 2, 17)
        for step in range(250)
    ]
    int_limit_tiles = [("u1", 2**31 - 1, 0, 17), ("u1", -(2**31), 0, 17)]
    return [
        (*tile, rng.choice(centres), rng.choice([5, 6, _EVENING_MS]))
        for tile in random_tiles + chained_tiles + int_limit_tiles
    ]


def _generate_upload_bodies(rng: random.Random, events: list[dict]) -> list[dict]:
    bodies = []
    for i in range(90):
        batch = [
            _maybe_edge_case(rng, _to_client_event(rng, event), None, 7, "{}")
            for event in events[i : i + i % 7]
        ]
        batch_id = rng.choice(["1", None])
        bodies.append(
            {
                "batch_id": batch_id,
                "events": _maybe_edge_case(rng, batch, None, "none"),
                "app_version": "3.4.0",
            }
        )
    return bodies


def _make_stream_record(rng: random.Random, sequence_number: int, event: dict) -> tuple:
    payload = json.dumps(
        _to_client_event(rng, event),
        indent=_maybe_edge_case(rng, None, 1),
        ensure_ascii=sequence_number % 2 == 0,
    )
    return (
        sequence_number,
        f"shard-{sequence_number % 3}",
        event["received_at"],
        _maybe_corrupt_json(rng, payload),
    )


def _make_conversion_call(
    rng: random.Random, call_id: int, user_ids: list[str]
) -> tuple:
    user_test_metric = (
        rng.choice(user_ids),
        rng.choice([*_EXPERIMENT_NAMES, "gone"]),
        rng.choice(["bought", "seen"]),
    )
    return (
        call_id,
        *user_test_metric,
        rng.choice([None, 0.0, -2.5]),
        _EVENING_MS + rng.randint(-2, 2),
    )


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    events = _events(rng)
    points = _generate_trips(rng, 60)
    rng.shuffle(points)
    gps_fixes = [point | {"fix_id": fix_id} for fix_id, point in enumerate(points)]
    all_user_ids = [*_USERS, "anonymous"]
    conversion_calls = [
        _make_conversion_call(rng, call_id, all_user_ids) for call_id in range(300)
    ]
    upload_bodies = _generate_upload_bodies(rng, events)
    tables = {
        "game_events": events,
        "stream_records": [
            _make_stream_record(rng, i, event) for i, event in enumerate(events)
        ],
        "upload_batches": [
            (
                i,
                moment(_EVENING_MS + i * HOUR_MS),
                _maybe_corrupt_json(rng, json.dumps(body)),
            )
            for i, body in enumerate(upload_bodies)
        ],
        "gps_fixes": gps_fixes + rng.sample(gps_fixes, 50) + gps_fixes[:1] * 400,
        "saved_tiles": _generate_saved_tiles(rng),
        "blocked_regions": [
            (1, "edge", -33.9, -33.899, 151.2, 151.2),
            (2, None, 0.5, 90.0, 100.0, 180.0),
            (3, "x", 5.0, -5.0, 0.0, 1.0),
        ],
        "players": [
            (
                user_id,
                rng.choice([None, 0, 5]),
                "2024-01-01",
                "ios",
                None,
                rng.choice(["shared", "gone", None]),
            )
            + (rng.choice([True, True, None, False]), rng.choice([0, 1, None]))
            for user_id in [*_USERS, "idle"]
        ],
        "devices": [("shared", "Model ✓"), ("unused", None)],
        "reset_requests": [
            ("anonymous", _EVENING_MS),
            ("u1", 5),
            ("u1", 2 * _EVENING_MS),
            ("u1", 5),
            ("nobody", 0),
        ],
        "experiments": _generate_experiments(),
        "stored_assignments": [
            (
                user_id,
                device_id,
                test_name,
                f"v-{name}",
                name,
                _EVENING_MS + rng.randint(-1, 1),
                rng.choice([None, {"theme": "old"}]),
            )
            for user_id in all_user_ids
            for device_id in ("a", "b")
            for test_name in [*_EXPERIMENT_NAMES, "gone"]
            if (
                name := rng.choice(
                    ["control", "treatment", "retired", None, None, None, None]
                )
            )
        ],
        "conversion_calls": conversion_calls + conversion_calls[:40],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), output_dir / f"{name}.parquet"
        )
