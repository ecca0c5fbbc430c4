"""Report tests on small synthetic datasets with hand-computed results, covering ties, nulls and boundaries."""

import math

import pyarrow.parquet as pq
import pytest

from tests.builders import DAY_START, make_arrow_table, event
from tests.compare import assert_same_rows
from trailmark.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from trailmark.plans import get_all_plans
from trailmark.schemas import ACTION_EVENT, LIFECYCLE_EVENT, SUSPICIOUS_EVENT
from trailmark.sources.inputs import INPUT_TABLES

# The reporting interval of the dashboard plans.
START_MS = DAY_START + 12 * HOUR_MS
END_MS = START_MS + DAY_MS
# The width in degrees of a tile at the equator.
TILE_WIDTH_DEGREES = 360 / 2**17


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a plan's output. Omitted input tables are empty, and event IDs start at 0."""

    def assert_plan_output(
        plan_name: str,
        expected: list[tuple],
        events: list[dict] = (),
        where: str = "true",
        **tables,
    ) -> None:
        tables["game_events"] = [
            row | {"event_id": event_id} for event_id, row in enumerate(events)
        ]
        (input_dir := tmp_path / plan_name).mkdir()
        for table, schema in INPUT_TABLES.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table, [])),
                input_dir / f"{table}.parquet",
            )
        assert_same_rows(
            get_all_plans()[plan_name](spark, str(input_dir)).filter(where), expected
        )

    return assert_plan_output


def ping(
    user="ann",
    ms=START_MS,
    lat=10.0,
    lng=20.0,
    accuracy=5.0,
    speed=None,
    tile=(1, 2, 17),
    **fields,
) -> dict:
    location = {"latitude": lat, "longitude": lng, "accuracy": accuracy, "speed": speed}
    metadata = dict(zip(("tile_x", "tile_y", "tile_z"), map(str, tile)))
    return event(
        0,
        ms,
        **{
            "received": START_MS,
            "user_id": user,
            "location": location,
            "metadata": metadata,
        }
        | fields,
    )


def make_suspicious_event(
    user="ann", score="80", kind="spoof", ms=START_MS, details=None
) -> dict:
    metadata = {"risk_score": score, "suspicious_type": kind, "details": details}
    return ping(user, ms, event_type=SUSPICIOUS_EVENT, metadata=metadata)


def action(kind, user="ann", ms=START_MS, session="s1", **metadata) -> dict:
    return ping(
        user,
        ms,
        event_type=ACTION_EVENT,
        session_id=session,
        metadata={"action_type": kind, **metadata},
    )


def make_lifecycle_event(
    kind, user="ann", ms=START_MS, platform="ios", session="s1"
) -> dict:
    overrides = {
        "device_info": {"platform": platform},
        "metadata": {"lifecycle_event": kind},
    }
    return ping(user, ms, event_type=LIFECYCLE_EVENT, session_id=session, **overrides)


def definition(name: str, weights: dict[str, float], **fields) -> dict:
    variants = [
        {"variant_id": key, "variant_name": key, "traffic_weight": weight}
        for key, weight in weights.items()
    ]
    return {
        "list_position": 0,
        "test_name": name,
        "variants": variants,
        "traffic_allocation": 1.0,
        **fields,
    }


def held(
    user: str, variant: str, ms: int = START_MS, test: str = "t", device: str = "d1"
) -> tuple:
    return user, device, test, variant, variant, ms


def test_high_risk_users_compares_scores_numerically_with_inclusive_threshold(check):
    scores = [
        ("bob", "100"),
        ("ann", "1e2"),
        ("cat", "9"),
        ("cat", "69.9"),
        ("dan", "70"),
        ("dan", "70"),
        (None, "99"),
    ]
    events = [make_suspicious_event(*case) for case in scores] + [
        make_suspicious_event("eve", ms=END_MS),
        make_suspicious_event("eve", ms=START_MS - 1),
    ]
    check(
        "high_risk_users",
        [(1, "dan", 140.0, 2), (2, "ann", 100.0, 1), (3, "bob", 100.0, 1)],
        events,
    )


def test_top_suspicious_types_breaks_ties_by_name_nulls_last(check):
    events = [
        make_suspicious_event(kind=kind) for kind in (None, "b", "a", "z", "z")
    ] + [make_suspicious_event(None, kind="z")]
    check(
        "top_suspicious_types",
        [(1, "z", 3, 1), (2, "a", 1, 1), (3, "b", 1, 1), (4, None, 1, 1)],
        events,
    )


def test_top_n_ranks_each_dimension_by_each_metric(check):
    events = [ping(speed=1.0)] * 3 + [
        ping(user, speed=2.0, session_id=None) for user in ("bob", "cat")
    ]
    events += [ping("dan", speed=speed, session_id="slow") for speed in (0.99, None)]
    ranks = [("events", 1, "s1", 3, 1), ("events", 2, None, 2, 2)]
    ranks += [("unique_users", 1, None, 2, 2), ("unique_users", 2, "s1", 3, 1)]
    check(
        "top_n_by_dimension",
        [("session_id", *rank) for rank in ranks],
        events,
        "dimension = 'session_id'",
    )


def test_top_tiles_breaks_ties_by_zoom_then_x_then_y(check):
    events = [
        ping(tile=tile)
        for tile in [
            (1, 2, 17),
            (9, 9, 15),
            (1, 1, 17),
            (5, 5, 17),
            (5, 5, 17),
            (1.5, 2, 17),
        ]
    ]
    check(
        "approx_top_tiles",
        [(1, 5, 5, 17, 2), (2, 9, 9, 15, 1), (3, 1, 1, 17, 1), (4, 1, 2, 17, 1)],
        events,
    )


def test_ab_results_are_grouped_by_day_and_variant(check):
    ab_metadata = {"test_name": "t", "variant_name": "v"}
    events = [
        action("ab_test_conversion", **ab_metadata),
        action("tap", None, **ab_metadata),
        action("tap", test_name="t"),
    ]
    events += [
        action("tap", ms=ms, **ab_metadata)
        for ms in (END_MS - 1, END_MS, END_MS - 7 * DAY_MS - 1)
    ] + [action("tap")]
    daily_rows = [
        ("2024-03-02", "v", 2, 1, 1),
        ("2024-03-02", None, 1, 1, 0),
        ("2024-03-03", "v", 1, 1, 0),
    ]
    check("ab_test_results", [("t", *row) for row in daily_rows], events)


def test_heatmap_keeps_earliest_1000_points_and_breaks_ties_by_id(check):
    events = [ping(ms=START_MS + 1)] * 1000 + [
        ping(ms=START_MS, lat=1.0),
        ping(ms=START_MS - 1),
    ]
    check(
        "heatmap_points",
        [(998, 10.0, 20.0, 1, "ios"), (1000, 1.0, 20.0, 1, "ios")],
        events,
        "event_id >= 998",
    )


def test_heatmap_cells_include_west_and_north_edges(check):
    events = [
        ping(lat=0.0, lng=0.0),
        ping(lat=-1e-6, lng=1e-6),
        ping(lat=1e-6, lng=-1e-6),
        ping(lat=None),
    ]
    expected = [
        (65536, 65536, "ios", 2),
        (65535, 65535, "ios", 1),
        (65536, 65536, None, 1),
    ]
    check(
        "heatmap_cells", expected, [*events, ping(lat=0.0, lng=0.0, device_info=None)]
    )


def test_tile_claim_audit_uses_claimed_zoom(check):
    claims = [
        (65536, 65536, 17),
        (65535, 65539, 17),
        (0, 1, 1),
        (0, 0, 0),
        (0, 0, 22),
        (0, 0, -1),
    ]
    expected = [
        (1, "ann", 65535, 65539, 17, 65536, 65536, 3),
        (2, "ann", 0, 1, 1, 1, 1, 1),
    ]
    check(
        "tile_claim_audit",
        expected,
        [ping(lat=0.0, lng=0.0, tile=claim) for claim in claims],
    )


def test_hotspots_merge_diagonally_adjacent_busy_tiles(check):
    def make_visits(tile_offset: int, users: list) -> list[dict]:
        return [
            ping(
                user,
                lat=-(tile_offset + 0.5) * TILE_WIDTH_DEGREES,
                lng=(tile_offset + 0.5) * TILE_WIDTH_DEGREES,
            )
            for user in users
        ]

    events = (
        make_visits(0, ["a", "b", "c"])
        + make_visits(1, ["a", "b", "d"])
        + make_visits(2, ["a", "a", "b", None])
    )
    check(
        "activity_hotspots",
        [(65536, 65536, 2, 6, 4, -TILE_WIDTH_DEGREES, TILE_WIDTH_DEGREES)],
        events,
    )


def test_saved_tiles_are_not_counted_as_new(check):
    saved_tiles = [("ann", 1, 2, 17, None, 0)] * 2 + [("bob", 1, 2, 17, None, 0)]
    events = [
        ping(),
        ping(tile=(1, 2, 15)),
        ping(tile=(1, 2, 15)),
        ping(tile=("x", 2, 17)),
        ping(None),
    ]
    expected = [("ann", 1, 1, 2), ("bob", 1, 0, 1), ("cat", 0, 0, 0)]
    check(
        "explored_tile_counts",
        expected,
        events,
        saved_tiles=saved_tiles,
        players=[("cat",)],
    )


def test_quality_report_counts_each_defect_at_its_boundary(check):
    events = [
        ping(ms=ms) for ms in (DAY_START, DAY_START - 1, START_MS, START_MS + 1, None)
    ]
    events += [
        ping(event_type=None),
        ping(event_type="User_Action"),
        ping(lng=None, tile=(1.5, 2, 17)),
    ]
    events += [action("tap", retry_count="junk") | {"location": None}]
    check(
        "event_quality_report", [("2024-03-02", None, 9, 2, 1, 1, 1, 1, 1, 1)], events
    )


def test_risk_profile_joins_server_alerts_and_client_reports(check):
    events = [
        ping(),
        ping(ms=START_MS + 1000, lat=11.0, accuracy=101.0),
        ping("cat", accuracy=100.0),
    ]
    events += [
        make_suspicious_event("ann", "91"),
        make_suspicious_event("bob", "high"),
        make_suspicious_event(None),
    ]
    expected = [
        ("ann", 2, 1, "poor_gps_accuracy", START_MS + 1000, 1, 91.0),
        ("bob", 0, 0, None, None, 1, None),
    ]
    check("user_risk_profile", expected, events)


def test_gap_of_exactly_ten_minutes_starts_new_incident(check):
    first_ms, second_ms, third_ms = (
        START_MS + offset for offset in (5, 10 * MINUTE_MS + 4, 20 * MINUTE_MS + 4)
    )
    events = [ping(ms=ms, accuracy=200.0) for ms in (first_ms, second_ms, third_ms)] + [
        ping(ms=third_ms + 1, lat=11.0)
    ]
    second_incident = (
        "ann",
        2,
        third_ms,
        third_ms + 1,
        2,
        90.0,
        "poor_gps_accuracy,teleportation",
    )
    check(
        "alert_incidents",
        [
            ("ann", 1, first_ms, second_ms, 2, 40.0, "poor_gps_accuracy"),
            second_incident,
        ],
        events,
    )


def test_client_report_matches_alerts_within_one_minute_and_prefers_earlier(check):
    events = [
        make_suspicious_event(),
        make_suspicious_event(ms=START_MS + 1),
        make_suspicious_event(ms=START_MS + 2 * MINUTE_MS + 1),
        make_suspicious_event("bob"),
        make_suspicious_event(ms=None),
    ]
    events += [
        ping(ms=START_MS + offset, accuracy=200.0) for offset in (-MINUTE_MS, MINUTE_MS)
    ]
    matched = [
        (0, "ann", "spoof", 2, "poor_gps_accuracy", -60_000),
        (1, "ann", "spoof", 1, "poor_gps_accuracy", 59_999),
    ]
    unmatched = [(2, "ann", "spoof", 0, None, None), (3, "bob", "spoof", 0, None, None)]
    check("phone_server_agreement", matched + unmatched, events)


def test_threshold_sweep_counts_false_negatives(check):
    # A degree of latitude is 111.2 km. The last gap is too short to be evaluated.
    user_gaps = [
        ("ann", HOUR_MS),
        ("bob", 2 * HOUR_MS),
        ("cat", HOUR_MS // 2),
        ("dan", 5000),
    ]
    events = [
        row
        for user, gap_ms in user_gaps
        for row in (ping(user), ping(user, START_MS + gap_ms, 11.0))
    ]
    players = [
        {"user_id": user, "review_label": label}
        for user, label in (("ann", 1), ("bob", 0), ("dan", 1))
    ]
    expected = [(threshold, 3, 3, 1, 1, 0.5, 0.5) for threshold in (30, 50)] + [
        (80, 2, 2, 1, 0, 1.0, 0.5)
    ]
    expected += [(threshold, 1, 1, 0, 0, None, 0.0) for threshold in (120, 200)] + [
        (500, 0, 0, 0, 0, None, 0.0)
    ]
    check("fraud_threshold_sweep", expected, events, players=players)


def test_leaderboard_excludes_tiles_gained_only_under_severe_alerts(check):
    teleport_pings = [
        ping(ms=START_MS + step, lat=10.0 + step, tile=(x, 0, 17))
        for step, x in enumerate([1, 1, 2, 3])
    ]
    other_pings = [ping("bob", accuracy=200.0), ping("abe"), ping("anonymous")]
    expected = [(1, "ann", 2, 1), (2, "abe", 1, 0), (3, "bob", 1, 0)]
    check(
        "fair_leaderboard",
        expected,
        teleport_pings + other_pings,
        saved_tiles=[("ann", 3, 0, 17, None, 0)],
    )


def test_suspicious_events_are_rescored_from_details(check):
    cases = [
        (
            "location_spoofing",
            '{"failed_checks": ["x", "impossible_speed"]}',
            "80",
            80.0,
            80.0,
            False,
        ),
        (
            "location_spoofing",
            '{"failed_checks": ["impossible_speed"]',
            "80",
            60.0,
            80.0,
            True,
        ),
        ("rapid_exploration", '{"tiles_per_minute": 10}', "70.0", 70.0, 70.0, False),
        ("rapid_exploration", '{"tiles_per_minute": 11}', "high", 90.0, None, True),
        ("rapid_exploration", '{"tiles_per_minute": "11"}', None, 70.0, None, True),
        ("automation_detected", None, "95", 95.0, 95.0, False),
        (None, None, "50", 50.0, 50.0, False),
    ]
    events = [
        make_suspicious_event(score=reported_score, kind=kind, details=details)
        for kind, details, reported_score, *_ in cases
    ]
    check(
        "rescore_suspicious_events",
        [(event_id, "ann", case[0], *case[3:]) for event_id, case in enumerate(cases)],
        events,
    )


def test_alert_timeline_uses_ping_history_before_interval(check):
    burst_pings = [
        ping("bob", START_MS - 50_000 + step * step * 50, 10 + step * 1e-5)
        for step in range(21)
    ] + [ping("bob")]
    stationary_pings = [
        ping("cat", START_MS - days * days * DAY_MS) for days in range(6)
    ]
    boundary_pings = [
        ping(ms=START_MS - 1, accuracy=200.0),
        ping(lat=11.0),
        ping(ms=END_MS, lat=11.0, accuracy=200.0),
    ]
    check(
        "server_alert_timeline",
        [(START_MS, 3, 3, 90.0, 70.0 + 75 + 90)],
        burst_pings + stationary_pings + boundary_pings,
        "alerts > 0",
    )


def test_secondary_metric_lift_counts_conversions_at_or_after_assignment(check):
    assignments = [
        held("a", "control"),
        held("b", "control"),
        held("c", "new"),
        held("d", "new"),
        held("anonymous", "new"),
    ]
    conversion_times = {
        "a": START_MS,
        "b": START_MS - 1,
        "c": START_MS,
        "d": START_MS + 1,
    }
    check(
        "secondary_metric_lift",
        [
            ("t", "m", "control", 2, 1, 0.5, None, None),
            ("t", "m", "new", 2, 2, 1.0, 1.0, 0.5 / math.sqrt(3 / 16)),
        ],
        experiments=[definition("t", {}, secondary_metrics=["m", "m", None])],
        stored_assignments=assignments,
        conversion_calls=[
            (0, user, "t", "m", None, ms) for user, ms in conversion_times.items()
        ],
    )


def test_assignment_drift_uses_traffic_and_weights_but_ignores_targeting_and_status(
    check,
):
    exclude_all_rules = [
        {"attribute": "level", "operator": "less_than", "value": {"n": -1.0}}
    ]
    experiments = [
        definition("t", {"x": 1.0}, status="paused", targeting_rules=exclude_all_rules)
    ]
    experiments += [definition("closed", {"x": 1.0}, traffic_allocation=0.0)]
    assignments = [
        held("a", "x"),
        held("a", "y", device="d2"),
        held("b", "y"),
        held("c", "x"),
        held("anonymous", "y"),
    ]
    assignments += [held("a", "x", test="closed"), held("a", "x", test="gone")]
    check(
        "assignment_conflicts",
        [("t", 3, 1, 1), ("closed", 1, 0, 1)],
        experiments=experiments,
        stored_assignments=assignments,
    )


def test_sample_ratio_check_uses_normalised_weights(check):
    assignments = [held(user, "x") for user in ("a", "b", "c", "anonymous")] + [
        held("d", "gone")
    ]
    expected = [
        ("t", "x", 3, 1.0, 7.0),
        ("t", "y", 0, 3.0, 7.0),
        ("t", "gone", 1, 0.0, 7.0),
    ]
    experiments = [
        definition("t", {"x": 0.1, "y": 0.3}),
        definition("unused", {"x": 1.0}),
    ]
    check(
        "sample_ratio_check",
        expected,
        experiments=experiments,
        stored_assignments=assignments,
    )


def test_guardrails_include_inactive_users_and_exclude_events_before_assignment(check):
    events = [ping("a")] * 3 + [
        ping("b", START_MS - 1),
        make_suspicious_event("b", ms=START_MS - 1),
        make_suspicious_event("c"),
        make_suspicious_event("c"),
    ]
    assignments = [held(user, "x") for user in "abc"] + [held("d", "y")]
    expected = [
        ("t", "x", 3, 2, 3, 1.0, math.sqrt(3), 1),
        ("t", "y", 1, 0, 0, 0.0, None, 0),
    ]
    check("experiment_guardrails", expected, events, stored_assignments=assignments)


def test_retention_cohorts_use_server_received_date(check):
    arrivals = [
        ("a", DAY_MS - 1),
        ("a", DAY_MS),
        ("a", DAY_MS),
        ("b", 0),
        ("c", DAY_MS),
        ("anonymous", 0),
        (None, 0),
    ]
    events = [ping(user, 0, received=DAY_START + offset) for user, offset in arrivals]
    expected = [
        ("2024-03-02", 0, 2, 2, 1.0),
        ("2024-03-02", 1, 1, 2, 0.5),
        ("2024-03-03", 0, 1, 1, 1.0),
    ]
    check("retention_cohorts", expected, events)


def test_transitions_skip_null_action_types_and_stay_within_session(check):
    events = [action(kind) for kind in ("a", None, "b", "a", "b")]
    events += [
        action("c", session="s2"),
        action("a", ms=START_MS - 1, session="s2"),
        action("z", session=None),
    ]
    check(
        "action_transitions",
        [("a", "b", 2, 1, 2 / 3), ("b", "a", 1, 1, 1.0), ("a", "c", 1, 1, 1 / 3)],
        events,
    )


def test_lifecycle_share_denominator_is_all_sessions_of_release(check):
    events = [
        make_lifecycle_event("crash"),
        make_lifecycle_event("crash"),
        make_lifecycle_event(None, "bob"),
        ping(session_id="s2"),
        ping("cat"),
    ]
    expected = [
        ("ios", None, "crash", 2, 1, 4, 0.25),
        ("ios", None, None, 1, 1, 4, 0.25),
    ]
    sessionless_event = make_lifecycle_event("crash", platform=None, session=None)
    check(
        "lifecycle_by_version",
        [*expected, (None, None, "crash", 1, 0, 0, None)],
        [*events, sessionless_event],
    )


def test_funnel_uses_fastest_sequence_per_user_within_one_day(check):
    events = [
        make_lifecycle_event("launch", ms=START_MS - 5000),
        make_lifecycle_event("launch"),
        ping(ms=START_MS + 2000),
    ]
    events += [
        action("reward_claimed", ms=END_MS),
        action("offer_bought", ms=END_MS + 1),
    ]
    events += [
        ping("bob"),
        make_lifecycle_event("launch", "bob"),
        make_lifecycle_event("launch", ms=START_MS + 2001, platform=None),
    ]
    ios_rows = [
        (1, 2, None, 0.0),
        (2, 1, 0.5, 2.0),
        (3, 1, 1.0, 86_400.0),
        (4, 0, 0.0, None),
    ]
    null_platform_rows = [
        (1, 1, None, 0.0),
        (2, 0, 0.0, None),
        (3, 0, None, None),
        (4, 0, None, None),
    ]
    check(
        "player_funnel",
        [("ios", *row) for row in ios_rows]
        + [(None, *row) for row in null_platform_rows],
        events,
    )


def test_signed_out_events_are_attributed_to_previous_account_on_device_or_else_first(
    check,
):
    user_timestamps = [
        ("anonymous", 3),
        ("bob", 5),
        ("anonymous", 9),
        ("cat", 9),
        ("anonymous", 9),
        ("", 10),
        ("anonymous", None),
    ]
    unknown_device_pings = [
        ping(user, 1, device_info={"device_id": "unknown"})
        for user in ("dan", "anonymous")
    ]
    attributions = [
        (0, 3, "d1", "bob", "later", 2, 2),
        (2, 9, "d1", "bob", "earlier", 4, 2),
    ]
    attributions += [
        (4, 9, "d1", "cat", "earlier", 0, 2),
        (6, None, "d1", None, "none", None, 2),
    ]
    attributions += [(8, 1, "unknown", None, "none", None, 0)]
    expected = [
        (event_id, "location_exploration", *rest) for event_id, *rest in attributions
    ]
    check(
        "attribute_signed_out_play",
        expected,
        [ping(*case) for case in user_timestamps] + unknown_device_pings,
    )
